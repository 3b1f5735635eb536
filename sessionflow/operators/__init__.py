"""DataFrame-to-DataFrame operators; each chains with ``df.transform``."""
