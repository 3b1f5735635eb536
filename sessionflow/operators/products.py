"""Products seen together in sessions: pair counts and a co-session rank.

Pairs are never emitted as rows. Each session's distinct products lie in
tiles of bounded size, and tasks turn pairs of tiles into pair counts with
numpy before anything is shuffled, so what crosses the network is partial
counts, not one row per pair per session.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.operators import sessions as S
from sessionflow.sources.tables import shared_dir

UC = ("user_id", "category")

# The batch functions below run in Python workers, which need not have this
# package installed: ship their code with the task instead of importing it by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def session_products(
    events: DataFrame,
    keys: Sequence[str] = UC,
    gap_seconds: int = S.GAP_SECONDS,
    split_seconds: int = S.SPLIT_SECONDS,
) -> DataFrame:
    """Distinct (category, session, product) of valid events with a product.

    Sessions are cut per ``keys`` with the product ignored; a session is
    identified by its keys and start second.
    """
    k = list(keys)
    ev = S.valid_events(events, (*k, "product"))
    sess = S.sessions_from_valid(ev, k, gap_seconds, "event_ts", split_seconds).select(
        *k, F.col("session_start_ts").alias("_sf_ss"), F.col("session_end_ts").alias("_sf_se")
    )
    seen = ev.select(*k, "product", "event_ts").distinct()
    tagged = S.assign_sessions(seen, sess, k, "event_ts", "_sf_ss", "_sf_se", split_seconds)
    return tagged.select(*k, "_sf_ss", "product").distinct()


def _product_index(sp: DataFrame) -> DataFrame:
    """Dense id per (category, product) in code-point order of the name."""
    products = sp.select("category", "product").distinct()
    w = Window.partitionBy("category").orderBy("product")
    return products.withColumn("_sf_pid", (F.dense_rank().over(w) - 1).cast("long"))


_PAIR_SCHEMA = "category string, _sf_a long, _sf_b long, sessions long"
_PAIR_BITS = 31

#: Product ids in a tile. A tile pair makes at most its square of pairs at once.
TILE = 1024

#: Pairs held by a task before their counts are passed on.
_HELD_PAIRS = 4_000_000


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial counts of the product pairs between two tiles of a session, or within one."""
    held: dict[str | None, list[np.ndarray]] = {}
    size = 0

    def counts() -> Iterator[pd.DataFrame]:
        for category, codes in held.items():
            pairs, n = np.unique(np.concatenate(codes), return_counts=True)
            yield pd.DataFrame({
                "category": category, "_sf_a": pairs >> _PAIR_BITS, "_sf_b": pairs & ((1 << _PAIR_BITS) - 1), "sessions": n,
            })

    for pdf in batches:
        for category, same, left, right in zip(pdf["category"], pdf["_sf_same"], pdf["_sf_left"], pdf["_sf_right"]):
            a, b = np.asarray(left, np.int64), np.asarray(right, np.int64)
            codes = ((a[:, None] << _PAIR_BITS) + b[None, :])[a[:, None] < b[None, :]] if same else (
                (a[:, None] << _PAIR_BITS) + b[None, :]).ravel()
            held.setdefault(category, []).append(codes)
            size += len(codes)
            if size >= _HELD_PAIRS:
                yield from counts()
                held, size = {}, 0
    yield from counts()


def co_session_pairs(sp: DataFrame, keys: Sequence[str] = UC, tile: int = TILE) -> DataFrame:
    """(category, product_a < product_b, sessions holding both) from session products.

    Needs ``category`` among ``keys``. A session's products are kept in tiles
    of ``tile`` ids, and each pair of its tiles is counted by itself, so a
    session with very many products is spread over tasks and never held whole.
    Counts are summed inside the task before the shuffle.
    """
    k = list(keys)
    session = [*k, "_sf_ss"]
    idx = _product_index(sp)
    tiles = sp.join(idx, on=["category", "product"]).groupBy(
        *session, F.floor(F.col("_sf_pid") / tile).alias("_sf_tile")
    ).agg(F.collect_list("_sf_pid").alias("_sf_ids"))
    left = tiles.select(*session, F.col("_sf_tile").alias("_sf_t"), F.col("_sf_ids").alias("_sf_left"))
    right = tiles.select(*session, F.col("_sf_tile").alias("_sf_u"), F.col("_sf_ids").alias("_sf_right"))
    same = F.col("_sf_t") == F.col("_sf_u")
    work = (
        left.join(right, session)
        .where((F.col("_sf_t") < F.col("_sf_u")) | (same & (F.size("_sf_left") > 1)))
        .repartition(*session, "_sf_t", "_sf_u")
        .select("category", same.alias("_sf_same"), "_sf_left", "_sf_right")
    )
    pairs = work.mapInPandas(_count_pairs, _PAIR_SCHEMA).groupBy("category", "_sf_a", "_sf_b").agg(
        F.sum("sessions").alias("sessions")
    )
    a = idx.select("category", F.col("_sf_pid").alias("_sf_a"), F.col("product").alias("product_a"))
    b = idx.select("category", F.col("_sf_pid").alias("_sf_b"), F.col("product").alias("product_b"))
    return pairs.join(a, on=["category", "_sf_a"]).join(b, on=["category", "_sf_b"]).select(
        "category", "product_a", "product_b", F.col("sessions").cast("long")
    )


def co_session_rank(
    pairs: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 300,
    check_every: int = 10,
) -> DataFrame:
    """PageRank of products per category over the weighted co-session graph.

    ``pairs`` holds (category, product_a, product_b, sessions) edges, used
    in both directions; ``nodes`` holds (category, product). A walk follows
    an edge in proportion to its weight with probability ``damping``, and
    otherwise (or from a product with no edges) jumps to a uniform product
    of its category.

    Because a product without edges jumps to the same uniform distribution
    as the teleport, the scores are the normalized fixed point of
    ``y = (1 - d) / N + d * (flow along edges)``, in which mass at such
    products simply drains away. The graph is undirected, so all eigenvalues
    are real and Chebyshev steps apply, which need far fewer rounds than plain
    ones. A step is one join and one aggregate: every product has an edge of
    no weight to itself that carries its last two scores along. The scores are
    checkpointed every ``check_every`` steps, until none moves by more than
    ``tolerance``, and normalized per category at the end. Raises an error if
    they still move after ``max_iterations`` steps.
    """
    shared_dir(pairs.sparkSession)
    both = pairs.select("category", F.col("product_a").alias("node"), F.col("product_b").alias("dst"), "sessions")
    both = both.unionByName(
        pairs.select("category", F.col("product_b").alias("node"), F.col("product_a").alias("dst"), "sessions")
    )
    weight = both.groupBy("category", "node").agg(F.sum("sessions").alias("_sf_w"))
    n = nodes.select("category", F.col("product").alias("node")).distinct()
    size = n.groupBy("category").agg(F.count(F.lit(1)).cast("double").alias("_sf_n"))
    start = n.join(size, "category").select("category", "node", (1 / F.col("_sf_n")).alias("score")).checkpoint()
    edges = both.join(weight, ["category", "node"]).select(
        "category", "node", "dst", (damping * F.col("sessions") / F.col("_sf_w")).alias("p"), F.lit(None).cast("double").alias("jump")
    ).unionByName(
        start.select("category", "node", F.col("node").alias("dst"), F.lit(0.0).alias("p"), ((1 - damping) * F.col("score")).alias("jump"))
    ).checkpoint()

    def step(r: DataFrame, omega: float) -> DataFrame:
        own = F.col("jump").isNotNull()
        flow = r.join(edges, ["category", "node"]).groupBy("category", "dst").agg(
            F.sum(F.col("score") * F.col("p") + F.coalesce("jump", F.lit(0.0))).alias("_sf_plain"),
            F.max(F.when(own, F.col("score"))).alias("_sf_last"),
            F.max(F.when(own, F.col("before"))).alias("_sf_before"),
        )
        ahead = omega * (F.col("_sf_plain") - F.col("_sf_before")) + F.col("_sf_before")
        return flow.select("category", F.col("dst").alias("node"), ahead.alias("score"), F.col("_sf_last").alias("before"))

    rank = start.withColumn("before", F.col("score"))
    omega = 1.0
    for done in range(1, max_iterations + 1):
        rank = step(rank, omega)
        omega = 1 / (1 - damping**2 / 2) if done == 1 else 1 / (1 - damping**2 * omega / 4)
        if done % check_every == 0:
            rank = rank.checkpoint()
            moved = rank.agg(F.max(F.abs(F.col("score") - F.col("before")))).first()[0]
            if moved is None or moved < tolerance:
                break
    else:
        raise RuntimeError(f"scores still move after {max_iterations} steps")
    total = rank.groupBy("category").agg(F.sum("score").alias("_sf_t"))
    return rank.join(total, "category").select(
        "category", F.col("node").alias("product"), (F.col("score") / F.col("_sf_t")).alias("score")
    )
