"""Clickstream sessionization and session reports on Spark DataFrames.

Events are cut into sessions wherever a key is idle for more than a gap
(300 s by default); reports summarise the sessions per category. Modules:

* :mod:`sessionflow.functions` - column expressions (time parsing, ids)
* :mod:`sessionflow.sources` - the raw log, report files, named tables
* :mod:`sessionflow.operators` - sessions, reports, data checks, analytics
* :mod:`sessionflow.plans` - whole jobs over named tables and the CLI job
* :mod:`sessionflow.streaming` - the same sessions over a stream
"""
