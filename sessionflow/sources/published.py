"""Tables that change in one step, by publishing a small list of their folders.

A job writes new data to folders of its own and never replaces a file. Then it
publishes a list under ``lists`` that says which folders count, by renaming it
to the next number. Readers follow the newest list, so a job that stops at any
point leaves the old table whole. Old folders stay until they are cleaned up by
age.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def children(spark: SparkSession, folder: str) -> dict[str, int]:
    """Names in a folder, in order, with their size in bytes; none if there is no such folder."""
    fs, p = file_system(spark, folder)
    found = fs.listStatus(p) if fs.exists(p) else []
    return dict(sorted((st.getPath().getName(), st.getLen()) for st in found))


def newest(spark: SparkSession, table_dir: str, start: dict) -> tuple[int, dict]:
    """Number and content of the newest published list; 0 and ``start`` for a new table."""
    numbers = [int(n) for n in children(spark, f"{table_dir}/lists") if n.isdigit()]
    if not numbers:
        return 0, start
    fs, p = file_system(spark, f"{table_dir}/lists/{max(numbers):010d}")
    stream = fs.open(p)
    try:
        return max(numbers), json.loads(bytes(stream.readAllBytes()).decode())
    finally:
        stream.close()


def publish(spark: SparkSession, table_dir: str, after: int, content: dict) -> None:
    """Make ``content`` the newest list, unless another job has published one meanwhile."""
    fs, draft = file_system(spark, f"{table_dir}/lists/draft-{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray(json.dumps(content).encode()))
    stream.close()
    final = file_system(spark, f"{table_dir}/lists/{after + 1:010d}")[1]
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another job has changed {table_dir}; run this one again")
