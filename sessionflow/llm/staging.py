"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.sources.tables import fresh_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps then start from files that outlive any executor, and read the
    same rows each time. The files stay until the folder is cleaned.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bind(value: F.Column, use: Callable[[F.Column], F.Column]) -> F.Column:
    """``use(value)`` with ``value`` worked out once a row, also where ``use`` reads it for each element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def addressed(df: DataFrame) -> tuple[DataFrame, str, str]:
    """``df`` with two long columns that tell its rows apart, and their names.

    A row is named by its file and its place in it, which stay the same however
    a scan is split and whichever task reads it. Equal rows get different
    names. Rows that don't come straight from Parquet files are staged first.
    """
    file, at = free_name(df, "row_file"), free_name(df, "row_at")
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        df = staged(df, "addressed")
    return df.withColumns({file: F.xxhash64("_metadata.file_path"), at: F.col("_metadata.row_index")}), file, at
