"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns those it
keeps; the last returns the pieces of the packed sequences. Between stages the
documents are written as Parquet and read again.

Documents without text, or without words in it, fail the quality rules. Equal
rows are one document too many and go with the near duplicates; rows without a
doc_id are never anyone's duplicate. An empty table gives no sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.decontamination import decontaminate
from sessionflow.llm.line_runs import remove_repeated_runs
from sessionflow.llm.near_duplicates import near_duplicates
from sessionflow.llm.packing import pack
from sessionflow.llm.quality_outliers import quality_filter
from sessionflow.llm.staging import free_name, staged
from sessionflow.sources.tables import load_table

#: Documents that share this part of their word shingles, in percent, are one too many to train on.
NEAR_PERCENT = 80


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_filter(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of repeated line runs; those that lost all their words go."""
    removed = free_name(docs, "removed_lines")
    rest = remove_repeated_runs(docs).where(f"`{removed}` = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    length = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return rest.drop(removed).withColumns(length)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one of equal rows."""
    ids = near_duplicates(docs, percent=NEAR_PERCENT).where("doc_id is not null").groupBy("doc_id").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    ids = staged(ids.where("not kept or rows > 1"), "duplicate-ids")
    once = docs.join(ids, "doc_id", "left_anti")
    repeated = docs.join(ids.where("kept"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.union(repeated).select(*docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold too little benchmark text to count as contaminated."""
    return decontaminate(docs, load_table(spark, sf_dir, "benchmark"))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the packed sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole documents table."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
