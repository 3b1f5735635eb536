"""Add a column that Python works out from the whole text of each row."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sessionflow.llm import words as W


def annotate(docs: DataFrame, measure: Callable[[pa.Array], pa.Array], name: str, kind: str, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and a column ``name`` of SQL type ``kind``.

    ``measure`` maps the texts of a block, a few megabytes at a time, to their
    values. Rows keep their place and no data is exchanged between tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in W.blocks(batches, "text_"):
            values = measure(block.column("text_"))
            yield pa.RecordBatch.from_arrays([*(block.column(i) for i in range(len(keep))), values], names=[*keep, name])

    kept = docs.select(*[docs[f"`{c}`"] for c in keep], docs["text"].alias("text_"))
    schema = T.StructType([*kept.schema.fields[:-1], T.StructField(name, T._parse_datatype_string(kind))])
    return kept.mapInArrow(run, schema)


def struct_array(**columns) -> pa.StructArray:
    """A struct column from arrays or numpy arrays by field name."""
    return pa.StructArray.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()], names=list(columns))
