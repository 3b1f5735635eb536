"""Reading the raw log, writing report files, and the report job end to end."""

from __future__ import annotations

import os

import pytest

from sessionflow.operators import quality as QC


def _lines(spark, lines):
    return spark.createDataFrame([(f"f{i // 3}", i, line) for i, line in enumerate(lines)],
                                 "log_file string, line_no long, line string")


def test_line_shapes(spark):
    lines = ["a\tb\tc\td\te", "a\tb", "", "a\tb\tc\td\te\t", "a\t\tc\td\te", "a\t \tc\td\te"]
    r = QC.line_shapes(_lines(spark, lines)).orderBy("log_file").collect()
    totals = [sum(getattr(x, c) for x in r) for c in ("lines", "empty_lines", "short_lines", "long_lines", "empty_field_lines")]
    assert totals == [6, 1, 1, 1, 1]
