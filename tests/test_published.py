"""Jobs that publish their table in one step: the event table and the restated report."""

from __future__ import annotations

import pytest

from sessionflow.plans import event_table as ET
from sessionflow.plans import restatement as RS

LINES = "log_file string, line_no long, line string"
EVENTS = "user_id string, category string, event_time string"


def _stopped(*args):
    raise KeyboardInterrupt


def test_each_file_is_loaded_once_also_after_a_stop(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "events")
    good = "lamps\tbulb\tada\t2026-03-02 00:00:0{}\tpage_view"
    first = [("a", 1, good.format(1)), ("a", 2, ""), ("a", 3, good.format(1)), ("a", 4, "lamps\tbulb")]
    second = [("b", 1, good.format(2) + "\textra"), ("b", 2, "lamps\t\tada\t2026-02-30 00:00:00\tx"), ("b", 3, "\tx\tada\tnow")]
    assert ET.read_part(spark, table).count() == 0
    ET.load_lines(spark, table, spark.createDataFrame(first, LINES))
    both = spark.createDataFrame(first + second, LINES)
    with monkeypatch.context() as m:
        m.setattr(ET, "publish", _stopped)
        with pytest.raises(KeyboardInterrupt):
            ET.load_lines(spark, table, both)
    assert ET.read_part(spark, table).count() == 2
    for _ in range(2):
        ET.load_lines(spark, table, both)
        got = sorted((r.log_file, r.line_no, r.product, str(r.event_date)) for r in ET.read_part(spark, table).collect())
        assert got == [("a", 1, "bulb", "2026-03-02"), ("a", 3, "bulb", "2026-03-02"), ("b", 1, "bulb", "2026-03-02")]
        aside = sorted((r.log_file, r.line_no, r.reason) for r in ET.read_part(spark, table, "set_aside").collect())
        assert aside == [("a", 2, "empty_line"), ("a", 4, "null_user"), ("b", 2, "bad_time"), ("b", 3, "null_category")]


def test_a_delivery_restates_the_report_once(spark, tmp_path):
    report = str(tmp_path / "report")
    old = spark.createDataFrame([
        ("ada", "lamps", "2026-03-02 00:02:00"), ("ada", "lamps", "2026-03-02 00:10:00"), ("bo", "toys", "2026-03-02 05:00:00"),
    ], EVENTS)
    # Ada's two sessions become one that starts the day before; Bo has a new day.
    new = spark.createDataFrame([
        ("ada", "lamps", "2026-03-01 23:59:00"), ("ada", "lamps", "2026-03-02 00:06:00"), ("bo", "toys", "2026-03-03 00:00:00"),
        (None, "toys", "2026-03-03 00:00:00"),
    ], EVENTS)
    RS.publish_report(spark, report, old)
    for _ in range(2):
        changes = sorted((r.category, str(r.session_date), *r[2:]) for r in RS.restate(spark, report, old, new, "late").collect())
        assert changes == [
            ("lamps", "2026-03-01", 0, 1, 0, 1, 0, 660), ("lamps", "2026-03-02", 2, 0, 1, 0, 0, 0), ("toys", "2026-03-03", 0, 1, 0, 1, 0, 0),
        ]
        after = sorted((r.category, str(r.session_date), *r[2:]) for r in RS.read_report(spark, report).collect())
        assert after == [("lamps", "2026-03-01", 1, 1, 660), ("toys", "2026-03-02", 1, 1, 0), ("toys", "2026-03-03", 1, 1, 0)]


def test_deliveries_that_touch_the_same_session(spark, tmp_path):
    report, whole = str(tmp_path / "report"), str(tmp_path / "whole")
    # The second delivery's event lies within a gap of the first one's only, and joins it to the stored session.
    times = [["00:00:00", "00:12:00"], ["00:08:00"], ["00:04:00"], ["00:04:00", "00:16:00"]]
    parts = [spark.createDataFrame([("ada", "lamps", f"2026-03-02 {t}") for t in part], EVENTS) for part in times]
    RS.publish_report(spark, report, parts[0])
    for number, part in enumerate(parts[1:]):
        RS.restate(spark, report, parts[0], part, f"delivery {number}")
    RS.publish_report(spark, whole, parts[0].union(parts[1]).union(parts[2]).union(parts[3]))
    assert RS.read_report(spark, report).collect() == RS.read_report(spark, whole).collect()
    assert [r.duration_sec for r in RS.read_report(spark, report).collect()] == [960]
