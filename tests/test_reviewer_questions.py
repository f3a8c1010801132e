"""Questions about reviewers, and streams of late files, on small rows made up here."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reviewlens.operators import analytics
from reviewlens.schema import RAW_COLUMNS
from reviewlens.streaming.source import LANDING_SCHEMA, raw_review_stream


def records(spark, rows):
    """Raw records with these profile and name; the other columns tell them apart."""
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    made = [{**dict.fromkeys(RAW_COLUMNS, "x"), "profile_link": p, "reviewer_name": n, "review_text": t} for p, n, t in rows]
    return spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in made], schema)


def test_name_changes_count_distinct_records(spark):
    raw = records(spark, [("/a", "Ann", "1"), ("/a", "Ann", "1"), ("/a", "Ann", "2"), ("/a", "ann", "1"), ("/b", "Bo", "1"), ("/b", None, "1"), (None, "C", "1"), (None, "D", "1")])
    found = {tuple(r) for r in analytics.reviewer_name_changes(raw).collect()}
    assert found == {("/a", "Ann", 2, 2), ("/a", "ann", 1, 2)}


def test_rating_by_reported_total(spark):
    rows = [(1, 5), (1, None), (2, 4), (9, 2), (10, 3), (99, 3), (100, 1), (0, 5), (None, None)]
    clean = spark.createDataFrame(rows, "review_count bigint, rating int")
    found = {tuple(r) for r in analytics.rating_drift_by_review_count(clean).collect()}
    assert found == {("1", 2, 1, 5.0), ("2-9", 2, 2, 3.0), ("10-99", 2, 2, 3.0), ("100+", 1, 1, 1.0), (None, 2, 1, 5.0)}


def test_a_late_file_with_an_old_time_is_read_after_a_restart(spark, tmp_path):
    landing, out, progress = (str(tmp_path / x) for x in ("landing", "out", "progress"))
    os.makedirs(landing)

    def land(number, age_days):
        folder = str(tmp_path / f"made{number}")
        columns = [F.lit(str(number)).cast(f.dataType).alias(f.name) for f in LANDING_SCHEMA]
        spark.range(1).select(*columns).coalesce(1).write.parquet(folder)
        part = next(x for x in os.listdir(folder) if x.startswith("part"))
        target = f"{landing}/{number}.parquet"
        os.link(f"{folder}/{part}", target)
        now = os.stat(target).st_mtime
        os.utime(target, (now, now - age_days * 86400))

    def run():
        stream = raw_review_stream(spark, landing).writeStream.format("parquet")
        query = stream.option("checkpointLocation", progress).trigger(availableNow=True).start(out)
        query.awaitTermination()

    land(1, 0)
    run()
    land(2, 30)
    run()
    assert {r.export_id for r in spark.read.parquet(out).collect()} == {1, 2}
