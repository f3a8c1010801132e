"""Profiles, SQL answers, whole batch runs and CSV reading, on rows written by hand."""

from __future__ import annotations

import json

import pytest

from helpers import spark_bag
from reviewlens import jobs
from reviewlens.schema import EXPORT_HEADER, RAW_COLUMNS
from reviewlens.session import prepare
from reviewlens.sources.csv_exports import read_large_review_csv, read_review_csv

# Reviews made up for the tests; the second repeats the first.
REVIEWS = [
    ("Jo", "/a", "US", "3 reviews", "2020-01-01T00:00:00.000Z", "Rated 5 out of 5 stars", "Fine", "All good", None),
    ("Jo", "/a", "US", "3 reviews", "2020-01-01T00:00:00.000Z", "Rated 5 out of 5 stars", "Fine", "All good", None),
    ("Al", "/b", "DE", "12 reviews", "2020-01-01T01:00:00.000Z", "Rated 2 out of 5 stars", "Late", " ", None),
    ("Mo", "/c", "US", None, "2020-03-01T00:00:00.000Z", "unrated", "Hm", "So so", None),
    (None, None, None, None, "not a date", None, None, None, None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    prepare(spark)
    path = tmp_path_factory.mktemp("tables")
    rows = [(1, *r) for r in REVIEWS]
    spark.createDataFrame(rows, "export_id bigint, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)).write.parquet(f"{path}/review_rows.parquet")
    return str(path)


def test_profiles(spark, folder):
    profile = jobs.dataset_profile(spark, folder).first()
    assert (profile["records"], profile["columns"]) == (5, 9) and 1 <= profile["partitions"] <= 5
    volume = jobs.volume_profile(spark, folder).first()
    assert volume["records"] == 4 and 1 <= volume["partitions"] <= 4
    report = jobs.volume_variety_velocity(spark, folder).first()
    assert (report["records"], report["minimum_seconds"], report["maximum_seconds"]) == (4, 3600, 59 * 86400 + 82800)


def test_sql_answers(spark, folder):
    answers = {}
    for question, row in jobs.sql_analytics(spark, folder).collect():
        answers.setdefault(question, []).append(json.loads(row))
    assert len(answers) == 6
    assert list(answers["total_reviews"][0].values()) == [4]
    assert list(answers["average_rating"][0].values()) == [3.5]
    assert sorted(map(str, (r["rating"] for r in answers["rating_distribution"]))) == ["2", "5", "None"]
    assert answers["top_reviewers"][0]["reviewer_name"] == "Al"


def test_whole_batch_report(spark, folder):
    report = jobs.review_batch_report(spark, folder).collect()
    assert len(report) == 1
    row = report[0]
    assert (row["raw_count"], row["cleaned_count"], row["valid_count"], row["unique_countries"]) == (5, 4, 1, 2)
    assert row["volume"]["records"] == 4 and row["veracity"]["duplicate_count"] == 1
    assert row["velocity"]["minimum_seconds"] == 3600 and row["variety"]["unique_countries"] == 2
    assert len(row["exported_rows"]) == 10 and row["exported_rows"]["velocity_analysis"] == 3


@pytest.mark.parametrize("split_bytes", [16, 90, 1 << 20])
def test_records_that_cross_splits(spark, tmp_path, split_bytes):
    header = ",".join(EXPORT_HEADER)
    fields = ["plain", '"a, b"', '"two\n\nlines"', '"said ""so"""', '"\n"', "", '""', " edge ", 'in"ner', '"open ""\n"",""\nstill"']
    rows = [",".join(fields[(i * k) % len(fields)] for k in range(1, 4 + i % 8)) for i in range(60)]
    (tmp_path / "a.csv").write_text("\n".join([header, *rows[:30], "", *rows[30:]]) + "\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text("\r\n".join([header, *(r.replace("\n", "\r\n") for r in rows)]), encoding="utf-8", newline="")
    (tmp_path / "c.csv").write_text(header + '\nx,"never closed\n1,2\n3,4\n', encoding="utf-8")
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    expected = spark_bag(read_review_csv(spark, str(tmp_path)))
    try:
        for key in before:
            spark.conf.set(key, split_bytes)
        assert spark_bag(read_large_review_csv(spark, str(tmp_path))) == expected
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
