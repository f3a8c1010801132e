"""Parsing rules for the raw text fields, on hand-made odd values."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from reviewlens.functions import (
    is_blank,
    parse_rating,
    parse_review_count,
    parse_review_date,
    seconds_between,
    text_length,
)

UTC = datetime.timezone.utc


def _one(spark, column_fn, values, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")
    return [r[0] for r in df.orderBy("i").select(column_fn(F.col("v"))).collect()]


def test_review_count(spark):
    values = ["1 review", "1,234 reviews", "no reviews", None, "3,000,000,000 reviews", "  12 reviews", ""]
    assert _one(spark, parse_review_count, values) == [1, 1234, None, None, None, 12, None]


def test_rating(spark):
    values = ["Rated 4 out of 5 stars", "Rated 4.5 out of 5 stars", "unrated", None, "Rated 1 out of 5 stars"]
    assert _one(spark, parse_rating, values) == [4, 4, None, None, 1]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2019-03-04T12:33:10.000Z", datetime.datetime(2019, 3, 4, 12, 33, 10)),
        ("2019-03-04T12:33:10.123Z", datetime.datetime(2019, 3, 4, 12, 33, 10, 123000)),
        ("2019-03-04T14:33:10.000+02:00", datetime.datetime(2019, 3, 4, 12, 33, 10)),
        ("2019-03-04T12:33:10Z", datetime.datetime(2019, 3, 4, 12, 33, 10)),
        ("2019", datetime.datetime(2019, 1, 1)),
        ("2019-02-30T10:00:00.000Z", None),
        ("not a date", None),
        ("Updated 3 days ago", None),
        ("2019-03-04T12:33:10.000Z\n", None),
        (None, None),
    ],
)
def test_review_date(spark, text, expected):
    got = _one(spark, parse_review_date, [text])[0]
    if got is not None:
        # collect() returns local wall-clock time; compare as UTC instants.
        got = got.astimezone(UTC).replace(tzinfo=None) if got.tzinfo else got
    assert got == expected


def test_review_date_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([("2019-03-04T12:33:10.000Z",)], "v string")
        secs = df.select(F.unix_seconds(parse_review_date("v"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert secs == int(datetime.datetime(2019, 3, 4, 12, 33, 10, tzinfo=UTC).timestamp())


def test_text_length_and_blank(spark):
    values = ["", "   ", "\t", " a ", None, "日本語", "😀x"]
    assert _one(spark, text_length, values) == [0, 3, 1, 3, 0, 3, 2]
    assert _one(spark, is_blank, values) == [True, True, False, False, True, False, False]


def test_seconds_between_drops_fractions_first(spark):
    df = spark.createDataFrame(
        [(datetime.datetime(2020, 1, 1, 0, 0, 1, 100000, tzinfo=UTC), datetime.datetime(2020, 1, 1, 0, 0, 0, 900000, tzinfo=UTC))],
        "a timestamp, b timestamp",
    )
    assert df.select(seconds_between("a", "b")).first()[0] == 1
