"""Country changes per profile, text length bands and burst days, checked
against plain Python on hand-made cleaned rows (made up for the test): a
profile seen in two and three countries, a placeholder profile with many rows,
NULL profiles, countries, ratings and dates, empty texts and band edges."""

from __future__ import annotations

import collections
import datetime
import random
import statistics

from helpers import as_bag, spark_bag
from reviewlens.operators import analytics
from reviewlens.schema import CLEAN_SCHEMA

UTC = datetime.timezone.utc


def _row(profile, country, ts, rating, text):
    return (
        "name",
        profile,
        country,
        3,
        ts,
        rating,
        "title",
        text,
        None,
        ts.year if ts else None,
        ts.month if ts else None,
        len(text or ""),
    )


def _clean(spark, rows):
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def _random_rows(seed: int, n: int):
    rng = random.Random(seed)
    base = datetime.datetime(2021, 1, 1, tzinfo=UTC)
    rows = []
    for _ in range(n):
        roll = rng.random()
        if roll < 0.3:
            profile = "/users/placeholder"
        elif roll < 0.35:
            profile = None
        else:
            profile = f"/users/{rng.randint(0, 40)}"
        country = rng.choice(["US", "GB", "DE", None]) if rng.random() < 0.2 else "US"
        if rng.random() < 0.1:
            ts = None
        elif rng.random() < 0.2:
            # A burst: many reviews on one of two days.
            ts = base + datetime.timedelta(days=rng.choice([70, 71]), seconds=rng.randint(0, 86399))
        else:
            ts = base + datetime.timedelta(seconds=rng.randint(0, 120 * 86400))
        text = rng.choice([None, "", "x", "y" * 99, "z" * 100, "w" * 499, "v" * 500, "u" * 800])
        rows.append(_row(profile, country, ts, rng.choice([1, 2, 3, 4, 5, None]), text))
    return rows


def test_reviewer_country_changes_matches_python(spark):
    rows = _random_rows(7, 1500)
    rows += [
        _row("/users/two", "US", None, 5, "a"),
        _row("/users/two", "FR", None, 5, "a"),
        _row("/users/two", None, None, 5, "a"),
        _row("/users/one", "US", None, 5, "a"),
        _row("/users/one", "US", None, 5, "a"),
    ]
    got = spark_bag(analytics.reviewer_country_changes(_clean(spark, rows)))

    pairs = collections.Counter((r[1], r[2]) for r in rows if r[1] is not None and r[2] is not None)
    per_profile = collections.Counter(p for p, _ in pairs)
    expected = as_bag(
        (p, c, n, per_profile[p]) for (p, c), n in pairs.items() if per_profile[p] > 1
    )
    assert got == expected
    assert ("/users/two", "FR", 1, 2) in got
    assert all(r[0] != "/users/one" for r in got)


def test_rating_by_text_length_band_matches_python(spark):
    rows = _random_rows(11, 800)
    got = analytics.rating_by_text_length_band(_clean(spark, rows)).collect()

    def band(n):
        if n == 0:
            return ("0", 0)
        if n < 100:
            return ("1-99", 1)
        if n < 500:
            return ("100-499", 100)
        return ("500+", 500)

    expected = collections.Counter((*band(r[11]), r[5]) for r in rows)
    assert as_bag(got) == as_bag((*k, n) for k, n in expected.items())
    # Ordered by band, then rating with NULL first.
    keys = [(r["min_length"], -1 if r["rating"] is None else r["rating"]) for r in got]
    assert keys == sorted(keys)


def _python_bursts(rows, trailing=28, factor=3.0):
    days = collections.Counter(r[4].date() for r in rows if r[4] is not None)
    if not days:
        return []
    lo, hi = min(days), max(days)
    series = []
    d = lo
    while d <= hi:
        series.append((d, days.get(d, 0)))
        d += datetime.timedelta(days=1)
    out = []
    for i in range(trailing, len(series)):
        median = statistics.median(c for _, c in series[i - trailing : i])
        base = max(median, 1.0)
        day, count = series[i]
        if count > factor * base:
            out.append((day, count, float(median), count / base))
    return out
