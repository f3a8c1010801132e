"""Versions, sessions, distinct reviewers, rating shifts and rising words against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import as_bag, spark_bag
from reviewlens.functions import parse_review_date
from reviewlens.operators import distinct_reviewers, rating_shifts, versions
from reviewlens.operators.changes import apply_changes
from reviewlens.operators.cleaning import clean_reviews
from reviewlens.operators.rising_words import rising_words
from reviewlens.operators.sessions import reviewer_sessions
from reviewlens.schema import RAW_COLUMNS
from reviewlens.session import prepare
from reviewlens.sources import tables

DAY = dt.timedelta(days=1)


@pytest.fixture(autouse=True)
def ready(spark):
    prepare(spark)


def test_versions_show_the_table_as_changes_left_it(spark, small_dir):
    clean = clean_reviews(tables.raw_review_rows(spark, small_dir)).checkpoint()
    changes = tables.read_table(spark, small_dir, "review_changes")
    # Changes at the same instant, before their review, and after a removal.
    some = changes.limit(40)
    extra = some.withColumns({"change_id": F.col("change_id") + 10**6, "removed": F.lit(False)}).unionByName(
        some.limit(9).withColumns({"change_id": F.col("change_id") + 2 * 10**6, "changed_at": F.lit(dt.datetime(2009, 1, 1))})
    )
    changes = changes.unionByName(extra).checkpoint()
    kept = versions.review_versions(clean, changes).checkpoint()
    for year in (2008, 2015, 2021, 2024, 2031):
        at = F.lit(dt.datetime(year, 7, 1))
        then = apply_changes(clean.where(F.col("review_date").isNull() | (F.col("review_date") <= at)), changes.where(F.col("changed_at") <= at))
        assert spark_bag(versions.reviews_as_of(kept, at)) == spark_bag(then)


def test_sessions_equal_a_sorted_scan(spark):
    rng = random.Random(1)
    rows, start = [], dt.datetime(2020, 2, 28, 22)
    for profile in ("/a", "/b", "/many", None):
        at = start
        for _ in range(900 if profile == "/many" else 60):
            at += rng.choice([dt.timedelta(0), dt.timedelta(minutes=30), dt.timedelta(minutes=29), dt.timedelta(minutes=30, microseconds=1), DAY])
            rows.append((profile, at))
    rows += [("/long", start + i * dt.timedelta(minutes=25)) for i in range(300)] + [("/a", None)]
    want, last = Counter(), {}
    spans = {}
    for profile, at in sorted(r for r in rows if None not in r):
        if profile not in last or at - last[profile] > dt.timedelta(minutes=30):
            spans[profile] = at
        last[profile] = at
        want[profile, spans[profile]] += 1
    got = reviewer_sessions(spark.createDataFrame(rows, "profile_link string, review_date timestamp").repartition(5)).collect()
    assert {(r.profile_link, r.session_start): r.reviews for r in got} == dict(want) and len(got) == len(want)
    assert max(r.session_end - r.session_start for r in got) == 299 * dt.timedelta(minutes=25)


def test_distinct_reviewers_of_any_span(spark, medium_dir, tmp_path):
    raw = tables.review_rows(spark, medium_dir)
    store = f"{tmp_path}/days"
    for part in (0, 1, 1):  # the last export comes twice
        distinct_reviewers.add_reviewers(raw.where(F.col("export_id") % 2 == part), store)
    seen = raw.select("profile_link", F.to_date(parse_review_date("review_date")).alias("d")).dropna().distinct().collect()
    truth = defaultdict(set)
    for r in seen:
        for period, first in (("day", r.d), ("month", r.d.replace(day=1)), ("year", r.d.replace(month=1, day=1))):
            truth[period, first].add(r.profile_link)
    distinct_reviewers.compact(spark, store, f"{tmp_path}/compact")
    for folder in (store, f"{tmp_path}/compact"):
        got = {(r.period, r.period_start): r.reviewers for r in distinct_reviewers.reviewers_by_period(spark, folder).collect()}
        assert got.keys() == truth.keys()
        assert all(abs(got[k] - len(v)) <= max(1, 0.05 * len(v)) for k, v in truth.items())
    first, last = dt.date(2019, 3, 5), dt.date(2021, 8, 9)
    exact = len({r.profile_link for r in seen if first <= r.d <= last})
    assert distinct_reviewers.reviewers_between(spark, store, first, last).first()[0] == pytest.approx(exact, rel=0.05)
    assert distinct_reviewers.reviewers_between(spark, store, dt.date(1999, 1, 1), dt.date(1999, 1, 2)).first()[0] == 0


def test_rating_shifts_are_the_best_of_all_splits():
    rng = np.random.default_rng(4)
    for months in (1, 2, 5, 9):
        for shift in (0, 3):
            ratings = [np.clip(rng.integers(1, 3, rng.integers(1, 30)) + (shift if m > months // 2 else 0), 1, 5) for m in range(months)]
            every = np.concatenate(ratings)
            cost = {}
            for k in range(months):
                for cuts in itertools.combinations(range(1, months), k):
                    bounds = [0, *cuts, months]
                    parts = [np.concatenate(ratings[a:b]) for a, b in itertools.pairwise(bounds)]
                    cost[cuts] = sum(p.var() * len(p) for p in parts) + 5 * every.var() * math.log(len(every)) * k
            found = rating_shifts.best_periods(*(np.array([f(r) for r in ratings]) for f in (len, np.sum, lambda r: (r * r).sum())))
            cuts = tuple(a for a, _ in found[1:])
            assert cost[cuts] <= min(cost.values()) + 1e-6
            assert [a for a, _ in found] + [months] == [0, *[b + 1 for _, b in found]]
            assert len(found) == 1 or shift


def test_planted_shift_is_found_by_country(spark):
    day = lambda i: dt.datetime(2020, 1, 15) + i * DAY
    rows = [(None, 5 if i < 400 else 1, day(i)) for i in range(800)] + [("US", 3, day(i)) for i in range(90)]
    rows += [("us", None, day(1)), ("US", 1, None)]
    table = spark.createDataFrame(rows, "country string, rating int, review_date timestamp")
    got = as_bag(rating_shifts.rating_shift_months(table).collect())
    shifts = [r for r in got if r[0] is None]
    assert [r[0] for r in got].count("US") == 1 and len(got) == 3
    assert [r[1] for r in shifts] in (["2020-01", "2021-02"], ["2020-01", "2021-03"]) and sum(r[3] for r in shifts) == 800


def test_rising_words_equal_a_plain_count(spark):
    rng = random.Random(9)
    rows = [
        (dt.datetime(2018 + rng.randrange(4), rng.randrange(1, 13), 3), rng.choice([None, "Ä b"]), " ".join(rng.choices("late LATE broken fine good é1 new2 x".split(), k=rng.randrange(5))))
        for _ in range(500)
    ] + [(None, "t", "late"), (dt.datetime(2010, 1, 1), "t", "late")]
    months, held = Counter(), defaultdict(Counter)
    for date, title, text in rows:
        if date:
            m = date.year * 12 + date.month - 1
            months[m] += 1
            held[m].update(set(f"{title or ''} {text}".lower().split()))
    want = []
    for m, n in months.items():
        year = [k for k in months if m - 12 <= k < m]
        before = sum(months[k] for k in year)
        gains = []
        for word, count in held[m].items() if before else ():
            earlier = sum(held[k][word] for k in year)
            if count * before > earlier * n:
                gains.append((-(count * before - earlier * n), word, count, count / n, earlier / before))
        want += [(f"{m // 12}-{m % 12 + 1:02}", *g[1:]) for g in sorted(gains)[:3]]
    table = spark.createDataFrame(rows, "review_date timestamp, review_title string, review_text string")
    assert spark_bag(rising_words(table, top=3)) == as_bag(want)


def test_empty_tables(spark):
    raw = spark.createDataFrame([], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    clean = clean_reviews(raw)
    changes = raw.selectExpr("1L as change_id", "now() as changed_at", "false as removed", "*")
    for result in (reviewer_sessions(clean), rating_shifts.rating_shift_months(clean), rising_words(clean), versions.review_versions(clean, changes)):
        assert result.collect() == []
