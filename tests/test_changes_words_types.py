"""Later changes of reviews, words by rating and column types, on small rows made up here."""

from __future__ import annotations

import datetime

from reviewlens.operators.analytics import rating_by_word
from reviewlens.operators.changes import apply_changes, changes_without_review
from reviewlens.operators.cleaning import clean_columns, clean_reviews
from reviewlens.operators.column_types import infer_column_types
from reviewlens.schema import RAW_COLUMNS

STRINGS = ", ".join(f"{c} string" for c in RAW_COLUMNS)


def record(profile, date, text):
    values = {"profile_link": profile, "review_date": date, "review_text": text, "rating": "Rated 4 out of 5 stars"}
    return tuple(values.get(c) for c in RAW_COLUMNS)


def test_the_last_change_of_a_review_counts(spark):
    noon, other_zone = "2020-01-01T12:00:00.000Z", "2020-01-01T14:00:00.000+02:00"
    old = [record("/a", noon, "old"), record("/a", noon, "old"), record("/a", noon, "older"), record("/b", noon, "b"), record("/c", noon, "c"), record(None, noon, "d"), record("/a", None, "e")]
    clean = clean_reviews(spark.createDataFrame(old, STRINGS))
    day = lambda d: datetime.datetime(2021, 1, d)
    delivered = [
        (3, day(2), False, *record("/a", other_zone, "new")),
        (2, day(2), False, *record("/a", noon, "same time, smaller id")),
        (9, day(1), True, *record("/a", noon, None)),
        (4, day(1), True, *record("/b", noon, None)),
        (5, day(1), False, *record("/new", noon, "added")),
        (6, day(1), True, *record("/unknown", noon, None)),
        (7, day(1), True, *record(None, noon, None)),
        (8, day(1), True, *record("/c", "2020-02-30", None)),
    ]
    for order in (delivered, delivered[::-1] + delivered[:1]):
        changes = spark.createDataFrame(order, f"change_id bigint, changed_at timestamp, removed boolean, {STRINGS}")
        now = apply_changes(clean, changes)
        assert now.columns == clean.columns
        assert sorted(r.review_text for r in now.collect()) == ["added", "c", "d", "e", "new"]
        assert {r.change_id for r in changes_without_review(changes).collect()} == {7, 8}
        again = apply_changes(now, changes)
        assert sorted(r.review_text for r in again.collect()) == ["added", "c", "d", "e", "new"]


def test_chosen_columns_keep_one_row_a_record(spark):
    raw = spark.createDataFrame([record("/a", None, t) for t in ("x", "x", "y", "", None)], STRINGS)
    assert clean_columns(raw).count() == 4
    chosen = clean_columns(raw, "rating")
    assert [tuple(r) for r in chosen.collect()] == [(4,)] * 4
    exchanges = [line for line in chosen._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert exchanges and not any("review_text" in line for line in exchanges)


def test_words_count_once_a_review(spark):
    rows = [(5, "Good-good", "GOOD day"), (1, "day", None), (3, None, "ｄａｙ été2 ete"), (None, "good", "good"), (2, None, None), (2, "", "?!")]
    found = {r.word: (r.reviews, r.average_rating) for r in rating_by_word(spark.createDataFrame(rows, "rating int, review_title string, review_text string")).collect()}
    assert found == {"good": (1, 5.0), "day": (2, 3.0), "ｄａｙ": (1, 3.0), "été2": (1, 3.0), "ete": (1, 3.0)}


def test_column_types_are_the_first_that_fit_all_values(spark):
    expected = {
        ("1", "-2", None): "int",
        ("1", "3000000000"): "bigint",
        ("1", "99999999999999999999"): "double",
        ("1", ".5", "+2e9"): "double",
        ("2020-02-29",): "date",
        ("2020-02-29", "2020-02-29T10:00:00Z"): "timestamp",
        ("2021-02-29",): "string",
        ("True", "false"): "boolean",
        (" 1",): "string",
        ("1\n",): "string",
        ("1", "true"): "string",
        (None,): "string",
        (): "string",
    }
    rows = [(i, value) for i, values in enumerate(expected) for value in values]
    files = spark.createDataFrame([(i,) for i in range(len(expected))], "file bigint")
    found = infer_column_types(spark.createDataFrame(rows, "file bigint, a string"), files, "file", ["a"])
    assert {r.file: (r.column_name, r.data_type) for r in found.collect()} == {i: ("a", t) for i, t in enumerate(expected.values())}
