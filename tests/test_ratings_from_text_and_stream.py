"""Ratings from wording, and streamed country ratings, on made-up reviews."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from reviewlens.operators.cleaning import clean_reviews
from reviewlens.operators.rating_model import load_model, rate_from_text
from reviewlens.session import prepare

CLEAN = "profile_link string, review_date timestamp, review_title string, review_text string, rating int"


def made_up(count, telling, seed=1):
    """Ratings whose words tell them apart, or say nothing."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        rating = rng.choices([1, 2, 3, 4, 5], [5, 1, 1, 1, 3])[0]
        words = [f"{'mood' + str(rating) if telling and rng.random() < 0.3 else 'word'}{rng.randrange(40)}" for _ in range(15)]
        rows.append((f"/u{i}", dt.datetime(2020, 1, 1), rng.choice([None, "Title"]), " ".join(words), rating))
    return rows


@pytest.mark.parametrize("telling, least, most", [(True, 0.9, 1.0), (False, 0.4, 0.5)])
def test_wording_is_used_only_where_it_tells(spark, tmp_path, telling, least, most):
    prepare(spark)
    rated, model = rate_from_text(spark.createDataFrame(made_up(3000, telling), CLEAN))
    right = rated.agg(F.avg((F.col("rating") == F.col("predicted_rating")).cast("int"))).first()[0]
    assert least <= right <= most
    model.save(spark, f"{tmp_path}/model")
    new = spark.createDataFrame(made_up(500, telling, seed=2), CLEAN)
    loaded = load_model(spark, f"{tmp_path}/model")
    guessed = new.select("rating", loaded.predict("review_title", "review_text").alias("guess"))
    assert least - 0.05 <= guessed.agg(F.avg((F.col("rating") == F.col("guess")).cast("int"))).first()[0] <= most + 0.05


def test_nothing_is_learned_from_the_same_text(spark):
    prepare(spark)
    base = made_up(600, True)
    # One text that always has five stars, in words that no other review uses.
    twins = [(f"/t{i}", None, None, "only these twins say so", 5) for i in range(400)]
    guess = lambda stars: {
        r.predicted_rating
        for r in rate_from_text(spark.createDataFrame(base + [(*t[:4], stars) for t in twins], CLEAN))[0].where("review_text like 'only%'").collect()
    }
    assert guess(5) == guess(2) and len(guess(5)) == 1


def test_unrated_blank_and_missing_reviews(spark):
    prepare(spark)
    rows = [("/a", None, None, "some text", None), ("/b", None, "title", "  ", 4), ("/c", None, None, None, 3)]
    rated, model = rate_from_text(spark.createDataFrame(rows, CLEAN))
    assert [r.predicted_rating for r in rated.collect()] == [None]
    single, _ = rate_from_text(spark.createDataFrame([("/a", None, None, "?!", 2)], CLEAN))
    assert single.first().predicted_rating in range(1, 6)
    assert rate_from_text(spark.createDataFrame([], CLEAN))[0].collect() == []
