"""Star ratings learned from the wording of reviews.

A naive Bayes model over hashed words, whose counts Spark adds up in one pass.  Counts are
kept by fold of the review text, so that a review is rated by counts without its own fold:
nothing is learned from a review with the same text.  How far words may move a guess away
from the most common ratings is chosen on a further fold that the counts leave out too, so
where wording says nothing the common rating stands.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import is_blank
from reviewlens.functions.words import text_words

#: Words are hashed into so many buckets, which bounds the model whatever the vocabulary.
BUCKETS = 2**15
FOLDS = 8
RATINGS = 5
#: Factors for the evidence of words that are tried.
EMPHASIS = (0.0, 1 / 16, 1 / 8, 1 / 4, 1 / 2, 1.0)


@dataclass(frozen=True)
class RatingModel:
    """Word counts by bucket and rating, reviews by rating, and the factor for words."""

    words: np.ndarray
    reviews: np.ndarray
    emphasis: float

    def predict(self, title: Column | str, text: Column | str) -> Column:
        """The likeliest rating, 1 to 5; null if the model has seen no rated review."""
        if not self.reviews.sum():
            return F.lit(None).cast("int")
        guess = _guesses([(self.words, self.reviews)], (self.emphasis,))
        return guess(_buckets(title, text), F.lit(0))[0].cast("int")

    def save(self, spark: SparkSession, path: str) -> None:
        """Writes the counts, which are bounded by the number of buckets, as a table."""
        bucket, rating = np.nonzero(self.words)
        counts = pa.table(
            {
                "bucket": np.concatenate([bucket, np.full(RATINGS, -1)]),
                "rating": np.concatenate([rating, np.arange(RATINGS)]) + 1,
                "count": np.concatenate([self.words[bucket, rating], self.reviews]),
                "emphasis": np.full(len(bucket) + RATINGS, self.emphasis),
            }
        )
        spark.createDataFrame(counts).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> RatingModel:
    rows = spark.read.parquet(path).toArrow()
    bucket, rating, count = (rows[c].to_numpy() for c in ("bucket", "rating", "count"))
    words, of_words = np.zeros((BUCKETS, RATINGS), np.int64), bucket >= 0
    words[bucket[of_words], rating[of_words] - 1] = count[of_words]
    reviews = np.zeros(RATINGS, np.int64)
    reviews[rating[~of_words] - 1] = count[~of_words]
    return RatingModel(words, reviews, float(rows["emphasis"][0].as_py()))


def _buckets(title: Column | str, text: Column | str) -> Column:
    return F.transform(text_words(title, text), lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))


def _guesses(counts: list[tuple[np.ndarray, np.ndarray]], emphasis: tuple[float, ...]):
    """A function of word buckets and a model's number that gives a rating for each factor."""
    smoothed = [(w + 1) / (w.sum(axis=0) + max(1, np.count_nonzero(w.any(axis=1)))) for w, _ in counts]
    weights = np.log(np.stack(smoothed)).astype(np.float32)
    common = np.log(np.stack([n + 1 for _, n in counts]))

    @F.arrow_udf("array<tinyint>")
    def guess(words: pa.Array, model: pa.Array) -> pa.Array:
        number, bucket = model.to_numpy(), words.flatten().to_numpy()
        row = np.repeat(np.arange(len(words)), np.diff(np.asarray(words.offsets)))
        of_word = weights[number[row], bucket]
        evidence = np.stack([np.bincount(row, of_word[:, r], len(words)) for r in range(RATINGS)], axis=1)
        found = np.stack([(common[number] + e * evidence).argmax(axis=1) + 1 for e in emphasis], axis=1)
        offsets = np.arange(len(words) + 1, dtype=np.int32) * len(emphasis)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel().astype(np.int8)))

    return guess


def _count(rated: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Words by fold, bucket and rating, and reviews by fold and rating."""
    words, reviews = np.zeros((FOLDS, BUCKETS, RATINGS), np.int64), np.zeros((FOLDS, RATINGS), np.int64)
    # A review counts once for bucket -1.  The result is bounded by folds, buckets and ratings.
    held = F.explode(F.concat(F.array(F.lit(-1)), _buckets("review_title", "review_text"))).alias("bucket")
    rows = rated.select("fold", "rating", held).groupBy("fold", "bucket", "rating").agg(F.count("*").alias("n")).toArrow()
    fold, bucket, rating, n = (rows[c].to_numpy() for c in ("fold", "bucket", "rating", "n"))
    of_words = bucket >= 0
    words[fold[of_words], bucket[of_words], rating[of_words] - 1] = n[of_words]
    reviews[fold[~of_words], rating[~of_words] - 1] = n[~of_words]
    return words, reviews


def rate_from_text(clean: DataFrame) -> tuple[DataFrame, RatingModel]:
    """The reviews with text and their ``predicted_rating``, and a model of all of them.

    The prediction rests on title and text alone and is null only if no review is rated.
    Blank texts are left out; repeated rows stay.  The model is for other reviews.
    """
    fold = F.pmod(F.xxhash64("review_text"), F.lit(FOLDS)).cast("int")
    reviews = clean.where(~is_blank("review_text")).withColumn("fold", fold)
    words, ratings = _count(reviews.where("rating is not null"))
    columns = ["profile_link", "review_date", "review_title", "review_text", "rating"]
    if not ratings.sum():
        unrated = reviews.select(*columns, F.lit(None).cast("int").alias("predicted_rating"))
        return unrated, RatingModel(words.sum(axis=0), ratings.sum(axis=0), 0.0)

    # Model k rates fold k; its factor is chosen on the fold after it, and it counts neither.
    without = lambda counts, k: counts.sum(axis=0) - counts[k] - counts[(k + 1) % FOLDS]
    guess = _guesses([(without(words, k), without(ratings, k)) for k in range(FOLDS)], EMPHASIS)
    found, before = _buckets("review_title", "review_text"), F.pmod(F.col("fold") - 1, F.lit(FOLDS))
    right = [F.count_if(F.get("guesses", F.lit(i)) == F.col("rating")).alias(f"right{i}") for i in range(len(EMPHASIS))]
    tried = reviews.where("rating is not null").select("rating", before.alias("model"), guess(found, before).alias("guesses"))
    hits = np.zeros((FOLDS, len(EMPHASIS)), np.int64)
    for row in tried.groupBy("model").agg(*right).collect():
        hits[row["model"]] = row[1:]
    best = F.get(F.array(*[F.lit(int(i)) for i in hits.argmax(axis=1)]), F.col("fold"))
    predicted = F.get(guess(found, F.col("fold")), best).cast("int")
    overall = EMPHASIS[int(hits.sum(axis=0).argmax())]
    return reviews.select(*columns, predicted.alias("predicted_rating")), RatingModel(words.sum(axis=0), ratings.sum(axis=0), overall)
