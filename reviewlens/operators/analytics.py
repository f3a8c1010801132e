"""The fixed review questions, as DataFrame operators and as SQL over a view.

The SQL forms run through ``spark.sql`` on a temporary view named ``reviews``;
Catalyst produces the same physical plans as the DataFrame forms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.keys import row_key

REVIEWS_VIEW = "reviews"

# The six fixed questions over the cleaned table registered as `reviews`.
SQL_QUESTIONS = {
    "total_reviews": "SELECT COUNT(*) AS total_reviews FROM reviews",
    "average_rating": "SELECT AVG(rating) AS average_rating FROM reviews",
    "rating_distribution": (
        "SELECT rating, COUNT(*) AS total_reviews FROM reviews "
        "GROUP BY rating ORDER BY rating ASC NULLS FIRST"
    ),
    "reviews_by_country": (
        "SELECT country, COUNT(*) AS total_reviews FROM reviews "
        "GROUP BY country ORDER BY total_reviews DESC, country ASC NULLS LAST"
    ),
    "reviews_by_year_month": (
        "SELECT review_year AS year, review_month AS month, COUNT(*) AS total_reviews "
        "FROM reviews GROUP BY review_year, review_month "
        "ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST"
    ),
    "top_reviewers": (
        "SELECT reviewer_name, review_count FROM reviews "
        "ORDER BY review_count DESC NULLS LAST, reviewer_name ASC NULLS LAST LIMIT 10"
    ),
}


def register_reviews(clean: DataFrame, name: str = REVIEWS_VIEW) -> None:
    """Register the cleaned table as a session view for SQL."""
    clean.createOrReplaceTempView(name)


def sql_analytics(clean: DataFrame) -> dict[str, DataFrame]:
    """All six questions, as lazy DataFrames keyed by name."""
    register_reviews(clean)
    spark = clean.sparkSession
    return {name: spark.sql(q) for name, q in SQL_QUESTIONS.items()}


def total_reviews(clean: DataFrame) -> DataFrame:
    return clean.agg(F.count(F.lit(1)).alias("total_reviews"))


def average_rating(clean: DataFrame) -> DataFrame:
    return clean.agg(F.avg("rating").alias("average_rating"))


def rating_distribution(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("rating")
        .agg(F.count(F.lit(1)).alias("total_reviews"))
        .orderBy(F.asc_nulls_first("rating"))
    )


def rating_counts(clean: DataFrame) -> DataFrame:
    """Unsorted rows per rating (the benchmark aggregation)."""
    return clean.groupBy("rating").agg(F.count(F.lit(1)).alias("count"))


def reviews_by_country(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("country")
        .agg(F.count(F.lit(1)).alias("total_reviews"))
        .orderBy(F.desc("total_reviews"), F.asc_nulls_last("country"))
    )


def reviews_by_year_month(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy(F.col("review_year").alias("year"), F.col("review_month").alias("month"))
        .agg(F.count(F.lit(1)).alias("total_reviews"))
        .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))
    )


def top_reviewers(clean: DataFrame, n: int = 10) -> DataFrame:
    """The n rows with the largest profile review_count (rows, not reviewers)."""
    return (
        clean.select("reviewer_name", "review_count")
        .orderBy(F.desc_nulls_last("review_count"), F.asc_nulls_last("reviewer_name"))
        .limit(n)
    )


def top_country_share(clean: DataFrame) -> DataFrame:
    """The largest country group and its share of all cleaned rows.

    Picks the group with ``min`` over a composite key in one aggregate over the
    (small) grouped table instead of sorting it; no row when the table is empty.
    """
    groups = clean.groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    # Best group = largest n; among equal n the smallest country, NULL last.
    # min over (-n, country is NULL, country) picks exactly that group.
    best = groups.agg(
        F.min(
            F.struct(
                (-F.col("n")).alias("neg_n"),
                F.col("country").isNull().alias("null_country"),
                F.col("country").alias("country"),
                F.col("n").alias("n"),
            )
        ).alias("best"),
        F.sum("n").alias("total"),
        F.count(F.lit(1)).alias("groups"),
    )
    return best.where("groups > 0").select(
        F.col("best.country").alias("country"),
        F.col("best.n").alias("total_reviews"),
        (F.col("best.n") / F.col("total") * 100.0).alias("share"),
    )


def country_rating_distribution(clean: DataFrame) -> DataFrame:
    """Rows per (country, rating); NULL is a group on either side."""
    return clean.groupBy("country", "rating").agg(F.count(F.lit(1)).alias("total_reviews"))


def reviews_per_reviewer(clean: DataFrame) -> DataFrame:
    """Per profile_link: rows, distinct display names, largest reported total,
    first and last review.

    Distinct names are counted with a two-level partial aggregate (profile and
    name, then profile), so the placeholder profile that holds a tenth of the
    rows is pre-aggregated in every map task.
    """
    c = clean.where(F.col("profile_link").isNotNull())
    per_name = c.groupBy("profile_link", "reviewer_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("review_count").alias("mx"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"),
    )
    return per_name.groupBy("profile_link").agg(
        F.sum("n").cast("bigint").alias("reviews"),
        F.count("reviewer_name").alias("names"),
        F.max("mx").alias("max_review_count"),
        F.min("first_review").alias("first_review"),
        F.max("last_review").alias("last_review"),
    )


def monthly_average_rating(clean: DataFrame) -> DataFrame:
    """Per UTC year and month of dated reviews: reviews, rated reviews, mean rating."""
    return (
        clean.where(F.col("review_date").isNotNull())
        .groupBy(F.col("review_year").alias("year"), F.col("review_month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("rating").alias("rated_reviews"),
            F.avg("rating").alias("average_rating"),
        )
        .orderBy("year", "month")
    )


def country_monthly_average_rating(clean: DataFrame) -> DataFrame:
    """Per reviewer country (NULL kept as a group) and UTC year and month of dated
    reviews: reviews, rated reviews and mean rating, to follow rating trends by
    market.  One grouped aggregate; a country holding most rows is combined in
    every map task before the shuffle."""
    return (
        clean.where(F.col("review_date").isNotNull())
        .groupBy("country", F.col("review_year").alias("year"), F.col("review_month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("rating").alias("rated_reviews"),
            F.avg("rating").alias("average_rating"),
        )
        .orderBy(F.col("country").asc_nulls_first(), "year", "month")
    )


# Lower bounds (characters) of the review text length bands, ascending.
LENGTH_BAND_BOUNDS = (0, 1, 100, 500)


def length_band(length: Column) -> Column:
    """Label of the band holding a text length: '0', '1-99', '100-499' or '500+'."""
    bounds = LENGTH_BAND_BOUNDS
    expr = F.lit(f"{bounds[-1]}+")
    for lo, hi in reversed(list(zip(bounds, bounds[1:]))):
        label = f"{lo}" if hi - lo == 1 else f"{lo}-{hi - 1}"
        expr = F.when(length < hi, F.lit(label)).otherwise(expr)
    return expr


def band_floor(length: Column) -> Column:
    """Lower bound of the band holding a text length."""
    expr = F.lit(LENGTH_BAND_BOUNDS[0])
    for lo in LENGTH_BAND_BOUNDS[1:]:
        expr = F.when(length >= lo, F.lit(lo)).otherwise(expr)
    return expr


def rating_by_text_length_band(clean: DataFrame) -> DataFrame:
    """Cleaned reviews per text length band and star rating (NULL kept), to
    relate the effort of a review to its rating.  Bands come from
    review_text_length (NULL text counts as length 0)."""
    n = F.col("review_text_length")
    return (
        clean.groupBy(length_band(n).alias("length_band"), band_floor(n).alias("min_length"), "rating")
        .agg(F.count(F.lit(1)).alias("reviews"))
        .orderBy("min_length", F.col("rating").asc_nulls_first())
    )


def reviewer_country_changes(clean: DataFrame) -> DataFrame:
    """Profiles whose reviews carry more than one country: one row per (profile,
    country) with that pair's reviews and the profile's number of countries.

    A data-quality check on profile links.  The (profile, country) table is a
    partial aggregate, so a placeholder profile holding a large share of rows
    becomes one row per country before the shuffle; the per-profile country
    count is joined back by profile, and no group is ever collected.
    """
    pairs = (
        clean.where(F.col("profile_link").isNotNull() & F.col("country").isNotNull())
        .groupBy("profile_link", "country")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    several = (
        pairs.groupBy("profile_link")
        .agg(F.count(F.lit(1)).alias("countries"))
        .where(F.col("countries") > 1)
    )
    return pairs.join(several, "profile_link").select("profile_link", "country", "reviews", "countries")


def reviewer_name_changes(raw: DataFrame) -> DataFrame:
    """Profiles whose records carry more than one display name, to spot renamed or shared links.

    raw: the nine review columns as exported.  One row per (profile, name) with the
    distinct records that carry the pair and the profile's number of names; names are
    compared exactly.  Records without a profile or name are left out.
    """
    named = raw.where(F.col("profile_link").isNotNull() & F.col("reviewer_name").isNotNull())
    records = named.select("profile_link", "reviewer_name", row_key().alias("row_key")).distinct()
    pairs = records.groupBy("profile_link", "reviewer_name").agg(F.count(F.lit(1)).alias("reviews"))
    several = pairs.groupBy("profile_link").agg(F.count(F.lit(1)).alias("names")).where("names > 1")
    return pairs.join(several, "profile_link").select("profile_link", "reviewer_name", "reviews", "names")


def rating_drift_by_review_count(clean: DataFrame) -> DataFrame:
    """Reviews and mean rating per band of the reviewer's reported total, new to seasoned."""
    total = F.col("review_count")
    band = (
        F.when(total == 1, "1")
        .when(total.between(2, 9), "2-9")
        .when(total.between(10, 99), "10-99")
        .when(total >= 100, "100+")
    )
    return clean.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("rating").alias("rated_reviews"),
        F.avg("rating").alias("average_rating"),
    )


def rating_by_word(clean: DataFrame) -> DataFrame:
    """Rated reviews that hold each word in title or text, and their mean rating.

    Words are runs of letters and digits of any script, in lower case.  A review counts
    once for a word, however often it holds it.  Counts are combined before the shuffle,
    so a word in every review costs one row a task.
    """
    found = F.regexp_extract_all(F.concat_ws(" ", "review_title", "review_text"), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    words = F.array_distinct(F.transform(found, F.lower))
    held = clean.where(F.col("rating").isNotNull()).select("rating", F.explode(words).alias("word"))
    return held.groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("average_rating"))
