"""Words that gain ground in reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.words import text_words


def rising_words(clean: DataFrame, top: int = 10) -> DataFrame:
    """Per month the ``top`` words whose share of reviews rose most against the year before.

    ``share`` is the part of the month's dated reviews that hold the word in title or text,
    ``earlier_share`` that of the twelve calendar months before, taken together.  Equal
    rises go by the word.  Months without reviews in the year before are left out.  Words
    are counted by month before the shuffle; the rest works on one row for each word and
    month.
    """
    month = (F.year("review_date") * 12 + F.month("review_date") - 1).alias("month")
    dated = clean.where("review_date is not null")
    held = dated.select(month, F.explode(F.array_distinct(text_words("review_title", "review_text"))).alias("word"))
    counts = held.groupBy("word", "month").agg(F.count("*").alias("reviews"))
    year_before = lambda window: window.orderBy("month").rangeBetween(-12, -1)
    # One row for each month of the table's time span.
    months = dated.groupBy(month).agg(F.count("*").alias("of"))
    months = months.withColumn("earlier_of", F.sum("of").over(year_before(Window.partitionBy(F.lit(0))))).dropna()
    before = F.coalesce(F.sum("reviews").over(year_before(Window.partitionBy("word"))), F.lit(0))
    shares = counts.withColumn("earlier", before).join(months, "month")
    # Compared as whole numbers, without rounding.
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    gain = wide("reviews") * wide("earlier_of") - wide("earlier") * wide("of")
    ranked = shares.withColumn("gain", gain).where("gain > 0")
    ranked = ranked.withColumn("place", F.row_number().over(Window.partitionBy("month").orderBy(F.desc("gain"), "word")))
    return ranked.where(F.col("place") <= top).select(
        F.format_string("%04d-%02d", F.expr("cast(month div 12 as int)"), F.expr("cast(month % 12 + 1 as int)")).alias("year_month"),
        "word",
        "reviews",
        (F.col("reviews") / F.col("of")).alias("share"),
        (F.col("earlier") / F.col("earlier_of")).alias("earlier_share"),
    )
