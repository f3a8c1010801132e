"""The operators applied to stored tables: functions of a session and a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import bpe, chat, disclosure, language, main_text, packing, quality, toxicity
from reviewlens.llm.jaccard_join import jaccard_components
from reviewlens.llm.line_dedup import kept_text, repeated_lines
from reviewlens.llm.source_divergence import source_divergence
from reviewlens.session import prepare

#: Documents of one in four ids are held out from learning.
FOLDS, HELD_OUT_FOLD = 4, 2


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % FOLDS == HELD_OUT_FOLD


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    pages = _table(spark, folder, "pages")
    texts = pages.select("page_id", "url", main_text.extract(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and spans as ``kind:start:end``."""
    found = disclosure.find(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    base = F.filter("spans", lambda s: s["kind"] != disclosure.TERM)
    return found.select(
        "doc_id",
        *map(count, disclosure.KINDS),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the votes of the quality rules keep it."""
    judged = quality.judge(_table(spark, folder, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "quality")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that aren't held out."""
    docs = _table(spark, folder, "documents")
    out = held_out(F.col("doc_id"))
    model = language.fit_labelled(docs.where(~out).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", out.alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into training sequences, with a checksum of each one's ids."""
    pieces = packing.pack(_table(spark, folder, "documents"), bpe.read_vocabulary())
    crc = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset")


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from the labels that aren't held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit_labelled(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of their decoded text."""
    vocabulary = bpe.read_vocabulary()
    docs = _table(spark, folder, "documents")
    ids = docs.select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    both = ids.select("doc_id", "ids", bpe.decode(F.col("ids"), vocabulary).alias("decoded"))
    return both.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formatted conversations read back: their turns and the text that is learned from."""
    chats = chat.format_chats(turns)
    read = chats.select("conv_id", "text", chat.read_turns(F.col("text")).alias("turns"), chat.learned_text(F.col("parts")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word triples."""
    return jaccard_components(_table(spark, folder, "documents"), words=3, percent=90)


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without long lines that others repeat, as counts and a digest."""
    found = repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.sha2(kept_text(F.col("text"), F.col("keep")), 256).alias("kept_sha256")
    return found.select("doc_id", "n_lines", "n_dropped", kept)


def source_word_use(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that each overuses."""
    return source_divergence(_table(spark, folder, "documents"))
