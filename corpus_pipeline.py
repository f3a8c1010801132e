"""From raw documents to training sequences.

Each stage is a function of a session, the documents that the stage before it kept, and
the folder of the tables; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import bpe, disclosure, language, packing, toxicity
from reviewlens.llm.by_ids import by_ids
from reviewlens.llm.jaccard_join import jaccard_components
from reviewlens.llm.jobs import held_out
from reviewlens.session import new_run_dir, prepare

#: From this probability on a document is toxic.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that read like those labelled toxic; empty texts stay."""
    prepare(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = toxicity.fit_labelled(docs, labels)
    return docs.where(model.score(F.col("text")) < TOXIC)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those in no language that the others are in."""
    prepare(spark)
    labelled = docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang")
    model = language.calibrate(language.fit_labelled(labelled), labelled)
    return docs.where(model.predict(F.col("text"))["known"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Near copies share four fifths of their runs of five words.
    """
    prepare(spark)
    groups = jaccard_components(docs, words=5, percent=80)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return by_ids(docs, copies, "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data, and terms that give it away, by their kind.

    Rows that repeat, or share an id, stay as many as they are.
    """
    prepare(spark)
    # An id with a hash of its text, so that the spans of each text find it again.
    version = F.struct("doc_id", F.xxhash64("text").alias("text"))
    found = disclosure.find(docs.select(version.alias("doc_id"), "text")).where(F.size("spans") > 0)
    spans = found.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("_version"), F.col("spans").alias("_personal_data"))
    joined = docs.withColumn("_version", version).join(spans, "_version", "left")
    found = F.col("_personal_data").isNotNull()
    text = F.when(found, disclosure.mask(F.col("text"), F.col("_personal_data"))).otherwise(F.col("text"))
    masked = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(found, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))
    return masked.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 1024 tokens, none across documents."""
    prepare(spark)
    return packing.pack(docs, bpe.read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is stored and read again."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
