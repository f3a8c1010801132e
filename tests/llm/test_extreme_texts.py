"""Extreme texts, and the pipeline on tables with nulls and repeated rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from reviewlens.llm import bpe, disclosure, main_text, packing
from reviewlens.session import prepare


def test_a_million_spaces_are_encoded_as_shorter_runs_are(monkeypatch):
    vocabulary = bpe.read_vocabulary()
    texts = ["a" + " " * 900 + "b", " " * 500, "x\n" + "\n" * 700 + "\ny" + " " * 300 + "\t"]
    plain = [packing.encode(t, vocabulary).tolist() for t in texts]
    assert len(packing.encode("a" + " " * 1_000_000 + "b", vocabulary)) > 1000
    monkeypatch.setattr(packing, "LONG_SPACE", packing.regex.compile(r"\s{100,}"))
    assert [packing.encode(t, vocabulary).tolist() for t in texts] == plain


def test_long_runs_of_digits_are_no_address(spark):
    prepare(spark)
    texts = ["0" * 5000 + ".1.2.3", "9" * 5000 + ".1.2.3", "007.1.2.3"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: [s.kind for s in r.spans if s.kind == "ip"] for r in disclosure.find(docs).collect()}
    assert found == {0: ["ip"], 1: [], 2: ["ip"]}


def test_a_stray_quote_in_a_tag_hides_no_text(spark):
    prepare(spark)
    page = """<body><p it's>Some text</p><p>And that's more</p><p title="a > b" x='>'>End.</p></body>"""
    assert spark.range(1).select(main_text.extract(F.lit(page))).first()[0] == "Some text\nAnd that's more\nEnd."


def test_stages_keep_repeated_rows_and_read_null_texts(spark):
    prepare(spark)
    # Text and address made up for the test.
    said = "Write to jo.doe@example.org about the plan"
    rows = [(1, said), (1, said), (1, said), (1, "no data here"), (2, None), (None, said)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("n_chars", F.length("text").cast("bigint"))
    masked = corpus_pipeline.mask_personal_data(spark, docs, "").collect()
    assert len(masked) == len(rows)
    assert sum("jo.doe@" in (r.text or "") for r in masked) == 0
    assert sum("[EMAIL]" in (r.text or "") for r in masked) == 4
    assert sorted(r.text for r in masked if r.text and "EMAIL" not in r.text) == ["no data here"]


def test_the_pipeline_runs_on_documents_with_nulls(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    blank = docs.withColumn("text", F.when(F.col("doc_id") % 7 > 0, F.col("text")))
    blank.unionByName(docs.limit(5)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{small_dir}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("tokens"))
    assert kept.count() > 50
    assert kept.where("n % tokens <> 0").count() == 0
    assert all(r.length & (r.length - 1) == 0 for r in packed.select("length").distinct().collect())
