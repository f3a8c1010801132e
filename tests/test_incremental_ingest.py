"""Export files are added to the stored table once each, whatever happens in between.
Reviews are made up for the test."""

from __future__ import annotations

from helpers import spark_bag
from reviewlens.operators.cleaning import clean_reviews
from reviewlens.plans import incremental
from reviewlens.schema import EXPORT_HEADER, RAW_SCHEMA
from reviewlens.session import prepare


def _review(name: str, text: str | None = "Fine") -> tuple:
    return (name, f"/{name}", "US", "1 review", "2020-01-01T00:00:00.000Z", "Rated 5 out of 5 stars", "Hm", text, None)


def _write(path, reviews) -> str:
    lines = [",".join(EXPORT_HEADER), *[",".join(f'"{v}"' if v else "" for v in r) for r in reviews]]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_each_record_is_added_once(spark, tmp_path):
    prepare(spark)
    table = str(tmp_path / "table")
    old, first, second = [_review("a"), _review("a")], [_review("b", "Two\nlines"), _review("a")], [_review("c"), _review("b", "Two\nlines")]
    history = spark.createDataFrame(old, RAW_SCHEMA)
    listed = [("one", _write(tmp_path / "1.csv", first), 1), ("two", _write(tmp_path / "2.csv", second), 2), ("none", _write(tmp_path / "3.csv", []), 3)]
    exports = spark.createDataFrame(listed, "source string, path string, position int")
    assert incremental.read_table(spark, table).isEmpty()
    assert incremental.ingest(spark, table, exports.limit(0)).isEmpty()

    incremental.ingest(spark, table, exports.where("source = 'two'"))
    # A run that stopped before it was logged leaves a folder that nobody reads.
    incremental.new_records(spark.createDataFrame([(*_review("lost"), "x", 1)], "struct<" + ",".join(
        f"{f.name}:string" for f in RAW_SCHEMA.fields) + ",source:string,position:bigint>"), incremental._stored(spark, table)
    ).write.parquet(f"{table}/data/run=stopped")
    expected = spark_bag(clean_reviews(spark.createDataFrame(old + first + second, RAW_SCHEMA)))
    for _ in range(2):
        assert spark_bag(incremental.ingest(spark, table, exports, history)) == expected
        log = {r["source"]: r["rows_added"] for r in incremental.ingest_log(spark, table).collect()}
        assert log == {"history": 1, "one": 0, "two": 2, "none": 0}
