"""Record structure recovered from physical lines, checked against Python's csv
reader on generated files with quoted commas, doubled quotes, line breaks
inside fields, blank lines, \\r\\n line ends and truncated last records."""

from __future__ import annotations

import csv
import random

import pytest

from pyspark.sql import functions as F

from reviewlens.sources.lines import DEFAULT_CHUNK_LINES, csv_records, export_audit, malformed_records

HEADER = "Reviewer Name,Profile Link,Country,Review Count,Review Date,Rating,Review Title,Review Text,Date of Experience"

# Made-up field values for the test; they mimic the awkward parts of real exports.
PIECES = ["plain", "a,b", 'say "hi"', "two\nlines", "three\n\nlines", "  edge  ", "", "x\"y", "é😀", "end,"]


def _field(rng: random.Random) -> str:
    value = rng.choice(PIECES)
    if any(ch in value for ch in ',"\n') or value != value.strip() or (value == "" and rng.random() < 0.5):
        return '"' + value.replace('"', '""') + '"'
    return value


def _file(rng: random.Random) -> list[str]:
    crlf = rng.random() < 0.3
    records = [HEADER]
    for _ in range(rng.randint(0, 12)):
        if rng.random() < 0.1:
            records.append("")
            continue
        n = rng.choice([9, 9, 9, 9, 8, 10, 2])
        records.append(",".join(_field(rng) for _ in range(n)))
    text = "\n".join(records)
    if rng.random() < 0.25 and len(text) > len(HEADER) + 5:
        text = text[: rng.randint(len(HEADER) + 1, len(text))]
    lines = text.split("\n")
    if crlf:
        lines = [ln + "\r" for ln in lines]
    return lines


def _expected(file_id: int, lines: list[str]):
    """(file, start line, fields, lines) per record as Python's csv reader splits them."""
    out = []
    reader = csv.reader([ln + "\n" for ln in lines])
    consumed = 0
    for row in reader:
        start = consumed + 1
        consumed = reader.line_num
        if start == 1 or row == []:
            continue
        out.append((file_id, start, len(row), consumed - start + 1))
    return out


def _line_table(spark, files):
    rows = [(fid, i + 1, ln) for fid, lines in files.items() for i, ln in enumerate(lines)]
    return spark.createDataFrame(rows, "export_id long, line_no long, line string")


@pytest.mark.parametrize("chunk_lines", [1, 2, 3, 7, DEFAULT_CHUNK_LINES])
def test_records_match_python_csv_reader(spark, chunk_lines):
    # Small chunks put record and quote boundaries across chunk edges.
    rng = random.Random(7)
    files = {fid: _file(rng) for fid in range(1, 61)}
    expected = sorted(r for fid, lines in files.items() for r in _expected(fid, lines))
    got = sorted(tuple(r) for r in csv_records(_line_table(spark, files), chunk_lines=chunk_lines).collect())
    assert got == expected


def test_one_large_file_in_small_chunks(spark):
    rng = random.Random(11)
    big = [HEADER]
    for _ in range(40):
        big += _file(rng)[1:]
    files = {1: big, 2: _file(rng)}
    expected = sorted(r for fid, lines in files.items() for r in _expected(fid, lines))
    for chunk_lines in (4, 50):
        got = sorted(tuple(r) for r in csv_records(_line_table(spark, files), chunk_lines=chunk_lines).collect())
        assert got == expected


def test_malformed_and_audit(spark):
    files = {
        1: [HEADER, "a,b,c,d,e,f,g,h,i", 'a,b,c,d,e,f,g,"multi', 'line",i', "only,two", ""],
        2: [HEADER + "\r", "a,b,c,d,e,f,g,h,i,j\r", 'a,b,c,d,e,f,g,h,"never closed\r'],
        3: [HEADER],
    }
    table = _line_table(spark, files)
    bad = sorted(tuple(r) for r in malformed_records(table).collect())
    assert bad == [(1, 5, 2), (2, 2, 10)]
    audit = {r["export_id"]: r.asDict() for r in export_audit(table).collect()}
    assert audit[1] == dict(export_id=1, lines=6, records=3, short_records=1, long_records=0, crlf=False)
    assert audit[2] == dict(export_id=2, lines=3, records=2, short_records=0, long_records=1, crlf=True)
    assert audit[3] == dict(export_id=3, lines=1, records=0, short_records=0, long_records=0, crlf=False)


def test_stored_export_lines_agree_with_csv_reader(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/export_lines.parquet").dropDuplicates(["export_id", "line_no"])
    files = {}
    for r in lines.orderBy("export_id", "line_no").collect():
        files.setdefault(r["export_id"], []).append(r["line"])
    expected = sorted(r for fid, ls in files.items() for r in _expected(fid, ls))
    got = sorted(tuple(r) for r in csv_records(lines.select("export_id", "line_no", "line")).collect())
    assert got == expected
    assert lines.count() == lines.agg(F.count_distinct("export_id", "line_no")).first()[0]
