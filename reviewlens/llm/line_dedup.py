"""Lines that repeat across documents: kept in one document, dropped in the others.

Hashes of long lines are dealt into ranges in order of hash, document (largest first) and
line, so that even a line with a third of all rows spreads over many tasks.  Each task
streams its sorted rows: the first document of a hash keeps the line.  Only hashes at the
edges of a range need a second look, at most two for each task.  The result names dropped
lines by a compressed bitmap for each document; no text is shuffled to find it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.expressions import TO_LOWER

WHITE = " \t\n\v\f\r"
#: Stands for a null doc_id, below all others.
NO_ID = -(2**63)
_STREAMED = "doc bigint, version bigint, line int, hash1 bigint, hash2 bigint, documents bigint"
_STREAMED_ARROW = pa.schema(
    [("doc", pa.int64()), ("version", pa.int64()), ("line", pa.int32())]
    + [("hash1", pa.int64()), ("hash2", pa.int64()), ("documents", pa.int64())]
)


def _document() -> list[Column]:
    """What tells documents apart: their id, and their text where an id repeats."""
    return [F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("version")]


def line_hashes(docs: DataFrame, chars: int) -> DataFrame:
    """A 128-bit hash of every line with so many characters, less edge spaces and ASCII case."""
    lines = docs.select(*_document(), F.posexplode(F.split("text", "\n")).alias("line", "said"))
    keys = lines.withColumn("said", F.btrim("said", F.lit(WHITE))).where(F.length("said") >= chars)
    key = F.translate("said", *TO_LOWER)
    return keys.select(
        F.xxhash64(key).alias("hash1"), F.xxhash64(F.lit(1), key).alias("hash2"), "doc", "version", "line"
    )


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it in any of the columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _decide(rows: pa.Table, documents: int, open_start: bool, open_end: bool) -> pa.RecordBatch:
    """Dropped lines among sorted rows, and all rows of a hash that may go on elsewhere.

    The latter carry their hash, and in the first row the number of their documents.
    """
    hash1, hash2, doc = (rows[c].to_numpy() for c in ("hash1", "hash2", "doc"))
    starts = _changes(hash1, hash2)
    new_doc = starts | _changes(doc)
    run = np.cumsum(starts) - 1
    held_by = np.bincount(run, new_doc).astype(np.int64)
    number = np.cumsum(new_doc)
    later = number > number[starts][run]
    is_open = ((run == 0) & open_start) | ((run == run[-1]) & open_end)
    out = np.flatnonzero(is_open | (later & (held_by[run] >= documents)))
    pending = is_open[out]
    columns = [rows[c].to_numpy()[out] for c in ("doc", "version", "line")]
    columns += [pa.array(h[out], mask=~pending) for h in (hash1, hash2)]
    columns.append(np.where(pending & starts[out], held_by[run[out]], 0))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=_STREAMED_ARROW)


def _stream(documents: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # rows whose last hash may go on in the next batch
        first = True
        for batch in batches:
            if not batch.num_rows:
                continue
            starts = np.flatnonzero(_changes(batch["hash1"].to_numpy(), batch["hash2"].to_numpy()))
            last = int(starts[-1])
            same = held and all(held[-1][h][-1].as_py() == batch[h][0].as_py() for h in ("hash1", "hash2"))
            if last or (held and not same):
                held.append(batch.slice(0, last))
                yield _decide(pa.Table.from_batches(held), documents, first, False)
                held, first = [], False
            held.append(batch.slice(last))
        if held:
            yield _decide(pa.Table.from_batches(held), documents, first, True)

    return decisions


def _bitmap(lines: Column, dropped: Column) -> Column:
    @F.arrow_udf("binary")
    def packed(sizes: pa.Array, lists: pa.Array) -> pa.Array:
        found = []
        for size, gone in zip(sizes.to_pylist(), lists, strict=True):
            if not gone.is_valid:
                found.append(None)
                continue
            keep = np.ones(size, bool)
            keep[gone.values.to_numpy()] = False
            found.append(zlib.compress(np.packbits(keep).tobytes()))
        return pa.array(found, pa.binary())

    return packed(lines, dropped)


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of a text that its bitmap keeps; the whole text where that is null."""

    @F.arrow_udf("string")
    def lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        found = []
        for said, bitmap in zip(texts, bitmaps, strict=True):
            if bitmap.is_valid:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap.as_py()), np.uint8))
                found.append("\n".join(compress(said.as_py().split("\n"), bits.tolist())))
            else:
                found.append(None)
        return pa.array(found, pa.string())

    return F.when(keep.isNull(), text).otherwise(lines(F.when(keep.isNotNull(), text), keep))


def repeated_lines(docs: DataFrame, chars: int = 40, documents: int = 5) -> DataFrame:
    """The rows of ``docs`` with n_lines, n_dropped and keep, a compressed bitmap.

    A line of at least ``chars`` characters (less white space at both ends, ASCII case
    ignored) in at least ``documents`` documents stays only in the one with the largest
    doc_id, there as often as it stands.  ``keep`` is null where all lines stay; ``kept_text``
    applies it.

    A null text is an empty one, with one empty line.  Rows with the same doc_id count as
    one document, and each keeps or drops its own lines; a null doc_id is below all others.
    An empty table gives an empty result.  Columns other than doc_id and text pass through;
    those named like a result column are replaced.
    """
    docs = docs.withColumn("text", F.coalesce("text", F.lit(""))).drop("n_lines", "n_dropped", "keep")
    order = ["hash1", "hash2", F.desc("doc")]
    ranged = line_hashes(docs, chars).repartitionByRange(*order).sortWithinPartitions(*order, "version", "line")
    streamed = ranged.mapInArrow(_stream(documents), _STREAMED).checkpoint()
    is_open = F.col("hash1").isNotNull()
    # At most two hashes for each range, however many rows they have.
    edges = streamed.where(is_open).groupBy("hash1", "hash2").agg(F.sum("documents").alias("n"), F.max("doc").alias("last"))
    edges = edges.where(F.col("n") >= documents).select("hash1", "hash2", "last")
    found = ["doc", "version", "line"]
    at_edges = streamed.where(is_open).join(F.broadcast(edges), ["hash1", "hash2"]).where("doc <> last").select(found)
    dropped = streamed.where(~is_open).select(found).unionByName(at_edges)
    # Repeated rows name a line twice.
    lists = dropped.groupBy("doc", "version").agg(F.collect_set("line").alias("_dropped"))
    size = F.size(F.split("text", "\n"))
    joined = docs.select("*", *[c.alias(f"_{name}") for c, name in zip(_document(), ("doc", "version"), strict=True)])
    joined = joined.join(lists.toDF("_doc", "_version", "_dropped"), ["_doc", "_version"], "left")
    return joined.select(
        *[F.col(f"`{c}`") for c in docs.columns],
        size.cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size("_dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
        _bitmap(size, F.col("_dropped")).alias("keep"),
    )
