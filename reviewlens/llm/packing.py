"""Training sequences by power-of-two decomposition.

A document's token ids, closed by an end token, are cut into as many full sequences
as fit and then into pieces whose lengths are the powers of two of the rest.  Every
piece is a sequence of its own: no sequence crosses documents and none is padded.
Pieces of equal length form a bucket, from which batches of one shape are drawn.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.batches import by_slices
from reviewlens.llm.bpe import WORD, byte_of_character

PIECES = "array<struct<start:bigint,length:bigint,ids:binary,doc_tokens:bigint>>"
PIECES_ARROW = pa.list_(
    pa.struct({"start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64()})
)


#: White space beyond what the tokenizer's pattern can look back over; it is one word.
LONG_SPACE = regex.compile(r"\s{65536,}")


@lru_cache(maxsize=2)
def tokenizer(vocabulary: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer file's text as an encoder; its ids follow the merge order."""
    data = json.loads(vocabulary)
    byte_of = byte_of_character()
    ranks = {bytes(byte_of[c] for c in token): i for token, i in data["model"]["vocab"].items()}
    added = {t["content"]: t["id"] for t in data["added_tokens"]}
    ranks = {token: i for token, i in ranks.items() if i not in added.values()}
    return tiktoken.Encoding("file", pat_str=WORD.pattern, mergeable_ranks=ranks, special_tokens=added)


def encode(text: str, vocabulary: str) -> np.ndarray:
    """The ids of a text; special tokens in it are read as such."""
    encoder, parts, at = tokenizer(vocabulary), [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))  # the last one goes with the next word
        parts += [encoder.encode_to_numpy(text[at : run.start()], allowed_special="all")]
        parts += [np.array(encoder._encode_single_piece(text[run.start() : end]), np.uint32)]
        at = end
    return np.concatenate([*parts, encoder.encode_to_numpy(text[at:], allowed_special="all")])


def binary_lengths(tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece lengths of documents with these token counts, and how many pieces each has."""
    powers = longest >> np.arange(longest.bit_length())
    times = (tokens[:, None] % (2 * powers)) // powers
    times[:, 0] = tokens // longest
    return np.repeat(np.tile(powers, len(tokens)), times.ravel()), times.sum(axis=1)


def pieces(text: Column, vocabulary: str, longest: int = 1024, end_id: int = 0) -> Column:
    """The pieces of a text's ids as array<struct<start, length, ids, doc_tokens>>.

    ``ids`` holds unsigned 32-bit little-endian numbers, as training shards do.  A
    null or empty text is one piece that holds the end token only.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest piece must be a power of two")

    def cut(texts: pa.Array) -> pa.Array:
        close = np.array([end_id], np.uint32)
        parts = [x for t in texts.to_pylist() for x in (encode(t, vocabulary), close)]
        counts = np.array([len(x) for x in parts[::2]], np.int64) + 1
        ids = np.concatenate(parts).astype("<u4")
        lengths, per_text = binary_lengths(counts, longest)
        ends = np.cumsum(lengths)
        of_text = np.repeat(np.arange(len(counts)), per_text)
        starts = ends - lengths - (np.cumsum(counts) - counts)[of_text]
        offsets = pa.array(4 * np.concatenate([[0], ends]), pa.int32())
        binary = pa.Array.from_buffers(
            pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(ids)]
        )
        rows = pa.StructArray.from_arrays(
            [pa.array(starts), pa.array(lengths), binary, pa.array(counts[of_text])],
            names=["start", "length", "ids", "doc_tokens"],
        )
        bounds = np.concatenate([[0], np.cumsum(per_text)])
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows)

    @F.arrow_udf(PIECES)
    def cut_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return by_slices(cut, batches, PIECES_ARROW)

    return cut_batches(text)


def pack(
    docs: DataFrame,
    vocabulary: str,
    longest: int = 1024,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per sequence: document id, start, length, ids, doc_tokens, sequence_id, offset.

    Only the two named columns are read, so others may have any name.  Rows that
    repeat are packed each.  ``length`` names the bucket; ``sequence_id`` is unique
    within the result.  No row moves between tasks, whatever a document's length.
    """
    cut = docs.select(
        F.col(id_column), F.inline(pieces(F.col(text_column), vocabulary, longest, end_id))
    )
    return cut.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Writes sequences as Parquet, one folder per length, so that a reader draws equal shapes."""
    sequences.write.partitionBy("length").parquet(path)
