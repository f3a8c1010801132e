"""Exact self-join of word n-gram sets on Jaccard similarity.

1. Texts become sets of hashed word n-grams; equal sets go on as one.
2. Sets are put into size bands.  In a band, similar sets differ in at most H tokens,
   so the hashed universe of tokens is dealt into segments, enough that one of them
   must agree.  An *exact* segment finds partners whose subset is the same; a *one-
   deletion* segment also finds those that differ in one token, and so stands for two.
   Each band takes the allocation that costs least by signatures and chance partners.
3. Sets that share a signature are candidates.  Parity sketches, whose distance never
   exceeds the number of tokens in which two sets differ, part those that merely have a
   passage in common.  The others are joined to one of them, not to each other.  This
   gives families outside which no links are possible.
4. Families are verified exactly, in blocks of bounded size.  Only links that connect
   new parts leave a task, so that a family of n copies gives n rows, not n * n.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.batches import SMALL_SLICE_BYTES, by_slices
from reviewlens.llm.by_ids import by_ids
from reviewlens.operators.components import components

#: Each size band ends at this many times its beginning.
BAND_GROWTH = 1.25
#: How likely two unrelated sets are taken to agree about a token, in the cost of an allocation.
CHANCE = 0.03
#: Segments that may be empty in a set without a signature of their own.
SPARE = 2
#: Sets of a family in one block; a task compares two blocks.
BLOCK = 1024
COLUMNS_AT_ONCE, ROWS_AT_ONCE = 1024, 256
#: Sets with the same signature in one block; a task parts two blocks by their sketches.
GROUP = 8192

FEATURES = "struct<n:bigint,key1:bigint,key2:bigint,sketch:binary>"
FEATURES_ARROW = pa.struct({"n": pa.int64(), "key1": pa.int64(), "key2": pa.int64(), "sketch": pa.binary()})


def _mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes half of the output bits."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of all texts, and where each text's hashes begin and end."""
    split = pc.ascii_split_whitespace(texts)
    # Lower-cased only here, as Arrow's function garbles an array whose first offset isn't 0.
    coded = pc.ascii_lower(split.flatten()).dictionary_encode()
    hashed = np.fromiter(
        (xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary)
    )
    codes = np.asarray(coded.indices).astype(np.int64)
    bounds = np.asarray(split.offsets).astype(np.int64)
    filled = np.asarray(pc.binary_length(coded.dictionary)).astype(bool)[codes] if len(codes) else codes > 0
    bounds = np.append(0, np.cumsum(filled))[bounds - bounds[0]]
    word = hashed[codes[filled]]
    sizes = np.diff(bounds)
    grams = np.where(sizes >= words, sizes - words + 1, np.minimum(sizes, 1))
    ends = np.cumsum(grams)
    at = np.repeat(bounds[:-1] - (ends - grams), grams) + np.arange(int(grams.sum()))
    length = np.repeat(np.minimum(sizes, words), grams)
    out = _mix(length.astype(np.uint64), 1)
    for k in range(words):
        inside = k < length
        out[inside] = _mix(out[inside] + word[at[inside] + k])
    fresh = np.ones(len(out), bool)
    for a, b in zip((ends - grams).tolist(), ends.tolist(), strict=True):
        part = out[a:b]
        part.sort()
        fresh[a + 1 : b] = part[1:] != part[:-1]
    return out[fresh], np.append(0, np.cumsum(fresh))[np.append(0, ends)]


@cache
def band_starts() -> np.ndarray:
    starts = [1]
    while starts[-1] < 2**40:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND_GROWTH)))
    return np.array(starts)


@cache
def allocation(largest: int, percent: int, sets: int) -> tuple[int, int]:
    """Exact and one-deletion segments for a band whose largest sets have this many tokens."""
    differ = (100 - percent) * 2 * largest // (100 + percent)
    weight = differ + 1 + SPARE

    def cost(deletion: int) -> float:
        exact = weight - 2 * deletion
        tokens = largest / (exact + deletion)
        return (
            exact * (1 + sets * CHANCE**tokens)
            + deletion * (1 + tokens) * (1 + sets * CHANCE ** max(0.0, tokens - 1))
        )

    tried = sorted({round(weight // 2 * i / 16) for i in range(17)})
    deletion = min(tried, key=cost)
    return weight - 2 * deletion, deletion


def signatures(tokens: np.ndarray, bounds: np.ndarray, percent: int, sets: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all sets, and the set that each belongs to.

    A set signs in every band that holds sets up to the largest it can be similar to,
    so that two similar sets meet in the band of the larger one.  One so small that a single
    further token makes it too different signs nothing.
    """
    starts, sizes = band_starts(), np.diff(bounds)
    links = 100 * sizes >= percent * (sizes + 1)
    low = np.searchsorted(starts, sizes, "right") - 1
    high = np.searchsorted(starts, sizes * 100 // percent, "right") - 1
    found, owners = [], []
    for shift in range(int((high - low).max(initial=0)) + 1):
        chosen = np.flatnonzero((low + shift <= high) & links)
        band = low[chosen] + shift
        plan = np.array([allocation(int(starts[b + 1]) - 1, percent, sets) for b in band.tolist()], np.int64).reshape(-1, 2)
        exact, segments = plan[:, 0], plan.sum(axis=1)
        n = sizes[chosen]
        of = np.repeat(np.arange(len(chosen)), n)
        at = np.repeat(bounds[:-1][chosen] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
        token = tokens[at]
        base = np.cumsum(segments) - segments
        segment = (_mix(token, 2) >> np.uint64(11)).astype(np.int64) % segments[of]
        value = _mix(token, 3)
        total = np.zeros(int(segments.sum()), np.uint64)
        count = np.zeros(len(total), np.int64)
        np.add.at(total, base[of] + segment, value)
        np.add.at(count, base[of] + segment, 1)
        set_of = np.repeat(np.arange(len(chosen)), segments)
        number = np.arange(len(total)) - base[set_of]
        salt = _mix((band[set_of] * 2**32 + number).astype(np.uint64), 4)
        is_exact = number < exact[set_of]
        empty = np.bincount(set_of, is_exact & (count == 0), len(chosen))
        signs = (count > 0) | ~is_exact | (empty[set_of] > SPARE)
        found.append(_mix(total + salt)[signs])
        owners.append(chosen[set_of[signs]])
        less = segment >= exact[of]  # subsets without one token
        place = (base[of] + segment)[less]
        found.append(_mix(total[place] - value[less] + salt[place]))
        owners.append(chosen[of[less]])
    return np.concatenate(found), np.concatenate(owners)


def sketches(tokens: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """For each set a bit per slot that an odd number of its tokens is hashed to.

    There are up to twice as many slots as tokens, a power of two, and 64 at least.
    """
    sizes = np.diff(bounds)
    slots = 2 ** np.ceil(np.log2(np.maximum(64, sizes))).astype(np.int64)
    starts = np.append(0, np.cumsum(slots))
    slot = _mix(tokens, 7).view(np.int64) & np.repeat(slots - 1, sizes)
    odd = np.bincount(np.repeat(starts[:-1], sizes) + slot, minlength=starts[-1]) & 1
    bits = np.packbits(odd.astype(np.uint8), bitorder="little")
    offsets = (starts // 8).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(bits)])


def canopies(sizes: np.ndarray, sketched: list[bytes], percent: int) -> Iterator[tuple[np.ndarray, int]]:
    """Positions of sets that may be connected by links, each time with one they are joined to.

    Sets differ in at least as many tokens as their sketches in bits.  Those that may link
    with the first one are joined to it, and so is whatever may link with one of them; they
    need no further look.
    """
    width = min(map(len, sketched)) // 8
    words = [np.frombuffer(x, np.uint64) for x in sketched]  # a longer sketch folds onto a shorter one
    folded = [np.bitwise_xor.reduce(x.reshape(-1, width), axis=0) for x in words]
    bits = np.stack(folded, axis=1)  # a column for each set, which is quick to compare

    def may_link(one: int, others: np.ndarray, columns: np.ndarray) -> np.ndarray:
        apart = np.bitwise_count(columns ^ folded[one][:, None]).sum(axis=0, dtype=np.int32)
        return (100 + percent) * apart <= (100 - percent) * (sizes[others] + sizes[one])

    left = np.arange(len(sizes))
    while len(left) > 1:
        first, left, bits = int(left[0]), left[1:], bits[:, 1:]
        close = may_link(first, left, bits)
        if not close.any():
            continue
        near, left, bits = [left[close]], left[~close], bits[:, ~close]
        others, columns = left, bits
        for one in near[0].tolist():
            onward = may_link(one, others, columns)
            if onward.any():
                near.append(others[onward])
                others, columns = others[~onward], columns[:, ~onward]
        yield np.concatenate(near), first


def features(text: Column, words: int) -> Column:
    """Set size, two hashes of the whole set, and its sketch."""

    def work(texts: pa.Array) -> pa.Array:
        tokens, bounds = ngram_sets(texts, words)
        sums = [np.append(np.uint64(0), np.cumsum(_mix(tokens, s))) for s in (5, 6)]
        keys = [(x[bounds[1:]] - x[bounds[:-1]]).view(np.int64) for x in sums]
        columns = [pa.array(np.diff(bounds)), *map(pa.array, keys), sketches(tokens, bounds)]
        return pa.StructArray.from_arrays(columns, names=["n", "key1", "key2", "sketch"])

    @F.arrow_udf(FEATURES)
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return by_slices(work, batches, FEATURES_ARROW, SMALL_SLICE_BYTES)

    return of_batches(text)


def text_signatures(text: Column, words: int, percent: int, sets: int) -> Column:
    """The signatures of a text's set."""

    def work(texts: pa.Array) -> pa.Array:
        found, owner = signatures(*ngram_sets(texts, words), percent, sets)
        order = np.argsort(owner, kind="stable")
        cuts = np.append(0, np.cumsum(np.bincount(owner, minlength=len(texts))))
        return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(found[order].view(np.int64)))

    @F.arrow_udf("array<bigint>")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return by_slices(work, batches, pa.list_(pa.int64()), SMALL_SLICE_BYTES)

    # Or Spark would move joins on the result before it, and so shuffle texts.
    return of_batches.asNondeterministic()(text)


def linked(texts: pa.Array, words: int, percent: int) -> np.ndarray:
    """For each text the first text that it is connected to by links among these texts."""
    tokens, bounds = ngram_sets(texts, words)
    sizes, n = np.diff(bounds), len(texts)
    _, column, times = np.unique(tokens, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes)
    shared = times > 1
    column = (np.cumsum(shared) - 1)[column[keep := shared[column]]]
    row = row[keep]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.float32)
    width = int(column[-1]) + 1 if len(column) else 0
    for start in range(0, width, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
        part = np.zeros((n, min(COLUMNS_AT_ONCE, width - start)), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        common += part @ part.T
    near = np.zeros((n, n), bool)
    for a in range(0, n, ROWS_AT_ONCE):
        some, own = common[a : a + ROWS_AT_ONCE], sizes[a : a + ROWS_AT_ONCE, None]
        near[a : a + ROWS_AT_ONCE] = (100 * some >= percent * (own + sizes - some)) & (own > 0)
    first = np.full(n, -1)
    for i in range(n):
        if first[i] < 0:
            first[i] = i
            edge = np.array([i])
            while len(edge):
                edge = np.flatnonzero(near[edge].any(axis=0) & (first < 0))
                first[edge] = i
    return first


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows with equal keys together; they come sorted by key, but may span batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = np.asarray(batch[key])
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a == b:
                continue
            if held and last != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            last = keys[a]
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _verify(words: int, percent: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, "task"):
            nodes = np.asarray(group["node"])
            order = np.argsort(nodes, kind="stable")
            texts = group["text"].combine_chunks().take(pa.array(order))
            first = nodes[order][linked(texts, words, percent)]
            new = first != nodes[order]
            yield pa.RecordBatch.from_pydict({"a": nodes[order][new], "b": first[new]})

    return links


def _part(percent: int):
    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, "task"):
            nodes = np.asarray(group["node"])
            for near, first in canopies(np.asarray(group["n"]), group["sketch"].to_pylist(), percent):
                yield pa.RecordBatch.from_pydict({"a": nodes[near], "b": np.full(len(near), nodes[first])})

    return candidates


def _in_blocks(rows: DataFrame, group: str, sets: str, size: int) -> DataFrame:
    """The nodes of each group, dealt into tasks of two blocks of about ``size``, so that any two meet."""
    blocks = rows.withColumn("blocks", F.ceil(F.col(sets) / F.lit(size)))
    blocks = blocks.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    other = F.explode(F.expr("filter(sequence(0L, blocks - 1), x -> blocks = 1 or x <> block)")).alias("other")
    task = F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")).alias("task")
    return blocks.select("node", group, "block", other).select("node", task)


def jaccard_components(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    Two texts link if their sets of word n-grams have a Jaccard similarity of at least
    ``percent`` / 100; component_id is the smallest doc_id reachable by links.  ASCII
    letters are lower-cased.  A shorter text is one n-gram as a whole; a null text or
    one without words has an empty set and links with nothing.  Other columns are not
    read.  An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    sets = docs.select("doc_id", features(F.col("text"), words).alias("f")).select("doc_id", "f.*").checkpoint()
    key = ["n", "key1", "key2"]
    equal = sets.where("n > 0").groupBy(key).agg(F.min("doc_id").alias("node"))
    equal = equal.checkpoint()
    one_each = equal.select(F.col("node").alias("doc_id"))
    nodes = sets.join(one_each, "doc_id", "left_semi")
    copies = sets.where("n > 0").select("doc_id").join(one_each, "doc_id", "left_anti")
    # Worked out only now, from the texts, so that no stored table has to hold them.
    found = text_signatures(F.col("text"), words, percent, max(1, sets.count()))
    signing = docs.where("doc_id is not null")
    every = by_ids(signing, copies, "left_anti", lambda rows: rows.select("doc_id", found.alias("signatures")))
    signed = every.select(F.col("doc_id").alias("node"), F.explode("signatures").alias("signature"))
    # Dealt once for both uses below; the filter, which each join implies, keeps them alike.
    signed = signed.where("signature is not null").repartition("signature")
    members = [F.min("node").alias("pivot"), F.max("node").alias("last"), F.count("*").alias("sets"), F.bit_xor(F.xxhash64("node")).alias("all")]
    groups = signed.groupBy("signature").agg(*members).where("pivot < last")
    # Many signatures have the same sets, such as those of two near copies: one will do.
    groups = groups.groupBy("pivot", "last", "sets", "all").agg(F.min("signature").alias("signature"))
    shared = signed.join(groups.select("signature", "sets"), "signature").checkpoint()
    sketches_of = nodes.select(F.col("doc_id").alias("node"), "n", "sketch")
    sketched = _in_blocks(shared, "signature", "sets", GROUP).join(sketches_of, "node")
    # In order of nodes, so that groups with the same copies join them to the same ones.
    dealt = sketched.repartition("task").sortWithinPartitions("task", "node")
    families = components(dealt.mapInArrow(_part(percent), "a bigint, b bigint"))
    size = families.groupBy("component").agg(F.count("*").alias("sets"))
    tasks = _in_blocks(families.join(size, "component"), "component", "sets", BLOCK)
    in_families = by_ids(docs, families.select(F.col("node").alias("doc_id")), "left_semi")
    texts = tasks.join(in_families.withColumnRenamed("doc_id", "node"), "node")
    dealt = texts.repartition("task").sortWithinPartitions("task")
    links = dealt.mapInArrow(_verify(words, percent), "a bigint, b bigint")
    joined = components(links).withColumnRenamed("component", "component_id")
    of_set = equal.join(joined, "node", "left").select(*key, F.coalesce("component_id", "node").alias("component_id"))
    result = sets.drop("sketch").join(of_set, key, "left")
    return result.select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
