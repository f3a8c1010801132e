"""How far the sources of a language differ in their use of words, in exact arithmetic.

The price of a term in a group depends only on how often it occurs there.  So for two
groups it is enough to know how many terms have each pair of counts.  With one indicator
column for each group and count, the product of that 0/1 matrix with its transpose holds
all these joint tables at once.  Products are worked out in blocks of terms and groups of
bounded size, priced in whole numbers, and added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.batches import slices

#: Terms and groups in one block; hashes deal them, so that a block may hold a few more.
TERM_BLOCK, GROUP_BLOCK = 256, 32
#: Added to every count, and the whole number that stands for a share of 1.
SMOOTHING, UNIT = 5, 1_000_000_000
#: All bytes but ASCII letters and those of other characters become spaces.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_COUNTS = "lang string, source string, term string, count bigint, docs bigint"
_DIVERGENCE = "lang string, source string, other string, value bigint"


def _terms(texts: pa.LargeStringArray) -> pa.ListArray:
    """Runs of ASCII letters and non-ASCII characters, ASCII letters lower-cased."""
    _, offsets, data = texts.buffers()
    spaced = pa.py_buffer((data.to_pybytes() if data else b"").translate(_LETTERS))
    same = pa.LargeStringArray.from_buffers(len(texts), offsets, spaced, offset=texts.offset)
    return pc.ascii_split_whitespace(same)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term by language and source, for a slice of texts."""
    for batch in batches:
        start = 0
        for texts in slices(batch["text"]):
            part = batch.slice(start, len(texts))
            start += len(texts)
            groups = pa.StructArray.from_arrays([part["lang"], part["source"]], ["lang", "source"]).to_pylist()
            known = {pair: i for i, pair in enumerate(dict.fromkeys((g["lang"], g["source"]) for g in groups))}
            group = np.array([known[g["lang"], g["source"]] for g in groups], np.int64)
            split = _terms(pa.concat_arrays([texts]))
            coded = split.flatten().dictionary_encode()
            width = len(coded.dictionary)
            if not width:
                continue
            text = np.repeat(np.arange(len(texts)), np.diff(np.asarray(split.offsets)))
            in_text, times = np.unique(text * width + np.asarray(coded.indices), return_counts=True)
            of_group, place = np.unique(group[in_text // width] * width + in_text % width, return_inverse=True)
            terms = coded.dictionary.take(pa.array(of_group % width)).cast(pa.string())
            pairs, of = list(known), (of_group // width).tolist()
            counted = pa.RecordBatch.from_pydict(
                {
                    "lang": pa.array([pairs[i][0] for i in of], pa.string()),
                    "source": pa.array([pairs[i][1] for i in of], pa.string()),
                    "term": terms,
                    "count": np.bincount(place, times).astype(np.int64),
                    "docs": np.bincount(place).astype(np.int64),
                }
            )
            # Edge spaces of a text leave an empty term.
            yield counted.filter(pc.not_equal(counted["term"], ""))


def _price(count: str, total: str) -> Column:
    """The smoothed share of a count among all counts of a group, in units, rounded down, plus 1."""
    share = f"cast({count} + {SMOOTHING} as decimal(28,0)) * {UNIT} div nullif({total} + {SMOOTHING} * terms, 0)"
    return F.coalesce(1 + F.expr(share), F.lit(0))


def _divergence(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Summed price differences of all groups of one block to those of another.

    The rows are the terms of a block with their price in a group.  A row without a term
    gives the price of the terms that the group lacks.
    """
    lang, _, row_block, column_block = key
    names = table["source"].combine_chunks().dictionary_encode()
    source, term = np.asarray(names.indices), table["term"].combine_chunks()
    price, block = table["price"].to_numpy(), table["block"].to_numpy()
    used = np.asarray(term.is_valid())
    coded = term.dictionary_encode()
    place = np.asarray(coded.indices.fill_null(0))
    terms = len(coded.dictionary)

    def indicators(head: int) -> tuple[np.ndarray, np.ndarray]:
        """The price levels of a group, and for each a column that tells which terms have it."""
        own = used & (source == source[head])
        of_term = np.full(terms, price[head])
        of_term[place[own]] = price[own]
        levels, level = np.unique(of_term, return_inverse=True)
        return levels, (level[:, None] == np.arange(len(levels))).astype(np.float32)

    right = np.flatnonzero(~used & (block == column_block.as_py()))
    columns = [indicators(head) for head in right]
    of_column = np.repeat(np.arange(len(right)), [len(levels) for levels, _ in columns])
    there = np.concatenate([levels for levels, _ in columns])
    ones = np.concatenate([found for _, found in columns], axis=1)
    parts = []
    for head in np.flatnonzero(~used & (block == row_block.as_py())):
        here, own = indicators(head)
        joint = own.T @ ones  # how many terms have this price here and that price there
        a, b = np.nonzero(joint)
        sums = np.zeros(len(right), np.int64)
        np.add.at(sums, of_column[b], joint[a, b].astype(np.int64) * np.abs(here[a] - there[b]))
        others = source[right] != source[head]
        pick = lambda codes: names.dictionary.take(pa.array(codes))
        named = [pa.repeat(lang, int(others.sum())), pick(np.full(others.sum(), source[head])), pick(source[right][others])]
        parts.append(pa.table([*named, pa.array(sums[others])], ["lang", "source", "other", "value"]))
    return pa.concat_tables(parts)


def _ranked(values: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(docs: DataFrame, documents: int = 30, top: int = 50) -> DataFrame:
    """Per language and source: its distance to each other source, and its overused terms.

    A language's terms are those in at least ``documents`` of its documents.  A term's
    price in a group is its smoothed share there.  Rows of part ``pair`` have another
    source as item and as value all differences in price, summed; rows of part ``term``
    have one of the ``top`` terms that the source uses more than its language as a whole.
    Ranks count from 1 by falling value, then by item.

    Null texts, languages and sources are empty strings; repeated rows count each time.  A
    source without terms still has its distances.  An empty table gives an empty result.
    Columns other than lang, source and text are not read.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    group = ["lang", "source"]
    # Dealt once by language and term for both sums.  However common a term is, a slice of
    # texts has one row for it and each source, so no term outweighs others by much.
    dealt = docs.mapInArrow(_count, _COUNTS).repartition("lang", "term")
    counts = dealt.groupBy(*group, "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    in_lang = Window.partitionBy("lang", "term")
    every = counts.withColumns({"docs": F.sum("docs").over(in_lang), "lang_count": F.sum("count").over(in_lang)})
    used = every.where(F.col("docs") >= documents).drop("docs").checkpoint()
    totals = used.groupBy(group).agg(F.sum("count").alias("total"))
    langs = used.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("count").alias("lang_total"))
    sources = docs.select(group).distinct()
    sizes = sources.groupBy("lang").agg(F.ceil(F.count("*") / GROUP_BLOCK).alias("blocks"))
    groups = sources.join(totals, group, "left").join(langs, "lang", "left").join(sizes, "lang")
    groups = groups.na.fill(0, ["total", "terms", "lang_total"]).withColumn("block", F.pmod(F.xxhash64("source"), "blocks"))
    groups = groups.withColumn("term_blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") / TERM_BLOCK))).checkpoint()

    priced = used.join(groups, group).withColumn("price", _price("count", "total"))
    over = priced.withColumn("value", F.col("price") - _price("lang_count", "lang_total")).where("value > 0")
    terms = _ranked(over.withColumnRenamed("term", "item"), "term").where(F.col("rank") <= top)

    each = F.explode(F.expr("sequence(0L, term_blocks - 1)"))
    lacking = groups.withColumn("count", F.lit(0)).withColumn("price", _price("count", "total"))
    lacking = lacking.withColumn("term", F.lit(None).cast("string")).withColumn("term_block", each)
    rows = priced.withColumn("term_block", F.pmod(F.xxhash64("term"), "term_blocks"))
    cells = rows.select(*(needed := [*group, "term", "price", "block", "blocks", "term_block"])).unionByName(lacking.select(needed))
    # Every block of groups meets every other, as rows and as columns of a product.
    meets = "transform(sequence(0L, blocks - 1), x -> struct(block as row_block, x as column_block))"
    met = "transform(filter(sequence(0L, blocks - 1), x -> x <> block), x -> struct(x as row_block, block as column_block))"
    tasks = cells.select("*", F.expr(f"inline(concat({meets}, {met}))"))
    products = tasks.groupBy("lang", "term_block", "row_block", "column_block").applyInArrow(_divergence, _DIVERGENCE)
    pairs = products.groupBy(*group, F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    return _ranked(pairs, "pair").unionByName(terms)
