"""SimHash document fingerprints, in Spark expressions only.

Terms are runs of five words.  Every occurrence of a term votes on each of 64 bits by
its hash, so a term weighs as often as it occurs.  Votes are counted two bits to a
number and added up before anything is shuffled, whatever a text's length.  Permuted
block tables then find all fingerprints within a Hamming radius.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.expressions import bind, run_hashes, words

BITS = 64
HALF = BITS // 2
LANES = 0x0000000100000001


def terms(text: Column, length: int = 5) -> Column:
    """Hashes of a text's runs of words; a shorter text is one run, one without words has none."""

    def runs(found: Column) -> Column:
        none = F.array().cast("array<bigint>")
        return F.when(F.size(found) > 0, run_hashes(found, length)).otherwise(none)

    return bind(words(text), runs)


def fingerprints(texts: DataFrame, keys: list[str], length: int = 5, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per key with its ``fingerprint`` (bigint) and ``n_terms``.

    texts: the key columns and ``text``; other columns are not read, but for those in
    ``carry``, numbers that are handed on.  A null text or one without words has no terms and
    fingerprint 0.  Rows of one key count as one text.
    """
    votes = texts.select(*keys, *carry, F.explode_outer(terms(F.col("text"), length)).alias("term"))
    lanes = [
        F.sum(F.shiftrightunsigned("term", k).bitwiseAND(F.lit(LANES))).alias(f"votes{k}") for k in range(HALF)
    ]
    counted = votes.groupBy(*keys).agg(F.count("term").alias("n_terms"), *[F.max(c).alias(c) for c in carry], *lanes)
    low = lambda k: F.col(f"votes{k}").bitwiseAND(F.lit(0xFFFFFFFF))
    high = lambda k: F.shiftrightunsigned(f"votes{k}", HALF)
    bit = lambda votes, k: F.when(votes * 2 > F.col("n_terms"), F.lit(1 << k if k < 63 else -(1 << 63))).otherwise(0)
    bits = [bit(low(k), k) for k in range(HALF)] + [bit(high(k), k + HALF) for k in range(HALF)]
    whole = reduce(lambda a, b: a.bitwiseOR(b), [b.cast("bigint") for b in bits])
    return counted.select(*keys, "n_terms", whole.alias("fingerprint"), *carry)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def as_text(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def _tables(fingerprint: Column, radius: int) -> Column:
    """The keys of the block tables: in one of radius + 1 blocks, near fingerprints are equal."""
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    block = lambda a, b: F.shiftrightunsigned(F.shiftleft(fingerprint, BITS - b), BITS - b + a)
    return F.array(
        *[F.struct(F.lit(i).alias("table"), block(a, b).alias("block")) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
    )


def within_radius(queries: DataFrame, stored: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of a query's and a stored fingerprint that differ in at most ``radius`` bits.

    Both tables have a column ``fingerprint``; the result has ``query``, ``fingerprint`` and
    ``distance``, each pair of different values once.  Equal fingerprints are looked up
    as one, so copies don't multiply; join the result with the tables to reach documents.
    """
    if not 0 <= radius < BITS:
        raise ValueError("radius must be 0 to 63")
    keyed = lambda df, name: (
        df.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        .select(name, F.explode(_tables(F.col(name), radius)).alias("key"))
    )
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint")))
    pairs = keyed(queries, "query").join(keyed(stored, "fingerprint"), "key")
    return pairs.select("query", "fingerprint", distance.alias("distance")).where(f"distance <= {radius}").distinct()
