"""Removal of personal data, with terms that give it away.

Base rules find e-mail addresses, IP addresses, card and phone numbers.  Around each of
them the corpus is searched for terms that disclose it: a term's point-wise mutual
information with the entity, from its occurrences in the whole corpus, is compared with
all the information that the entity itself carries.  Terms above the threshold are
masked wherever they stand, in whole texts and also where the entity is not named.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.batches import by_slices, slices

#: An address is found at its @, from which the name before it is read backwards.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NAME_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")
KINDS = ("email", "ip", "card", "phone")
TERM = "term"
ALL_WORDS = "*"
#: Words on either side of an entity that may give it away, and how far they are looked for.
NEAR_WORDS, NEAR_CHARACTERS = 5, 120

#: Bits of the filter that picks words to look up among the disclosing terms.
FILTER_BITS = 1 << 24

SPANS = "array<struct<kind:string,start:int,end:int,entity:string,terms:array<string>>>"
SPANS_ARROW = pa.list_(
    pa.struct(
        {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "entity": pa.string(), "terms": pa.list_(pa.string())}
    )
)


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of base entities, by kind and place.

    Matches of one kind don't overlap; a match that fails its check is passed over.
    """
    found, last = [], 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > last and text[start - 1] in NAME_CHARACTERS:
            start -= 1
        if start < match.start():
            last = match.end()
            found.append(("email", start, last))
    for match in IP.finditer(text):
        if all(len(part) < 4 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in match[0].split("."))):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append(("phone", *match.span()))
    return found


def _around(text: str, start: int, end: int) -> list[tuple[str, int, int]]:
    """Words near an entity, not those cut off by the edge of the search."""
    low, high = max(0, start - NEAR_CHARACTERS), min(len(text), end + NEAR_CHARACTERS)
    before = [m for m in WORD.finditer(text, low, start) if m.start() > low or not low]
    after = [m for m in WORD.finditer(text, end, high) if m.end() < high or high == len(text)]
    return [(m[0].lower(), *m.span()) for m in before[-NEAR_WORDS:] + after[:NEAR_WORDS]]


def entities(text: Column) -> Column:
    """Base entities of a text with the words around each; a null text has none."""

    def of_text(text: str) -> list[dict]:
        rows, spans = [], base_spans(text)
        taken = [(a, b) for _, a, b in spans]
        for kind, start, end in spans:
            near = [t for t in _around(text, start, end) if not any(t[1] < b and a < t[2] for a, b in taken)]
            rows.append(
                {"kind": kind, "start": start, "end": end, "entity": text[start:end],
                 "terms": [t[0] for t in near]}
            )
        return rows

    @F.arrow_udf(SPANS)
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = lambda texts: pa.array([of_text(t) for t in texts.to_pylist()], SPANS_ARROW)
        return by_slices(work, batches, SPANS_ARROW)

    return of_batches(text)


def word_counts(docs: DataFrame) -> DataFrame:
    """(term, occurrences) over all texts; counted in each task before anything is shuffled.

    The term ``ALL_WORDS`` stands for all of them together.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                tokens = pc.value_counts(pc.split_pattern(texts, " ").flatten())
                total: Counter[str] = Counter()
                for token, n in zip(tokens.field(0).to_pylist(), tokens.field(1).to_pylist(), strict=True):
                    for word in WORD.findall(token):
                        total[word.lower()] += n
                total[ALL_WORDS] = sum(total.values())
                yield pa.RecordBatch.from_pydict({"term": list(total), "occurrences": list(total.values())})

    partial = docs.select("text").mapInArrow(count, "term string, occurrences bigint")
    return partial.groupBy("term").agg(F.sum("occurrences").alias("occurrences"))


def disclosing_terms(found: DataFrame, docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(term) of all terms that disclose an entity.

    found: doc_id and ``entities``.  A term discloses an entity if their mutual information,
    from the term's occurrences next to it and in all of ``docs``, is at least ``threshold``
    of the information that the entity itself has.  One more occurrence away from the entity
    is assumed than was seen, so that a term seen once is no certain sign.
    """
    near = found.select(F.explode("entities").alias("e")).select("e.kind", "e.entity", "e.terms")
    pairs = near.select("kind", "entity", F.explode("terms").alias("term"))
    together = pairs.groupBy("kind", "entity", "term").agg(F.count("*").alias("together"))
    all_words = docs.sparkSession.range(1).select(F.lit(ALL_WORDS).alias("term"))
    wanted = pairs.select("term").distinct().unionByName(all_words)
    counts = word_counts(docs).join(wanted, "term").checkpoint()
    seen = near.groupBy("kind", "entity").agg((F.count("*") * 2 * NEAR_WORDS).alias("places"))
    total = counts.where(F.col("term") == ALL_WORDS).agg(F.sum("occurrences").alias("total"))
    of_entity = -F.log2(F.least(F.lit(0.5), F.col("places") / F.col("total")))
    left_open = -F.log2(F.least(F.lit(1.0), F.col("together") / (F.col("occurrences") + 1)))
    known = together.join(counts, "term").join(seen, ["kind", "entity"]).crossJoin(F.broadcast(total))
    return known.where((of_entity - left_open) / of_entity >= threshold).select("term").distinct()


def _term_filter(terms: DataFrame) -> bytes:
    """A bit for each hash of a term; its size doesn't depend on how many there are."""
    slot = terms.select((F.crc32("term") % FILTER_BITS).alias("slot"))
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    found = slot.groupBy(F.expr("slot div 64").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, "<i8")
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits.tobytes()


def places(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(doc_id, start, end) of every occurrence of the terms in whole texts, in any case.

    Tasks pass on only words whose hash is that of a term; a join then tells which are one.
    """
    bits = _term_filter(terms)

    def listed(word: str) -> bool:
        slot = zlib.crc32(word.encode("utf-8", "replace")) % FILTER_BITS
        return bool(bits[slot >> 3] >> (slot & 7) & 1)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in slices(batch["text"]):
                ids = batch["doc_id"].slice(row, len(texts))
                row += len(texts)
                tokens = pc.split_pattern(texts, " ")
                coded = tokens.flatten().dictionary_encode()
                words = {}
                for code, token in enumerate(coded.dictionary.to_pylist()):
                    found = [(w, *m.span()) for m in WORD.finditer(token) if listed(w := m[0].lower())]
                    if found:
                        words[code] = found
                codes = coded.indices.to_numpy()
                chosen = np.zeros(len(coded.dictionary), bool)
                chosen[list(words)] = True
                # A text begins anew where its first token does; each token is followed by a space.
                sizes = pc.utf8_length(coded.dictionary).to_numpy(zero_copy_only=False)[codes] + 1
                begins = np.append(0, np.cumsum(sizes, dtype=np.int64))
                firsts = np.append(0, np.cumsum(pc.list_value_length(tokens).to_numpy(zero_copy_only=False)))
                at = np.flatnonzero(chosen[codes])
                owners = np.searchsorted(firsts, at, "right") - 1
                starts = begins[at] - begins[firsts[owners]]
                rows = [
                    (owner, word, start + a, start + b)
                    for owner, start, code in zip(owners.tolist(), starts.tolist(), codes[at].tolist(), strict=True)
                    for word, a, b in words[code]
                ]
                if rows:
                    owner, term, start, end = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(owner)), pa.array(term), pa.array(start, pa.int32()), pa.array(end, pa.int32())],
                        ["doc_id", "term", "start", "end"],
                    )

    kind = docs.schema["doc_id"].dataType.simpleString()
    seen = docs.select("doc_id", "text").mapInArrow(look_up, f"doc_id {kind}, term string, start int, end int")
    return seen.join(terms, "term").select("doc_id", "start", "end")


def find(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id and ``spans`` of every row: array of kind, start and end, by kind and start.

    docs: doc_id and text; others are not read.  Offsets count code points, ends are
    exclusive.  Kinds are email, ip, card and phone, then term for what discloses one of
    them anywhere in ``docs``; a term can lie within a span of another kind.  A null or
    empty text has no spans.
    """
    docs = docs.select("doc_id", "text")
    found = docs.select("doc_id", entities(F.col("text")).alias("entities")).checkpoint()
    telling = disclosing_terms(found, docs, threshold).checkpoint()
    span = F.struct(F.lit(TERM).alias("kind"), "start", "end")
    terms = places(docs, telling).groupBy("doc_id").agg(F.sort_array(F.collect_list(span)).alias("telling"))
    base = F.transform("entities", lambda e: F.struct(e["kind"].alias("kind"), e["start"].alias("start"), e["end"].alias("end")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return found.join(terms, "doc_id", "left").select(
        "doc_id", F.concat(base, F.coalesce("telling", none)).alias("spans")
    )


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), lists.to_pylist(), strict=True):
            parts, at = [], 0
            for span in sorted(found or (), key=lambda s: (s["start"], -s["end"])):
                if span["start"] >= at:
                    parts += [text[at : span["start"]], f"[{span['kind'].upper()}]"]
                at = max(at, span["end"])
            out.append(text if not parts else "".join(parts) + text[at:])
        return pa.array(out, pa.string())

    return masked(text, spans)
