"""Line de-duplication, source divergence and conversation repair against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reviewlens.llm.conversation_repair import PIECE, cheapest_edits, repair
from reviewlens.llm.line_dedup import kept_text, repeated_lines
from reviewlens.llm.source_divergence import source_divergence
from reviewlens.session import prepare

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(autouse=True)
def ready(spark):
    prepare(spark)


# ---- lines ----


def plain_lines(docs, chars, documents):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    held = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            held[key(line)].add(-(2**63) if doc is None else doc)
    found = []
    for doc, text in docs:
        lines, own = (text or "").split("\n"), -(2**63) if doc is None else doc
        gone = [len(key(x)) >= chars and len(held[key(x)]) >= documents and max(held[key(x)]) != own for x in lines]
        found.append((doc, len(lines), sum(gone), "\n".join(x for x, g in zip(lines, gone, strict=True) if not g)))
    return sorted(found, key=repr)


def test_repeated_lines_equal_a_plain_version(spark):
    rng = random.Random(5)
    pool = [f"Ä passage number {i} that several texts share" for i in range(12)]
    style = [str, str.upper, lambda x: f"\t {x} \r", lambda x: x + " more"]
    docs = [(i, "\n".join(rng.choice(style)(rng.choice(pool)) for _ in range(rng.randrange(9)))) for i in range(60)]
    hot = [(100 + i, f"{pool[0]}\n\n{pool[0]}\nown line {i}") for i in range(400)]
    odd = [(None, pool[0]), (700, None), (701, ""), (702, "\n\n"), (703, "x" * 100_000 + "\n" + pool[1]), docs[3], docs[3]]
    rows = docs + hot + odd
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(7).withColumn("line", F.lit("extra"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        found = repeated_lines(table, chars=20, documents=5)
        got = found.select("doc_id", "n_lines", "n_dropped", kept_text(F.col("text"), F.col("keep"))).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got), key=repr) == plain_lines(rows, 20, 5)
    assert "line" in found.columns


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string")
    assert repeated_lines(empty).collect() == []
    assert source_divergence(empty).collect() == []


# ---- sources ----


def plain_divergence(docs, documents, top):
    count, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        count[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    found = []
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= documents]

        def prices(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        sources = [s for of, s in count if of == lang]
        price = {s: prices(count[lang, s]) for s in sources}
        whole = prices(sum((count[lang, s] for s in sources), Counter()))
        for s in sources:
            apart = [(sum(abs(price[s][t] - price[o][t]) for t in kept), o) for o in sources if o != s]
            over = [(price[s][t] - whole[t], t) for t in kept if count[lang, s][t] and price[s][t] > whole[t]]
            for part, values, most in (("pair", apart, None), ("term", over, top)):
                values = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:most]
                found += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(values, 1)]
    return sorted(found)


def test_divergence_equals_a_plain_version(spark):
    rng = random.Random(6)
    words = [f"{a}{b}" for a in ("Ta", "ré", "ko", "мир", "x") for b in "abcdefghijklmnopqrstuvwxyz" * 3]
    docs = [
        (rng.choice(["en", "de", None]), f"s{int(rng.paretovariate(0.6)) % 45}", " ".join(rng.choices(words, k=rng.randrange(60))) + "1,")
        for _ in range(700)
    ]
    docs += [("en", "empty", None), ("en", None, " .. "), ("zz", "a", ""), ("zz", "b", "once"), docs[0], docs[0]]
    table = spark.createDataFrame(docs, "lang string, source string, text string").withColumn("term", F.lit(1))
    got = source_divergence(table.repartition(5), documents=4, top=7).collect()
    assert sorted(map(tuple, got)) == plain_divergence(docs, 4, 7)


# ---- conversations ----


def plain_edits(codes):
    """Least (cost, edits) by going through the turns with the best way to each state."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}

    def with_inserts(best):
        for _ in range(3):
            for state, (cost, edits) in list(best.items()):
                new = (cost + 2, edits + "I")
                best[follows[state]] = min(best.get(follows[state], new), new)
        return best

    best = with_inserts({"": (0, "")})
    for code in codes:
        ways = defaultdict(list)
        for state, (cost, edits) in best.items():
            ways[state].append((cost + 3, edits + "D"))
            if code != "x":
                more, initial = int(code.isupper()), code.lower()
                ways[follows[state]].append((cost + 2 + more, edits + "R"))
                if initial == follows[state] or (initial == "s" and not state):
                    ways[initial].append((cost + more, edits + "K"))
        best = with_inserts({state: min(found) for state, found in ways.items()})
    return min(best[state] for state in ("", "a") if state in best)


def test_cheapest_edits_equal_a_plain_version():
    rng = random.Random(7)
    for length in [*range(7)] * 60 + [PIECE, PIECE + 1, 3 * PIECE + 5] * 20:
        codes = "".join(rng.choices("suaoxSUAO", [1, 6, 6, 1, 2, 1, 2, 2, 1], k=length))
        assert cheapest_edits(codes) == plain_edits(codes), codes


def test_repair_of_made_up_conversations(spark):
    # Turns made up for the test.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 4, "user", "Two"), (2, 5, "assistant", " "),
        (3, None, None, None),
        (None, 7, "assistant", "Yes!"),
    ]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("cost", F.lit("extra"))
    found = {r["conv_id"]: r for r in repair(table.repartition(3)).collect()}
    counts = lambda key: tuple(found[key][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    assert counts(1) == (0, 0, 0, 0, 0, 0, "KKK")
    assert counts(2) == (3, 1, 1, 1, 2, 9, "KDRD")
    assert [tuple(t) for t in found[2]["repaired"]] == [("user", "One."), ("assistant", "Two")]
    assert counts(3) == (0, 1, 0, 0, 0, 3, "D") and found[3]["repaired"] == []
    assert counts(None) == (0, 0, 0, 0, 0, 2, "IK")
    assert repair(table.limit(0)).collect() == []


def test_a_very_long_conversation(spark):
    turns = spark.range(20_001).selectExpr(
        "1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text"
    )
    row = repair(turns).first()
    assert (row["cost"], len(row["audit"]), len(row["repaired"])) == (2, 20_002, 20_002)
