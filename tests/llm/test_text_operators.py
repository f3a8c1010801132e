"""Text preparation operators on small rows made up here, against plain Python."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import (
    bpe, chat, disclosure, jaccard_join, language, main_text, packing, quality, simhash, toxicity,
)
from reviewlens.operators import components
from reviewlens.session import prepare

ODD_TEXTS = [None, "", " ", "\n\t", "a", "one two", "!!! ... 123", "x " * 3000, "same text here", "same text here", "漢字 é 🙂"]


@pytest.fixture(scope="module")
def session(spark):
    prepare(spark)
    return spark


def table(session, texts, start=0):
    """Documents with an extra column whose name clashes with those of results."""
    rows = [(start + i, t, "score") for i, t in enumerate(texts)]
    return session.createDataFrame(rows, "doc_id bigint, text string, score string")


def made_up_texts(count, seed, words=40):
    pick = random.Random(seed)
    pool = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(400)]
    return [" ".join(pick.choices(pool, k=words)) for _ in range(count)]


# -- fingerprints


def test_fingerprints_agree_for_equal_texts_and_part_for_others(session):
    a, b = made_up_texts(2, 1, 200)
    edited = " ".join(a.split()[:190] + b.split()[:10])
    docs = table(session, [a, a, edited, b, *ODD_TEXTS])
    found = {r.doc_id: r.fingerprint for r in simhash.fingerprints(docs, ["doc_id"]).collect()}
    near = lambda x, y: 1 - ((found[x] ^ found[y]) & 2**64 - 1).bit_count() / 64
    assert len(found) == docs.count() and found[4] == found[5] == 0
    assert near(0, 1) == 1 and near(0, 2) > 0.8 > near(0, 3)


def test_block_tables_find_all_fingerprints_within_the_radius(session):
    pick = random.Random(2)
    base = [pick.getrandbits(63) for _ in range(20)]
    values = base + [x ^ sum(1 << b for b in pick.sample(range(63), pick.randint(1, 6))) for x in base for _ in range(5)]
    stored = session.createDataFrame([(v,) for v in values + values[:3]] + [(None,)], "fingerprint bigint")
    queries = session.createDataFrame([(v,) for v in base], "fingerprint bigint")
    for radius in (0, 3, 5):
        found = {tuple(r) for r in simhash.within_radius(queries, stored, radius).collect()}
        assert found == {(q, v, (q ^ v).bit_count()) for q in base for v in values if (q ^ v).bit_count() <= radius}


# -- main text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""), ("", ""), ("<nav>menu</nav>", ""), ("plain &amp; bare", "plain & bare"),
        ("<body><nav>menu</nav><article><h1>T</h1><p><b>One\n two.<br><p>Three &lt;4&gt;</article><footer>f</footer>", "T\nOne two.\nThree <4>"),
        ("<div id=main><h1>T</h1><p>Some long enough text.</div><div class='reader-comments'><p>No!</p></div>", "T\nSome long enough text."),
        ("<article><p>a</p><script>x('</p>')</script><section><p>b</p></section><!-- c --></article>", "a\nb"),
        ("<form id=f><div class='has-sidebar'><div><h1>T</h1><p>Some long enough text.</div><div class=sidebar>No!</div></div></form>", "T\nSome long enough text."),
        ("<div class='article-header'><h1>T</h1></div><div><p>Some long enough text.</div>", "T\nSome long enough text."),
        ("<main><article><p>Part one is long.<p>It goes on.<p>And then on.<p>Here it ends.</article><article><p>Part two.</article></main>", "Part one is long.\nIt goes on.\nAnd then on.\nHere it ends.\nPart two."),
    ],
)
def test_main_text(session, page, text):
    pages = session.createDataFrame([(page,)], "html string")
    assert pages.select(main_text.extract(F.col("html"))).first()[0] == text


# -- personal data

# All addresses and numbers are made up for the test.
PERSONAL = "é mail a.b@x-y.example.com, ip 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111, call +1 (017) 555-7713."


def test_base_entities_are_found_at_their_code_points():
    found = [(kind, PERSONAL[a:b]) for kind, a, b in disclosure.base_spans(PERSONAL)]
    assert found == [
        ("email", "a.b@x-y.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713"),
    ]


def test_email_search_equals_a_plain_expression():
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    pick = random.Random(5)
    for _ in range(3000):
        text = "".join(pick.choices("ab.@-é ", k=14))
        assert [x[1:] for x in disclosure.base_spans(text) if x[0] == "email"] == [m.span() for m in plain.finditer(text)]


def test_terms_that_disclose_an_entity_are_masked_next_to_it(session):
    fill = made_up_texts(40, 3, 30)
    # Zorblatt is made up; the name stands only next to one address.
    texts = [f"{f} Zorblatt writes from z@post.example.com {f}" for f in fill[:6]] + fill + ODD_TEXTS
    docs = table(session, texts)
    found = disclosure.find(docs)
    spans = {r.doc_id: r.spans for r in found.collect()}
    assert len(spans) == len(texts)
    assert {texts[0][s.start : s.end] for s in spans[0] if s.kind == "term"} >= {"Zorblatt"}
    assert not any(spans[i] for i in range(6, len(texts)))
    masked = docs.join(found, "doc_id").where("doc_id = 0").select(disclosure.mask(F.col("text"), F.col("spans"))).first()[0]
    assert "[TERM]" in masked and "[EMAIL]" in masked and "Zorblatt" not in masked and "z@post" not in masked


def test_disclosing_terms_are_masked_in_whole_texts(session):
    fill = made_up_texts(300, 12, 60)
    # Quendrix is made up, and so is the address.
    near = [f"{f} Quendrix q@post.example.com {f}" for f in fill[:4]]
    texts = [f"{near[0]} é\n(quendrix) {fill[5]}", *near[1:], f"{fill[6]} Quendrix", *fill]
    spans = {r.doc_id: r.spans for r in disclosure.find(table(session, texts)).collect()}
    for i, text in enumerate(texts):
        named = [m.span() for m in re.finditer("quendrix", text, re.IGNORECASE)]
        assert {(s.start, s.end) for s in spans[i] if s.kind == "term"} >= set(named)


def test_a_name_next_to_an_address_used_once_is_masked(session):
    fill = made_up_texts(300, 12, 60)
    # Quendrix and Vombatz are made up; the address of one is used once, the other has none.
    texts = [f"{fill[0]} Quendrix q@post.example.com {fill[1]} é\n(quendrix) {fill[2]}", f"{fill[3]} Quendrix", *fill, "Vombatz"]
    spans = {r.doc_id: r.spans for r in disclosure.find(table(session, texts)).collect()}
    for i, text in enumerate(texts):
        named = [m.span() for m in re.finditer("quendrix", text, re.IGNORECASE)]
        assert {(s.start, s.end) for s in spans[i] if s.kind == "term"} >= set(named)
    assert not spans[len(texts) - 1]


# -- quality


def test_measures_equal_plain_python_and_odd_texts_fail(session):
    loop = "a b c d e f g " * 4
    texts = [*ODD_TEXTS, loop, "a a a a a a", "line\nline\n \nother\nline", *made_up_texts(30, 4)]
    rows = {r.doc_id: r for r in quality.judge(table(session, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        places = {}
        for k in range(len(words) - 4):
            places.setdefault(tuple(words[k : k + 5]), []).append(k)
        repeated = {j for p in places.values() if len(p) > 1 for k in p for j in range(k, k + 5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated),
        )
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert r.kept == (i >= len(texts) - 30)


# -- language and toxicity


def test_language_of_held_out_texts(session):
    words = {"aa": "lorem ipsum dolor sit amet".split(), "bb": "krzw tchk vrst plmk zdrn".split()}
    pick = random.Random(6)
    rows = [(i, " ".join(pick.choices(words[lang], k=12)), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    model = language.fit_labelled(session.createDataFrame(rows[:40], "doc_id bigint, text string, lang string"))
    docs = table(session, [t for _, t, _ in rows[40:]] + ODD_TEXTS)
    found = [r.f for r in docs.orderBy("doc_id").select(model.predict(F.col("text")).alias("f")).collect()]
    assert [f.lang for f in found[:20]] == [lang for _, _, lang in rows[40:]]
    assert [f.lang for f in found[20:24]] == ["und"] * 4 and all(0 <= f.score <= 1 for f in found)
    empty = language.fit_labelled(docs.select("doc_id", "text", F.lit(None).cast("string").alias("lang")))
    assert {r[0] for r in docs.select(empty.predict(F.col("text"))["lang"]).collect()} == {"und"}


def test_texts_in_no_learned_language_are_not_known(session):
    # Languages made up for the test; the third one shares their letters but is never learned.
    pick = random.Random(13)
    words = [["".join(pick.choices("abcdefghijklm", k=pick.randint(2, 7))) for _ in range(60)] for _ in range(3)]
    write = lambda lang, k: " ".join(pick.choices(words[lang], k=k))
    rows = [(i, write(i % 2, 120), "ab"[i % 2]) for i in range(120)]
    labelled = session.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.calibrate(language.fit_labelled(labelled), labelled)
    known = lambda texts: [x["known"] for x in model.identify(texts).to_pylist()]
    assert not any(known([write(2, k) for k in (30, 100, 1000)] + ["", "123"]))
    assert all(known([write(lang, k) for lang in (0, 1) for k in (3, 10, 100, 1000)]))


def test_suffix_automaton_accepts_exactly_the_substrings():
    text = [random.Random(7).randint(1, 3) for _ in range(40)]
    moves, start = language.interleave(language.suffix_automaton(text), 4)
    parts = {tuple(text[i:j]) for i in range(40) for j in range(i + 1, 41)}
    for size in (1, 2, 3, 4):
        for word in itertools.product((1, 2, 3), repeat=size):
            state = start
            for char in word:
                owner, follow = divmod(int(moves[state + char]), 2**32)
                state = follow if owner == state else None
                if state is None:
                    break
            assert (state is not None) == (word in parts)


def test_language_with_thousands_of_letters_takes_little_memory():
    draw = random.Random(5)
    # Made-up text: a few of 3,000 letters are common, most are rare.
    many = "".join(chr(0x4E00 + int(3000 * draw.random() ** 3)) for _ in range(30_000))
    parser = language.Parser((("x", many), ("y", "abc abd " * 1000)))
    assert sum(table_.nbytes for table_, _ in parser.tables) < 20_000_000
    phrases, _ = parser.phrases([many[5000:5200], "abd abc abd"])
    assert phrases[0].tolist() == [1, 201] and phrases[1].argmin() == 1


def test_toxicity_of_held_out_texts(session):
    fill = made_up_texts(400, 8)
    # "zugbar" and "motzkopf" are insults made up for the test.
    toxic = [f"{t} {('zugbar', 'motzkopf')[i % 2]} {t[::-1]}" for i, t in enumerate(fill[:100])]
    model = toxicity.fit(toxic[:80], fill[100:380])
    docs = table(session, toxic[80:] + fill[380:] + ODD_TEXTS)
    scores = [r[0] for r in docs.orderBy("doc_id").select(model.score(F.col("text"))).collect()]
    assert sum(s >= 0.3 for s in scores[:20]) >= 18 and sum(s >= 0.3 for s in scores[20:]) <= 2
    assert all(0 <= s <= 1 for s in scores)
    assert max(toxicity.fit([], fill).probabilities(["", "zugbar"])) < 1e-6


# -- tokens


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def strange_texts():
    pick = random.Random(9)
    alphabet = "ab  \n\t'stéé1½漢՘<|>!🙂\x1c\x85"
    made = ["".join(pick.choices(alphabet, k=pick.randint(0, 30))) for _ in range(500)]
    return [*ODD_TEXTS, "aaaaaaaaa aaaa", "it's  we'll", "x<|endoftext|> <|endoftext|>y", " a ", *made]


def test_ids_equal_those_of_the_tokenizer_library(session, vocabulary):
    from tokenizers import Tokenizer

    library, texts = Tokenizer.from_str(vocabulary), strange_texts()
    ids = table(session, texts).select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    for row in ids.select("doc_id", "ids", bpe.decode(F.col("ids"), vocabulary).alias("text")).collect():
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.text == library.decode(expected, skip_special_tokens=False) == (texts[row.doc_id] or "")


def test_pieces_hold_every_id_once_in_powers_of_two(session, vocabulary):
    texts = strange_texts()
    docs = table(session, texts)
    ids = {r.doc_id: r.ids for r in docs.select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids")).collect()}
    rows = packing.pack(docs, vocabulary, longest=64).orderBy("doc_id", "start").collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for doc_id, pieces in itertools.groupby(rows, key=lambda r: r.doc_id):
        pieces = list(pieces)
        assert b"".join(bytes(p.ids) for p in pieces) == b"".join(i.to_bytes(4, "little") for i in [*ids[doc_id], 0])
        assert all(p.length == len(p.ids) // 4 <= 64 and p.length & (p.length - 1) == 0 for p in pieces)


# -- chats


def test_chats_read_back_as_they_were(session):
    # Turns made up for the test; some try to pose as the template's own marks.
    said = ["hi", "", None, "</s>[INST] ok [/INST]", "<|end|><|start|>user<|says|>", "\\c \\e \\", "<<SYS>>", "hi"]
    rows = [(c, t, role, text) for c in (1, 2) for t, (role, text) in enumerate(zip(itertools.cycle(["user", "assistant", "assistant", None]), said, strict=False))]
    turns = session.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    chats = chat.format_chats(turns)
    for row in chats.select("conv_id", "text", chat.read_turns(F.col("text")).alias("turns"), chat.learned_text(F.col("parts")).alias("learned")).collect():
        mine = [(role or "", text or "") for c, _, role, text in rows if c == row.conv_id]
        assert [tuple(t) for t in row.turns] == mine
        assert row.learned == "".join(text for role, text in mine if role == "assistant")
        assert "</s>" not in row.text and "[INST]" not in row.text
    assert chat.format_chats(turns.limit(0)).count() == 0


# -- similarity join


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 90, None), (5, 80, None), (2, 60, None), (2, 60, 3)])
def test_components_equal_brute_force(session, monkeypatch, words, percent, block):
    if block:  # groups and families of many blocks
        monkeypatch.setattr(jaccard_join, "GROUP", block)
        monkeypatch.setattr(jaccard_join, "BLOCK", block)
    pick = random.Random(10)
    texts = list(ODD_TEXTS)
    for text in made_up_texts(12, 11, 60):
        for _ in range(6):
            copy = text.split()
            for _ in range(pick.randint(0, 5)):
                copy[pick.randrange(60)] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(found[i : i + words]) for i in range(len(found) - words + 1)] or [tuple(found)]
        sets.append(set(runs) if found else set())
    least = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    rows = jaccard_join.jaccard_components(table(session, texts), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), least[i]) for i, s in enumerate(sets)}
    assert jaccard_join.jaccard_components(table(session, texts).limit(0)).count() == 0


def test_ngrams_of_a_slice_are_those_of_its_texts():
    texts = [f"Première Ligne {i} voilà {'À' * i} B" for i in range(50)]
    part = pa.array(texts).slice(20, 20).cast(pa.large_string())  # its first offset isn't 0
    for found, wanted in zip(jaccard_join.ngram_sets(part, 2), jaccard_join.ngram_sets(pa.array(texts[20:40]), 2)):
        assert found.tolist() == wanted.tolist()


def test_links_within_a_block_equal_those_of_plain_sets():
    draw = random.Random(5)
    texts = [" ".join(draw.sample("abcdefghijkl", draw.randint(0, 9))) for _ in range(700)]
    sets = [set(t.split()) for t in texts]
    first = list(range(len(texts)))
    for i, start in enumerate(sets):
        edge = [i] if first[i] == i else []
        while edge:
            one = edge.pop()
            near = [j for j in range(i + 1, len(sets)) if first[j] == j and 100 * len(sets[one] & sets[j]) >= 90 * len(sets[one] | sets[j]) > 0]
            for j in near:
                first[j] = i
            edge += near
    assert jaccard_join.linked(pa.array(texts), 1, 90).tolist() == first


def test_short_sets_that_link_only_when_equal_have_no_signature():
    runs = [pa.array([" ".join("abcdefghijkl"[:n])]) for n in range(1, 13)]
    signed = [len(jaccard_join.signatures(*jaccard_join.ngram_sets(text, 1), 90, 1000)[0]) > 0 for text in runs]
    assert signed == [False] * 8 + [True] * 4


def test_sketches_part_no_linked_sets():
    pick = np.random.default_rng(11)
    sets = []
    for size in (3, 40, 60, 300):
        for _ in range(12):  # a set, then sets ever further from it, and one that shares only a third
            sets.append(pick.integers(0, 2**63, size, np.uint64))
            for _ in range(4):
                sets.append(np.append(sets[-1][size // 12 :], pick.integers(0, 2**63, size // 12 + 1, np.uint64)))
            sets.append(np.append(sets[-1][: size // 3], pick.integers(0, 2**63, size, np.uint64)))
    bounds = np.append(0, np.cumsum([len(x) for x in sets]))
    sketched = jaccard_join.sketches(np.concatenate(sets), bounds).to_pylist()
    joined = {i: i for i in range(len(sets))}
    for near, first in jaccard_join.canopies(np.diff(bounds), sketched, 80):
        old = {joined[int(i)] for i in near}
        joined = {i: joined[first] if j in old else j for i, j in joined.items()}
    found = [set(x.tolist()) for x in sets]
    links = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if 100 * len(found[a] & found[b]) >= 80 * len(found[a] | found[b])]
    assert links and all(joined[a] == joined[b] for a, b in links)


def test_components_of_a_long_chain_and_a_star(session):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = components.components(session.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
