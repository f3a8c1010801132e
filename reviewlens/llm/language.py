"""Language identification by cross-parsing.

For each language a suffix automaton of labelled text finds, from any point of another
text, the longest match with the labelled text.  Parsing a text into such matches takes
few phrases in its own language and many in others.  Phrases are normalised by what it
costs to point into the labelled text; the language with the lowest cost wins.  A text in
none of the languages takes more phrases; ``calibrate`` finds from how many on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.batches import SMALL_SLICE_BYTES, by_slices

UNKNOWN = "und"
#: Characters parsed in a row; a longer text takes one more phrase for each such stretch.
STRETCH = 256
RESULT = "struct<lang:string,score:double,phrase_rate:double,known:boolean>"
RESULT_ARROW = pa.struct({"lang": pa.string(), "score": pa.float64(), "phrase_rate": pa.float64(), "known": pa.bool_()})
ROOT = 1
#: Places for each move and state in the table of an automaton; more are found free sooner.
FREE = 3
LOWER = 2**32 - 1
#: Characters of a short text, by which the noise of the phrase rate is measured.
SHORT = 60


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point its lower-case letter, or 0 for what is no letter."""
    lower = lambda c: ord(c.lower()) if len(c.lower()) == 1 else ord(c)
    return np.array([lower(chr(i)) if chr(i).isalpha() else 0 for i in range(0x110000)], np.int32)


def letters_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts, other runs as one 0, and where each text ends."""
    ends = np.cumsum([len(t) for t in texts])
    points = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
    letters = _letters()[points]
    starts = np.zeros(len(letters) + 1, bool)
    starts[0], starts[ends] = True, True
    keep = (letters > 0) | (np.append(1, letters[:-1]) > 0) & ~starts[:-1]
    return letters[keep], np.append(0, np.cumsum(keep))[ends]


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Moves of the automaton that accepts every substring, by state; ROOT is the start."""
    moves: list[dict[int, int]] = [{}, {}]
    link, length = [0, 0], [-1, 0]
    last = ROOT
    for char in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(ROOT)
        state = last
        while state and char not in moves[state]:
            moves[state][char] = new
            state = link[state]
        if state:
            target = moves[state][char]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                twin = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = twin
                while state and moves[state].get(char) == target:
                    moves[state][char] = twin
                    state = link[state]
        last = new
    return moves


def _is_first(values: np.ndarray) -> np.ndarray:
    """Where a value stands for the first time."""
    first = np.zeros(len(values), bool)
    first[np.unique(values, return_index=True)[1]] = True
    return first


def interleave(moves: list[dict[int, int]], alphabet: int) -> tuple[np.ndarray, int]:
    """The moves as one array, in which the sparse rows of all states lie over each other.

    A state is known by the place where its row begins.  The entry for a letter is that many
    places on: its upper half names the state that it belongs to, its lower half the state
    that follows.  So the size depends on the number of moves, not on that of letters.
    Returns the array and the start.
    """
    sizes = np.array([len(out) for out in moves])
    letters = np.fromiter((c for out in moves for c in out), np.int64, int(sizes.sum()))
    targets = np.fromiter((t for out in moves for t in out.values()), np.int64, len(letters))
    firsts = np.cumsum(sizes) - sizes
    places = FREE * (len(letters) + len(moves))
    begins = np.zeros(len(moves), np.int64)
    free, unused = np.ones(places + alphabet, bool), np.ones(places, bool)
    draw = np.random.default_rng(0)
    length = np.ceil(np.log2(sizes + 1))
    for longest in sorted(set(length.tolist()), reverse=True):  # while there is much room
        left = np.flatnonzero(length == longest)
        while len(left):
            tried = draw.integers(0, places, len(left))
            n = sizes[left]
            row = np.repeat(np.arange(len(left)), n)
            entry = np.arange(len(row)) + np.repeat(firsts[left] - (np.cumsum(n) - n), n)
            at = tried[row] + letters[entry]
            clash = ~(free[at] & _is_first(at))
            fits = (np.bincount(row, clash, len(left)) == 0) & unused[tried] & _is_first(tried)
            begins[left[fits]] = tried[fits]
            free[at[fits[row]]], unused[tried[fits]] = False, False
            left = left[~fits]
    table = np.full(places + alphabet, -1, np.int64)
    owners = np.repeat(begins, sizes)
    table[owners + letters] = owners << 32 | begins[targets]
    return table, int(begins[ROOT])


class Parser:
    """Automata of all languages over one alphabet; made once in each worker process."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in samples]
        texts = [letters_of([text])[0] for _, text in samples]
        known = np.unique(np.concatenate([*texts, [0]]))
        self.codes = np.full(0x110000, len(known), np.int32)  # the last code: letters not seen
        self.codes[known] = np.arange(len(known))
        self.alphabet = np.arange(len(known) + 1)
        self.tables = [interleave(suffix_automaton(self.codes[t].tolist()), len(known) + 1) for t in texts]
        self.bits = np.log2([len(t) + 2 for t in texts])

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of each text (rows) in each language, and the letters parsed."""
        letters, ends = letters_of(texts)
        codes = self.codes[letters]
        begins = np.append(0, ends[:-1])
        sizes = ends - begins
        per_text = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(texts)), per_text)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        first = begins[owner] + place * STRETCH
        count = np.minimum(STRETCH, ends[owner] - first)
        order = np.argsort(-count, kind="stable")
        first, count, owner = first[order], count[order], owner[order]
        active = np.searchsorted(-count, -np.arange(STRETCH), "left")
        out = np.zeros((len(texts), len(self.tables)))
        for k, (table, root) in enumerate(self.tables):
            move = table[root + self.alphabet]
            restart = np.where(move >> 32 == root, move & LOWER, root)
            state = np.full(len(first), root)
            found = np.ones(len(first), np.int32)
            for step in range(int(count.max(initial=0))):
                n = active[step]
                char = codes[first[:n] + step]
                move = table[state[:n] + char]
                ended = move >> 32 != state[:n]
                found[:n] += ended
                state[:n] = np.where(ended, restart[char], move & LOWER)
            out[:, k] = np.bincount(owner, found, len(texts))
        has_letter = np.append(0, np.cumsum(letters > 0))
        return out, has_letter[ends] - has_letter[begins]


@lru_cache(maxsize=2)
def _parser(samples: tuple[tuple[str, str], ...]) -> Parser:
    return Parser(samples)


@dataclass(frozen=True)
class LanguageModel:
    """Labelled text of each language; its size is bounded when it is fitted.

    A text is in one of the languages if it takes at most ``limit`` phrases a letter, and
    ``noise`` more for the root of its letters.
    """

    samples: tuple[tuple[str, str], ...]
    limit: float = np.inf
    noise: float = 0.0

    @cached_property
    def languages(self) -> list[str]:
        return [lang for lang, _ in self.samples]

    def identify(self, texts: list[str]) -> pa.Array:
        if not self.samples:
            return pa.array([(UNKNOWN, 0.0, 0.0, False)] * len(texts), RESULT_ARROW)
        parser = _parser(self.samples)
        phrases, letters = parser.phrases(texts)
        cost = phrases * parser.bits
        best = cost.argmin(axis=1)
        lead = np.exp2(np.clip(cost.min(axis=1)[:, None] - cost, -1000, 0))
        score = np.where(letters > 0, 1 / lead.sum(axis=1), 0.0)
        fewest = phrases[np.arange(len(texts)), best]
        rate = np.where(letters > 0, (fewest - 1) / np.maximum(letters, 1), 0.0)
        names = np.where(letters > 0, np.array(self.languages, object)[best], UNKNOWN)
        known = (letters > 0) & (rate <= self.limit + self.noise / np.sqrt(np.maximum(letters, 1)))
        columns = [pa.array(names, pa.string()), pa.array(score), pa.array(rate), pa.array(known)]
        return pa.StructArray.from_arrays(columns, names=["lang", "score", "phrase_rate", "known"])

    def predict(self, text: Column) -> Column:
        """lang, score (0 to 1), phrase_rate (phrases a letter) and known of a text.

        known tells whether the text is in one of the languages at all; before
        ``calibrate`` it holds for every text with letters.
        A null text or one without letters is ``und`` with score 0.  Languages that tie
        share the score; the first in alphabetical order is named.
        """

        @F.arrow_udf(RESULT)
        def languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            work = lambda texts: self.identify(texts.to_pylist())
            return by_slices(work, batches, RESULT_ARROW, SMALL_SLICE_BYTES)

        return languages(text)


def fit_labelled(labelled: DataFrame, documents: int = 200, chars: int = 150) -> LanguageModel:
    """Fits on stretches from the middle of labelled texts.

    labelled: doc_id, text and lang of the rows to learn from; null texts and languages
    are left out.  Of each language at most ``documents`` rows, spread by a hash of their
    ids, give at most ``chars`` characters each; this bounds fitting only.
    """
    middle = F.greatest(F.lit(1), ((F.length("text") - chars) / 2).cast("int"))
    stretch = F.substring("text", middle, F.lit(chars))
    part = F.struct(F.xxhash64("doc_id").alias("h"), "doc_id", stretch.alias("text"))
    spread = F.pmod(F.xxhash64("doc_id", F.lit("bucket")), F.lit(documents))
    rows = (
        labelled.where("text is not null and lang is not null")
        .groupBy("lang", spread.alias("bucket"))
        .agg(F.min(part).alias("part"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list("part.text")).alias("parts"))
        .collect()
    )
    return LanguageModel(tuple(sorted((r.lang, "\n".join(r.parts)) for r in rows)))


def calibrate(model: LanguageModel, labelled: DataFrame, documents: int = 200, chars: int = 1000, learned: int = 150) -> LanguageModel:
    """The model with the limit above which a text is in none of its languages.

    labelled: as for ``fit_labelled``, whose ``chars`` is ``learned`` here: only what stands
    before the stretch that may have been learned is parsed.  Each text is parsed once in
    its own language and once as if that one were unknown; the limit lies midway between
    all but the highest hundredth of the first rates and all but the lowest of the second.
    Beginnings of the same texts show how much more short texts vary.  With one language
    there is no foreign text, and one that shares nothing stands for it.
    """
    before = F.least(F.lit(chars), ((F.length("text") - learned) / 2).cast("int"))
    part = F.struct(F.xxhash64("doc_id").alias("h"), "doc_id", F.substring("text", F.lit(1), before).alias("text"))
    spread = F.pmod(F.xxhash64("doc_id", F.lit("limit")), F.lit(documents))
    rows = (
        labelled.where(F.col("text").isNotNull() & F.col("lang").isin(model.languages) & (before >= SHORT))
        .groupBy("lang", spread.alias("bucket"))
        .agg(F.min(part)["text"].alias("text"))
        .collect()
    )
    if not rows:
        return model
    parser = _parser(model.samples)
    own = np.arange(len(rows)), np.array([model.languages.index(r.lang) for r in rows])

    def rates(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        phrases, letters = parser.phrases(texts)
        rate = (phrases - 1) / np.maximum(letters, 1)[:, None]
        cost = phrases * parser.bits
        cost[own] = np.inf
        foreign = rate[own[0], cost.argmin(axis=1)] if len(model.languages) > 1 else np.ones(len(texts))
        return rate[own], foreign, letters

    at_home, foreign, _ = rates([r.text for r in rows])
    short, _, letters = rates([r.text[:SHORT] for r in rows])
    highest = np.quantile(at_home, 0.99)
    noise = max(0.0, np.quantile(short, 0.99) - highest) * np.sqrt(np.median(letters))
    return replace(model, limit=float(highest + np.quantile(foreign, 0.01)) / 2, noise=float(noise))
