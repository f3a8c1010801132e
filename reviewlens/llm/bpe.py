"""Byte-level BPE encoding and decoding with a pair occurrence index.

The words of a batch of texts are collected once each.  An index maps every pair
of neighbouring symbols that has a merge rank to all its positions in the batch.
Active ranks are applied in ascending order, each to all its positions together,
and the lists of the pairs that a merge creates are extended.  A pair that a merge
creates always ranks after that merge, so one ascending pass gives every word the
merges it would get on its own.

Ids equal those of the ``tokenizers`` library for the same file, without added
special tokens; the file's own added tokens are recognised inside texts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlens.llm.batches import by_slices

#: How byte-level BPE cuts a text into words before any merge.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Encoded words that a worker keeps between batches.
KEPT_WORDS = 250_000
#: Token ids that a worker keeps between batches; whole texts with odd spaces are kept too.
KEPT_IDS = 4_000_000
RUNS_AT_ONCE = 1 << 18


def read_vocabulary(path: str | None = None) -> str:
    """The text of a tokenizer file; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, others from U+0100."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _take_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches values[start : start + length], one after the other."""
    ends = np.cumsum(lengths)
    out = np.empty(int(ends[-1]) if len(ends) else 0, values.dtype)
    for a in range(0, len(starts), RUNS_AT_ONCE):
        b = min(a + RUNS_AT_ONCE, len(starts))
        low, high = int(ends[a] - lengths[a]), int(ends[b - 1])
        shift = (starts[a:b] - ends[a:b] + lengths[a:b]).astype(np.int32)
        out[low:high] = values[np.repeat(shift, lengths[a:b]) + np.arange(low, high, dtype=np.int32)]
    return out


class PairRanks:
    """Vectorised lookup of the merge rank of a symbol pair; -1 where there is no merge."""

    BITS = 18

    def __init__(self, left: np.ndarray, right: np.ndarray):
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        ranks = np.arange(len(keys), dtype=np.int32)
        self.levels = []
        while len(keys):  # keys that share a slot with an earlier one go to a further table
            table = np.full(1 << self.BITS, np.uint64(2**64 - 1))
            rank = np.full(1 << self.BITS, -1, np.int32)
            slots = self._slots(keys, len(self.levels))
            _, first = np.unique(slots, return_index=True)
            table[slots[first]], rank[slots[first]] = keys[first], ranks[first]
            self.levels.append((table, rank))
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, ranks = keys[rest], ranks[rest]

    def _slots(self, keys: np.ndarray, level: int) -> np.ndarray:
        factor = np.uint64((0x9E3779B97F4A7C15 + 2 * level * 0x632BE59BD9B4E019) % 2**64 | 1)
        return ((keys * factor) >> np.uint64(64 - self.BITS)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        found = np.full(len(keys), -1, np.int32)
        for level, (table, rank) in enumerate(self.levels):
            slots = self._slots(keys, level)
            hit = table[slots] == keys
            found[hit] = rank[slots[hit]]
        return found


class Codec:
    """Encodes and decodes batches of texts; one per worker process."""

    def __init__(self, vocabulary: str):
        data = json.loads(vocabulary)
        ids: dict[str, int] = data["model"]["vocab"]
        byte_of = byte_of_character()
        merges = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        self.left = np.array([ids[a] for a, _ in merges], np.int32)
        self.right = np.array([ids[b] for _, b in merges], np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)
        self.ranks = PairRanks(self.left, self.right)
        self.id_of_byte = np.zeros(256, np.int32)
        for char, byte in byte_of.items():
            self.id_of_byte[byte] = ids[char]
        self.added = {t["content"]: t["id"] for t in data["added_tokens"]}
        bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
        bytes_of |= {i: token.encode() for token, i in self.added.items()}
        table = [bytes_of.get(i, b"") for i in range(max(bytes_of) + 1)]
        self.token_bytes = np.frombuffer(b"".join(table), np.uint8)
        self.token_lengths = np.array([len(t) for t in table], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.cutter = Tokenizer.from_str(vocabulary).pre_tokenizer
        self.agreed: dict[str, bool] = {chr(i): True for i in range(128)}
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.openings: dict[str, int] = {}
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.int32)

    # -- merging ---------------------------------------------------------------

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after the other, and how many each word has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.id_of_byte[np.frombuffer(b"".join(words), np.uint8)]
        n = len(symbols)
        ends = np.cumsum(sizes)
        after = np.arange(1, n + 1, dtype=np.int32)
        before = np.arange(-1, n - 1, dtype=np.int32)
        filled = sizes > 0
        after[ends[filled] - 1] = -1
        before[(ends - sizes)[filled]] = -1
        positions_of: dict[int, list[np.ndarray]] = {}

        def index(at: np.ndarray) -> None:
            """Adds the pairs that begin at these positions to the lists of their ranks."""
            at = at[after[at] >= 0]
            ranks = self.ranks(symbols[at], symbols[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            if len(at):
                order = np.argsort(ranks, kind="stable")
                at, ranks = at[order], ranks[order]
                cuts = np.flatnonzero(np.diff(ranks)) + 1
                bounds = [0, *cuts.tolist(), len(at)]
                for rank, a, b in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:], strict=False):
                    positions_of.setdefault(rank, []).append(at[a:b])

        index(np.arange(n, dtype=np.int32))
        for rank in range(len(self.merged)):
            lists = positions_of.pop(rank, None)
            if lists is None:
                continue
            left, right, new = self.left[rank], self.right[rank], self.merged[rank]
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            follow = after[at]
            live = (symbols[at] == left) & (follow >= 0) & (symbols[follow] == right)
            at = at[live]
            if left == right and len(at) > 1:  # of overlapping pairs, every other one merges
                at = np.sort(at)
                new_run = np.ones(len(at), bool)
                new_run[1:] = after[at[:-1]] != at[1:]
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = new, -1
            follow = after[gone]
            after[at] = follow
            before[follow[follow >= 0]] = at[follow >= 0]
            lead = before[at]
            lead = lead[lead >= 0]
            index(np.concatenate([at, lead[symbols[lead] != new]]))
        alive = symbols >= 0
        counts = np.concatenate([[0], np.cumsum(alive)])
        return symbols[alive], counts[ends] - counts[ends - sizes]

    # -- words -----------------------------------------------------------------

    def _agrees(self, char: str) -> bool:
        """Whether this process cuts words at the character as the tokenizer library does."""
        if char not in self.agreed:
            probe = f"a{char}a1{char}1!{char}! {char} a"
            ours = [len(w.encode()) for w in WORD.findall(probe)]
            self.agreed[char] = ours == [len(w) for w, _ in self.cutter.pre_tokenize_str(probe)]
        return self.agreed[char]

    def _cut(self, text: str) -> list[str]:
        """The words of a text by the tokenizer library itself, added tokens apart."""
        parts = [text]
        for token in self.added:
            parts = [q for p in parts for q in ([p] if p in self.added else self._around(p, token))]
        words = []
        for part in parts:
            if part in self.added:
                words.append(part)
            elif part:
                words += [part[a:b] for _, (a, b) in self.cutter.pre_tokenize_str(part)]
        return words

    @staticmethod
    def _around(text: str, token: str) -> list[str]:
        pieces = text.split(token)
        return [x for p in pieces[:-1] for x in (p, token)] + pieces[-1:]

    def _add(self, cut: list[list[str]]) -> np.ndarray:
        """Encodes pieces of text, given as their words; returns where each one is kept."""
        distinct = list(dict.fromkeys(w for words in cut for w in words))
        ids, counts = self.merge([b"" if w in self.added else w.encode() for w in distinct])
        place = dict(zip(distinct, range(len(distinct)), strict=True))
        flat, starts = np.concatenate([ids, np.array([*self.added.values()], np.int32)]), np.cumsum(counts) - counts
        for i, token in enumerate(self.added):
            if token in place:
                starts[place[token]], counts[place[token]] = len(ids) + i, 1
        at = np.fromiter((place[w] for words in cut for w in words), np.int64)
        owner = np.repeat(np.arange(len(cut)), [len(words) for words in cut])
        lengths = np.bincount(owner, counts[at], len(cut)).astype(np.int64)
        added = np.arange(len(self.lengths), len(self.lengths) + len(cut))
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.flat = np.concatenate([self.flat, _take_runs(flat, starts[at], counts[at])])
        return added

    def _learn(self, known: dict[str, int], parts: list[str], before: str) -> np.ndarray:
        """Where distinct parts are kept, each with what stands before it; new ones are encoded."""
        fresh = [p for p in parts if p not in known]
        if fresh:
            places = self._add([WORD.findall(before + p) for p in fresh]).tolist()
            known.update(zip(fresh, places, strict=True))
        return np.fromiter(map(known.__getitem__, parts), np.int64, len(parts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's ids begin and end."""
        if len(self.known) + len(self.openings) > KEPT_WORDS or len(self.flat) > KEPT_IDS:
            self._forget()
        texts = pc.fill_null(texts, "")
        # Words begin at spaces, so the parts between single spaces can be encoded apart.
        split = pc.split_pattern(texts, " ")
        bounds = np.asarray(split.offsets).astype(np.int64)
        coded = split.flatten().dictionary_encode()
        parts = coded.dictionary.to_pylist()
        codes = np.asarray(coded.indices).astype(np.int64)
        bounds = bounds - bounds[0]
        odd = np.zeros(len(texts), bool)
        if "" in parts:  # neighbouring spaces
            at = np.flatnonzero(codes == parts.index(""))
            odd[np.searchsorted(bounds, at, "right") - 1] = True
        strange = "".join(c for c in set("".join(parts)) if not self._agrees(c))
        for token in [*self.added, *strange]:
            odd |= np.asarray(pc.match_substring(texts, token))
        heads = codes[bounds[:-1]]  # a text's first part has no space before it
        entries = self._learn(self.known, parts, " ")[codes]
        opening, place = np.unique(heads, return_inverse=True)
        entries[bounds[:-1]] = self._learn(self.openings, [parts[c] for c in opening.tolist()], "")[place]
        if odd.any():  # such texts are cut by the tokenizer library, and kept as one piece each
            whole = np.flatnonzero(odd)
            keep = np.repeat(~odd, np.diff(bounds))
            keep[bounds[whole]] = True
            entries[bounds[whole]] = self._add([self._cut(texts[i].as_py()) for i in whole.tolist()])
            bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
            entries = entries[keep]
        lengths = self.lengths[entries]
        ids = _take_runs(self.flat, self.starts[entries], lengths)
        return ids, np.concatenate([[0], np.cumsum(lengths)])[bounds]

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """The texts of lists of ids; broken UTF-8 becomes replacement characters."""
        bounds = np.asarray(ids.offsets).astype(np.int64)
        tokens = np.asarray(ids.values)[bounds[0] : bounds[-1]]
        lengths = self.token_lengths[tokens]
        data = _take_runs(self.token_bytes, self.token_starts[tokens], lengths).tobytes()
        ends = np.append(0, np.cumsum(lengths))[bounds - bounds[0]].tolist()
        texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:], strict=False)]
        return [t if known else None for t, known in zip(texts, np.asarray(ids.is_valid()), strict=True)]


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> Codec:
    """The codec of a tokenizer file's text, made once in each worker process."""
    return Codec(vocabulary)


def encode(text: Column, vocabulary: str) -> Column:
    """Token ids of a text as array<int>; a null text counts as empty and has no ids."""

    def lists(texts: pa.Array) -> pa.Array:
        ids, bounds = codec(vocabulary).encode(texts)
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return by_slices(lists, batches, pa.list_(pa.int32()))

    return token_ids(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The text of an array of token ids, special tokens included; null stays null."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield pa.array(codec(vocabulary).decode(lists), pa.string())

    return texts(ids)
