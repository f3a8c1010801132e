"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on the telling
stems of toxic text, those that hardly occur in ordinary text.  A text is cut
into windows.  Each window is compressed with the ordinary dictionary alone and with
both: the bytes saved tell how much of it only toxic text explains.  How many windows
save how much is turned into a probability, calibrated on labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.batches import by_slices

WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = range(4, 9)
WINDOW_BYTES, OVERLAP = 80, 16
#: Bytes saved in a window, from which it counts; one feature each.
SAVINGS = (1, 2, 3, 4, 5, 6, 8)
ORDINARY_BYTES, TOXIC_BYTES = 4096, 2048


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=15, chain_log=14, hash_log=14, search_log=5, min_match=5, target_length=16,
        strategy=zstandard.STRATEGY_LAZY, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=0, write_checksum=0, write_dict_id=0,
    )  # fmt: a frame holds nothing but its block
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=settings)


def _ordinary_dictionary(texts: list[str]) -> bytes:
    """The strings that ordinary texts share, chosen by zstandard; of few texts, their own words."""
    samples = [f" {t[i : i + 80]} ".encode() for t in texts for i in range(0, len(t), 80)]
    try:
        return zstandard.train_dictionary(ORDINARY_BYTES, samples, k=16, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-ORDINARY_BYTES:]


def _toxic_dictionary(stems: list[str]) -> bytes:
    """The telling stems, the most frequent last, where zstandard reaches them cheapest."""
    ranked = sorted(Counter(stems).items(), key=lambda x: (x[1], x[0]))
    return "".join(stem for stem, _ in ranked).encode()[-TOXIC_BYTES:]


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries and calibration; at most a few kilobytes, whatever it was fitted on."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]

    def features(self, texts: list[str]) -> np.ndarray:
        """Per text: a constant, its size, and how many windows save at least so many bytes."""
        alone = _compressor(self.ordinary or b" " * 8).compress
        both = _compressor(self.toxic + (self.ordinary or b" " * 8)).compress
        rows = np.zeros((len(texts), 2 + len(SAVINGS)))
        for row, text in zip(rows, texts, strict=True):
            data = text.lower().encode()
            step = WINDOW_BYTES - OVERLAP
            windows = [data[i : i + WINDOW_BYTES] for i in range(0, max(1, len(data) - OVERLAP), step)]
            saved = np.array([len(alone(w)) - len(both(w)) for w in windows])
            row[:2] = 1, np.log(len(windows))
            row[2:] = np.log1p([np.count_nonzero(saved >= s) for s in SAVINGS])
        return rows

    def probabilities(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ np.array(self.weights), -30, 30)))

    def score(self, text: Column) -> Column:
        """Probability (0 to 1) that a text is toxic; a null text counts as empty."""

        @F.arrow_udf("double")
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            work = lambda texts: pa.array(self.probabilities(texts.to_pylist()))
            return by_slices(work, batches, pa.float64())

        return scores(text)


def _stems(word: str) -> set[str]:
    return {f" {word} "[:n] for n in STEM_LENGTHS}


def telling_stems(toxic: list[str], ordinary: list[str]) -> list[str]:
    """The longest telling stem of each word of toxic texts that has one.

    A stem is telling if 3 % of the toxic texts have it and, in proportion, fifty
    times fewer ordinary ones.
    """
    count = lambda texts: Counter(s for t in texts for s in set().union(*map(_stems, set(WORD.findall(t)))))
    bad, good = count(toxic), count(ordinary)
    least = max(3, 0.03 * len(toxic))
    telling = {
        s for s, n in bad.items() if n >= least and good[s] / max(1, len(ordinary)) < 0.02 * n / len(toxic)
    }
    found = (telling & _stems(w) for t in toxic for w in WORD.findall(t))
    return [max(stems, key=len) for stems in found if stems]


def fit(toxic: list[str], ordinary: list[str], odds: float | None = None) -> ToxicityModel:
    """Trains the dictionaries on two thirds of the texts and calibrates on the rest.

    odds: toxic texts for each ordinary one where the model is used; by default as given.
    Without texts of both kinds every score is 0.
    """
    toxic, ordinary = sorted({t.lower() for t in toxic}), sorted({t.lower() for t in ordinary})
    if not toxic or not ordinary:
        return ToxicityModel(b"", b"", (-30.0,) + (0.0,) * (1 + len(SAVINGS)))
    learn = lambda texts: [t for i, t in enumerate(texts) if i % 3 or len(texts) < 10]
    check = lambda texts: [t for i, t in enumerate(texts) if not i % 3 or len(texts) < 10]
    stems = telling_stems(learn(toxic), learn(ordinary))
    model = ToxicityModel(_ordinary_dictionary(learn(ordinary)), _toxic_dictionary(stems), ())
    x = model.features(check(toxic) + check(ordinary))
    y = np.repeat([1.0, 0.0], [len(check(toxic)), len(check(ordinary))])
    weights = np.zeros(x.shape[1])
    for _ in range(25):  # Newton steps of a logistic regression with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * weights
        weights += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(weights)), slope)
    if odds:
        weights[0] += np.log(odds * (len(y) - y.sum()) / y.sum())
    return ToxicityModel(model.ordinary, model.toxic, tuple(weights.tolist()))


def fit_labelled(
    docs: DataFrame,
    labels: DataFrame,
    most_toxic: int = 1000,
    most_ordinary: int = 2000,
    most_chars: int = 20_000,
) -> ToxicityModel:
    """Fits on a bounded sample of labelled documents.

    labels: doc_id and toxic (1, 0 or null) of the rows to learn from.  At most
    ``most_toxic`` and ``most_ordinary`` rows, spread by a hash of their ids, and no
    text of over ``most_chars`` characters reach the driver; this bounds fitting only.
    """
    spread = lambda kind, most: (
        labels.where(F.col("toxic") == kind).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    chosen = spread(1, most_toxic).unionAll(spread(0, most_ordinary))
    texts = docs.select("doc_id", "text").where(F.length("text").between(1, most_chars))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("toxic", "text").collect()
    number = dict(labels.where("toxic in (0, 1)").groupBy("toxic").count().collect())
    odds = number.get(1, 0) / max(1, number.get(0, 0))
    return fit([r.text for r in rows if r.toxic == 1], [r.text for r in rows if r.toxic == 0], odds)
