"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary texts; each
holds the passages that set its texts apart from the others. A window that compresses
better with the first than with the second resembles toxic writing. A document's score comes
from the bytes that its windows gain, in all and for their length; a logistic curve
calibrated on labelled documents turns them into a probability.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.samples import even_sample, held_out
from ledgerlake.llm.words import Words, annotate

#: Bytes of a window; its compressed lengths are compared.
WINDOW = 384
#: Bytes of the sequences by which passages of toxic texts are told from ordinary ones.
GRAM = 6
THRESHOLD = 0.3


def _grams(data: np.ndarray) -> np.ndarray:
    """The sequence of GRAM bytes that starts at each byte, as one number."""
    code = np.zeros(max(len(data) - GRAM + 1, 0), np.uint64)
    for k in range(GRAM):
        code = code * np.uint64(256) + data[k : k + len(code)]
    return code


def _counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte sequence of the texts, and the number of texts that hold it."""
    return np.unique(np.concatenate([np.unique(_grams(np.frombuffer(t, np.uint8))) for t in texts]), return_counts=True)


def train_dictionary(own: list[bytes], others: list[bytes], share: float = 0.04, ratio: float = 8) -> bytes:
    """A dictionary of the passages that set `own` texts apart, the most frequent last.

    Such a passage consists of byte sequences that at least `share` of the own texts
    hold, `ratio` times as many as of the others, and is as frequent itself.
    """
    (codes, n), (known, m) = _counts(own), _counts(others)
    at = np.minimum(np.searchsorted(known, codes), max(len(known) - 1, 0))
    rare = np.where(known[at] == codes, m[at], 0) if len(known) else 0
    telling = codes[(n >= max(3, share * len(own))) & ((n + 1) / (len(own) + 2) > ratio * (rare + 1) / (len(others) + 2))]
    passages: Counter[bytes] = Counter()
    for text in own:
        marked = np.flatnonzero(np.isin(_grams(np.frombuffer(text, np.uint8)), telling))
        passages.update(text[run[0] : run[-1] + GRAM] for run in np.split(marked, np.flatnonzero(np.diff(marked) > 1) + 1) if len(run))
    return b"\n" * 8 + b"".join(p for p, count in reversed(passages.most_common()) if count >= max(3, share * len(own)))


@dataclass
class ToxicityModel:
    """Two dictionaries and the weights of the logistic curve."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    def prepare(self) -> ToxicityScorer:
        return ToxicityScorer(self)


class ToxicityScorer:
    """Compressors with the dictionaries loaded, for one task."""

    def __init__(self, model: ToxicityModel):
        self.weights = model.weights
        self.compressors = []
        for content in (model.toxic, model.ordinary):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            plain = zstandard.ZstdCompressionParameters.from_level(
                3, source_size=WINDOW, dict_size=len(content), min_match=GRAM, write_content_size=False, write_dict_id=False
            )
            self.compressors.append(zstandard.ZstdCompressor(dict_data=known, compression_params=plain))

    def features(self, texts: pa.Array) -> np.ndarray:
        """1, and the logarithms of the bytes gained, of the gain for the length, and of the length, for each text."""
        words = Words(texts, lower=True)
        sizes = np.diff(words.offsets)
        windows = -(-sizes // WINDOW)
        text = np.repeat(np.arange(len(sizes)), windows)
        number = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
        start = words.offsets[text] + number * WINDOW
        length = np.minimum(WINDOW, words.offsets[text + 1] - start)
        gain = np.zeros(len(text), np.int64)
        if len(text):
            spans = np.stack([start, length], 1).astype("<u8").tobytes()
            source = zstandard.BufferWithSegments(words.data.tobytes(), spans)
            toxic, ordinary = (self._lengths(c, source) for c in self.compressors)
            gain = np.maximum(ordinary - toxic, 0)
        total = np.bincount(text, gain, len(sizes))
        return np.stack([np.ones(len(sizes)), np.log1p(total), np.log1p(1000 * total / (sizes + 200)), np.log1p(sizes)], 1)

    @staticmethod
    def _lengths(compressor: zstandard.ZstdCompressor, source: zstandard.BufferWithSegments) -> np.ndarray:
        done = compressor.multi_compress_to_buffer(source, threads=1)
        return np.fromiter((len(done[i]) for i in range(len(done))), np.int64, len(done))

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-self.features(texts) @ self.weights))


def _logistic(rows: np.ndarray, target: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    out = np.zeros(rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ out, -30, 30)))
        slope = rows.T @ (weight * (target - p)) - ridge * out
        out += np.linalg.solve((rows * (weight * p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(out)), slope)
    return out


def fit(documents: DataFrame, labels: DataFrame, each: int = 1500) -> ToxicityModel:
    """Train the dictionaries and the curve on labelled documents outside the held-out quarter.

    `each` bounds the texts per label value that are read for it.
    Without texts of both kinds every score is 0.
    """
    marked = labels.where("toxic is not null and doc_id is not null").where(~held_out())
    marked = marked.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = even_sample(marked, "toxic", each)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.length("text") > 0).collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    toxic, ordinary = ([r.text.encode().translate(lower) for r in rows if (r.toxic > 0) == kind] for kind in (True, False))
    if not toxic or not ordinary:
        return ToxicityModel(b"", b"", np.array([-30.0, 0, 0, 0]))
    model = ToxicityModel(train_dictionary(toxic, ordinary), train_dictionary(ordinary, toxic), np.zeros(4))
    target = np.array([r.toxic > 0 for r in rows], float)
    shares = dict(marked.groupBy(F.col("toxic") > 0).count().collect())
    weight = np.where(target > 0, shares.get(True, 0) / max(target.sum(), 1), shares.get(False, 0) / max((1 - target).sum(), 1))
    features = model.prepare().features(pa.array([r.text for r in rows], pa.string()))
    model.weights = _logistic(features, target, weight / max(weight.mean(), 1e-9))
    return model


def score(documents: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Add the probability `score` of a toxic text, and `predicted` (1 from THRESHOLD on), to every document.

    Null and empty texts have no windows and get the score of a text without signs.
    """

    def prepare():
        scorer = model.prepare()

        def compute(batch: pa.RecordBatch) -> dict:
            found = scorer.scores(batch.column("text"))
            return {"score": found, "predicted": (found >= THRESHOLD).astype(np.int32)}

        return compute

    return annotate(documents, "score double, predicted int", prepare, keep)
