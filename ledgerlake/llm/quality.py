"""Quality rules: an isolation forest over each document's rule statistics.

Rule statistics describe a text in a few numbers: its words, symbols, repeated
lines and repeated phrases. Fixed base rules reject documents that are too short or
repeat themselves. An isolation forest judges the rest: documents that random
splits separate after few steps are unlike the others. The forest is grown on good
documents, so a tree can't split on what none of them has, such as symbols; a document
far outside the range of a tree's sample is separate from it before the first split.
Labelled documents set the path length below which a document goes, so that good ones
stay.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.samples import even_sample
from ledgerlake.llm.words import SPACE, Words, annotate, covered, inner_starts, mix, repeated, sequences

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
VERDICT = f"{STATISTICS}, base_failed boolean, kept boolean, path_length double"

_SYMBOL = np.zeros(256, bool)
_SYMBOL[np.frombuffer(b"#*$%&|<>", np.uint8)] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[0x41:0x5B] = True
_MARK = np.zeros(256, bool)
_MARK[np.frombuffer(b"!?.,;:", np.uint8)] = True


def _repeated_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    breaks = np.flatnonzero(words.data == 0x0A)
    start = np.union1d(words.offsets[:-1], breaks + 1)
    start = start[start < len(words.data)]
    text = np.searchsorted(words.offsets, start, "right") - 1
    end = np.minimum(np.append(breaks, len(words.data))[np.searchsorted(breaks, start)], words.offsets[text + 1])
    worded = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, text = start[worded], end[worded], text[worded]
    keys = mix(words.spans(start, end) + mix(text.astype(np.uint64)))
    _, first = np.unique(keys, return_index=True)
    return np.bincount(text, minlength=len(words.counts)) - np.bincount(text[first], minlength=len(words.counts))


def statistics(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The rule statistics of each text, and the features that the forest splits on."""
    words = Words(texts)
    starts = inner_starts(words, 3)
    keys = sequences(words.hashes(), 3)[starts] + mix(words.text_of()[starts].astype(np.uint64))
    data, count, n = words.data, words.count_bytes, np.maximum(words.counts, 1)
    found = {
        "n_words": words.counts,
        "word_chars": count(~SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": count(_SYMBOL[data]),
        "n_dup_lines": _repeated_lines(words),
        "n_repeat_words": words.count_words(covered(starts[repeated(keys)], 3, len(words))),
    }
    features = np.stack(
        [
            found["word_chars"] / n,
            found["n_symbols"] / n,
            found["n_dup_lines"] / np.maximum(count(data == 0x0A) + 1, 1),
            found["n_repeat_words"] / n,
            count(_CAPITAL[data]) / np.maximum(found["word_chars"], 1),
            count(_MARK[data]) / n,
        ],
        axis=1,
    )
    return found, features


@dataclass
class IsolationForest:
    """Trees of random splits, stored level by level: node k has the children 2k + 1 and 2k + 2.

    `low` and `high` bound each feature in each tree: the range of its sample, and as
    much again on either side, so that small samples don't shut out ordinary rows.
    """

    feature: np.ndarray
    cut: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray
    depth: int

    @staticmethod
    def fit(rows: np.ndarray, trees: int = 128, sample: int = 256, seed: int = 7) -> IsolationForest:
        """Fit on numeric rows; each tree splits a random sample of them until rows stand alone."""
        random = np.random.default_rng(seed)
        depth = int(np.ceil(np.log2(sample)))
        feature = np.zeros((trees, 2 ** (depth + 1)), np.int64)
        cut = np.full(feature.shape, np.inf)
        length = np.zeros(feature.shape)
        lowest, highest = (np.full((trees, rows.shape[1]), x) for x in (-np.inf, np.inf))
        for tree in range(trees):
            own = rows[random.choice(len(rows), min(sample, len(rows)), replace=False)] if len(rows) else rows
            if len(own):
                width = own.max(0) - own.min(0)
                lowest[tree], highest[tree] = own.min(0) - width, own.max(0) + width
            open_nodes = [(0, own, 0)]
            while open_nodes:
                node, own, level = open_nodes.pop()
                low, high = (own.min(0), own.max(0)) if len(own) else (np.zeros(1), np.zeros(1))
                spread = np.flatnonzero(high > low)
                if level == depth or len(own) < 2 or not len(spread):
                    length[tree, node] = level + _expected(len(own))
                    continue
                by = random.choice(spread)
                at = random.uniform(low[by], high[by])
                feature[tree, node], cut[tree, node] = by, at
                left = own[:, by] < at
                open_nodes += [(2 * node + 1, own[left], level + 1), (2 * node + 2, own[~left], level + 1)]
        return IsolationForest(feature, cut, length, lowest, highest, depth)

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean number of splits that separate each row; low values are anomalies.

        A row outside the bounds of a tree needs no split there.
        """
        total = np.zeros(len(rows))
        each = np.arange(len(rows))
        for feature, cut, length, low, high in zip(self.feature, self.cut, self.length, self.low, self.high, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                at = cut[node]
                node = np.where(np.isinf(at), node, 2 * node + 1 + (rows[each, feature[node]] >= at))
            total += np.where(((rows >= low) & (rows <= high)).all(1), length[node], 0)
        return total / max(len(self.feature), 1)


def _expected(n: int) -> float:
    """Mean depth at which a search ends in a random tree of n rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


@dataclass
class QualityModel:
    """A forest and the path length from which documents stay."""

    forest: IsolationForest
    least: float


def fit(documents: DataFrame, labels: DataFrame, each: int = 4000, good_loss: float = 0.002) -> QualityModel:
    """Fit the forest and its threshold on labelled documents.

    `each` bounds the documents per label value that are read for it; only their
    statistics reach the driver. The threshold is the path length that at most
    `good_loss` of the good documents fall below. Without labelled documents
    every document passes the forest.
    """
    marked = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = even_sample(marked, "quality", each)

    def prepare():
        def compute(batch: pa.RecordBatch) -> dict:
            found, features = statistics(batch.column("text"))
            return {"features": list(features), "n_words": found["n_words"]}

        return compute

    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = annotate(rows, "features array<double>, n_words long", prepare, ["quality"]).where("n_words >= 50").collect()
    features = np.array([r.features for r in rows]) if rows else np.zeros((0, 1))
    good = np.array([r.quality > 0 for r in rows], bool)
    if not good.any():
        return QualityModel(IsolationForest.fit(features[:0]), -np.inf)
    forest = IsolationForest.fit(features[good])
    return QualityModel(forest, float(np.quantile(forest.path_lengths(features[good]), good_loss, method="lower")))


def judge(documents: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """Add the rule statistics and the verdict `kept` to every document.

    base_failed marks texts of fewer than 50 words, and texts with more than half
    of their words in repeated three-word phrases. Null and blank texts have no
    words, so they fail. Rows are judged one by one: repeated rows get equal
    verdicts. `keep` names the input columns to return (default: all).
    """

    def prepare():
        def compute(batch: pa.RecordBatch) -> dict:
            found, features = statistics(batch.column("text"))
            failed = (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
            length = model.forest.path_lengths(features)
            return found | {"base_failed": failed, "path_length": length, "kept": ~failed & (length >= model.least)}

        return compute

    return annotate(documents, VERDICT, prepare, keep)
