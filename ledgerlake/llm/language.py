"""Language identification with a string kernel.

Two texts are alike if they share many short byte sequences: the kernel counts the
sequences of one to three bytes that occur in both, whatever their number, over the
geometric mean of what each has. A few landmark texts stand for the training set
(Nystrom's method), and kernel ridge regression fits one score for every language
against the rest. Scoring a batch takes two matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.samples import even_sample, held_out
from ledgerlake.llm.words import Words, annotate

#: Byte sequences share this many features by their hash.
FEATURES = 1 << 14
#: Texts whose features are held at once.
BLOCK = 256
UNKNOWN = "und"


def presence(texts: pa.Array) -> np.ndarray:
    """Which sequences of one to three bytes each text holds, as rows of unit length; A-Z count as a-z."""
    words = Words(texts, lower=True)
    n, data = len(texts), words.data.astype(np.uint32)
    text = np.repeat(np.arange(n, dtype=np.int64) * FEATURES, np.diff(words.offsets))
    found = np.zeros(n * FEATURES, bool)
    code = np.zeros(len(data), np.uint32)
    for size in (1, 2, 3):
        code = code[: len(data) - size + 1] * np.uint32(256) + data[size - 1 :] if len(data) >= size else code[:0]
        inside = text[: len(code)] == text[size - 1 :]
        slot = ((code + np.uint32(size << 24)) * np.uint32(2654435761)) >> np.uint32(18)
        found[(text[: len(code)] + slot)[inside]] = True
    rows = found.reshape(n, FEATURES).astype(np.float32)
    return rows / np.maximum(np.sqrt(rows.sum(1, keepdims=True)), 1)


@dataclass
class LanguageModel:
    """Landmark texts as features, and each landmark's weight for every language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """One score for each text and language; about 1 for the text's own language, 0 for others."""
        parts = [presence(texts[i : i + BLOCK]) @ self.landmarks.T @ self.weights for i in range(0, len(texts), BLOCK)]
        return np.concatenate(parts)


def fit(documents: DataFrame, each: int = 250, landmarks: int = 128, ridge: float = 0.1) -> LanguageModel:
    """Learn from documents with a language, leaving out the held-out quarter.

    `each` bounds the texts per language that are read for it.
    """
    known = documents.select("doc_id", "text", "lang").where(~held_out() & F.col("text").isNotNull())
    rows = even_sample(known, "lang", each).collect()
    languages = sorted({r.lang for r in rows})
    if not rows:
        return LanguageModel([UNKNOWN], np.zeros((1, FEATURES), np.float32), np.zeros((1, 1), np.float32))
    seen = np.concatenate([presence(pa.array([r.text for r in rows[i : i + BLOCK]], pa.string())) for i in range(0, len(rows), BLOCK)])
    chosen = seen[np.random.default_rng(3).permutation(len(rows))[:landmarks]]
    size, axes = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    used = size > 1e-6 * size.max()
    whiten = axes[:, used] / np.sqrt(size[used])
    mapped = (seen @ chosen.T) @ whiten
    target = np.array([[r.lang == x for x in languages] for r in rows], float)
    solved = np.linalg.solve(mapped.T @ mapped + ridge * np.eye(mapped.shape[1]), mapped.T @ target)
    return LanguageModel(languages, chosen, (whiten @ solved).astype(np.float32))


def predict(documents: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Add lang_pred and its score from 0 to 1 to every document.

    Null texts and texts without a letter get `und` and the score 0.
    """

    def prepare():
        def compute(batch: pa.RecordBatch) -> dict:
            texts = batch.column("text")
            scores = model.scores(texts)
            best = scores.argmax(1)
            lettered = np.asarray(pa.compute.match_substring_regex(texts, r"\p{L}").fill_null(False))
            return {
                "lang_pred": np.where(lettered, np.array(model.languages, object)[best], UNKNOWN),
                "score": np.where(lettered, np.clip(scores.max(1), 0, 1), 0.0).astype(float),
            }

        return compute

    return annotate(documents, "lang_pred string, score double", prepare, keep)
