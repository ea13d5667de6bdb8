"""Resampling of documents towards the wording of a target collection.

A document weighs more the likelier its words and word pairs are in the target than in
the corpus. Both are described by hashed n-gram counts: a table of 256 bytes lower-cases
a UTF-8 text and blanks its separators, so that splitting gives the words, and the CRC-32
of a run of words is the seed for the run that is one word longer. Each task sums up its
own counts before they are merged.

Documents are then drawn without replacement: random noise that depends on the
document's id alone is added to its weight, and the highest sums win. Sums are whole
numbers in a narrow range, so a short table of them gives every document its rank
without sorting the corpus in one place.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.context import work_dir
from ledgerlake.llm.words import PUNCTUATION, annotate, slices

#: A-Z become a-z; bytes that aren't letters, digits or non-ASCII become spaces.
WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else 0x20 if PUNCTUATION[b] else b for b in range(256))
BUCKETS = 10_000
#: Bytes of a text that are split into words at once.
_BLOCK = 1 << 20


def word_runs(text: bytes, longest: int) -> Iterator[tuple[int, list[int]]]:
    """CRC-32 of all runs of 1 to `longest` words, joined by one space: (words in each run, values), block by block."""
    data = text.translate(WORD_BYTES)
    at, before = 0, []
    while at < len(data):
        end = data.find(b" ", at + _BLOCK)
        end = len(data) if end < 0 else end
        words = before + data[at:end].split()
        values = list(map(zlib.crc32, words))
        yield 1, values[len(before) :]
        for size in range(2, longest + 1):
            values = list(map(zlib.crc32, words[size - 1 :], map(zlib.crc32, repeat(b" "), values)))
            yield size, values[max(len(before) - size + 1, 0) :]
        before = words[len(words) - longest + 1 :] if len(words) >= longest else words if longest > 1 else []
        at = end


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = 2) -> np.ndarray:
    """How many word runs of all texts fall into each bucket; no more than `buckets` rows leave a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in slices(batches):
            for text in batch.column("text").cast(pa.binary()).drop_null():
                for _, values in word_runs(text.as_py(), longest):
                    counts.update([value % buckets for value in values])
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())], names=["bucket", "n"])

    found = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(buckets)
    for row in found:
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """A thousand times the logarithm of each bucket's share in the target over that in the corpus; one is added to all counts."""
    all_corpus, all_target = corpus.sum() + len(corpus), target.sum() + len(target)
    return [math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus, target, strict=True)]


def weigh(documents: DataFrame, gains: list[int], longest: int = 2) -> DataFrame:
    """The mean gain of each document's word runs, rounded down: doc_id, n_words, n_features, weight.

    Null texts and texts without words have no runs and weigh 0.
    """

    def prepare() -> Callable[[pa.RecordBatch], dict]:
        buckets = len(gains)

        def compute(batch: pa.RecordBatch) -> dict:
            words, features, weights = [], [], []
            for text in batch.column("text").cast(pa.binary()).fill_null(b""):
                n_words = n = total = 0
                for size, values in word_runs(text.as_py(), longest):
                    n += len(values)
                    n_words += len(values) if size == 1 else 0
                    total += sum([gains[value % buckets] for value in values])
                words.append(n_words)
                features.append(n)
                weights.append(total // n if n else 0)
            return {"n_words": words, "n_features": features, "weight": weights}

        return compute

    return annotate(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "n_words long, n_features long, weight long", prepare, ["doc_id"])


def draw(weighed: DataFrame, percent: int, least_words: int, seed: int) -> DataFrame:
    """Draw that share of the documents with at least `least_words` words, the best first.

    Adds score and rank (from 1; null if not drawn) to all rows. Equal scores go to the
    smaller doc_id. The number of documents to draw is rounded down. Documents without an
    id have no score and are never drawn. Repeated rows count as documents of their own.
    """
    work_dir(weighed.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(even)))
    scored = weighed.withColumn("score", F.col("weight") + noise)
    scored = scored.withColumn("_level", F.when(F.col("n_words") >= least_words, F.col("score"))).checkpoint()
    # Scores span some ten thousand whole numbers, however many documents there are.
    levels = scored.where("_level is not null").groupBy("_level").agg(F.count("*").alias("_rows"))
    before = Window.orderBy(F.desc("_level")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select("_level", "_rows", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")).checkpoint()
    wanted = percent * (levels.agg(F.sum("_rows")).first()[0] or 0) // 100
    placed = scored.join(F.broadcast(levels.drop("_rows")), "_level", "left")
    reached = F.coalesce(F.col("_before") < wanted, F.lit(False))
    within = F.row_number().over(Window.partitionBy("_level").orderBy("doc_id"))
    first = placed.where(reached).withColumn("rank", F.col("_before") + within)
    first = first.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    rest = placed.where(~reached).withColumn("rank", F.lit(None).cast("long"))
    return first.unionByName(rest).drop("_level", "_before")


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """Draw documents whose wording is like the target's: doc_id, n_words, n_features, weight, score, rank.

    See `weigh` and `draw` for empty texts, ties and missing ids. Without target texts all
    documents are judged against an even spread over the buckets.
    """
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))
    return draw(weigh(documents, gains), percent, least_words, seed)
