"""Grouping of spelling variants: rare words next to the common word they are one letter away from.

Two words that differ by one inserted, deleted or replaced letter agree in their first or
in their last half. Words are dealt over the cluster by these halves, so that each task
compares the words of some halves only. There, the words stand sorted in one text with
delimiters between them. Suffix ranks over that text (an FM-index) answer which words end
with a given half, and every further letter to the left narrows the range of ranks. The
search goes on over the other half and allows one error on its way to the delimiter.
For first halves the same is done with all words reversed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.context import work_dir
from ledgerlake.llm.words import slices

SHORTEST, LEAST = 5, 3
#: Words of one index at most, and words that are searched for at once.
WORDS_PER_INDEX, _TOGETHER = 10_000, 4_096
#: Different words that a task counts before it hands them on.
_HELD = 500_000


def count_words(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """How often each word occurs in all texts: word, n.

    Words are runs of a-z, A-Z and U+00C0 to U+00FF with at least `shortest` letters; only A-Z are
    lower-cased. Null texts have none.
    """
    pattern = re.compile(f"[a-zÀ-ÿ]{{{shortest},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in slices(batches):
            for text in batch.column("text").cast(pa.binary()).drop_null():
                counts.update(map(itemgetter(0), pattern.finditer(text.as_py().lower().decode())))
            if len(counts) > _HELD:
                yield _counted(counts)
                counts = Counter()
        yield _counted(counts)

    return documents.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(counts: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])


class SpelledWords:
    """Words as numbers for their letters, with 0 before, between and after them."""

    def __init__(self, words: list[str]):
        text = np.frombuffer(("\0" + "".join(word + "\0" for word in words)).encode("utf-32-le"), "<u4")
        letters, self.codes = np.unique(text, return_inverse=True)
        gaps = np.flatnonzero(self.codes == 0)
        self.start, self.end, self.kinds = gaps[:-1] + 1, gaps[1:], len(letters)


class WordIndex:
    """Suffix ranks over some of the spelled words, which are sorted and different.

    A range of ranks stands for all places where some letters occur; `steps[rank, letter]`
    gives the bounds of the range with a letter put before them. The ranks that begin with
    a delimiter are in the order of the words.
    """

    def __init__(self, spelled: SpelledWords, first: int, last: int):
        codes = spelled.codes[spelled.start[first] - 1 : spelled.end[last - 1] + 1]
        n, kinds = len(codes), spelled.kinds
        self.words = last - first
        step = int(62 / np.log2(max(kinds, 2)))
        rank, ahead = np.zeros(n, np.int64), np.append(codes, np.zeros(step, np.int64))
        for k in range(step):
            rank = rank * kinds + ahead[k : k + n]
        rank = np.unique(rank, return_inverse=True)[1]
        while step < (spelled.end - spelled.start)[first:last].max() + 2:
            after = np.zeros(n, np.int64)
            after[:-step] = rank[step:] + 1
            rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1]
            step *= 2
        # What is still equal differs only in the words that follow, which are sorted.
        before = codes[np.argsort(rank, kind="stable") - 1]
        self.steps = np.zeros((n + 1, kinds), np.int32)
        self.steps[np.arange(n) + 1, before] = 1
        np.cumsum(self.steps, axis=0, out=self.steps)
        self.steps += np.append(0, np.cumsum(np.bincount(codes, minlength=kinds))[:-1]).astype(np.int32)

    def near(self, spelled: SpelledWords, word: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words of this index that end with the last `exact` letters of the given ones and have one error before those.

        Returns the number of the query and of the word found, each pair once.
        """
        steps, codes = self.steps, spelled.codes
        query, left, at = np.arange(len(word)), spelled.start[word], spelled.end[word]
        low, high = np.zeros(len(word), np.int64), np.full(len(word), self.words + 1)
        for done in range(exact.max(initial=0)):
            more = exact > done
            at = at - more
            low, high = (np.where(more, steps[x, codes[at]], x) for x in (low, high))
        found = [np.zeros((2, 0), np.int64)]
        while len(query):
            inner = at > left
            lows, highs = steps[low], steps[high]
            row, letter = np.nonzero(highs[:, 1:] > lows[:, 1:])
            letter += 1
            replaced = inner[row] & (letter != codes[at[row] - 1])
            longer = (query[row], left[row], at[row], lows[row, letter], highs[row, letter])
            branches = (
                longer,
                tuple(x[replaced] for x in (longer[0], longer[1], longer[2] - 1, longer[3], longer[4])),
                tuple(x[inner] for x in (query, left, at - 1, low, high)),
            )
            found.append(self._rest(codes, *(np.concatenate(parts) for parts in zip(*branches, strict=True))))
            at = at - 1
            low, high = steps[low, codes[at]], steps[high, codes[at]]
            query, left, at, low, high = (x[inner & (high > low)] for x in (query, left, at, low, high))
        pairs = np.unique(np.concatenate([a * self.words + b for a, b in found]))
        return pairs // self.words, pairs % self.words

    def _rest(self, codes: np.ndarray, query: np.ndarray, left: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Match all letters that remain, and the delimiter before the word."""
        found = [np.zeros((2, 0), np.int64)]
        while len(query):
            letter = np.where(at == left, 0, codes[at - 1])
            low, high = self.steps[low, letter], self.steps[high, letter]
            some = high > low
            done = some & (letter == 0)
            found.append(np.stack([query[done], low[done] - 1]))
            query, left, at, low, high = (x[some & (letter > 0)] for x in (query, left, at - 1, low, high))
        return np.concatenate(found, axis=1)


def _near_pairs(rows: pa.Table) -> pa.Table:
    """Near words among those of one group of halves: word, near, near_n."""
    from_end = not rows.column("reversed")[0].as_py()
    texts = rows.column("word").to_pylist()
    if not from_end:
        texts = [text[::-1] for text in texts]
    counts = dict(zip(texts, rows.column("n").to_pylist(), strict=True))
    words = sorted(counts)
    number = {word: i for i, word in enumerate(words)}
    query, half = np.array([number[text] for text in texts]), np.asarray(rows.column("half")).astype(np.int64)
    spelled = SpelledWords(words)
    length = spelled.end - spelled.start
    pairs = []
    for first in range(0, len(words), WORDS_PER_INDEX):
        index = WordIndex(spelled, first, min(first + WORDS_PER_INDEX, len(words)))
        for at in range(0, len(query), _TOGETHER):
            own, exact = query[at : at + _TOGETHER], half[at : at + _TOGETHER]
            row, near = index.near(spelled, own, exact)
            near += first
            right = np.minimum(length[own[row]], length[near]) // 2 == exact[row]
            for a, b, h in zip(own[row[right]], near[right], exact[row[right]], strict=True):
                if not from_end or words[a][:h] != words[b][:h]:  # equal first halves are found from the other end
                    pairs.append((words[a], words[b], counts[words[b]]))
    columns = list(zip(*pairs, strict=True)) or [(), (), ()]
    columns = [[text[::-1] for text in c] for c in columns[:2]] + columns[2:] if not from_end else columns
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], names=["word", "near", "near_n"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words (word, n) that differ by one letter, in both directions: word, near, near_n.

    `vocabulary` holds each word once. A word goes to the tasks of its first and its last
    half, for its own length and for words that are one letter shorter.
    """
    spark = vocabulary.sparkSession
    length = F.length("word")
    halves = F.array_distinct(F.array(F.floor(length / 2), F.floor((length - 1) / 2)))
    dealt = vocabulary.select("word", "n", F.explode(halves).alias("half")).withColumn("reversed", F.explode(F.array(F.lit(False), F.lit(True))))
    part = F.when(F.col("reversed"), F.expr("left(word, half)")).otherwise(F.expr("right(word, half)"))
    groups = 2 * vocabulary.count() // WORDS_PER_INDEX + 1
    tasks = max(groups // 16, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = dealt.withColumn("group", F.pmod(F.xxhash64(part), F.lit(groups))).repartition(tasks, "reversed", "group")
    return dealt.groupBy("reversed", "group").applyInArrow(_near_pairs, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one: word, root. Each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")).checkpoint()
        roots = moved.drop("_moved")
        if moved.where("_moved").isEmpty():
            return roots


def group_variants(documents: DataFrame, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """The likely spelling of every word with at least `shortest` letters and `least` occurrences.

    Returns word, form, root, n, n_near and form_n. Two words are near if they differ by one
    inserted, deleted or replaced letter; n_near counts a word's near ones. Its form is
    the most frequent of them (ties: the first in code-point order) if that occurs at
    least twice as often (form_n times), else null. root is reached by following forms,
    or the word itself. Only texts matter: null texts have no words, repeated rows count again.
    """
    work_dir(documents.sparkSession)
    vocabulary = count_words(documents, shortest).where(F.col("n") >= least).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    strong = -F.col("best.less") >= 2 * F.col("n")
    words = vocabulary.join(near, "word", "left").select(
        "word",
        F.when(strong, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(strong, -F.col("best.less")).alias("form_n"),
    )
    words = words.checkpoint()
    roots = _roots(words.where("form is not null"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
