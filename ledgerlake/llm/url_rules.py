"""URL filters: a sorted array of digests that tasks map into memory.

A rule is a host and a path prefix. Its key is the 64-bit xxhash of both; all keys lie
sorted in one file, beside the rules' full strings. A URL's candidates are its host and
each parent domain, with its path cut to each length that rules have. They are looked
up together by binary search, and a found key counts only if the full string agrees.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of an index that are sent to every executor at most.
MOST_BYTES = 256 << 20


@dataclass(frozen=True)
class UrlIndex:
    """Sorted digests, where each rule's string begins, the strings, and the path lengths that occur."""

    content: bytes
    rules: int
    path_lengths: tuple[int, ...]

    @staticmethod
    def build(rules: Iterable[tuple[str, str]]) -> UrlIndex:
        """Index (verdict, rule) pairs, such as ("block", "example.com/en/"). A later rule replaces an equal one."""
        known = {rule: verdict for verdict, rule in rules}
        keyed = sorted((xxhash.xxh64_intdigest(rule), rule, verdict) for rule, verdict in known.items())
        texts = [f"{verdict} {rule}".encode() for _, rule, verdict in keyed]
        digests = np.array([k for k, _, _ in keyed], np.uint64)
        ends = np.cumsum([0, *map(len, texts)]).astype(np.uint64)
        content = digests.tobytes() + ends.tobytes() + b"".join(texts)
        if len(content) > MOST_BYTES:
            raise ValueError(f"the rules take {len(content)} bytes; {MOST_BYTES} fit an index, so split them into several")
        lengths = {len(rule.encode()) - rule.encode().index(b"/") for rule in known}
        return UrlIndex(content, len(keyed), tuple(sorted(lengths)))


class _Lookup:
    """An index in a file of the executor that is mapped into memory and gone when the task ends."""

    def __init__(self, index: UrlIndex):
        self.file = tempfile.TemporaryFile()
        self.file.write(index.content or b"\0")
        self.file.flush()
        data = np.memmap(self.file, np.uint8, "r")
        n = index.rules
        self.digests, self.ends, self.texts = data[: 8 * n].view(np.uint64), data[8 * n : 16 * n + 8].view(np.uint64), data[16 * n + 8 :]

    def verdicts(self, candidates: list[str]) -> dict[int, str]:
        """The verdicts of the candidates that are rules, by their places in the list."""
        keys = np.fromiter(map(xxhash.xxh64_intdigest, candidates), np.uint64, len(candidates))
        found: dict[int, str] = {}
        at = np.searchsorted(self.digests, keys)
        open_ = np.flatnonzero(at < len(self.digests))
        while len(open_ := open_[self.digests[np.minimum(at[open_], len(self.digests) - 1)] == keys[open_]] if len(self.digests) else open_[:0]):
            for i in open_:
                verdict, _, rule = bytes(self.texts[int(self.ends[at[i]]) : int(self.ends[at[i] + 1])]).decode().partition(" ")
                if rule == candidates[i]:
                    found[int(i)] = verdict
            at[open_] += 1  # the next key may be equal, with another string
            open_ = open_[at[open_] < len(self.digests)]
        return found


def _candidates(host: str, path: str, lengths: tuple[int, ...], longest: int) -> Iterator[str]:
    """Host and parent domains of at most `longest` letters with each path prefix, the longest first."""
    raw = path.encode()
    prefixes = [p for p in (raw[:n].decode(errors="ignore") for n in lengths if n <= len(raw))]
    over = max(len(host) - longest, 0)
    hosts, dot = [] if over else [host], host.find(".", max(over - 1, 0))
    while dot >= 0:
        hosts.append(host[dot + 1 :])
        dot = host.find(".", dot + 1)
    yield from sorted((h + p for h in hosts for p in prefixes), key=len, reverse=True)


def judge_urls(pages: DataFrame, index: UrlIndex, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row by its URL.

    A rule fits its host and all subdomains if the path starts with the rule's; the
    longest wins. Without a fitting rule, `rule` is null and the verdict `otherwise`.
    A null URL, or one without "://", has an empty host and path and fits no rule.
    """
    sent = pages.sparkSession.sparkContext.broadcast(index)
    parts = r"^(?s).*?://([^/?#]*)([^?#]*)"
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    address = F.coalesce(F.col(url), F.lit(""))
    split = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": F.translate(F.regexp_extract(address, parts, 1), capitals, capitals.lower()), "path": F.regexp_extract(address, parts, 2)}
    )
    schema = split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(None).cast("string")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _Lookup(sent.value)
        longest = int(np.diff(lookup.ends).max(initial=0))
        for batch in batches:
            candidates, row = [], []
            for i, (host, path) in enumerate(zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True)):
                own = list(_candidates(host, path, sent.value.path_lengths, longest))
                candidates += own
                row += [i] * len(own)
            rules, verdicts = [None] * batch.num_rows, [otherwise] * batch.num_rows
            for at, verdict in sorted(lookup.verdicts(candidates).items()):
                if rules[row[at]] is None:
                    rules[row[at]], verdicts[row[at]] = candidates[at], verdict
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rules, pa.string()), pa.array(verdicts, pa.string())], names=schema.names)

    return split.mapInArrow(run, schema)
