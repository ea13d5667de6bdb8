"""Token ids of whole texts, for tokenizers that take words one by one.

A word tokenizer drops white space and never joins letters with the punctuation after
them, so a text's ids are those of its words in a row. A byte-level tokenizer keeps white
space, but joins it only with the word after it. Texts repeat most of their words: each
worker encodes a word once and remembers its ids.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerlake.llm.words import SPACE, Words

#: Words whose ids a worker remembers; beyond that it starts anew.
REMEMBERED = 2_000_000
#: Words that are encoded as one text, and such texts whose encodings are held at once.
_TOGETHER, _ENCODED = 64, 256


class WordTokenizer:
    """Encodes texts by the definition (JSON) of a tokenizer."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        for text in ("of the", "the,", "The"):
            parts = {"of the": ("of", "the"), "the,": ("the", ","), "The": ("the",)}[text]
            if self._ids(text) != [i for part in parts for i in self._ids(part)]:
                raise ValueError("the tokenizer doesn't take words one by one, without regard to case")
        self.special = {token.content.encode(): i for i, token in self.tokenizer.get_added_tokens_decoder().items() if token.special}
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Remember the ids of new words; `hashes` are sorted."""
        sizes, found = [], []
        mark, number = next(iter(self.special.items()), (b"", -1))
        groups = [words[i : i + _TOGETHER] for i in range(0, len(words), _TOGETHER)]
        for at in range(0, len(groups), _ENCODED):
            some = groups[at : at + _ENCODED]
            done = self.tokenizer.encode_batch([mark.decode().join(g) for g in some], add_special_tokens=False)
            for group, ids in zip(some, (np.array(x.ids, np.int64) for x in done), strict=True):
                cuts = np.flatnonzero(ids == number)
                if mark and len(cuts) == len(group) - 1:
                    sizes.append(np.diff(cuts, prepend=-1, append=len(ids)) - 1)
                    found.append(ids[ids != number])
                else:
                    each = [self._ids(word) for word in group]
                    sizes.append(np.array([len(x) for x in each]))
                    found += [np.array(x, np.int64) for x in each]
        sizes = np.concatenate(sizes)
        at = np.searchsorted(self.known, hashes)
        self.begin = np.insert(self.begin, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.size = np.insert(self.size, at, sizes)
        self.known = np.insert(self.known, at, hashes)
        self.ids = np.concatenate([self.ids, *(x.astype(np.uint32) for x in found)])

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each followed by `end`, and where each text's begin."""
        words = Words(texts)
        raw = words.data.tobytes()
        low = raw.lower()
        if not any(token in low for token in self.special):
            words = Words(texts, lower=True)  # special tokens alone differ by case
            raw = low
            letter = np.zeros(256, bool)
            letter[[*range(0x30, 0x3A), *range(0x61, 0x7B)]] = True
            last = words.data[words.end - 1]
            cut = np.flatnonzero((words.end - words.start > 1) & ((last == 0x2C) | (last == 0x2E)) & letter[words.data[words.end - 2]])
            start, finish = np.insert(words.start, cut + 1, words.end[cut] - 1), np.insert(words.end, cut, words.end[cut] - 1)
            words.start, words.end = start, finish
            words.first = np.searchsorted(start, words.offsets)
        return self._encode_spans(words, raw, end)

    def _encode_spans(self, words: Words, raw: bytes, end: int) -> tuple[np.ndarray, np.ndarray]:
        """See `encode`; `words` are the spans of `raw` that are encoded one by one."""
        hashes = words.hashes()
        distinct, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        place = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != distinct[inside]
        if new.any():
            spans = zip(words.start[at[new]], words.end[at[new]], strict=True)
            self._learn(distinct[new], [raw[i:j].decode(errors="replace") for i, j in spans])
            place = np.searchsorted(self.known, distinct)
        sizes, begin = self.size[place][inverse], self.begin[place][inverse]
        done = np.cumsum(sizes)
        flat = self.ids[np.repeat(begin - done + sizes, sizes) + np.arange(done[-1] if len(done) else 0)]
        first = np.concatenate([[0], done])[words.first]
        return np.insert(flat, first[1:], end), first + np.arange(len(first))


#: Bytes that a letter or digit a-z, A-Z, 0-9 consists of.
_PLAIN = np.zeros(256, bool)
_PLAIN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


class ByteTokenizer(WordTokenizer):
    """Encodes texts by the definition (JSON) of a byte-level tokenizer that never joins a word with the white space after it.

    A span is white space and all that follows up to the next white space, or up to a comma
    or full stop after a letter or digit. Its ids don't depend on the text around it.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        for parts in (("of", " the"), ("the", ","), ("a", "\n\n b"), ("it's", "  \n")):
            if self._ids("".join(parts)) != [i for part in parts for i in self._ids(part)]:
                raise ValueError("the tokenizer joins words with the white space after them")
        self.special = {token.content.encode(): i for i, token in self.tokenizer.get_added_tokens_decoder().items() if token.special}
        self._forget()

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each followed by `end`, and where each text's begin."""
        words = Words(texts)
        data = words.data
        blank = SPACE[data]
        cut = np.zeros(len(data), bool)
        cut[1:] = (blank[1:] & ~blank[:-1]) | (((data[1:] == 0x2C) | (data[1:] == 0x2E)) & _PLAIN[data[:-1]])
        # Some non-ASCII characters are white space too: U+0085, U+00A0, and a few of U+1680 to U+3000.
        cut[2:] &= (data[:-2] != 0xC2) | ((data[1:-1] != 0x85) & (data[1:-1] != 0xA0))
        cut[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3) | ~np.isin(data[1:-2], (0x80, 0x81, 0x9A))
        cut[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
        words.start = np.flatnonzero(cut)
        words.end = np.append(words.start[1:], len(data)) if len(words.start) else words.start
        words.first = np.searchsorted(words.start, words.offsets)
        return self._encode_spans(words, data.tobytes(), end)


@lru_cache(maxsize=1)
def byte_tokenizer(definition: str) -> ByteTokenizer:
    """The worker's byte-level tokenizer for a definition, with what it remembers."""
    return ByteTokenizer(definition)


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer for a definition, with what it remembers."""
    return WordTokenizer(definition)
