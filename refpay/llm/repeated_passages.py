"""Find passages of so many words that occur more than once in the corpus, however few bytes they have.

Of the shorter runs of words inside a passage, the one with the least hash is its
anchor. Equal passages have equal anchors at the same place, and neighbours mostly
share theirs, so anchors are counted first. Only passages whose anchor occurs again
are counted themselves. Passages are told apart by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from refpay.llm.key_sets import KeySet, frequent_keys
from refpay.llm.text import IS_SPACE, find_words, mix64, word_codes

#: Bytes of text for each word, space included.
BYTES_PER_WORD = 6.5

_CODES = word_codes(IS_SPACE, lower=False)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 32) - 1)


@dataclass
class Passages:
    """All passages of some texts: the bytes where they begin and end, their hashes, and their anchors' places and hashes."""

    begin: np.ndarray
    end: np.ndarray
    names: np.ndarray
    anchors: np.ndarray
    cores: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, length: int) -> Passages:
        begin, end, hashes, bounds = find_words(data, offsets, _CODES)
        count, core = len(hashes) - length + 1, length // 2
        if count < 1:
            none = np.zeros(0, np.int64)
            return cls(none, none, none.view(np.uint64), none, none.view(np.uint64))
        cores = hashes[: len(hashes) - core + 1].copy()
        for k in range(1, core):
            cores *= _STEP
            cores += hashes[k : k + len(cores)]
        cores = mix64(cores)
        # Place in the lower bits: of equal hashes the first one is least.
        least, width = cores & ~_PLACE | np.arange(len(cores), dtype=np.uint64), 1
        while width < length - core + 1:
            step = min(width, length - core + 1 - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        at = np.flatnonzero(row[:count] == row[length - 1 :])
        anchors = (least[at] & _PLACE).astype(np.int64)
        return cls(begin[at], end[at + length - 1], mix64(cores[at] * _STEP + cores[at + length - core]), anchors, cores[anchors])


@dataclass(frozen=True)
class RepeatedPassages:
    """The passages of ``length`` words that occur more than once, and the anchors that occur more than once."""

    length: int
    cores: KeySet
    names: KeySet

    def marked(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Whether each byte lies in a repeated passage."""
        found = Passages.of(data, offsets, self.length)
        held = np.flatnonzero(self.cores.holds(found.cores))
        held = held[self.names.holds(found.names[held])]
        change = np.bincount(found.begin[held], minlength=len(data) + 1) - np.bincount(found.end[held], minlength=len(data) + 1)
        return np.cumsum(change)[:-1] > 0


def find_repeated_passages(docs: DataFrame, length: int) -> RepeatedPassages:
    """Compare all runs of ``length`` words, at least two, of every ``text``; words are what stands between white space."""

    def anchors(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        found = Passages.of(data, offsets, length)
        return [found.cores[np.diff(found.anchors, prepend=-1) != 0]]

    [cores] = frequent_keys(docs, anchors, BYTES_PER_WORD * max(1, length / 4))

    def names(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        found = Passages.of(data, offsets, length)
        return [found.names[cores.holds(found.cores)]]

    return RepeatedPassages(length, cores, *frequent_keys(docs, names, BYTES_PER_WORD))
