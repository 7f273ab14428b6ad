"""Remove every byte that lies in a long string occurring more than once in the corpus.

All suffixes are compared by their first 400 bytes without sorting them all:

1. Names. Each position gets a name for the 3 bytes that begin there, then for 9,
   27, 81 and 243, each from three names of the step before, and last for 400.
   Names are 64-bit hashes, so equal strings have equal names everywhere.
2. A cover. In each 400-byte string the least name of 27 bytes near its beginning
   marks an anchor. Equal strings have their anchors at the same place, so only
   anchors, one in about 64 positions, need to be compared at first.
3. Comparison. Names meet sorted, by range, and equal neighbours are repeats. If
   all that surrounds an anchor occurs elsewhere too, all strings that belong to
   it are repeats. Where only part of it does, at the edges of repeated passages,
   the strings themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refpay.llm.key_sets import KeySet, frequent_keys
from refpay.llm.repeated_passages import find_repeated_passages
from refpay.llm.text import mix64, release_memory, slices

LENGTH = 400

#: Of a string's first positions, the one with the least name is its anchor.
NEAR = 128

#: Bytes between anchors on average.
SPACING = 64

#: Positions named at once; the arrays then stay in a core's own cache.
BLOCK = 1 << 15

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
_BYTES = np.random.default_rng(400).integers(0, 2**64 - 1, 256, np.uint64)


def _of_three(names: np.ndarray, step: int) -> np.ndarray:
    """Names of three times the length, from the names at i, i + step and i + 2 * step.

    Sums alone would give strings with two bytes swapped the same name, as factors
    of several steps can change places; so every step ends by scrambling.
    """
    joined = names[: -2 * step] * _A
    joined += names[step:-step]
    joined *= _B
    joined += names[2 * step :]
    joined *= _C
    joined ^= joined >> np.uint64(32)
    return joined


def _names(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each 400-byte string in ``data``: its name, its anchor's distance from its begin, and the anchor's core."""
    names, length = _BYTES[data], 1
    while length < 243:
        names, length = _of_three(names, length), length * 3
        if length == 27:
            # Place in the lower bits: of equal names the first one is least.
            least = (names ^ names >> np.uint64(29)) * _A
            least &= ~np.uint64((1 << 20) - 1)
            least |= np.arange(len(least), dtype=np.uint64)
    for step in (1, 2, 4, 8, 16, 32, 64):
        least = np.minimum(least[:-step], least[step:])
    count = len(data) - LENGTH + 1
    anchor = (least[:count] & np.uint64((1 << 20) - 1)).astype(np.int64)
    whole = names[:count] * _A
    whole += names[LENGTH - 243 :]
    return mix64(whole), anchor - np.arange(count), names[anchor]


@dataclass
class Strings:
    """The 400-byte strings of some texts: where they begin, their names, and the run of them that share each anchor."""

    begin: np.ndarray
    names: np.ndarray
    first: np.ndarray  # per anchor: its first string, as a place in ``begin``
    cores: np.ndarray  # per anchor: the name of the bytes after it that all its strings hold
    around: np.ndarray  # per anchor: a name for all that its strings hold

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(np.append(self.first, len(self.begin)))

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Strings:
        counts = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
        if not counts.sum():
            none = np.zeros(0, np.int64)
            return cls(none, none.view(np.uint64), none, none.view(np.uint64), none.view(np.uint64))
        begin = np.arange(counts.sum()) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)
        count = len(data) - LENGTH + 1
        names, ahead, cores = np.empty(count, np.uint64), np.empty(count, np.int64), np.empty(count, np.uint64)
        for k in range(0, count, BLOCK):
            some = slice(k, min(k + BLOCK, count))
            names[some], ahead[some], cores[some] = _names(data[k : some.stop + LENGTH - 1])
        names, ahead, cores = names[begin], ahead[begin], cores[begin]
        first = np.flatnonzero(np.append(True, (ahead[1:] != ahead[:-1] - 1) | (np.diff(begin) != 1)))
        last = np.append(first[1:], len(begin)) - 1
        place = ahead[first].astype(np.uint64) << np.uint64(8) | (last - first).astype(np.uint64)
        return cls(begin, names, first, mix64(cores[first]), mix64(names[first] * _A + names[last] * _B + place))


@dataclass(frozen=True)
class Repeats:
    """What repeats in a corpus: surroundings of anchors, and single strings of the anchors that these don't settle."""

    around: KeySet
    unsettled: KeySet
    strings: KeySet

    def marked(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Whether each byte lies in a repeated string."""
        found = Strings.of(data, offsets)
        repeated = np.repeat(self.around.holds(found.around), found.sizes)
        open_ = np.flatnonzero(np.repeat(self.unsettled.holds(found.cores), found.sizes) & ~repeated)
        repeated[open_] = self.strings.holds(found.names[open_])
        begin = found.begin[repeated]
        change = np.bincount(begin, minlength=len(data) + 1) - np.bincount(begin + LENGTH, minlength=len(data) + 1)
        return np.cumsum(change)[:-1] > 0


def find_repeats(docs: DataFrame) -> Repeats:
    """Compare all 400-byte strings of every ``text``; see the module's text for the steps."""

    def surroundings(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        found = Strings.of(data, offsets)
        return [found.cores, found.around]

    cores, around = frequent_keys(docs, surroundings, SPACING)

    def edges(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        found = Strings.of(data, offsets)
        alone = ~around.holds(found.around)
        return [found.cores[alone][cores.holds(found.cores[alone])]]

    [unsettled] = frequent_keys(docs, edges, SPACING, least=1)

    def strings(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        found = Strings.of(data, offsets)
        return [found.names[np.repeat(unsettled.holds(found.cores), found.sizes)]]

    return Repeats(around, unsettled, *frequent_keys(docs, strings, SPACING))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Take repeated strings out of every document's ``text``.

    Adds n_bytes, n_removed, n_spans (removed runs) and kept, the remaining
    UTF-8 bytes joined; earlier columns of these names are replaced. All
    occurrences of a repeated string go, the first one included; a string may
    overlap itself. Null texts are empty. Texts under 400 bytes stay as they are.
    """
    repeats = find_repeats(docs)

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            parts = [_cut(repeats.marked(data, offsets), data, offsets) for _, _, data, offsets in slices(column)]
            yield pa.concat_arrays(parts or [_cut(np.zeros(0, bool), np.zeros(0, np.uint8), np.zeros(1, np.int64))])
        release_memory()

    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept")
    return docs.withColumn("_cut", cut("text")).select(*docs.columns, "_cut.*")


def _cut(gone: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    removed = np.append(0, np.cumsum(gone))[offsets]
    opens = gone & ~np.append(False, gone[:-1])
    begins = offsets[:-1][offsets[:-1] < len(data)]
    opens[begins] = gone[begins]
    spans = np.append(0, np.cumsum(opens))[offsets]
    return pa.StructArray.from_arrays(
        [*map(pa.array, (np.diff(offsets), np.diff(removed), np.diff(spans))), _joined(data[~gone], offsets - removed).cast(pa.binary())],
        ["n_bytes", "n_removed", "n_spans", "kept"],
    )


def _joined(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(data)])


def without_repeats(docs: DataFrame, words: int | None = None) -> DataFrame:
    """The documents with repeated strings gone from ``text``; a character of which a byte goes, goes whole.

    With ``words``, passages of so many words that occur more than once go too, even
    if they are shorter than 400 bytes. Null texts stay null. A document of nothing but repeats stays, with an
    empty text.
    """
    repeats = [find_repeats(docs)]
    if words is not None:
        repeats.append(find_repeated_passages(docs, words))

    @F.arrow_udf("string")
    def cut(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            parts = [pa.array([], pa.string())]
            for _, _, data, offsets in slices(column):
                gone = np.logical_or.reduce([some.marked(data, offsets) for some in repeats])
                if len(data):
                    character = np.cumsum((data & 0xC0) != 0x80) - 1
                    gone = (np.bincount(character, gone) > 0)[character]
                parts.append(_joined(data[~gone], offsets - np.append(0, np.cumsum(gone))[offsets]).cast(pa.string()))
            yield pa.concat_arrays(parts)
        release_memory()

    return docs.withColumn("text", F.when(F.col("text").isNotNull(), cut("text")))
