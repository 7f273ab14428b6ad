"""N-gram language model of any corpus size, in compact tries that are mapped from files.

Counting covers all training documents: tasks count their n-grams, and the counts
meet by key range. Each range becomes one trie file per order:

- its contexts, as sorted hashes in an Elias-Fano sequence;
- for each context, a pointer to its successors, in a second such sequence, as
  pointers only rise;
- the successors, sorted within their context, each with its discounted
  probability in eight bits (sixteen where a context is so frequent that eight
  don't reach);
- the share that a context leaves to shorter ones, where it has several
  successors. A single successor's probability gives it by itself.

A word's probability is its share after the longest context, plus what that
context leaves over times its probability after the next shorter one, down to
the smoothed frequency of the word itself. These sum to one in every context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from refpay.llm.elias_fano import EliasFano, pack, unpack
from refpay.llm.key_sets import as_parts, by_range, count_keys, load, merged, ranges_for, save, sequence, shared_folder
from refpay.llm.text import mix64, release_memory, slices, word_hashes

ORDER = 3

#: Bytes of text for each word, space included.
BYTES_PER_WORD = 6.5

#: What each n-gram's count gives up to words not seen after its context.
DISCOUNT = 0.75

#: Added to each word's count, one unknown word included.
ADDED = 0.1

#: An n-gram's key is the hash of its context in the upper bits and of its last word in these lower ones.
WORD_BITS = 26

#: Steps of a probability's code per power of ten.
CODE_STEPS = 32

#: Bytes of text that a task scores at once: as every key range is visited each time, few large steps are quicker.
SCORED_AT_ONCE = 8 << 20

START, END = np.uint64(0x5374617274), np.uint64(0x456E64)
_WORD_MASK = np.uint64((1 << WORD_BITS) - 1)


def ngram_keys(data: np.ndarray, offsets: np.ndarray, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For each length from 1 to ``order`` the key of the n-gram that ends at each token, and where texts begin.

    Every text is its words and one end token; contexts that reach before the
    text are filled up with a start token.
    """
    hashes, bounds = word_hashes(data, offsets)
    tokens = np.insert(hashes, bounds[1:], END)
    begin = bounds[:-1] + np.arange(len(bounds) - 1)
    place = np.arange(len(tokens)) - np.repeat(begin, np.diff(np.append(begin, len(tokens))))
    keys, context = [mix64(tokens)], np.zeros(len(tokens), np.uint64)
    for back in range(1, order):
        before = np.full(len(tokens), START)
        before[back:] = np.where(place[back:] >= back, tokens[:-back], START)
        context = mix64(context * np.uint64(0x9E3779B97F4A7C15) + before + np.uint64(back))
        keys.append(context & ~_WORD_MASK | keys[0] & _WORD_MASK)
    return keys, begin


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of sorted values, and the place of each value among them."""
    new = np.append(True, values[1:] != values[:-1])[: len(values)]
    return values[new], np.cumsum(new) - 1


def _chance(codes: np.ndarray) -> np.ndarray:
    """The probabilities that these codes stand for."""
    return 10.0 ** (codes.astype(np.float64) / -CODE_STEPS)


#: The probability of each code: with any 64-bit count, codes stay below this many.
_CHANCES = _chance(np.arange(1_024))


def _level(keys: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """The trie of one key range of n-grams longer than a word."""
    context = keys >> np.uint64(WORD_BITS)
    first = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
    context = context[first]
    # Ranges are large, so steps work in place.
    exact = np.log10(counts - DISCOUNT)
    exact -= np.repeat(np.log10(np.add.reduceat(counts, first)), np.diff(np.append(first, len(keys))))
    exact *= -CODE_STEPS
    np.ceil(exact, out=exact)
    codes = exact.astype(np.min_scalar_type(int(exact.max())))
    del exact
    left = 1 - np.add.reduceat(_CHANCES[codes], first)
    several = np.flatnonzero(np.diff(np.append(first, len(keys))) > 1)
    return {
        **as_parts("contexts", EliasFano.of(context, 64 - WORD_BITS)),
        **as_parts("pointers", EliasFano.of(np.append(first, len(keys)), len(keys).bit_length()), by_place=True),
        **as_parts("several", EliasFano.of(several, len(context).bit_length())),
        "words": pack(keys & _WORD_MASK, WORD_BITS),
        "codes": codes,
        "left": left[several].clip(0, 1).astype(np.float32),
    }


@dataclass(frozen=True)
class NgramModel:
    """Where a trained model's files are, one per n-gram length and key range, and the size of its training text."""

    folder: str
    order: int
    ranges: int
    files: frozenset[tuple[int, int]]
    tokens: int
    distinct: int

    def opened(self, length: int, part: int) -> dict[str, np.ndarray] | None:
        return load(f"{self.folder}/{length}-{part}.arrow") if (length, part) in self.files else None

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """How often each word occurs in the training text."""
        counts = np.zeros(len(keys), np.int64)
        for part, at in by_range(keys, self.ranges):
            if (level := self.opened(1, part)) is not None:
                distinct, run = _distinct(keys[at])
                found = sequence("words", level).find(distinct)[run]
                counts[at[found >= 0]] = level["counts"][found[found >= 0]]
        return counts

    def _successors(self, level: dict[str, np.ndarray], contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each context the first and the end place of its successors, and what it leaves to shorter ones."""
        low, high, left = np.zeros(len(contexts), np.int64), np.zeros(len(contexts), np.int64), np.ones(len(contexts))
        context = sequence("contexts", level).find(contexts)
        known = np.flatnonzero(context >= 0)
        context, pointers = context[known], sequence("pointers", level)
        several = sequence("several", level).find(context.astype(np.uint64))
        more = np.flatnonzero(several >= 0)
        low[known] = first = pointers.get(context).astype(np.int64)
        high[known] = first + 1
        high[known[more]] = pointers.get(context[more] + 1)
        left[known] = 1 - _CHANCES[level["codes"][first]]
        left[known[more]] = level["left"][several[more]]
        return low, high, left

    def refine(self, length: int, keys: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Probabilities of the last words after contexts of ``length`` - 1 words, given those after shorter ones."""
        result = shorter.copy()
        for part, at in by_range(keys, self.ranges):
            if (level := self.opened(length, part)) is None:
                continue
            # Keys come in order, so each n-gram and each context is looked up once for all its tokens.
            ngram, of_token = _distinct(keys[at])
            context, of_ngram = _distinct(ngram >> np.uint64(WORD_BITS))
            low, high, left = self._successors(level, context)
            low, high, left = low[of_ngram], high[of_ngram], left[of_ngram]
            word, words, open_ = ngram & _WORD_MASK, level["words"], np.arange(len(ngram))
            while len(open_ := open_[high[open_] - low[open_] > 1]):
                middle = (low[open_] + high[open_]) >> 1
                above = unpack(words, middle, WORD_BITS) > word[open_]
                high[open_[above]] = middle[above]
                low[open_[~above]] = middle[~above]
            hit = np.flatnonzero(low < high)
            hit = hit[unpack(words, low[hit], WORD_BITS) == word[hit]]
            share = np.zeros(len(ngram))
            share[hit] = _CHANCES[level["codes"][low[hit]]]
            result[at] = result[at] * left[of_token] + share[of_token]
        return result

    def rate(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per text: its tokens, those known, and the log10 probability by single words and by the whole model."""
        keys, begin = ngram_keys(data, offsets, self.order)
        counts = self.counts(keys[0])
        chance = base = (counts + ADDED) / (self.tokens + ADDED * (self.distinct + 1))
        for length in range(2, self.order + 1):
            chance = self.refine(length, keys[length - 1], chance)
        sums = (np.add.reduceat(x, begin) for x in ((counts > 0).astype(np.int64), np.log10(base), np.log10(chance)))
        return np.diff(np.append(begin, len(counts))), *sums


def train(docs: DataFrame, order: int = ORDER) -> NgramModel:
    """Count the n-grams of every ``text`` and write the model under the session's shared folder. Null texts are empty."""
    folder, ranges = shared_folder(docs, "ngrams"), ranges_for(docs, BYTES_PER_WORD)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        length, part = int(rows["kind"].iloc[0]), int(rows["range"].iloc[0])
        keys, counts = merged(rows)
        level = {**as_parts("words", EliasFano.of(keys, 64)), "counts": counts} if length == 1 else _level(keys, counts)
        save(f"{folder}/{length}-{part}.arrow", level)
        distinct, tokens = len(keys), int(counts.sum())
        del keys, counts, level
        release_memory()
        return pd.DataFrame({"length": [length], "range": [part], "distinct": [distinct], "tokens": [tokens]})

    built = count_keys(docs, lambda data, offsets: ngram_keys(data, offsets, order)[0], ranges).groupBy("kind", "range").applyInPandas(build, "length int, range int, distinct long, tokens long").collect()
    words = [r for r in built if r["length"] == 1]
    return NgramModel(folder, order, ranges, frozenset((r["length"], r["range"]) for r in built), sum(r["tokens"] for r in words), sum(r["distinct"] for r in words))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches put together until they have about ``SCORED_AT_ONCE`` bytes."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= SCORED_AT_ONCE:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Per row of (doc_id, text): doc_id, n_tokens, n_known, base_score and score; null texts are empty, with one end token."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["n_tokens", "n_known", "base_score", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _joined(batches):
            for start, end, data, offsets in slices(batch.column("text"), SCORED_AT_ONCE):
                ids = batch.column("doc_id").slice(start, end - start).cast(pa.int64())
                yield pa.record_batch([ids, *map(pa.array, shared.value.rate(data, offsets))], ["doc_id", *names])
        release_memory()

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double")
