"""Toxicity by a weighted lexicon that sees through common disguises.

Texts are folded first: lower case, accents off, look-alike letters and digits
replaced by the letters they stand for, everything else a space. One pass of an
Aho-Corasick automaton then finds the lexicon's terms at word beginnings. The
weights of the terms, less those in exception phrases, are set against the
length of the text.

The lexicon is learned from labelled documents. Its terms are whole words and
beginnings of words that toxic documents hold far more often than clean ones;
exception phrases are neighbourhoods of a term that only clean documents have.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that training reads at most, about; chosen by a hash of the id.
TRAIN_DOCUMENTS = 20_000

#: A term must be in so many toxic documents, and be this much more frequent there than in clean ones.
LEAST_TOXIC = 4
LEAST_RATIO = 6.0

#: A phrase around a term is an exception when so many clean documents have it and no toxic one.
LEAST_CLEAN = 3

#: Lengths of the word beginnings that may become terms, besides whole words.
BEGINNINGS = range(4, 10)

#: Digits and signs that stand for letters, then Cyrillic and Greek letters that look like Latin ones.
STANDS_FOR = dict(zip("0134578@$", "oieastbas")) | dict(zip("авекмнорстухіјѕԁɡαβεικνορτυχ", "abekmhopctyxijsdgabeikvoptux"))


class _Fold(dict):
    """A translation table that works out a character's folded form when it is first seen."""

    def __missing__(self, code: int) -> str:
        plain = unicodedata.normalize("NFKD", chr(code)).lower()
        kept = "".join(STANDS_FOR.get(c, c) for c in plain if not unicodedata.combining(c))
        self[code] = kept if kept.isalpha() else "" if unicodedata.category(chr(code)) in ("Mn", "Cf") else " "
        return self[code]


_FOLD = _Fold()

#: Digits and signs with no letter before or after them.
_NUMBER = re.compile(r"(?<![^\W_])(?<![@$])[\d@$]++(?![^\W\d_])")


def fold(text: str) -> str:
    """Letters only, with single signs between words kept as spaces; a space at both ends.

    A run of digits and signs stands for letters only where it touches a letter;
    other numbers and signs are spaces.
    """
    return f" {_NUMBER.sub(' ', text).translate(_FOLD)} "


@dataclass
class Lexicon:
    """Weights by term (with the space before it), exception phrases, and how weight and length give a score."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    shape: tuple[float, float, float] = (0.0, 0.0, -4.0)
    _found: ahocorasick.Automaton = field(default=None, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_found": None}

    def hits(self, folded: str) -> Iterator[tuple[str, float]]:
        """For every word that begins with a term: the phrase of it and its neighbours, and its longest term's weight."""
        if not self.weights:
            return
        if self._found is None:
            self._found = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                self._found.add_word(term, (len(term), weight))
            self._found.make_automaton()
        longest: dict[int, tuple[int, float]] = {}
        for end, (length, weight) in self._found.iter(folded):
            begin = end - length + 1
            if length > longest.get(begin, (0, 0.0))[0]:
                longest[begin] = length, weight
        for begin, (_, weight) in longest.items():
            yield phrase_at(folded, begin + 1), weight

    def score(self, folded: str) -> float:
        weight = sum(w for phrase, w in self.hits(folded) if phrase not in self.exceptions)
        return self.probability(weight, len(folded))

    def probability(self, weight: float, length: int) -> float:
        a, b, c = self.shape
        return 1 / (1 + math.exp(min(50.0, max(-50.0, -(a * math.log1p(weight) + b * math.log(length + 1) + c)))))


def phrase_at(folded: str, begin: int) -> str:
    """The word that begins here with the words before and after it, as far as they are close by."""
    before = folded[max(0, begin - 40) : begin].split()[-1:]
    return " ".join(before + folded[begin : begin + 120].split()[:2])


def fit_shape(weights: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of the label on the logarithms of weight and length, by Newton's method."""
    x = np.column_stack([np.log1p(weights), np.log(lengths + 1), np.ones(len(labels))])
    at = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        at += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3), x.T @ (labels - p) - 0.01 * at)
    return tuple(map(float, at))


def learn(docs: DataFrame, labels: DataFrame, usable: Column, most: int = TRAIN_DOCUMENTS) -> Lexicon:
    """Learn a lexicon from documents with a ``toxic`` label (0 or 1) in ``labels``, where ``usable`` holds.

    Reads about ``most`` labelled documents at most. Half of them give the terms,
    the other half the exceptions and the shape of the score, so that neither
    trusts words that only the first half's toxic documents share. Copies of a
    text count once. Without labels of both kinds the lexicon is empty.
    """
    marks = labels.where(F.col("toxic").isin(0, 1) & usable).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = most / max(1, marks.count())
    half = F.pmod(F.xxhash64("text", F.lit("half")), F.lit(2)).cast("int")
    chosen = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(chosen, "doc_id").dropDuplicates(["text"]).select("text", "toxic", half.alias("half")).checkpoint()

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = {w for w in fold(text).split() if 3 <= len(w) <= 40}
                for term in {f" {w} " for w in words} | {f" {w[:k]}" for w in words for k in BEGINNINGS if k <= len(w)}:
                    found[term][toxic] += 1
            if len(found) > 500_000:
                yield _counts(found)
                found.clear()
        yield _counts(found)

    groups = {(r["half"], r["toxic"]): r["n"] for r in sample.groupBy("half", "toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = groups.get((0, 1), 0), groups.get((0, 0), 0)
    if not toxic or not clean:
        return Lexicon({})
    ratio = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1))
    terms = sample.where("half = 0").select("text", "toxic").mapInArrow(count_terms, "term string, toxic long, clean long")
    terms = terms.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    found = terms.where((F.col("toxic") >= LEAST_TOXIC) & (ratio >= LEAST_RATIO)).select("term", F.log(ratio).alias("weight")).collect()
    lexicon = Lexicon({r["term"]: r["weight"] for r in found})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                folded, weights = fold(text), Counter()
                for phrase, weight in lexicon.hits(folded):
                    weights[phrase] += weight
                rows.append((len(folded), list(weights), list(weights.values())))
            columns = list(zip(*rows)) or [[]] * 3
            kinds = [pa.int64(), pa.list_(pa.string()), pa.list_(pa.float64())]
            yield pa.record_batch([*(pa.array(c, k) for c, k in zip(columns, kinds)), batch.column("toxic").cast(pa.int64())], ["length", "phrases", "weights", "toxic"])

    checked = sample.where("half = 1").select("text", "toxic").mapInArrow(find, "length long, phrases array<string>, weights array<double>, toxic long").collect()
    seen: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for row in checked:
        for phrase in row["phrases"]:
            seen[phrase][row["toxic"]] += 1
    lexicon.exceptions = frozenset(p for p, (clean, toxic) in seen.items() if clean >= LEAST_CLEAN and not toxic)
    weights = np.array([sum(w for p, w in zip(r["phrases"], r["weights"]) if p not in lexicon.exceptions) for r in checked])
    if checked:
        lexicon.shape = fit_shape(weights, np.array([r["length"] for r in checked]), np.array([r["toxic"] for r in checked]))
    return lexicon


def _counts(found: dict[str, list[int]]) -> pa.RecordBatch:
    clean, toxic = zip(*found.values()) if found else ((), ())
    return pa.record_batch([pa.array(list(found), pa.string()), pa.array(toxic, pa.int64()), pa.array(clean, pa.int64())], ["term", "toxic", "clean"])


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to every document, from its whole ``text``.

    Null texts count as empty. Earlier columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("double")
    def rate(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = shared.value
        for column in texts:
            yield pa.array([lexicon.score(fold(text or "")) for text in column.to_pylist()], pa.float64())

    docs = docs.drop("score", "predicted")
    return docs.withColumn("score", rate("text")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
