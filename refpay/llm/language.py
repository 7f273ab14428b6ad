"""Language identification by a small convolutional network over bytes.

Filters two, three and four bytes wide slide over fixed-length windows of a
text. The strongest response of each filter in a window (max pooling) goes into
a softmax over the languages. A filter is stored as one weight per byte value
and place, so applying it is a table lookup. The network is trained in numpy
with Adam on windows of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refpay.llm.text import release_memory, slices

WIDTHS = (2, 3, 4)
FILTERS = 16
WINDOW = 256

#: Labelled documents per language that training reads, about; each gives one window.
TRAIN_PER_LANGUAGE = 2_000

#: Windows a task scores at once.
BATCH = 1_024

UNKNOWN = "und"

#: The letters that are one byte long.
IS_LETTER = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])


@dataclass
class ByteNet:
    """Filter weights per width (width, 256, FILTERS), filter biases, and the output layer."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter, and where it is, for rows of WINDOW + max width - 1 bytes."""
        best, where = [], []
        for table in self.tables:
            total = table[0][windows[:, :WINDOW]]
            for k in range(1, len(table)):
                total += table[k][windows[:, k : WINDOW + k]]
            at = total.argmax(axis=1)
            where.append(at)
            best.append(np.take_along_axis(total, at[:, None], 1)[:, 0])
        return np.maximum(np.hstack(best) + self.bias, 0), np.hstack(where)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return _softmax(self.responses(windows)[0] @ self.out + self.out_bias)

    def rate(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best language of each text and its mean probability; texts without a letter get the index after the last and 0."""
        begin, row, length = windows_of(data, offsets)
        total, sizes = np.zeros((len(offsets) - 1, len(self.languages))), np.diff(offsets)
        for k in range(0, len(begin), BATCH):
            some = slice(k, k + BATCH)
            found = self.probabilities(window_bytes(data, begin[some], offsets[row[some] + 1]))
            np.add.at(total, row[some], found * length[some, None])
        total /= np.maximum(sizes, 1)[:, None]
        known = np.diff(np.append(0, np.cumsum(IS_LETTER[data]))[offsets]) > 0
        for k in np.flatnonzero(~known & (sizes > 0)):
            known[k] = any(map(str.isalpha, data[offsets[k] : offsets[k + 1]].tobytes().decode()))
        return np.where(known, total.argmax(axis=1), len(self.languages)), np.where(known, total.max(axis=1).clip(0, 1), 0.0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut each row's bytes into windows: where each begins, its row, and its length (the last of a row may be short)."""
    counts = -(-np.diff(offsets) // WINDOW)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = offsets[row] + place * WINDOW
    return begin, row, np.minimum(offsets[row + 1] - begin, WINDOW)


def window_bytes(data: np.ndarray, begin: np.ndarray, row_end: np.ndarray) -> np.ndarray:
    """The windows' bytes with the overhang of the widest filter; zeros after the end of a row."""
    at = begin[:, None] + np.arange(WINDOW + max(WIDTHS) - 1)
    return np.where(at < row_end[:, None], data[np.minimum(at, len(data) - 1)], 0)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 900, batch: int = 64, rate: float = 0.01, seed: int = 1) -> ByteNet:
    """Fit the network to windows (see ``window_bytes``) and the index of each one's language."""
    rng = np.random.default_rng(seed)
    filters = FILTERS * len(WIDTHS)
    net = ByteNet(
        languages,
        [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(filters, np.float32),
        rng.normal(0, 0.2, (filters, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    parts = [*net.tables, net.bias, net.out, net.out_bias]
    mean, spread = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(windows), batch)
        x, y = windows[pick], labels[pick]
        hidden, where = net.responses(x)
        wrong = _softmax(hidden @ net.out + net.out_bias)
        wrong[np.arange(batch), y] -= 1
        wrong /= batch
        back = (wrong @ net.out.T) * (hidden > 0)
        slopes = []
        for n, table in enumerate(net.tables):
            own, slope = slice(n * FILTERS, (n + 1) * FILTERS), np.zeros_like(table)
            for k in range(len(table)):
                # Only the window's strongest place of a filter learns.
                np.add.at(slope[k], (np.take_along_axis(x, where[:, own] + k, 1), np.arange(FILTERS)[None, :]), back[:, own])
            slopes.append(slope)
        slopes += [back.sum(axis=0), hidden.T @ wrong, wrong.sum(axis=0)]
        for p, g, m, v in zip(parts, slopes, mean, spread):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def train_on(docs: DataFrame, usable: Column, per_language: int = TRAIN_PER_LANGUAGE) -> ByteNet | None:
    """Train on the rows where ``usable`` holds and ``text`` and ``lang`` are not null; None if there are none.

    Reads one window from each of about ``per_language`` documents of every
    language, chosen by a hash of the id, so the driver's share is bounded by
    the number of languages, not by the table.
    """
    labelled = docs.where(usable & F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "lang", "text")
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    wanted = F.lit(False)
    for lang, n in counts.items():
        wanted = wanted | ((F.col("lang") == lang) & (part < per_language / n))
    begin = 1 + F.pmod(F.xxhash64("doc_id", F.lit("window")), F.greatest(F.length("text") - WINDOW // 2, F.lit(1))).cast("int")
    rows = labelled.where(wanted).select("doc_id", "lang", F.col("text").substr(begin, F.lit(WINDOW)).alias("text")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["lang"]))
    languages = sorted(counts)
    texts = [np.frombuffer(r["text"].encode()[:WINDOW], np.uint8) for r in rows]
    # Short texts are to be known too, so part of the windows are cut short.
    texts = [t[: max(24, len(t) // 4)] if k % 4 == 0 else t for k, t in enumerate(texts)]
    windows = np.stack([np.pad(t, (0, WINDOW + max(WIDTHS) - 1 - len(t))) for t in texts])
    return train(windows, np.array([languages.index(r["lang"]) for r in rows]), languages)


def identify(docs: DataFrame, net: ByteNet | None) -> DataFrame:
    """Add ``lang_pred`` (string) and ``score`` (double, 0 to 1) to every document; earlier columns of these names go.

    All windows of the whole text are scored, and their probabilities averaged
    by length. A null text, and one without any letter, is ``und`` with score
    0; so is every text without a network.
    """
    docs = docs.drop("lang_pred", "score")
    if net is None:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        net = shared.value
        names = np.array([*net.languages, UNKNOWN], object)
        for column in texts:
            parts = [net.rate(data, offsets) for _, _, data, offsets in slices(column)]
            best, score = map(np.concatenate, zip(*parts)) if parts else (np.zeros(0, int), np.zeros(0))
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score, pa.float64())], ["lang_pred", "score"])
        release_memory()

    return docs.withColumn("_found", predict("text")).select(*docs.columns, "_found.*")
