"""Quartile bucket digests: short fingerprints whose difference follows the difference of the texts.

A text's overlapping byte triplets are hashed into 256 buckets and counted. The
digest keeps, for every bucket, only the quartile its count falls into, and the
text's length on a logarithmic scale. Similar texts fill the buckets alike, so
few quartiles differ; the likeness of two digests is one less their difference,
as a share of what unrelated digests differ by.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 256

#: Cost of two quartiles that lie 0, 1, 2 or 3 apart; opposite ends count double.
STEP_COST = np.array([0, 1, 2, 6])

#: What digests with independent quartiles differ by on average; likeness is 0 from here on.
MOST_DIFFERENCE = int(BUCKETS * (6 * 1 + 4 * 2 + 2 * 6) / 16)


def digest(text: bytes) -> np.ndarray:
    """The quartile (0 to 3) of every bucket, and last the length on a scale of 8 steps per doubling."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    triplets = data[:-2] | data[1:-1] << 8 | data[2:] << 16 if len(data) > 2 else data[:0]
    counts = np.bincount((triplets * np.uint32(0x9E3779B1)) >> 24, minlength=BUCKETS)
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    return np.append((counts[:, None] > quartiles).sum(axis=1), min(255, round(8 * math.log2(len(text) + 1))))


def as_hex(code: np.ndarray) -> str:
    """Two hexadecimal digits of length, then four buckets a byte."""
    four = code[:-1].reshape(-1, 4)
    return bytes([code[-1], *(four @ [64, 16, 4, 1])]).hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """1 for equal digests, 0 for digests as different as those of unrelated texts."""
    difference = STEP_COST[np.abs(a[:-1] - b[:-1])].sum() + abs(int(a[-1]) - int(b[-1]))
    return 1.0 - min(int(difference), MOST_DIFFERENCE) / MOST_DIFFERENCE


def fingerprint(docs: DataFrame) -> DataFrame:
    """Add the column ``fingerprint`` to documents with a ``text``; a null text counts as empty.

    An earlier column of that name is replaced. Equal texts get equal
    fingerprints.
    """
    code = F.pandas_udf(lambda texts: texts.map(lambda t: as_hex(digest((t or "").encode()))), "string")
    return docs.withColumn("fingerprint", code(F.col("text")))


def in_id_order(docs: DataFrame) -> DataFrame:
    """Deal documents by ``doc_id`` into sorted runs, each ending with a copy of the document that follows it.

    Returns (run int, follows boolean, doc_id, text), every run whole in one
    partition and sorted. The run boundaries are document ids themselves, so
    the first document of a run is known before the shuffle and travels to the
    run before its own as well; the first of all follows the last of all. Texts
    are shuffled once. Null ids come first; rows of equal id are ordered by
    their text's hash.
    """
    spark = docs.sparkSession
    runs = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id"), F.lit(-(2**63)))
    cuts = [k / runs for k in range(1, runs)]
    found = docs.agg(F.min(key).alias("least"), F.percentile_approx(key, cuts or [0.5], max(10_000, 20 * runs)).alias("cuts")).first()
    firsts = np.array(sorted({found["least"], *(found["cuts"] or [])} if found["least"] is not None else {0}), np.int64)

    def run_of(keys: pd.Series) -> pd.Series:
        run = np.searchsorted(firsts, keys.to_numpy(np.int64), "right") - 1
        return pd.Series(2 * run + (firsts[run] == keys.to_numpy(np.int64)))

    code = F.col("_code")
    run = F.shiftright(code, 1)
    own = F.struct(run.alias("run"), F.lit(False).alias("follows"))
    before = F.struct(F.pmod(run - 1, F.lit(len(firsts))).alias("run"), F.lit(True).alias("follows"))
    dealt = docs.select("doc_id", "text", F.pandas_udf(run_of, "int")(key).alias("_code"))
    dealt = dealt.select(F.explode(F.when(code % 2 == 1, F.array(own, before)).otherwise(F.array(own))).alias("_at"), "doc_id", "text")
    return (
        dealt.select("_at.*", "doc_id", "text")
        .repartitionById(max(runs, len(firsts)), F.col("run"))
        .sortWithinPartitions("run", "follows", "doc_id", F.xxhash64("text"))
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited version of it and the document after it, and compare them.

    The edit replaces the last quarter of the code points by as many from the
    start of the next document in ``doc_id`` order (all it has, if fewer); the
    first document follows the last. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next. An empty table
    gives no rows; a lone document follows itself.
    """

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the document whose successor has not been read yet
        for part in parts:
            rows = []
            for follows, doc_id, text in zip(*(part.column(c).to_pylist() for c in ("follows", "doc_id", "text"))):
                text = text or ""
                code = digest(text.encode())
                if waiting:
                    before_id, before, before_code = waiting
                    cut = len(before) // 4
                    edited = (before[: len(before) - cut] + text[:cut]).encode()
                    edited_code = digest(edited)
                    rows.append(
                        (before_id, len(before), hashlib.sha256(edited).hexdigest(), as_hex(before_code), as_hex(edited_code), likeness(before_code, edited_code), likeness(before_code, code))
                    )
                waiting = None if follows else (doc_id, text, code)
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.record_batch([pa.array(values, kind) for values, kind in zip(columns, kinds)], names)

    return in_id_order(docs).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )
