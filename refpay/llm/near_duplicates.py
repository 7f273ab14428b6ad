"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

A document is its set of word shingles. 128 hash functions give it 128 minima;
two sets share a minimum with the probability of their similarity. Groups of four
minima are bands: documents that agree in a whole band are candidates. Of each
minimum two bits are kept, and counting agreeing bits, corrected for chance
agreement, estimates a pair's similarity from 32 bytes. Pairs that pass the
estimate are confirmed on their full sets.

Large groups of copies never cause all their pairs to be compared. Equal sets are
one class. Within a band's group, classes are first compared with a central member
of it, and only classes that are then still apart are compared with all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refpay.llm.text import mix64, release_memory, slices, word_hashes
from refpay.operators.components import connected_components
from refpay.session import scratch_store_path

HASHES = 128
BAND_ROWS = 4

#: How far the estimate may fall below the wanted similarity: over four standard deviations.
MARGIN = 0.2

#: Members of its groups that a class is first compared with: those it resembles most.
FIRST_TRIES = 3

#: Classes of a band that one piece of it compares with all others of the band.
PIECE = 512

#: Bins in which the shingles of a set are counted as odd or even.
BINS = 2_048

_SKETCH = "doc_id long, n_shingles long, digest binary, bands array<long>, bits array<long>"
_random = np.random.default_rng(20_240_229)
_FACTORS = _random.integers(0, 2**32, HASHES, np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, HASHES, np.uint32)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``words`` words as sorted 64-bit hashes; texts with fewer words have one of all."""
    hashes, bounds = word_hashes(data, offsets)
    for start, end in zip(bounds[:-1], bounds[1:]):
        own = hashes[start:end]
        count = min(words, len(own))
        rolled = np.zeros(len(own) - count + 1 if count else 0, np.uint64)
        for k in range(count):
            rolled = mix64(rolled + own[k : k + len(rolled)] + np.uint64(count))
        yield np.unique(rolled)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set that is not empty."""
    short, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(HASHES, 2**32 - 1, np.uint32)
    for k in range(0, len(short), 2_048):
        np.minimum(least, (short[k : k + 2_048, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return least


def pack(least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit key per band, and two bits of each minimum, in two planes of two 64-bit words."""
    bands = least.reshape(-1, BAND_ROWS).astype(np.uint64)
    keys = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    low = mix64(least.astype(np.uint64))
    planes = [np.packbits((low >> np.uint64(b) & np.uint64(1)).astype(np.uint8)).view(np.int64) for b in range(2)]
    return keys.view(np.int64), np.concatenate(planes)


def likeness(a: Column, b: Column) -> Column:
    """The similarity that two documents' bits suggest; unlike minima agree in two bits by chance one time in four."""
    differ = lambda n: F.bit_count(F.get(a, F.lit(n)).bitwiseXOR(F.get(b, F.lit(n))).bitwiseOR(F.get(a, F.lit(n + 2)).bitwiseXOR(F.get(b, F.lit(n + 2)))))
    return (1 - (differ(0) + differ(1)) / HASHES - 0.25) / 0.75


def parity(shingles: np.ndarray) -> np.ndarray:
    """One bit per bin: whether an odd number of the set's shingles fall into it."""
    counts = np.bincount((shingles >> np.uint64(53)).astype(np.int64), minlength=BINS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def differing(a: Column, b: Column) -> Column:
    """Bins whose parity differs between two sets: never more than the shingles that only one of them has."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """Per row: doc_id, n_shingles, a digest of the shingle set, its band keys and its bits (null for empty sets)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in slices(batch.column("text")):
                rows = []
                for shingles in shingle_sets(data, offsets, words):
                    found = pack(minima(shingles)) if len(shingles) else (None, None)
                    rows.append((len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), *found))
                kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                ids = batch.column("doc_id").slice(start, end - start).cast(pa.int64())
                yield pa.record_batch([ids, *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], ["doc_id", "n_shingles", "digest", "bands", "bits"])
        release_memory()

    return docs.select("doc_id", "text").mapInArrow(run, _SKETCH)


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in slices(batch.column("text")):
                found = [(s.tobytes(), parity(s)) for s in shingle_sets(data, offsets, words)]
                columns = [pa.array(c, k) for c, k in zip(zip(*found), [pa.binary(), pa.list_(pa.int64())])]
                yield pa.record_batch([batch.column("id").slice(start, end - start), *columns], ["id", "shingles", "parity"])
        release_memory()

    return docs.mapInArrow(run, "id long, shingles binary, parity array<long>")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("in_a"), batch.column("in_b")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))
        release_memory()

    a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("in_a"))
    b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("in_b"))
    both = pairs.join(a, "a").join(b, "b").select(F.col("a").alias("src"), F.col("b").alias("dst"), "in_a", "in_b")
    return both.mapInArrow(run, "src long, dst long")


def find_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap in at least ``percent`` of their union, directly or through others.

    Words are runs of anything but white space, with A-Z in lower case. Returns
    per row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id of
    its group) and kept (whether it is that one). Null and blank texts have no
    shingles and no links, nor have rows without a doc_id; rows that repeat a
    doc_id are judged by their own texts. A link is missed only if the pair
    shares no band, which happens to one pair in twenty million at 80 %, or if
    its estimate is far off.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_store_path(spark, f"near-{name}")
        df.write.parquet(path)
        return spark.read.parquet(path)

    sketches = stored(sketch(docs, words), "sketches")
    first = F.min(F.struct("doc_id", "n_shingles", "bands", "bits"))
    classes = stored(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(first.alias("_r")).select("digest", F.col("_r.doc_id").alias("id"), "_r.n_shingles", "_r.bands", "_r.bits"), "classes")

    # A band's pivot is the member that shares most bands with others: of a text and its edited copies, the text.
    members = classes.select("id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, "band"), "bands")
    company = members.groupBy("id").agg(F.sum("n").alias("company"))
    pivots = members.join(company, "id").groupBy("band").agg(F.max(F.struct("company", -F.col("id")))["col2"].alias("_minus"))
    members = stored(members.join(pivots, "band").select("band", "id", (-F.col("_minus")).alias("pivot")), "members")

    bits = classes.select("id", F.struct("n_shingles", "bits").alias("_s"))

    def close(a: Column, b: Column) -> Column:
        """Whether two classes can reach the wanted similarity, by their sizes and by the estimate."""
        sizes = 100 * F.least(a["n_shingles"], b["n_shingles"]) >= percent * F.greatest(a["n_shingles"], b["n_shingles"])
        return sizes & (likeness(a["bits"], b["bits"]) >= percent / 100 - MARGIN)

    best = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("near"), "b"))
    wanted = members.select("id").distinct()
    sets = stored(_sets(docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(wanted, "id"), words), "sets")

    def best_tries(pairs: DataFrame) -> DataFrame:
        """Of the pairs (a, b), each a's most promising ones, with the smaller id first."""
        pairs = pairs.distinct().join(bits.select(F.col("id").alias("a"), F.col("_s").alias("_a")), "a").join(bits.select(F.col("id").alias("b"), F.col("_s").alias("_b")), "b")
        pairs = pairs.where(close(F.col("_a"), F.col("_b"))).withColumn("near", likeness(F.col("_a.bits"), F.col("_b.bits")))
        return stored(pairs.withColumn("_n", best).where(F.col("_n") <= FIRST_TRIES).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "tries")

    def still_apart(labels: DataFrame) -> DataFrame:
        """Members of bands that span several groups: band, id, label, the label of the band's largest group, and the band's pieces."""
        placed = members.join(labels, members["id"] == labels["v"], "left").select("band", "id", F.coalesce("label", "id").alias("label"))
        groups = placed.groupBy("band", "label").agg(F.count("*").alias("n"))
        largest = groups.groupBy("band").agg(F.count("*").alias("groups"), F.max(F.struct("n", "label"))["label"].alias("main"), F.ceil(F.sum("n") / PIECE).alias("pieces")).where("groups > 1")
        return stored(placed.join(largest.select("band", "main", "pieces"), "band"), "apart")

    tried = best_tries(members.where("id != pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")))
    links = stored(_confirm(tried, sets, percent), "links")
    labels = connected_components(links)

    # What is still apart within a band now meets all that are not in its own group. Of a large group and
    # its many heavily edited copies, few pairs are left once those are ruled out that differ in too many bins.
    # A large band is dealt in pieces, so that its comparisons are spread over tasks.
    apart = still_apart(labels).join(bits, "id").join(sets.select("id", "parity"), "id")
    left = apart.where("label != main").select("band", F.pmod(F.xxhash64("id"), "pieces").alias("piece"), F.col("id").alias("_x"), F.col("label").alias("_lx"), F.col("_s").alias("_a"), F.col("parity").alias("_pa"))
    right = apart.select("band", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"), F.col("id").alias("_y"), F.col("label").alias("_ly"), F.col("_s").alias("_b"), F.col("parity").alias("_pb"))
    few = (100 + percent) * differing(F.col("_pa"), F.col("_pb")) <= (100 - percent) * (F.col("_a.n_shingles") + F.col("_b.n_shingles"))
    rest = left.join(right, (left["band"] == right["band"]) & (left["piece"] == right["piece"]) & (F.col("_lx") != F.col("_ly")) & close(F.col("_a"), F.col("_b")) & few)
    rest = rest.select(F.least("_x", "_y").alias("a"), F.greatest("_x", "_y").alias("b")).distinct().join(tried, ["a", "b"], "left_anti")
    more = stored(_confirm(rest, sets, percent), "links-last")
    if not more.isEmpty():
        labels = connected_components(links.unionByName(more))

    named = classes.select("digest", "id").join(labels.withColumnRenamed("v", "id"), "id", "left").select("digest", F.coalesce("label", "id").alias("_group"))
    own = F.col("doc_id")
    component = F.when(own.isNotNull() & (F.col("n_shingles") > 0), F.col("_group")).otherwise(own)
    result = sketches.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").withColumn("component_id", component)
    return result.select("doc_id", "n_shingles", "component_id", own.eqNullSafe(F.col("component_id")).alias("kept"))
