"""Counting 64-bit keys over a whole corpus, and sets of them that tasks map from files.

Tasks turn text into keys with numpy, sort and count them in large batches, and
pass on one row per batch and key range. Where the ranges meet, equal keys are
neighbours after one more sort. A hot key costs one entry per batch, never one
per occurrence, and no task sees more than its range.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refpay.llm.elias_fano import EliasFano
from refpay.llm.text import release_memory, slices
from refpay.session import scratch_store_path

#: Keys that a task counts before it passes the counts on.
COUNT_AT_ONCE = 1_000_000

#: Keys of one kind that a task merges at once, on average, repeated ones included.
KEYS_IN_RANGE = 2_500_000

#: From the bytes and offsets of some texts, and their values in other columns, to the keys to count, one array per kind of key.
KeysOf = Callable[..., list[np.ndarray]]


def _planes(values: np.ndarray) -> bytes:
    """The bytes of 64-bit values grouped by place: the upper ones are mostly equal, which the shuffle compresses."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _shrink(keys: np.ndarray) -> bytes:
    """Sorted keys as differences."""
    return _planes(np.diff(keys, prepend=np.uint64(0)))


def _restore(data: bytes) -> np.ndarray:
    return np.cumsum(_from_planes(data, np.uint64), dtype=np.uint64)


def _bounds(keys: np.ndarray, ranges: int) -> list[int]:
    """Where each of the equal key ranges begins in sorted keys, and their end."""
    cuts = np.array([(r << 64) // ranges for r in range(1, ranges)], np.uint64)
    return [0, *np.searchsorted(keys, cuts), len(keys)]


def by_range(keys: np.ndarray, ranges: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of the keys of each range, in key order, so that a range's file is read from front to back."""
    order = np.argsort(keys)
    bounds = _bounds(keys[order], ranges)
    for part, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if b > a:
            yield part, order[a:b]


def grouped_by_range(keys: np.ndarray, ranges: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of the keys of each range, in no order within it; much quicker than ``by_range``."""
    if ranges == 1:
        yield 0, np.arange(len(keys))
        return
    part = (keys >> np.uint64(65 - ranges.bit_length())).astype(np.min_scalar_type(ranges - 1))
    order = np.argsort(part, kind="stable")
    ends = np.cumsum(np.bincount(part, minlength=ranges))
    for k in np.flatnonzero(np.diff(ends, prepend=0)):
        yield int(k), order[ends[k - 1] if k else 0 : ends[k]]


def bit_table(keys: np.ndarray) -> np.ndarray:
    """At least eight bits per key, of which each key sets one: most other keys' bits stay clear."""
    slots = 1 << max(6, (8 * len(keys) - 1).bit_length())
    flags = np.zeros(slots, np.uint8)
    flags[_slot(keys, slots)] = 1
    return np.packbits(flags, bitorder="little").view(np.uint64)


def _slot(keys: np.ndarray, slots: int) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - slots.bit_length())


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set."""
    slot = _slot(keys, 64 * len(table))
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def count_keys(docs: DataFrame, keys_of: KeysOf, ranges: int, also: tuple[str, ...] = ()) -> DataFrame:
    """Counts of the keys of every ``text``, many to a row: (kind from 1, range, keys, counts); see ``merged``.

    ``keys_of`` gets the values of the columns ``also`` beside the texts.
    """

    def counted(pending: dict[int, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for kind, parts in pending.items():
            keys, counts = np.unique(np.concatenate(parts), return_counts=True)
            bounds = _bounds(keys, ranges)
            rows = [(kind, r, _shrink(keys[a:b]), counts[a:b].astype(np.uint32).tobytes()) for r, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), [pa.int32(), pa.int32(), pa.binary(), pa.binary()])], ["kind", "range", "keys", "counts"])
        pending.clear()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for start, end, data, offsets in slices(batch.column("text")):
                values = [batch.column(c).slice(start, end - start).to_numpy(zero_copy_only=False) for c in also]
                for kind, keys in enumerate(keys_of(data, offsets, *values), 1):
                    pending.setdefault(kind, []).append(keys)
                if sum(map(len, pending[1])) >= COUNT_AT_ONCE:
                    yield from counted(pending)
        yield from counted(pending)
        release_memory()

    return docs.select("text", *also).mapInArrow(run, "kind int, range int, keys binary, counts binary")


def merged(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of one kind and range in order, and how often each occurs."""
    keys = np.concatenate([_restore(k) for k in rows["keys"]])
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in rows["counts"]])
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    del order
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first, dtype=np.int64)


def dealt_keys(keys: np.ndarray, owners: np.ndarray, several: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Sorted keys, each with an owner and a mark, many to a row: (range, keys, owners, several); see ``restored``."""
    bounds = _bounds(keys, ranges)
    rows = [(r, _shrink(keys[a:b]), _planes(owners[a:b]), np.packbits(several[a:b]).tobytes()) for r, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
    kinds = {"range": pa.int32(), "keys": pa.binary(), "owners": pa.binary(), "several": pa.binary()}
    return pa.record_batch([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))


def restored(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``dealt_keys`` made rows of, each row's keys after the other's."""
    keys, owners = [_restore(k) for k in rows["keys"]], [_from_planes(o, np.int64) for o in rows["owners"]]
    several = [np.unpackbits(np.frombuffer(s, np.uint8), count=len(k)).astype(bool) for s, k in zip(rows["several"], keys)]
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(several)


def ranges_for(docs: DataFrame, spacing: float) -> int:
    """Into how many ranges to deal the keys, if the texts have one in so many bytes: tasks get more, not larger.

    A power of two, so that a key's upper bits name its range.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 << int(size / spacing / KEYS_IN_RANGE).bit_length()


def shared_folder(docs: DataFrame, label: str) -> str:
    """The address of a new folder under the session's shared one."""
    path = scratch_store_path(docs.sparkSession, label)
    return path if ":" in path.split("/")[0] else f"file://{path}"


def save(address: str, parts: dict[str, np.ndarray]) -> None:
    """Write arrays as an Arrow file; it appears under its name only once it is whole."""
    system, path = FileSystem.from_uri(address.replace("file:///", "file:/").replace("file:/", "file:///"))
    system.create_dir(os.path.dirname(path))
    own = f"{path}.{TaskContext.get().taskAttemptId()}"
    batch = pa.record_batch([pa.array([a.tobytes()], pa.large_binary()) for a in parts.values()], [f"{name}:{a.dtype}" for name, a in parts.items()])
    with system.open_output_stream(own) as sink, pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    system.move(own, path)


@functools.lru_cache(maxsize=4_096)
def load(address: str) -> dict[str, np.ndarray]:
    """Map an Arrow file's arrays where the folder is mounted, else read them."""
    system, path = FileSystem.from_uri(address.replace("file:///", "file:/").replace("file:/", "file:///"))
    source = pa.memory_map(path) if isinstance(system, LocalFileSystem) else pa.BufferReader(system.open_input_file(path).read_buffer())
    batch = pa.ipc.open_file(source).get_batch(0)
    parts = {}
    for name, column in zip(batch.schema.names, batch.columns):
        # The column's own buffers stay in the mapped file, while a value taken from it would be a copy.
        _, ends, data = column.buffers()
        size = int(np.frombuffer(ends, np.int64)[1])
        parts[name.partition(":")[0]] = np.frombuffer(data, np.uint8, size).view(name.partition(":")[2]) if size else np.zeros(0, name.partition(":")[2])
    return parts


def as_parts(name: str, values: EliasFano, by_place: bool = False) -> dict[str, np.ndarray]:
    """The arrays to store of a sequence that is only searched or, ``by_place``, only read by place."""
    ranks = {f"{name}.ones": values.ones} if by_place else {f"{name}.zeros": values.zeros}
    return {f"{name}.shape": np.array([values.size, values.low_bits, values.start, values.span], np.uint64), f"{name}.low": values.low, f"{name}.high": values.high, **ranks}


def sequence(name: str, parts: dict[str, np.ndarray]) -> EliasFano:
    return EliasFano(*map(int, parts[f"{name}.shape"]), parts[f"{name}.low"], parts[f"{name}.high"], parts.get(f"{name}.ones"), parts.get(f"{name}.zeros"))


@dataclass(frozen=True)
class KeySet:
    """Keys of one kind, in one file per range; the ranges are as many as the set's own size asks for."""

    folder: str
    ranges: int
    files: frozenset[int]

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key is in the set."""
        held = np.zeros(len(keys), bool)
        for part, at in grouped_by_range(keys, self.ranges):
            if part in self.files:
                level = load(f"{self.folder}/{part}.arrow")
                at = at[may_hold(level["bits"], keys[at])]
                held[at] = sequence("keys", level).find(keys[at]) >= 0
        return held


def frequent_keys(docs: DataFrame, keys_of: KeysOf, spacing: float, least: int = 2, also: tuple[str, ...] = ()) -> list[KeySet]:
    """The keys that occur at least ``least`` times in all texts together, one set per kind that ``keys_of`` gives.

    The texts have about one key of a kind in ``spacing`` bytes. A lookup visits every
    file of a set, so ranges of which few keys stay are put together.
    """
    spark, ranges, folder = docs.sparkSession, ranges_for(docs, spacing), shared_folder(docs, "keys")

    def select(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = merged(rows)
        keys = keys[counts >= least]
        found = pd.DataFrame({"kind": rows["kind"].iloc[:1], "range": rows["range"].iloc[:1], "size": len(keys), "keys": [_shrink(keys)]})
        del keys, counts
        release_memory()
        return found

    path = scratch_store_path(spark, "frequent")
    count_keys(docs, keys_of, ranges, also).groupBy("kind", "range").applyInPandas(select, "kind int, range int, size long, keys binary").where("size > 0").write.parquet(path)
    frequent = spark.read.parquet(path)
    most = max((r["size"] for r in frequent.groupBy("kind").agg(F.sum("size").alias("size")).collect()), default=0)
    files = min(ranges, 1 << int(most / KEYS_IN_RANGE).bit_length())

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        kind, part = int(rows["kind"].iloc[0]), int(rows["file"].iloc[0])
        keys = np.concatenate([_restore(k) for k in rows.sort_values("range")["keys"]])
        save(f"{folder}/{kind}/{part}.arrow", {"bits": bit_table(keys), **as_parts("keys", EliasFano.of(keys, 64))})
        del keys
        release_memory()
        return pd.DataFrame({"kind": [kind], "file": [part]})

    dealt = frequent.select("kind", "range", "keys", F.expr(f"cast(range div {ranges // files} as int)").alias("file"))
    built = dealt.groupBy("kind", "file").applyInPandas(build, "kind int, file int").collect()
    kinds = len(keys_of(np.zeros(0, np.uint8), np.zeros(1, np.int64), *(np.zeros(0, np.int64) for _ in also)))
    return [KeySet(f"{folder}/{k}", files, frozenset(r["file"] for r in built if r["kind"] == k)) for k in range(1, kinds + 1)]
