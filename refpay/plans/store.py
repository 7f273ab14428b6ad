"""Parquet tables of the reward job, published together or not at all.

A table is a list of folders that are written once and never changed. A manifest names
the folders of every table; adding one row to it publishes all that a
transaction wrote at once. Whatever fails before leaves the published tables as
they were, and its files are never read.

Incremental tables only gain rows whose key is not stored yet: the new rows are
written once, their keys are checked there, and exactly these files are published.
Protected tables refuse a full rebuild. One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class KeyCheckError(RuntimeError):
    """New or stored rows break a key rule."""


class RefreshRefused(RuntimeError):
    """A protected table was asked to rebuild from scratch."""


@dataclass(frozen=True)
class AppendResult:
    table: str
    rows_added: int


def key_violations(df: DataFrame, key: Sequence[str]) -> dict[str, int]:
    """Rows with a NULL key part, and distinct complete keys held by several rows, in one pass."""
    null_key = F.greatest(*[F.col(k).isNull() for k in key]) if len(key) > 1 else F.col(key[0]).isNull()
    per_key = df.groupBy(*key).agg(F.count("*").alias("_n"), F.max(null_key).alias("_has_null"))
    stats = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_has_null"), F.col("_n"))), F.lit(0)).alias("not_null"),
        F.count_if(~F.col("_has_null") & (F.col("_n") > 1)).alias("unique"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
    ).first()
    return {"not_null": int(stats["not_null"]), "unique": int(stats["unique"]), "rows": int(stats["rows"])}


#: Folders of a table after which it is written anew as one.
MOST_FOLDERS = 100


class TableStore:
    """A folder of Parquet tables with one manifest."""

    def __init__(self, spark: SparkSession, root: str, protected: Sequence[str] = ("ledger",)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.protected = frozenset(protected)
        self.last_rows = 0
        self._open: dict[str, list[str]] | None = None
        self._schemas: dict[str, StructType] = {}

    def _published(self) -> tuple[int, dict[str, list[str]]]:
        """The number of the latest manifest row, and the folders of each table that it names."""
        try:
            rows = self.spark.read.schema("version long, tables map<string, array<string>>").parquet(f"{self.root}/_manifest")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return 0, {}
            raise
        last = rows.orderBy(F.desc("version")).first()
        return (last["version"], last["tables"]) if last else (0, {})

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Publish everything written inside at its end, or nothing if it fails; inner ones join the outer one.

        Reads inside see what was written so far.
        """
        if self._open is not None:
            yield
            return
        version, tables = self._published()
        self._open = dict(tables)
        try:
            yield
            if self._open != tables:
                named = F.from_json(F.lit(json.dumps(self._open)), "map<string, array<string>>").alias("tables")
                row = self.spark.range(1, numPartitions=1).select(F.lit(version + 1).cast("long").alias("version"), named)
                # One row makes one file, which appears by a single rename.
                row.write.mode("append").parquet(f"{self.root}/_manifest")
        finally:
            self._open = None

    def _write(self, name: str, rows: DataFrame) -> str:
        folder = f"{name}/{uuid.uuid4().hex[:12]}"
        rows.write.option("compression", "zstd").parquet(f"{self.root}/{folder}")
        self._schemas[folder] = rows.schema
        return folder

    def _read(self, folders: Sequence[str]) -> DataFrame:
        """Rows of folders of one table; its schema is looked up in the files only once, as folders never change."""
        reader, known = self.spark.read, self._schemas.get(folders[0])
        rows = (reader.schema(known) if known else reader).parquet(*(f"{self.root}/{folder}" for folder in folders))
        self._schemas[folders[0]] = rows.schema
        return rows

    def _add(self, name: str, folder: str) -> None:
        """Add a folder to a table of the open transaction."""
        folders = [*self._open.get(name, []), folder]
        self._open[name] = folders
        if len(folders) > MOST_FOLDERS:
            self._open[name] = [self._write(name, self.read(name))]

    def read(self, name: str) -> DataFrame | None:
        """The stored table, or None if it was never written."""
        tables = self._published()[1] if self._open is None else self._open
        return self._read(tables[name]) if name in tables else None

    def exists(self, name: str) -> bool:
        return self.folders(name) > 0

    def folders(self, name: str) -> int:
        """How many folders make up the table; 0 if it was never written."""
        tables = self._published()[1] if self._open is None else self._open
        return len(tables.get(name, []))

    def count(self, name: str) -> int:
        df = self.read(name)
        return 0 if df is None else df.count()

    def replace(self, name: str, df: DataFrame, key: Sequence[str] | None = None, full_refresh: bool = False) -> DataFrame:
        """Put new rows in place of a table's, unless their ``key`` is broken.

        A protected table refuses a full rebuild before anything is written.
        """
        with self.transaction():
            if full_refresh and name in self.protected and name in self._open:
                raise RefreshRefused(f"{name} may not be rebuilt; exclude it from the full refresh")
            folder = self._write(name, df)
            stored = self._read([folder])
            if key is not None:
                self.last_rows = self._check(name, stored, key)["rows"]
            self._open[name] = [folder]
        return stored

    def append_new(self, name: str, candidates: DataFrame, key: Sequence[str]) -> AppendResult:
        """Append the candidates whose key is not stored yet; their keys must be unique and non-NULL."""
        with self.transaction():
            existing = self.read(name)
            new = candidates if existing is None else candidates.join(existing.select(*key), list(key), "left_anti")
            folder = self._write(name, new)
            stats = self._check(name, self._read([folder]), key)
            if stats["rows"] or existing is None:
                self._add(name, folder)
        return AppendResult(name, stats["rows"])

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows as they are (run logs, acknowledgements)."""
        with self.transaction():
            self._add(name, self._write(name, rows))

    def refresh_incremental(self, name: str, candidates: DataFrame, key: Sequence[str]) -> DataFrame:
        """Rebuild an incremental table from scratch, unless it is protected."""
        return self.replace(name, candidates, key, full_refresh=True)

    def _check(self, name: str, staged: DataFrame, key: Sequence[str]) -> dict[str, int]:
        stats = key_violations(staged, key)
        if stats["not_null"] or stats["unique"]:
            raise KeyCheckError(f"{name}: {stats['not_null']} NULL keys, {stats['unique']} repeated keys on {list(key)}")
        return stats
