"""A stored table that takes batches of changed rows and holds one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refpay.plans.store import TableStore

#: Batches kept apart before they are merged into the table's snapshot.
MOST_BATCHES = 20

BATCH = "_batch"


class UpsertTable:
    """A snapshot and the batches that came after it, in one table of a store.

    A row replaces those of its key from earlier batches. Within a batch the
    greatest row counts, compared column by column in the order given, so a batch
    that is added again changes nothing. After every ``MOST_BATCHES`` additions all
    rows are merged into a new snapshot; a read never touches what went into it.
    """

    def __init__(self, store: TableStore, name: str, key: Sequence[str]):
        self.store, self.name, self.key = store, name, list(key)

    def add(self, rows: DataFrame, batch: Column) -> None:
        """Add changed rows; ``batch`` orders them, and may differ between rows."""
        with self.store.transaction():
            self.store.append(self.name, rows.withColumn(BATCH, batch))
            if self.store.folders(self.name) > MOST_BATCHES:
                self.store.replace(self.name, self._merged())

    def read(self) -> DataFrame | None:
        """The current row of each key, or None if nothing was ever added."""
        return self._merged().drop(BATCH) if self.store.exists(self.name) else None

    def _merged(self) -> DataFrame:
        rows = self.store.read(self.name)
        values = [c for c in rows.columns if c not in (*self.key, BATCH)]
        latest = F.max(F.struct(BATCH, *values)).alias("_latest")
        kept = rows.groupBy(*self.key).agg(latest)
        return kept.select(*[c if c in self.key else F.col(f"_latest.`{c}`").alias(c) for c in rows.columns])
