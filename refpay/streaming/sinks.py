"""Where streams write: a table of current rows, fed by micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refpay.plans.upserts import UpsertTable


def upsert_writer(table: UpsertTable) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds one micro-batch's updates; a batch replayed after a failure counts once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        table.add(batch, F.lit(batch_id).cast("long"))

    return write


def run_to_end(query_builder, checkpoint: str):
    """Start a streaming write, process everything available, and wait for it to stop."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
