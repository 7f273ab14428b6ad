"""Telling the rows of a table apart when their ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refpay.session import scratch_store_path


def numbered(docs: DataFrame) -> DataFrame:
    """Every row with a number of its own: (number, row), with the columns inside ``row``, where no name can clash.

    It is stored in the session's shared folder, as numbers could differ when computed again.
    """
    path = scratch_store_path(docs.sparkSession, "numbered")
    docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("row")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)
