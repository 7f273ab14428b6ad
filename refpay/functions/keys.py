"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in for NULL parts, so that NULLs hash alike and never vanish from the
# key (concat_ws would skip them and let different inputs collide). This is the
# marker of the widely used dbt_utils surrogate-key macro, kept so keys agree
# with warehouses that build them that way.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: Column, null_marker: str = NULL_MARKER) -> Column:
    """MD5 hex digest of the parts as text joined by '-', NULL parts as a marker.

    Two rows get the same key exactly when all their parts are equal, NULLs
    included.
    """
    texts = [F.coalesce(p.cast("string"), F.lit(null_marker)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def row_digest(*columns: str) -> Column:
    """SHA-256 of a row's columns, to compare wide rows without shuffling them; NULL differs from every text."""
    return F.sha2(F.to_json(F.array(*[F.col(c).cast("string") for c in columns])), 256)

