"""Small relational building blocks shared by the reward operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose expressions are evaluated exactly once per row.

    Catalyst inlines projected expressions into the filters above them, so an
    expensive expression (parsing a JSON payload) used by a filter and by the
    output is otherwise evaluated several times per row. Evaluated inside a
    one-row generator, it becomes a plain column that later filters read.
    """
    return df.select("*", F.inline(F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))))
