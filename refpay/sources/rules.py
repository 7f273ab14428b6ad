"""Reward rule tables: points per product category and cumulative credit tiers.

They are validated before any award uses them, whether they come as tables or as
the CSV files in which users edit them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class RuleError(ValueError):
    """A reward rule table is malformed."""


def _fail_if(problems: dict[str, int], table: str) -> None:
    bad = {k: v for k, v in problems.items() if v}
    if bad:
        raise RuleError(f"{table} rejected: {bad}")


def _point_rule_stats(point_rules: DataFrame) -> DataFrame:
    return point_rules.agg(
        F.lit("point_rules").alias("t"),
        F.count_if(F.col("sub_category").isNull() | F.col("points").isNull()).alias("nulls"),
        (F.count("sub_category") - F.count_distinct("sub_category")).alias("duplicates"),
    )


def _tier_stats(credit_tiers: DataFrame) -> DataFrame:
    return credit_tiers.agg(
        F.lit("credit_tiers").alias("t"),
        F.count_if(F.col("level").isNull() | F.col("points").isNull() | F.col("credits").isNull()).alias("nulls"),
        (F.count("level") - F.count_distinct("level")).alias("duplicates"),
    )


def _check_stats(rows) -> None:
    for r in rows:
        _fail_if({"nulls": r["nulls"], "duplicate_key": r["duplicates"]}, r["t"])


def _check_rising(credit_tiers: DataFrame) -> None:
    """Tier points must rise with level."""
    prev = F.lag("points").over(Window.orderBy("level"))
    falling = credit_tiers.select((F.col("points") <= prev).alias("_falls")).where(F.col("_falls")).limit(1).count()
    _fail_if({"points_not_rising": falling}, "credit_tiers")


def validate_rules(point_rules: DataFrame, credit_tiers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Check both rule tables; return them with fixed columns.

    Point rules: unique, non-NULL categories and non-NULL points. Credit tiers:
    unique levels, no NULLs, points rising with level.
    """
    _check_stats(_point_rule_stats(point_rules).unionByName(_tier_stats(credit_tiers)).collect())
    _check_rising(credit_tiers)
    return point_rules.select("sub_category", "points"), credit_tiers.select("level", "points", "credits")


def load_reward_rules(point_rules: DataFrame, credit_tiers: DataFrame) -> DataFrame:
    """Both rule tables in one typed listing, after validation.

    kind 'points': name = sub_category, amount = points; kind 'credits': level,
    threshold = tier points, amount = credits. All numbers are 64-bit.
    """
    point_rules, credit_tiers = validate_rules(point_rules, credit_tiers)
    points = point_rules.select(
        F.lit("points").alias("kind"),
        F.col("sub_category").alias("name"),
        F.lit(None).cast("long").alias("level"),
        F.lit(None).cast("long").alias("threshold"),
        F.col("points").cast("long").alias("amount"),
    )
    credits = credit_tiers.select(
        F.lit("credits").alias("kind"),
        F.lit(None).cast("string").alias("name"),
        F.col("level").cast("long").alias("level"),
        F.col("points").cast("long").alias("threshold"),
        F.col("credits").cast("long").alias("amount"),
    )
    return points.unionByName(credits)


def read_rule_files(spark: SparkSession, point_rules: str, credit_tiers: str) -> tuple[DataFrame, DataFrame]:
    """Both rule tables from CSV files with a header line, typed as the tables are.

    Cells may be quoted, with inner quotes doubled; text is kept as it stands. A
    missing column, an empty cell or a number that is not a 64-bit integer is
    refused, as is whatever ``validate_rules`` refuses.
    """

    def read(path: str, table: str, text: list[str], numbers: list[str]) -> DataFrame:
        rows = spark.read.csv(path, header=True, multiLine=True, escape='"', encoding="UTF-8", mode="FAILFAST")
        _fail_if({f"missing column {c}": int(c not in rows.columns) for c in [*text, *numbers]}, table)
        return rows.select(*text, *[F.expr(f"try_cast({c} as bigint)").alias(c) for c in numbers])

    return validate_rules(read(point_rules, "point_rules", ["sub_category"], ["points"]), read(credit_tiers, "credit_tiers", [], ["level", "points", "credits"]))
