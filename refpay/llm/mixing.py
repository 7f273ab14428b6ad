"""Mix the sources of a corpus to target weights, to the word.

A source's target is met in three steps. Whole passes over the source come
first. What is left is shared out over the source's documents by exact length:
the same part of every length, rounded down. The last words are fitted by a
bounded knapsack over the lengths, which finds the largest sum of document
lengths that the budget holds. The documents of each length are then picked in
a seeded order, so that a rerun picks the same ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refpay.operators.payouts import dense_rank
from refpay.llm.rows import numbered
from refpay.session import scratch_store_path

#: Weights of the sources in code-point order, over and over; a null source comes last.
WEIGHTS = (3, 1, 2)

#: Words of the whole mix, as a share of all words.
MIX_SHARE = 1.5

#: No source is repeated more often than this.
MOST_REPEATS = 2

#: Words that the knapsack may place at first, and at most.
FIRST_ROOM, MOST_ROOM = 1 << 12, 1 << 24

#: Documents of one source and length are picked within so many hashed parts, so that no task gets all of them.
PARTS = 1024

WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``rank`` (code-point order, null last) and ``target`` (double) to one row per source with its ``source_size``.

    Targets are in proportion to the weights. A source whose target would be
    above ``most_repeats`` times its size gets just that, and the excess is
    shared by weight among the others until none is above.
    """
    order = F.coalesce(F.concat(F.lit("a"), "source"), F.lit("b"))
    keyed = sizes.withColumn("_order", order)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    cap = F.col("source_size").cast("double") * most_repeats
    ranked = keyed.join(dense_rank(keyed, "_order"), "_order").drop("_order").withColumn("_weight", weight).withColumn("_cap", cap).checkpoint()
    whole = (ranked.agg(F.sum("source_size")).first()[0] or 0) * share
    level, capped = 0.0, -1
    while True:
        # ``level`` is the target per unit of weight of all sources below their cap.
        full = F.col("_cap") <= F.col("_weight") * F.lit(level)
        now = ranked.agg(F.count_if(full), F.sum(F.when(full, F.col("_cap"))), F.sum(F.when(~full, F.col("_weight")))).first()
        if now[0] == capped or not now[2]:
            break
        capped, level = now[0], (whole - (now[1] or 0.0)) / now[2]
    return ranked.withColumn("target", F.when(full, F.col("_cap")).otherwise(F.col("_weight") * F.lit(level))).drop("_weight", "_cap")


def fill(budget: int, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many documents of each length to take so that their words come as close to ``budget`` as can be, never above.

    ``lengths`` are distinct and positive, ``counts`` the documents of each. All lengths
    give their share of documents first, but for some room that the knapsack
    fills. If it can't fill it to the last word, it gets four times the room, up to
    the whole budget or ``MOST_ROOM`` words.
    """
    budget, room = min(budget, int(lengths @ counts)), FIRST_ROOM
    while True:
        shared = max(0, budget - room)
        take = np.array([int(n) * shared // max(1, int(lengths @ counts)) for n in counts], np.int64)
        left = budget - int(take @ lengths)
        # Shares are whole documents, so more than the room may be left; long documents go first.
        for k in np.argsort(-lengths) if left > room else ():
            more = min(int(counts[k] - take[k]), max(0, left - room) // int(lengths[k]))
            take[k] += more
            left -= more * int(lengths[k])
        filled = take + _knapsack(left, lengths, counts - take)
        if filled @ lengths == budget or room >= min(budget, MOST_ROOM):
            return filled
        room *= 4


def _knapsack(budget: int, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The documents whose words come closest to ``budget``, by dynamic programming over all sums up to it."""
    take = np.zeros(len(lengths), np.int64)
    came_by = np.full(budget + 1, -1, np.int32)  # the item by which a sum was first reached
    came_by[0] = 0
    items = [(-1, 0)]
    for k in np.argsort(lengths):
        spare, pack = int(counts[k]), 1
        while spare and came_by[budget] < 0:
            pack = min(pack, spare)
            words = int(lengths[k]) * pack
            if words > budget:
                # What is left of this length may still fit in smaller packs.
                spare, pack = min(spare, budget // int(lengths[k])), min(spare, budget // int(lengths[k]))
                if not spare:
                    break
                words = int(lengths[k]) * pack
            reached = np.flatnonzero((came_by[:-words] >= 0) & (came_by[words:] < 0)) + words
            came_by[reached] = len(items)
            items.append((k, pack))
            spare -= pack
            pack *= 2
    total = int(np.flatnonzero(came_by >= 0)[-1])
    while total:
        k, pack = items[came_by[total]]
        take[k] += pack
        total -= int(lengths[k]) * pack
    return take


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE, most_repeats: int = MOST_REPEATS, seed: int = 1, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decide how often the mix takes each document: one row per document of (doc_id, source, text).

    Returns doc_id, source, size (words), source_size, target (words wanted
    from its source), copies (0 to ``most_repeats``) and the columns of ``keep``,
    which also decide between rows of equal id and size. Null texts have no
    words. Documents without words are never taken. Rows that repeat a doc_id
    are documents of their own.
    """
    spark = docs.sparkSession
    path = scratch_store_path(spark, "mix-sizes")
    docs.select("doc_id", "source", *keep, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).write.parquet(path)
    sized = spark.read.parquet(path)

    per_source = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_repeats)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    per_source = per_source.withColumn("passes", passes).withColumn("budget", F.round(F.col("target")).cast("long") - F.col("passes") * F.col("source_size")).checkpoint()

    sized = sized.join(per_source, sized["source"].eqNullSafe(per_source["source"])).drop(per_source["source"])
    part = F.pmod(F.xxhash64(F.lit(seed), "doc_id", *keep), F.lit(PARTS)).cast("int")
    sized = sized.withColumn("part", part)
    by_length = sized.where("size > 0 and budget > 0").groupBy("rank", "budget", "size").agg(F.count("*").alias("documents"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        taken = fill(int(rows["budget"].iloc[0]), rows["size"].to_numpy(), rows["documents"].to_numpy())
        return pd.DataFrame({"rank": rows["rank"], "size": rows["size"], "wanted": taken})

    wanted = by_length.groupBy("rank").applyInPandas(fit, "rank long, size long, wanted long").where("wanted > 0")
    parts = sized.where("size > 0 and budget > 0").groupBy("rank", "size", "part").agg(F.count("*").alias("documents"))
    before = F.sum("documents").over(Window.partitionBy("rank", "size").orderBy("part")) - F.col("documents")
    quota = parts.withColumn("_before", before).join(wanted, ["rank", "size"]).select("rank", "size", "part", (F.col("wanted") - F.col("_before")).alias("quota")).where("quota > 0")
    place = F.row_number().over(Window.partitionBy("rank", "size", "part").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", *keep))
    picked = sized.join(quota, ["rank", "size", "part"], "left").withColumn("_place", place)
    copies = F.when(F.col("size") > 0, F.col("passes") + F.when(F.col("_place") <= F.col("quota"), 1).otherwise(0)).otherwise(0)
    return picked.select("doc_id", "source", "size", "source_size", "target", copies.cast("int").alias("copies"), *keep)


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: each row as often as ``mix`` takes it, with its columns as they are.

    Rows are taken one by one, whether their doc_id is missing, repeated or neither.
    """
    rows = numbered(docs)
    taken = mix(rows.select("row.doc_id", "row.source", "row.text", "number"), keep=("number",), **options).where("copies > 0").select("number", "copies")
    return rows.join(taken, "number").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
