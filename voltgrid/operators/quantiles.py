"""Exact quantiles of groups of any size, by narrowing value ranges.

``percentile`` keeps every different value of a group in one task.  Here each
wanted rank starts with its group's whole range.  A pass counts the values of
the range in equal steps and goes on with the one step that holds the rank,
until that holds a single value.  A task sees at most ``steps`` + 1 rows of a range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltgrid.session import materialize

STEPS = 4096


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, fractions: Sequence[float], steps: int = STEPS) -> DataFrame:
    """Per group: ``by``, ``n`` and ``quantiles``, one for each of ``fractions``.

    Quantiles are linear between order statistics, like ``percentile``.  Only
    finite values count; groups without any give no row.  NULLs in ``by`` form
    a group.
    """
    v = F.col(value).cast("double")
    values = materialize(df.select(F.struct(*by).alias("group"), v.alias("v")).filter(F.abs("v") < float("inf")))
    place = [F.lit(float(q)) * (F.col("n") - 1) for q in fractions]
    ranks = F.array_distinct(F.array(*[f(p).cast("long") for p in place for f in (F.floor, F.ceil)]))
    wanted = materialize(values.groupBy("group").agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
                         .select("group", "n", "low", "high", F.explode(ranks).alias("rank"), F.lit(0).cast("long").alias("below")))
    while not (open_ := wanted.filter("low < high")).isEmpty():
        half = lambda c: F.col(c) / 2  # The whole range could exceed the largest double.
        step = F.floor((half("v") - half("low")) / (half("high") - half("low")) * steps)
        counted = (values.join(open_.select("group", "low", "high").distinct(), "group").filter("v between low and high")
                   .groupBy("group", "low", "high", step.alias("step"))
                   .agg(F.count("*").alias("found"), F.min("v").alias("next_low"), F.max("v").alias("next_high")))
        earlier = Window.partitionBy("group", "low", "high").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
        counted = counted.withColumn("before", F.coalesce(F.sum("found").over(earlier), F.lit(0)))
        at = F.col("rank") - F.col("below")
        narrowed = (open_.join(counted, ["group", "low", "high"]).filter((at >= F.col("before")) & (at < F.col("before") + F.col("found")))
                    .select("group", "n", F.col("next_low").alias("low"), F.col("next_high").alias("high"), "rank",
                            (F.col("below") + F.col("before")).alias("below")))
        wanted = materialize(wanted.filter("low = high").unionByName(narrowed))
    found = wanted.groupBy("group").agg(F.first("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("rank", "low"))).alias("at"))
    at = lambda rank: F.element_at("at", rank.cast("long"))
    between = [F.when(F.floor(p) == F.ceil(p), at(F.floor(p))).otherwise(
        (F.ceil(p) - p) * at(F.floor(p)) + (p - F.floor(p)) * at(F.ceil(p))) for p in place]
    return found.select("group.*", "n", F.array(*between).alias("quantiles"))
