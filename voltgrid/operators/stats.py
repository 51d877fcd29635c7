"""Statistical aggregates over DataFrames: quantiles, box plots, correlations,
profiles, missingness and Welch's t-test.

Everything is an aggregate or a join of tiny per-group tables; the only
Python is the Student t tail probability, evaluated on the few aggregate rows.
Exact quantiles use ``percentile`` (linear between order statistics at rank
q(n-1)), or narrowing passes where a group is too large for one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltgrid.operators.broadcast import checked_broadcast
from voltgrid.operators.quantiles import exact_quantiles
from voltgrid.session import ship_package

BOX_COLUMNS = ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]


def box_stats(df: DataFrame, by: Sequence[str], value: str, large_groups: bool = False) -> DataFrame:
    """Box-plot statistics of ``value``'s non-NULL values per group.

    n, quartiles (linear), whisker_low (smallest value >= q1 - 1.5 IQR),
    whisker_high (largest value <= q3 + 1.5 IQR) and the number of values
    outside the whiskers.  Groups without values give no row.  With
    ``large_groups`` no task holds all values of a group, at the cost of a few
    more passes.
    """
    if not by:
        raise ValueError("box_stats needs at least one grouping column")
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    quarters = [0.25, 0.5, 0.75]
    if large_groups:
        quart = exact_quantiles(vals, by, "_v", quarters).withColumnRenamed("quantiles", "_q")
    else:
        quart = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.percentile("_v", F.array(*map(F.lit, quarters))).alias("_q"))
    quart = quart.select(*by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = quart.withColumns({"_lo": F.col("q1") - 1.5 * iqr, "_hi": F.col("q3") + 1.5 * iqr})
    joined = vals.join(checked_broadcast(fences), list(by), "inner")
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    agg = joined.groupBy(*by).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(inside, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("_v"))).alias("whisker_high"),
        F.count_if(~inside).alias("n_outliers"),
    )
    return agg.select(*by, *BOX_COLUMNS)


def pearson(x: Column, y: Column) -> tuple[Column, Column]:
    """Pair-complete Pearson correlation and pair count as aggregate columns.

    NULL when fewer than two complete pairs or either variable is constant.
    """
    x = x.cast("double")
    y = y.cast("double")
    corr = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return corr, F.regr_count(y, x)


def corr_matrix(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` (long form), per group.

    Columns: by..., var1, var2, corr, n_pairs.  Each unordered pair is
    computed once, so (a, b) and (b, a) are identical.
    """
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            k = len(pairs)
            corr, n = pearson(F.col(a), F.col(b))
            if a == b:
                # A variable against itself is exactly 1 when it varies.
                x = F.col(a).cast("double")
                corr = F.when(F.regr_sxx(x, x) > 0, F.lit(1.0))
            aggs += [corr.alias(f"_c{k}"), n.alias(f"_n{k}")]
            pairs.append((a, b, k))
    agg = df.groupBy(*by).agg(*aggs)
    rows = []
    for a, b, k in pairs:
        rows.append(F.struct(F.lit(a).alias("var1"), F.lit(b).alias("var2"),
                             F.col(f"_c{k}").alias("corr"), F.col(f"_n{k}").alias("n_pairs")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("var1"), F.lit(a).alias("var2"),
                                 F.col(f"_c{k}").alias("corr"), F.col(f"_n{k}").alias("n_pairs")))
    return agg.select(*by, F.inline(F.array(*rows)))


def profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each column's non-NULL values."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"_n{i}"), F.avg(x).alias(f"_m{i}"), F.stddev_samp(x).alias(f"_s{i}"),
            F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}"),
            F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"_q{i}"),
        ]
    agg = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("count"), F.col(f"_m{i}").alias("mean"),
            F.col(f"_s{i}").alias("std"), F.col(f"_lo{i}").alias("min"),
            F.col(f"_q{i}")[0].alias("p25"), F.col(f"_q{i}")[1].alias("p50"), F.col(f"_q{i}")[2].alias("p75"),
            F.col(f"_hi{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return agg.select(F.inline(F.array(*rows)))


def text_profile(df: DataFrame) -> DataFrame:
    """count, unique, top and freq of each string column's non-NULL values.

    ``top`` is the most frequent value, ties going to the smallest.  Values are
    counted before anything is shuffled by column, so no column sits in one task.
    """
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]
    counted = df.select(F.inline(F.array(*pairs))).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    present = F.col("value").isNotNull()
    best = F.min(F.when(present, F.struct((-F.col("n")).alias("n"), "value")))
    return counted.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).cast("long").alias("count"),
        F.count("value").alias("unique"), best.alias("best"),
    ).select("column_name", "count", "unique", F.col("best.value").alias("top"), (-F.col("best.n")).alias("freq"))


def missingness(df: DataFrame, cols: Sequence[str], period: Column, period_name: str) -> DataFrame:
    """Rows, NULL count and NULL rate of every column per period."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(cols)
    ]
    agg = df.groupBy(period.alias(period_name)).agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_z{i}").alias("null_count"))
        for i, c in enumerate(cols)
    ]
    return agg.select(period_name, F.col("_rows").alias("n_rows"), F.inline(F.array(*rows))).select(
        "column_name", period_name, "n_rows", "null_count",
        (F.col("null_count") / F.col("n_rows")).alias("null_rate"),
    )


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b), by its hypergeometric series.

    I_x(a, b) = x^a (1 - x)^b / (a B(a, b)) * sum of (a + b)_n / (a + 1)_n x^n.
    Above the mean a / (a + b) the mirrored form 1 - I_(1-x)(b, a) converges faster.
    """
    if x <= 0.0 or x >= 1.0:
        return float(x >= 1.0)
    if x > a / (a + b):
        return 1.0 - incomplete_beta(b, a, 1.0 - x)
    total = term = 1.0
    n = 0
    while term > total * 1e-17:
        term *= x * (a + b + n) / (a + 1.0 + n)
        total += term
        n += 1
    scale = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    return math.exp(scale) * total / a


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return incomplete_beta(df / 2.0, 0.5, df / (df + t * t))


@F.pandas_udf(T.DoubleType())
def t_p_value(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided Student t p-value, vectorised over aggregate rows."""
    out = [
        None if (pd.isna(a) or pd.isna(b)) else t_two_sided_p(float(a), float(b))
        for a, b in zip(t, df)
    ]
    return pd.Series(out, dtype="float64")


def welch_ttest(df: DataFrame, flag: str, measures: Sequence[str]) -> DataFrame:
    """Welch two-sample t-test of each measure, group 0 (flag false) minus group 1 (flag true).

    t, df and p_value are NULL when a group has fewer than two values or both
    variances are 0.
    """
    ship_package(df.sparkSession)
    parts = []
    g0 = ~F.coalesce(F.col(flag), F.lit(False))
    g1 = F.coalesce(F.col(flag), F.lit(False))
    for m in measures:
        x = F.col(m).cast("double")
        parts.append(df.agg(
            F.lit(m).alias("measure"),
            F.count(F.when(g0, x)).alias("n0"), F.count(F.when(g1, x)).alias("n1"),
            F.avg(F.when(g0, x)).alias("mean0"), F.avg(F.when(g1, x)).alias("mean1"),
            F.var_samp(F.when(g0, x)).alias("var0"), F.var_samp(F.when(g1, x)).alias("var1"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    se0 = F.col("var0") / F.col("n0")
    se1 = F.col("var1") / F.col("n1")
    ok = (F.col("n0") >= 2) & (F.col("n1") >= 2) & ~((F.col("var0") == 0) & (F.col("var1") == 0))
    t = F.when(ok, (F.col("mean0") - F.col("mean1")) / F.sqrt(se0 + se1))
    dof = F.when(ok, (se0 + se1) ** 2 / (se0 ** 2 / (F.col("n0") - 1) + se1 ** 2 / (F.col("n1") - 1)))
    out = out.withColumns({"t": t, "df": dof})
    return out.withColumn("p_value", F.when(ok, t_p_value(F.col("t"), F.col("df"))))
