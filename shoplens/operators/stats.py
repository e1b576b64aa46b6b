"""Profiling statistics as distributed aggregates.

Each statistic is a partial-then-final aggregate (moments, counts, co-moments) or, for
exact quantiles, a look-up of ranks in running counts (:func:`exact_quantiles`).
Results come back long-form, one row per (column, statistic) or (column pair).
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import with_row
from shoplens.operators.sequence import running_total

QUARTILES = (0.25, 0.5, 0.75)


def box_stats(df: DataFrame, keys: Sequence[str], value: str, whisker: float = 1.5) -> DataFrame:
    """Quartiles (linear interpolation at p * (n - 1)), IQR, whiskers (the most extreme
    values within ``whisker`` IQRs of the box) and the outlier count, per group, or of the
    whole table without ``keys``."""
    q = exact_quantiles(df, keys, value, QUARTILES).withColumnRenamed("q", "__q")
    q = q.select(
        *keys,
        "n",
        F.col("__q")[0].alias("q1"),
        F.col("__q")[1].alias("median"),
        F.col("__q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - whisker * F.col("iqr")
    hi_fence = F.col("q3") + whisker * F.col("iqr")
    v = F.col(value)

    def beside(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, list(keys)) if keys else with_row(left, right)

    fences = beside(df, q.select(*keys, lo_fence.alias("__lo"), hi_fence.alias("__hi")))
    w = fences.groupBy(*keys).agg(
        F.min(F.when(v >= F.col("__lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("__hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("__lo")) | (v > F.col("__hi"))).alias("outliers"),
    )
    return beside(q, w).select(
        *keys, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"
    )


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, std (n - 1), min, 25%, 50%, 75%, max per column, long form."""
    aggs = []
    for c in cols:
        aggs += [
            F.count(c).cast("double").alias(f"{c}__count"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__std"),
            F.min(c).cast("double").alias(f"{c}__min"),
            F.max(c).cast("double").alias(f"{c}__max"),
        ]
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])).alias("e")
    ).select("e.*")
    quartiles = exact_quantiles(long, ["column_name"], "v", QUARTILES)
    # One row: each column's quartile array (null when the column has no values).
    wide = quartiles.agg(*[F.max(F.when(F.col("column_name") == c, F.col("q"))).alias(f"{c}__q") for c in cols])
    one = with_row(df.agg(*aggs), wide)
    stats = []
    for c in cols:
        for name, expr in [
            ("count", F.col(f"{c}__count")),
            ("mean", F.col(f"{c}__mean")),
            ("std", F.col(f"{c}__std")),
            ("min", F.col(f"{c}__min")),
            ("25%", F.col(f"{c}__q")[0]),
            ("50%", F.col(f"{c}__q")[1]),
            ("75%", F.col(f"{c}__q")[2]),
            ("max", F.col(f"{c}__max")),
        ]:
            stats.append(F.struct(F.lit(c).alias("column_name"), F.lit(name).alias("stat"), expr.cast("double").alias("num_value")))
    return one.select(F.inline(F.array(*stats))).withColumn("text_value", F.lit(None).cast("string"))


def describe_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, unique, top (most frequent, ties to the smallest value) and freq per column."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols])).alias("e")
    ).select("e.column_name", "e.v").where(F.col("v").isNotNull())
    freq = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("f"))
    # Two partial aggregates instead of ranking each column's distinct values in one
    # task: the largest frequency per column (one row per column, broadcast back), then
    # the smallest value having it.
    sizes = freq.groupBy("column_name").agg(
        F.sum("f").alias("count"), F.count(F.lit(1)).alias("unique"), F.max("f").alias("freq")
    )
    top = (
        freq.join(F.broadcast(sizes.select("column_name", "freq")), "column_name")
        .where(F.col("f") == F.col("freq"))
        .groupBy("column_name")
        .agg(F.min("v").alias("top"), F.first("freq").alias("freq"))
    )
    sizes = sizes.drop("freq")
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    j = names.join(sizes, "column_name", "left").join(top, "column_name", "left")
    rows = F.array(
        F.struct(F.lit("count").alias("stat"), F.coalesce(F.col("count"), F.lit(0)).cast("double").alias("num_value"), F.lit(None).cast("string").alias("text_value")),
        F.struct(F.lit("unique").alias("stat"), F.coalesce(F.col("unique"), F.lit(0)).cast("double").alias("num_value"), F.lit(None).cast("string").alias("text_value")),
        F.struct(F.lit("top").alias("stat"), F.lit(None).cast("double").alias("num_value"), F.col("top").alias("text_value")),
        F.struct(F.lit("freq").alias("stat"), F.col("freq").cast("double").alias("num_value"), F.lit(None).cast("string").alias("text_value")),
    )
    return j.select("column_name", F.inline(rows))


def describe_table(df: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    parts = []
    if numeric:
        parts.append(describe_numeric(df, numeric))
    if text:
        parts.append(describe_text(df, text))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("column_name", "stat", "num_value", "text_value")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows.

    Co-moments (``regr_sxx``, ``regr_syy``, ``regr_sxy``) are computed for each unordered
    pair in a single aggregate; null when fewer than two rows or a zero variance.
    """
    aggs, pairs = [], []
    for i, (a, b) in enumerate(itertools.combinations_with_replacement(cols, 2)):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [
            F.regr_count(y, x).alias(f"n{i}"),
            F.regr_sxx(y, x).alias(f"sxx{i}"),
            F.regr_syy(y, x).alias(f"syy{i}"),
            F.regr_sxy(y, x).alias(f"sxy{i}"),
        ]
        pairs.append((i, a, b))
    one = df.agg(*aggs)
    rows = []
    for i, a, b in pairs:
        ok = (F.col(f"n{i}") >= 2) & (F.col(f"sxx{i}") > 0) & (F.col(f"syy{i}") > 0)
        corr = F.when(ok, F.col(f"sxy{i}") / F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}")))
        for ca, cb in {(a, b), (b, a)}:
            rows.append(
                F.struct(F.lit(ca).alias("col_a"), F.lit(cb).alias("col_b"), corr.alias("corr"), F.col(f"n{i}").cast("bigint").alias("pairs"))
            )
    return one.select(F.inline(F.array(*rows)))


def histograms(df: DataFrame, values: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width bins over [min, max] of every column in ``values``; the last bin is closed;
    empty bins have count 0.

    One aggregate finds the bounds of all columns and one more counts all bins, so the
    table is read twice, however many columns there are.
    """
    x = df.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(values)])
    ends = [f(f"x{i}").alias(f"{name}{i}") for i in range(len(values)) for name, f in (("lo", F.min), ("hi", F.max))]
    bounds = x.agg(*ends)

    def bin_of(i: int) -> Column:
        v, lo, hi = F.col(f"x{i}"), F.col(f"lo{i}"), F.col(f"hi{i}")
        inner = F.least(F.floor((v - lo) / ((hi - lo) / bins)).cast("int") + 1, F.lit(bins))
        return F.when(v.isNotNull(), F.when(hi == lo, F.lit(1)).otherwise(inner))

    placed = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), bin_of(i).alias("bin")) for i, c in enumerate(values)]))
    counts = with_row(x, bounds).select(placed).where("bin is not null").groupBy("column_name", "bin").count()
    columns = [F.struct(F.lit(c).alias("column_name"), F.col(f"lo{i}").alias("lo"), F.col(f"hi{i}").alias("hi")) for i, c in enumerate(values)]
    spine = bounds.select(F.inline(F.array(*columns))).where("lo is not null").select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    width = F.when(F.col("hi") == F.col("lo"), F.lit(0.0)).otherwise((F.col("hi") - F.col("lo")) / bins)
    return spine.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * width).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def density_curve(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid of ``points`` from min to max.

    Bandwidth ``s * n^(-1/5)`` (s the sample deviation).  Values are first reduced to
    distinct values with multiplicities; each contributes to every grid point and the
    contributions are summed per point with a partial aggregate.  No rows when n < 2 or
    s = 0.
    """
    v = df.select(F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    st = v.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi")
    ).where((F.col("n") >= 2) & (F.col("s") > 0))
    st = st.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    distinct = v.groupBy("x").agg(F.count(F.lit(1)).alias("m"))
    step = (F.col("hi") - F.col("lo")) / (points - 1)
    grid = with_row(distinct, st).select(
        "x", "m", "n", "h", "lo", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"), step.alias("step")
    )
    gx = F.when(F.col("point") == points, F.col("lo") + (points - 1) * F.col("step")).otherwise(
        F.col("lo") + (F.col("point") - 1) * F.col("step")
    )
    z = (gx - F.col("x")) / F.col("h")
    contrib = F.col("m") * F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    return grid.groupBy("point").agg(
        F.first(gx).alias("x"), (F.sum(contrib) / F.first(F.col("n") * F.col("h"))).alias("density")
    ).select(F.col("point").cast("int").alias("point"), "x", "density")


def _quantiles_by_rank(values: DataFrame, keys: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact quantiles without holding a group in one task; long form (keys, p, __n, q).

    Values shrink to distinct values with multiplicities (a partial aggregate), running
    counts within each group come from :func:`running_total` (range-partitioned, so a hot
    group spreads over many tasks), and the two ranks around ``p * (n - 1)`` are looked up
    with a join of the distinct values on the group and a rank interval.  The target table
    has ``2 * len(probs)`` rows per group.
    """
    distinct = values.groupBy(*keys, "__v").agg(F.count(F.lit(1)).alias("__m"))
    cum = running_total(distinct, keys, ["__v"], "__m", out="__cum")
    pos = F.col("p") * (F.col("__n") - 1)
    targets = (
        distinct.groupBy(*keys)
        .agg(F.sum("__m").alias("__n"))
        .select(*keys, "__n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
        .select(
            *keys,
            "p",
            "__n",
            (pos - F.floor(pos)).alias("__frac"),
            F.explode(
                F.array(
                    F.struct((F.floor(pos) + 1).cast("bigint").alias("r"), F.lit(0).alias("side")),
                    F.struct((F.ceil(pos) + 1).cast("bigint").alias("r"), F.lit(1).alias("side")),
                )
            ).alias("__t"),
        )
    )
    if not keys:
        targets = F.broadcast(targets)  # 2 * len(probs) rows
    c, t = cum.alias("c"), targets.alias("t")
    cond = [F.col(f"c.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys] + [
        F.col("t.__t.r") > F.col("c.__cum") - F.col("c.__m"),
        F.col("t.__t.r") <= F.col("c.__cum"),
    ]
    hit = c.join(t, cond).select(
        *[F.col(f"t.{k}").alias(k) for k in keys], F.col("t.p").alias("p"), "t.__n", "t.__frac", F.col("t.__t.side").alias("side"), "c.__v"
    )
    lo = F.max(F.when(F.col("side") == 0, F.col("__v")))
    hi = F.max(F.when(F.col("side") == 1, F.col("__v")))
    return hit.groupBy(*keys, "p", "__n").agg((lo + F.first("__frac") * (hi - lo)).alias("q"))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
) -> DataFrame:
    """Exact quantiles of ``value`` per group, linear interpolation at ``p * (n - 1)``.

    Returns ``keys``, ``n`` (non-null values) and ``q`` (an array in the order of
    ``probs``); groups with no non-null
    value are absent.  No group is held in one task, see :func:`_quantiles_by_rank`.
    """
    keys = list(keys)
    values = df.select(*keys, F.col(value).cast("double").alias("__v")).where(F.col("__v").isNotNull())
    long = _quantiles_by_rank(values, keys, probs)
    picks = [F.max(F.when(F.col("p") == float(p), F.col("q"))) for p in probs]
    return long.groupBy(*keys).agg(F.first("__n").alias("n"), F.array(*picks).alias("q"))
