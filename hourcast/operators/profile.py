"""Profiles of a training table: column info, label summary, factor counts, histograms.

Each profile is one aggregate pass that always yields its full set of rows:
the per-level or per-bin counts are conditional counts in a single ``agg``,
expanded with ``inline``, so empty levels and bins show 0 without any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.factors import DW_FACTOR, FACTORS, WEEKDAY_LABELS

INTEGER_TYPES = {"bigint", "int", "smallint", "tinyint"}


def _factor_by_column():
    return {f.column: f for f in FACTORS}


def variable_info(table: DataFrame, splits=("train", "test"), split_col: str = "split") -> DataFrame:
    """Per split and column: position, type ('factor' for declared factors), levels, range.

    ``low`` / ``high`` are the smallest and largest non-NULL values of each
    non-factor integer column within the split (NULL otherwise).
    """
    factors = _factor_by_column()
    cols = [f for f in table.schema.fields if f.name != split_col]
    aggs, entries = [], []
    for s in splits:
        in_split = F.col(split_col) == F.lit(s)
        for pos, field in enumerate(cols, start=1):
            name, sql_type = field.name, field.dataType.simpleString()
            factor = factors.get(name)
            ranged = factor is None and sql_type in INTEGER_TYPES
            if ranged:
                lo, hi = f"_lo_{s}_{pos}", f"_hi_{s}_{pos}"
                aggs += [F.min(F.when(in_split, F.col(name))).alias(lo), F.max(F.when(in_split, F.col(name))).alias(hi)]
                low, high = F.col(lo).cast("double"), F.col(hi).cast("double")
            else:
                low = high = F.lit(None).cast("double")
            levels = (F.array(*[F.lit(x) for x in factor.labels]) if factor is not None
                      else F.lit(None).cast("array<string>"))
            entries.append(
                F.struct(
                    F.lit(s).alias("split"),
                    F.lit(name).alias("column_name"),
                    F.lit(pos).alias("position"),
                    F.lit("factor" if factor is not None else sql_type).alias("data_type"),
                    levels.alias("levels"),
                    low.alias("low"),
                    high.alias("high"),
                )
            )
    summary = table.agg(*aggs) if aggs else table.agg(F.count(F.lit(1)).alias("_n"))
    return summary.select(F.inline(F.array(*entries)))


def numeric_summary(table: DataFrame, column: str) -> DataFrame:
    """Mean, sample standard deviation, range, valid and missing counts of one column."""
    c = F.col(column)
    return table.agg(
        F.lit(column).alias("column_name"),
        F.avg(c).cast("double").alias("mean"),
        F.stddev_samp(c).cast("double").alias("std_dev"),
        F.min(c).cast("double").alias("min_value"),
        F.max(c).cast("double").alias("max_value"),
        F.count(c).alias("valid_obs"),
        F.count_if(c.isNull()).cast("long").alias("missing_obs"),
    )


def factor_level_counts(table: DataFrame, factors=FACTORS) -> DataFrame:
    """Rows per declared level of each factor, empty levels included (always one row per level)."""
    aggs, entries = [], []
    for f in factors:
        for i, (value, label) in enumerate(zip(f.values, f.labels)):
            alias = f"_n_{f.column}_{i}"
            aggs.append(F.count_if(F.col(f.column) == F.lit(value)).cast("long").alias(alias))
            entries.append(
                F.struct(
                    F.lit(f.column).alias("factor"),
                    F.lit(label).alias("level"),
                    F.lit(i).alias("level_index"),
                    F.col(alias).alias("row_count"),
                )
            )
    return table.agg(*aggs).select(F.inline(F.array(*entries)))


def _bin_of(value, lo, width, bins: int):
    """Bin 1..bins of ``value`` on equal-width edges lo + i * width (hi falls in the last bin)."""
    edges_passed = [F.when(value >= lo + F.lit(i) * width, 1).otherwise(0) for i in range(1, bins)]
    total = edges_passed[0]
    for e in edges_passed[1:]:
        total = total + e
    return F.when(width == 0, F.lit(1)).otherwise(total + 1)


def histogram(table: DataFrame, column: str, bins: int = 10, by=None) -> DataFrame:
    """Equal-width histogram of ``column`` between its smallest and largest non-NULL value.

    Bin i holds lo + (i-1)w <= v < lo + i*w with w = (hi - lo) / bins, and the
    last bin also holds hi; when hi = lo every value is in bin 1.  With ``by``
    (a declared factor) the counts are split per level on the same edges.  No
    rows when the column has no value.

    The range is one scalar subquery, evaluated once; the counts are a
    ``groupBy(level, bin)``; and the full set of bins (and levels) is
    generated from the one-row range and left-joined to the counts, so empty
    bins show 0.  The data is read twice: materialize ``table`` first when it
    is expensive to recompute.
    """
    c = F.col(column).cast("double")
    stats = table.agg(F.min(c).alias("lo"), ((F.max(c) - F.min(c)) / F.lit(float(bins))).alias("w"))
    rng = stats.select(F.struct("lo", "w")).scalar()
    lo, width = rng["lo"], rng["w"]
    level = [] if by is None else [by.column]
    counts = (
        table.where(c.isNotNull())
        .select(*level, _bin_of(c, lo, width, bins).alias("bin"))
        .groupBy(*level, "bin")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    grid = stats.where(F.col("lo").isNotNull()).select("lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    if by is not None:
        levels = F.array(*[F.struct(F.lit(v).alias("v"), F.lit(lab).alias("label")) for v, lab in zip(by.values, by.labels)])
        grid = grid.select("*", F.inline(levels)).withColumnRenamed("v", by.column).withColumnRenamed("label", "_label")
    out = grid.join(counts, [*level, "bin"], "left")
    labels = [] if by is None else [by.column, "_label"]
    return out.select(
        *labels,
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
    )


def histogram_by_weekday(table: DataFrame, column: str = "target_pickups", bins: int = 10) -> DataFrame:
    """:func:`histogram` per target weekday (Sunday 1 .. Saturday 7), 7 x bins rows."""
    out = histogram(table, column, bins, by=DW_FACTOR)
    return out.select("target_pickup_dw", F.col("_label").alias("dw_label"), "bin", "lower", "upper", "row_count")


__all__ = [
    "WEEKDAY_LABELS",
    "factor_level_counts",
    "histogram",
    "histogram_by_weekday",
    "numeric_summary",
    "variable_info",
]
