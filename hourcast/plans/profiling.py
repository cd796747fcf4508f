"""Jobs that profile the train and test sets before fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators import profile
from hourcast.plans.pickups import DEFAULT_CUTOFF, splits
from hourcast.session import materialize


def train_rows(spark: SparkSession, tables: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The train rows of the split, checkpointed to the shared folder.

    Profiles read their input more than once (a range, then the counts), so
    the series-sized train rows are materialized instead of re-deriving them
    from the trip feed each time.
    """
    return materialize(splits(spark, tables, cutoff).where(F.col("split") == "train").drop("split"))


def variable_info(spark: SparkSession, tables: str) -> DataFrame:
    """Position, type, factor levels and numeric range of every column, per split."""
    return profile.variable_info(splits(spark, tables, DEFAULT_CUTOFF))


def numeric_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Mean, standard deviation, range and valid/missing counts of the training label."""
    return profile.numeric_summary(train_rows(spark, tables), "target_pickups")


def factor_level_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Training rows per declared level of the target hour and weekday factors."""
    return profile.factor_level_counts(train_rows(spark, tables))


def label_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Ten equal-width bins of the training label."""
    return profile.histogram(train_rows(spark, tables), "target_pickups", 10)


def label_histogram_by_weekday(spark: SparkSession, tables: str) -> DataFrame:
    """Ten equal-width bins of the training label per target weekday, on shared edges."""
    return profile.histogram_by_weekday(train_rows(spark, tables), "target_pickups", 10)
