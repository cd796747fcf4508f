"""The design matrix: two declared factors and fifteen numeric lags.

Tree learners take each factor as one categorical slot: its stable level
index carries Spark ML nominal metadata, so splits are on level sets and
``maxBins`` covers the 24 hours.  The least-squares model takes the factors
as 0/1 dummies (the first level is the reference), built by a SQL statement
inside the pipeline so the coding travels with the saved model.
"""

from __future__ import annotations

from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.functions.factors import DW_FACTOR, FACTORS, HOUR_FACTOR
from hourcast.operators.features import LAG_COLUMNS

LABEL = "target_pickups"
FACTOR_COLUMNS = [f.column for f in FACTORS]
PREDICTORS = FACTOR_COLUMNS + LAG_COLUMNS
INDEX_COLUMNS = [f"{c}_index" for c in FACTOR_COLUMNS]
TREE_INPUTS = INDEX_COLUMNS + LAG_COLUMNS


def predictors_present() -> Column:
    """True when all 17 predictors are non-NULL."""
    cond = F.lit(True)
    for c in PREDICTORS:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_rows() -> Column:
    """True when the label and all predictors are non-NULL (rows a learner can use)."""
    return predictors_present() & F.col(LABEL).isNotNull()


def with_factor_indexes(df: DataFrame) -> DataFrame:
    """Add the declared level index of each factor, tagged as a nominal ML attribute."""
    cols = {}
    for f in FACTORS:
        name = f"{f.column}_index"
        cols[name] = f.index().cast("double").alias(name, metadata=f.ml_metadata(name))
    return df.withColumns(cols)


def tree_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=TREE_INPUTS, outputCol="features", handleInvalid="keep")


def dummy_name(column: str, value) -> str:
    return f"{column}_is_{value}"


def dummy_statement(levels: dict) -> str:
    """SQL for the 0/1 dummies of the given levels of each factor.

    ``levels`` maps a factor column to the values that get a dummy.  A value
    outside ``known`` (levels plus the reference level) gives NULL dummies,
    so a level never seen in training yields no forecast.
    """
    parts = ["*"]
    for column, (reference, values) in levels.items():
        known = ", ".join(str(v) for v in [reference, *values])
        for v in values:
            parts.append(
                f"CASE WHEN {column} IN ({known}) THEN CAST({column} = {v} AS DOUBLE) END "
                f"AS {dummy_name(column, v)}"
            )
    return "SELECT " + ", ".join(parts) + " FROM __THIS__"


def linear_stages(levels: dict) -> list:
    """Pipeline stages that turn a training-table row into the linear design vector."""
    dummies = [dummy_name(c, v) for c, (_, values) in levels.items() for v in values]
    return [
        SQLTransformer(statement=dummy_statement(levels)),
        VectorAssembler(inputCols=dummies + LAG_COLUMNS, outputCol="features", handleInvalid="keep"),
    ]


def declared_levels() -> dict:
    """Dummy coding over all declared levels, the first level as reference."""
    return {f.column: (f.values[0], list(f.values[1:])) for f in (HOUR_FACTOR, DW_FACTOR)}


def design_matrix(table: DataFrame) -> DataFrame:
    """Each training row's predictors as a regression consumes them.

    ``tree_features``: the two level indexes and the 15 lags (17 slots);
    ``linear_features``: 23 hour dummies, 6 weekday dummies and the 15 lags.
    NULL predictors show as NaN.
    """
    indexed = with_factor_indexes(table)
    trees = tree_assembler().transform(indexed)
    stages = linear_stages(declared_levels())
    lin = stages[1].setOutputCol("linear_vector").transform(stages[0].transform(trees))
    return lin.select(
        "id",
        *INDEX_COLUMNS,
        vector_to_array("features").alias("tree_features"),
        vector_to_array("linear_vector").alias("linear_features"),
        LABEL,
    )
