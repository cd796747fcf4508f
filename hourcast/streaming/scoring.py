"""Five-hour-ahead forecasts issued as soon as an hour closes in the streamed feed.

Each micro-batch first adds its counts to the stream's stored hourly counts
(exactly once, as in :mod:`hourcast.streaming.hourly`).  An hour is
closed once the feed has received a record at least the allowed lateness after
the hour's end.  Receipt times, not pickup times, are the clock: a meter that
reports a date years ahead closes nothing.  The training-table features
are rebuilt from the stored counts (series-sized, not trip-sized), and each
closed hour that has not been forecast yet is scored once with the current
registered boosted model and appended to the forecast table, tagged with the
batch id so that a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.ml.models import predict
from hourcast.operators.features import training_table_from_counts
from hourcast.operators.registry import UnknownModelKey
from hourcast.plans.registry import DEFAULT_KEY, load_registered, train_and_register_boosted
from hourcast.session import shared_dir
from hourcast.sources.store import TableStore
from hourcast.streaming.hourly import TIME, CountMerge, feed, run_until_caught_up, source_id, trip_stream


def counts_for_features(counts: DataFrame) -> DataFrame:
    """Stored hourly counts in the shape the series builder takes."""
    return counts.select(TIME, F.to_date(TIME).alias("pickup_date"), F.hour(TIME).alias("pickup_hour"), "pickups")


class ClosedHourScorer:
    """``foreachBatch`` sink: merge counts, then forecast the hours that just closed."""

    def __init__(self, root: str, name: str, model: PipelineModel, model_key: str, model_version: int,
                 lateness_hours: int = 3):
        self.root, self.name = root, name
        self.model, self.model_key, self.model_version = model, model_key, model_version
        self.lateness = lateness_hours
        self.counts, self.clock = f"{name}/hourly_counts", f"{name}/newest_receipt"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, self.root)
        CountMerge(store, self.counts)(batch, batch_id)
        tag = f"batch-{batch_id}"
        if store.has_tag(self.name, tag):
            return
        if not store.has_tag(self.clock, tag):
            store.append(self.clock, batch.agg(F.max("received_at").alias("received_at")), tag=tag)
        counts = store.read(self.counts)
        newest = store.read(self.clock).agg(F.max("received_at")).scalar()
        table = training_table_from_counts(counts_for_features(counts))
        closed = table.where(F.timestamp_add("HOUR", F.lit(1 + self.lateness), F.col(TIME)) <= newest)
        if store.exists(self.name):
            done = store.read(self.name).select(TIME)
            closed = closed.join(done, TIME, "left_anti")
        out = predict(self.model, closed, [TIME, "target_pickup_datetime"]).select(
            TIME, "target_pickup_datetime", "forecasted_pickups",
            F.lit(self.model_key).alias("model_key"), F.lit(self.model_version).cast("long").alias("model_version"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        store.append(self.name, out, tag=tag)


def score_closed_hours(spark: SparkSession, source: str, pattern: str, model: PipelineModel, model_key: str,
                       model_version: int, lateness_hours: int = 3,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the closed-hour forecaster over everything landed so far; returns all forecasts issued."""
    name = f"stream_closed_hour_forecasts/{source_id(source, pattern)}"
    root = shared_dir(spark) + "/tables"
    sink = ClosedHourScorer(root, name, model, model_key, model_version, lateness_hours)
    stream = trip_stream(spark, source, pattern, max_files_per_trigger)
    run_until_caught_up(stream, sink, f"{shared_dir(spark)}/streams/{name}")
    return TableStore(spark, root).read(name)


def stream_score_closed_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each hour five hours ahead once it closes in the streamed trip feed.

    Uses the newest registered boosted model, training and registering one
    first when the registry holds none that can be loaded.
    """
    try:
        row, model = load_registered(spark, tables, DEFAULT_KEY)
    except UnknownModelKey:
        train_and_register_boosted(spark, tables, DEFAULT_KEY)
        row, model = load_registered(spark, tables, DEFAULT_KEY)
    return score_closed_hours(spark, feed(tables), "*.parquet", model, DEFAULT_KEY, row.version)
