"""Running totals over a stream of events."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count
from pyspark.sql.streaming import StreamingQuery

from tallyvane.functions.numbers import finite_or_null
from tallyvane.operators.periods import split_by_period
from tallyvane.scratch import scratch_path
from tallyvane.sources.tables import read_table
from tallyvane.sources.versioned import SnapshotTable
from tallyvane.streaming.running import await_all, replay, start

BATCH_STARTS = (datetime(2024, 1, 11), datetime(2024, 1, 21))


def totals_table(spark: SparkSession, root: str) -> SnapshotTable:
    """Return the single-row table that :func:`start_running_totals` writes to."""
    schema = "row_count bigint, avg_value double, latest timestamp_ntz"
    return SnapshotTable(spark, f"{root}/totals", schema)


def start_running_totals(
    events: DataFrame, root: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Write the row count, mean finite ``value`` and latest ``ts`` after each micro-batch.

    The aggregation state is a single row, so earlier events are never reread.
    """
    target_table = totals_table(events.sparkSession, root)
    totals = events.agg(
        count("*").alias("row_count"),
        avg(finite_or_null(col("value"))).alias("avg_value"),
        F.max("ts").alias("latest"),
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: target_table.replace(batch_df)
    )
    return start(writer, f"{root}/checkpoints/totals", trigger_interval)


def stream_live_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    starts: Sequence[datetime] = BATCH_STARTS,
) -> DataFrame:
    """Replay the events in batches and return the final totals."""
    root = output_dir or scratch_path(spark, "totals")
    events = read_table(spark, data_dir, "events").select("value", "ts")
    for stream in replay(split_by_period(events, "ts", starts), f"{root}/inbox"):
        await_all(start_running_totals(stream, root))
    return totals_table(spark, root).read()
