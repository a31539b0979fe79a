"""Helpers to start and await streaming queries and to replay recorded data through them."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyvane.sources.parquet_files import append_batch_idempotently, list_batches

_POLL_SECONDS = 1


def start(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that resumes from ``checkpoint``.

    With a ``trigger_interval`` such as ``30 seconds``, the query runs one micro-batch per interval
    until stopped. Otherwise it processes all available data and terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def replay(batches: Sequence[DataFrame], landing_dir: str) -> Iterator[DataFrame]:
    """Append each batch to ``landing_dir`` in turn and yield a stream over that directory.

    Running a job to completion at each step reproduces the micro-batches, watermarks and restarts
    of a live run. An interrupted replay resumes from the last batch written.
    """
    last_batch_id = max(
        map(int, list_batches(batches[0].sparkSession, landing_dir)), default=0
    )
    for batch_id, batch_df in enumerate(batches[last_batch_id:], last_batch_id):
        append_batch_idempotently(batch_df, landing_dir, str(batch_id))
        yield batch_df.sparkSession.readStream.schema(batch_df.schema).parquet(
            landing_dir
        )
