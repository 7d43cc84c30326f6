"""Query setup and micro-batch handling shared by all streaming jobs."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from voltwarden.functions.times import to_micros
from voltwarden.plans.reuse import cached
from voltwarden.sources.feeds import Feed

log = logging.getLogger(__name__)

MAX_SUB_BATCHES = 10**9


@dataclass(frozen=True)
class Batch:
    """A non-empty, cached micro-batch, or one of its sub-batches, identified by `portion`.

    `load` is the load ID for its writes. It is stable when the batch is replayed after a failure
    and unique across jobs, so multiple jobs can write to the same table.
    """

    rows: DataFrame
    number: int
    portion: int
    count: int
    load: str

    @property
    def version(self) -> int:
        """A state version number that increases monotonically across the job's batches."""
        return self.number * MAX_SUB_BATCHES + self.portion


def start_job(
    name: str,
    stream: DataFrame,
    handler: Callable[[Batch], None],
    progress: str,
    every: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `handler` on each non-empty micro-batch. A batch is committed only after it returns."""

    def process_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        _process_batch(name, batch_df, batch_id, 0, handler)

    return _start(stream, process_micro_batch, progress, every, output_mode)


def start_feed_job(
    name: str,
    feed: Feed,
    handler: Callable[[Batch], None],
    progress: str,
    every: timedelta | None = None,
    *,
    spark: SparkSession,
    prepare: Callable[[DataFrame], DataFrame],
    fail_on_data_loss: bool = False,
    when_idle: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Like `start_job`, but read batches from a feed in arrival order and apply `prepare` first.

    `when_idle` is called for every trigger that finds no input.
    """
    stream, get_sub_batches = feed.subscribe(spark, progress, fail_on_data_loss)
    if when_idle:
        # This source emits a row on every trigger, so Spark runs a batch even if the feed is idle.
        heartbeat = spark.readStream.format("rate-micro-batch").options(
            rowsPerBatch=1, numPartitions=1
        )
        stream = stream.unionByName(heartbeat.load().filter("value < 0").select(), True)

    def process_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        processed = [
            _process_batch(name, prepare(sub_batch_df), batch_id, sub_batch_id, handler)
            for sub_batch_id, sub_batch_df in get_sub_batches(batch_df, batch_id)
        ]
        if when_idle and not any(processed):
            when_idle()

    return _start(stream, process_micro_batch, progress, every, "append")


def _process_batch(
    name: str,
    df: DataFrame,
    batch_id: int,
    sub_batch_id: int,
    handler: Callable[[Batch], None],
) -> bool:
    query_id = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    with cached(df):
        row_count = df.count()
        if row_count:
            log.info("%s: batch %d has %d rows", name, batch_id, row_count)
            handler(
                Batch(
                    df,
                    batch_id,
                    sub_batch_id,
                    row_count,
                    f"{query_id}-{batch_id:010d}-{sub_batch_id}",
                )
            )
    return row_count > 0


def _start(
    stream: DataFrame,
    process_micro_batch: Callable[[DataFrame, int], None],
    progress: str,
    every: timedelta | None,
    output_mode: str,
) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        process_micro_batch
    )
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{to_micros(every) // 1000} milliseconds"
        )
    return writer.option("checkpointLocation", f"{progress}/checkpoint").start()
