"""Correlate the alert stream with the operator note stream, regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltwarden.functions.labels import NORMAL
from voltwarden.operators.ingest import valid_notes
from voltwarden.operators.notes import NOTE_TOLERANCE, correlate_logs
from voltwarden.plans.parallelism import run_concurrently
from voltwarden.plans.reuse import cached
from voltwarden.schemas import POINT_KEY
from voltwarden.sources.feeds import Feed
from voltwarden.sources.tables import AppendTable, UpsertTable
from voltwarden.streaming.runner import Batch, start_job

_ALERT_COLUMNS = ("seq", *POINT_KEY, "severity")


def start_note_correlation(
    spark: SparkSession,
    points_feed: Feed,
    notes_feed: Feed,
    alerts_table: UpsertTable,
    notes_table: AppendTable,
    progress: str,
    *,
    every: timedelta | None = None,
    tolerance: timedelta = NOTE_TOLERANCE,
) -> StreamingQuery:
    """Write each alert immediately with its best matching note, and upsert if a better one arrives.

    Both feeds share one query and checkpoint, so no match can be missed between separate queries.
    """

    def correlate_batch(batch: Batch) -> None:
        is_note = F.col("sensor_id").isNull()
        new_notes_df = batch.rows.filter(is_note)
        _, stored_alerts_df = run_concurrently(
            spark,
            lambda: notes_table.write(new_notes_df, batch.load),
            lambda: alerts_table.read_around(new_notes_df, after=tolerance),
        )
        new_alerts_df = batch.rows.filter(~is_note).select(
            *_ALERT_COLUMNS, F.lit(True).alias("_is_new")
        )
        rematch_df = stored_alerts_df.select(
            *_ALERT_COLUMNS, F.col("note_seq").alias("_note_before")
        )
        with cached(
            new_alerts_df.unionByName(rematch_df, allowMissingColumns=True)
        ) as alerts_df:
            candidate_notes_df = notes_table.read_around(alerts_df, before=tolerance)
            matched_df = correlate_logs(alerts_df, candidate_notes_df, tolerance)
            has_better_note = ~F.col("note_seq").eqNullSafe(F.col("_note_before"))
            alerts_table.write(
                matched_df.filter(F.col("_is_new") | has_better_note), batch.load
            )

    point_stream = points_feed.read(
        spark, f"{progress}/points", fail_on_data_loss=False
    )
    alert_stream = point_stream.filter(
        F.col("sensor_id").isNotNull() & (F.col("severity") != NORMAL)
    )
    note_stream = valid_notes(
        notes_feed.read(spark, f"{progress}/notes", fail_on_data_loss=False)
    )
    combined_stream = alert_stream.select(*_ALERT_COLUMNS).unionByName(
        note_stream, allowMissingColumns=True
    )
    return start_job(
        "note correlation", combined_stream, correlate_batch, progress, every
    )
