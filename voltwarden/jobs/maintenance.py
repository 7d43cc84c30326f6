"""Idempotent jobs that load, backfill and compact tables. Rerunning a job adds no rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwarden.functions.numbers import all_finite
from voltwarden.functions.times import utc_date
from voltwarden.models.ensemble import detect, signed, with_verdict
from voltwarden.models.store import ModelBundle
from voltwarden.operators import alerts as alert_views
from voltwarden.operators.ingest import (
    filter_accepted,
    filter_rejected,
    screen_readings,
)
from voltwarden.operators.sequences import with_windows
from voltwarden.plans.reuse import cached, materialize, scratch_folder
from voltwarden.plans.slices import Slices
from voltwarden.schemas import (
    ALERT_COLUMNS,
    MEASUREMENTS,
    NOTE_SENSOR_ID,
    POINT_KEY,
    READING_COLUMNS,
    VERDICT,
)
from voltwarden.sources.exports import export_table
from voltwarden.sources.tables import AppendTable, RevisableTable, UpsertTable


def upsert_points(
    metrics: UpsertTable, updates_df: DataFrame, load_id: str | None = None
) -> None:
    """Upsert a batch of points into the metrics table, skipping rows with a null `sensor_id`."""
    metrics.write(updates_df.filter(F.col("sensor_id").isNotNull()), load_id)


def quarantine_messages(quarantine: AppendTable, raw_df: DataFrame) -> None:
    """Append invalid sensor messages to the quarantine table, skipping those already stored."""
    quarantine.write(
        _exclude_existing(quarantine.read(), filter_rejected(screen_readings(raw_df)))
    )


def enqueue_notifications(
    outbox: AppendTable, requests_df: DataFrame, topic: str = alert_views.PUSH_TOPIC
) -> None:
    """Enqueue a push notification for each request not yet in the outbox. Nothing is sent."""
    outbox.write(
        alert_views.notification_outbox(
            _exclude_existing(outbox.read(), requests_df), topic=topic
        )
    )


def import_alerts(
    alerts: AppendTable, source_df: DataFrame, load_id: str = "import"
) -> None:
    """Import existing alert rows into the alerts table."""
    alerts.write(_repartition_by_date(source_df), load_id)


def append_operator_notes(alerts: AppendTable, notes_df: DataFrame) -> None:
    """Append new operator notes to the alerts table, where the dashboard reads them."""
    existing_df = alerts.read().filter(
        (F.col("sensor_id") == NOTE_SENSOR_ID) & F.col("seq").isNotNull()
    )
    alerts.write(alert_views.notes_as_alerts(_exclude_existing(existing_df, notes_df)))


def compact_alerts(alerts_df: DataFrame, target_path: str) -> DataFrame:
    """Write deduplicated alerts to a new table partitioned by date, and return that table."""
    event_date = utc_date(F.col("event_time")).alias("event_date")
    compacted_df = alert_views.distinct_alert_rows(alerts_df).select(
        *ALERT_COLUMNS, event_date, "copies"
    )
    return export_table(compacted_df, target_path, ["event_date"])


def compact_table(source: AppendTable, target: AppendTable) -> None:
    """Compact many small loads into a single load in a new table, dropping superseded rows.

    Stop the jobs that write to `source` between batches, and restart them against `target`.
    """
    source_df = source.read()
    target.write(
        source_df.hint("rebalance", *(["event_date"] if source.dated_by else [])),
        "compacted",
    )


def rescore_history(
    metrics: UpsertTable, alerts: RevisableTable, bundle: ModelBundle
) -> int:
    """Rescore points scored by other bundles, replace their alerts, and return the point count.

    Points with a missing or non-finite measurement keep their verdict and are excluded from
    windows. Bundles are identified by content, so a rerun with the same models is a no-op.
    """
    scorable_df = metrics.read().filter(all_finite(MEASUREMENTS))
    is_outdated = ~F.col("bundle_id").eqNullSafe(bundle.content_id)
    outdated_count = scorable_df.filter(is_outdated).count()
    if outdated_count:
        with scratch_folder(metrics.spark, "rescore") as temp_dir:
            unscored_df = scorable_df.withColumn(
                "old_severity", F.col("severity")
            ).drop(*VERDICT)
            scored_df = detect(materialize(unscored_df, f"{temp_dir}/points"), bundle)
            _write_revision(
                signed(scored_df.filter(is_outdated), bundle),
                metrics,
                alerts,
                POINT_KEY,
            )
    return outdated_count


def backfill_from_archive(
    archive_df: DataFrame,
    metrics: UpsertTable,
    alerts: RevisableTable,
    quarantine: AppendTable,
    bundle: ModelBundle,
) -> None:
    """Backfill an analyzer's tables as if it had processed every archived message.

    Scores the missed readings and rescores those whose window or late-arrival status they change.
    """
    with scratch_folder(metrics.spark, "catch-up") as temp_dir:
        screened_df = materialize(screen_readings(archive_df), f"{temp_dir}/screened")
        quarantine.write(
            _exclude_existing(quarantine.read(), filter_rejected(screened_df))
        )
        scored_df = (
            metrics.writes()
            .groupBy("seq")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("revision", "has_manual_correlation")
                )
            )
        )
        joined_df = (
            filter_accepted(screened_df)
            .select(*READING_COLUMNS)
            .join(scored_df, "seq", "left")
        )
        flagged_df = joined_df.withColumn(
            "is_missed", F.isnull("has_manual_correlation")
        )
        readings_df = materialize(
            flagged_df.fillna(0, "has_manual_correlation"), f"{temp_dir}/readings"
        )

        slices = Slices.plan(readings_df, ["sensor_id"], ["seq"])
        event_time = F.col("event_time")
        running_max_df = slices.running(
            readings_df.withColumn("_seen", F.when(~F.col("is_missed"), event_time)),
            {"_newest": (F.max, "event_time"), "_newest_seen": (F.max, "_seen")},
            include_current=False,
        )
        is_late, was_late = (
            (event_time <= F.col(max_time_col)).eqNullSafe(True)
            for max_time_col in ("_newest", "_newest_seen")
        )
        arrivals_df = running_max_df.withColumn("is_late", is_late)
        window_size = bundle.window
        windows_df = with_windows(
            arrivals_df, slices, window_size, skip="is_late", any_of=["is_missed"]
        )
        is_affected = F.when(is_late, F.col("is_missed") | ~was_late)
        affected_df = windows_df.filter(is_affected.otherwise(F.col("any_is_missed")))
        _write_revision(
            signed(with_verdict(affected_df, bundle), bundle),
            metrics,
            alerts,
            alerts.key,
        )


def _write_revision(
    scored_df: DataFrame,
    metrics: UpsertTable,
    alerts: RevisableTable,
    key_cols: Sequence[str],
) -> None:
    """Upsert scored points as their next revision and replace the alerts matching on `key_cols`."""
    with cached(
        scored_df.withColumn("revision", F.coalesce("revision", F.lit(0)) + 1)
    ) as revised_df:
        # Write alerts first: once the points are stored, a rerun treats them as already processed.
        alerts.replace(
            alert_views.extract_alerts(revised_df), of=revised_df.select(*key_cols)
        )
        metrics.write(revised_df)


def _exclude_existing(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    return incoming_df.join(existing_df.select("seq"), "seq", "left_anti")


def _repartition_by_date(df: DataFrame) -> DataFrame:
    """Rebalance rows by date so that each task does not open a file for every date."""
    return df.withColumn("_date", utc_date(F.col("event_time"))).hint(
        "rebalance", "_date"
    )
