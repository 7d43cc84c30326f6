"""The command line: one subcommand per job."""

import argparse
import inspect
import json
import logging
import time
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from voltwarden import schemas
from voltwarden.functions.times import MICROSECOND, MINUTE
from voltwarden.jobs import maintenance
from voltwarden.jobs.dashboard import DEFAULT_BUCKET, DEFAULT_SPAN, Dashboard
from voltwarden.jobs.trainer import TrainerSettings, run_trainer
from voltwarden.models.lstm import LstmSettings
from voltwarden.models.scaler import drop_extreme_outliers
from voltwarden.models.store import ModelError, load_models
from voltwarden.models.training_set import NotEnoughDataError
from voltwarden.operators.points import with_finite_measurements
from voltwarden.queries.catalog import all_queries
from voltwarden.session import build_session
from voltwarden.sources import stores
from voltwarden.sources.database import Database, DatabaseTable
from voltwarden.sources.exports import export_table
from voltwarden.sources.feeds import (
    OPERATOR_TOPIC,
    SENSOR_TOPIC,
    Feed,
    FolderFeed,
    KafkaFeed,
)
from voltwarden.sources.inputs import read_table
from voltwarden.streaming import live
from voltwarden.streaming.analyzer import AnalyzerTargets, start_analyzer
from voltwarden.streaming.collectors import start_collector, start_note_collector
from voltwarden.streaming.retraining import retrain_if_grown
from voltwarden.streaming.unordered import start_unordered_analyzer

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser

_COMPACTABLE_TABLES = {
    "baseline": stores.baseline_table,
    "metrics": stores.metrics_table,
    "alerts": stores.alert_table,
    "notes": stores.notes_table,
    "rollups": stores.rollup_table,
    "relay": stores.relay_table,
    "outbox": stores.point_outbox_table,
    "topic-metrics": stores.topic_metrics_table,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("voltwarden").setLevel(logging.INFO)
    try:
        arguments.run(SparkSession.getActiveSession() or build_session(), arguments)
    except (NotEnoughDataError, ModelError) as refusal:
        log.error("%s", refusal)
        return 1
    return 0


def collect(spark: SparkSession, given: Arguments) -> None:
    """Store the sensor feed's valid readings as the baseline table."""
    baseline = _get_database_table(
        spark, given, given.baseline, schemas.BASELINE_SCHEMA
    )
    baseline = baseline or stores.baseline_table(spark, given.baseline)
    quarantine = stores.quarantine_table(spark, given.quarantine)
    start_collector(
        spark, _feed(given), baseline, quarantine, given.progress, every=given.every
    ).awaitTermination()


def collect_notes(spark: SparkSession, given: Arguments) -> None:
    """Store the operator feed's notes as a table."""
    notes = stores.notes_table(spark, given.notes)
    quarantine = stores.quarantine_table(spark, given.quarantine)
    start_note_collector(
        spark, _feed(given), notes, quarantine, given.progress, every=given.every
    ).awaitTermination()


def train(spark: SparkSession, given: Arguments) -> None:
    """Fit the scaler and the three detectors, and store them as the next version."""
    settings = TrainerSettings(lstm=LstmSettings(epochs=given.epochs))
    baseline = _read_baseline(spark, given)
    if given.outlier_scales is not None:
        baseline = drop_extreme_outliers(baseline, given.outlier_scales)
    if given.if_grown is None:
        run_trainer(baseline, given.models, settings)
    else:
        retrain_if_grown(baseline, given.models, given.if_grown, settings)


def analyze(spark: SparkSession, given: Arguments) -> None:
    """Judge the sensor feed with the newest models, and write metrics and alerts."""
    alerts = _get_database_table(spark, given, given.alerts, stores.STORED_ALERT_SCHEMA)
    targets = AnalyzerTargets(
        stores.metrics_table(spark, given.metrics),
        alerts or stores.alert_table(spark, given.alerts),
        stores.quarantine_table(spark, given.quarantine),
        stores.rollup_table(spark, given.rollups) if given.rollups else None,
        stores.point_outbox_table(spark, given.outbox) if given.outbox else None,
    )
    start_analyzer(
        spark,
        _feed(given),
        given.models,
        targets,
        given.progress,
        every=given.every,
        notes=stores.notes_table(spark, given.notes) if given.notes else None,
        follow_models=given.follow_models,
    ).awaitTermination()


def analyze_topic(spark: SparkSession, given: Arguments) -> None:
    """Judge an unkeyed topic with several partitions, revising verdicts as readings come in."""
    start_unordered_analyzer(
        spark,
        _feed(given, schemas.TOPIC_RECORD_SCHEMA),
        given.models,
        stores.topic_metrics_table(spark, given.metrics),
        stores.alert_table(spark, given.alerts),
        stores.topic_quarantine_table(spark, given.quarantine),
        given.progress,
        every=given.every,
    ).awaitTermination()


def live_views(spark: SparkSession, given: Arguments) -> None:
    """Keep current those of the operator app's views that are given a path."""
    views: list[live.LiveView] = []
    if given.relay:
        views.append(live.Relay(stores.relay_table(spark, given.relay)))
    if given.sensor_state:
        views.append(
            live.SensorState(stores.sensor_state_table(spark, given.sensor_state))
        )
    if given.buffers:
        views.append(live.RollingBuffers(stores.buffer_table(spark, given.buffers)))
    if given.silences and given.roster:
        table = stores.silence_table(spark, given.silences)
        roster = read_table(spark, given.roster, schemas.ROSTER_SCHEMA)
        views.append(live.SilenceMonitor(table, roster, given.patience))
    if not views or bool(given.silences) != bool(given.roster):
        raise SystemExit(
            "name at least one view, and give --silences together with --roster"
        )
    job = live.start_live_views(
        spark, _feed(given), views, given.progress, every=given.every
    )
    job.awaitTermination()


def catch_up(spark: SparkSession, given: Arguments) -> None:
    """Judge the messages of an archive that the analyzer has missed, and mend their windows."""
    maintenance.backfill_from_archive(
        read_table(spark, given.archive, schemas.RAW_MESSAGE_SCHEMA),
        stores.metrics_table(spark, given.metrics),
        stores.alert_table(spark, given.alerts),
        stores.quarantine_table(spark, given.quarantine),
        load_models(spark, given.models),
    )


def train_and_analyze(spark: SparkSession, given: Arguments) -> None:
    """Train on the baseline, then judge the sensor feed with the stored result."""
    train(spark, given)
    analyze(spark, given)


def refresh(spark: SparkSession, given: Arguments) -> None:
    """Publish all dashboard panels for one moment, once or again and again."""
    dashboard = Dashboard(spark, given.target)
    metrics = stores.metrics_table(spark, given.metrics)
    alerts = _get_database_table(spark, given, given.alerts, stores.STORED_ALERT_SCHEMA)
    alerts = alerts or stores.alert_table(spark, given.alerts)
    while True:
        now = given.as_of or datetime.now(UTC)
        points = with_finite_measurements(
            metrics.read_range(now - given.span, now + MICROSECOND)
        )
        inputs = (points, alerts.read(), _read_baseline(spark, given))
        dashboard.refresh(*inputs, now, given.span, given.bucket)
        if given.every is None:
            return
        time.sleep(given.every.total_seconds())


def rescore(spark: SparkSession, given: Arguments) -> None:
    """Replace the stored verdicts and their alerts by those of the newest models."""
    maintenance.rescore_history(
        stores.metrics_table(spark, given.metrics),
        stores.alert_table(spark, given.alerts),
        load_models(spark, given.models),
    )


def compact(spark: SparkSession, given: Arguments) -> None:
    """Copy a table of many small loads to a new one with a single load."""
    table = _COMPACTABLE_TABLES[given.kind]
    maintenance.compact_table(table(spark, given.source), table(spark, given.target))


def query(spark: SparkSession, given: Arguments) -> None:
    """Run a ready-made query over a data folder, and show or store its result."""
    chosen = all_queries()[given.name]
    takes_moment = given.as_of and "as_of" in inspect.signature(chosen).parameters
    result = chosen(
        spark, given.data, **({"as_of": given.as_of} if takes_moment else {})
    )
    if given.to:
        export_table(result, given.to)
    else:
        result.show(truncate=False)


def _feed(given: Arguments, schema: str = schemas.RAW_MESSAGE_SCHEMA) -> Feed:
    start = (
        {"starting_offsets": given.starting_offsets} if given.starting_offsets else {}
    )
    if given.kafka:
        limit = given.batch_limit
        return KafkaFeed(
            given.kafka, given.topic, max_messages_per_batch=limit, **start
        )
    return FolderFeed(
        given.folder, schema, max_deliveries_per_batch=given.batch_limit, **start
    )


def _get_database_table(
    spark: SparkSession, given: Arguments, name: str, schema: str
) -> DatabaseTable | None:
    if given.database is None:
        return None
    options = json.loads(given.database.read_text())
    return DatabaseTable(spark, Database(options.pop("url"), options), name, schema)


def _read_baseline(spark: SparkSession, given: Arguments) -> DataFrame:
    table = _get_database_table(spark, given, given.baseline, schemas.BASELINE_SCHEMA)
    return (
        table.read()
        if table
        else read_table(spark, given.baseline, schemas.BASELINE_SCHEMA)
    )


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _build_parser() -> Parser:
    parser = Parser(
        prog="voltwarden", description="Grid telemetry jobs for Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable[[SparkSession, Arguments], None], *locations: str) -> Parser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for location in locations:
            command.add_argument(f"--{location}", required=True, metavar="PATH")
        return command

    analyzer_locations = ("models", "metrics", "alerts", "quarantine", "progress")
    collecting = add(collect, "baseline", "quarantine", "progress")
    _add_feed_arguments(
        add(collect_notes, "notes", "quarantine", "progress"), OPERATOR_TOPIC
    )
    training = add(train, "baseline", "models")
    analyzing = add(analyze, *analyzer_locations)
    both = add(train_and_analyze, "baseline", *analyzer_locations)
    _add_feed_arguments(add(analyze_topic, *analyzer_locations), SENSOR_TOPIC)
    viewing = add(live_views, "progress")
    add(catch_up, "archive", "models", "metrics", "alerts", "quarantine")
    refreshing = add(refresh, "metrics", "alerts", "baseline", "target")
    add(rescore, "metrics", "alerts", "models")
    add(compact, "source", "target").add_argument("kind", choices=_COMPACTABLE_TABLES)
    querying = add(query, "data")

    for command in (collecting, analyzing, both, viewing):
        _add_feed_arguments(command, SENSOR_TOPIC)
    for table in ("relay", "sensor-state", "buffers", "silences", "roster"):
        viewing.add_argument(f"--{table}", metavar="PATH")
    viewing.add_argument("--patience", type=_seconds, default=MINUTE, metavar="SECONDS")
    for command in (collecting, training, analyzing, both, refreshing):
        command.add_argument(
            "--database",
            type=Path,
            metavar="FILE",
            help="JSON with a JDBC url and options; --baseline and --alerts then name its tables",
        )
    for command in (training, both):
        command.add_argument("--epochs", type=int, default=LstmSettings.epochs)
        command.add_argument(
            "--if-grown",
            type=float,
            metavar="SHARE",
            help="only if the baseline grew this much",
        )
        command.add_argument(
            "--outlier-scales",
            type=float,
            metavar="N",
            help="leave out rows that lie further out",
        )
    for command in (analyzing, both):
        command.add_argument(
            "--notes", metavar="PATH", help="attach this table's operator notes"
        )
        command.add_argument(
            "--follow-models", action="store_true", help="switch to new versions"
        )
        command.add_argument(
            "--rollups", metavar="PATH", help="keep the minute rollup here"
        )
        command.add_argument(
            "--outbox", metavar="PATH", help="queue critical push messages here"
        )
    for command in (refreshing, querying):
        command.add_argument(
            "--as-of", type=_moment, help="ISO time; UTC unless it has a zone"
        )
    refreshing.add_argument(
        "--span", type=_seconds, default=DEFAULT_SPAN, metavar="SECONDS"
    )
    refreshing.add_argument(
        "--bucket", type=_seconds, default=DEFAULT_BUCKET, metavar="SECONDS"
    )
    refreshing.add_argument(
        "--every", type=_seconds, metavar="SECONDS", help="keep refreshing"
    )
    querying.add_argument(
        "name", choices=all_queries(), metavar="name", help="%(choices)s"
    )
    querying.add_argument(
        "--to", metavar="PATH", help="write the result here as Parquet"
    )
    return parser


def _add_feed_arguments(command: Parser, topic: str) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--kafka", metavar="SERVERS", help="read a topic from these brokers"
    )
    source.add_argument(
        "--folder", metavar="PATH", help="read numbered deliveries from a folder"
    )
    command.add_argument("--topic", default=topic)
    command.add_argument("--starting-offsets", choices=("earliest", "latest"))
    command.add_argument(
        "--batch-limit", type=int, help="most messages or deliveries per batch"
    )
    command.add_argument(
        "--every",
        type=_seconds,
        metavar="SECONDS",
        help="keep running; else stop when caught up",
    )
