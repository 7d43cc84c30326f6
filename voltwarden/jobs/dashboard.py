"""Dashboard panel queries and the refresh job that publishes them as a point-in-time snapshot."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwarden.functions.labels import voltage_band
from voltwarden.functions.times import DAY, MINUTE, SECOND
from voltwarden.operators import alerts as alert_views
from voltwarden.operators import buckets, latest
from voltwarden.operators.filters import filter_trailing_window
from voltwarden.plans.parallelism import run_concurrently
from voltwarden.plans.reuse import computed
from voltwarden.sources import files
from voltwarden.sources.tables import SNAPSHOT_RETENTION_COUNT

DEFAULT_SPAN = 15 * MINUTE
DEFAULT_BUCKET = 5 * SECOND
BASELINE_SPAN = 7 * DAY


@dataclass(frozen=True)
class DashboardView:
    """Panel queries over current `points` in the `span` ending at `as_of`, bucketed by `every`.

    Tiles include `as_of`. Bucketed panels exclude it, since it would start an extra bucket.
    """

    points: DataFrame
    as_of: datetime
    span: timedelta = DEFAULT_SPAN
    every: timedelta = DEFAULT_BUCKET

    def last_values(self) -> DataFrame:
        """Return each sensor's latest voltage and current, with the voltage's colour band."""
        latest_df = latest.last_values(
            filter_trailing_window(self.points, self.span, self.as_of, "both")
        )
        return latest_df.withColumn("voltage_band", voltage_band(F.col("voltage")))

    def current_severity(self) -> DataFrame:
        """Return each sensor's latest vote count and severity."""
        return latest.current_severity(
            filter_trailing_window(self.points, self.span, self.as_of, "both")
        )

    def voltage_trend_filled(self) -> DataFrame:
        """Return the mean voltage per sensor and bucket, forward-filling empty buckets."""
        means_df = buckets.bucket_mean(self._charted(), "voltage", self.every)
        filled_df = buckets.fill_previous(
            means_df, self.as_of - self.span, self.as_of, self.every
        )
        point_count = F.when(F.col("is_filled"), 0).otherwise(F.col("points"))
        return filled_df.withColumn("points", point_count).drop("is_filled")

    def severity_timeline(self) -> DataFrame:
        """Return each sensor's runs of consecutive buckets with the same final vote count."""
        states_df = buckets.bucket_last(self._charted(), "alert_votes", self.every)
        return buckets.severity_runs(states_df, self.as_of)

    def detector_flag_buckets(self) -> DataFrame:
        """Return the forest and SVM anomaly flags per sensor and bucket."""
        return buckets.bucket_flags(self._charted(), self.every)

    def _charted(self) -> DataFrame:
        return filter_trailing_window(self.points, self.span, self.as_of)


class Dashboard:
    """A directory of panel tables, all replaced atomically on each refresh."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._refreshes = files.VersionedDirectory(
            spark, folder, keep=SNAPSHOT_RETENTION_COUNT
        )

    def refresh(
        self,
        current_df: DataFrame,
        alerts_df: DataFrame,
        baseline_df: DataFrame,
        as_of: datetime,
        span: timedelta = DEFAULT_SPAN,
        interval: timedelta = DEFAULT_BUCKET,
    ) -> None:
        """Publish all panels, scanning `current_df` and `baseline_df` only once."""
        with (
            computed(
                filter_trailing_window(current_df, span, as_of, "both")
            ) as points_df,
            computed(
                buckets.baseline_trend(baseline_df, as_of - BASELINE_SPAN, as_of)
            ) as trend_df,
            self._refreshes.publishing() as folder,
        ):
            view = DashboardView(points_df, as_of, span, interval)
            panels = {
                "last_values": view.last_values(),
                "current_severity": view.current_severity(),
                "voltage_trend_filled": view.voltage_trend_filled(),
                "severity_timeline": view.severity_timeline(),
                "detector_flag_buckets": view.detector_flag_buckets(),
                "recent_anomalies": alert_views.recent_anomalies(alerts_df),
                "operator_annotations": alert_views.operator_annotations(alerts_df),
                "baseline_trend": trend_df,
                "baseline_trend_summary": buckets.series_summary(trend_df),
            }
            writes = (
                partial(panels[name].write.parquet, f"{folder}/{name}")
                for name in panels
            )
            run_concurrently(self.spark, *writes)
            schemas = {
                name: df.schema.toNullable().toDDL() for name, df in panels.items()
            }
            files.write_json(
                self.spark,
                f"{folder}/refresh.json",
                {"as_of": str(as_of), "panels": schemas},
            )

    def panels(self) -> dict[str, DataFrame]:
        """Return the latest tables by panel name, or an empty dict before the first refresh."""
        folder = self._refreshes.newest()
        if folder is None:
            return {}
        schemas = files.read_json(self.spark, f"{folder}/refresh.json")["panels"]
        return {
            name: self.spark.read.schema(schema).parquet(f"{folder}/{name}")
            for name, schema in schemas.items()
        }
