"""Streaming message sources: a Kafka topic or a directory of numbered deliveries."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import batched
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwarden import schemas
from voltwarden.sources import files
from voltwarden.sources.tables import SNAPSHOT_RETENTION_COUNT

# The topics that sensors and operators publish to.
SENSOR_TOPIC = "sensor_stream"
OPERATOR_TOPIC = "manual_data"

MAX_TOPIC_PARTITIONS = 100_000


class InputLostError(RuntimeError):
    """Raised when unread messages have expired from a feed and `fail_on_data_loss` is set."""


class DeliveryOrderError(RuntimeError):
    """Raised when a delivery arrives out of order or gains a file after it has been read."""


class Subscription(NamedTuple):
    """A stream that signals new input, and a function that reads that input.

    `portions` takes a micro-batch of `stream` and its batch ID, and returns the unprocessed input
    as `(chunk_id, df)` pairs in arrival order.
    """

    stream: DataFrame
    portions: Callable[[DataFrame, int], Iterable[tuple[int, DataFrame]]]


class Feed(Protocol):
    """A streaming source whose rows arrive in order of their unique `seq`."""

    def read(
        self, spark: SparkSession, checkpoint_dir: str, fail_on_data_loss: bool
    ) -> DataFrame:
        """Return a streaming DataFrame for a job that does not depend on arrival order."""

    def subscribe(
        self, spark: SparkSession, checkpoint_dir: str, fail_on_data_loss: bool
    ) -> Subscription:
        """Return an ordered subscription for the job that checkpoints to `checkpoint_dir`."""


@dataclass(frozen=True)
class KafkaFeed:
    """A feed backed by a Kafka topic. Requires Spark's Kafka connector on the classpath.

    Offsets are ordered only within a partition, so `seq` preserves per-sensor order only if
    producers key messages by sensor. Otherwise use `streaming.unordered`, which uses broker order.
    """

    servers: str
    topic: str = SENSOR_TOPIC
    starting_offsets: str = "latest"
    max_messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self, fail_on_data_loss: bool) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        base_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(fail_on_data_loss).lower(),
        }
        if self.max_messages_per_batch:
            base_options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return {**base_options, **self.options}

    def read(
        self, spark: SparkSession, checkpoint_dir: str, fail_on_data_loss: bool
    ) -> DataFrame:
        """Read the topic as a stream of raw messages."""
        reader = spark.readStream.format("kafka").options(
            **self.source_options(fail_on_data_loss)
        )
        return from_kafka_records(reader.load())

    def subscribe(
        self, spark: SparkSession, checkpoint_dir: str, fail_on_data_loss: bool
    ) -> Subscription:
        """Subscribe with a single chunk per micro-batch.

        The connector already preserves per-partition order and limits the batch size.
        """
        stream = self.read(spark, checkpoint_dir, fail_on_data_loss)
        return Subscription(stream, lambda batch_df, _: [(0, batch_df)])


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to raw messages with their partition and offset.

    `seq` is ordered by offset, with the partition as a tiebreaker.
    """
    seq = F.col("offset") * MAX_TOPIC_PARTITIONS + F.col("partition")
    return records.select(
        seq.alias("seq"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("value"),
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        seq.alias("record_id"),
    )


@dataclass(frozen=True)
class FolderFeed:
    """A feed of Parquet deliveries moved into a directory as `delivery=0`, `delivery=1` and so on.

    Each delivery must be non-empty and have higher `seq` values than earlier deliveries. With
    `starting_offsets="latest"`, a new job skips the deliveries that exist when it first starts.
    Subscribers receive whole deliveries in order, at most `max_deliveries_per_batch` at a time.
    """

    path: str
    schema: str = schemas.RAW_MESSAGE_SCHEMA
    starting_offsets: str = "earliest"
    max_deliveries_per_batch: int | None = None

    def __post_init__(self) -> None:
        if self.starting_offsets not in ("earliest", "latest"):
            raise ValueError("starting_offsets must be 'earliest' or 'latest'")

    def read(
        self, spark: SparkSession, checkpoint_dir: str, fail_on_data_loss: bool
    ) -> DataFrame:
        """Read the directory as a stream, including the `delivery` partition column."""
        reader = spark.readStream.schema(f"{self.schema}, delivery BIGINT")
        reader = reader.option("ignoreMissingFiles", not fail_on_data_loss)
        return reader.parquet(self.path).filter(
            F.col("delivery") >= self._start(spark, checkpoint_dir)
        )

    def subscribe(
        self, spark: SparkSession, checkpoint_dir: str, fail_on_data_loss: bool
    ) -> Subscription:
        """Subscribe to deliveries in order.

        Spark's file source does not preserve delivery order, so it is only used for discovery.
        """
        first = self._start(spark, checkpoint_dir)
        splitter = _MicroBatchSplitter(
            spark, self, checkpoint_dir, first, fail_on_data_loss
        )
        stream = self.read(spark, checkpoint_dir, fail_on_data_loss).select("delivery")
        return Subscription(stream, splitter.portions)

    def _start(self, spark: SparkSession, checkpoint_dir: str) -> int:
        """Return the job's starting delivery ID, which is checkpointed on its first run."""
        checkpointed_ids = files.list_partition_numbers(
            spark, checkpoint_dir, "first-delivery"
        )
        if checkpointed_ids:
            return checkpointed_ids[0]
        existing_ids = files.list_partition_numbers(spark, self.path, "delivery")
        from_latest = self.starting_offsets == "latest"
        first = (
            max(existing_ids, default=-1) + 1
            if from_latest
            else min(existing_ids, default=0)
        )
        files.create_directory(spark, f"{checkpoint_dir}/first-delivery={first}")
        return first


class _MicroBatchSplitter:
    """Splits each micro-batch into chunks and checkpoints the plan so replays are deterministic."""

    def __init__(
        self,
        spark: SparkSession,
        feed: FolderFeed,
        checkpoint_dir: str,
        first: int,
        fail_on_data_loss: bool,
    ) -> None:
        self._spark = spark
        self._feed = feed
        self._first = first
        self._needs_all = fail_on_data_loss
        self._plans = files.VersionedDirectory(
            spark, f"{checkpoint_dir}/deliveries", keep=SNAPSHOT_RETENTION_COUNT
        )

    def portions(
        self, batch_df: DataFrame, batch_id: int
    ) -> Iterator[tuple[int, DataFrame]]:
        if batch_id not in self._plans.versions():
            delivery_ids = sorted(
                delivery_id for (delivery_id,) in batch_df.distinct().collect()
            )
            if not delivery_ids:
                return
            self._check(delivery_ids)
            plan = list(
                batched(
                    delivery_ids,
                    self._feed.max_deliveries_per_batch or len(delivery_ids),
                )
            )
            with self._plans.publishing(batch_id) as staging_dir:
                files.write_json(self._spark, f"{staging_dir}/portions.json", plan)
        plan_dir = self._plans.path_of(batch_id)
        completed_chunks = set(
            files.list_partition_numbers(self._spark, plan_dir, "done")
        )
        for chunk_id, delivery_ids in enumerate(
            files.read_json(self._spark, f"{plan_dir}/portions.json")
        ):
            if (
                chunk_id not in completed_chunks
                and (df := self._fetch(delivery_ids)) is not None
            ):
                yield chunk_id, df
                files.create_directory(self._spark, f"{plan_dir}/done={chunk_id}")

    def _check(self, delivery_ids: Sequence[int]) -> None:
        expected_id, path = self._first, self._feed.path
        if last_plan_dir := self._plans.newest():
            expected_id = (
                files.read_json(self._spark, f"{last_plan_dir}/portions.json")[-1][-1]
                + 1
            )
        if delivery_ids[0] < expected_id:
            raise DeliveryOrderError(
                f"{path} got delivery {delivery_ids[0]} late, or in several steps"
            )
        if self._needs_all and delivery_ids[-1] - expected_id >= len(delivery_ids):
            raise InputLostError(
                f"{path} has lost unread input before delivery {delivery_ids[-1]}"
            )

    def _fetch(self, delivery_ids: Sequence[int]) -> DataFrame | None:
        expected_paths = (
            f"{self._feed.path}/delivery={delivery_id}" for delivery_id in delivery_ids
        )
        existing_paths = [
            path for path in expected_paths if files.exists(self._spark, path)
        ]
        if self._needs_all and len(existing_paths) < len(delivery_ids):
            raise InputLostError(
                f"{self._feed.path} has lost one of the deliveries {delivery_ids}"
            )
        reader = self._spark.read.schema(self._feed.schema)
        reader = reader.option("ignoreMissingFiles", not self._needs_all)
        return reader.parquet(*existing_paths) if existing_paths else None
