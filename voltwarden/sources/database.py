"""Read and write relational database tables over JDBC."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from voltwarden.plans.reuse import materialize, scratch_folder
from voltwarden.sources.inputs import create_empty_df
from voltwarden.sources.tables import conform_to_schema

# Spark config key for the JDBC URL used by jobs that are not given a database.
URL_SETTING = "spark.voltwarden.jdbcUrl"
ROWS_PER_REQUEST = 10_000
# Maximum number of committed write IDs to broadcast (8 bytes each).
MAX_BROADCAST_WRITES = 1_000_000


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. `options` holds credentials and any other Spark JDBC options."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table, in parallel if `split_by` names an integer partition column."""
        reader = self._reader(spark).option("dbtable", table)
        if split_by is None:
            return reader.load()
        bounds_query = (
            f'SELECT MIN("{split_by}") AS low, MAX("{split_by}") AS high FROM {table}'
        )
        low, high = (
            self._reader(spark).option("query", bounds_query).load().collect()[0]
        )
        if low == high:
            return reader.load()
        return reader.options(
            partitionColumn=split_by,
            lowerBound=low,
            upperBound=high,
            numPartitions=self.connections,
        ).load()

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows to a table, creating it if it does not exist."""
        options = {
            "batchsize": ROWS_PER_REQUEST,
            "numPartitions": self.connections,
            **self.options,
        }
        writer = df.write.format("jdbc").options(url=self.url, dbtable=table, **options)
        writer.mode("append").save()

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {"fetchsize": ROWS_PER_REQUEST, **self.options}
        return spark.read.format("jdbc").options(url=self.url, **options)


def default_database(spark: SparkSession) -> Database:
    """Return the database configured in the session, falling back to a new in-process one."""
    url = spark.conf.get(URL_SETTING, None)
    return Database(url) if url else in_process_database(spark)


def in_process_database(spark: SparkSession) -> Database:
    """Create an embedded in-memory Derby database for testing in local mode. It opens no port."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"executors cannot reach an in-process database; set {URL_SETTING}"
        )
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


class DatabaseTable:
    """A database table with idempotent appends keyed by load name, like a Parquet `AppendTable`.

    JDBC commits per task, so a failed job leaves a partial load and a retried task may insert
    duplicates. Each row therefore carries a write ID and a row ID unique within that write, and
    completed writes are recorded in a commit log table, `<name>_loads`. `read` deduplicates rows
    and returns only those from committed writes.
    """

    def __init__(
        self, spark: SparkSession, database: Database, name: str, schema: str
    ) -> None:
        self.spark = spark
        self.database = database
        self.name = name
        self.schema = schema
        self._ledger = f"{name}_loads"
        self._is_created = False

    def write(self, df: DataFrame, load_name: str) -> bool:
        """Append rows unless the load is already committed. Return whether they were written."""
        load_id = F.xxhash64(F.lit(load_name))
        if not self._finished_writes().filter(F.col("load_id") == load_id).isEmpty():
            return False
        write_id = F.xxhash64(F.lit(uuid.uuid4().hex)).alias("write_id")
        row_id = F.monotonically_increasing_id().alias("row_id")
        with scratch_folder(self.spark, "database-load") as temp_dir:
            # Materialize first so that row IDs are stable across task retries.
            df_with_ids = conform_to_schema(df, self.schema).select(
                "*", write_id, row_id
            )
            self.database.append(
                materialize(df_with_ids, f"{temp_dir}/rows"), self.name
            )
        commit_df = self.spark.range(1, numPartitions=1).select(
            load_id.alias("load_id"), write_id
        )
        self.database.append(commit_df, self._ledger)
        return True

    def read(self) -> DataFrame:
        """Return the rows of all committed loads, dropping duplicates from task retries."""
        committed_ids = self._finished_writes().select("write_id")
        if committed_ids.count() <= MAX_BROADCAST_WRITES:
            committed_ids = F.broadcast(committed_ids)
        return (
            self.database.read(self.spark, self.name, split_by="row_id")
            .dropDuplicates(["row_id", "write_id"])
            .join(committed_ids, "write_id", "left_semi")
            .drop("write_id", "row_id")
        )

    def _finished_writes(self) -> DataFrame:
        if not self._is_created:
            table_schema = f"{self.schema}, write_id BIGINT, row_id BIGINT"
            commit_log_schema = "load_id BIGINT, write_id BIGINT"
            self.database.append(create_empty_df(self.spark, table_schema), self.name)
            self.database.append(
                create_empty_df(self.spark, commit_log_schema), self._ledger
            )
            self._is_created = True
        return self.database.read(self.spark, self._ledger)
