"""Check that jobs produce the same results when tasks fail partway through and are retried."""

import numpy as np
from pyspark import TaskContext

from tests.builders import make_gaussian_baseline
from tests.compare import assert_same_table
from voltwarden import schemas
from voltwarden.models.lstm import LstmSettings
from voltwarden.operators.ingest import valid_readings
from voltwarden.operators.sequences import sliding_sequences
from voltwarden.sources import stores
from voltwarden.sources.database import DatabaseTable, in_process_database


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it emits all its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost on purpose")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_retried_writes_store_each_row_exactly_once(spark, tmp_path):
    baseline_df = make_gaussian_baseline(spark, 50)
    database_table = DatabaseTable(
        spark, in_process_database(spark), "baseline", schemas.BASELINE_SCHEMA
    )
    for table in (stores.baseline_table(spark, str(tmp_path)), database_table):
        table.write(fail_first_task_attempt(valid_readings(baseline_df)), "load")
        assert_same_table(table.read().select(*baseline_df.columns), baseline_df)


def test_sliced_windows_are_unchanged_by_task_retries(spark, finely_sliced):
    readings_df = valid_readings(make_gaussian_baseline(spark, 100))
    assert_same_table(
        sliding_sequences(fail_first_task_attempt(readings_df)),
        sliding_sequences(readings_df),
    )
