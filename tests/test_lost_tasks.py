"""Test that job results are unaffected by task failures or cache loss after an executor failure."""

from pyspark import TaskContext

from chandlery.operators import merge, pages
from chandlery.schema import REQUEST_SCHEMA
from chandlery.sources.candle_table import CandleTable
from tests.rows import to_candle_multiset, create_df
from tests.writes import WRITE_SCHEMA, apply_writes_sequentially, generate_write_history


def test_upsert_recovers_from_task_failures_and_cache_loss(spark, tmp_path):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise MemoryError("The executor is gone")

    def upsert_with_faults(target_df, source_df):
        spark.catalog.clearCache()
        merged_df = merge.upsert(target_df, source_df)
        return merged_df.mapInArrow(fail_at_end_of_first_attempt, merged_df.schema)

    initial_rows, writes = generate_write_history(["upsert"])
    table = CandleTable(spark, str(tmp_path))
    table.append(create_df(spark, initial_rows))
    table.merge(
        merge.get_latest_writes(create_df(spark, writes, WRITE_SCHEMA)),
        upsert_with_faults,
    )
    assert to_candle_multiset(table.read()) == to_candle_multiset(
        apply_writes_sequentially(initial_rows, writes)
    )
