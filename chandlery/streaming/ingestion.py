"""Streaming ingestion of landed pages and typed loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chandlery.functions.clock import HOUR_MS
from chandlery.functions.sql import column_list_sql, quote_columns
from chandlery.operators import pages, quality
from chandlery.operators.joins import lookup_join
from chandlery.operators.merge import REVISION
from chandlery.protocol import IS_PAGE
from chandlery.schema import (
    CALL_KEY,
    CANDLE_COLUMNS,
    CANDLE_SCHEMA,
    LOAD_KEY,
    RESPONSE_SCHEMA,
)
from chandlery.sources.candle_sink import CandleSink
from chandlery.sources.candle_table import VersionedCandleTable
from chandlery.sources.datasets import LOADS, RESPONSES
from chandlery.sources.run_table import RunTable
from chandlery.streaming.base import BatchLog, StreamJob
from chandlery.workspace import pinned

# Maximum time between the first and last file written for a single load.
LOAD_ARRIVAL_WINDOW_MS = HOUR_MS

_FILE_MODIFIED_MS_EXPR = "unix_millis(_metadata.file_modification_time)"


class PageDelivery(StreamJob):
    """Parses a stream of responses into typed candles, delivering each page exactly once.

    A table tracks every call key, so duplicates are dropped no matter how late they arrive.
    Candles are written to the batch's ``kind=candle`` partition under ``output``. A response
    with any malformed data is written in full to ``kind=rejected``.
    """

    inputs = (RESPONSES,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        call_fields = "request_id bigint, call_no int"
        response_field = f"response struct<{RESPONSE_SCHEMA}>"
        output_schema = (
            f"{call_fields}, row_no int, {CANDLE_SCHEMA}, {response_field}, kind string"
        )
        self._output = BatchLog(spark, f"{folder}/output", output_schema)
        self._seen = RunTable(
            spark, f"{folder}/seen", f"{call_fields}, batch_id bigint", CALL_KEY
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(IS_PAGE)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        calls = batch.selectExpr(*CALL_KEY, f"{batch_id}L AS batch_id").distinct()
        with pinned(calls):
            seen_calls = self._seen.read_around(calls).filter(f"batch_id < {batch_id}")
            # Deduplication already partitions by the join key, so bodies are shuffled only once.
            new_responses = pages.deduplicate_calls(batch).join(
                seen_calls, list(CALL_KEY), "left_anti"
            )
            rejected_expr = f"IF(page IS NULL, struct({column_list_sql(batch.columns)}), NULL) AS response"
            parsed = pages.with_parsed_page(new_responses).selectExpr(
                "*", rejected_expr
            )
            rows = pages.cast_to_candles(
                pages.explode_pages(parsed, ["response"]), ["response"]
            )
            kind_expr = "IF(response IS NULL, 'candle', 'rejected') AS kind"
            self._output.add(rows.selectExpr("*", kind_expr), batch_id, "kind")
            self._seen.append(calls)

    def result(self) -> DataFrame:
        return self._output.read().filter("kind = 'candle'").drop("response", "kind")

    def rejected(self) -> DataFrame:
        """Return the quarantined responses."""
        return self._output.read().filter("kind = 'rejected'").select("response.*")


class UpsertJob(StreamJob):
    """Upserts what passes the checks into a table that stores revisions, and sets the rest aside.

    The table is ``candles`` in the job's folder, unless another is given.
    """

    revision_type: str

    def __init__(
        self, spark: SparkSession, folder: str, table: CandleSink | None = None
    ):
        super().__init__(spark, folder)
        path = f"{folder}/candles"
        self.table = table or VersionedCandleTable(
            spark, path, revision_type=self.revision_type
        )
        self.table.require_revisions()
        self.table.create()
        rejected_schema = f"{self.inputs[0].schema}, error string"
        self._rejected = BatchLog(spark, f"{folder}/rejected", rejected_schema)

    def result(self) -> DataFrame:
        return self.table.read()

    def rejected(self) -> DataFrame:
        """Return the quarantined input rows, each with its ``error``."""
        return self._rejected.read()


class PageIngestion(UpsertJob):
    """Validates each response independently, then upserts its candles or quarantines it.

    A candle's revision is its call key, so a late or duplicate page cannot overwrite a newer one.
    Pages therefore need no deduplication up front and are parsed without a shuffle.
    """

    inputs = (RESPONSES,)
    revision_type = "struct<request_id: bigint, call_no: int>"

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(IS_PAGE)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        responses = batch.selectExpr("*", "monotonically_increasing_id() AS copy_id")
        with pinned(pages.decode(responses, ["copy_id"])) as decoded:
            failures = quality.failures(
                decoded, (*CALL_KEY, "copy_id"), quality.PAGE_CHECKS
            )
            with pinned(failures.drop("copy_id").distinct()) as failed_calls:
                self._rejected.add(
                    pages.deduplicate_calls(batch).join(failed_calls, list(CALL_KEY)),
                    batch_id,
                )
                self.table.upsert(
                    quality.exclude_batches(decoded, failed_calls, CALL_KEY).selectExpr(
                        *quote_columns(CANDLE_COLUMNS),
                        f"struct(request_id, call_no) AS {REVISION}",
                    )
                )


class LateCorrections(UpsertJob):
    """Validates each load, then upserts or quarantines it. A load's files must arrive together.

    A batch size limit can still split those files across batches, so each load is validated using
    all of its rows in the landing directory. A candle's revision is ``revision_offset`` plus its
    ``load_id``, so the latest load wins even if it arrived first. The offset gives loads precedence
    over the table's other writers.
    """

    inputs = (LOADS,)
    revision_type = "bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: CandleSink | None = None,
        revision_offset: int = 0,
    ):
        super().__init__(spark, folder, table)
        self._revision = f"{revision_offset:d} + load_id AS {REVISION}"
        self._landing: str | None = None

    def streams(
        self, landing_dirs: Sequence[str], max_batch_bytes: int | None = None
    ) -> list[DataFrame]:
        [self._landing], [stream] = landing_dirs, super().streams(
            landing_dirs, max_batch_bytes
        )
        return [stream.selectExpr("*", f"{_FILE_MODIFIED_MS_EXPR} AS written_ms")]

    def transform(self, stream: DataFrame) -> DataFrame:
        if self._landing is None:
            raise ValueError(
                "Open the stream by the job's streams(), so that it sees whole loads"
            )
        return stream

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with pinned(
            quality.failures(self._whole_loads(batch), LOAD_KEY)
        ) as failed_loads:
            rejected = lookup_join(
                batch.drop("written_ms"), failed_loads, LOAD_KEY, "inner"
            )
            self._rejected.add(rejected, batch_id)
            accepted = quality.exclude_batches(batch, failed_loads, LOAD_KEY)
            self.table.upsert(
                accepted.selectExpr(*quote_columns(CANDLE_COLUMNS), self._revision)
            )

    def _whole_loads(self, batch: DataFrame) -> DataFrame:
        """Read all landed rows for the batch's loads, pruning files by write time and load id."""
        min_id, max_id, start_ms, end_ms = batch.selectExpr(
            "min(load_id)",
            "max(load_id)",
            f"min(written_ms) - {LOAD_ARRIVAL_WINDOW_MS}",
            f"max(written_ms) + {LOAD_ARRIVAL_WINDOW_MS}",
        ).first()
        if min_id is None:
            return batch
        return LOADS.landed(batch.sparkSession, self._landing).filter(
            f"{_FILE_MODIFIED_MS_EXPR} BETWEEN {start_ms} AND {end_ms} AND load_id BETWEEN {min_id} AND {max_id}"
        )
