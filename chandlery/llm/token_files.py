"""Store a corpus as one stream of token ids in compressed files that can be decoded in parallel.

Documents are stored in ascending id order. Each file is a *shard* of the stream, and each row is
a *segment* of roughly a million token ids: a frequency table, the rANS blocks that share it,
their checkpoints and checksums, and the ids and lengths of its documents. Parquet is used only as
a container, so the files are committed atomically on any store, even if a task fails.

Writing shuffles the texts once to sort them and tokenizes each once. Reading shuffles no token ids.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from chandlery.llm import rans
from chandlery.llm.batches import from_bytes, slice_by_bytes
from chandlery.llm.documents import DOC_ID, TEXT
from chandlery.llm.tokens import ID, DocumentEncoder

SEGMENT_TEXT_BYTES = 4 << 20
# Limits the size of the broadcast table of shard offsets (two integers per shard).
MAX_SHARDS = 1_000_000

SEGMENT_SCHEMA = (
    "shard bigint, shard_offset bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "n_ids bigint, symbols array<bigint>, frequencies array<bigint>, word_offsets array<bigint>, "
    "states array<bigint>, checksums array<bigint>, words binary"
)

# Rows are large, so Parquet must check the row group size after every row.
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def _encode_shard(
    encoder: DocumentEncoder, segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_offset = 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], segment_bytes):
            ids, offsets = encoder.encode(batch["text"][row_slice])
            segment = {
                "shard": [TaskContext.get().partitionId()],
                "shard_offset": [shard_offset],
                "doc_ids": pa.array(
                    [batch["doc_id"][row_slice].tolist()], pa.list_(pa.int64())
                ),
                "doc_lengths": [np.diff(offsets)],
            }
            encoded = {
                name: [value] for name, value in rans.encode(ids)._asdict().items()
            }
            yield pa.record_batch(segment | encoded)
            shard_offset += len(ids)


def _read_encoded_ids(batch: pa.RecordBatch, row: int) -> rans.EncodedIds:
    n_ids, *arrays, words = (batch[name][row] for name in rans.EncodedIds._fields)
    return rans.EncodedIds(
        n_ids.as_py(), *(array.values.to_numpy() for array in arrays), words.as_py()
    )


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, segment_start in enumerate(batch["start"].tolist()):
            ids = rans.decode(_read_encoded_ids(batch, row))
            lengths = batch["doc_lengths"][row].values.to_numpy()
            offsets = np.concatenate([[0], lengths.cumsum()])
            if offsets[-1] != len(ids):
                raise rans.CorruptBlockError(
                    f"The documents from id {segment_start} do not fill their segment"
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"][row].values,
                    "start": segment_start + offsets[:-1],
                    "ids": from_bytes(ids, offsets * ID.itemsize, pa.binary()),
                }
            )


def _decode_span(
    start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, segment_start in enumerate(batch["start"].tolist()):
            ids = rans.decode(
                _read_encoded_ids(batch, row),
                max(start - segment_start, 0),
                stop - segment_start,
            )
            yield pa.record_batch(
                {"start": [max(start, segment_start)], "ids": [ids.tobytes()]}
            )


class TokenFiles:
    """Reader and writer for a directory of token files. Reads fail on a block checksum mismatch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shards: int | None = None,
        segment_text_bytes: int = SEGMENT_TEXT_BYTES,
    ) -> None:
        """Write each row's token ids followed by ``end_id``. The directory must not exist yet.

        Null text is treated as empty and produces only ``end_id``. Null document ids sort first.
        Rows that share an id are all written, ordered by text hash. Other columns are ignored.
        ``shards`` defaults to one shard per shuffle partition.
        """
        # Salt with the source partition id so a heavily duplicated row can span several shards.
        sort_keys = ("doc_id", "text_hash", "origin")
        texts = docs.selectExpr(DOC_ID, f"{TEXT} AS text").selectExpr(
            "*", "xxhash64(text) AS text_hash", "spark_partition_id() AS origin"
        )
        partitioned = texts.repartitionByRange(
            *([shards] if shards else []), *sort_keys
        )
        encoder = DocumentEncoder(self.spark, tokenizer_path, end_id)
        segments = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
            partial(_encode_shard, encoder, segment_text_bytes), SEGMENT_SCHEMA
        )
        segments.write.options(**_FILE_OPTIONS).parquet(self.path, mode="errorifexists")

    def segments(self) -> DataFrame:
        """Read the segments, adding each one's global ``start`` offset in the token stream."""
        segments = self.spark.read.schema(SEGMENT_SCHEMA).parquet(self.path)
        shard_sizes = sorted(
            segments.groupBy("shard").sum("n_ids").take(MAX_SHARDS + 1)
        )
        if len(shard_sizes) > MAX_SHARDS:
            raise ValueError(f"{self.path} has more than {MAX_SHARDS} shards")
        offsets = list(accumulate((size for _, size in shard_sizes), initial=0))
        shard_starts = pa.table(
            {"shard": [shard for shard, _ in shard_sizes], "start": offsets[:-1]}
        )
        shard_starts = self.spark.createDataFrame(
            shard_starts, "shard bigint, start bigint"
        )
        with_shard_start = segments.join(broadcast(shard_starts), "shard")
        return with_shard_start.withColumn("start", expr("start + shard_offset"))

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset in the stream and binary ``ids``."""
        return self.segments().mapInArrow(
            _decode_documents, "doc_id bigint, start bigint, ids binary"
        )

    def span(self, start: int, stop: int) -> DataFrame:
        """Read the token range ``[start, stop)`` as a row of ``start`` and ``ids`` per segment."""
        overlaps_range = f"greatest(start, {start:d}) < least(start + n_ids, {stop:d})"
        decode = partial(_decode_span, start, stop)
        return (
            self.segments()
            .filter(overlaps_range)
            .mapInArrow(decode, "start bigint, ids binary")
        )
