"""Shared helpers for operators that read or filter a documents table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from chandlery.operators.joins import lookup_join
from chandlery.workspace import stage

DOC_ID = "bigint(doc_id) AS doc_id"
TEXT = "coalesce(string(text), '')"

# Composite key for joining decisions made on a narrow projection back to their documents.
# doc_id alone is not enough, because it may be null or shared by several texts.
IDENTITY = ("id_key", "text_key")
IDENTIFY = (
    "coalesce(bigint(doc_id), 0) AS id_key",
    f"xxhash64(doc_id IS NULL, {TEXT}) AS text_key",
)

# Broadcast lookup tables of up to this many documents (about 50 MB). Larger ones are shuffled.
MAX_BROADCAST_DOCUMENTS = 500_000

# Break ties between rows with the same id and text by row hash, independent of row order.
KEPT_ROW = "min_by(doc, xxhash64(to_json(doc))) FILTER (WHERE kept)"

_SMALL_INPUT_BYTES = 64 << 20
_BYTES_WORTH_A_TASK = 1 << 20


def spread(docs: DataFrame, keep_order: bool = False) -> DataFrame:
    """Repartition a small input that has too few files to use the available cores.

    Row order after a shuffle is nondeterministic and may change when a task is retried. With
    ``keep_order``, each partition preserves the input order on every attempt.
    """
    size_bytes = int(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    num_tasks = min(
        docs.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _BYTES_WORTH_A_TASK,
    )
    if size_bytes > _SMALL_INPUT_BYTES or not 0 < len(docs.inputFiles()) < num_tasks:
        return docs
    if not keep_order:
        return docs.repartition(num_tasks)
    indexed = docs.selectExpr(
        "struct(*) AS doc", "monotonically_increasing_id() AS place"
    )
    return (
        indexed.repartition(num_tasks, "place")
        .sortWithinPartitions("place")
        .select("doc.*")
    )


def split_by_identity(
    docs: DataFrame, lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Join ``docs`` to ``lookup`` on ``IDENTITY`` and return the unmatched and matched rows.

    Matched rows hold the document as a ``doc`` struct alongside the lookup columns. Keys must be
    unique in ``lookup``. Both results share one shuffle of the texts, or need none if ``lookup``
    is small enough to broadcast.
    """
    lookup = stage(lookup.selectExpr("*", "true AS is_listed"), "listed-documents")
    if lookup.count() <= MAX_BROADCAST_DOCUMENTS:
        lookup = broadcast(lookup)
    joined = lookup_join(
        docs.selectExpr(*IDENTIFY, "struct(*) AS doc"), lookup, IDENTITY, "left"
    )
    return joined.filter("is_listed IS NULL").select("doc.*"), joined.filter(
        "is_listed"
    )
