"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints within a small Hamming distance share an edge, and each connected component is a
cluster. To find edges, each fingerprint is assigned to one bucket per mask in a family of bit
masks from Pagh, "Locality-sensitive Hashing without False Negatives" (2016). For any two
fingerprints within the radius, some mask excludes all differing bits, so no edge is missed.

Exact duplicates share a fingerprint and are searched once. Oversized buckets are recursively split
with masks over the bits in which their members may still differ, so no task gets a large bucket.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, explode, expr, lit

from chandlery.functions.sql import alias_exprs
from chandlery.llm.documents import (
    DOC_ID,
    IDENTIFY,
    IDENTITY,
    KEPT_ROW,
    TEXT,
    split_by_identity,
    spread,
)
from chandlery.operators.components import contract_to_stars, find_connected_components
from chandlery.operators.joins import lookup_join
from chandlery.workspace import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET_SIZE = 1024

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_536
_EDGES_PER_BATCH = 500_000
_BUCKET_KEY = ("mask", "bucket")
_ROW_SORT_KEY = f"struct(doc_id IS NULL AS no_id, doc_id, {', '.join(IDENTITY)})"


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle is treated as a single shingle. Null or blank text has fingerprint 0.
    """

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return fingerprint_udf(text.cast("binary"))


def build_covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Build masks containing ``fixed_bits`` such that any ``radius`` other bits lie outside one.

    Each free bit gets a non-zero code of ``radius + 1`` bits, and the mask for a vector v selects
    the bits whose code has an odd dot product with v. Any ``radius`` codes are all orthogonal to
    some v. Masks are signed to match Spark's integers.
    """
    # Putting unit vectors first ensures every mask adds a bit while more than ``radius`` are free.
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [
        -(1 << 63) if bit == 63 else 1 << bit
        for bit in range(64)
        if not fixed_bits >> bit & 1
    ]
    codes = [vectors[i % len(vectors)] for i in range(len(free_bits))]
    masks = [
        fixed_bits
        | sum(
            bit
            for bit, code in zip(free_bits, codes)
            if (code & vector).bit_count() % 2
        )
        for vector in vectors
    ]
    return [fixed_bits] if fixed_bits in masks else masks


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    exploded = fingerprints.select(explode(masks).alias("mask"), "fingerprint")
    return exploded.selectExpr("mask", "fingerprint & mask AS bucket", "fingerprint")


def _iter_bounded_buckets(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of buckets with at most ``max_bucket`` fingerprints each.

    Every pair within ``radius`` shares a bucket. Each level fixes about half of the remaining
    bits, so the number of levels and masks stays small regardless of input size.
    """
    bucketed = _assign_buckets(
        fingerprints, lit(np.array(build_covering_masks(radius)))
    )
    while True:
        bucket_sizes = bucketed.groupBy(*_BUCKET_KEY).count()
        oversized = stage(
            bucket_sizes.filter(f"count > {max_bucket}").drop("count"),
            "crowded-buckets",
        )
        masks = oversized.selectExpr("collect_set(mask)").first()[0]
        if not masks:
            yield bucketed
            return
        yield lookup_join(bucketed, oversized, _BUCKET_KEY, "left_anti")
        refined_masks = pa.table(
            {
                "mask": masks,
                "finer": [build_covering_masks(radius, mask) for mask in masks],
            }
        )
        members = stage(
            lookup_join(bucketed, oversized, _BUCKET_KEY, "left_semi"),
            "crowded-members",
        )
        members = members.join(
            fingerprints.sparkSession.createDataFrame(refined_masks), "mask"
        )
        # Deduplicate because two masks can produce the same refined mask.
        bucketed = _assign_buckets(members, col("finer")).distinct()


def _find_spanning_edges(
    bucket_ids: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Return a spanning forest of the graph of same-bucket pairs within ``radius``."""
    edges = [np.empty((2, 0), np.int64)]
    num_buffered = 0
    rows = np.arange(len(fingerprints))
    bucket_last_idx = np.searchsorted(bucket_ids, bucket_ids, side="right") - 1
    for offset in range(1, (bucket_last_idx - rows).max(initial=0) + 1):
        rows = rows[rows + offset <= bucket_last_idx[rows]]
        distances = np.bitwise_count(
            (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
        )
        matches = rows[distances <= radius]
        edges.append(np.stack([fingerprints[matches], fingerprints[matches + offset]]))
        if (num_buffered := num_buffered + len(matches)) > _EDGES_PER_BATCH:
            edges = [np.stack(contract_to_stars(*np.hstack(edges)))]
            num_buffered = 0
    return pa.record_batch(list(contract_to_stars(*np.hstack(edges))), ["a", "b"])


def _iter_bucket_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges from batches sorted by bucket. A bucket may span batch boundaries."""
    carryover = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [carryover, [batch["mask"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        masks, fingerprints = rows
        is_new_bucket = (masks[1:] != masks[:-1]) | (
            (fingerprints[1:] ^ fingerprints[:-1]) & masks[1:] != 0
        )
        bucket_ids = np.concatenate([[0], is_new_bucket.cumsum()])
        yield _find_spanning_edges(bucket_ids, fingerprints, radius)
        carryover = rows[:, bucket_ids == bucket_ids[-1]]


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add ``root``, the smallest fingerprint in each component. Fingerprints must be distinct."""
    if not 0 <= max_distance <= 8 or max_bucket < 2**max_distance:
        raise ValueError(
            "max_distance must be 0 to 8, and max_bucket at least 2 ** max_distance"
        )
    buckets = reduce(
        DataFrame.unionByName,
        _iter_bounded_buckets(fingerprints, max_distance, max_bucket),
    )
    bucket_key = ("mask", expr("fingerprint & mask"))
    edges = (
        buckets.select("mask", "fingerprint")
        .repartition(*bucket_key)
        .sortWithinPartitions(*bucket_key)
        .mapInArrow(partial(_iter_bucket_edges, max_distance), "a bigint, b bigint")
    )
    roots = find_connected_components(edges, "a", "b").withColumnRenamed(
        "node", "fingerprint"
    )
    with_roots = fingerprints.join(roots, "fingerprint", "left")
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's fingerprint and its cluster's ``first`` row (null for singletons)."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    fingerprint_col = fingerprint(expr(TEXT), shingle_words).alias("fingerprint")
    doc_fingerprints = stage(
        spread(docs).select(*map(expr, (DOC_ID, *IDENTIFY)), fingerprint_col),
        "fingerprints",
    )
    distinct = doc_fingerprints.groupBy("fingerprint").agg(
        *alias_exprs(size="count(*)", first=f"min({_ROW_SORT_KEY})")
    )
    clustered = stage(
        cluster_fingerprints(stage(distinct, "distinct-prints"), max_distance),
        "fingerprint-roots",
    )
    clusters = clustered.groupBy("root").agg(
        *alias_exprs(size="sum(size)", first="min(first)")
    )
    duplicate_clusters = clusters.filter("size > 1").drop("size")
    representatives = lookup_join(
        clustered.select("fingerprint", "root"), duplicate_clusters, ["root"], "inner"
    )
    return lookup_join(doc_fingerprints, representatives, ["fingerprint"], "left")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id reachable through edges of Hamming distance at most
    ``max_distance``; it is null only if all such ids are null. Null and blank texts have
    fingerprint 0 and are clustered like any other. Duplicate rows are preserved, and other
    columns are ignored.
    """
    return _group_near_duplicates(docs, shingle_words, max_distance).selectExpr(
        "doc_id", "fingerprint", "coalesce(first.doc_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per ``near_duplicates`` cluster, choosing the smallest id."""
    duplicates = _group_near_duplicates(docs, shingle_words, max_distance).filter(
        "first IS NOT NULL"
    )
    keep_flags = duplicates.selectExpr(
        *IDENTITY, f"first = {_ROW_SORT_KEY} AS kept"
    ).distinct()
    unique_docs, duplicate_docs = split_by_identity(docs, keep_flags)
    representatives = (
        duplicate_docs.filter("kept").groupBy(*IDENTITY).agg(*alias_exprs(doc=KEPT_ROW))
    )
    return unique_docs.union(representatives.select("doc.*"))
