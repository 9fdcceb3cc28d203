"""Sort full documents into mixture order with a single shuffle of their texts.

Joining texts to their slots and then sorting would shuffle them twice. However, a source's slots
increase with its documents' random sort key (``draw``), so its contribution to one output
partition is a contiguous key range, called a *route*. There is roughly one route per source and
partition, regardless of the document count. Texts are routed directly to their partitions and
joined to their slots there. Texts excluded from the mixture match no route and are never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from chandlery.functions.sql import alias_exprs
from chandlery.operators.joins import lookup_join
from chandlery.workspace import stage

# Join keys between documents and their slots.
KEYS = ("id_key", "draw")

# Maximum number of routes to broadcast (about 200 MB).
MAX_ROUTES = 2_000_000
# Upper bound on average rows per partition, since each partition's slots are held in memory.
PART_ROWS = 500_000

_MAX_SKEW = 2
_ROUTES_PER_CELL = 16
_SOURCE_KEY = "xxhash64(string(source)) AS source_key"


def _draw_bucket(draw_col: str, num_partitions: int) -> str:
    """Return SQL that buckets ``draw_col`` so the range join checks only a few routes per text."""
    return f"shiftright({draw_col}, {63 - (num_partitions // _ROUTES_PER_CELL).bit_length()})"


def _build_routes(slots: DataFrame, num_partitions: int) -> DataFrame | None:
    """Return one row per route and overlapping bucket, or None if too large or too skewed."""
    route_aggs = alias_exprs(
        first_draw="min(draw)", last_draw="max(draw)", copies="sum(copies)"
    )
    routes = stage(
        slots.groupBy("source_key", "epoch", "part").agg(*route_aggs), "mix-routes"
    )
    first = _draw_bucket("first_draw", num_partitions)
    last = _draw_bucket("last_draw", num_partitions)
    partition_stats = routes.groupBy("part").agg(
        *alias_exprs(routes=f"sum({last} - {first} + 1)", copies="sum(copies)")
    )
    [within_limits] = partition_stats.selectExpr(
        f"sum(routes) <= {MAX_ROUTES} AND max(copies) <= {_MAX_SKEW} * sum(copies) / {num_partitions}"
    ).first()
    if not within_limits:
        return None
    return routes.drop("copies").selectExpr(
        "*", f"explode(sequence({first}, {last})) AS cell"
    )


def _order_by_routing(
    docs: DataFrame, slots: DataFrame, routes: DataFrame, num_partitions: int
) -> DataFrame:
    routed = (
        docs.selectExpr("*", f"{_draw_bucket('draw', num_partitions)} AS cell")
        .join(broadcast(routes), ["source_key", "cell"])
        .filter("draw BETWEEN first_draw AND last_draw")
    )
    routed, slots = (
        df.repartitionById(num_partitions, "part") for df in (routed, slots)
    )
    joined = routed.join(slots.hint("shuffle_hash"), ["part", "epoch", *KEYS])
    return joined.select("slot", "draw", "doc").sortWithinPartitions("slot", "draw")


def _order_by_global_sort(docs: DataFrame, slots: DataFrame) -> DataFrame:
    # Salt the sort key with the input partition id so heavily duplicated rows can span tasks.
    docs = docs.selectExpr("*", "spark_partition_id() AS origin")
    joined = lookup_join(docs, slots.select(*KEYS, "slot"), KEYS, "inner")
    return joined.orderBy("slot", "draw", "origin")


def order_by_slot(docs: DataFrame, slots: DataFrame) -> DataFrame:
    """Return each row's ``doc`` fields once per matching slot, ordered by ``slot`` and ``draw``.

    Both inputs need ``source`` and the ``KEYS`` columns. ``slots`` also needs ``epoch`` and the
    duplicate row count, ``copies``. Falls back to an equivalent join and global sort if there are
    too many routes to broadcast, or a partition would get over twice the average row count.
    """
    docs = docs.selectExpr(_SOURCE_KEY, *KEYS, "doc")
    slots = stage(
        slots.selectExpr(_SOURCE_KEY, *KEYS, "epoch", "slot", "copies"), "mix-slots"
    )
    last_slot, total_rows = slots.selectExpr(
        "nvl(max(slot), 0)", "nvl(sum(copies), 0)"
    ).first()
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, total_rows // PART_ROWS + 1)
    slots = slots.selectExpr(
        "*", f"int(slot * {num_partitions} div {last_slot + 1}) AS part"
    )
    if (routes := _build_routes(slots, num_partitions)) is None:
        return _order_by_global_sort(docs, slots).select("doc.*")
    return _order_by_routing(docs, slots, routes, num_partitions).select("doc.*")
