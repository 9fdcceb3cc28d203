"""Documents that are equal but for white space, found by a tree-merge of sorted digest runs.

Each input partition, or *rank*, sorts the digests of its texts into a run. Runs then climb a
binomial tree: at each level the ranks of one subtree hand their runs to its first rank, which
merges them and retains one entry, that of the best row, for each text. A text with a million
copies so has one entry in each run, and never more than ``fan_in`` in one merge.

A run is stored in *lanes*, which are ranges of digests. Lanes narrow at each level by as much as
runs grow, so every merge is equally small and the root is spread over the whole cluster.

Equal digests are not trusted. Every level also compares an independent witness of the text, and
in the end the texts of each group are compared byte by byte. All of it is done by built-in
expressions.
"""

from pyspark.sql import DataFrame

from chandlery.functions.sql import alias_exprs
from chandlery.llm.documents import (
    DOC_ID,
    IDENTIFY,
    IDENTITY,
    KEPT_ROW,
    TEXT,
    split_by_identity,
)
from chandlery.operators.joins import lookup_join
from chandlery.workspace import stage

FAN_IN = 8
LANE_ENTRIES = 1024

NORMALISED = rf"regexp_replace({TEXT}, r'[\x20\x09-\x0D]+', '')"
DIGEST = "unhex(sha2(normalised, 256))"
WITNESS = "xxhash64(normalised, octet_length(normalised))"

_CONTENT = ("digest", "witness")
_POSITION_BYTES = 7
# A monotonically increasing id holds its partition above this many bits of row number.
_ROW_BITS = 33


def _compute_digests(docs: DataFrame) -> DataFrame:
    """A narrow row for each document. It is written down, so its ``row_id`` never changes."""
    texts = docs.selectExpr(
        DOC_ID, *IDENTIFY, f"length({TEXT}) AS chars", f"{NORMALISED} AS normalised"
    )
    digests = texts.select(
        "*",
        *alias_exprs(
            digest=DIGEST, witness=WITNESS, row_id="monotonically_increasing_id()"
        ),
    )
    return stage(digests.drop("normalised"), "text-digests")


def _build_initial_runs(digests: DataFrame, lane_width: int) -> DataFrame:
    best_first = (
        "struct(-chars AS shorter, doc_id IS NULL AS no_id, doc_id, text_key, row_id)"
    )
    position = (
        f"bigint(conv(hex(substr(digest, 1, {_POSITION_BYTES})), 16, 10)) AS position"
    )
    return (
        digests.groupBy(
            *alias_exprs(rank=f"shiftright(row_id, {_ROW_BITS})"), *_CONTENT
        )
        .agg(*alias_exprs(keeper=f"min({best_first})", size="count(*)"))
        .selectExpr(
            "rank", f"struct({position}, digest, witness) AS content", "keeper", "size"
        )
        .groupBy("rank", *alias_exprs(lane=f"content.position div {lane_width}"))
        .agg(
            *alias_exprs(run="sort_array(collect_list(struct(content, keeper, size)))")
        )
    )


def _merge_level(
    runs: DataFrame, subtree: int, lane_width: int, fan_in: int
) -> DataFrame:
    """Cut runs into narrower lanes, and merge those of each ``subtree`` ranks at its first."""
    part = f"filter(run, entry -> entry.content.position div {lane_width} % {fan_in} = part_no)"
    parts = f"transform(sequence(0, {fan_in - 1}), part_no -> {part})"
    is_new = "NOT get(run, i - 1).content <=> get(run, i).content"
    copies = "aggregate(sequence(i, edges[edge + 1] - 1), 0L, (total, j) -> total + run[j].size)"
    retained = (
        f"struct(run[i].content AS content, run[i].keeper AS keeper, {copies} AS size)"
    )
    return (
        runs.selectExpr(f"rank - rank % {subtree} AS rank", f"explode({parts}) AS run")
        .filter("size(run) > 0")
        .groupBy("rank", *alias_exprs(lane=f"run[0].content.position div {lane_width}"))
        # This sort finds the ordered stretches in its input and merges them.
        .agg(*alias_exprs(run="sort_array(flatten(collect_list(run)))"))
        .selectExpr("*", f"filter(sequence(0, size(run)), i -> {is_new}) AS edges")
        .selectExpr(
            "rank",
            f"transform(slice(edges, 1, size(edges) - 1), (i, edge) -> {retained}) AS run",
        )
    )


def _merge_tree(digests: DataFrame, fan_in: int, lane_entries: int) -> DataFrame:
    """The root's run: for each text, its ``keeper`` and the ``size`` of its group."""
    last_rank, last_row = digests.selectExpr(
        f"coalesce(max(shiftright(row_id, {_ROW_BITS})), 0)",
        f"coalesce(max(row_id % {1 << _ROW_BITS}), 0)",
    ).first()
    subtrees = [fan_in]
    while subtrees[-1] <= last_rank:
        subtrees.append(subtrees[-1] * fan_in)
    root_lanes = (last_row // lane_entries + 1) * subtrees[-1]
    widest_lane = (256**_POSITION_BYTES // root_lanes + 1) * subtrees[-1]
    runs = _build_initial_runs(digests, widest_lane)
    for subtree in subtrees:
        runs = _merge_level(runs, subtree, widest_lane // subtree, fan_in)
    entries = runs.selectExpr("inline_outer(run)")
    return entries.select("content.digest", "content.witness", "keeper", "size")


def _assign_keep_ids(docs: DataFrame, fan_in: int, lane_entries: int) -> DataFrame:
    if fan_in < 2:
        raise ValueError("A merge needs at least two runs")
    digests = _compute_digests(docs)
    groups = stage(
        _merge_tree(digests, fan_in, lane_entries).filter("size > 1"), "copy-groups"
    )
    return lookup_join(digests, groups, _CONTENT, "left").selectExpr(
        "doc_id",
        "IF(size IS NULL, doc_id, keeper.doc_id) AS keep_id",
        "coalesce(size, 1) AS group_size",
        "size IS NULL OR row_id = keeper.row_id AS kept",
        *_CONTENT,
        *IDENTITY,
    )


def _select_retained_docs(
    docs: DataFrame, decisions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The rows without a copy, and the kept row of each group once its texts have been compared."""
    in_groups = decisions.filter("group_size > 1").groupBy(*IDENTITY, *_CONTENT)
    single, members = split_by_identity(
        docs, in_groups.agg(*alias_exprs(kept="bool_or(kept)"))
    )
    collision = "raise_error('Different texts have the digest ' || lower(hex(digest)))"
    return single, (
        members.selectExpr("*", "doc.text")
        .selectExpr("*", f"{NORMALISED} AS normalised")
        .groupBy(*_CONTENT)
        .agg(*alias_exprs(doc=KEPT_ROW, uniform="min(normalised) = max(normalised)"))
        .filter(f"IF(uniform, true, {collision})")
        .select("doc.*")
    )


def find_copies(
    docs: DataFrame,
    fan_in: int = FAN_IN,
    lane_entries: int = LANE_ENTRIES,
    compare_texts: bool = True,
) -> DataFrame:
    """For each row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical without their ASCII white space; null counts as empty.
    Of each group exactly one row is ``kept``, even among repeated rows: that with the most code
    points, and then with the smallest id, null last. Other columns are ignored.

    If different texts ever share a digest and witness, the job fails rather than drop one. Finding
    that out may take a shuffle of the texts; without ``compare_texts`` only digests are shuffled.
    """
    decisions = _assign_keep_ids(docs, fan_in, lane_entries)
    if compare_texts:
        decisions = stage(decisions, "copy-decisions")
        _, compared = _select_retained_docs(docs.select("doc_id", "text"), decisions)
        compared.count()
    return decisions.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def drop_copies(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """The rows that ``find_copies`` keeps, with all their columns."""
    single, kept = _select_retained_docs(
        docs, _assign_keep_ids(docs, fan_in, LANE_ENTRIES)
    )
    return single.union(kept)
