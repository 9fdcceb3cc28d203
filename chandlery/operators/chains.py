"""Parallel traversal of forward-linked chains, such as pagination cursors."""

from pyspark.sql import DataFrame

from chandlery.workspace import stage


def _with_segments(nodes: DataFrame, key: str) -> DataFrame:
    """Assign nodes to segments: runs within a block where each node links directly to the next.

    Adds the segment ID (``stretch``), the number of nodes left in the segment including this one
    (``hops``), and the target of the segment's last node (``exit_to``).
    """
    desc_window = f"PARTITION BY `{key}`, block ORDER BY position DESC"
    tail_expr = "IF(links_on, NULL, struct(position, target, countdown))"
    return (
        nodes.selectExpr(
            "*",
            f"row_number() OVER ({desc_window}) AS countdown",
            f"target = lag(position) OVER ({desc_window}) AS links_on",
        )
        .selectExpr(
            "*",
            f"min({tail_expr}) OVER ({desc_window} ROWS UNBOUNDED PRECEDING) AS tail",
        )
        .selectExpr(
            "* EXCEPT (countdown, links_on, tail)",
            "tail.position AS stretch",
            "tail.target AS exit_to",
            "bigint(countdown - tail.countdown + 1) AS hops",
        )
    )


def _advance_walks(paths: DataFrame, jumps: DataFrame, key: str) -> DataFrame:
    """Extend each path by one jump, dropping paths that have no matching jump."""
    next_jumps = jumps.selectExpr(
        f"`{key}`", "position AS exit_to", "exit_to AS next_exit", "hops AS next_hops"
    )
    return paths.join(next_jumps, [key, "exit_to"]).selectExpr(
        f"`{key}`", "position", "next_exit AS exit_to", "hops + next_hops AS hops"
    )


def traverse_chains(nodes: DataFrame, key: str) -> DataFrame:
    """Return the nodes reachable from each key's start node, with a 1-based ``step`` number.

    Each node has a ``position``, unique within its key, and links to a higher position, ``target``.
    Traversal begins at the node flagged ``is_start`` and stops at a null or dangling target.
    ``block`` splits a key's positions into ranges small enough for a single task.

    Most links point to the very next node and are resolved with one window. The rest are resolved
    by pointer doubling, so the number of iterations is logarithmic in the number of such links.
    """
    segmented = stage(_with_segments(nodes, key), "chain-nodes")
    entries = segmented.filter("is_start").selectExpr(
        f"`{key}`", "position", "position AS exit_to", "0L AS hops"
    )
    positions = segmented.selectExpr(f"`{key}`", "position AS exit_to")
    jumps = segmented.join(positions, [key, "exit_to"], "left_semi").select(
        *entries.columns
    )
    while not jumps.isEmpty():
        entries = stage(
            entries.union(_advance_walks(entries, jumps, key)), "chain-entries"
        )
        jumps = stage(_advance_walks(jumps, jumps, key), "chain-jumps")

    visited_segments = (
        entries.selectExpr(f"`{key}`", "exit_to AS position", "hops AS steps_before")
        .join(segmented, [key, "position"])
        .selectExpr(f"`{key}`", "stretch", "hops AS entry_hops", "steps_before")
    )
    return (
        segmented.join(visited_segments, [key, "stretch"])
        .filter("hops <= entry_hops")
        .selectExpr(
            *(f"`{name}`" for name in nodes.columns),
            "steps_before + entry_hops - hops + 1 AS step",
        )
    )
