"""Test chain traversal and connected components against results computed in plain Python."""

from itertools import pairwise
from random import Random

import pytest

from chandlery.operators.chains import traverse_chains
from chandlery.operators.components import find_connected_components
from tests.rows import create_df


def test_traverses_chains_that_skip_nodes_and_cross_blocks(spark):
    rng, nodes, expected = Random(5), [], set()
    for chain_id in range(12):
        targets = {
            pos: pos + rng.choice((1, 1, 1, 2, 5)) for pos in range(rng.randint(1, 60))
        }
        targets[max(targets)] = None
        start = rng.randint(0, 2)
        nodes += [
            {
                "walk": chain_id,
                "position": pos,
                "target": target,
                "is_start": pos == start,
                "block": pos // 16,
            }
            for pos, target in targets.items()
        ]
        pos, step = start, 1
        while pos in targets:
            expected.add((chain_id, pos, step))
            pos, step = targets[pos], step + 1
    schema = "walk int, position bigint, target bigint, is_start boolean, block bigint"
    visited_df = traverse_chains(create_df(spark, nodes, schema), "walk").select(
        "walk", "position", "step"
    )
    assert sorted(map(tuple, visited_df.collect())) == sorted(expected)


@pytest.mark.parametrize("links_per_task", [18, 1000])
def test_finds_connected_components_in_long_chains_stars_and_cycles(
    spark, links_per_task
):
    rng = Random(5)
    nodes = [f"n{i:03}" for i in range(200)]
    rng.shuffle(nodes)
    chain = nodes[:120]
    star = nodes[120:190]
    cycle = nodes[190:]
    edges = [
        *pairwise(chain),
        *((max(star), leaf) for leaf in star),
        *pairwise(cycle * 2),
    ]
    rng.shuffle(edges)
    edges_df = spark.createDataFrame(edges, "a string, b string").repartition(12)
    expected = [
        (n, min(component))
        for component in (chain, star, cycle)
        for n in component
        if n != min(component)
    ]
    actual = find_connected_components(edges_df, "a", "b", links_per_task).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
