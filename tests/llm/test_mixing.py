"""Tests that mixing keeps every source within one block of its target share."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chandlery import workspace
from chandlery.llm import interleave, mixing, queries
from chandlery.llm.mixing import Mixture, make_temperature_weights
from chandlery.llm.pfair import MIN_WEIGHT, Schedule, to_integer_quotas
from tests.llm.corpus import (
    make_document,
    documents,
    make_edge_case_documents,
    generate_text,
)

SOURCE_SIZES = {"web": 300, "books": 60, None: 20}
SOURCE_WEIGHTS = {"web": 0.5, "books": 0.3, None: 0.2}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return documents(
        spark,
        [
            make_document(i, generate_text(i, 5), source=s)
            for i, s in enumerate(sources)
        ],
    )


def _max_quota_deviation(sources_by_slot, weights):
    slots = np.arange(1, len(sources_by_slot) + 1)
    return max(
        np.abs(
            np.cumsum([assigned == source for assigned in sources_by_slot])
            - weight * slots
        ).max()
        for source, weight in weights.items()
    )


def _read_schedule_in_chunks(schedule, chunk_size):
    starts = range(0, sum(schedule.supplies), chunk_size)
    return [
        assignment
        for start in starts
        for assignment in schedule.stretch(start, chunk_size)
    ]


def _count_text_shuffles(df, capsys):
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput (.*)", capsys.readouterr().out
    )
    return sum(
        bool(re.search(r"\b(doc|text)#", columns)) for columns in exchange_inputs
    )


def _reference_schedule(quotas):
    period, allocated = sum(quotas), [0] * len(quotas)
    for slot in range(period):
        released = [
            i
            for i, quota in enumerate(quotas)
            if allocated[i] * period // quota <= slot
        ]
        source = min(
            released, key=lambda i: -(-(allocated[i] + 1) * period // quotas[i])
        )
        allocated[source] += 1
        yield slot, source


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=9), st.integers(1, 40))
def test_quota_deviation_stays_below_one_block(quotas, chunk_size):
    assignments = _read_schedule_in_chunks(Schedule(quotas, quotas), chunk_size)
    assert [(slot, source) for slot, _, source, _, _ in assignments] == list(
        _reference_schedule(quotas)
    )
    sources_by_slot = [source for _, _, source, _, _ in assignments]
    assert Counter(sources_by_slot) == dict(enumerate(quotas))
    weights = {source: quota / sum(quotas) for source, quota in enumerate(quotas)}
    assert _max_quota_deviation(sources_by_slot, weights) < 1 - 1e-9


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(*[st.integers(1, 60)] * 2), min_size=1, max_size=9),
    st.integers(1, 40),
)
def test_blocks_meet_deadlines_when_sources_are_exhausted(sources, chunk_size):
    quotas, block_counts = zip(*sources)
    assignments = _read_schedule_in_chunks(Schedule(quotas, block_counts), chunk_size)
    expected_blocks = [
        (i, block) for i, count in enumerate(block_counts) for block in range(count)
    ]
    assert (
        sorted((source, block) for _, _, source, block, _ in assignments)
        == expected_blocks
    )
    assert all(
        release <= slot < deadline for slot, deadline, _, _, release in assignments
    )
    assert (np.diff([slot for slot, *_ in assignments]) > 0).all()


def test_irrational_weights_stay_accurate_after_ten_billion_blocks():
    weights = np.sqrt([2, 3, 5, 7_000]) / np.sqrt([2, 3, 5, 7_000]).sum()
    assignments = list(
        Schedule(to_integer_quotas(weights.tolist()), [10**11] * 4).stretch(
            10**10, 2_000
        )
    )
    assert len(assignments) > 1_990
    assert all(
        abs(block + 1 - weights[source] * (slot + 1)) < 1
        for slot, _, source, block, _ in assignments
    )


def test_distributed_schedule_matches_local_schedule(spark):
    schedule = Schedule([701, 293, 5, 2], [701, 293, 5, 2])
    assert sorted(
        map(tuple, schedule.turns(spark, 170).collect())
    ) == _read_schedule_in_chunks(schedule, 1001)


def test_quotas_preserve_simple_ratios_and_clamp_tiny_weights():
    assert to_integer_quotas([0.5, 0.3, 0.2]) == [5, 3, 2] and to_integer_quotas(
        [2, 2, 2]
    ) == [1, 1, 1]
    large, tiny = to_integer_quotas([1, 1e-12])
    assert tiny / large == pytest.approx(MIN_WEIGHT)


def test_many_low_weight_sources_are_not_overallocated():
    quotas = to_integer_quotas([0.99, *[0.01 / 5_000] * 5_000])
    assert quotas[0] / sum(quotas) == pytest.approx(0.99, abs=1e-12)


def test_mixture_tracks_weights_until_a_source_is_exhausted(docs):
    mixed = [
        row.source for row in Mixture(SOURCE_WEIGHTS, 1, "1").apply(docs).collect()
    ]
    assert (
        Counter(mixed)[None] == SOURCE_SIZES[None]
        and _max_quota_deviation(mixed, SOURCE_WEIGHTS) < 1
    )


def test_extra_epochs_repeat_only_exhausted_sources(docs):
    mixed = Mixture(SOURCE_WEIGHTS, 1, "1", epochs=3).apply(docs).collect()
    occurrences = Counter((row.source, row.doc_id) for row in mixed)
    assert {(source, count) for (source, _), count in occurrences.items()} == {
        *((None, 3), ("books", 2), ("books", 1), ("web", 1))
    }
    assert _max_quota_deviation([row.source for row in mixed], SOURCE_WEIGHTS) < 1


def test_small_source_does_not_end_mixture_before_min_share(docs):
    plan = Mixture(SOURCE_WEIGHTS, 1, "1", min_share=0.75).plan(docs).where("selected")
    assert Counter(row.source for row in plan.collect()) == {
        "web": 205,
        "books": 60,
        None: 20,
    }


def test_zero_weight_sources_are_listed_but_not_selected(docs):
    plan = Mixture({"books": 2, "web": 0, "absent": 5}).plan(docs).collect()
    assert Counter((row.source, row.weight, row.selected) for row in plan) == {
        ("books", 1, True): 60,
        ("web", 0, False): 300,
        (None, 0, False): 20,
    }


def test_plan_is_independent_of_partitioning(docs):
    plans = (
        Mixture(make_temperature_weights(0.5), 100).plan(df)
        for df in (docs, docs.repartition(7, "text"))
    )
    assert len({frozenset(plan.collect()) for plan in plans}) == 1


def test_full_mixture_includes_all_edge_case_documents(odd_docs):
    full_mixture = Mixture(make_temperature_weights(0.5), min_share=1)
    assert sum(row.copies for row in full_mixture.plan(odd_docs).collect()) == len(
        make_edge_case_documents()
    )
    assert Counter(full_mixture.apply(odd_docs).collect()) == Counter(
        odd_docs.collect()
    )


def test_heavily_duplicated_row_is_spread_across_partitions(spark):
    duplicates_df = documents(spark, [make_document(1, "again")] * 900)
    with workspace.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = Counter(
            Mixture(SOURCE_WEIGHTS)
            .apply(duplicates_df)
            .selectExpr("spark_partition_id()")
            .collect()
        )
    assert partition_sizes.total() == 900 and len(partition_sizes) > 1


@pytest.mark.parametrize(
    "part_rows, least_tasks", [(interleave.PART_ROWS, 3), (15, 17)]
)
def test_routing_matches_join_fallback_with_one_text_shuffle(
    spark, docs, capsys, monkeypatch, part_rows, least_tasks
):
    monkeypatch.setattr(interleave, "PART_ROWS", part_rows)
    mixture = Mixture(SOURCE_WEIGHTS, 60, epochs=3)
    input_df = workspace.stage(docs.union(docs.where("doc_id % 9 = 0")), "documents")
    with workspace.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        routed_df = mixture.apply(input_df)
        monkeypatch.setattr(interleave, "MAX_ROUTES", 2)
        joined_df = mixture.apply(input_df)
        assert [_count_text_shuffles(df, capsys) for df in (routed_df, joined_df)] == [
            1,
            2,
        ]
        assert routed_df.collect() == joined_df.collect()
        assert (
            len(set(routed_df.selectExpr("spark_partition_id()").collect()))
            >= least_tasks
        )


def test_routing_preserves_edge_case_documents(spark, odd_docs, capsys):
    with workspace.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        routed_df = Mixture(make_temperature_weights(1), 1, "1", min_share=1).apply(
            odd_docs
        )
        assert _count_text_shuffles(routed_df, capsys) == 1
        assert Counter(routed_df.collect()) == Counter(odd_docs.collect())


def test_empty_input_produces_empty_mixture(no_docs):
    assert Mixture(SOURCE_WEIGHTS).plan(no_docs).isEmpty()
    assert Mixture(SOURCE_WEIGHTS).apply(no_docs).isEmpty()


def test_rejects_invalid_weights_and_too_many_sources(docs, monkeypatch):
    with pytest.raises(ValueError, match="finite"):
        Mixture({"web": float("nan")}).plan(docs)
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="more than 2 sources"):
        Mixture(SOURCE_WEIGHTS).plan(docs)


def test_query_schedules_each_block_between_release_and_deadline(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).toPandas()
    assert len(plan) == queries.read_table(spark, sample_dir, "documents").count()
    assert ((plan.release <= plan.slot) & (plan.slot < plan.deadline)).all()
    assert plan.drop_duplicates(["source", "block"]).slot.is_unique
    assert np.allclose(plan.groupby("source").weight.first().sum(), 1)
    selected = (
        plan[plan.selected].groupby("source").agg({"size": "sum", "weight": "max"})
    )
    deviation = (selected["size"] - selected.weight * selected["size"].sum()).abs()
    assert deviation.max() < queries.CORPUS_MIX.block_size + plan["size"].max()
