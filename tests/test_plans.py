"""Test physical plan properties that cannot be verified from results on small datasets."""

import re
from itertools import pairwise

import pytest

from chandlery.jobs import ingest
from chandlery.operators import merge
from chandlery.plans import decoding, ingestion, quality, series, streams
from chandlery.workspace import clone_session, settings, get_shared_root
from tests.rows import candle, create_df

# The JVM does not JIT-compile methods above this bytecode size, so they run several times slower.
HUGE_METHOD_BYTES = 8000


@pytest.fixture
def explained(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        decoding.parse_positional_rows,
        decoding.load_typed,
        ingestion.ingest_run_outcomes,
        quality.quality_report,
        quality.audit_table_rules,
    ],
)
def test_queries_avoid_python_udfs_and_stay_under_jit_size_limit(
    spark, awkward_dir, explained, query
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = query(spark, awkward_dir)
        plan = explained(result_df)
        generated_code = explained(result_df, "codegen")
    assert not re.search("Python|Pandas|Arrow", plan)
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < HUGE_METHOD_BYTES
    )


def test_all_quality_checks_share_one_scan(spark, awkward_dir, explained):
    assert explained(quality.quality_report(spark, awkward_dir)).count("FileScan") == 1


def test_run_outcomes_query_scans_response_bodies_once(spark, awkward_dir, explained):
    plan = explained(ingestion.ingest_run_outcomes(spark, awkward_dir), "formatted")
    assert len(re.findall("ReadSchema: .*body:string", plan)) == 1


def _capture_physical_plans(spark, action):
    """Run an action and yield each SQL execution's initial physical plan as node descriptions."""

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    spark.range(1).count()
    previous_execution_id = get_executions().last().executionId()
    action()
    newest_first = get_executions().reverseIterator()
    while (execution := newest_first.next()).executionId() > previous_execution_id:
        tree, *nodes = re.split(
            r"\n\n+(?=\(\d+\) )", execution.physicalPlanDescription()
        )
        initial_plan = tree.rpartition("== Initial Plan ==")[2]
        yield [node for node in nodes if node.split()[0] in initial_plan]


@pytest.mark.parametrize(
    "query, batches, shuffles",
    [
        (ingestion.ingest_upsert, 1, 1),
        (ingestion.ingest_run_outcomes, 1, 1),
        (ingestion.ingest_dry_run, 1, 0),
        (ingestion.source_paged_range, 1, 0),
        (streams.stream_paged_source, 3, 1),
    ],
)
def test_response_bodies_are_parsed_once_shuffled_at_most_once_and_stay_in_jvm(
    spark, awkward_dir, monkeypatch, query, batches, shuffles
):
    monkeypatch.setattr(ingest, "MAX_BROADCAST_RUNS", 0)
    session = clone_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.ui.explainMode", "formatted")
    plans = _capture_physical_plans(
        spark, lambda: query(session, awkward_dir).collect()
    )
    # Between partial and final aggregation, the body column takes its aggregation buffer's name.
    body_nodes = [
        node
        for plan in plans
        for child, node in pairwise(plan)
        if re.search(r"Input \[.*\bbody#", node) or "partial_first(body#" in child
    ]
    node_types = [node.split()[1] for node in body_nodes]
    assert sum("from_json(" in node for node in body_nodes) == batches
    assert node_types.count("Exchange") == batches * shuffles
    assert not re.search("Python|Pandas|Arrow", " ".join(node_types))


def test_predicate_pushdown_and_column_pruning(spark, awkward_dir, explained):
    resample_plan = explained(series.resample_calendar(spark, awkward_dir), "formatted")
    assert "EqualTo(interval,1h)" in resample_plan
    assert "taker_buy" not in explained(
        series.rolling_indicators(spark, awkward_dir), "formatted"
    )


def test_upsert_uses_skew_join_for_hot_key(spark, explained):
    skewed_df = (
        create_df(spark, [candle()])
        .selectExpr(
            "* EXCEPT (open_time, volume)", "explode(sequence(0L, 59999L)) AS revision"
        )
        .selectExpr("*", "sqrt(revision) AS volume")
        .selectExpr(
            "*", "timestamp_seconds(IF(revision % 3 = 0, 0, revision)) AS open_time"
        )
        .repartition(8)
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(spark, skew_join_conf):
        merged_df = merge.upsert(
            skewed_df.drop("revision"), merge.get_latest_writes(skewed_df)
        )
        assert merged_df.toArrow().num_rows == 60_000
    assert "skew=true" in explained(merged_df)


def test_shared_root_is_checkpoint_directory(spark):
    assert get_shared_root(spark) == spark.conf.get("spark.checkpoint.dir")
