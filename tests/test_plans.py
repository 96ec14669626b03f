"""Tests for the query plan properties that keep jobs efficient at scale."""

import re
from unittest.mock import patch

import pytest

from rowgate import accepted, fault_rows, validate_json, validate_table
from rowgate.contracts import INTEGER, Field, Record, gt
from rowgate.functions import documents
from rowgate.jobs import discovery, events, outlets, payloads
from rowgate.operators.ordered import Ordered
from rowgate.sources.feeds import FEEDS
from rowgate.sources.store import Commit
from rowgate.sources.tables import read_table, repartition_if_small


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(spark):
    spark.conf.set("spark.sql.debug.maxToStringFields", "10000")


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.table)
@pytest.mark.parametrize("use", [accepted, fault_rows])
def test_validation_parses_once_without_shuffles_or_python_udfs(
    spark, sample_tables, feed, use
):
    df = read_table(spark, sample_tables.folder, feed.table)
    plan = get_executed_plan(use(validate_json(df, feed.contract)))
    parse_only_plan = get_executed_plan(df.select(documents.parse(df.payload)))
    assert plan.count("parseJson") == parse_only_plan.count("parseJson") > 0
    assert not re.search("Exchange|Python", plan)


def test_input_column_filters_are_pushed_down(spark, sample_tables):
    feed = FEEDS[0]
    validated_df = validate_json(
        read_table(spark, sample_tables.folder, feed.table), feed.contract
    )
    plan = get_executed_plan(validated_df.where("producer_id = 7").select("faults"))
    assert "EqualTo(producer_id,7)" in plan
    assert "ReadSchema: struct<producer_id:bigint,payload:string>" in plan


def test_typed_table_scans_are_pruned_to_contract_columns(spark, sample_tables):
    plan = get_executed_plan(events.event_contract_summary(spark, sample_tables.folder))
    assert "ReadSchema: struct<event_type:string,value:double,props:string>" in plan
    plan = get_executed_plan(outlets.email_normalize(spark, sample_tables.folder))
    assert (
        "owner_contact:struct<email:string>,employees:array<struct<email:string>>"
        in plan
    )


def test_runs_are_merged_with_one_shuffle(spark):
    df = spark.range(100).selectExpr("id % 3 AS key", "id", "id DIV 10 AS state")
    plan = get_executed_plan(Ordered.of(df, ["key"], ["id"]).runs(["state"]))
    nodes = ["FileScan", "Exchange hashpartitioning", "BroadcastExchange"]
    assert [plan.count(node) for node in nodes] == [2, 1, 1]


def test_path_profile_scans_each_feed_once_without_shuffling_payloads(
    spark, odd_tables
):
    plan = get_executed_plan(discovery.payload_path_profile(spark, odd_tables.folder))
    shuffles = re.findall("Exchange hashpartitioning.*", plan)
    assert (plan.count("FileScan"), len(shuffles)) == (len(FEEDS), 2)
    assert not any("payload" in shuffle for shuffle in shuffles)


def test_deduplication_runs_after_routing(spark, odd_tables):
    with patch.object(Commit, "split") as mock_split, pytest.raises(LookupError):
        payloads.mixed_feed_routing(spark, odd_tables.folder)
    plan = get_executed_plan(mock_split.call_args.args[0])
    (shuffle,) = re.findall("Exchange hashpartitioning.*", plan)
    assert "routed_to" in shuffle and plan.count("FileScan") == len(FEEDS)


def test_projection_count_is_independent_of_contract_width(spark):
    def count_projections(num_columns):
        column_names = [f"c{index}" for index in range(num_columns)]
        df = spark.range(2).selectExpr(
            *(f"string(id * {i + 2}) {n}" for i, n in enumerate(column_names))
        )
        contract = Record(
            "Wide", [Field(name, INTEGER.where(gt(0))) for name in column_names]
        )
        validated_df = validate_table(df, contract)
        assert [len(row.faults) for row in validated_df.collect()] == [num_columns, 0]
        return get_executed_plan(validated_df).count("Project ")

    assert count_projections(150) == count_projections(2)


def test_table_with_enough_files_is_not_repartitioned(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    spark.range(0, 500_000, 1, cores).selectExpr("xxhash64(id) id").write.parquet(
        f"{tmp_path}/t"
    )
    assert "Exchange" not in get_executed_plan(
        repartition_if_small(spark.read.parquet(f"{tmp_path}/t"))
    )
