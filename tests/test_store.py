"""Tests for the table store: atomic commits, idempotent batches and upserts."""

from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit, when

from rowgate import (
    InvalidRowError,
    Store,
    publish_all_or_nothing,
    require_valid,
    validate_json,
)
from rowgate.contracts import INTEGER
from rowgate.operators.groups import latest
from rowgate.operators.merging import MergedTable
from rowgate.sources.scratch import materialize, new_scratch_path, scratch_scope
from tests.compare import collect_rows
from tests.samples import create_payload_df


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


def ids(df):
    return sorted(row.id for row in df.collect())


def test_interrupted_commit_leaves_tables_unchanged(spark, store):
    store.replace("a", spark.range(2))
    with pytest.raises(KeyboardInterrupt), store.commit("second") as commit:
        commit.write("a", spark.range(5))
        commit.write("b", spark.range(5))
        raise KeyboardInterrupt
    assert ids(store.read("a")) == [0, 1]
    assert not store.has_table("b") and not store.has_batch("second")
    assert len(store.unused_folders()) == 1


def test_replace_retains_old_files_and_lists_them_as_unused(spark, store):
    original_df = store.replace("a", spark.range(2))
    assert ids(store.replace("a", original_df.where("id > 0"))) == [1]
    assert ids(original_df) == [0, 1]
    [unused_dir], [current_dir] = store.unused_folders(), store.folders()["a"]
    assert Path(unused_dir).exists() and not current_dir.startswith(unused_dir)


def test_store_instance_discards_only_its_own_old_versions(spark, store):
    Store(spark, str(store.root)).replace("a", spark.range(1))
    store.replace("b", spark.range(2))
    versions = [store.replace("a", spark.range(size)) for size in (3, 4, 5)]
    store.discard_own_versions(grace=1)
    assert [Path(folder).name[:6] for folder in store.unused_folders()] == [
        "000001",
        "000004",
    ]
    assert [df.count() for df in (store.read("b"), *versions[1:])] == [2, 4, 5]


def test_split_writes_only_selected_columns_to_each_table(spark, store):
    df = spark.range(4).withColumn("secret", lit("made-up"))
    target_table = when(col("id") < 3, "low").otherwise("high")
    for _ in range(2):
        with store.commit() as commit:
            columns_by_table = {"low": ["id"], "high": ["id", "secret"], "none": ["id"]}
            commit.split(df, target_table, columns_by_table, append=["high"])
    assert [ids(store.read(table)) for table in columns_by_table] == [
        [0, 1, 2],
        [3, 3],
        [],
    ]
    assert store.read("low").columns == ["id"]
    assert (
        spark.read.parquet(*store.folders()["low"])
        .where("secret IS NOT NULL")
        .isEmpty()
    )


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.commit() as pending_commit:
        pending_commit.write("a", spark.range(5))
        store.replace("a", spark.range(1))
    assert ids(store.read("a")) == [0]


def test_reading_unknown_table_raises_lookup_error(store):
    with pytest.raises(LookupError, match="nothing"):
        store.read("nothing")


def test_small_upserts_rewrite_only_affected_files_and_leave_no_stale_rows(
    spark, store
):
    table = MergedTable(
        store, "t", ["id"], partial(latest, keys=["id"], order=["version"])
    )
    store.replace("t", spark.range(0, 2000, 1, 10).withColumn("version", lit(2)))
    original_files = set(store.read("t").inputFiles())
    for version, (start, end) in {
        3: (0, 5),
        1: (198, 202),
        4: (0, 1),
        5: (2000, 2002),
    }.items():
        table.merge(
            spark.range(start, end).withColumn("version", lit(version)), str(version)
        )
    table.merge(spark.range(9).withColumn("version", lit(9)), batch="3")
    assert len(original_files & set(store.read("t").inputFiles())) == 8
    for df in (store.read("t"), spark.read.parquet(*store.folders()["t"])):
        version_counts = sorted(collect_rows(df.groupBy("version").count()))
        assert version_counts == [(2, 1995), (3, 4), (4, 1), (5, 2)]


def test_metadata_growth_is_bounded_across_many_batches(spark, store):
    root, metrics = Path(str(store.root)), []
    for batch_id in range(200):
        with store.commit(batch_id) as commit:
            commit.write("t", spark.range(batch_id, batch_id + 1, 1, 1), append=True)
        store.discard_own_versions(grace=3)
        commits = list(root.glob("_commits/*.json"))
        metrics.append(
            (len(commits), len(list(root.iterdir())), max(commits).stat().st_size)
        )
    early_peaks, late_peaks = (
        list(map(max, zip(*chunk))) for chunk in (metrics[:50], metrics[50:])
    )
    assert all(after <= 2 * before for before, after in zip(early_peaks, late_peaks))
    assert ids(store.read("t")) == list(range(200))
    restarted = Store(spark, str(root))
    assert (
        restarted.has_batch(0)
        and restarted.has_batch(199)
        and not restarted.has_batch(200)
    )


def test_invalid_row_aborts_load_and_is_reported_without_leaking_its_value(
    spark, store
):
    publish_all_or_nothing(
        store, "t", validate_json(create_payload_df(spark, ["1"]), INTEGER), "id"
    )
    invalid_df = validate_json(
        create_payload_df(spark, ["1", '"made-up-secret"']), INTEGER
    )
    with pytest.raises(InvalidRowError) as exc_info:
        publish_all_or_nothing(store, "t", invalid_df, "id")
    assert (exc_info.value.row, exc_info.value.path, exc_info.value.code) == (
        "1",
        "$",
        "parse",
    )
    assert "made-up-secret" not in f"{exc_info.value} {exc_info.value.__cause__}"
    assert collect_rows(store.read("t")) == [(0, 1)]
    with pytest.raises(Exception, match="Invalid row"):
        require_valid(invalid_df, "id").count()


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_deletes_only_files_created_within_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        [file] = materialize(outer_df.coalesce(1)).inputFiles()
        assert Path(file.removeprefix("file://")).exists()
    assert not Path(file.removeprefix("file://")).exists()
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None), conf={}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark)
