"""Tests for the command-line interface. All account data is synthetic."""

import json

import pytest

from rowgate import Store
from rowgate.cli import main
from tests.odd_tables import write_table
from tests.samples import account, message

ACCOUNT = "rowgate.records:ACCOUNT"


def get_table_row_counts(spark, store_dir):
    store = Store(spark, str(store_dir))
    return {table: store.read(table).count() for table in store.folders()}


def run(*args):
    return main(list(map(str, args)))


def test_run_passes_options_as_job_parameters(spark, sample_tables, tmp_path):
    dir_args = ["--data-dir", sample_tables.folder, "--result-dir", tmp_path / "result"]
    assert (
        run(
            "run",
            "person_age_export",
            *dir_args,
            "--output-dir",
            tmp_path / "out",
            "--year",
            2030,
        )
        == 0
    )
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert result_df.where("age != 2030 - birth_year").isEmpty()
    assert get_table_row_counts(spark, tmp_path / "out") == {
        "people": result_df.count()
    }


def test_validates_files_against_exported_schema(spark, tmp_path, capsys):
    run("schema", ACCOUNT)
    (tmp_path / "account.json").write_text(capsys.readouterr().out)
    (tmp_path / "in.jsonl").write_text(f"{account()}\n\n{account(age='30')}\n{{")
    command = [
        "validate",
        "--contract",
        tmp_path / "account.json",
        "--input",
        tmp_path / "in.jsonl",
    ]
    assert run(*command, "--output-dir", tmp_path / "lax") == 0
    assert run(*command, "--output-dir", tmp_path / "strict", "--strict") == 0
    assert run(*command, "--output-dir", tmp_path / "fast", "--fail-fast") == 1
    assert get_table_row_counts(spark, tmp_path / "lax") == {
        "accepted": 2,
        "quarantine": 1,
    }
    assert get_table_row_counts(spark, tmp_path / "strict") == {
        "accepted": 1,
        "quarantine": 2,
    }
    assert get_table_row_counts(spark, tmp_path / "fast") == {}


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_validates_csv_and_parquet_against_dataclass(spark, tmp_path, file_format):
    rows = [("1", "Ann", 30, None, None), ("x", None, None, None, None)]
    schema = "id string, name string, age int, height int, friends string"
    spark.createDataFrame(rows, schema).write.save(
        str(tmp_path / "in"), file_format, header=True
    )
    input_args = ["--input", tmp_path / "in", "--format", file_format]
    run(
        "validate",
        "--contract",
        "rowgate.records:Profile",
        *input_args,
        "--output-dir",
        tmp_path / "out",
    )
    assert get_table_row_counts(spark, tmp_path / "out") == {
        "accepted": 1,
        "quarantine": 1,
    }


def test_stream_processes_backlog_and_tables_command_lists_output(
    spark, tmp_path, capsys
):
    (tmp_path / "in").mkdir()
    write_table(tmp_path / "in", "account_messages", [message(1, 0), message(1, 0)])
    run(
        "stream",
        "account_ingest",
        "--landing-dir",
        tmp_path / "in",
        "--output-dir",
        tmp_path / "out",
    )
    run("tables", tmp_path / "out")
    listing = json.loads(capsys.readouterr().out)
    assert spark.read.parquet(*listing["tables"]["accepted"]).count() == 1


def test_unknown_contract_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        run("schema", "rowgate.records:NOTHING")
    assert "NOTHING" in capsys.readouterr().err
