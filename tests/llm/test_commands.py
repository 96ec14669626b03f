"""Tests for the corpus operators' command-line interface."""

import pytest

from rowgate.llm.__main__ import REPORTS, main
from tests.llm.corpus import documents


def test_writes_report_as_parquet(spark, tmp_path):
    documents(spark, ["MIT License", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(
        ["licenses", "--data-dir", str(tmp_path), "--output-dir", str(tmp_path / "out")]
    )
    report_df = spark.read.parquet(str(tmp_path / "out")).orderBy("doc_id")
    assert [row.labels for row in report_df.collect()] == ["mit", ""]


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in [*REPORTS, "convert-arc", "token-files"])
