"""Tests for streaming jobs, restarting the query for each micro-batch."""

import json
import random

import pytest

from rowgate.records import OWNER
from rowgate.streaming.accounts import (
    AccountIngest,
    WindowedErrorCounts,
    RejectFixMatcher,
    StuckAccountTracker,
)
from rowgate.streaming.folders import FolderLoader
from rowgate.streaming.menus import MenuUpsert
from rowgate.streaming.settings import SettingsState
from tests.brute_force import accounts, outlets, settings
from tests.compare import assert_same_rows, collect_rows
from tests.odd_tables import read_rows, write_table
from tests.samples import at, message


class BatchRunner:
    """Run each batch in a new query that reuses the job's input, output and checkpoint paths."""

    def __init__(self, spark, job_type, folder):
        self.landing = folder / "landing"
        self.output = folder / "output"
        self.job = job_type(spark, str(self.output))
        self.count = 0

    def deliver(self, rows):
        self.count += 1
        (self.landing / str(self.count)).mkdir(parents=True)
        write_table(self.landing / str(self.count), self.job.table, rows)
        self.job.start(self.job.watch(str(self.landing))).awaitTermination()
        return self.job.result()

    def forget_last_batch(self):
        """Delete the last checkpoint commit to simulate a crash right after the store commits."""
        for file in (self.output / "_checkpoint" / "commits").glob(
            f"*{self.count - 1}*"
        ):
            file.unlink()


def split_into_thirds(rows):
    batch_size = len(rows) // 3 + 1
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


@pytest.mark.parametrize(
    "job_type, model",
    [
        (AccountIngest, accounts.stream_account_ingest),
        (WindowedErrorCounts, accounts.stream_error_windows),
        (StuckAccountTracker, accounts.stream_stuck_accounts),
        (MenuUpsert, outlets.stream_menu_upsert),
        (SettingsState, settings.stream_settings_state),
    ],
)
def test_result_is_unaffected_by_arrival_order_and_batch_replay(
    spark, odd_tables, tmp_path, job_type, model
):
    rows = read_rows(odd_tables.folder, job_type.table)
    random.Random(0).shuffle(rows)
    runner = BatchRunner(spark, job_type, tmp_path)
    first, second, third = split_into_thirds(rows)
    runner.deliver(first)
    runner.deliver(second)
    runner.forget_last_batch()
    assert_same_rows(runner.deliver(third).drop("favorite_numbers"), model(odd_tables))


def test_fixes_are_matched_when_equal_timestamps_span_batches(
    spark, odd_tables, tmp_path
):
    rows = sorted(
        read_rows(odd_tables.folder, RejectFixMatcher.table), key=lambda row: row[4]
    )
    runner = BatchRunner(spark, RejectFixMatcher, tmp_path)
    for batch in split_into_thirds(rows):
        runner.deliver(batch)
    runner.job.finish()
    assert_same_rows(runner.job.result(), accounts.stream_reject_fix_match(odd_tables))


def test_match_result_is_emitted_as_soon_as_it_is_final(spark, tmp_path):
    runner = BatchRunner(spark, RejectFixMatcher, tmp_path)
    rejected = [message(1, 0, valid=False), message(2, 0, valid=False, account_id=2)]
    assert runner.deliver([*rejected, message(9, 60)]).isEmpty()
    result_df = runner.deliver([message(8, 60), message(10, 61, account_id=2)])
    assert sorted(collect_rows(result_df)) == [
        (1, 1, 1, 8, at(60)),
        (2, 2, 1, None, None),
    ]


def test_late_valid_message_clears_only_earlier_failures(spark, tmp_path):
    runner = BatchRunner(spark, StuckAccountTracker, tmp_path)
    streak_df = runner.deliver([message(i, i * 10, valid=False) for i in (1, 2, 3)])
    assert collect_rows(streak_df) == [(1, 3, at(10), None, "age:gt")]
    assert collect_rows(runner.deliver([message(4, 40, sent=15)])) == [
        (1, 2, at(20), 4, "age:gt")
    ]
    assert runner.deliver([message(5, 50)]).isEmpty()


def test_folder_load_is_idempotent_and_quarantines_malformed_lines(spark, tmp_path):
    loader = FolderLoader(spark, str(tmp_path / "output"), OWNER)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # The input has a synthetic owner record and an intentionally truncated line.
    owner_json = json.dumps(
        {"name": "Zoë\nLee", "email": "z@Mail.test"}, indent=1, ensure_ascii=False
    )
    (landing_dir / "a.jsonl").write_text(
        json.dumps({"payload_id": 1, "payload": owner_json})
    )
    loader.load(str(landing_dir))
    loader.load(str(landing_dir))
    (landing_dir / "b.jsonl").write_text('{"payload_id": 2, "payload": null}\n{"payl')
    loader.load(str(landing_dir))
    assert_same_rows(
        loader.result(),
        [
            (1, 1, True, "", "Zoë\nLee", "z@mail.test"),
            (2, 3, False, "$:json", None, None),
            (None, 3, False, "$:json", None, None),
        ],
    )
    assert collect_rows(
        loader.store.read("quarantine").select("unreadable_line").dropna()
    ) == [('{"payl',)]
