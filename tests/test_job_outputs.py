"""Tests for job output tables and rerun behavior. All secrets are synthetic."""

import json
from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, size

from rowgate import Store
from rowgate.jobs import (
    accounts,
    menus,
    orders,
    people,
    profiles,
    restaurants,
    settings,
    users,
)
from rowgate.jobs.backfill import LEDGER, backfill
from rowgate.jobs.payloads import mixed_feed_routing, sensitive_key_redaction
from rowgate.sources.feeds import PEOPLE, RESTAURANTS
from rowgate.sources.store import Commit
from tests.brute_force import accounts as account_models
from tests.brute_force import people as people_models
from tests.compare import JsonMatcher, assert_same_rows, collect_rows
from tests.odd_tables import write_table
from tests.samples import at


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def content(store):
    return {
        table: sorted(map(repr, collect_rows(store.read(table))))
        for table in store.folders()
    }


def read_all_output_text(output_dir):
    return "".join(
        str(pq.ParquetFile(file).read().to_pylist())
        for file in output_dir.rglob("*.parquet")
    )


def test_account_ingest_is_idempotent(spark, odd_tables, out):
    accounts.account_ingest(spark, odd_tables.folder, out)
    snapshot = content(Store(spark, out))
    accounts.account_ingest(spark, odd_tables.folder, out)
    assert content(Store(spark, out)) == snapshot
    quarantine_df = Store(spark, out).read("quarantine").select("message_id", "payload")
    assert_same_rows(
        quarantine_df,
        [(m.id, m.payload) for m in odd_tables.messages if m.reading.faults],
    )


def test_quarantine_replay_moves_recovered_rows_and_is_idempotent(
    spark, sample_tables, out
):
    store = Store(spark, out)
    replayed = accounts.quarantine_replay(spark, sample_tables.folder, out).collect()
    still_rejected = [(row.message_id,) for row in replayed if not row.recovered]
    assert 0 < len(still_rejected) < len(replayed)
    assert_same_rows(store.read("quarantine").select("message_id"), still_rejected)
    assert store.read("accepted").count() == len(sample_tables.messages) - len(
        still_rejected
    )
    snapshot = content(store)
    accounts.replay_quarantine(store)
    assert content(store) == snapshot


def test_upsert_is_independent_of_batch_boundaries_and_order(spark, odd_tables):
    periods = [
        (date(2025, 1, 4), None),
        (None, date(2024, 12, 9)),
        (date(2024, 12, 8), date(2025, 1, 4)),
    ]
    result_df = accounts.account_upsert(spark, odd_tables.folder, periods=periods)
    assert_same_rows(result_df, account_models.account_upsert(odd_tables))


def test_patch_merge_is_idempotent(spark, odd_tables, out):
    cutoff_dates = [date(2024, 12, 20), date(2025, 1, 4)]
    profiles.profile_patch_merge(spark, odd_tables.folder, out, cutoff_dates)
    rerun_df = profiles.profile_patch_merge(spark, odd_tables.folder, out, cutoff_dates)
    assert_same_rows(rerun_df, people_models.profile_patch_merge(odd_tables))


def test_incremental_merge_applies_only_new_patches(spark, tmp_path, out):
    patches = [(1, 1, at(10), '{"id":7,"name":"Ann","age":30}')]
    write_table(tmp_path, "user_payloads", patches)
    profiles.profile_patch_merge(spark, str(tmp_path), out)
    patches += [
        (2, 1, at(20), '{"id":"7","age":null}'),
        (3, 1, at(5), '{"id":7,"name":"A","height":60}'),
    ]
    write_table(tmp_path, "user_payloads", patches)
    assert collect_rows(
        profiles.profile_patch_merge(spark, str(tmp_path), out, cuts=[])
    ) == [(7, "Ann", None, 60, [0], "age,height,name", 3, at(20))]


def test_restaurant_sync_is_idempotent_for_replayed_batch(spark, odd_tables, out):
    restaurants.restaurant_table_sync(spark, odd_tables.folder, out)
    snapshot = content(Store(spark, out))
    old_batch_df = RESTAURANTS.read(spark, odd_tables.folder).where(
        "year(received_at) = 2024"
    )
    restaurants.sync_restaurants(Store(spark, out), old_batch_df)
    assert content(Store(spark, out)) == snapshot


def test_json_export_writes_declared_fields_in_order(spark, odd_tables, out):
    accounts.account_json_export(spark, odd_tables.folder, out)
    keys = {
        tuple(json.loads(line))
        for (line,) in Store(spark, out).read("accounts").collect()
    }
    assert keys == {tuple(accounts.EXPORTED_ACCOUNT.field_names)}


def test_generated_ids_are_unique_and_match_stored_ids(spark, odd_tables, out):
    result_df = users.user_default_fill(spark, odd_tables.folder, out).where(
        "errors = ''"
    )
    generated_ids = [row.id for row in result_df.where("id_is_fresh").collect()]
    assert len(set(generated_ids)) == len(generated_ids) > 1
    stored_df = Store(spark, out).read("accepted").select("payload_id", "id")
    assert_same_rows(result_df.select("payload_id", "id"), collect_rows(stored_df))


def test_aborted_load_reports_actual_error_of_invalid_row(spark, odd_tables):
    raw_load = (
        people.fail_fast_publish(spark, odd_tables.folder)
        .where("load_name = 'raw'")
        .first()
    )
    [invalid_row] = [
        p for p in odd_tables.feed("person_payloads") if p.id == raw_load.bad_payload_id
    ]
    assert raw_load.bad_fault in invalid_row.reading.errors.split(",")


def test_owner_screen_does_not_write_sensitive_values(spark, tmp_path, out):
    owner = {"name": "Ann Lee", "email": "ann@mail.example"}
    payloads = [owner, owner | {"password": "made-up-secret"}]
    write_table(
        tmp_path,
        "person_payloads",
        [(n, 1, at(0), json.dumps(p)) for n, p in enumerate(payloads)],
    )
    people.owner_sensitive_screen(spark, str(tmp_path), out)
    output_text = read_all_output_text(tmp_path / "out")
    assert "Ann Lee" in output_text and "made-up-secret" not in output_text


def test_archive_redacts_secrets_and_preserves_other_payloads(
    spark, sample_tables, tmp_path, out
):
    redacted = {
        row[:2]
        for row in sensitive_key_redaction(spark, sample_tables.folder, out).collect()
    }
    unchanged = [
        (r.feed, r.id, r.payload)
        for r in sample_tables.records
        if (r.feed, r.id) not in redacted
    ]
    archive_df = Store(spark, out).read("archive")
    assert_same_rows(
        archive_df.where("size(removed_paths) = 0").drop("removed_paths"), unchanged
    )
    documents = [
        r.document for r in sample_tables.records if isinstance(r.document, dict)
    ]
    secrets = {
        d["password"] for d in documents if isinstance(d.get("password"), str)
    } - {""}
    output_text = read_all_output_text(tmp_path / "out")
    assert secrets and not any(secret in output_text for secret in secrets)


def test_incomplete_deployments_are_reported_without_their_values(spark, tmp_path, out):
    write_table(tmp_path, "env_vars", [(1, 7, "AUTH_KEY", "made-up-secret", at(0))])
    settings.settings_load(spark, str(tmp_path), out)
    output_text = read_all_output_text(tmp_path / "out")
    assert "api_key" in output_text and "made-up-secret" not in output_text


def test_routed_records_are_stored_as_typed_structs(spark, sample_tables, out):
    mixed_feed_routing(spark, sample_tables.folder, out)
    stored_df = Store(spark, out).read("Menu").select("record_id", "Menu")
    valid_records = [r for r in sample_tables.feed("menu_payloads") if r.reading.valid]
    assert_same_rows(stored_df, [(r.id, r.reading.partial) for r in valid_records])


def test_dropped_foods_are_stored_as_raw_json(spark, odd_tables, out):
    result = (
        menus.menu_salvage(spark, odd_tables.folder, out).where("NOT is_kept").collect()
    )
    menus_by_id = {r.id: r.document for r in odd_tables.feed("menu_payloads")}
    dropped_df = (
        Store(spark, out).read("dropped_foods").select("payload_id", inline("dropped"))
    )
    expected = [
        (*row[:2], JsonMatcher(menus_by_id[row.payload_id]["foods"][row.food_index]))
        for row in result
    ]
    assert_same_rows(dropped_df.drop("faults"), expected)


def test_valid_orders_are_stored_with_all_line_items(spark, odd_tables, out):
    result_df = orders.order_document_check(
        spark, odd_tables.folder, out, lines_per_page=2
    )
    pages_df = Store(spark, out).read("accepted")
    line_counts_df = pages_df.groupBy("o_orderkey").agg(F.sum(size("lines")))
    assert_same_rows(
        line_counts_df,
        collect_rows(result_df.where("is_valid").select("o_orderkey", "line_count")),
    )
    assert pages_df.count() > line_counts_df.count() > 0
    assert (
        Store(spark, out).read("quarantine").count()
        == result_df.where("NOT is_valid").count()
    )


def test_large_order_is_paginated_with_all_line_items_sorted(spark, tmp_path, out):
    write_table(tmp_path, "customer", [(1, "Made Up", 1, 5.0, None)])
    write_table(tmp_path, "orders", [(7, 1, "O", 1.0, at(0), None)])
    line_items = [
        (7, 1, 1, n * 7919 % 25_000, 1.0, 1.0, 0.0, 0.0, "N", "O", at(1))
        for n in range(25_000)
    ]
    write_table(tmp_path, "lineitem", line_items)
    orders.order_document_check(spark, str(tmp_path), out)
    stored_df = (
        Store(spark, out).read("accepted").select("page", "pages", "lines.l_linenumber")
    )
    line_numbers = list(range(25_000))
    assert sorted(collect_rows(stored_df)) == [
        (n, 3, line_numbers[n * 10_000 :][:10_000]) for n in range(3)
    ]


def test_backfill_reprocesses_partition_missing_from_ledger(
    spark, odd_tables, tmp_path, out
):
    def run_backfill(**date_range):
        return backfill(spark, odd_tables.folder, out, [PEOPLE], **date_range)

    run_backfill(end=date(2025, 1, 1))
    with patch.object(Commit, "write", side_effect=OSError(LEDGER)), pytest.raises(
        OSError
    ):
        run_backfill()
    ledger = run_backfill().orderBy("month_start").collect()
    assert [row.run_no for row in ledger] == [1, 3, 3]
    assert sum(row.records for row in ledger) == len(odd_tables.feed(PEOPLE.table))
    for row in ledger:
        store = Store(spark, f"{out}/{PEOPLE.table}/month={row.month_start}")
        assert (
            store.read("accepted").count(),
            store.read("quarantine").count(),
        ) == row[4:6]
    with pytest.raises(ValueError, match="whole months"):
        run_backfill(start=date(2025, 1, 15))
