"""Tests that compare approximate and machine learning job results with ground truth."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from rowgate import Store
from rowgate.jobs import estimates, learning
from tests.brute_force.accounts import NEW_YEAR, get_measure_values
from tests.brute_force.reading import field_path
from tests.brute_force.tables import ACCOUNT, SHAPES, group_by_key
from tests.compare import collect_rows
from tests.odd_tables import read_rows, write_table
from tests.samples import account, at


def test_approx_affected_accounts_within_five_percent(spark, tables):
    affected = defaultdict(dict)
    for m in tables.messages:
        for path, code in m.reading.faults if m.account_id is not None else []:
            for period in (str(m.day - timedelta(m.day.weekday())), "all"):
                affected[period, field_path(path), code][m.id] = m.account_id
    result = collect_rows(estimates.approx_affected_accounts(spark, tables.folder))
    assert sorted(row[:3] for row in result) == sorted(affected)
    for *key, message_count, estimate in result:
        account_count = len(set(affected[tuple(key)].values()))
        assert message_count == len(affected[tuple(key)])
        assert abs(estimate - account_count) <= max(2, 0.05 * account_count)


def test_approx_quantile_rank_error_within_half_percent(spark, tables):
    values_by_measure = get_measure_values(tables)
    result = collect_rows(estimates.approx_field_quantiles(spark, tables.folder))
    assert len(result) == len(values_by_measure) * len(estimates.PERCENTILES)
    for measure, pct, count, estimate in result:
        values = values_by_measure[measure]
        assert count == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (pct + 0.5) / 100 * count
        assert bisect_right(values, estimate) >= (pct - 0.5) / 100 * count


def test_finds_all_frequent_unknown_keys(spark, tables):
    rows_by_feed = group_by_key(
        collect_rows(estimates.approx_frequent_unknown_keys(spark, tables.folder)),
        lambda r: r[0],
    )
    for feed in list(SHAPES)[:5]:
        objects = (
            r.document for r in tables.feed(feed) if isinstance(r.document, dict)
        )
        counts = Counter(
            key for document in objects for key in document if key not in SHAPES[feed]
        )
        frequent_keys = {
            key for key, count in counts.items() if count >= 0.01 * counts.total()
        }
        assert frequent_keys <= {row[1] for row in rows_by_feed[feed]}
        for _, key, total, estimate in rows_by_feed[feed]:
            assert total == counts.total()
            assert abs(estimate - counts[key]) <= 0.005 * total <= counts[key]


def test_sampled_reject_rate_within_tolerance(spark, tables):
    by_producer = group_by_key(tables.messages, lambda m: m.producer_id)
    result = collect_rows(estimates.sampled_reject_rate(spark, tables.folder))
    assert len(result) == len(by_producer)
    for producer, message_count, sample_size, rejected_count, rate in result:
        true_rate = sum(not m.reading.valid for m in by_producer[producer]) / len(
            by_producer[producer]
        )
        assert (message_count, sample_size) == (
            len(by_producer[producer]),
            min(message_count, 500),
        )
        assert rate == rejected_count / sample_size
        assert abs(rate - true_rate) <= (0 if sample_size == message_count else 0.1)


def test_sample_depends_on_seed_not_row_order(spark, odd_tables, tmp_path):
    def draw_sample(data_dir, seed):
        estimates.sampled_reject_rate(
            spark, data_dir, str(tmp_path / "out"), size=20, seed=seed
        )
        return sorted(collect_rows(Store(spark, str(tmp_path / "out")).read("sample")))

    write_table(
        tmp_path,
        "account_messages",
        read_rows(odd_tables.folder, "account_messages")[::-1],
    )
    assert (
        draw_sample(odd_tables.folder, 1)
        == draw_sample(str(tmp_path), 1)
        != draw_sample(odd_tables.folder, 2)
    )


def test_field_matching_accuracy_on_held_out_data(spark, sample_tables):
    held_out = (m for m in sample_tables.objects if m.received_at >= NEW_YEAR)
    counts = Counter(
        (m.producer_id, k)
        for m in held_out
        for k, v in m.document.items()
        if v is not None
    )
    result = learning.learned_field_matching(spark, sample_tables.folder).collect()
    assert {row[:2]: row.value_count for row in result} == counts
    assert all(0 <= row.confidence <= 1 for row in result)

    def compute_accuracy(labels):
        rows = [
            row for row in result if row.sent_key in labels and row.value_count >= 10
        ]
        return sum(row.matched_field == labels[row.sent_key] for row in rows) / len(
            rows
        )

    assert compute_accuracy({name: name for name in ACCOUNT}) >= 0.95
    renamed_keys = {
        "years": "age",
        "ages": "age",
        "balence": "balance",
        "mail": "email",
    }
    assert (
        compute_accuracy(renamed_keys | {name.upper(): name for name in ACCOUNT}) >= 0.9
    )
    assert (
        compute_accuracy(dict.fromkeys(["card_number", "password", "billing"], "none"))
        >= 0.9
    )


def test_empty_training_set_yields_no_matches_or_bounds(spark, tmp_path):
    write_table(tmp_path, "account_messages", [(1, 1, 1, None, at(5), account())])
    result_df = learning.learned_field_matching(spark, str(tmp_path))
    assert collect_rows(result_df.groupBy("matched_field").count()) == [("none", 6)]
    assert learning.learned_field_bounds(spark, str(tmp_path)).isEmpty()
