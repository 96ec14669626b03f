"""Tests for repairing malformed payloads, using deliberately corrupted synthetic records."""

import json
from itertools import accumulate

import pytest

from rowgate.jobs.payloads import malformed_payload_repair
from rowgate.operators.repair import repair
from tests.brute_force.reading import MALFORMED, parse, read
from tests.brute_force.tables import SHAPES
from tests.compare import collect_rows
from tests.odd_tables import write_table
from tests.samples import ACCOUNT, at, create_payload_df

DOCUMENT = {
    "name": "Al's, [Bar]} NaN",
    "tags": ["a,]", {"b": [1, 2]}],
    "age": 64,
    "last": None,
}
TEXT = json.dumps(DOCUMENT)


def collect_repaired_rows(spark, texts):
    return collect_rows(
        repair(create_payload_df(spark, texts))
        .orderBy("id")
        .select("payload", "repairs")
    )


@pytest.mark.parametrize(
    "damaged, repairs",
    [
        (json.dumps(TEXT), ["encoded_twice"]),
        (json.dumps(json.dumps(TEXT)), ["encoded_twice"]),
        (TEXT.replace("2]", "2, ]").replace("null}", "null,}"), ["trailing_comma"]),
        (TEXT.replace("null", "-Infinity"), ["not_a_number"]),
        (
            TEXT.replace('"', "'").replace("null", "NaN"),
            ["single_quotes", "not_a_number"],
        ),
        (TEXT.replace('"tags"', "'tags'").replace('"a,]"', "'a,]'"), ["single_quotes"]),
        (TEXT, []),
    ],
)
def test_restores_original_document_after_reversible_corruption(
    spark, damaged, repairs
):
    [(text, applied_repairs)] = collect_repaired_rows(spark, [damaged])
    assert (json.loads(text), applied_repairs) == (DOCUMENT, repairs)


def test_truncation_at_any_offset_keeps_only_complete_members(spark):
    results = [
        parse(text)
        for text, _ in collect_repaired_rows(
            spark, [TEXT[:end] for end in range(len(TEXT))]
        )
    ]
    original_members = list(parse(TEXT).items())
    recovered = [list(result.items()) for result in results if result is not MALFORMED]
    assert all(members == original_members[: len(members)] for members in recovered)
    assert {len(members) for members in recovered} == {1, 2, 3}


def test_preserves_quotes_inside_single_quoted_strings(spark):
    document = {"id": 7, "name": "O'Neil", "says": 'a "b"', "both": 'it\'s "c", \\'}
    [(text, _)] = collect_repaired_rows(spark, [repr(document)])
    assert json.loads(text) == document


def test_repair_job_stores_only_original_values(spark, tmp_path):
    profile = {
        "id": 5,
        "name": "Ann, Lee",
        "age": 64,
        "height": None,
        "friends": [11, 12],
    }
    originals = {
        "user_payloads": profile,
        "account_messages": ACCOUNT | {"is_active": False},
    }
    payloads = {
        feed: list(enumerate(accumulate(json.dumps(doc))))
        for feed, doc in originals.items()
    }
    payloads["user_payloads"].append(
        (-1, '{"id":5,"age":NaN,"name":"Ann, Lee","friends":[11,12]}')
    )
    for feed in SHAPES:
        metadata = (1, 1, None) if feed == "account_messages" else (1,)
        write_table(
            tmp_path,
            feed,
            [(n, *metadata, at(0), text) for n, text in payloads.get(feed, [])],
        )
    rows = malformed_payload_repair(spark, str(tmp_path)).dropna().collect()
    for row in rows:
        stored = json.loads(row.record_json)
        assert row.outcome == "partial" and stored == {
            key: originals[row.feed][key] for key in stored
        }
        assert row.unknown_fields == ",".join(
            sorted(originals[row.feed].keys() - stored.keys())
        )
    assert {"age", "is_active", "age,friends,height,name"} <= {
        row.unknown_fields for row in rows
    }


def test_duplicate_keys_are_left_unrepaired(spark):
    assert collect_repaired_rows(spark, ['{"a":1,"a":2}', None]) == [
        ('{"a":1,"a":2}', []),
        (None, []),
    ]


def test_repair_job_reports_all_malformed_payloads_and_returns_valid_records(
    spark, tables
):
    result = {
        row[:2]: row for row in malformed_payload_repair(spark, tables.folder).collect()
    }
    records = {(r.feed, r.id): r for r in tables.records}
    assert {
        key for key, r in records.items() if r.document is MALFORMED
    } <= result.keys()
    for key, row in result.items():
        original = records[key].document
        assert original is MALFORMED or isinstance(original, str)
        assert (row.outcome in ("recovered", "partial")) == (
            row.record_json is not None
        )
        if row.record_json is not None:
            assert read(parse(row.record_json), SHAPES[row.feed], strict=True).valid
        if (
            isinstance(original, str)
            and (decoded := read(parse(original), SHAPES[row.feed])).valid
        ):
            assert (
                read(parse(row.record_json), SHAPES[row.feed]).partial
                == decoded.partial
            )
    assert {row.outcome for row in result.values()} == {
        "recovered",
        "partial",
        "invalid",
        "unrepairable",
    }
