"""Tests for JSON parsing, including malformed and adversarial input."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rowgate.contracts import RAW, Field, Record
from rowgate.functions import documents
from rowgate.functions.marks import MAX_LAYER_DEPTH, MARKER
from rowgate.jobs import get_all_jobs
from rowgate.records import ACCOUNT
from rowgate.sources.feeds import FEEDS
from tests.brute_force import reading
from tests.compare import JsonMatcher, assert_same_rows, collect_rows
from tests.odd_tables import write_table
from tests.samples import account, at, create_payload_df, read_json

OPEN_ACCOUNT = ACCOUNT.with_options(extra="allow")

_NUMBERS = st.from_regex(
    r"-?[0-9]{1,42}(\.[0-9]{1,42})?([eE][+-]?[0-9]{1,3})?", fullmatch=True
)
_STRINGS = st.builds(
    lambda prefix, suffix, ensure_ascii: json.dumps(
        prefix + suffix, ensure_ascii=ensure_ascii
    ),
    st.sampled_from(["", "", "", MARKER, *(MARKER + letter for letter in "nskd")]),
    st.text('a1en"\\[]{},: é\n' + MARKER, max_size=4),
    st.booleans(),
)
_DOCUMENTS = st.recursive(
    _NUMBERS | _STRINGS | st.sampled_from(["null", "true", "7", "0.5", '"𝒜"']),
    lambda children: st.one_of(
        st.lists(children, max_size=3).map(lambda items: f"[{','.join(items)}]"),
        st.lists(st.tuples(_STRINGS, children).map(": ".join), max_size=3).map(
            lambda members: "{" + " ,".join(members) + "}"
        ),
    ),
)


@st.composite
def _corrupted_documents(draw):
    text = draw(_DOCUMENTS)
    position = draw(st.integers(0, len(text)))
    insertion = draw(st.sampled_from(["", "", *'[]{},:"\\e.-0 ']))
    return text[:position] + insertion + text[position + draw(st.integers(0, 1)) :]


@settings(
    max_examples=20,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(texts=st.lists(_corrupted_documents(), min_size=40, max_size=40))
def test_parse_matches_python_on_validity_type_and_exact_value(spark, texts):
    df = create_payload_df(spark, texts)
    df = df.select("id", documents.parse(df.payload).alias("parsed"))
    expected = [
        (
            (n, None, None)
            if value is reading.MALFORMED
            else (n, reading.kind(value), JsonMatcher(value))
        )
        for n, value in enumerate(map(reading.parse, texts))
    ]
    result_df = df.select(
        "id", documents.kind(df.parsed), documents.serialize(df.parsed)
    )
    assert_same_rows(result_df, expected)


def with_member(member):
    return f"{account()[:-1]},{member}}}"


def build_nested_json(depth, inner_json):
    pairs, remainder = divmod(depth, 2)
    return (
        '{"[":[0,' * pairs
        + "[" * remainder
        + inner_json
        + "]" * remainder
        + "]}" * pairs
    )


def test_deeply_nested_json_is_validated_and_preserved(spark):
    depths = [
        *range(MAX_LAYER_DEPTH - 4, MAX_LAYER_DEPTH + 2),
        2 * MAX_LAYER_DEPTH - 2,
        501,
        5000,
        50_001,
    ]
    inner_json = f'[1e999,"{MARKER}n1",{{"{MARKER}":[]}}]'
    values = [
        f"[{build_nested_json(depth, inner_json)},{build_nested_json(depth, '1')}]"
        for depth in depths
    ]
    results = read_json(
        spark, OPEN_ACCOUNT, *(with_member(f'"x":{value}') for value in values)
    )
    assert [record["extras"][0]["text"] for record, _ in results] == values

    malformed = [
        '{"a":1,"a":2}',
        "[1,]",
        "{[]:1}",
        "[}",
        "1[]",
        "[] 1",
        "[",
        "]",
        '"',
        "NaN",
        "'a'",
    ]
    texts = [
        with_member(f'"x":{build_nested_json(depth, text)}')
        for depth in depths[:-1]
        for text in malformed
    ]
    assert {errors for _, errors in read_json(spark, ACCOUNT, *texts, "[" * 9000)} == {
        "$:json"
    }


def test_payload_cannot_inject_internal_markers(spark):
    injections = [
        {"age": f"{MARKER}n30"},
        {"age": f"3{MARKER}n0"},
        {"height": f"{MARKER}n0x1p3"},
    ]
    injections += [{"username": f"{MARKER}sabc"}, {"username": f"{MARKER}nabc"}]
    escaped = [account(**overrides) for overrides in injections]
    texts = escaped + [
        json.dumps(json.loads(text), ensure_ascii=False) for text in escaped
    ]
    for strict, code in {False: "parse", True: "type"}.items():
        expected = [
            f"age:{code}",
            f"age:{code}",
            f"height:{code}",
            *["username:pattern"] * 2,
        ]
        results = read_json(spark, ACCOUNT, *texts, strict=strict)
        assert [errors for _, errors in results] == expected * 2


def test_raw_values_are_preserved(spark):
    values = [f'"{MARKER}n1"', f'[1e5,"{MARKER}s"]', "1e5"]
    results = read_json(
        spark, Record("Any", [Field("x", RAW)]), *(f'{{"x":{v}}}' for v in values)
    )
    assert [record["x"] for record, _ in results] == [f"{MARKER}n1", *values[1:]]


def test_keys_differing_only_in_unpaired_surrogates_are_distinct(spark):
    high, other_high, low, pair = (
        json.dumps(chr(n))[1:-1] for n in (0xD800, 0xD801, 0xDC00, 0x1D49C)
    )
    distinct_keys = f'"{high}":"{pair}{low}","{other_high}":"","?":""'
    duplicate_keys = f'"{high}":1,"{high.replace("d", "D")}":2'
    (record, _), (_, errors) = read_json(
        spark, OPEN_ACCOUNT, *map(with_member, [distinct_keys, duplicate_keys])
    )
    assert sorted(extra["key"] + extra["text"] for extra in record["extras"]) == [
        "?",
        "?",
        "?𝒜?",
    ]
    assert errors == "$:json"


def test_jobs_handle_members_exceeding_spark_parser_limits(spark, tmp_path):
    long_key = "k" * 60_000
    long_value = "s" * 21_000_000
    secret = '{"password":"made-up"}'
    members = [
        f'"x":{build_nested_json(5000, secret)}',
        f'"{long_key}":{secret}',
        f'"x":"{long_value}"',
    ]
    members.append(f'"{long_key}":1,"{long_key}":1')
    for feed in FEEDS:
        write_table(tmp_path, feed.table, [])
    messages = [
        (n, 1, 1, None, at(0), with_member(member)) for n, member in enumerate(members)
    ]
    write_table(tmp_path, "account_messages", messages)

    def run_job(job_name, *columns):
        return sorted(
            collect_rows(
                get_all_jobs()[job_name](spark, str(tmp_path)).select(*columns)
            )
        )

    deep_path = "x" + ".[.1" * 2500 + ".password"
    assert run_job("account_ingest", "errors") == [("",), ("",), ("",), ("$:json",)]
    assert run_job("extra_keys_allow", "message_id", "extra_key", "value_json") == [
        (0, "x", build_nested_json(5000, secret)),
        (1, long_key, secret),
        (2, "x", f'"{long_value}"'),
    ]
    removed_paths = run_job("sensitive_key_redaction", "record_id", "removed_paths")
    assert removed_paths == [(0, deep_path), (1, f"{long_key}.password"), (3, None)]
    assert set(run_job("payload_path_profile", "json_path", "kind", "records")) >= {
        ("$", "object", 3),
        ("$.x", "string", 1),
        (f"$.{long_key}.password", "string", 1),
        (f"$.{deep_path.replace('1', '*')}", "string", 1),
    }


def test_large_values_are_validated_without_truncation(spark):
    texts = [
        account(favorite_numbers=[*range(100_000), "x"]),
        account(age=[{f"key{n}": n} for n in range(20_000)]),
        account(balance="1." + "0" * 50_000 + "1"),
        account(username="a\\" * 200_000),
    ]
    assert [errors for _, errors in read_json(spark, ACCOUNT, *texts)] == [
        "favorite_numbers.100000:parse",
        "age:type",
        "balance:decimal_places",
        "username:max_length",
    ]
