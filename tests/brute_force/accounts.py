"""Reference implementations of the account message jobs."""

import csv
import math
import re
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import combinations, groupby

from tests.brute_force.reading import (
    ABSENT,
    FieldSpec,
    ValidationResult,
    field_path,
    kind,
    lower,
    read,
    validate_value,
)
from tests.brute_force.tables import ACCOUNT, group_by_key
from tests.compare import JsonMatcher

SCALAR_FIELDS = list(ACCOUNT)[:6]
NEW_YEAR = datetime(2025, 1, 1)
HOUR = timedelta(hours=1)


def _group_by_account(messages):
    return group_by_key(
        (m for m in messages if m.account_id is not None), lambda m: m.account_id
    )


def _build_account_timelines(messages):
    return _group_by_account(sorted(messages, key=lambda m: (m.event_time, m.id)))


def _get_valid_messages(tables):
    return [message for message in tables.messages if message.reading.valid]


def _unknown(document):
    return (
        [key for key in document if key not in ACCOUNT]
        if isinstance(document, dict)
        else []
    )


def _count_rejected(messages):
    return sum(not message.reading.valid for message in messages)


def account_ingest(tables):
    for m in tables.messages:
        yield m.id, m.account_id, m.reading.valid, m.reading.errors, *m.reading.values(
            *ACCOUNT
        )


def account_csv_load(tables):
    cell_pattern = r'("([^"]|"")*"|[^",]*)'
    for line in tables.rows("account_csv_lines"):
        if not line.line_text:
            continue
        cells = []
        if re.fullmatch(f"{cell_pattern}(,{cell_pattern})*", line.line_text):
            cells = next(csv.reader([line.line_text]))
        if cells == list(ACCOUNT):
            continue
        result = ValidationResult(None, [("$", "csv")])
        if len(cells) == len(ACCOUNT):
            document = {
                name: text for name, text in zip(ACCOUNT, cells, strict=True) if text
            }
            if "favorite_numbers" in document:
                document["favorite_numbers"] = document["favorite_numbers"].split(";")
            result = read(document, ACCOUNT)
        yield line.line_id, line.file_name, result.errors, *result.values(*ACCOUNT)


def account_json_export(tables):
    return [(m.id, *m.reading.values(*ACCOUNT)) for m in _get_valid_messages(tables)]


def account_upsert(tables):
    for account_id, (*_, latest) in _build_account_timelines(
        _get_valid_messages(tables)
    ).items():
        yield account_id, latest.id, latest.event_time, *latest.reading.values(*ACCOUNT)


def account_history(tables):
    for account_id, messages in _build_account_timelines(
        _get_valid_messages(tables)
    ).items():
        runs = groupby(
            messages, lambda m: m.reading.values("username", "email", "is_active")
        )
        versions = [(state, list(run)) for state, run in runs]
        for version, (state, run) in enumerate(versions, 1):
            valid_to = (
                versions[version][1][0].event_time if version < len(versions) else None
            )
            yield account_id, version, *state, run[0].event_time, valid_to, len(run)


def duplicate_email_claims(tables):
    claims = []
    for account_id, messages in _build_account_timelines(
        _get_valid_messages(tables)
    ).items():
        email = messages[-1].reading.partial["email"]
        claimed_at = min(
            m.event_time for m in messages if m.reading.partial["email"] == email
        )
        claims.append((claimed_at, account_id, email))
    for email, email_claims in group_by_key(claims, lambda claim: claim[2]).items():
        if len(email_claims) > 1:
            for claimed_at, account_id, _ in email_claims:
                yield account_id, email, len(email_claims), claimed_at, min(
                    email_claims
                )[1]


def quarantine_replay(tables):
    repairs = {
        "username": lambda text: text.strip(" \n"),
        "email": lambda text: text.strip(" \n"),
        "balance": lambda text: text.replace("$", "").replace(",", ""),
        "height": lambda text: text.replace(",", "."),
    }
    for m in tables.messages:
        if not m.reading.valid:
            document = m.document
            if isinstance(document, dict):
                document = {
                    key: (
                        repairs[key](value)
                        if key in repairs and isinstance(value, str)
                        else value
                    )
                    for key, value in document.items()
                }
            replay_result = read(document, ACCOUNT)
            values = replay_result.values("username", "email", "height", "balance")
            yield m.id, m.reading.errors, replay_result.errors, replay_result.valid, *values


def extra_keys_forbid(tables):
    for m in tables.messages:
        extra_key_errors = [(key, "extra_key") for key in _unknown(m.document)]
        result = ValidationResult(None, m.reading.faults + extra_key_errors)
        yield m.id, result.valid, len(extra_key_errors), result.errors


def extra_keys_allow(tables):
    for m in _get_valid_messages(tables):
        for key in _unknown(m.document):
            value = m.document[key]
            text = value if isinstance(value, str) else None
            yield m.id, key, m.reading.partial["username"], kind(
                value
            ), text, JsonMatcher(value)


def keys_ignore_case(tables):
    for m in tables.messages:
        result = m.reading
        if isinstance(m.document, dict):
            key_counts = Counter(map(lower, m.document))
            ambiguous_keys = [name for name in ACCOUNT if key_counts[name] > 1]
            result = read(
                {lower(key): value for key, value in m.document.items()}, ACCOUNT
            )
            result.faults = [
                e for e in result.faults if e[0].split(".")[0] not in ambiguous_keys
            ]
            result.faults += [(name, "ambiguous_key") for name in ambiguous_keys]
        yield m.id, result.errors, *result.values(*SCALAR_FIELDS)


def producer_alias_choices(tables):
    producers = tables.producers
    for m in tables.messages:
        result, resolved_keys = m.reading, {}
        if isinstance(m.document, dict):
            aliases = getattr(producers.get(m.producer_id), "aliases", None) or []
            for name in ACCOUNT:
                keys = [
                    a["alias_key"] for a in aliases if a and a["field_name"] == name
                ] + [name]
                if present_keys := [key for key in keys if key in m.document]:
                    resolved_keys[name] = present_keys[0]
            result = read(
                {name: m.document[key] for name, key in resolved_keys.items()}, ACCOUNT
            )
        aliased_fields = ",".join(
            sorted(name for name, key in resolved_keys.items() if key != name)
        )
        yield m.id, aliased_fields, result.errors, *result.values(*SCALAR_FIELDS)


def producer_policy_validation(tables):
    producers = tables.producers
    for m in tables.messages:
        producer = producers.get(m.producer_id)
        strict = getattr(producer, "validation_mode", None) == "strict"
        policy = getattr(producer, "extra_policy", None)
        policy = policy if policy in ("forbid", "allow") else "ignore"
        result = read(m.document, ACCOUNT, strict)
        if policy == "forbid":
            result.faults += [(key, "extra_key") for key in _unknown(m.document)]
        extra_keys = (
            ",".join(sorted(_unknown(m.document)))
            if result.valid and policy == "allow"
            else None
        )
        mode = "strict" if strict else "lax"
        yield m.id, m.producer_id, mode, policy, result.valid, result.errors, extra_keys


def producer_day_gate(tables):
    producers = tables.producers
    for (producer_id, day), messages in group_by_key(
        tables.messages, lambda m: (m.producer_id, m.day)
    ).items():
        name = getattr(producers.get(producer_id), "producer_name", None)
        budget_pct = getattr(producers.get(producer_id), "reject_budget_pct", None)
        budget_pct = 10 if budget_pct is None else budget_pct
        total = len(messages)
        rejected = _count_rejected(messages)
        passed = 100 * rejected <= budget_pct * total
        gate_counts = (total - rejected, 0) if passed else (0, total - rejected)
        yield producer_id, day, name, budget_pct, total, rejected, rejected / total, passed, *gate_counts


def reject_spike_alerts(tables):
    daily_messages = group_by_key(tables.messages, lambda m: (m.producer_id, m.day))
    for (producer_id, day), messages in daily_messages.items():
        baseline = [
            m
            for lag in range(1, 8)
            for m in daily_messages.get((producer_id, day - timedelta(lag)), [])
        ]
        rejected = _count_rejected(messages)
        baseline_rejected = _count_rejected(baseline)
        is_spike = (
            rejected >= 3
            and len(baseline) > 0
            and rejected * len(baseline) > 2 * baseline_rejected * len(messages)
        )
        yield producer_id, day, len(messages), rejected, len(
            baseline
        ), baseline_rejected, is_spike


def reject_episodes(tables):
    for account_id, messages in _group_by_account(tables.messages).items():
        runs = [list(run) for _, run in groupby(messages, lambda m: m.reading.valid)]
        for run, next_run in zip(runs, [*runs[1:], None], strict=True):
            if not run[0].reading.valid:
                start, recovery = run[0].received_at, (None, None)
                if next_run:
                    recovery = next_run[0].id, (
                        next_run[0].received_at - start
                    ) // timedelta(seconds=1)
                yield account_id, run[0].id, start, len(run), *recovery


def error_cooccurrence(tables):
    message_errors = [
        sorted({f"{field_path(path)}:{code}" for path, code in m.reading.faults})
        for m in tables.messages
        if m.reading.faults
    ]
    label_counts = Counter(label for labels in message_errors for label in labels)
    pair_counts = Counter(
        pair for labels in message_errors for pair in combinations(labels, 2)
    )
    for (a, b), count in pair_counts.items():
        yield a, b, count, label_counts[a], label_counts[b], count * len(
            message_errors
        ) / (label_counts[a] * label_counts[b])


def coercion_audit(tables):
    native_types = {
        "int": ["integer"],
        "double": ["integer", "float"],
        "bool": ["boolean"],
    }
    attempted, coerced = Counter(), Counter()
    for m in tables.objects:
        values = [
            (n, ACCOUNT[n].shape, m.document.get(n))
            for n in ("age", "height", "is_active")
        ]
        if isinstance(m.document.get("favorite_numbers"), list):
            values += [
                ("favorite_numbers.*", "int", v) for v in m.document["favorite_numbers"]
            ]
        for path, data_type, value in values:
            if value is not None and kind(value) not in native_types[data_type]:
                attempted[m.producer_id, path, kind(value)] += 1
                coerced[m.producer_id, path, kind(value)] += validate_value(
                    value, FieldSpec(data_type)
                ).valid
    return [
        (*key, count, coerced[key], count - coerced[key])
        for key, count in attempted.items()
    ]


def constraint_pass_rates(tables):
    checks = [
        (name, code, predicate)
        for name, spec in ACCOUNT.items()
        for code, predicate in spec.checks
    ]
    checks.append(
        ("email", "email", lambda text: validate_value(text, FieldSpec("email")).valid)
    )

    def get_typed_value(message, name):
        data_type = "text" if name == "email" else ACCOUNT[name].shape
        return validate_value(message.document.get(name), FieldSpec(data_type)).partial

    for day, messages in group_by_key(tables.objects, lambda m: m.day).items():
        for name, code, predicate in checks:
            values = [
                value
                for m in messages
                if (value := get_typed_value(m, name)) is not None
            ]
            failed = sum(not predicate(value) for value in values)
            pass_rate = (len(values) - failed) / len(values) if values else None
            yield day, f"{name}:{code}", len(values), failed, pass_rate


def contract_change_impact(tables):
    min_length_check, _, pattern_check = ACCOUNT["username"].checks
    proposed_schema = ACCOUNT | {
        "username": FieldSpec(
            "text",
            (
                min_length_check,
                ("max_length", lambda text: len(text) <= 20),
                pattern_check,
            ),
        ),
        "age": replace(
            ACCOUNT["age"], checks=(("bounds", lambda age: 18 <= age <= 120),)
        ),
        "favorite_numbers": FieldSpec(["int"], default=[]),
    }

    def get_outcome_key(message):
        valid = read(message.document, proposed_schema).valid
        change = "still" if valid == message.reading.valid else "newly"
        return message.producer_id, f"{change}_{'valid' if valid else 'rejected'}"

    for key, messages in group_by_key(tables.messages, get_outcome_key).items():
        yield *key, len(messages), len(_group_by_account(messages)), min(
            m.id for m in messages
        )


def unknown_key_drift(tables):
    for producer_id, messages in group_by_key(
        tables.objects, lambda m: m.producer_id
    ).items():
        occurrences = [
            (key, m.received_at) for m in messages for key in _unknown(m.document)
        ]
        for key, group in group_by_key(
            occurrences, lambda occurrence: occurrence[0]
        ).items():
            first_seen, last_seen = group[0][1], group[-1][1]
            share = len(group) / sum(m.received_at >= first_seen for m in messages)
            is_new = first_seen > messages[0].received_at + 168 * HOUR
            yield producer_id, key, len(group), first_seen, last_seen, share, is_new


def _edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def alias_suggestions(tables):
    message_counts = Counter()
    valid_counts = Counter()
    for m in tables.objects:
        for name in ACCOUNT.keys() - m.document.keys():
            for key in _unknown(m.document):
                distance = _edit_distance(
                    *(re.sub("[_-]", "", lower(text)) for text in (key, name))
                )
                if distance <= 2:
                    candidate = m.producer_id, key, name, distance
                    message_counts[candidate] += 1
                    valid_counts[candidate] += validate_value(
                        m.document[key], ACCOUNT[name]
                    ).valid
    return [
        (*candidate, count, valid_counts[candidate])
        for candidate, count in message_counts.items()
    ]


def learned_field_bounds(tables):
    for name in ("age", "height", "balance"):
        values = [
            (m, float(m.reading.partial[name])) for m in _get_valid_messages(tables)
        ]
        training = sorted(value for m, value in values if m.received_at < NEW_YEAR)
        if training:
            q1, q3 = (
                training[math.ceil(len(training) * quantile) - 1]
                for quantile in (0.25, 0.75)
            )
            low, high = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
            for m, value in values:
                if m.received_at >= NEW_YEAR and not low <= value <= high:
                    yield m.id, name, value, low, high, "low" if value < low else "high"


def get_measure_values(tables):
    """Return the sorted input values for quantile estimation, keyed by measure."""
    values_by_measure = {}
    for name in ("age", "height", "balance", "username"):
        spec = FieldSpec(ACCOUNT[name].shape)
        results = (
            validate_value(m.document.get(name, ABSENT), spec) for m in tables.objects
        )
        values_by_measure[name] = [result.partial for result in results if result.valid]
    values_by_measure["username_length"] = map(len, values_by_measure.pop("username"))
    return {
        name: sorted(map(float, values)) for name, values in values_by_measure.items()
    }


def stream_account_ingest(tables):
    for m in tables.messages:
        sink = "accepted" if m.reading.valid else "quarantine"
        yield m.id, m.account_id, sink, m.reading.errors, *m.reading.values(
            *SCALAR_FIELDS
        )


def stream_error_windows(tables):
    def get_window_key(message):
        return (
            message.event_time.replace(minute=0, second=0, microsecond=0),
            message.producer_id,
        )

    for key, messages in group_by_key(tables.messages, get_window_key).items():
        on_time = [m for m in messages if m.received_at - m.event_time <= HOUR]
        rejected = _count_rejected(on_time)
        error_count = sum(len(m.reading.faults) for m in on_time)
        yield *key, len(on_time) - rejected, rejected, error_count, len(messages) - len(
            on_time
        )


def stream_stuck_accounts(tables):
    for account_id, messages in _build_account_timelines(tables.messages).items():
        streak, last_valid_id = [], None
        for m in messages:
            streak, last_valid_id = (
                ([], m.id) if m.reading.valid else ([*streak, m], last_valid_id)
            )
        if streak:
            yield account_id, len(streak), streak[0].event_time, last_valid_id, streak[
                -1
            ].reading.errors


def stream_reject_fix_match(tables):
    for key, messages in group_by_key(
        tables.messages, lambda m: (m.account_id, m.producer_id)
    ).items():
        for index, m in enumerate(messages):
            if m.account_id is not None and not m.reading.valid:
                resend = next(
                    (
                        candidate
                        for candidate in messages[index:]
                        if candidate.reading.valid
                    ),
                    None,
                )
                within_deadline = resend and resend.received_at - m.received_at <= HOUR
                yield m.id, *key, *(
                    (resend.id, resend.received_at) if within_deadline else (None, None)
                )
