"""Reference implementations of the cross-feed jobs."""

from collections import Counter

from tests.brute_force.reading import (
    ABSENT,
    MALFORMED,
    FieldSpec,
    format_errors,
    field_path,
    kind,
    lower,
    read,
    parse_field,
)
from tests.brute_force.tables import (
    ACCOUNT,
    EMPLOYEE,
    MENU,
    OWNER,
    PARTNER_SHAPES,
    PROFILE,
    RESTAURANT,
    SHAPES,
    group_by_key,
)
from tests.compare import AnyValueMatcher, JsonMatcher


def _get_error_occurrences(tables):
    """Yield ``(record, (field path, code), count)`` per record and error type, in arrival order."""
    for r in tables.records:
        for error, count in Counter(
            (field_path(p), code) for p, code in r.reading.faults
        ).items():
            yield r, error, count


def _most_common(counts):
    return min(counts.items(), key=lambda item: (-item[1], item[0]), default=(None, 0))


def error_rows(tables):
    for r in tables.records:
        for path, code in r.reading.faults:
            yield r.feed, r.id, path, r.producer_id, code, AnyValueMatcher()


def error_summary(tables):
    for key, occurrences in group_by_key(
        _get_error_occurrences(tables),
        lambda row: (row[0].feed, row[0].producer_id, *row[1]),
    ).items():
        timestamps = [r.received_at for r, _, _ in occurrences]
        yield *key, sum(count for _, _, count in occurrences), len(occurrences), min(
            timestamps
        ), max(timestamps)


def error_examples(tables):
    for key, occurrences in group_by_key(
        _get_error_occurrences(tables), lambda row: (row[0].feed, *row[1])
    ).items():
        for rank, (r, _, count) in enumerate(occurrences[::-1][:3], 1):
            yield *key, rank, r.id, r.producer_id, r.received_at, count


def strict_readiness(tables):
    for key, records in group_by_key(
        tables.records, lambda r: (r.feed, r.producer_id)
    ).items():
        strict_results = [
            (r, read(r.document, SHAPES[r.feed], strict=True)) for r in records
        ]
        newly_rejected = [
            result
            for r, result in strict_results
            if r.reading.valid and not result.valid
        ]
        path_counts = Counter(
            path
            for failure in newly_rejected
            for path in {field_path(p) for p, _ in failure.faults}
        )
        valid_counts = sum(r.reading.valid for r in records), sum(
            result.valid for _, result in strict_results
        )
        yield *key, len(records), *valid_counts, len(newly_rejected), *_most_common(
            path_counts
        )


def feed_backfill_resume(tables):
    for (feed, month), records in group_by_key(
        tables.records, lambda r: (r.feed, r.day.replace(day=1))
    ).items():
        valid_count = sum(r.reading.valid for r in records)
        error_count = sum(len(r.reading.faults) for r in records)
        run_no = 1 if month.year < 2025 else 2
        yield feed, month, run_no, len(records), valid_count, len(
            records
        ) - valid_count, error_count


def mixed_feed_routing(tables):
    schemas = {
        "Restaurant": RESTAURANT,
        "Menu": MENU,
        "Account": ACCOUNT,
        "Owner": OWNER,
    }
    schemas |= {"Profile": PROFILE, "Staff": [EMPLOYEE]}
    for r in tables.records:
        matches = [
            name for name, schema in schemas.items() if read(r.document, schema).valid
        ]
        fallback = "malformed" if r.document is MALFORMED else "unmatched"
        yield r.feed, r.id, next(iter(matches), fallback), len(matches)


def payload_path_profile(tables):
    def walk(value, path):
        yield path, kind(value)
        if isinstance(value, dict):
            for key, member in value.items():
                yield from walk(member, f"{path}.{key}")
        elif isinstance(value, list):
            for item in value:
                yield from walk(item, f"{path}.*")

    occurrence_counts = Counter()
    record_counts = Counter()
    for r in tables.records:
        typed_paths = [(r.feed, *entry) for entry in walk(r.document, "$")]
        occurrence_counts.update(typed_paths)
        record_counts.update(set(typed_paths))
    return [
        (*key, count, record_counts[key]) for key, count in occurrence_counts.items()
    ]


def sensitive_key_redaction(tables):
    def redact(value, path, redacted_paths):
        if isinstance(value, list):
            return [
                redact(item, [*path, str(i)], redacted_paths)
                for i, item in enumerate(value)
            ]
        if not isinstance(value, dict):
            return value
        sensitive_keys = [
            key for key in value if lower(key) in ("password", "card_number")
        ]
        redacted_paths += [".".join([*path, key]) for key in sensitive_keys]
        return {
            k: redact(v, [*path, k], redacted_paths)
            for k, v in value.items()
            if k not in sensitive_keys
        }

    for r in tables.records:
        redacted_paths = []
        redacted_document = redact(r.document, [], redacted_paths)
        if r.document is MALFORMED or isinstance(r.document, str):
            yield r.feed, r.id, "withheld", None, None
        elif redacted_paths:
            yield r.feed, r.id, "redacted", ",".join(
                sorted(redacted_paths)
            ), JsonMatcher(redacted_document)


def contract_draft(tables):
    for feed in list(SHAPES)[:5]:
        objects = [
            r.document for r in tables.feed(feed) if isinstance(r.document, dict)
        ]
        members = (member for document in objects for member in document.items())
        for key, occurrences in group_by_key(members, lambda member: member[0]).items():
            if 100 * len(occurrences) >= 5 * len(objects):
                type_counts = Counter(kind(value) for _, value in occurrences)
                nullable = 100 * type_counts.pop("null", 0) >= 2 * len(occurrences)
                required = 100 * len(occurrences) >= 95 * len(objects)
                yield feed, key, len(occurrences), *_most_common(
                    type_counts
                ), required, nullable


def _get_draft_errors(document, fields):
    if not isinstance(document, dict):
        return [("$", "type")]
    scalar_types = {
        "string": "text",
        "integer": "int",
        "float": "double",
        "boolean": "bool",
    }
    errors = []
    for _, key, _, inferred_type, _, required, nullable in fields:
        value = document.get(key, ABSENT)
        if inferred_type in scalar_types or value is None or value is ABSENT:
            spec = FieldSpec(
                scalar_types.get(inferred_type),
                (),
                ABSENT if required else None,
                nullable,
            )
            parse_field(value, spec, (key,), errors)
        elif inferred_type not in (None, kind(value)):
            errors.append((key, "type"))
    return errors


def contract_draft_trial(tables):
    drafts = group_by_key(contract_draft(tables), lambda row: row[0])
    outcomes = [
        "both_valid",
        "only_declared_valid",
        "only_draft_valid",
        "both_rejected",
    ]
    comparisons = []
    for r in tables.records:
        if r.feed != "staff_payloads":
            draft_errors = {
                f"{path}:{code}"
                for path, code in _get_draft_errors(r.document, drafts[r.feed])
            }
            declared_errors = {
                f"{field_path(path)}:{code}" for path, code in r.reading.faults
            }
            labels = (
                set()
                if draft_errors and declared_errors
                else draft_errors | declared_errors
            )
            comparisons.append(
                (
                    r.feed,
                    outcomes[2 * bool(declared_errors) + bool(draft_errors)],
                    r.id,
                    labels,
                )
            )
    for key, rows in group_by_key(comparisons, lambda row: row[:2]).items():
        top_error = _most_common(Counter(label for row in rows for label in row[3]))
        yield *key, len(rows), min(row[2] for row in rows), *top_error


def contract_catalog_publish(tables):
    json_types = {
        "int": "integer",
        "double": "number",
        "money": "number",
        "bool": "boolean",
    }
    limits = {
        "account_messages": {
            "username": (3, 10),
            "age": (0, 120),
            "height": (0, None),
            "favorite_numbers": (1, None),
        },
        "user_payloads": {"age": (18, None), "height": (50, 300)},
        "restaurant_payloads": {"employees": (2, None), "number_of_seats": (0, None)},
    }
    limit_codes = {"gt", "ge", "le", "min_length", "max_length", "min_items"}

    def walk_schema(schema, values, prefix=""):
        field_specs = (
            {"*": FieldSpec(schema[0])} if isinstance(schema, list) else schema
        )
        for name, spec in field_specs.items():
            field_values = [
                item
                for value in values
                for item in (value if name == "*" else [value[name]])
            ]
            field_values = [item for item in field_values if item is not None]
            yield prefix + name, spec, len(field_values)
            if not isinstance(spec.shape, str):
                yield from walk_schema(spec.shape, field_values, f"{prefix}{name}.")

    for feed, schema in SHAPES.items():
        results = [r.reading for r in tables.feed(feed)]
        for path, spec, count in walk_schema(
            schema, [result.partial for result in results if result.valid]
        ):
            is_scalar = isinstance(spec.shape, str)
            json_type = (
                json_types.get(spec.shape, "string") if is_scalar else kind(spec.shape)
            )
            codes_per_record = [
                {c for p, c in result.faults if field_path(p) == path}
                for result in results
            ]
            bounds = limits.get(feed, {}).get(path, (None, None))
            counts = (
                count,
                sum(map(bool, codes_per_record)),
                sum(bool(codes & limit_codes) for codes in codes_per_record),
            )
            yield feed, path, json_type, spec.default is ABSENT, spec.nullable, *bounds, *counts


def _find_undeclared_paths(value, schema, prefix=""):
    """Recursively yield the paths of keys that are not declared in the schema."""
    if isinstance(value, list) and isinstance(schema, list):
        for index, item in enumerate(value):
            yield from _find_undeclared_paths(item, schema[0], f"{prefix}{index}.")
    elif isinstance(value, dict) and isinstance(schema, dict):
        for key, member in value.items():
            if key in schema:
                yield from _find_undeclared_paths(
                    member, schema[key].shape, f"{prefix}{key}."
                )
            else:
                yield prefix + key


def nested_extra_keys_forbid(tables):
    schemas = {
        "restaurant_payloads": RESTAURANT,
        "menu_payloads": MENU,
    } | PARTNER_SHAPES
    for source, schema in schemas.items():
        for r in tables.feed(source):
            extra_key_errors = [
                (path, "extra_key")
                for path in _find_undeclared_paths(r.document, schema)
            ]
            errors = r.reading.faults + extra_key_errors
            yield source, r.id, r.outlet_id, not errors, len(
                extra_key_errors
            ), format_errors(errors)


def extras_passthrough_export(tables):
    def deep_merge(raw, parsed):
        if isinstance(parsed, dict):
            return raw | {
                key: deep_merge(raw.get(key), value) for key, value in parsed.items()
            }
        return (
            list(map(deep_merge, raw, parsed)) if isinstance(parsed, list) else parsed
        )

    for source, schema in PARTNER_SHAPES.items():
        for r in tables.feed(source):
            if r.reading.valid:
                extra_paths = ",".join(
                    sorted(_find_undeclared_paths(r.document, schema))
                )
                document = JsonMatcher(deep_merge(r.document, r.reading.partial))
                yield source, r.id, r.reading.partial["name"], extra_paths, document


def account_table_migration(tables):
    for r in tables.messages:
        if r.reading.valid:
            errors = [("age", "ge")] * (r.reading.partial["age"] < 18)
            raw_weight = r.document.get("weight", ABSENT)
            weight = parse_field(
                raw_weight, FieldSpec("double", (), None, True), ("weight",), errors
            )
            extra_keys = ",".join(
                sorted(r.document.keys() - {*ACCOUNT, "name", "weight"})
            )
            values = [*r.reading.partial.values(), weight, extra_keys]
            yield r.id, not errors, format_errors(errors), *(
                [None] * 9 if errors else values
            )
