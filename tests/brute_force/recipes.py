"""Brute-force reference implementations of the single-feature recipes."""

import hashlib
import math
import re
import unicodedata
from collections import Counter

from tests.brute_force import outlets, settings
from tests.brute_force.reading import (
    ABSENT,
    Number,
    FieldSpec,
    ValidationResult,
    kind,
    read,
    validate_value,
)
from tests.brute_force.tables import (
    ACCOUNT,
    EMPLOYEE,
    FOOD,
    OWNER,
    PROFILE,
    RESTAURANT,
    TEXT,
    group_by_key,
)
from tests.compare import AnyValueMatcher, JsonMatcher


def _build_result_row(key, reading, schema):
    values = [reading.partial if reading.valid else None]
    return (
        key,
        reading.valid,
        reading.errors,
        *(reading.values(*schema) if type(schema) is dict else values),
    )


def _validate_feed(tables, feed, schema, strict=False):
    return [
        _build_result_row(r.id, read(r.document, schema, strict), schema)
        for r in tables.feed(feed)
    ]


def _get_documents_by_id(tables, table_name):
    """Return a typed table's rows as documents, keyed and deduplicated by ID (first column)."""
    return {
        next(iter(vars(r).values())): outlets.to_document(vars(r))
        for r in tables.rows(table_name)
    }


def _table(tables, table_name, schema, **column_mapping):
    for key, row in _get_documents_by_id(tables, table_name).items():
        renamed = {
            name: row[source]
            for name, source in column_mapping.items()
            if source in row
        }
        yield _build_result_row(key, read(row | renamed, schema), schema)


def _validate_column(tables, table_name, path, schema, *checks):
    for key, value in _get_documents_by_id(tables, table_name).items():
        for name in path.split("."):
            value = ABSENT if value is ABSENT else value.get(name, ABSENT)
        yield _build_result_row(
            key, validate_value(value, FieldSpec(schema, checks)), schema
        )


def _get_valid_records(tables, feed):
    return [(r.id, r.reading.partial) for r in tables.feed(feed) if r.reading.valid]


def _select_fields(schema, *names):
    return {name: schema[name] for name in names}


def validate_table(tables):
    return _table(tables, "food_rows", FOOD, name="food_name")


def validate_payloads(tables):
    return _validate_feed(tables, "person_payloads", OWNER)


def validate_values(tables):
    return _validate_column(tables, "food_rows", "ingredients", ["text"])


def validate_with_dataclass(tables):
    schema = {
        "c_name": FieldSpec("text", (("min_length", len),)),
        "c_acctbal": FieldSpec("double", (("ge", lambda balance: balance >= 0),)),
        "c_nationkey": FieldSpec(
            "int", (("ge", lambda n: n >= 0), ("le", lambda n: n <= 24)), None
        ),
        "c_mktsegment": FieldSpec("text", default="UNKNOWN"),
    }
    return _table(tables, "customer", schema)


def kv_to_records(tables):
    schema = {
        "zone": TEXT,
        "workers": FieldSpec("int", (("gt", lambda count: count > 0),), 1),
        "log_level": FieldSpec("text", default="info"),
    }
    return [
        _build_result_row(deployment_id, read(file_vars | process_vars, schema), schema)
        for deployment_id, process_vars, file_vars in settings.layers(tables)
    ]


def kv_merge_layers(tables):
    for deployment_id, process_vars, file_vars in settings.layers(tables):
        for name in ("service_name", "auth_key", "my_api_key"):
            values = (
                process_vars.get(f"production_{name}"),
                process_vars.get(name),
                file_vars.get(name),
            )
            candidates = zip(values, ("production", "process", "file"), strict=True)
            yield from [
                (deployment_id, name, *candidate)
                for candidate in candidates
                if candidate[0] is not None
            ][:1]


def dump_records(tables):
    return [
        (key, *menu.values(), len(menu["foods"]))
        for key, menu in _get_valid_records(tables, "menu_payloads")
    ]


def dump_json(tables):
    return [
        (key, JsonMatcher(profile, True))
        for key, profile in _get_valid_records(tables, "user_payloads")
    ]


def dump_by_alias(tables):
    def apply_aliases(value):
        if isinstance(value, dict):
            return {
                outlets.EXPORT_NAMES.get(key, key): apply_aliases(item)
                for key, item in value.items()
            }
        return list(map(apply_aliases, value)) if isinstance(value, list) else value

    for key, restaurant in _get_valid_records(tables, "restaurant_payloads"):
        yield key, JsonMatcher(restaurant, True), JsonMatcher(
            apply_aliases(restaurant), True
        )


def quarantine_split(tables):
    return _validate_feed(tables, "staff_payloads", [EMPLOYEE])


def fail_fast(tables):
    return [
        (row.assignment_id, row.deployment_id, row.var_name)
        for row in tables.rows("env_vars")
    ]


def type_guard(tables):
    expected_types = "string object object array integer boolean string".split()
    for r in tables.feed("restaurant_payloads"):
        type_checks = [("$", "object", kind(r.document))]
        if isinstance(r.document, dict):
            actual_types = [kind(r.document.get(name, ABSENT)) for name in RESTAURANT]
            type_checks = zip(RESTAURANT, expected_types, actual_types, strict=True)
        yield from [(r.id, *check) for check in type_checks if check[1] != check[2]][:1]


def coerce_lax(tables):
    return _table(
        tables,
        "outlets",
        {"number_of_seats": FieldSpec("int"), "delivery": FieldSpec("bool")},
    )


def coerce_strict(tables):
    return _validate_feed(tables, "account_messages", ACCOUNT, strict=True)


def required_fields(tables):
    return _table(
        tables,
        "outlets",
        dict.fromkeys(["outlet_name", "outlet_location", "website"], TEXT),
    )


def default_constant(tables):
    schema = {
        "line_no": FieldSpec("int", default=0),
        "ingredients": FieldSpec(["text"], default=[]),
    }
    return _table(tables, "food_rows", schema)


def default_generated(tables):
    for p in tables.feed("person_payloads"):
        schema = {
            "id": FieldSpec("id", default=hashlib.md5(str(p.id).encode()).hexdigest())
        }
        yield _build_result_row(p.id, read(p.document, schema), schema)


def nullable_fields(tables):
    return _validate_feed(
        tables, "user_payloads", _select_fields(PROFILE, "name", "age")
    )


def fields_set(tables):
    valid_records = (u for u in tables.feed("user_payloads") if u.reading.valid)
    return Counter(
        ",".join(sorted(PROFILE.keys() & u.document.keys())) for u in valid_records
    ).items()


def computed_column(tables):
    for key, r in _get_valid_records(tables, "restaurant_payloads"):
        yield key, r["name"], r["number_of_seats"] / len(r["employees"])


def helper_column(tables):
    for key, menu in _get_valid_records(tables, "menu_payloads"):
        yield key, min(
            (food["price"] for food in menu["foods"]), default=None
        ), JsonMatcher(menu, True)


def alias_both(tables):
    for key, valid, errors, birth_year in _validate_feed(
        tables, "person_payloads", {"birth_year": FieldSpec("int")}
    ):
        aliased_json = JsonMatcher({"birth_year": birth_year}) if valid else None
        yield key, aliased_json, valid, errors.replace("birth_year", "born"), birth_year


def alias_input(tables):
    return _table(tables, "outlets", {"owner": FieldSpec(OWNER)}, owner="owner_contact")


def alias_output(tables):
    rows = _table(tables, "food_rows", _select_fields(FOOD, "price", "ingredients"))
    return [(key, *values) for key, valid, _, *values in rows if valid]


def alias_choices(tables):
    for u in tables.feed("user_payloads"):
        document = u.document
        if isinstance(document, dict):
            document = {
                "label": document[key]
                for key in ("name", "username")
                if key in document
            }
        yield _build_result_row(u.id, read(document, {"label": TEXT}), {"label": TEXT})


def keys_with_prefix(tables):
    schema = {"name": TEXT, "location": TEXT}
    return _table(
        tables, "outlets", schema, name="outlet_name", location="outlet_location"
    )


def extra_ignore(tables):
    return _validate_feed(
        tables, "staff_payloads", [_select_fields(EMPLOYEE, "name", "position")]
    )


def extra_forbid(tables):
    for u in tables.feed("user_payloads"):
        extra_keys = (
            u.document.keys() - PROFILE.keys() if isinstance(u.document, dict) else []
        )
        errors = u.reading.faults + [(key, "extra_key") for key in extra_keys]
        yield _build_result_row(
            u.id, ValidationResult(u.reading.partial, errors), PROFILE
        )


def extra_allow(tables):
    for p in tables.feed("person_payloads"):
        if p.reading.valid:
            extra_keys = sorted(p.document.keys() - OWNER.keys())
            yield p.id, p.document["name"], extra_keys, [
                kind(p.document[key]) for key in extra_keys
            ]


def check_pattern(tables):
    zip_code_check = ("pattern", lambda text: re.fullmatch("[0-9]{5}", text))
    return _validate_column(
        tables, "outlets", "address.zip_code", "text", zip_code_check
    )


def check_length(tables):
    max_length_check = ("max_length", lambda name: len(name) <= 24)
    return _validate_column(
        tables, "food_rows", "food_name", "text", ("min_length", len), max_length_check
    )


def check_bounds(tables):
    bounds = ("gt", lambda price: price > 0), ("le", lambda price: price <= 100)
    return _validate_column(tables, "food_rows", "price", "double", *bounds)


def check_positive(tables):
    return _validate_column(
        tables, "outlets", "number_of_seats", "int", ("gt", lambda seats: seats > 0)
    )


def check_decimal(tables):
    for row in tables.rows("customer"):
        balance = row.c_acctbal
        input_value = (
            ABSENT
            if balance is None
            else Number(repr(balance)) if math.isfinite(balance) else "?"
        )
        max_digits_check = ("decimal_digits", lambda amount: abs(amount) < 1000)
        yield _build_result_row(
            row.c_custkey,
            validate_value(input_value, FieldSpec("money", (max_digits_check,))),
            "money",
        )


def check_min_items(tables):
    min_items_check = ("min_items", lambda items: len(items) >= 2)
    return _validate_column(
        tables, "food_rows", "ingredients", ["text"], min_items_check
    )


def check_email(tables):
    return _validate_column(tables, "outlets", "owner_contact.email", "email")


def check_http_url(tables):
    for deployment_id, process_vars, file_vars in settings.layers(tables):
        for name, value in (file_vars | process_vars).items():
            if name in ("env1", "env2"):
                yield deployment_id, *_build_result_row(
                    name, validate_value(value, FieldSpec("url")), "url"
                )


def nested_record(tables):
    return _table(tables, "outlets", _select_fields(RESTAURANT, "address"))


def nested_record_list(tables):
    for key, row in _get_documents_by_id(tables, "outlets").items():
        yield from (
            (key, *error, AnyValueMatcher())
            for error in read(row, _select_fields(RESTAURANT, "employees")).faults
        )


def scalar_list(tables):
    return _validate_feed(tables, "user_payloads", _select_fields(PROFILE, "friends"))


def nest_children(tables):
    outlet_by_food = {row.food_id: row.outlet_id for row in tables.rows("food_rows")}
    rows = sorted(_table(tables, "food_rows", _select_fields(FOOD, "price")))
    prices = (
        {"food_id": key, "price": price} for key, valid, _, price in rows if valid
    )
    prices_by_outlet = group_by_key(
        prices, lambda price: outlet_by_food[price["food_id"]]
    )
    for row in tables.rows("outlets"):
        yield row.outlet_id, row.outlet_name, 0, 1, prices_by_outlet[row.outlet_id]


def field_rule(tables):
    name_spec = FieldSpec("text", (("rule", lambda text: " " in text),))
    return _validate_feed(tables, "staff_payloads", [EMPLOYEE | {"name": name_spec}])


def field_transform(tables):
    rows = _validate_column(tables, "food_rows", "food_name", "text")
    return [(*metadata, name and name.title()) for *metadata, name in rows]


def record_rule_before(tables):
    for u in tables.feed("user_payloads"):
        forbidden_keys = (
            isinstance(u.document, dict)
            and {"password", "card_number"} & u.document.keys()
        )
        yield _build_result_row(
            u.id,
            (
                ValidationResult(None, [("$", "forbidden_key")])
                if forbidden_keys
                else u.reading
            ),
            PROFILE,
        )


def record_rule_after(tables):
    schema = _select_fields(RESTAURANT, "owner", "employees")
    for key, valid, errors, owner, employees in _validate_feed(
        tables, "restaurant_payloads", schema
    ):
        if valid and len({person["email"] for person in [owner, *employees]}) <= len(
            employees
        ):
            valid, errors, owner, employees = False, "$:rule", None, None
        yield key, valid, errors, owner, employees


def min_age_rule(tables):
    schema = {
        "name": TEXT,
        "birth_year": FieldSpec("int", (("rule", lambda year: year <= 2006),)),
    }
    records = tables.feed("person_payloads")
    counts = Counter(
        (p.producer_id, *error)
        for p in records
        for error in read(p.document, schema).faults
    )
    return [(*key, count, count) for key, count in counts.items()]


def python_rule(tables):
    def strip_accents(name):
        decomposed = unicodedata.normalize("NFKD", name)
        return "".join(char for char in decomposed if unicodedata.combining(char) == 0)

    rows = _validate_column(
        tables,
        "food_rows",
        "food_name",
        "text",
        ("rule", lambda n: strip_accents(n).isascii()),
    )
    return [(*metadata, name and strip_accents(name)) for *metadata, name in rows]
