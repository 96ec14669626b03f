"""Brute-force reference implementations of the restaurant, menu, order and event jobs."""

import math
from collections import Counter
from decimal import Decimal

from tests.brute_force.reading import (
    ABSENT,
    MALFORMED,
    Number,
    FieldSpec,
    format_errors,
    parse,
    read,
    parse_field,
    validate_value,
)
from tests.brute_force.tables import FOOD, MENU, RESTAURANT, group_by_key

EXPORT_NAMES = {
    "number_of_seats": "seats",
    "employees": "staff",
    "position": "role",
    "zip_code": "postal_code",
}


def to_document(value):
    """Convert a typed value to its parsed JSON equivalent, omitting null fields."""
    if isinstance(value, dict):
        return {
            key: to_document(item) for key, item in value.items() if item is not None
        }
    if isinstance(value, list):
        return [to_document(item) for item in value]
    if isinstance(value, float):
        return Number(f"{Decimal(value):e}")
    return Number(str(value)) if isinstance(value, int) else value


def _group_by_outlet(records):
    return group_by_key(
        (r for r in records if r.outlet_id is not None), lambda r: r.outlet_id
    )


def _get_latest_valid_records(records):
    return {
        outlet_id: versions[-1]
        for outlet_id, versions in _group_by_outlet(
            r for r in records if r.reading.valid
        ).items()
    }


def _get_distinct_foods(tables):
    return {row.food_id: row for row in tables.rows("food_rows")}.values()


def _validate_value(value, schema):
    result = validate_value(ABSENT if value is None else value, FieldSpec(schema))
    return (None if result.valid else result.faults[0][1]), result.partial


def restaurant_ingest(tables):
    for r in tables.feed("restaurant_payloads"):
        yield r.id, r.outlet_id, r.reading.valid, r.reading.errors, *r.reading.values(
            *RESTAURANT
        )


def validate_list_root(tables):
    for r in tables.feed("staff_payloads"):
        employees = r.reading.partial if r.reading.valid else None
        yield r.id, r.outlet_id, r.reading.valid, r.reading.errors, employees


def export_output_aliases(tables):
    def flatten(value, path):
        if isinstance(value, dict | list):
            for key, item in (
                value.items() if isinstance(value, dict) else enumerate(value)
            ):
                yield from flatten(item, [*path, str(EXPORT_NAMES.get(key, key))])
        else:
            yield ".".join(path), (
                str(value).lower() if isinstance(value, bool) else str(value)
            )

    for r in tables.feed("restaurant_payloads"):
        if r.reading.valid:
            yield from ((r.id, *leaf) for leaf in flatten(r.reading.partial, []))


def restaurant_table_sync(tables):
    for outlet_id, r in _get_latest_valid_records(
        tables.feed("restaurant_payloads")
    ).items():
        name, address, seats, employees = r.reading.values(
            "name", "address", "number_of_seats", "employees"
        )
        for index, employee in enumerate(employees):
            yield outlet_id, index, r.id, name, address[
                "city"
            ], seats, *employee.values()


def outlet_catalog(tables):
    registered_ids = {row.outlet_id for row in tables.rows("outlets")}
    feeds = [tables.feed("restaurant_payloads"), tables.feed("menu_payloads")]
    grouped_feeds, (restaurants, menus) = [
        _group_by_outlet(feed) for feed in feeds
    ], map(_get_latest_valid_records, feeds)

    def get_status(records):
        valid_flags = [record.reading.valid for record in records]
        if not any(valid_flags):
            return "rejected" if valid_flags else "absent"
        return "current" if valid_flags[-1] else "stale"

    for outlet_id in registered_ids | set(grouped_feeds[0]) | set(grouped_feeds[1]):
        restaurant_details = menu_stats = None, None
        if outlet_id in restaurants:
            restaurant_details = restaurants[outlet_id].reading.values(
                "name", "website"
            )
        if outlet_id in menus:
            prices = [
                food["price"] for food in menus[outlet_id].reading.partial["foods"]
            ]
            menu_stats = len(prices), min(prices, default=None)
        yield outlet_id, outlet_id in registered_ids, *(
            get_status(groups[outlet_id]) for groups in grouped_feeds
        ), *restaurant_details, *menu_stats


def validate_typed_table(tables):
    for row in tables.rows("outlets"):
        columns = vars(row) | {"name": row.outlet_name, "owner": row.owner_contact}
        result = read(to_document(columns), RESTAURANT)
        name, owner, employees = result.values("name", "owner", "employees")
        other_values = result.values("number_of_seats", "delivery", "website")
        details = (
            name,
            owner and owner["email"],
            *other_values,
            employees and len(employees),
        )
        yield row.outlet_id, result.valid, result.errors, *details


def email_normalize(tables):
    for row in tables.rows("outlets"):
        contacts = [("owner", row.owner_contact)]
        contacts += [
            (f"employees.{i}", employee)
            for i, employee in enumerate(row.employees or [])
        ]
        for path, contact in contacts:
            if contact and contact["email"] is not None:
                error_code, email = _validate_value(contact["email"], "email")
                yield row.outlet_id, f"{path}.email", error_code is None, email


def url_normalize(tables):
    return [
        (row.outlet_id, *_validate_value(row.website, "url"))
        for row in tables.rows("outlets")
    ]


def price_decimal_check(tables):
    return [
        (row.food_id, *_validate_value(row.price, "money"))
        for row in _get_distinct_foods(tables)
    ]


def menu_ingest(tables):
    for r in tables.feed("menu_payloads"):
        yield r.id, r.outlet_id, r.reading.valid, r.reading.errors, *r.reading.values(
            *MENU
        )


def menu_assemble(tables):
    sorted_foods = sorted(
        _get_distinct_foods(tables),
        key=lambda f: (f.line_no is None, f.line_no or 0, f.food_id),
    )
    foods_by_outlet = _group_by_outlet(sorted_foods)
    for row in tables.rows("outlets"):
        if row.outlet_name is not None and row.outlet_location is not None:
            documents = [
                to_document(vars(f) | {"name": f.food_name})
                for f in foods_by_outlet[row.outlet_id]
            ]
            valid_foods = [
                result.partial for d in documents if (result := read(d, FOOD)).valid
            ]
            rejected_count = len(documents) - len(valid_foods)
            yield row.outlet_id, row.outlet_name, row.outlet_location, valid_foods, rejected_count


def menu_salvage(tables):
    for r in tables.feed("menu_payloads"):
        if all(path.startswith("foods.") for path, _ in r.reading.faults):
            output_index = 0
            for index, food in enumerate(r.reading.partial["foods"]):
                if errors := [
                    e for e in r.reading.faults if e[0].split(".")[1] == str(index)
                ]:
                    yield r.id, index, False, format_errors(errors), None, None, None
                else:
                    yield r.id, index, True, "", output_index, food["name"], food[
                        "price"
                    ]
                    output_index += 1


def stream_menu_upsert(tables):
    for outlet_id, r in _get_latest_valid_records(tables.feed("menu_payloads")).items():
        yield outlet_id, r.id, r.received_at, *r.reading.values(*MENU)


def event_contract_summary(tables):
    props_spec = FieldSpec(
        {"k": FieldSpec("int", (("gt", lambda k: k > 0), ("le", lambda k: k <= 90)))}
    )
    counts = Counter()
    for event in tables.rows("events"):
        errors = []
        if event.value is None or math.isnan(event.value) or event.value > 200:
            errors.append(("value", "missing" if event.value is None else "le"))
        document = ABSENT if event.props is None else parse(event.props)
        if document is MALFORMED:
            errors.append(("props", "json"))
        else:
            parse_field(document, props_spec, ("props",), errors)
        counts.update((event.event_type, *error) for error in errors)
    return [(*key, count) for key, count in counts.items()]


def order_document_check(tables):
    balances = {row.c_custkey: row.c_acctbal for row in tables.rows("customer")}
    lines_by_order = group_by_key(tables.rows("lineitem"), lambda line: line.l_orderkey)
    for order in tables.rows("orders"):
        lines, errors = lines_by_order[order.o_orderkey], set()
        if order.o_custkey not in balances:
            errors.add(("customer", "missing"))
        elif (balance := balances[order.o_custkey]) is None or not balance > 0:
            errors.add(("customer.c_acctbal", "missing" if balance is None else "gt"))
        if len(lines) < 2:
            errors.add(("lines", "min_items"))
        quantities = [line.l_quantity for line in lines]
        invalid_quantities = [q for q in quantities if q is None or not q <= 45]
        errors |= {
            ("lines.*.l_quantity", "missing" if q is None else "le")
            for q in invalid_quantities
        }
        dates = [order.o_orderdate, *(line.l_shipdate for line in lines)]
        if not errors and (None in dates or min(dates) < order.o_orderdate):
            errors.add(("$", "rule"))
        yield order.o_orderkey, len(lines), len(invalid_quantities), format_errors(
            errors
        ), not errors
