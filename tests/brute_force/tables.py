"""Input tables loaded as Python objects, and the record schemas of the feeds."""

import re
import unicodedata
from collections import defaultdict
from functools import cache
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.brute_force.reading import FieldSpec, parse, read


def _is_word_string(text):
    categories = [unicodedata.category(c) for c in text if c != "_"]
    return text != "" and all(c[0] in "LM" or c == "Nd" for c in categories)


TEXT = FieldSpec("text")
EMAIL = FieldSpec("email")
_POSITIVE = ("gt", lambda number: number > 0)
ACCOUNT = {
    "username": FieldSpec(
        "text",
        (
            ("min_length", lambda text: len(text) >= 3),
            ("max_length", lambda text: len(text) <= 10),
            ("pattern", _is_word_string),
        ),
    ),
    "email": EMAIL,
    "age": FieldSpec("int", (_POSITIVE, ("le", lambda age: age <= 120))),
    "height": FieldSpec("double", (_POSITIVE,)),
    "is_active": FieldSpec("bool", default=True),
    "balance": FieldSpec("money"),
    "favorite_numbers": FieldSpec(
        ["int"], (("min_items", lambda items: len(items) >= 1),)
    ),
}
PROFILE = {
    "id": FieldSpec("int"),
    "name": FieldSpec("text", default="John Doe"),
    "age": FieldSpec("int", (("ge", lambda age: age >= 18),), None, True),
    "height": FieldSpec(
        "int", (("ge", lambda cm: cm >= 50), ("le", lambda cm: cm <= 300)), None, True
    ),
    "friends": FieldSpec(["int"], default=[0]),
}
OWNER = {"name": TEXT, "email": EMAIL}
EMPLOYEE = {"name": TEXT, "position": TEXT, "email": EMAIL}
RESTAURANT = {
    "name": FieldSpec(
        "text", (("pattern", lambda name: re.fullmatch(r"[-A-Za-z0-9' ]+", name)),)
    ),
    "owner": FieldSpec(OWNER),
    "address": FieldSpec(dict.fromkeys(["street", "city", "state", "zip_code"], TEXT)),
    "employees": FieldSpec([EMPLOYEE], (("min_items", lambda items: len(items) >= 2),)),
    "number_of_seats": FieldSpec("int", (_POSITIVE,)),
    "delivery": FieldSpec("bool"),
    "website": FieldSpec("url"),
}
FOOD = {
    "name": TEXT,
    "price": FieldSpec("double"),
    "ingredients": FieldSpec(["text"], (), None, True),
}
MENU = {"name": TEXT, "location": TEXT, "foods": FieldSpec([FOOD])}

SHAPES = {
    "account_messages": ACCOUNT,
    "user_payloads": PROFILE,
    "person_payloads": OWNER,
    "restaurant_payloads": RESTAURANT,
    "menu_payloads": MENU,
    "staff_payloads": [EMPLOYEE],
}
PARTNER_SHAPES = {"partner_restaurants": RESTAURANT, "partner_menus": MENU}


@cache
def _read_rows(folder, table):
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    ]


@cache
def _load_feed_records(folder, feed):
    records = {}
    for row in _read_rows(folder, feed):
        row.feed, row.id = feed, next(iter(vars(row).values()))
        row.document = parse(row.payload)
        row.reading = read(row.document, (SHAPES | PARTNER_SHAPES)[feed])
        row.day = row.received_at.date()
        row.event_time = getattr(row, "sent_at", None) or row.received_at
        records[row.id] = row
    return sorted(records.values(), key=lambda row: (row.received_at, row.id))


class Tables:
    """Provides access to the Parquet input tables in a directory."""

    def __init__(self, folder):
        self.folder = str(folder)

    def rows(self, table):
        return _read_rows(self.folder, table)

    def feed(self, feed):
        """Return deduplicated feed records in arrival order, parsed and validated in lax mode."""
        return _load_feed_records(self.folder, feed)

    @property
    def records(self):
        return [record for feed in SHAPES for record in self.feed(feed)]

    @property
    def messages(self):
        return self.feed("account_messages")

    @property
    def objects(self):
        return [
            message for message in self.messages if isinstance(message.document, dict)
        ]

    @property
    def producers(self):
        return {producer.producer_id: producer for producer in self.rows("producers")}


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups
