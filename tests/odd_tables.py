"""Generate small input tables covering the edge cases their schemas allow.

All names, addresses, credentials and corrupted payloads are synthetic test data.
"""

import copy
import json
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowgate.sources.tables import SCHEMAS
from tests.brute_force.reading import Number

NUMBERS = """
    0 -0 1 2 17 18 120 121 -5 0.0 -0.0 1.0 42.0 42.5 4e1 4.25E1 1e-2 125e-3 12.5000 0e999 1e400
    1e-400 1e999999999 1e-999999999 99999999.99 100000000 -99999999.999 9223372036854775807
    9223372036854775808 -9223372036854775808 -9223372036854775809 9223372036854775807.0
    9223372036854775808.0 92233720368547758.07e2 1.00000000000000000001e0 0.30000000000000004
    30.0000000000000000000000000000000000000000 30.0000000000000000000000000000000000000001
    123456789012345678901234567890123456789012345 2006 2007 300 301
""".split()
NUMERIC_TEXTS = [
    *NUMBERS,
    " 42 ",
    "+42",
    "042",
    "5.",
    ".5",
    "5.e1",
    "+.5E+1",
    "42\n",
    "\t42",
    "4 2",
    "1d",
    "0x1p3",
    ".",
    "NaN",
    "Infinity",
    "1,000",
    "1,75",
    "$4",
    "$1,000.505",
    "٤٢",
    "1_0",
    "e5",
    "-",
    "0" * 50 + "7",
]
EMAILS = [
    "a@b.example",
    "A.b+c@X-1.Example",
    "o'k{}@a.b.test",
    "a@b",
    "a..b@c.test",
    ".a@c.test",
    "a@-b.test",
    "a@b-.test",
    "a@b--c.test",
    "a@b.test.",
    "a@@b.test",
    " a@b.test",
    "a@b.test\n",
    "é@b.test",
    "a@\u212a.test",
    "a." * 5000 + "a@" + "b-b." * 5000 + "test",
]
URLS = [
    "http://a",
    "HTTPS://A.Test:0443/Path?Q#F",
    "http://a.test:443",
    "http://a.test:00080?x=1",
    "https://a.test:0#top",
    "http://a.test:65535//",
    "http://a.test:65536",
    "http://a.test:",
    "http://a.test:" + "9" * 400,
    "ftp://a.test",
    "http://",
    "http://a..test",
    "http://u@a.test",
    "http://a.test/a b",
    "http://a.test/\n",
    "http://a.test/é",
    "http://a.test/\u3000",
    "http\u017f://a",
]
WORDS = [
    "",
    " ",
    "ab",
    "abc",
    "abc\n",
    " abc ",
    "a_b_c_d_e_f",
    "née",
    "e\u0301e\u0301",
    "𝒜𝒜𝒜",
    "a\u203fb",
    "yes",
    "OFF",
    "T",
    " true",
    "vi d'ul-ROS 3rd",
    "ǆungla ßeta",
    "ΟΔΟΣ ΣΑΣ",
    "a\u00a0b",
    "a\tb",
    "ｆｕｌｌ\u3000ｗｉｄｔｈ",
    "ﬁne ﬂow",
    'say "1e5", \\ ok',
    "カa ナb",
    "A&B",
    "Al's Bar-9",
]
KEYS = [
    "password",
    "Password",
    "CARD_NUMBER",
    "card_number",
    "password_hint",
    "AGE",
    "Age",
    "ages",
    "e-mail",
    "EMAIL",
    "is active",
    "hei𝒜ht",
    "a.b",
    "a",
    "",
    "größe",
    "*",
    "years",
    "İs_active",
]
VALUES = [
    *map(Number, NUMBERS),
    *(NUMERIC_TEXTS + EMAILS + URLS + WORDS),
    *[
        None,
        True,
        False,
        [],
        {},
        [None],
        [[Number("1e2")]],
        {"b": {"password": {"password": 1}}},
    ]
    * 6,
    *[
        [{"Card_Number": None, "x": Number("1.50")}],
        [Number("1"), "2", Number("3.0"), "x", None],
    ]
    * 4,
]
FILE_LINES = [
    "",
    "  ",
    "# note",
    "  # note",
    "\t# note",
    "junk",
    "9A=1",
    "=1",
    "A B=1",
    "export",
    "A: 1",
    "export=1",
    "export =2",
    "  export  Zone = eu west  ",
    "exportA=1",
    "A= # x",
    "A=#x",
    "A=b#c #d",
    'A="b # c" d',
    "A='b\"c'",
    'A="open',
    "A='",
    "A=",
    'A=""',
    "A==b=",
    "A=\tb\t",
    "A=b\rc",
    "A=é\u2028x",
    "AUTH_KEY=made-up-1",
    "my_api_key='made-up-2'",
    "MY_AUTH_KEY=",
    "Service_Name=${zone}",
    "a_=1",
    "A=${B}/${b}",
    "B=${C}x",
    "C=${A}",
    "C=end",
    "B=$C${D}",
    "D=${D}",
    "D=$",
    "E=${D}{C}${9}",
    "a0=1",
]
VARIABLES = [
    "AUTH_KEY",
    "auth_key",
    "My_Api_Key",
    "MY_AUTH_KEY",
    "ENV1",
    "env2",
    "SERVICE_NAME",
    "url",
    "a",
    "PRODUCTION_AUTH_KEY",
    "production_my_api_key",
    "PRODUCTION_ENV2",
    "productionXenv1",
    "C",
    "AUTH_\u212aEY",
    "ZONE",
]


def to_json_text(value, rng):
    """Serialize a value to JSON with random whitespace and escapes, preserving number literals."""
    if isinstance(value, Number):
        return value.text
    separator = rng.choice([",", ", ", "\r\n,\t"])
    if isinstance(value, dict):
        return (
            "{"
            + separator.join(
                f"{to_json_text(k, rng)}:{to_json_text(v, rng)}"
                for k, v in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + separator.join(to_json_text(item, rng) for item in value) + " ]"
    text = json.dumps(value, ensure_ascii=rng.random() < 0.5)
    return (
        text.replace("s", "\\u0073")
        if isinstance(value, str) and rng.random() < 0.1
        else text
    )


class EdgeCaseTables:
    """Generate edge-case rows, with one method named after each input table."""

    def __init__(self, seed, size):
        self.rng, self.size = random.Random(seed), size
        self.pick = self.rng.choice

    def often(self, default, edge_cases, default_prob=0.85):
        return default if self.rng.random() < default_prob else self.pick(edge_cases)

    def instant(self):
        day = self.pick([-25, -24, -20, -12, -1, 0, 0, 3, 8, 9, 35])
        minutes = self.pick([-30, 0, 0, 10, 30, 60, 61])
        return datetime(2025, 1, 1) + timedelta(
            day, 60 * minutes, self.pick([0, 0, 999_999])
        )

    def mutated(self, value):
        """Apply one mutation at a random location in a document."""
        if not isinstance(value, dict | list) or not value or self.rng.random() < 0.08:
            use_numeric = type(value) in (int, float) and self.rng.random() < 0.7
            edge_cases = (
                [*map(Number, NUMBERS), *NUMERIC_TEXTS] if use_numeric else VALUES
            )
            return copy.deepcopy(self.pick(edge_cases))
        key = self.pick(list(value) if isinstance(value, dict) else range(len(value)))
        action = self.rng.random()
        if action < 0.1:
            del value[key]
        elif action < 0.2 and isinstance(value, dict):
            value[self.pick([key.upper(), key + "s", self.pick(KEYS)])] = value.pop(key)
        elif action < 0.4 and isinstance(value, dict):
            value[self.pick(KEYS)] = copy.deepcopy(self.pick(VALUES))
        else:
            value[key] = self.mutated(value[key])
        return value

    def payload(self, document):
        for _ in range(self.pick([0, 0, 1, 1, 1, 2, 4])):
            document = self.mutated(document)
        text = to_json_text(document, self.rng)
        edge_cases = [
            None,
            "",
            "null",
            "1e5",
            text[: len(text) // 2],
            text[:-1],
            json.dumps(text),
        ]
        edge_cases += [text + suffix for suffix in (" x", "]", ",1", text, " \n")]
        edge_cases += [
            text.replace('"', "'"),
            text[:-1] + "," + text[-1],
            "\ufeff" + text,
        ]
        for member in (
            '"a":1,"\\u0061":2',
            '"x":{"a":1,"a":1}',
            '"a":NaN',
            "1e5:1",
            '"a":01e5',
        ):
            edge_cases.append("{" + member + "," + text[1:])
        edge_cases.append(
            '{"deep":' + '[{"a":' * 60 + '{"password":1e2}' + "}]" * 60 + "," + text[1:]
        )
        return self.often(text, edge_cases, 0.9)

    def feed(self, count, make_document, with_outlet=False):
        for payload_id in range(count):
            row = (
                payload_id,
                self.pick([1, 1, 2, 3, 4, 5, 99]),
                self.instant(),
                self.payload(make_document()),
            )
            yield (
                (*row, self.pick([None, *range(self.size // 8)]))
                if with_outlet
                else row
            )

    def employee(self):
        return {
            "name": self.pick(WORDS),
            "position": "cook",
            "email": self.often("A@B.Test", EMAILS, 0.95),
        }

    def employees(self):
        return [self.employee() for _ in range(self.pick([0, 1, 2, 2, 2, 3, 12]))]

    def account_messages(self):
        def make_document():
            return {
                "username": self.often(self.pick(["ann", "bob"]), WORDS),
                "email": self.often(
                    self.pick(["a@b.test", "a@B.test", "A@b.test"]), EMAILS
                ),
                "age": self.often(self.rng.randint(28, 34), [1, 120]),
                "height": self.pick([1.7, 1.75, 2]),
                "is_active": self.often(True, [False, "no", 1, 0]),
                "balance": self.pick([10.5, 12, "11.25"]),
                "favorite_numbers": [1, 2],
            }

        for message_id, producer_id, received_at, payload in self.feed(
            6 * self.size, make_document
        ):
            account_id = self.often(
                self.rng.randrange(self.size // 2), [None, 7, 7, 7], 0.6
            )
            sent_at = self.pick(
                [None, received_at, received_at - timedelta(hours=1), self.instant()]
            )
            yield from [
                (message_id, account_id, producer_id, sent_at, received_at, payload)
            ] * self.often(1, [2, 3])

    def user_payloads(self):
        def make_document():
            user_id = self.rng.randrange(self.size // 3)
            friends = self.pick(
                [
                    [],
                    [user_id],
                    [0, user_id - 1],
                    [user_id - 1],
                    [user_id + 1, user_id - 3, user_id + 1],
                ]
            )
            optional = {"name": "Ann", "username": "ann", "friends": friends}
            optional |= {"age": self.pick([None, 18]), "height": self.pick([None, 50])}
            return {"id": user_id} | {
                k: v for k, v in optional.items() if self.rng.random() < 0.7
            }

        return self.feed(3 * self.size, make_document)

    def person_payloads(self):
        return self.feed(
            2 * self.size,
            lambda: self.employee() | {"birth_year": self.pick([2006, 2007])},
        )

    def restaurant(self):
        return {
            "name": self.often("Al's Bar-9", WORDS),
            "owner": {"name": "Al", "email": self.often("al@Bar.test", EMAILS)},
            "address": {
                "street": "1 Way",
                "city": "Town",
                "state": "QA",
                "zip_code": "00123",
            },
            "employees": self.employees(),
            "number_of_seats": 10,
            "delivery": self.pick([True, "off"]),
            "website": self.often("http://bar.test", URLS, 0.6),
        }

    def restaurant_payloads(self):
        return self.feed(2 * self.size, self.restaurant, with_outlet=True)

    def menu_payloads(self):
        def make_food():
            optional = self.pick(
                [
                    {},
                    {"ingredients": None},
                    {"ingredients": []},
                    {"ingredients": ["a", "a"]},
                ]
            )
            return {
                "name": "Soup",
                "price": self.often(self.pick([4.5, 3]), NUMERIC_TEXTS),
            } | optional

        def make_document():
            return {
                "name": "M",
                "location": "",
                "foods": [make_food() for _ in range(self.pick([0, 2, 3, 13]))],
            }

        return self.feed(2 * self.size, make_document, with_outlet=True)

    partner_restaurants, partner_menus = restaurant_payloads, menu_payloads

    def staff_payloads(self):
        return self.feed(self.size, self.employees, with_outlet=True)

    def producers(self):
        aliases = [
            None,
            ("age", None),
            (None, "a"),
            ("age", "years"),
            ("age", "ages"),
            ("nope", "a"),
        ]
        aliases += [
            ("email", "email"),
            ("email", "EMAIL"),
            ("height", "age"),
            ("age", "years"),
        ]
        yield 1, "one", "api", "lax", "allow", 75, aliases
        yield 2, "two", None, "strict", "forbid", 0, []
        yield 3, "three", "web", None, None, None, None
        yield 4, "four", "web", "STRICT", "Allow", 100, [("username", "USERNAME")]
        yield 5, "five", "web", "strict", "allow", 50, [("is_active", "is active")]

    def account_csv_lines(self):
        header = "username,email,age,height,is_active,balance,favorite_numbers"
        for line_id in range(2 * self.size):
            cells = [
                "007",
                "a@B.test",
                "30",
                "1.5",
                "",
                "1.50",
                self.pick(["1", "1; 2", "1;", ";"]),
            ]
            cells[self.rng.randrange(7)] = self.often("1", NUMERIC_TEXTS + WORDS, 0.3)
            quoted = [
                (
                    '"' + cell.replace('"', '""') + '"'
                    if set(cell) & set('",\n') or line_id % 3 == 0
                    else cell
                )
                for cell in cells
            ]
            line = ",".join(quoted)
            edge_cases = [
                None,
                "",
                " ",
                ",,,,,,",
                header,
                f'"{header[:8]}"{header[8:]}',
                header.upper(),
            ]
            edge_cases += [
                line + ",",
                line + '"',
                '"' + line,
                'a"b' + line,
                '"a"b' + line,
                line[:9],
            ]
            yield line_id, "accounts.csv", line_id + 1, self.often(
                line, edge_cases, 0.7
            )

    def outlets(self):
        seat_counts = [
            0.0,
            -0.0,
            2.5,
            1e-7,
            2.0**62,
            2.0**63,
            -(2.0**63),
            1e300,
            math.nan,
            math.inf,
            -math.inf,
        ]

        def inject_nulls(value):
            if self.rng.random() < 0.015:
                return None
            if isinstance(value, dict):
                return {key: inject_nulls(item) for key, item in value.items()}
            return (
                [inject_nulls(item) for item in value]
                if isinstance(value, list)
                else value
            )

        for outlet_id in range(3, self.size):
            name, owner, address, employees, _, _, website = self.restaurant().values()
            row = (
                name,
                "Way",
                owner,
                address,
                employees,
                self.often(10.0, seat_counts, 0.7),
            )
            yield outlet_id, *map(
                inject_nulls, (*row, self.often("Yes", WORDS), website)
            )

    def food_rows(self):
        for food_id, price in enumerate([None, *NUMERIC_TEXTS] * 3):
            menu_position = self.pick([None, *range(12)]), self.pick(
                [None, -1, 1, 1, 2]
            )
            ingredients = self.pick([None, [], ["", "a"], ["a", None]])
            row = (
                food_id,
                *menu_position,
                self.often("Soup", [None, ""]),
                price,
                ingredients,
            )
            yield from [row] * self.often(1, [2])

    def env_vars(self):
        for assignment_id in range(5 * self.size):
            entity_id = self.often(self.rng.randrange(self.size // 5), [3], 0.7)
            value = self.often(
                f"made-up-{assignment_id}", [None, None, "", "1", "${A} ${Zone}"], 0.6
            )
            row = assignment_id, entity_id, self.pick(VARIABLES), value, self.instant()
            yield from [row] * self.often(1, [2])

    def runtime_vars(self):
        list_values = [
            '["a", "a"]',
            "[]",
            '[1, "2", 3.0]',
            "[1, 2.5, null]",
            "null",
            "{}",
            "[1,",
            "",
        ]
        defaults = {
            "WORKERS": "4",
            "workers": " 8 ",
            "Timeout_Seconds": "1.5",
            "DEBUG": "on",
        }
        defaults |= {
            "ALLOWED_HOSTS": list_values[0],
            "allowed_hosts": "[]",
            "PORTS": list_values[2],
            "OTHER": "x",
        }
        for assignment_id in range(5 * self.size):
            name = self.pick(list(defaults))
            value = self.often(
                defaults[name], [None, '"4"', *list_values * 5, *NUMERIC_TEXTS], 0.8
            )
            row = (
                assignment_id,
                self.rng.randrange(self.size // 2),
                name,
                value,
                self.instant(),
            )
            yield from [row] * self.often(1, [2])

    def secret_files(self):
        names = [
            "MY_AUTH_KEY",
            "my_auth_key",
            "My_Api_Key",
            "service_name",
            "_TOKEN",
            ".env",
        ]
        texts = [None, "", " \t'made-up' # é\r\n", "two\nlines\n"]
        for file_id in range(3 * self.size):
            name = self.often(
                self.pick(names), ["..", "a b", "é", "x" * 101, ".x.crc", "a\n"]
            )
            text = self.often(f"made-up-{file_id}\n", texts, 0.5)
            yield file_id, self.rng.randrange(self.size + 20), name, text

    def env_files(self):
        for entity_id in range(5, self.size):
            lines = self.rng.choices(FILE_LINES, k=self.pick([1, 8, 30, 60]))
            text = self.pick(["\n", "\r\n", "\r\r\n"]).join(lines) + self.pick(
                ["", "\n", "\r"]
            )
            yield entity_id, self.instant(), self.often(text, [None, ""], 0.9)

    def events(self):
        for _ in range(self.size):
            value = self.pick([None, 1.0, 200.0, 200.5, math.nan, math.inf, -math.inf])
            props = self.payload({"k": self.pick([0, 1, 90, 91])})
            yield 1, self.instant(), 1, self.pick([None, "view", "View"]), value, props

    def customer(self):
        for key, balance in enumerate([None, math.nan, 0.0, -1.0, *[5.0] * 16]):
            yield key, self.often("Made Up", [None, ""]), self.pick(
                [None, 3, 25]
            ), balance, None

    def orders(self):
        for key in range(self.size):
            order_date = self.often(datetime(2024, 12, 7), [None, self.instant()])
            yield key, self.pick([None, *range(21)]), "O", 1.0, order_date, None

    def lineitem(self):
        for _ in range(3 * self.size):
            quantity = self.often(45.0, [None, math.nan, 45.5, -1.0], 0.9)
            order_key = self.rng.randrange(self.size + 5)
            row = (
                order_key,
                1,
                1,
                1,
                quantity,
                1.0,
                0.0,
                0.0,
                "N",
                "O",
                self.often(self.instant(), [None], 0.95),
            )
            yield from [row] * self.often(1, [2])


def write_table(folder, table, rows):
    """Write tuples as a Parquet input table. Parsing the schema requires an active SparkSession."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), f"{folder}/{table}.parquet")


def read_rows(folder, table):
    """Read an input table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    ]


def write_edge_case_tables(folder, seed=0, size=240):
    """Write every input table, with its rows in random order."""
    tables = EdgeCaseTables(seed, size)
    for table in SCHEMAS:
        rows = list(getattr(tables, table)())
        tables.rng.shuffle(rows)
        write_table(folder, table, rows)
