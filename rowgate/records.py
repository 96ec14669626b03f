"""Data contracts for the records sent by the service's producers."""

from dataclasses import dataclass, field

from rowgate.contracts import (
    BOOLEAN,
    DOUBLE,
    EMAIL,
    INTEGER,
    POSITIVE_INTEGER,
    TEXT,
    URL,
    Field,
    ListOf,
    Money,
    Record,
    declare,
    from_dataclass,
    gt,
    le,
    max_length,
    min_items,
    min_length,
    pattern,
)

USERNAME = TEXT.where(min_length(3), max_length(10), pattern(r"^[\p{L}\p{M}\p{Nd}_]+$"))

ACCOUNT = Record(
    "Account",
    [
        Field("username", USERNAME),
        Field("email", EMAIL),
        Field("age", INTEGER.where(gt(0), le(120))),
        Field("height", DOUBLE.where(gt(0))),
        Field("is_active", BOOLEAN, default=True),
        Field("balance", Money(digits=10, places=2)),
        Field("favorite_numbers", ListOf(INTEGER).where(min_items(1))),
    ],
)


@dataclass
class Profile:
    """Application-side user profile model, with no dependency on Spark."""

    id: int
    name: str = "John Doe"
    age: int | None = field(default=None, metadata={"ge": 18})
    height: int | None = declare(None, ge=50, le=300)
    friends: list[int] = field(default_factory=lambda: [0])


PROFILE = from_dataclass(Profile)

OWNER = Record("Owner", [Field("name", TEXT), Field("email", EMAIL)])

ADDRESS = Record(
    "Address", [Field(name, TEXT) for name in ("street", "city", "state", "zip_code")]
)

EMPLOYEE = Record(
    "Employee", [Field("name", TEXT), Field("position", TEXT), Field("email", EMAIL)]
)

STAFF = ListOf(EMPLOYEE)

RESTAURANT = Record(
    "Restaurant",
    [
        Field("name", TEXT.where(pattern(r"^[A-Za-z0-9' -]+$"))),
        Field("owner", OWNER),
        Field("address", ADDRESS),
        Field("employees", STAFF.where(min_items(2))),
        Field("number_of_seats", POSITIVE_INTEGER),
        Field("delivery", BOOLEAN),
        Field("website", URL),
    ],
)

FOOD = Record(
    "Food",
    [
        Field("name", TEXT),
        Field("price", DOUBLE),
        Field("ingredients", ListOf(TEXT), nullable=True, default=None),
    ],
)

MENU = Record(
    "Menu", [Field("name", TEXT), Field("location", TEXT), Field("foods", ListOf(FOOD))]
)
