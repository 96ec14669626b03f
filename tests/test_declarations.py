"""Tests for building contracts from dataclasses and JSON Schema."""

import json
from dataclasses import dataclass, field
from decimal import Decimal
from typing import Annotated
from uuid import uuid4

import pytest
from pyspark.sql.functions import avg, uuid

from rowgate import is_valid, validate_json
from rowgate.contracts import (
    EMAIL,
    INTEGER,
    Field,
    Money,
    declare,
    from_annotation,
    from_dataclass,
    from_json_schema,
    gt,
    to_json_schema,
)
from rowgate.jobs.discovery import contract_draft, load_draft
from rowgate.records import PROFILE
from rowgate.sources.feeds import FEEDS, OBJECT_FEEDS
from tests.samples import read_json


@dataclass
class Contact:
    email: Annotated[str, EMAIL] = field(metadata={"alias": "mail"})


@dataclass
class Invoice:
    total: Annotated[Decimal, Money(6, 2), gt(0)]
    payers: list[Contact | None] = field(metadata={"min_items": 1})
    office: Contact = field(default_factory=lambda: Contact("desk@shop.example"))
    note: str | None = field(default=None, metadata={"max_length": 3})


def test_from_dataclass_applies_types_defaults_and_constraints(spark):
    valid_payload = '{"total":"5","payers":[{"mail":"a@B.test"},null]}'
    expected_invoice = {
        "total": Decimal(5),
        "payers": [{"email": "a@b.test"}, None],
        "office": {"email": "desk@shop.example"},
        "note": None,
    }
    assert read_json(
        spark,
        from_dataclass(Invoice),
        valid_payload,
        '{"total":0,"payers":[],"note":"long"}',
    ) == [
        (expected_invoice, ""),
        (None, "note:max_length,payers:min_items,total:gt"),
    ]


def test_from_annotation_builds_contract_for_supported_types_only(spark):
    assert read_json(spark, from_annotation(list[int]), '[1,"2"]') == [([1, 2], "")]
    with pytest.raises(TypeError, match="annotation"):
        from_annotation(dict[str, int])


def test_nondeterministic_default_requires_spark_default_factory(spark):
    @dataclass
    class PythonDefault:
        code: str = field(default_factory=lambda: uuid4().hex)

    @dataclass
    class SparkDefault:
        code: str = field(
            default_factory=lambda: uuid4().hex, metadata={"default_factory": uuid}
        )

    with pytest.raises(TypeError, match="changes from call to call"):
        from_dataclass(PythonDefault)
    first, second = read_json(spark, from_dataclass(SparkDefault), "{}", "{}")
    assert first != second


def test_to_json_schema_exports_record_contract():
    assert to_json_schema(PROFILE) == {
        "title": "Profile",
        "type": "object",
        "properties": {
            "id": {"type": "integer"},
            "name": {"type": "string", "default": "John Doe"},
            "age": {"type": ["integer", "null"], "minimum": 18, "default": None},
            "height": {
                "type": ["integer", "null"],
                "minimum": 50,
                "maximum": 300,
                "default": None,
            },
            "friends": {"type": "array", "items": {"type": "integer"}, "default": [0]},
        },
        "required": ["id"],
    }


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.table)
def test_contract_round_trips_through_json_schema(spark, odd_tables, feed):
    loaded = from_json_schema(json.loads(json.dumps(to_json_schema(feed.contract))))
    validated_df = validate_json(
        feed.validated(spark, odd_tables.folder), loaded, prefix="loaded_"
    )
    assert validated_df.where(
        "NOT (record <=> loaded_record) OR faults != loaded_faults"
    ).isEmpty()


def test_from_json_schema_rejects_unsupported_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        from_json_schema({"type": "object", "properties": {"a": {"oneOf": []}}})


def test_draft_contracts_load_and_accept_most_feed_records(
    spark, sample_tables, tmp_path
):
    contract_draft(spark, sample_tables.folder, str(tmp_path))
    for feed in OBJECT_FEEDS:
        draft = load_draft(spark, str(tmp_path), feed.table)
        validated_df = feed.validated(spark, sample_tables.folder, draft)
        assert validated_df.select(avg(is_valid().cast("int"))).first()[0] > 0.75


def test_field_declaration_used_as_default_enforces_bounds(spark):
    @dataclass
    class Person:
        height: int | None = declare(None, ge=50, le=300)
        age: int = Field("age", INTEGER.where(gt(0)), default=30)

    assert Person().height is None
    assert read_json(
        spark, from_dataclass(Person), "{}", '{"height": 20, "age": 0}'
    ) == [
        ({"height": None, "age": 30}, ""),
        (None, "age:gt,height:ge"),
    ]
    with pytest.raises(TypeError, match="at_least"):
        declare(1, at_least=0)
