"""Sample inputs for unit tests. All names and addresses are synthetic."""

import json
from datetime import datetime, timedelta

from rowgate import fault_list, validate_json
from tests.compare import collect_rows

ACCOUNT = {
    "username": "ann",
    "email": "ann@mail.example",
    "age": 30,
    "height": 1.7,
    "balance": 10.5,
    "favorite_numbers": [1],
}


def account(**overrides):
    """Return the valid sample account as JSON, with the given field overrides applied."""
    return json.dumps(ACCOUNT | overrides)


def at(minutes):
    """Return the timestamp ``minutes`` after the start of 2025."""
    return datetime(2025, 1, 1) + timedelta(minutes=minutes)


def message(message_id, received_minute, valid=True, account_id=1, sent=None):
    """Build an ``account_messages`` row."""
    sent_at = None if sent is None else at(sent)
    return (
        message_id,
        account_id,
        1,
        sent_at,
        at(received_minute),
        account(age=30 if valid else 0),
    )


def create_payload_df(spark, payloads):
    """Create a DataFrame of JSON payloads with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(payloads)), "id bigint, payload string")


def outcomes(validated_df):
    """Collect ``(record, errors)`` for each validated row, ordered by ``id``."""
    return collect_rows(validated_df.orderBy("id").select("record", fault_list()))


def read_json(spark, contract, *payloads, **options):
    """Validate JSON payloads against the contract and return ``(record, errors)`` for each."""
    return outcomes(
        validate_json(create_payload_df(spark, payloads), contract, **options)
    )
