"""Content-based routing: determine which of several contracts a payload satisfies."""

from collections.abc import Mapping
from functools import lru_cache, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    map_keys,
    substring_index,
    transform,
    when,
)

from rowgate.contracts import Field, ListOf, Record, Type
from rowgate.functions import documents
from rowgate.functions.columns import all_of, let, with_optimizer_barrier, struct_of
from rowgate.operators.validate import validate_column

_CANDIDATES = "_rowgate_offers"
_FAILED = "_rowgate_failed"


def route(
    df: DataFrame, contracts: Mapping[str, Type], column: str = "payload"
) -> DataFrame:
    """Validate JSON text against each contract, parsing it only once.

    Adds one column named after each contract, holding the record or null; ``matches``, the number
    of satisfied contracts; and ``routed_to``, the name of the first match, ``unmatched`` or
    ``malformed``.

    The contracts are validated together as the fields of one record. A payload is checked only
    against contracts whose required keys it has, so most payloads are validated just once.
    """

    def build_candidates(document: Column) -> Column:
        def filter_by_keys(keys: Column) -> Column:
            may_match = {
                name: _may_match(contract, keys) for name, contract in contracts.items()
            }
            return struct_of(
                **{name: when(may_match[name], document) for name in contracts}
            )

        return when(
            isnotnull(document),
            let(map_keys(documents.members(document)), filter_by_keys),
        )

    combined_contract = _combine_contracts(tuple(contracts.items()))
    candidates_df = df.withColumn(
        _CANDIDATES,
        with_optimizer_barrier(let(documents.parse(col(column)), build_candidates)),
    )
    failed_contracts = transform(
        "faults.path", lambda path: substring_index(path, ".", 1)
    )
    validated_df = validate_column(
        candidates_df, combined_contract, _CANDIDATES, partial=True
    ).withColumn(_FAILED, failed_contracts)

    record = col("record")
    match_flags = {
        n: isnotnull(record[n]) & ~array_contains(_FAILED, n) for n in contracts
    }
    fallback_route = when(isnull(record), "malformed").otherwise("unmatched")
    new_columns = {
        name: when(is_match, record[name]) for name, is_match in match_flags.items()
    }
    new_columns["matches"] = reduce(
        add, (is_match.cast("int") for is_match in match_flags.values())
    )
    new_columns["routed_to"] = coalesce(
        *(when(match_flags[name], name) for name in contracts), fallback_route
    )
    return validated_df.withColumns(new_columns).select(*df.columns, *new_columns)


@lru_cache(maxsize=16)
def _combine_contracts(contracts: tuple[tuple[str, Type], ...]) -> Record:
    """Combine contracts into one record, cached so its validation plan is built only once."""
    return Record(
        "Routes", [Field(name, type_, default=None) for name, type_ in contracts]
    )


def _may_match(contract: Type, keys: Column) -> Column:
    """Return false if the top-level keys (null for non-objects) rule out the contract."""
    if isinstance(contract, ListOf):
        return isnull(keys)
    if not isinstance(contract, Record) or contract.before or contract.ignore_case:
        return lit(True)
    required_keys = [
        contract.keys_of(field) for field in contract.fields if field.is_required
    ]
    return all_of(arrays_overlap(keys, lit(aliases)) for aliases in required_keys)
