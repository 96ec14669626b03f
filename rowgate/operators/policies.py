"""Per-row validation options, such as sender-specific aliases and extra-field policies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    coalesce,
    col,
    concat,
    create_map,
    flatten,
    get,
    isnotnull,
    lit,
    map_concat,
    map_filter,
    map_keys,
    transform,
    transform_values,
    when,
)

from rowgate.contracts import Record, Rewrite, problems
from rowgate.contracts.types import EXTRAS
from rowgate.functions import documents
from rowgate.functions.columns import let
from rowgate.functions.faults import make_error, is_valid
from rowgate.operators.validate import validate_json

_DOCUMENT = "_rowgate_document"


def validate_with_aliases(
    rows: DataFrame, contract: Record, aliases: Column, column: str = "payload"
) -> DataFrame:
    """Validate JSON text, giving each row's aliases precedence over the declared keys.

    ``aliases`` is an ``array<struct<field_name, alias_key>>`` in priority order. The first key
    present is used, regardless of its value. The result also includes ``sent_as``, a map from each
    supplied field to its matched key.
    """

    def resolve_keys(payload_keys: Column) -> Column:
        entries = []
        for field in contract.fields:
            field_aliases = _get_field_aliases(aliases, field.name)
            candidates = flatten(array(field_aliases, lit(contract.keys_of(field))))
            entries += [
                lit(field.name),
                get(array_intersect(candidates, payload_keys), 0),
            ]
        return map_filter(create_map(*entries), lambda _, key: isnotnull(key))

    def rename_to_field_names(members: Column) -> Column:
        renamed = transform_values("sent_as", lambda _, key: members[key])
        if contract.extra == "ignore":
            return renamed
        declared_keys = lit([*contract.field_names, *contract.known_keys])
        known_keys = array_compact(
            concat(declared_keys, coalesce(aliases["alias_key"], array()))
        )
        extras = map_filter(members, lambda key, _: ~array_contains(known_keys, key))
        return map_concat(renamed, extras)

    aliased_contract = contract.with_options(
        before=[*contract.before, Rewrite(rename_to_field_names)], key_prefix=""
    )
    for field in contract.fields:
        aliased_contract = aliased_contract.with_field(field.name, reads=field.name)
    rows = rows.withColumn(_DOCUMENT, documents.parse(col(column))).withColumn(
        "sent_as", let(map_keys(documents.members(col(_DOCUMENT))), resolve_keys)
    )
    return validate_json(rows, aliased_contract, _DOCUMENT).drop(_DOCUMENT)


def apply_extra_policy(validated: DataFrame, policy: Column) -> DataFrame:
    """Apply each row's ``policy`` to its undeclared top-level keys.

    The rows must have been validated with ``partial=True`` against a record with ``extra="allow"``.
    ``forbid`` reports each undeclared key as an error. Only ``allow`` retains ``record.extras``.
    """
    extras = col("record")[EXTRAS]
    code, message = problems.EXTRA_KEY.split(problems.SEPARATOR)
    extra_faults = transform(
        extras, lambda extra: make_error(extra["key"], code, message)
    )
    faults = coalesce(
        when(policy == "forbid", concat("faults", extra_faults)), "faults"
    )
    record = col("record").withField(EXTRAS, when(policy == "allow", extras))
    return validated.withColumn("faults", faults).withColumn(
        "record", when(is_valid(), record)
    )


def _get_field_aliases(aliases: Column, field_name: str) -> Column:
    field_aliases = F.filter(aliases, lambda alias: alias["field_name"] == field_name)
    return coalesce(field_aliases["alias_key"], array())
