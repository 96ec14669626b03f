"""Handle validation results: quarantine invalid rows, or fail the job when one is found.

When a record is flattened into columns, a list or scalar becomes a single ``value`` column.
"""

import json
import re
from collections.abc import Collection, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    get,
    inline,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from rowgate.functions.columns import alias_columns, struct_of
from rowgate.functions.faults import error_counts, fault_list, is_valid
from rowgate.sources.store import Commit, Store

ACCEPTED = "accepted"
QUARANTINE = "quarantine"

_ERROR_PREFIX = "Invalid row: "


class InvalidRowError(ValueError):
    """Raised when an all-or-nothing load encounters an invalid row.

    Reports the row ID, path and code, but not the invalid value.
    """

    def __init__(self, row: str, path: str, code: str) -> None:
        super().__init__(f"row {row} has the fault {path}:{code}")
        self.row, self.path, self.code = row, path, code


def accepted(checked: DataFrame, *keep: str | Column) -> DataFrame:
    """Return the valid rows, with the record flattened into columns."""
    return _ensure_record_struct(checked).where(is_valid()).select(*keep, "record.*")


def fault_rows(checked: DataFrame, *keep: str | Column) -> DataFrame:
    """Explode faults into one row each, with ``path``, ``code`` and ``message``."""
    return checked.select(*keep, inline("faults"))


def fault_summary(checked: DataFrame, *group_by: str) -> DataFrame:
    """Count ``faults`` and affected ``records`` per group, ``field_path`` and ``code``."""
    return (
        checked.select(*group_by, inline(error_counts()))
        .groupBy(*group_by, "field_path", "code")
        .agg(*alias_columns(faults=F.sum("faults"), records=count("*")))
    )


def report(checked: DataFrame, *keep: str | Column) -> DataFrame:
    """Return every row with ``is_valid``, its faults as text in ``errors``, and its fields."""
    status_columns = alias_columns(is_valid=is_valid(), errors=fault_list())
    return _ensure_record_struct(checked).select(*keep, *status_columns, "record.*")


def select_verdict_columns(checked: DataFrame, *keep: str) -> DataFrame:
    """Select only what :func:`write_verdicts` stores, to avoid shuffling valid rows' payloads."""
    invalid_payload = when(~is_valid(), col("payload")).alias("payload")
    return checked.select(*keep, "record", "faults", invalid_payload)


def write_verdicts(
    commit: Commit,
    checked: DataFrame,
    keep: Sequence[str],
    evidence: Sequence[str] = ("payload",),
    append: Collection[str] = (),
) -> None:
    """Write valid rows to the ``accepted`` table and invalid rows to ``quarantine`` in one pass.

    Args:
        keep: the columns that identify a row, written to both tables.
        evidence: the raw input columns stored with the faults in the quarantine table.
        append: which of the two tables to append to instead of overwriting.
    """
    checked = _ensure_record_struct(checked)
    fields = checked.schema["record"].dataType.names
    if conflicts := set(fields) & {*keep, *evidence, "faults"}:
        raise ValueError(
            f"the tables use {sorted(conflicts)} themselves; read these keys by an alias"
        )
    commit.split(
        checked.select(*keep, "record.*", *evidence, "faults"),
        when(is_valid(), ACCEPTED).otherwise(QUARANTINE),
        {ACCEPTED: [*keep, *fields], QUARANTINE: [*keep, *evidence, "faults"]},
        append=append,
    )


def read_verdicts(store: Store, keep: Sequence[str]) -> DataFrame:
    """Read both :func:`write_verdicts` tables as validated rows, without the raw input columns."""
    accepted_df = store.read(ACCEPTED)
    quarantine_df = store.read(QUARANTINE)
    fields = [
        accepted_df[f"`{name}`"]
        for name in accepted_df.columns
        if name not in quarantine_df.columns
    ]
    empty_faults = array().cast(quarantine_df.schema["faults"].dataType)
    return accepted_df.select(
        *keep, *alias_columns(record=struct(*fields), faults=empty_faults)
    ).unionByName(quarantine_df.select(*keep, "faults"), allowMissingColumns=True)


def store_verdicts(
    store: Store,
    checked: DataFrame,
    keep: Sequence[str],
    evidence: Sequence[str] = ("payload",),
) -> DataFrame:
    """Overwrite a store's accepted and quarantine tables, then read back and return their rows."""
    with store.commit() as commit:
        write_verdicts(commit, checked, keep, evidence)
    return read_verdicts(store, keep)


def require_valid(checked: DataFrame, id_column: str) -> DataFrame:
    """Return the rows unchanged, failing the Spark job if an invalid row is evaluated.

    The check is a filter because Catalyst would prune an assertion in an unused column.
    """
    fault = get("faults", 0)
    details = struct_of(
        row=col(id_column).cast("string"), path=fault["path"], code=fault["code"]
    )
    details_json = to_json(details, {"ignoreNullFields": "false"})
    error_expr = raise_error(concat(lit(_ERROR_PREFIX), details_json))
    return checked.where(when(is_valid(), True).otherwise(error_expr))


def publish_all_or_nothing(
    store: Store, table: str, checked: DataFrame, id_column: str
) -> None:
    """Overwrite a table with the records, or raise :class:`InvalidRowError` and leave it unchanged.

    Validation and writing share one pass, so an invalid row aborts the load without reading the
    remaining rows.
    """
    records_df = require_valid(_ensure_record_struct(checked), id_column).select(
        id_column, "record.*"
    )
    try:
        store.replace(table, records_df)
    except (PySparkException, Py4JJavaError) as error:
        error_match = re.search(
            _ERROR_PREFIX + r'(\{"row":.*?"code":"\w+"\})', str(error)
        )
        if error_match is None:
            raise
        raise InvalidRowError(**json.loads(error_match[1])) from error


def _ensure_record_struct(checked: DataFrame) -> DataFrame:
    if isinstance(checked.schema["record"].dataType, StructType):
        return checked
    return checked.withColumn("record", struct_of(value=col("record")))
