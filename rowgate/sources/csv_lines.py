"""Validation of CSV text, one line per row.

Spark's CSV parser tolerates malformed quoting and guesses at cell values, so lines are split using
the RFC 4180 grammar instead. Every cell remains a string until the contract converts it.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from rowgate.contracts import ListOf, Record
from rowgate.functions.columns import with_optimizer_barrier, struct_of
from rowgate.functions.faults import ROOT_PATH, make_error
from rowgate.operators.validate import validate_column

_CELL = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CELLS = "_rowgate_cells"


def validate_csv(
    lines_df: DataFrame,
    contract: Record,
    column: str = "value",
    list_separator: str = ";",
) -> DataFrame:
    """Validate CSV lines whose cells follow the contract's field order.

    Empty lines and header lines, including repeated headers, are skipped. An empty cell is treated
    as a missing key. A line with malformed quoting or the wrong number of cells gets a single
    ``$:csv`` error.
    """
    cells = col(_CELLS)
    num_fields = len(contract.fields)
    header = lit([contract.keys_of(field)[0] for field in contract.fields])
    field_columns = {}
    for index, field in enumerate(contract.fields):
        cell = nullif(get(cells, index), lit(""))
        if isinstance(field.type, ListOf):
            cell = split(cell, re.escape(list_separator))
        field_columns[contract.keys_of(field)[0]] = cell

    parsed_df = (
        lines_df.where(col(column) != "")
        .withColumn(_CELLS, with_optimizer_barrier(split_cells(col(column))))
        .where(~cells.eqNullSafe(header))
        .withColumn(
            _CELLS, when(array_size(cells) == num_fields, struct_of(**field_columns))
        )
    )
    parse_errors = array(
        make_error(lit(ROOT_PATH), "csv", f"must be a CSV line of {num_fields} cells")
    )
    return (
        validate_column(parsed_df, contract, _CELLS)
        .withColumn(
            "faults", when(cells.isNull(), parse_errors).otherwise(col("faults"))
        )
        .drop(_CELLS)
    )


def split_cells(line: Column) -> Column:
    """Split a CSV line into unquoted cells, or return null if its quoting is malformed."""
    raw_cells = regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_CELL}),"))
    unquoted = transform(
        raw_cells,
        lambda cell: when(
            cell.startswith('"'),
            replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"')),
        ).otherwise(cell),
    )
    return when(line.rlike(rf"^{_CELL}(?:,{_CELL})*+\z"), unquoted)
