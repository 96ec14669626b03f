"""Data contracts for Spark tables and streams.

Define a contract with :mod:`rowgate.contracts` and apply it to JSON payloads, typed columns, CSV
lines or key/value rows. The output is typed records and validation errors with field paths.
"""

import sys

from pyspark import cloudpickle

from rowgate.functions.faults import fault_list, is_valid
from rowgate.operators.dump import dump, dump_json
from rowgate.operators.validate import validate_column, validate_json, validate_table
from rowgate.operators.verdicts import (
    InvalidRowError,
    accepted,
    fault_rows,
    fault_summary,
    publish_all_or_nothing,
    report,
    require_valid,
    store_verdicts,
)
from rowgate.sources.csv_lines import validate_csv
from rowgate.sources.files import validate_files
from rowgate.sources.scratch import scratch_scope
from rowgate.sources.store import Store

__all__ = [
    "InvalidRowError",
    "Store",
    "accepted",
    "dump",
    "dump_json",
    "fault_list",
    "fault_rows",
    "fault_summary",
    "is_valid",
    "publish_all_or_nothing",
    "report",
    "require_valid",
    "scratch_scope",
    "store_verdicts",
    "validate_column",
    "validate_csv",
    "validate_files",
    "validate_json",
    "validate_table",
]

# Pickle the helpers that run in Python workers by value, so executors don't need rowgate installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
