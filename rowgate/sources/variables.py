"""Sources of a deployment's variables: process environment, settings file and secrets.

Each is normalized to *assignments*, the input of :class:`rowgate.operators.settings.SettingsLayers`:
a lowercase ``var_name``, a ``var_value``, and a ``position``, where later positions take precedence.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    posexplode,
    regexp_extract,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from rowgate.functions.columns import let, alias_columns, struct_of
from rowgate.functions.text import ascii_lower
from rowgate.sources.folders import Location
from rowgate.sources.task_files import expand_rows, list_folder, open_file

NAME_PATTERN = "[A-Za-z_][A-Za-z0-9_]*+"

_ASSIGNMENT_PREFIX = rf"^ *+(?:export ++)?({NAME_PATTERN}) *+="
_ASSIGNMENT = rf"""{_ASSIGNMENT_PREFIX} *+(?:"[^"]*+"|'[^']*+'|(?!["']))"""
_QUOTED_VALUE = rf"""(?s){_ASSIGNMENT_PREFIX} *+(["'])(.*?)\2"""
_BARE_VALUE = rf"(?s){_ASSIGNMENT_PREFIX}(.*?)(?: #|\z)"
_BLANK_OR_COMMENT = r"^ *+(?:#|\z)"
_FOLDERS_PER_TASK = 2000
_FILES_SCHEMA = "folder_name string, file_path string, file_name string, size_bytes long, file_text string"


def read_settings_files(
    spark: SparkSession, root: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read every file in the subfolders of ``root``, including hidden files.

    Returns one row per file: ``folder_name`` (the immediate subfolder of the root), ``file_path``
    (relative to that subfolder), ``file_name``, ``size_bytes`` and ``file_text``. Undecodable bytes
    are replaced with U+FFFD. Spark's built-in readers skip names that start with a dot or an
    underscore, so tasks list and read the folders directly.
    """
    root = Location(spark, root).qualified()
    folder_names = [name for name, is_file in list_folder(root) if not is_file]
    num_partitions = max(
        spark.sparkContext.defaultParallelism, len(folder_names) // _FOLDERS_PER_TASK
    )
    folders_df = spark.createDataFrame(
        pa.table({"folder_name": pa.array(folder_names, pa.string())})
    )

    def read_folder(folder_name: str) -> Iterator[dict]:
        for path, is_file in list_folder(f"{root}/{folder_name}", recursive=True):
            if is_file:
                with open_file(f"{root}/{folder_name}/{path}") as file:
                    content = file.read()
                yield {
                    "folder_name": folder_name,
                    "file_path": path,
                    "file_name": path.rpartition("/")[2],
                    "size_bytes": len(content),
                    "file_text": content.decode(encoding, errors="replace"),
                }

    return expand_rows(
        folders_df.repartition(num_partitions), read_folder, _FILES_SCHEMA
    )


def parse_secret_assignments(
    files_df: DataFrame, position: str = "file_name"
) -> DataFrame:
    """Parse container-mounted secrets: the file name is the variable and its content the value.

    A null ``file_text`` means the file was unreadable, so it assigns nothing.
    """
    return files_df.withColumns(
        {
            "var_name": when(isnotnull("file_text"), ascii_lower(col("file_name"))),
            "var_value": btrim("file_text", lit(" \t\r\n")),
            "position": col(position),
        }
    )


def parse_file_assignments(files_df: DataFrame, column: str = "file_text") -> DataFrame:
    """Explode each settings file into one row per line, using the line number as its position.

    Name and value are null unless the line is an assignment; ``is_junk`` flags any other line that
    is neither blank nor a comment. A null or empty file still produces one row, so its identifying
    columns are not lost.
    """
    line = col("line")
    is_malformed = ~line.rlike(_ASSIGNMENT) & ~line.rlike(_BLANK_OR_COMMENT)
    id_cols = [name for name in files_df.columns if name != column]
    return files_df.select(
        *id_cols, posexplode(_split_lines(col(column))).alias("index", "line")
    ).select(
        *id_cols,
        *alias_columns(
            **_parse_assignment(line), position=col("index") + 1, is_junk=is_malformed
        ),
    )


def parse_file_variables(text: Column) -> Column:
    """Return each variable's last assignment in a file as ``(var_name, var_value)``, sorted by name."""

    def parse_line(line: Column, index: Column) -> Column:
        name, value = _parse_assignment(line).values()
        return struct_of(var_name=name, age=-index, var_value=value)

    def keep_latest(entries: Column) -> Column:
        def is_first_for_name(entry: Column, index: Column) -> Column:
            return ~entry["var_name"].eqNullSafe(get(entries, index - 1)["var_name"])

        return transform(
            F.filter(entries, is_first_for_name), lambda entry: entry.dropFields("age")
        )

    # Null names sort first, so they always match the preceding (null) name and are filtered out.
    return let(sort_array(transform(_split_lines(text), parse_line)), keep_latest)


def get_process_assignments(log_df: DataFrame) -> DataFrame:
    """Convert a variable log to assignments. A null value unsets the variable."""
    return log_df.withColumns(
        {
            "var_name": ascii_lower(col("var_name")),
            "position": struct("set_at", "assignment_id"),
        }
    )


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), r"\r?\n|\r\z")


def _parse_assignment(line: Column) -> dict[str, Column]:
    """Extract ``var_name`` and ``var_value`` from a line; both are null unless it is an assignment."""
    is_assignment = line.rlike(_ASSIGNMENT)
    value = when(
        line.rlike(_QUOTED_VALUE), regexp_extract(line, _QUOTED_VALUE, 3)
    ).otherwise(trim(regexp_extract(line, _BARE_VALUE, 2)))
    return {
        "var_name": when(
            is_assignment, ascii_lower(regexp_extract(line, _ASSIGNMENT_PREFIX, 1))
        ),
        "var_value": when(is_assignment, value),
    }
