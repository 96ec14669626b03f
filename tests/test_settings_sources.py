"""Tests for loading settings from files and directories on disk. All credentials are fake."""

from rowgate import report
from rowgate.contracts import BOOLEAN, INTEGER, TEXT, Field, Json, ListOf, Record
from rowgate.jobs.settings import settings_folder_import
from rowgate.operators.settings import SettingsLayers
from rowgate.sources.variables import (
    parse_file_assignments,
    read_settings_files,
    parse_secret_assignments,
)
from tests.compare import assert_output_schema, assert_same_rows

SERVER = Record(
    "Server",
    [
        Field("name", TEXT),
        Field("debug", BOOLEAN, default=False),
        Field("ports", Json(ListOf(INTEGER)), default=[80]),
        Field("token", TEXT),
    ],
    key_prefix="APP_",
)


def write_files(root, files, encoding="utf-8"):
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content.encode(encoding))


def test_import_includes_hidden_and_underscore_prefixed_files(spark, tmp_path):
    files = {
        "1/.env": "B=1\njunk\nA=é\nb=2",
        "1/secrets/_TOKEN": " made-up\n",
        "2/.env": "",
    }
    write_files(tmp_path, files | {"2/secrets/.x.crc": "", "other/notes": "?"})
    imported_df = settings_folder_import(spark, str(tmp_path))
    assert_output_schema(imported_df, "settings_folder_import")
    assert_same_rows(
        imported_df.selectExpr("* EXCEPT (variables)", "map_from_entries(variables)"),
        [
            (1, ".env", 17, {"a": "é", "b": "2"}),
            (1, "secrets/_TOKEN", 9, {"_token": "made-up"}),
            (2, ".env", 0, {}),
            (2, "secrets/.x.crc", 0, {".x.crc": ""}),
            (None, "notes", 1, None),
        ],
    )


def test_file_and_secret_layers_merge_into_typed_record(spark, tmp_path):
    files = {
        "files/east/.env": "APP_NAME='Café'\r\napp_debug=yes\nAPP_PORTS=[1, 2] # both",
        "files/west/.env": "APP_NAME=west\nAPP_TOKEN=from-file",
        "files/north/.env": "APP_PORTS=[1,",
        "secrets/east/APP_TOKEN": "made-up-token\n",
        "secrets/west/app_token": "hidden",
    }
    write_files(tmp_path, files, "latin-1")
    layers = SettingsLayers(
        "folder_name",
        file=parse_file_assignments(
            read_settings_files(spark, f"{tmp_path}/files", "ISO-8859-1")
        ),
        secret=parse_secret_assignments(
            read_settings_files(spark, f"{tmp_path}/secrets")
        ),
    )
    assert_same_rows(
        report(layers.load(SERVER), "folder_name"),
        [
            ("east", True, "", "Café", True, [1, 2], "made-up-token"),
            ("west", True, "", "west", False, [80], "from-file"),
            (
                "north",
                False,
                "name:missing,ports:json,token:missing",
                None,
                None,
                None,
                None,
            ),
        ],
    )
