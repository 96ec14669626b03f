"""Check that jobs with a SQL equivalent match the results from DuckDB."""

import duckdb
import pytest

from rowgate.jobs import menus, orders, outlets, settings
from rowgate.jobs.sql import orders as orders_sql
from rowgate.jobs.sql import outlets as outlets_sql
from rowgate.jobs.sql import settings as settings_sql
from rowgate.sources.tables import SCHEMAS
from tests.compare import assert_same_rows

STATEMENTS = {
    settings.settings_load: settings_sql.PROCESS_SETTINGS,
    settings.settings_load_prefixed: settings_sql.PRODUCTION_SETTINGS,
    settings.env_file_lines: settings_sql.FILE_LINES,
    settings.settings_layer_merge: settings_sql.EFFECTIVE_VARIABLES,
    settings.settings_invalid_periods: settings_sql.INVALID_PERIODS,
    outlets.email_normalize: outlets_sql.NORMALIZED_EMAILS,
    outlets.url_normalize: outlets_sql.NORMALIZED_WEBSITES,
    menus.menu_assemble: outlets_sql.ASSEMBLED_MENUS,
    orders.order_document_check: orders_sql.ORDER_VALIDATION_RESULTS,
}


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_equivalent_sql(spark, tables, job):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{tables.folder}/{table}.parquet'"
            )
        expected = conn.execute(STATEMENTS[job]).fetchall()
    assert_same_rows(job(spark, tables.folder), expected)
