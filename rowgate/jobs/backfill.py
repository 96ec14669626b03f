"""Resumable backfill that validates historical feed data one month at a time."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, size, trunc

from rowgate.functions.columns import alias_columns
from rowgate.functions.faults import is_valid
from rowgate.functions.times import Period, is_in_period
from rowgate.jobs import job
from rowgate.operators.validate import validate_json
from rowgate.operators.verdicts import store_verdicts, select_verdict_columns
from rowgate.sources.feeds import FEEDS, Feed, received_day
from rowgate.sources.scratch import new_scratch_path
from rowgate.sources.store import Store
from rowgate.sources.tables import read_table

LEDGER = "ledger"
_LEDGER_SCHEMA = """
    feed string, month_start date, run_no int,
    records bigint, accepted bigint, rejected bigint, faults bigint"""


@job
def backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Validate the months in ``[start, end)``, skipping those completed by earlier runs.

    Work is partitioned by feed and month. Each partition writes its accepted and quarantine tables
    to ``<output_dir>/<feed>/month=<day>`` and is complete once recorded in the feed's ledger.
    Interrupted partitions are reprocessed, overwriting any partial output. Returns the ledger.
    """
    if any(day is not None and day.day != 1 for day in (start, end)):
        raise ValueError(
            "a backfill covers whole months: start and end must be first days"
        )
    run_no = Store(spark, output_dir).start_run()
    ledgers = {feed: Store(spark, f"{output_dir}/{feed.table}") for feed in feeds}

    @inheritable_thread_target(spark)
    def backfill_feed(feed: Feed) -> None:
        for month in _list_months(
            read_table(spark, data_dir, feed.table), (start, end)
        ):
            if not ledgers[feed].has_batch(str(month)):
                _load_month(
                    feed.read(spark, data_dir), feed, month, ledgers[feed], run_no
                )

    # Feed sizes vary widely, so process feeds concurrently to improve cluster utilization.
    with ThreadPoolExecutor(len(FEEDS)) as pool:
        list(pool.map(backfill_feed, feeds))
    ledger_dfs = (
        store.read(LEDGER) for store in ledgers.values() if store.has_table(LEDGER)
    )
    empty_df = spark.createDataFrame([], _LEDGER_SCHEMA).limit(0)
    return reduce(DataFrame.unionByName, ledger_dfs, empty_df)


@job
def feed_backfill_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause_at: date = date(2025, 1, 1),
) -> DataFrame:
    """Backfill all feeds in two runs: the first stops at ``pause_at`` and the second resumes."""
    output_dir = output_dir or new_scratch_path(spark)
    backfill(spark, data_dir, output_dir, end=pause_at)
    return backfill(spark, data_dir, output_dir)


def _list_months(df: DataFrame, period: Period) -> list[date]:
    """Return the start dates of the period's months with records (few enough to collect safely)."""
    period_df = df.where(is_in_period(col("received_at"), period))
    months_df = period_df.select(trunc(received_day(), "month")).distinct()
    return sorted(row[0] for row in months_df.collect())


def _load_month(
    df: DataFrame, feed: Feed, month: date, ledger: Store, run_no: int
) -> None:
    next_month = (month + timedelta(days=31)).replace(day=1)
    in_month = is_in_period(col("received_at"), (month, next_month))
    validated_df = validate_json(df.where(in_month), feed.contract)
    month_store = Store(ledger.spark, f"{ledger.root}/month={month}")
    key_cols = [feed.id_column, "producer_id", "received_at"]
    stored_df = store_verdicts(
        month_store,
        feed.once(select_verdict_columns(validated_df, *key_cols)),
        key_cols,
    )
    ledger_entry_df = stored_df.select(
        *alias_columns(
            feed=lit(feed.table), month_start=lit(month), run_no=lit(run_no)
        ),
        count("*").alias("records"),
        count_if(is_valid()).alias("accepted"),
        count_if(~is_valid()).alias("rejected"),
        F.sum(size("faults")).alias("faults"),
    )
    with ledger.commit(batch=str(month)) as commit:
        commit.write(LEDGER, ledger_entry_df, append=True)
