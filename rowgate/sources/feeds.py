"""JSON payload feeds and their contracts: six from the service and two from partners."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from rowgate import records
from rowgate.contracts import Record, Type
from rowgate.functions import documents
from rowgate.operators.validate import validate_json
from rowgate.sources.tables import read_table, repartition_if_small

DOCUMENT_KEY = ("payload_id", "outlet_id")
ARRIVAL_ORDER = ("received_at", "payload_id")


@dataclass(frozen=True)
class Feed:
    """A table of payloads. If ``redelivers`` is set, rows with the same id are exact duplicates."""

    table: str
    contract: Type
    id_column: str = "payload_id"
    redelivers: bool = False

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the raw rows, including duplicates."""
        return repartition_if_small(read_table(spark, data_dir, self.table))

    def validated(
        self,
        spark: SparkSession,
        data_dir: str,
        contract: Type | None = None,
        **options: Any
    ) -> DataFrame:
        """Validate all rows, including duplicates, against ``contract`` (default: the feed's)."""
        return validate_json(
            self.read(spark, data_dir), contract or self.contract, **options
        )

    def once(self, df: DataFrame) -> DataFrame:
        """Deduplicate redelivered rows. ``df`` must still contain the record id.

        This causes a shuffle, so jobs call it late: after filtering, and after validation has
        replaced the payload with the few columns they need.
        """
        return df.distinct() if self.redelivers else df


ACCOUNTS = Feed("account_messages", records.ACCOUNT, "message_id", redelivers=True)
USERS = Feed("user_payloads", records.PROFILE)
PEOPLE = Feed("person_payloads", records.OWNER)
RESTAURANTS = Feed("restaurant_payloads", records.RESTAURANT)
MENUS = Feed("menu_payloads", records.MENU)
STAFF_LISTS = Feed("staff_payloads", records.STAFF)
PARTNER_RESTAURANTS = Feed("partner_restaurants", records.RESTAURANT)
PARTNER_MENUS = Feed("partner_menus", records.MENU)

PARTNER_FEEDS = (PARTNER_RESTAURANTS, PARTNER_MENUS)
FEEDS = (ACCOUNTS, USERS, PEOPLE, RESTAURANTS, MENUS, STAFF_LISTS)
OBJECT_FEEDS = tuple(feed for feed in FEEDS if isinstance(feed.contract, Record))


def union_feed_results(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[Feed, DataFrame], DataFrame],
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Apply ``transform`` to each feed, deduplicate redelivered rows, and union the results.

    ``transform`` receives a feed and its DataFrame, with the id column renamed to ``record_id``,
    and must preserve that column. A ``feed`` column with the table name is prepended to its result.
    """

    def process_feed(feed: Feed) -> DataFrame:
        df = feed.read(spark, data_dir).withColumnRenamed(feed.id_column, "record_id")
        return feed.once(transform(feed, df)).select(lit(feed.table).alias("feed"), "*")

    return reduce(DataFrame.unionByName, map(process_feed, feeds))


def read_all_payloads(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Union feeds as ``feed``, ``record_id``, ``producer_id`` and ``payload``, keeping duplicates."""
    feed_dfs = (
        feed.read(spark, data_dir)
        .select(lit(feed.table), feed.id_column, "producer_id", "payload")
        .toDF("feed", "record_id", "producer_id", "payload")
        for feed in feeds
    )
    return reduce(DataFrame.unionByName, feed_dfs)


def with_document(df: DataFrame) -> DataFrame:
    """Add the parsed payload as a ``document`` column, for jobs that use it more than once."""
    return df.withColumn("document", documents.parse(col("payload")))


def received_day() -> Column:
    """Return the date on which a record was received."""
    return col("received_at").cast("date").alias("received_day")


def event_time() -> Column:
    """Return an account message's event time: ``sent_at``, falling back to ``received_at``."""
    return coalesce("sent_at", "received_at").alias("event_time")
