"""Streaming jobs for account messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    max_by,
    size,
    struct,
    when,
)

from rowgate.functions.faults import fault_list, is_valid
from rowgate.functions.times import start_of_hour, hours
from rowgate.jobs.accounts import EVENT_ORDER, MESSAGE_KEY
from rowgate.operators.groups import (
    max_aggregate,
    least,
    with_group_aggregates,
    deduplicate_within_batches,
)
from rowgate.operators.merging import MergedTable
from rowgate.operators.ordered import Ordered
from rowgate.operators.validate import validate_json
from rowgate.operators.verdicts import (
    ACCEPTED,
    QUARANTINE,
    read_verdicts,
    report,
    select_verdict_columns,
    write_verdicts,
)
from rowgate.records import ACCOUNT
from rowgate.sources.feeds import ACCOUNTS, event_time
from rowgate.sources.scratch import materialize
from rowgate.streaming.job import StreamJob


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered messages by ``message_id``.

    Duplicates can arrive arbitrarily late, so no watermark is set and the state store retains every
    message ID (but no other columns). Use the RocksDB state store to keep this state on disk.
    """
    return deduplicate_within_batches(messages_df, "message_id").dropDuplicates(
        ["message_id"]
    )


class AccountIngest(StreamJob):
    """Write each incoming account message exactly once to the accepted or quarantine table."""

    table = ACCOUNTS.table

    def transform(self, df: DataFrame) -> DataFrame:
        return deduplicate_messages(
            select_verdict_columns(validate_json(df, ACCOUNT), *MESSAGE_KEY)
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        with self.store.commit(batch_id) as commit:
            write_verdicts(commit, df, MESSAGE_KEY, append=[ACCEPTED, QUARANTINE])

    def result(self) -> DataFrame:
        sink = when(is_valid(), ACCEPTED).otherwise(QUARANTINE).alias("sink")
        return report(read_verdicts(self.store, MESSAGE_KEY), *MESSAGE_KEY, sink).drop(
            "is_valid"
        )


class WindowedErrorCounts(StreamJob):
    """Count accepted and rejected account messages per producer in hourly event-time windows.

    A message received more than an hour after its event time counts only as ``late``. Lateness is
    derived from the message's timestamps rather than a watermark, so the counts do not depend on
    micro-batch boundaries.
    """

    table = ACCOUNTS.table
    _WINDOW = ("window_start", "producer_id")
    _COUNTS = ("accepted", "rejected", "faults", "late")

    def transform(self, df: DataFrame) -> DataFrame:
        is_late = col("received_at") > event_time() + hours(1)
        count_exprs = {
            "accepted": ~is_late & is_valid(),
            "rejected": ~is_late & ~is_valid(),
            "faults": when(is_late, 0).otherwise(size("faults")),
            "late": is_late,
        }
        messages_df = validate_json(df, ACCOUNT).select(
            "message_id",
            start_of_hour(event_time()).alias("window_start"),
            "producer_id",
            *(count_exprs[name].cast("bigint").alias(name) for name in self._COUNTS),
        )
        return deduplicate_messages(messages_df).drop("message_id")

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._windows().merge(df, batch_id)

    def result(self) -> DataFrame:
        return self._windows().read()

    def _windows(self) -> MergedTable:
        return MergedTable(self.store, "windows", self._WINDOW, self._added_up)

    def _added_up(self, counts_df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in self._COUNTS]
        return counts_df.groupBy(*self._WINDOW).agg(*sum_exprs)


class StuckAccountTracker(StreamJob):
    """Track accounts with an ongoing streak of rejected messages.

    The state table holds each account's last valid message and all subsequent rejections. These are
    stored as rows rather than a count, because a late valid message may reset only part of a streak.
    """

    table = ACCOUNTS.table

    def transform(self, df: DataFrame) -> DataFrame:
        validated_df = validate_json(df.where(isnotnull("account_id")), ACCOUNT)
        return validated_df.select(
            "account_id", event_time(), "message_id", fault_list().alias("errors")
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._streaks().merge(materialize(df.distinct()), batch_id)

    def result(self) -> DataFrame:
        is_rejected = col("errors") != ""
        return (
            self._streaks()
            .read()
            .groupBy("account_id")
            .agg(
                count_if(is_rejected).alias("streak"),
                F.min(when(is_rejected, col("event_time"))).alias("stuck_since"),
                F.max(when(~is_rejected, col("message_id"))).alias(
                    "last_valid_message_id"
                ),
                max_by("errors", struct(*EVENT_ORDER)).alias("last_errors"),
            )
            .where(col("streak") > 0)
        )

    def _streaks(self) -> MergedTable:
        return MergedTable(
            self.store, "streaks", ["account_id"], self._since_last_valid
        )

    @staticmethod
    def _since_last_valid(messages_df: DataFrame) -> DataFrame:
        sort_key = struct(*EVENT_ORDER)
        last_valid = max_aggregate(when(col("errors") == "", sort_key))
        annotated_df = with_group_aggregates(
            messages_df, ["account_id"], "message_id", last_valid=last_valid
        )
        should_retain = isnull("last_valid") | (sort_key >= col("last_valid"))
        return annotated_df.where(should_retain).drop("last_valid").distinct()


class RejectFixMatcher(StreamJob):
    """Match each rejected message with the first valid resend that follows it within an hour.

    A resend has the same producer and account. Micro-batches must arrive in ``received_at`` order.

    A stream-stream join would pair every rejection with every resend for a high-volume account, so
    each rejection looks up only the next valid message instead. Rejections stay in the ``open``
    table until the stream advances past the resend time or the deadline, when the outcome is
    written. Duplicates share the original's arrival time, so they are deduplicated against ``open``
    without retaining any other message IDs.
    """

    table = ACCOUNTS.table
    _SENDER = ("account_id", "producer_id")
    _ARRIVAL = ("received_at", "message_id")
    _MESSAGE = (*_SENDER, *_ARRIVAL, "is_valid")
    _OUTCOME = ("message_id", *_SENDER, "fixed_by", "fixed_at")

    def transform(self, df: DataFrame) -> DataFrame:
        validated_df = validate_json(df.where(isnotnull("account_id")), ACCOUNT)
        return validated_df.withColumn("is_valid", is_valid()).select(*self._MESSAGE)

    def write(self, df: DataFrame, batch_id: int) -> None:
        if self.store.has_table("open"):
            df = df.unionByName(self.store.read("open").select(*self._MESSAGE))
        messages_df = materialize(df.distinct())
        valid = col("is_valid")
        received_at = col("received_at")
        max_received_at = col("now")
        deadline = received_at + hours(1)
        resend = when(col("next_valid.received_at") <= deadline, col("next_valid"))
        matched_df = (
            Ordered.of(messages_df, self._SENDER, self._ARRIVAL)
            .scan(after={"next_valid": least(when(valid, struct(*self._ARRIVAL)))})
            .withColumns(
                {"fixed_by": resend["message_id"], "fixed_at": resend["received_at"]}
            )
            .withColumn("now", messages_df.select(F.max("received_at")).scalar())
            # Keep valid messages at the latest timestamp, since the next batch may contain
            # messages with the same timestamp and smaller IDs.
            .where(~valid | (received_at == max_received_at))
        )
        is_final = ~valid & (coalesce("fixed_at", deadline) < max_received_at)
        with self.store.commit(batch_id) as commit:
            commit.split(
                matched_df,
                when(is_final, "outcomes").otherwise("open"),
                {
                    "outcomes": self._OUTCOME,
                    "open": (*self._MESSAGE, "fixed_by", "fixed_at"),
                },
                append=["outcomes"],
            )

    def finish(self) -> None:
        """Mark the input as complete and finalize the pending outcomes from the last hour."""
        pending_df = self.store.read("open")
        with self.store.commit() as commit:
            rejected_df = pending_df.where(~col("is_valid"))
            commit.write("outcomes", rejected_df.select(*self._OUTCOME), append=True)
            commit.write("open", pending_df.limit(0))

    def result(self) -> DataFrame:
        return self.store.read("outcomes")
