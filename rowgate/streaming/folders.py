"""Incremental, exactly-once ingestion of JSON Lines files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from rowgate.contracts import Type
from rowgate.operators.validate import validate_json
from rowgate.operators.verdicts import (
    ACCEPTED,
    QUARANTINE,
    read_verdicts,
    report,
    write_verdicts,
)
from rowgate.streaming.job import StreamJob

_LINE_SCHEMA = "payload_id bigint, payload string, unreadable_line string"
_KEY_COLUMNS = ("payload_id", "load_no")


class FolderLoader(StreamJob):
    """Validate unprocessed files and write their records to the accepted or quarantine table.

    Each line must be a JSON object with ``payload_id`` and a string or null ``payload``. Corrupt
    lines are quarantined verbatim in ``unreadable_line``. The ``load_no`` column identifies the run
    that loaded each row.
    """

    def __init__(self, spark: SparkSession, output_dir: str, contract: Type) -> None:
        super().__init__(spark, output_dir)
        self.contract = contract

    def load(self, landing_dir: str) -> None:
        """Load new files from ``landing_dir``, blocking until the load completes."""
        self.start(self.watch(landing_dir)).awaitTermination()

    def watch(self, landing_dir: str) -> DataFrame:
        return self.spark.readStream.schema(_LINE_SCHEMA).json(
            landing_dir,
            columnNameOfCorruptRecord="unreadable_line",
            recursiveFileLookup=True,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        payload = when(isnull("unreadable_line"), col("payload"))
        lines_df = df.withColumns(
            {"payload": payload, "load_no": lit(self.store.start_run())}
        )
        return validate_json(lines_df, self.contract)

    def write(self, df: DataFrame, batch_id: int) -> None:
        with self.store.commit(batch_id) as commit:
            raw_columns = ["payload", "unreadable_line"]
            write_verdicts(
                commit, df, _KEY_COLUMNS, raw_columns, append=[ACCEPTED, QUARANTINE]
            )

    def result(self) -> DataFrame:
        return report(read_verdicts(self.store, _KEY_COLUMNS), *_KEY_COLUMNS)
