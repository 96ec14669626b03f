"""Streaming upserts into the menu table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from rowgate.operators.groups import latest
from rowgate.operators.merging import MergedTable
from rowgate.operators.validate import validate_json
from rowgate.operators.verdicts import accepted
from rowgate.records import MENU
from rowgate.sources.feeds import ARRIVAL_ORDER, MENUS
from rowgate.streaming.job import StreamJob


class MenuUpsert(StreamJob):
    """Upsert the latest valid menu for each outlet, ignoring older menus that arrive out of order."""

    table = MENUS.table

    def transform(self, df: DataFrame) -> DataFrame:
        validated_df = validate_json(df.where(isnotnull("outlet_id")), MENU)
        return accepted(validated_df, "outlet_id", "payload_id", "received_at")

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._menus().merge(df, batch_id)

    def result(self) -> DataFrame:
        return self._menus().read()

    def _menus(self) -> MergedTable:
        keep_latest = partial(latest, keys=["outlet_id"], order=ARRIVAL_ORDER)
        return MergedTable(self.store, "menus", ["outlet_id"], keep_latest)
