"""Streaming upserts into the deployment settings table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from rowgate.functions.faults import is_valid
from rowgate.jobs.settings import DEPLOYMENT_KEY, SETTINGS
from rowgate.operators.groups import latest
from rowgate.operators.merging import MergedTable
from rowgate.operators.settings import last_assignments, variable_names
from rowgate.operators.validate import validate_table
from rowgate.sources.variables import get_process_assignments
from rowgate.streaming.job import StreamJob


class SettingsState(StreamJob):
    """Maintain each deployment's validated settings from a stream of environment variable changes.

    The state store holds the latest assignment of each variable in the contract, including unsets,
    so a late-arriving older value cannot restore an unset variable. Each micro-batch writes only
    the deployments it updated.
    """

    table = "env_vars"
    output_mode = "update"

    def transform(self, df: DataFrame) -> DataFrame:
        var_names = variable_names(SETTINGS)
        changed_at = greatest(*(col(name)["position"]["set_at"] for name in var_names))
        variables_df = (
            get_process_assignments(df)
            .groupBy(DEPLOYMENT_KEY)
            .agg(*last_assignments(var_names))
            .select(
                DEPLOYMENT_KEY,
                changed_at.alias("changed_at"),
                *(col(name)["var_value"].alias(name) for name in var_names),
            )
        )
        validated_df = validate_table(variables_df, SETTINGS, partial=True)
        return validated_df.select(
            DEPLOYMENT_KEY, "record.*", is_valid().alias("is_valid"), "changed_at"
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._settings().merge(
            df.withColumn("batch", lit(batch_id).cast("bigint")), batch_id
        )

    def result(self) -> DataFrame:
        return self._settings().read().drop("batch")

    def _settings(self) -> MergedTable:
        keep_latest = partial(latest, keys=[DEPLOYMENT_KEY], order=["batch"])
        return MergedTable(self.store, "settings", [DEPLOYMENT_KEY], keep_latest)
