"""Jobs that load deployment settings from environment variables and settings files.

Variable names are ASCII case-insensitive, and an empty value counts as set. Settings contain
credentials, so reports on incomplete deployments include only errors, never values.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    forall,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from rowgate.contracts import (
    BOOLEAN,
    DOUBLE,
    INTEGER,
    TEXT,
    Field,
    Json,
    ListOf,
    Record,
    gt,
)
from rowgate.contracts.types import EXTRA_POLICIES
from rowgate.functions.columns import alias_columns, struct_of
from rowgate.functions.text import join_sorted
from rowgate.jobs import job
from rowgate.operators.expansion import expand_variables
from rowgate.operators.groups import max_aggregate
from rowgate.operators.ordered import Ordered
from rowgate.operators.policies import apply_extra_policy
from rowgate.operators.settings import SettingsLayers, last_assignments, variable_names
from rowgate.operators.validate import validate_table
from rowgate.operators.verdicts import report, store_verdicts
from rowgate.sources.store import Store
from rowgate.sources.tables import read_table
from rowgate.sources.variables import (
    parse_file_assignments,
    parse_file_variables,
    get_process_assignments,
    read_settings_files,
    parse_secret_assignments,
)

DEPLOYMENT_KEY = "deployment_id"

SETTINGS = Record(
    "Settings",
    [
        Field("service_name", TEXT, default="default"),
        Field("auth_key", TEXT),
        Field("api_key", TEXT, alias="my_api_key"),
        Field("url", TEXT, reads=("env1", "env2")),
    ],
)
SERVICE_KEYS = SETTINGS.only("service_name", "auth_key", "api_key")
FILE_SETTINGS = SERVICE_KEYS.with_field("auth_key", alias="my_auth_key")
CREDENTIALS = SETTINGS.only("auth_key", "api_key").with_field(
    "auth_key", reads="my_auth_key"
)
RUNTIME_OPTIONS = Record(
    "RuntimeOptions",
    [
        Field("workers", INTEGER.where(gt(0))),
        Field("timeout_seconds", DOUBLE, default=30.0),
        Field("debug", BOOLEAN, default=False),
        Field("allowed_hosts", Json(ListOf(TEXT))),
        Field("ports", Json(ListOf(INTEGER)), default=[]),
    ],
)


def read_layers(
    spark: SparkSession, data_dir: str, with_files: bool = True
) -> SettingsLayers:
    """Read each deployment's settings layers. Environment variables override the settings file."""
    layers = {
        "process": get_process_assignments(read_table(spark, data_dir, "env_vars"))
    }
    if with_files:
        layers["file"] = parse_file_assignments(
            read_table(spark, data_dir, "env_files")
        )
    return SettingsLayers(DEPLOYMENT_KEY, **layers)


@job
def settings_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one typed settings record per deployment from its environment variables."""
    return _store_and_report(
        read_layers(spark, data_dir, with_files=False).load(SETTINGS), output_dir
    )


@job
def settings_load_prefixed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = "production_",
) -> DataFrame:
    """Load one environment's settings by prefix from variables shared across environments.

    The prefix applies to both names and aliases. Unprefixed variables are never used as a fallback.
    """
    contract = SETTINGS.with_options(key_prefix=prefix)
    return _store_and_report(
        read_layers(spark, data_dir, with_files=False).load(contract), output_dir
    )


@job
def settings_load_with_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each deployment's settings from its file, with environment variable overrides."""
    return _store_and_report(
        read_layers(spark, data_dir).load(FILE_SETTINGS), output_dir
    )


@job
def settings_load_with_secrets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each deployment's settings from its environment, settings file and mounted secrets.

    Sources take precedence in that order. Each field is returned with its origin, which is
    ``default`` or ``missing`` if no source sets it.
    """
    secrets_df = parse_secret_assignments(
        read_table(spark, data_dir, "secret_files"), position="file_id"
    )
    layers = SettingsLayers(
        DEPLOYMENT_KEY, **read_layers(spark, data_dir).layers, secret=secrets_df
    )
    values, origins = {}, {}
    for field in FILE_SETTINGS.fields:
        (name,) = field.input_keys
        setting = F.max(when(col("var_name") == name, struct("origin", "var_value")))
        fallback_origin = lit("missing" if field.is_required else "default")
        values[name] = setting["var_value"]
        origins[f"{field.name}_origin"] = coalesce(setting["origin"], fallback_origin)
    merged_df = (
        layers.variables(list(values))
        .groupBy(DEPLOYMENT_KEY)
        .agg(*alias_columns(**values, **origins))
    )
    validated_df = validate_table(merged_df, FILE_SETTINGS)
    store = Store(spark, output_dir)
    report_df = report(
        store_verdicts(store, validated_df, [DEPLOYMENT_KEY, *origins], evidence=[]),
        "*",
    )
    return report_df.select(
        DEPLOYMENT_KEY, "errors", *FILE_SETTINGS.field_names, *origins
    )


@job
def settings_load_typed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each deployment's runtime variables as numbers, booleans and JSON-encoded lists."""
    runtime_df = get_process_assignments(read_table(spark, data_dir, "runtime_vars"))
    return _store_and_report(
        SettingsLayers(DEPLOYMENT_KEY, runtime=runtime_df).load(RUNTIME_OPTIONS),
        output_dir,
    )


@job
def settings_folder_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import deployment folders into the ``files`` table, with one row per file.

    For this job, ``data_dir`` contains one folder per deployment, named by id. ``variables`` holds
    the assignments of a ``.env`` file, a single variable for a file under ``secrets``, and null for
    any other file. ``deployment_id`` is null if the folder name is not numeric.
    """
    files_df = parse_secret_assignments(read_settings_files(spark, data_dir))
    path = col("file_path")
    variables = when(path == ".env", parse_file_variables(col("file_text"))).when(
        path.startswith("secrets/"), array(struct("var_name", "var_value"))
    )
    deployment_id = col("folder_name").try_cast("bigint").alias(DEPLOYMENT_KEY)
    imported_df = files_df.select(
        deployment_id, path, "size_bytes", variables.alias("variables")
    )
    return Store(spark, output_dir).replace("files", imported_df)


@job
def settings_credentials_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve both credentials of each deployment by alias and return them with their origins.

    Deployments missing a credential are written to the ``incomplete`` table, without any values.
    """
    setting = struct("origin", "var_value")
    credential_aggs = {
        field.name: F.max(when(col("var_name") == field.input_keys[0], setting))
        for field in CREDENTIALS.fields
    }
    field_structs = [
        struct_of(
            field_name=lit(field.name),
            output_name=lit(field.output_name),
            origin=coalesce(col(field.name)["origin"], lit("missing")),
            setting_value=col(field.name)["var_value"],
        )
        for field in CREDENTIALS.fields
    ]
    is_complete = forall("fields.setting_value", isnotnull).alias("is_complete")
    credentials_df = (
        read_layers(spark, data_dir)
        .variables(variable_names(CREDENTIALS))
        .groupBy(DEPLOYMENT_KEY)
        .agg(*alias_columns(**credential_aggs))
        .withColumn("fields", array(*field_structs))
        .select(DEPLOYMENT_KEY, inline("fields"), is_complete)
    )
    missing_df = credentials_df.where(isnull("setting_value")).select(
        DEPLOYMENT_KEY, "field_name"
    )
    Store(spark, output_dir).replace("incomplete", missing_df)
    return credentials_df


@job
def settings_extra_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load settings under each policy for unknown entries in the file: ignore, forbid and allow."""
    contract = SERVICE_KEYS.with_options(extra="allow")
    loaded_df = read_layers(spark, data_dir).load(
        contract, extras_from="file", partial=True
    )
    per_policy_df = loaded_df.withColumn(
        "extra_policy", explode(lit(list(EXTRA_POLICIES)))
    )
    validated_df = apply_extra_policy(per_policy_df, col("extra_policy"))
    extra_lines = transform(
        "extras", lambda extra: concat_ws("=", extra["key"], extra["text"])
    )
    settings_df = report(validated_df, DEPLOYMENT_KEY, "extra_policy").drop("is_valid")
    return settings_df.withColumn("extras", array_join(extra_lines, "\n"))


@job
def env_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label settings file lines as effective, overridden by a later line, or junk (unparseable)."""
    lines_df = parse_file_assignments(read_table(spark, data_dir, "env_files"))
    # Window partitions are bounded: each has lines from one file, which already fit in one value.
    last_position = F.max("position").over(
        Window.partitionBy(DEPLOYMENT_KEY, "var_name")
    )
    status = (
        when(col("is_junk"), "junk")
        .when(col("position") < last_position, "overridden")
        .otherwise("effective")
    )
    return lines_df.where(col("is_junk") | isnotnull("var_name")).select(
        DEPLOYMENT_KEY,
        *alias_columns(line_no=col("position"), status=status),
        "var_name",
        "var_value",
    )


@job
def settings_layer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deployment's effective variables, their origins, and overridden file values."""
    overridden_value = when(col("process") != col("file"), col("file")).alias(
        "hidden_value"
    )
    variables_df = (
        read_layers(spark, data_dir).variables().where(isnotnull("var_value"))
    )
    return variables_df.select(
        DEPLOYMENT_KEY, "var_name", "var_value", "origin", overridden_value
    )


@job
def settings_reference_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand ``${NAME}`` references in variables, and report circular and undefined references."""
    variables_df = (
        read_layers(spark, data_dir).variables().where(isnotnull("var_value"))
    )
    return expand_variables(variables_df, DEPLOYMENT_KEY)


@job
def settings_invalid_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the variable log to find when a deployment's settings would have failed to load.

    A period lasts as long as the same fields are missing; ``invalid_to`` is null if it is ongoing.
    """
    names = variable_names(SETTINGS)
    log_df = get_process_assignments(read_table(spark, data_dir, "env_vars"))
    changes_df = log_df.groupBy(DEPLOYMENT_KEY, "set_at").agg(*last_assignments(names))
    ordered_changes = Ordered.of(changes_df, [DEPLOYMENT_KEY], ["set_at"])
    with_previous_df = ordered_changes.scan(
        before={f"earlier_{name}": max_aggregate(col(name)) for name in names}
    )
    snapshots_df = with_previous_df.withColumns(
        {name: coalesce(name, f"earlier_{name}")["var_value"] for name in names}
    )
    validated_df = validate_table(snapshots_df, SETTINGS).withColumn(
        "missing_fields", join_sorted(col("faults.path"))
    )
    periods_df = ordered_changes.with_rows(validated_df).runs(["missing_fields"])
    return periods_df.where(col("missing_fields") != "").select(
        DEPLOYMENT_KEY,
        *alias_columns(invalid_from=col("set_at"), invalid_to=col("next.set_at")),
        "missing_fields",
    )


def _store_and_report(validated_df: DataFrame, output_dir: str | None) -> DataFrame:
    store = Store(validated_df.sparkSession, output_dir)
    stored_df = store_verdicts(store, validated_df, [DEPLOYMENT_KEY], evidence=[])
    return report(stored_df, DEPLOYMENT_KEY).drop("is_valid")
