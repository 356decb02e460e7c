"""Validate uploaded observation lines and upsert the valid ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions.sql import to_ddl, name_at_index
from lotwatch.operators.constraints import (
    IS_VALID,
    KEY_COLUMNS,
    VIOLATIONS,
    find_batch_key_conflicts,
    explode_unique_keys,
    get_latest_per_key,
    parse_lines,
)
from lotwatch.operators.joins import lookup_join
from lotwatch.plans.ingest.observations import (
    OBSERVATION_CONSTRAINTS,
    observation_index,
)
from lotwatch.sources import files
from lotwatch.sources.schemas import FIELD_SAMPLES
from lotwatch.sources.tables import read_table, get_table_path
from lotwatch.sources.versioned import VersionedTable
from lotwatch.sources.workspace import checkpointed, make_unique_path

LINE_ID_COLUMNS = ["line_id", "upload_id"]
# Deduplication keeps the most recently ingested line per record, breaking ties by the highest line_id.
RECENCY_ORDER = ["ingested_at_utc", "line_id"]


def find_line_violations(lines: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return one row per line, column and violated rule: 'missing', 'unreadable' or 'duplicate'.

    A key is a duplicate if it appears in ``existing_df`` or on another line of the same upload. The violation is
    reported under the key's last column.
    """
    reported_columns = [key[-1] for key in OBSERVATION_CONSTRAINTS.unique_keys]
    key_columns = [name for key in OBSERVATION_CONSTRAINTS.unique_keys for name in key]
    parsed_df = parse_lines(
        lines.withColumn("raw_keys", F.array(*reported_columns)),
        OBSERVATION_CONSTRAINTS,
        [*LINE_ID_COLUMNS, "raw_keys"],
    )
    parsed_df = checkpointed(
        parsed_df.select(*LINE_ID_COLUMNS, "raw_keys", *key_columns, VIOLATIONS)
    )
    _, conflicts = find_batch_key_conflicts(
        parsed_df, existing_df, OBSERVATION_CONSTRAINTS, "upload_id"
    )
    line_keys = explode_unique_keys(
        parsed_df, OBSERVATION_CONSTRAINTS, [*LINE_ID_COLUMNS, "raw_keys"]
    )
    duplicates = lookup_join(
        line_keys, conflicts, ["upload_id", *KEY_COLUMNS]
    ).selectExpr(
        *LINE_ID_COLUMNS,
        f"{name_at_index(reported_columns, 'key_no')} AS column_name",
        "'duplicate' AS rule",
        "raw_keys[key_no] AS raw_value",
    )
    return parsed_df.select(*LINE_ID_COLUMNS, F.inline(VIOLATIONS)).unionByName(
        duplicates
    )


def split_valid_invalid_lines(
    lines: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] = checkpointed
) -> tuple[DataFrame, DataFrame]:
    """Parse the lines once. Return the parsed valid lines, and the raw invalid lines with their violations."""
    parsed_df = parse_lines(
        lines.selectExpr("*", "struct(*) AS delivered"),
        OBSERVATION_CONSTRAINTS,
        [*LINE_ID_COLUMNS, "delivered"],
    )
    parsed_df = checkpoint(
        parsed_df.selectExpr(
            "* EXCEPT (delivered)", f"if({IS_VALID}, NULL, delivered) AS delivered"
        )
    )
    valid_df = parsed_df.filter(IS_VALID).drop("delivered", VIOLATIONS)
    return valid_df, parsed_df.filter(f"NOT {IS_VALID}").select(
        "delivered.*", VIOLATIONS
    )


def upsert_lines(
    lines: DataFrame, table: VersionedTable, quarantine: VersionedTable
) -> DataFrame:
    """Upsert raw ``lines`` into ``table`` by record_id. Return the record_id, action and line_id of each change.

    An existing row is updated only by a strictly newer one, so the upsert is idempotent.
    Lines that fail to parse are written to ``quarantine``.
    """
    valid_df, invalid_df = split_valid_invalid_lines(lines)
    quarantine.merge(invalid_df, ["line_id"])
    existing_df = observation_index(table).candidates(valid_df, ["record"])
    existing_df = existing_df.selectExpr("record_id", "ingested_at_utc AS stored_at")
    latest_df = get_latest_per_key(valid_df, "record_id", RECENCY_ORDER).join(
        existing_df, "record_id", "left"
    )
    changes = checkpointed(
        latest_df.filter("stored_at IS NULL OR ingested_at_utc > stored_at")
    )
    table.merge(changes.selectExpr(*FIELD_SAMPLES), ["record_id"])
    return changes.selectExpr(
        "record_id", "if(stored_at IS NULL, 'inserted', 'updated') AS action", "line_id"
    )


def upload_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every uploaded field that violates the observation table's type, not-null or unique constraints."""
    return find_line_violations(
        read_table(spark, data_dir, "sample_uploads"),
        read_table(spark, data_dir, "field_samples"),
    )


def typed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded lines with no missing or malformed fields, cast to the observation table's types."""
    return split_valid_invalid_lines(read_table(spark, data_dir, "sample_uploads"))[0]


def upsert_observations(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected lines into the observations, and return the action taken for each record.

    The merged and quarantine tables are stored in ``target_dir``. The merged table is initialized from the
    observations in ``data_dir``, whose files are never modified.
    """
    target_dir = target_dir or make_unique_path(spark, "upsert")
    table = VersionedTable(spark, files.join(target_dir, "field_samples"))
    table.start_from(
        get_table_path(spark, data_dir, "field_samples"), to_ddl(FIELD_SAMPLES)
    )
    quarantine = VersionedTable(spark, files.join(target_dir, "quarantined_lines"))
    changes = upsert_lines(
        read_table(spark, data_dir, "sample_uploads"), table, quarantine
    )
    return (
        table.read()
        .join(changes, "record_id", "left")
        .selectExpr(
            "record_id",
            "coalesce(action, 'kept') AS action",
            "line_id",
            "environmental_lot_key",
            "fecha",
            "ninfas_tallo",
            "cleaning_version",
            "ingested_at_utc",
            "flag_ninfas_posible_error_muestreo",
            "flag_duplicado_exacto",
        )
    )
