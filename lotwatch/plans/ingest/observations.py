"""Constraints, views and summary statistics for the observation table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotwatch.functions.parsing import parse_short_text, parse_uuid
from lotwatch.functions.sql import to_aliased_columns
from lotwatch.operators.constraints import TableConstraints
from lotwatch.sources.key_index import KeyIndex
from lotwatch.sources.schemas import FIELD_SAMPLES, OBSERVATION_FLAGS
from lotwatch.sources.tables import read_table
from lotwatch.sources.versioned import VersionedTable

SHEET_POSITION_COLUMNS = ("source_file", "source_sheet", "source_row")
_FINGERPRINT_COLUMNS = ("dedupe_fingerprint", "observation_key")
# Lookup keys for stored observations. Those listed in UNIQUE_KEYS also have a uniqueness constraint.
OBSERVATION_KEYS = {
    "record": ("record_id",),
    "position": SHEET_POSITION_COLUMNS,
    "visit": ("ingenio", "codigo_finca", "lote", "fecha"),
    "observation": ("observation_key",),
    "fingerprint": ("dedupe_fingerprint",),
    "environmental_lot": ("environmental_lot_key",),
    "productivity_lot": ("productivity_lot_key",),
}
UNIQUE_KEYS = ("record", "position")

OBSERVATION_CONSTRAINTS = TableConstraints(
    columns=FIELD_SAMPLES,
    required={
        "record_id",
        *SHEET_POSITION_COLUMNS,
        "lote_candidato_repeticiones",
        *_FINGERPRINT_COLUMNS,
        "cleaning_version",
        "ingested_at_utc",
        "qa_flag_count",
        "qa_status",
    },
    unique_keys=[OBSERVATION_KEYS[name] for name in UNIQUE_KEYS],
    defaults=dict.fromkeys(OBSERVATION_FLAGS, "false"),
    text_forms={
        "record_id": parse_uuid,
        **dict.fromkeys(_FINGERPRINT_COLUMNS, partial(parse_short_text, max_length=64)),
    },
)

IS_USABLE = "NOT flag_duplicado_exacto"
IS_ML_READY = f"{IS_USABLE} AND NOT flag_ninfas_posible_error_muestreo AND ninfas_tallo IS NOT NULL"
VIEWS = {"field_samples_usable": IS_USABLE, "field_samples_ml": IS_ML_READY}


def observation_index(table: VersionedTable) -> KeyIndex:
    return KeyIndex(table, OBSERVATION_KEYS)


def register_views(samples: DataFrame) -> None:
    """Register each entry in ``VIEWS`` as a session-scoped temporary view with all observation columns."""
    for name, condition in VIEWS.items():
        samples.filter(condition).createOrReplaceTempView(name)


def summarize_observations(samples: DataFrame) -> DataFrame:
    """Return a single row with the row counts of the table and both views, and the table's date range."""
    agg_exprs = {
        "total_rows": "count(*)",
        "usable_rows": f"count_if({IS_USABLE})",
        "ml_rows": f"count_if({IS_ML_READY})",
        "date_min": "min(fecha)",
        "date_max": "max(fecha)",
    }
    return samples.agg(*to_aliased_columns(agg_exprs))


def observation_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register both views and return the usable observations, flagging those that are ML-ready."""
    samples = read_table(spark, data_dir, "field_samples")
    register_views(samples)
    return samples.filter(IS_USABLE).selectExpr(
        "record_id",
        "environmental_lot_key",
        "fecha",
        "ninfas_tallo",
        "qa_status",
        f"{IS_ML_READY} AS in_ml_view",
    )


def observation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, usable and ML-ready observation counts, and the overall date range."""
    return summarize_observations(read_table(spark, data_dir, "field_samples"))
