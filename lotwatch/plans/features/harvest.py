"""Crop features (variety, soil and age) from the latest closed harvest as of January 31."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwatch.functions.parsing import parse_date
from lotwatch.functions.sql import to_aliased_columns
from lotwatch.operators.panel import asof_join
from lotwatch.plans.features.seasons import LOT, YEAR, read_seasons
from lotwatch.sources.tables import read_table

HARVEST_KEY = "productivity_lot_key"
# Earlier close dates are data entry errors.
MIN_CLOSE_DATE = "2000-01-01"
# Tie-breakers for records with the same close date, so the result does not depend on row order.
TIE_BREAK_COLUMNS = (
    "zafra",
    "variedad",
    "grupo_de_suelo",
    "familia_de_suelo",
    "grupo_de_humedad",
    "area",
    "no_corte",
    "codigo_zae",
    "estrato",
)
AGE_MONTHS = {"jun": 6, "jul": 7, "aug": 8, "sep": 9, "oct": 10}

# Yield is an outcome of the season, so it is deliberately excluded to avoid leakage.
FEATURES = {
    "prod_source_zafra": "harvest.zafra",
    "prod_cierre_date": "harvest.closed",
    "crop_start_date": "date_add(harvest.closed, 1)",
    **{
        f"crop_age_days_{name}_01": f"datediff(make_date({YEAR}, {month}, 1), harvest.closed) - 1"
        for name, month in AGE_MONTHS.items()
    },
    **{
        "prod_area_ha" if name == "area" else f"prod_{name}": f"harvest.{name}"
        for name in TIE_BREAK_COLUMNS[1:]
    },
    "prod_has_record_by_jan31": "harvest IS NOT NULL",
}
CATEGORICAL_COLUMNS = tuple(
    f"prod_{name}" for name in TIE_BREAK_COLUMNS[1:] if name != "area"
)
# Provenance metadata: useful for inspection, but not as model input.
PROVENANCE_COLUMNS = ("prod_source_zafra", "prod_cierre_date", "crop_start_date")


def with_harvest_features(seasons: DataFrame, harvests: DataFrame) -> DataFrame:
    """Add ``FEATURES`` to lot-seasons that have a ``HARVEST_KEY``, skipping harvests with unparseable close dates."""
    valid_harvests = (
        harvests.selectExpr(
            f"lote AS {HARVEST_KEY}",
            f"{parse_date('cierre')} AS closed",
            *TIE_BREAK_COLUMNS,
        )
        .filter(f"closed >= DATE '{MIN_CLOSE_DATE}'")
        .selectExpr("*", f"year(closed) + if(month(closed) = 1, 0, 1) AS {YEAR}")
    )
    # The join key can be skewed: any number of lots may share one productivity key, such as a placeholder.
    joined = asof_join(
        seasons,
        valid_harvests,
        HARVEST_KEY,
        YEAR,
        ["closed", *TIE_BREAK_COLUMNS],
        "harvest",
        spread=[LOT],
    )
    return joined.select("*", *to_aliased_columns(FEATURES)).drop("harvest")


def harvest_asof_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot-season with its latest harvest record as of January 31 and its crop age per rainy month."""
    seasons = read_seasons(spark, data_dir, HARVEST_KEY)
    return with_harvest_features(
        seasons, read_table(spark, data_dir, "harvest_records")
    ).drop(HARVEST_KEY)
