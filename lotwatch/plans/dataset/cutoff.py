"""Point-in-time filtering of the sources as of January 31, the feature cutoff date for a season."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.parsing import parse_date
from lotwatch.functions.sql import quoted
from lotwatch.operators.joins import union_all
from lotwatch.plans.features.seasons import YEAR


@dataclass(frozen=True)
class JanuaryCutoff:
    """The cutoff for computing features for ``lots`` as of January 31 of ``season``.

    ``dated_by`` maps tables other than the standard sources to their date columns.
    """

    season: int
    lots: DataFrame
    dated_by: Mapping[str, str]

    def known_rows(self, table_name: str, df: DataFrame) -> DataFrame:
        """Drop rows dated after the cutoff. Rows with a null date and tables with no date column pass through."""
        season = f"{self.season:d}"
        cutoff_date = f"DATE '{self.season:04d}-01-31'"
        after_cutoff_sql = {
            **dict.fromkeys(
                ("field_samples", "vegetation_indices", "radar_readings"),
                f"fecha > {cutoff_date}",
            ),
            "lot_climate": f"fecha_inicio > {cutoff_date}",
            "harvest_records": f"{parse_date('cierre')} > {cutoff_date}",
            "lot_shapes": f"shape_year > {season}",
            "enso_forecasts": f"forecast_year > {season}",
            "enso_indices": f"year > {season} OR year = {season} AND month > 1",
            **{
                table: f"try_cast({quoted(column)} AS date) > {cutoff_date}"
                for table, column in self.dated_by.items()
            },
        }
        return (
            df.filter(f"({after_cutoff_sql[table_name]}) IS NOT TRUE")
            if table_name in after_cutoff_sql
            else df
        )

    def spine(self, seasons_df: DataFrame) -> DataFrame:
        """Union earlier lot-seasons with ``lots``, which are unlabelled but marked trainable to pass downstream filters."""
        scoring_df = self.lots.withColumn("target_trainable", F.lit(True))
        return union_all([seasons_df.filter(F.col(YEAR) < self.season), scoring_df])
