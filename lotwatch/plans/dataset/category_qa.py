"""Data quality checks for the dataset's categorical columns, whose values are spelled inconsistently across mills."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.errors import Refused
from lotwatch.operators import categories
from lotwatch.plans.dataset.assembly import labelled_seasons
from lotwatch.plans.features.harvest import CATEGORICAL_COLUMNS, with_harvest_features
from lotwatch.plans.features.seasons import YEAR
from lotwatch.session import run_in_parallel
from lotwatch.sources.datasets import read_dataset
from lotwatch.sources.reports import ReportWriter, collect_records, utc_now
from lotwatch.sources.tables import read_table
from lotwatch.sources.workspace import checkpointed, make_unique_path


def write_category_reports(
    spark: SparkSession,
    dataset: str,
    output_dir: str | None = None,
    rare_rows: int = categories.RARE_MAX_ROWS,
    columns: Sequence[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Profile the ``columns`` present in the stored ``dataset``, write all reports and return the summary."""
    df = read_dataset(spark, dataset, text_columns=columns)
    present_columns = [name for name in columns if name in df.columns]
    if not present_columns:
        raise Refused(f"{dataset} has none of the category columns {list(columns)}")
    if YEAR not in df.columns:
        df = df.withColumn(YEAR, F.lit(None).cast("int"))
    yearly_counts_df = checkpointed(
        categories.value_counts(df, present_columns, by=[YEAR])
    )
    counts_df = checkpointed(
        yearly_counts_df.groupBy("column_name", "value").agg(
            F.sum("n_rows").alias("n_rows")
        )
    )
    summary_df, collisions_df = run_in_parallel(
        spark,
        [
            lambda: checkpointed(categories.category_summary(counts_df, rare_rows)),
            lambda: checkpointed(categories.find_spelling_collisions(counts_df)),
        ],
    )
    sorted_summary_df = summary_df.orderBy(
        F.desc("cardinality"), F.desc("missing_rate"), "column_name"
    )

    writer = ReportWriter(spark, "category-qa", output_dir)
    writer.csv_all(
        {
            "summary": sorted_summary_df,
            "top_values": categories.top_values(counts_df),
            "rare_values": categories.rare_values(counts_df, rare_rows),
            "collisions": collisions_df,
            "year_drift": categories.period_drift(yearly_counts_df, YEAR),
        }
    )
    collisions_per_column = dict(collisions_df.groupBy("column_name").count().collect())
    writer.json(
        "report",
        {
            "created_at_utc": utc_now(),
            "dataset": str(dataset),
            "columns_checked": present_columns,
            "rare_rows": rare_rows,
            "summary": collect_records(sorted_summary_df),
            "collision_count": sum(collisions_per_column.values()),
            "columns_with_collisions": sorted(collisions_per_column),
        },
    )
    return summary_df


def _build_category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dataset rows with only the year and the categorical columns, which all come from the harvest records."""
    seasons_df = labelled_seasons(read_table(spark, data_dir, "field_samples"))
    return with_harvest_features(
        seasons_df, read_table(spark, data_dir, "harvest_records")
    ).select(YEAR, *CATEGORICAL_COLUMNS)


def _value_counts(spark: SparkSession, data_dir: str, *group_cols: str) -> DataFrame:
    return categories.value_counts(
        _build_category_rows(spark, data_dir), CATEGORICAL_COLUMNS, group_cols
    )


def categorical_qa(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write only the dataset's categorical columns, then run ``write_category_reports`` on them."""
    dataset_path = make_unique_path(spark, "dataset-categories")
    _build_category_rows(spark, data_dir).write.parquet(dataset_path)
    return write_category_reports(spark, dataset_path, output_dir)


def categorical_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most frequent values of each categorical column."""
    return categories.top_values(checkpointed(_value_counts(spark, data_dir)))


def categorical_rare_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categorical values that are too infrequent to train on."""
    return categories.rare_values(_value_counts(spark, data_dir))


def categorical_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categorical values that differ only in case, accents, character width, punctuation or whitespace."""
    return categories.find_spelling_collisions(_value_counts(spark, data_dir))


def categorical_year_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report season-to-season drift in missing values and cardinality for each categorical column."""
    return categories.period_drift(_value_counts(spark, data_dir, YEAR), YEAR)
