"""Data quality reports for categorical columns. All build on ``value_counts``, so the input is scanned once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions.sql import literal, to_aliased_columns, quoted
from lotwatch.functions.text import to_category_level, normalise_text
from lotwatch.sources.workspace import checkpointed

RARE_MAX_ROWS = 5
MAX_LISTED_VALUES = 25


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    missing_as_level: bool = False,
) -> DataFrame:
    """Count ``n_rows`` per column_name and exact string ``value``.

    Nulls are counted as a separate value, or mapped to the missing level if ``missing_as_level`` is set.
    """
    dtypes = dict(df.dtypes)
    string_exprs = {name: category_text_sql(name, dtypes[name]) for name in columns}
    stack_args = ", ".join(
        f"{literal(name)}, {to_category_level(expr) if missing_as_level else expr}"
        for name, expr in string_exprs.items()
    )
    unpivoted_df = df.selectExpr(
        *map(quoted, by), f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
    )
    return unpivoted_df.groupBy("column_name", *by, "value").agg(
        F.count("*").alias("n_rows")
    )


def category_text_sql(name: str, dtype: str) -> str:
    """Build a SQL expression that casts a column of type ``dtype`` to a category string.

    Integer codes stored as floating point because of missing values are formatted as ``3``, not ``3.0``.
    """
    value = quoted(name)
    if dtype not in ("double", "float"):
        return f"string({value})"
    as_bigint = f"try_cast({value} AS BIGINT)"
    return f"CASE WHEN {as_bigint} = {value} THEN string({as_bigint}) WHEN NOT isnan({value}) THEN string({value}) END"


def category_summary(
    counts_df: DataFrame, rare_max_rows: int = RARE_MAX_ROWS
) -> DataFrame:
    """Summarize each column's missing values, cardinality, rare levels and most frequent value."""
    is_rare = f"value IS NOT NULL AND n <= {rare_max_rows}"
    missing_count = "sum(if(value IS NULL, n, 0))"
    agg_exprs = {
        "n_rows": "sum(n)",
        "n_missing": missing_count,
        "missing_rate": f"{missing_count} / sum(n)",
        "cardinality": "count(value)",
        "rare_level_count": f"count_if({is_rare})",
        "rare_row_count": f"sum(if({is_rare}, n, 0))",
        "top_value": "min(struct(-n, value IS NULL, value)).value",
        "top_count": "max(n)",
        "top_rate": "max(n) / sum(n)",
    }
    return (
        counts_df.withColumnRenamed("n_rows", "n")
        .groupBy("column_name")
        .agg(*to_aliased_columns(agg_exprs))
    )


def _with_column_total(counts_df: DataFrame, df: DataFrame) -> DataFrame:
    # Small enough to broadcast: one row per column.
    totals_df = F.broadcast(
        counts_df.groupBy("column_name").agg(F.sum("n_rows").alias("n_total"))
    )
    return df.join(totals_df, "column_name")


def top_values(counts_df: DataFrame, listed: int = MAX_LISTED_VALUES) -> DataFrame:
    """Return each column's most frequent values and their rates. Ties are ordered by ascending value, nulls last."""
    window = Window.partitionBy("column_name").orderBy(
        F.desc("n_rows"), F.asc_nulls_last("value")
    )
    # Filtering on row_number lets Spark keep only the top rows of each input partition before the shuffle.
    top_df = counts_df.withColumn("position", F.row_number().over(window)).filter(
        f"position <= {listed}"
    )
    return _with_column_total(counts_df, top_df).selectExpr(
        "column_name", "position", "value", "n_rows", "n_rows / n_total AS rate"
    )


def rare_values(counts_df: DataFrame, rare_max_rows: int = RARE_MAX_ROWS) -> DataFrame:
    """Return the non-null values that occur in at most ``rare_max_rows`` rows."""
    return counts_df.filter(f"value IS NOT NULL AND n_rows <= {rare_max_rows}")


def level_shares(counts_df: DataFrame, rare_share: float = 0.01) -> DataFrame:
    """Return each column's count of ``levels``, count of ``rare_levels`` below ``rare_share``, and ``top_share``."""
    agg_exprs = {
        "levels": "count(*)",
        "rare_levels": f"count_if(n_rows / n_total < {rare_share!r}D)",
        "top_share": "max(n_rows / n_total)",
    }
    return (
        _with_column_total(counts_df, counts_df)
        .groupBy("column_name")
        .agg(*to_aliased_columns(agg_exprs))
    )


def find_spelling_collisions(
    counts_df: DataFrame, listed: int = MAX_LISTED_VALUES
) -> DataFrame:
    """Find values in a column that normalize to the same string, with their count and first ``listed`` variants."""
    keys = ["column_name", "normalized_value"]
    normalized_df = counts_df.select(
        "column_name", "value", normalise_text("value").alias("normalized_value")
    )
    variants_df = checkpointed(normalized_df).filter("normalized_value IS NOT NULL")
    collisions_df = (
        variants_df.groupBy(*keys)
        .agg(F.count("*").alias("variant_count"))
        .filter("variant_count > 1")
    )
    examples_df = (
        variants_df.withColumn(
            "position", F.row_number().over(Window.partitionBy(*keys).orderBy("value"))
        )
        .filter(f"position <= {listed}")
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                {"variants": "array_join(sort_array(collect_list(value)), ' | ')"}
            )
        )
    )
    return collisions_df.join(examples_df, keys)


def period_drift(period_counts_df: DataFrame, period: str) -> DataFrame:
    """Return the row count, missing count and cardinality per column and period."""
    agg_exprs = {
        "n_rows": "sum(n)",
        "n_missing": "sum(if(value IS NULL, n, 0))",
        "cardinality": "count(value)",
    }
    dated_df = period_counts_df.filter(
        f"{quoted(period)} IS NOT NULL"
    ).withColumnRenamed("n_rows", "n")
    return dated_df.groupBy("column_name", period).agg(*to_aliased_columns(agg_exprs))
