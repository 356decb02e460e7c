"""Compare datasets built with different recipes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotwatch.functions.sql import literal, to_aliased_columns, quoted
from lotwatch.plans.dataset.assembly import FAMILY_COLUMNS, Sources
from lotwatch.plans.dataset.manifest import FIRST_VERSION
from lotwatch.plans.dataset.storage import DatasetStore
from lotwatch.plans.features.seasons import GRAIN, STANDARD_RECIPE
from lotwatch.session import run_in_parallel
from lotwatch.sources.workspace import make_unique_path

# The target, its observation count, and one feature from each family.
COMPARISON_COLUMNS = (
    "target",
    "n_observations",
    "enso_jan_oni",
    "hist_rainy_precip_sum_mm_mean",
    "plague_count_all_prior",
    "prod_cierre_date",
    "spatial_shape_year",
)
# Allows for floating-point error from summing the same doubles in a different order.
_RELATIVE_TOLERANCE = 1e-9


def column_differs_sql(column: str, dtype: str) -> str:
    """Return a SQL expression that is 1 if a column differs between join aliases ``a`` and ``b``, and 0 otherwise."""
    left = f"a.{quoted(column)}"
    right = f"b.{quoted(column)}"
    equality_expr = f"{left} <=> {right}"
    if dtype == "double":
        equality_expr += f" OR try_divide(abs({left} - {right}), greatest(abs({left}), abs({right}))) <= {_RELATIVE_TOLERANCE}"
    return f"int(({equality_expr}) IS NOT TRUE)"


def compare_datasets(
    left_df: DataFrame, right_df: DataFrame, recipe_names: Sequence[str]
) -> DataFrame:
    """Return ``outcome``, changed feature count and paired ``COMPARISON_COLUMNS`` per lot-season in either dataset."""
    dtypes = dict(left_df.dtypes)
    left_only, right_only = (literal(f"only_{name}") for name in recipe_names)
    n_changed_expr = f"size(array_remove(array({', '.join(column_differs_sql(name, dtypes[name]) for name in FAMILY_COLUMNS)}), 0))"
    column_exprs = {
        "outcome": f"""
            CASE WHEN b.target IS NULL THEN {left_only} WHEN a.target IS NULL THEN {right_only}
                 WHEN a.target <> b.target THEN 'relabelled' ELSE 'same_target' END""",
        "n_changed_features": f"if(a.target IS NULL OR b.target IS NULL, NULL, {n_changed_expr})",
        **{
            f"{recipe}_{name}": f"{side}.{name}"
            for name in COMPARISON_COLUMNS
            for side, recipe in zip("ab", recipe_names)
        },
    }
    return (
        left_df.alias("a")
        .join(right_df.alias("b"), GRAIN, "full")
        .select(*GRAIN, *to_aliased_columns(column_exprs))
    )


def recipe_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: str = FIRST_VERSION,
    recipes: Sequence[str] = (STANDARD_RECIPE, "core"),
) -> DataFrame:
    """Build and store a dataset for each of two recipes, then compare the stored datasets."""
    output_dir = output_dir or make_unique_path(spark, "recipes")
    stores = [DatasetStore(spark, output_dir, version, recipe) for recipe in recipes]
    Sources.require(spark, data_dir)
    run_in_parallel(
        spark, [partial(store.build, Sources.read(spark, data_dir)) for store in stores]
    )
    return compare_datasets(*(store.table.read() for store in stores), recipes)
