"""Per-group sigmoid calibration (logistic regression of labels on scores), usually in a single pass.

The fit minimises the summed log loss plus slope^2 / 2. Within a score bin that is narrow relative to
1 / slope, the loss is nearly quadratic, so the bin's count, mean and variance approximate its rows to
about nine digits. Spark aggregates each group into these bins (``cells``), and Newton's method runs on the result.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.numbers import logistic
from lotwatch.functions.sql import to_ddl, to_aliased_columns, quoted
from lotwatch.operators.joins import lookup_join
from lotwatch.operators.metrics import LABEL, SCORE
from lotwatch.sources.workspace import checkpointed

# Maximum change in log-odds across one bin. Steeper curves are refitted with narrower bins.
_MAX_CELL_RISE = 0.005
_CELL_AGGREGATES = {
    "n": "count(*)",
    "mean": f"avg({SCORE})",
    "deviation": f"stddev_pop({SCORE})",
    "positives": f"sum({LABEL})",
    "positive_scores": f"sum({LABEL} * {SCORE})",
}


def fit_sigmoid(scores: DataFrame, by: Sequence[str], cells: int = 16_384) -> DataFrame:
    """Fit a sigmoid ``slope`` and ``intercept`` for each group, omitting groups with only one class."""
    schema = to_ddl(
        {**dict(scores.select(*by).dtypes), "slope": "double", "intercept": "double"}
    )
    while True:
        summaries = scores.groupBy(
            *by, *to_aliased_columns({"_cell": f"floor({SCORE} * {cells})"})
        ).agg(*to_aliased_columns(_CELL_AGGREGATES))
        curves = checkpointed(
            summaries.drop("_cell").groupBy(*by).applyInArrow(_fit_curve, schema)
        )
        max_abs_slope = curves.agg(F.max(F.abs("slope"))).first()[0] or 0.0
        if max_abs_slope <= cells * _MAX_CELL_RISE:
            return curves
        cells = int(2 * max_abs_slope / _MAX_CELL_RISE)


def apply_sigmoid(
    rows: DataFrame, curves: DataFrame, by: Sequence[str], score: str, name: str
) -> DataFrame:
    """Apply each group's fitted sigmoid to ``score`` and add the calibrated probability as column ``name``."""
    calibrated_expr = logistic(f"slope * {quoted(score)} + intercept")
    return lookup_join(rows, curves, by).selectExpr(
        *map(quoted, rows.columns), f"{calibrated_expr} AS {quoted(name)}"
    )


def _fit_curve(summaries: pa.Table) -> pa.Table:
    summaries = summaries.sort_by("mean")
    cells = {name: summaries[name].to_numpy() for name in _CELL_AGGREGATES}
    curves = np.array(
        [_fit_newton(cells)] if 0 < cells["positives"].sum() < cells["n"].sum() else []
    ).reshape(-1, 2)
    group_keys = {
        name: summaries[name][: len(curves)]
        for name in summaries.column_names
        if name not in cells
    }
    return pa.table({**group_keys, "slope": curves[:, 0], "intercept": curves[:, 1]})


def _fit_newton(cells: dict[str, np.ndarray]) -> np.ndarray:
    n_positives = cells["positives"].sum()
    n_rows = cells["n"].sum()
    # Match each bin's moments with two half-weight points, one standard deviation either side of the mean.
    points = np.concatenate(
        [cells["mean"] - cells["deviation"], cells["mean"] + cells["deviation"]]
    )
    weights = np.tile(cells["n"] / 2, 2)
    design_matrix = np.column_stack([points, np.ones_like(points)])
    sufficient_stats = np.array([cells["positive_scores"].sum(), n_positives])
    ridge = np.diag([1.0, 0.0])

    def loss(coefs: np.ndarray) -> float:
        return (
            weights @ np.logaddexp(0, design_matrix @ coefs)
            - sufficient_stats @ coefs
            + coefs[0] ** 2 / 2
        )

    coefs = np.array([0.0, np.log(n_positives / (n_rows - n_positives))])
    for _ in range(200):
        probabilities = np.exp(-np.logaddexp(0, -design_matrix @ coefs))
        gradient = (
            design_matrix.T @ (weights * probabilities)
            - sufficient_stats
            + ridge @ coefs
        )
        step = np.linalg.solve(
            (design_matrix.T * (weights * probabilities * (1 - probabilities)))
            @ design_matrix
            + ridge,
            gradient,
        )
        # Backtrack only on large steps. Small ones cannot overshoot, and rounding error masks their loss reduction.
        while np.abs(design_matrix @ step).max() > 0.1 and loss(coefs - step) > loss(
            coefs
        ):
            step /= 2
        coefs -= step
        if np.abs(step).max() <= 1e-12 * (1 + np.abs(coefs).max()):
            break
    return coefs
