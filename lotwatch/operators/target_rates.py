"""Target encoding for high-cardinality categories: each level's smoothed positive rate in strictly earlier periods.

Level counts are kept in a DataFrame and joined to the input, so cardinality can be as high as the row count. A row
never uses targets from its own or a later period, so one encoded dataset serves all walk-forward folds without leakage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotwatch.errors import Refused
from lotwatch.functions.sql import literal, to_aliased_columns, quoted
from lotwatch.functions.text import to_category_level
from lotwatch.operators.categories import category_text_sql
from lotwatch.operators.joins import Counted, salted_join
from lotwatch.session import run_in_parallel
from lotwatch.sources import files
from lotwatch.sources.workspace import checkpointed

SMOOTHING = 10.0
PRIOR = "prior_rate"


@dataclass(frozen=True)
class TargetEncoder:
    """A fitted expanding-window target encoder.

    ``levels`` holds the cumulative count arrays ``n_rows`` and ``positives`` per ``place`` (index into ``columns``)
    and ``level``. Element k of those arrays, and of ``priors``, covers the first k ``periods``. Rates are shrunk
    towards the prior using ``smoothing`` as a pseudo-count.
    """

    levels: DataFrame
    columns: Sequence[str]
    period: str
    periods: Sequence[str]
    priors: Sequence[float | None]
    smoothing: float = SMOOTHING

    @classmethod
    def fit(
        cls,
        history_df: DataFrame,
        columns: Sequence[str],
        period: str,
        periods: Sequence[str],
        label_sql: str,
        smoothing: float = SMOOTHING,
    ) -> TargetEncoder:
        """Fit on the rows in ``periods`` (ordered oldest first) where ``label_sql`` evaluates to 0 or 1."""
        if smoothing < 0 or not columns:
            raise Refused(
                "Target rates need at least one column, and a smoothing weight that is not negative"
            )
        period_position = f"array_position(array({', '.join(map(literal, periods))}), string({quoted(period)}))"
        exploded_df = history_df.selectExpr(
            f"{period_position} AS turn",
            f"{label_sql} AS label",
            f"posexplode(array({', '.join(_category_level_sql(history_df, name) for name in columns)})) AS (place, level)",
        ).filter("turn > 0 AND label IN (0, 1)")

        def cumulative_array_sql(template: str) -> str:
            return f"array({', '.join(template.format(k=n_periods) for n_periods in range(len(periods) + 1))})"

        counts = {
            "n_rows": cumulative_array_sql("count_if(turn <= {k})"),
            "positives": cumulative_array_sql("count_if(turn <= {k} AND label = 1)"),
        }
        levels = checkpointed(
            exploded_df.groupBy("place", "level").agg(*to_aliased_columns(counts))
        )
        priors = levels.filter("place = 0").selectExpr(
            cumulative_array_sql("try_divide(sum(positives[{k}]), sum(n_rows[{k}]))")
        )
        return cls(
            levels,
            list(columns),
            period,
            list(periods),
            priors.first()[0],
            float(smoothing),
        )

    @property
    def features(self) -> list[str]:
        return rate_column_names(self.columns)

    def describe(self, df: DataFrame) -> DataFrame:
        """Add ``PRIOR``, plus ``<column>_rows`` and ``<column>_rate`` per column, to a batch or streaming DataFrame.

        Unseen levels fall back to the prior. All rates are null if the period is null or has no earlier labelled rows.
        """
        priors = ", ".join(
            "double(NULL)" if prior is None else f"{prior!r}D" for prior in self.priors
        )
        new_columns, weight = {
            PRIOR: f"array({priors})[_n_earlier]"
        }, f"{self.smoothing!r}D"
        join_keys = {
            f"_level_{index}": _category_level_sql(df, name)
            for index, name in enumerate(self.columns)
        }
        joined_df = df.select(
            "*", *to_aliased_columns({"_n_earlier": self._n_earlier(df), **join_keys})
        )
        lookups = run_in_parallel(
            df.sparkSession,
            [partial(self._lookup, *args) for args in enumerate(join_keys)],
        )
        for index, (name, join_key, lookup) in enumerate(
            zip(self.columns, join_keys, lookups)
        ):
            if lookup.is_small or df.isStreaming:
                joined_df = joined_df.join(lookup.join_side(), join_key, "left")
            else:
                joined_df = salted_join(
                    checkpointed(joined_df), lookup.rows, [join_key], df.columns, "left"
                )
            n_rows, positives = (
                f"coalesce(_counts_{index}.{field}[_n_earlier], 0)"
                for field in ("n_rows", "positives")
            )
            smoothed = f"try_divide({positives} + {weight} * {new_columns[PRIOR]}, {n_rows} + {weight})"
            new_columns |= {
                f"{name}_rows": n_rows,
                f"{name}_rate": f"coalesce({smoothed}, {new_columns[PRIOR]})",
            }
        return joined_df.select(
            *(quoted(name) for name in df.columns if name not in new_columns),
            *to_aliased_columns(new_columns),
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add only the rate columns listed in ``features``."""
        return self.describe(df).select(
            *map(quoted, dict.fromkeys([*df.columns, *self.features]))
        )

    def save(self, folder: str) -> None:
        self.levels.write.parquet(files.join(folder, "levels"))
        metadata = {
            name: value for name, value in vars(self).items() if name != "levels"
        }
        files.write_json(
            self.levels.sparkSession, files.join(folder, "rates.json"), metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TargetEncoder:
        metadata = files.read_json(spark, files.join(folder, "rates.json"))
        return cls(spark.read.parquet(files.join(folder, "levels")), **metadata)

    def _lookup(self, column_index: int, join_key: str) -> Counted:
        levels_df = self.levels.filter(f"place = {column_index}")
        return Counted(
            levels_df.selectExpr(
                f"level AS {join_key}",
                f"struct(n_rows, positives) AS _counts_{column_index}",
            )
        )

    def _n_earlier(self, df: DataFrame) -> str:
        """Return SQL counting the fitted periods before each row's. Unseen periods are compared in the column's data type."""
        period_col = quoted(self.period)
        dtype = dict(df.dtypes)[self.period]
        when_clauses = " ".join(
            f"WHEN {literal(period)} THEN {index}"
            for index, period in enumerate(self.periods)
        )
        fallback_sql = " + ".join(
            f"if(try_cast({literal(period)} AS {dtype}) < {period_col}, 1, 0)"
            for period in self.periods
        )
        return f"CASE string({period_col}) {when_clauses} ELSE {fallback_sql} END"


def rate_column_names(columns: Sequence[str]) -> list[str]:
    return [f"{name}_rate" for name in columns]


def _category_level_sql(df: DataFrame, name: str) -> str:
    if name not in df.columns:
        raise Refused(f"The rows lack the category column {name}")
    return to_category_level(category_text_sql(name, dict(df.dtypes)[name]))
