"""Feature encoding and training set preparation."""

from __future__ import annotations

import json
import math
import threading
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import (
    Bucketizer,
    OneHotEncoder,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.errors import Refused
from lotwatch.functions.numbers import finite_or_null
from lotwatch.functions.sql import literal, to_aliased_columns, quoted
from lotwatch.functions.text import to_category_level
from lotwatch.learning.folds import Fold, class_weight_sql, assign_folds
from lotwatch.learning.roles import ColumnRoles
from lotwatch.learning.settings import RunSettings
from lotwatch.operators.categories import category_text_sql, value_counts
from lotwatch.operators.distributions import finite_array_sql
from lotwatch.operators.metrics import LABEL
from lotwatch.operators.ordered import with_row_number
from lotwatch.sources.workspace import checkpointed

INPUTS = "_inputs"
ROUNDED = "_rounded"
VECTOR = "_features"
WEIGHT = "_weight"
# Trees evaluate every value of a nominal slot at each node, so higher-cardinality features span several slots.
MAX_SLOT_CARDINALITY = 256
_LEVELS_PER_SLOT = MAX_SLOT_CARDINALITY - 1
# Levels are stored in the model. A column with more than this many is an identifier rather than a category.
_MAX_LEVELS = 1_000_000
_MAX_PARTITION_ROWS = 1_000_000
# Sample size for computing numeric bins, consistent with Spark's own binning.
_BIN_SAMPLE_ROWS = 10_000


def clean_inputs(dataset: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Select ID, period, target, categoricals with an explicit missing level, and numerics as finite doubles or null."""
    dtypes = dict(dataset.dtypes)
    exprs = {name: quoted(name) for name in (roles.row_id, roles.period, roles.target)}
    exprs |= {
        name: to_category_level(category_text_sql(name, dtypes[name]))
        for name in roles.categorical
    }
    exprs |= {name: finite_or_null(quoted(name)) for name in roles.numeric}
    return dataset.select(*to_aliased_columns(exprs))


def index_fold_levels(
    dataset: DataFrame, roles: ColumnRoles, folds: Sequence[Fold]
) -> DataFrame:
    """Return each fold's categorical levels, the splits they occur in, and a ``code`` shared by both splits.

    Training levels are indexed first, so the validation period never changes their codes.
    """
    counts_df = value_counts(
        dataset, roles.categorical, by=[roles.period], missing_as_level=True
    )
    levels_df = (
        assign_folds(counts_df, roles, folds)
        .groupBy(
            "fold", *to_aliased_columns({"feature": "column_name", "level": "value"})
        )
        .agg(
            *to_aliased_columns(
                {
                    "in_train": "any(role = 'train')",
                    "in_validation": "any(role = 'validation')",
                }
            )
        )
    )
    numbered_df = with_row_number(
        levels_df, ["fold", "feature"], [F.desc("in_train"), "level"], "number"
    )
    return numbered_df.selectExpr(*levels_df.columns, "int(number - 1) AS code")


class FeatureSlot(NamedTuple):
    """A feature vector entry: its source feature index, SQL expression over ``INPUTS``, and cardinality if nominal."""

    feature: int
    sql: str
    n_values: int = 0


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes a row as one number per feature, then losslessly expands those into a feature vector.

    A categorical value maps to its index in ``levels``, which lists the training levels by descending frequency. Unseen
    levels share one extra index at the end. Numeric values pass through, or become null if missing or non-finite;
    ``ranges`` holds their training min and max, and ``moments`` their mean and population standard deviation.
    """

    features: Sequence[str]
    levels: Mapping[str, Sequence[str]]
    ranges: Mapping[str, Sequence[float]]
    # Excluded from repr and equality because floating-point rounding makes these depend on row order.
    moments: Mapping[str, Sequence[float | None]] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def fit(cls, rows: DataFrame, roles: ColumnRoles) -> FeatureEncoder:
        levels = {name: [] for name in roles.categorical}
        if levels:
            counts_df = value_counts(rows, roles.categorical, missing_as_level=True)
            ranked_levels = sorted(
                counts_df.selectExpr("column_name", "-n_rows", "value").take(
                    _MAX_LEVELS + 1
                )
            )
            if len(ranked_levels) > _MAX_LEVELS:
                raise Refused(
                    f"The categories have over {_MAX_LEVELS} levels; name the largest as rate_columns"
                )
            for name, _, level in ranked_levels:
                levels[name].append(level)
        ranges = dict.fromkeys(roles.numeric, [0.0, 0.0])
        moments = dict.fromkeys(roles.numeric, [None, None])
        if roles.numeric:
            exploded_df = rows.selectExpr(
                f"posexplode({finite_array_sql(roles.numeric)}) AS (place, value)"
            ).dropna()
            agg_exprs = map(
                F.expr,
                [
                    "min(value)",
                    "max(value)",
                    finite_or_null("avg(value)"),
                    finite_or_null("stddev_pop(value)"),
                ],
            )
            for index, *stats in exploded_df.groupBy("place").agg(*agg_exprs).collect():
                ranges[roles.numeric[index]], moments[roles.numeric[index]] = (
                    stats[:2],
                    stats[2:],
                )
        return cls(roles.features, levels, ranges, moments)

    def typical(self) -> list[float | None]:
        """Return baseline ``INPUTS``: the mean of each numeric feature and the mode of each categorical feature."""
        return [
            0 if name in self.levels else self.moments[name][0]
            for name in self.features
        ]

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the ``INPUTS`` array column. Raises ``Refused`` if a feature column is missing."""
        dtypes = dict(rows.dtypes)
        if missing_cols := [name for name in self.features if name not in dtypes]:
            raise Refused(f"The rows lack the feature columns {missing_cols}")
        level_exprs = {
            f"_level_{index}": category_text_sql(name, dtypes[name])
            for index, name in enumerate(self.levels)
        }
        code_cols = {name: f"_code_{index}" for index, name in enumerate(self.levels)}
        if code_cols:
            indexer = StringIndexerModel.from_arrays_of_labels(
                [list(levels) for levels in self.levels.values()],
                list(level_exprs),
                list(code_cols.values()),
                "keep",
            )
            rows = indexer.transform(
                rows.select(
                    "*",
                    *to_aliased_columns(
                        {
                            name: to_category_level(expr)
                            for name, expr in level_exprs.items()
                        }
                    ),
                )
            )
        inputs_sql = ", ".join(
            code_cols.get(name) or finite_or_null(quoted(name))
            for name in self.features
        )
        return rows.withColumn(INPUTS, F.expr(f"array({inputs_sql})")).drop(
            *level_exprs, *code_cols.values()
        )

    def slots(
        self, linear: bool = False, standardised: bool = False
    ) -> list[FeatureSlot]:
        """Return the vector slots. Numeric features get a min-imputed value and a missing indicator. Categorical
        features get one slot per ``_LEVELS_PER_SLOT`` levels, with a code for each and one shared by all other levels.

        With ``linear``, levels are one-hot encoded instead and numeric values are scaled down to about 1. With
        ``standardised``, numeric values become z-scores, or 0 if missing or if the variance is zero or non-finite.
        """
        slots = []
        for index, name in enumerate(self.features):
            value = f"{INPUTS}[{index}]"
            if name in self.levels and linear:
                slots += [
                    FeatureSlot(index, f"{value} = {code}")
                    for code in range(len(self.levels[name]))
                ]
            elif name in self.levels:
                slots += _build_nominal_slots(index, value, len(self.levels[name]))
            elif standardised:
                (min_value, max_value), (mean, stddev) = (
                    self.ranges[name],
                    self.moments[name],
                )
                has_variance = min_value < max_value and stddev and mean is not None
                z_score_sql = f"coalesce(({value} - ({mean!r}D)) / {stddev!r}D, 0)"
                slots.append(FeatureSlot(index, z_score_sql if has_variance else "0"))
            else:
                min_value, max_value = self.ranges[name]
                scale = max(abs(min_value), abs(max_value), 1.0) if linear else 1.0
                slots += [
                    FeatureSlot(
                        index, f"coalesce({value}, {min_value!r}D) / {scale!r}D"
                    ),
                    FeatureSlot(index, f"isnull({value})"),
                ]
        return slots

    def with_linear_vector(
        self, encoded_df: DataFrame, standardised: bool = False
    ) -> DataFrame:
        """Add the linear slots as a sparse ``VECTOR``, so row size scales with features rather than levels."""
        columns, indicator_cols = {}, {}
        for index, slot in enumerate(
            self.slots(linear=True, standardised=standardised)
        ):
            levels = self.levels.get(self.features[slot.feature])
            code_col = f"_code_{slot.feature}"
            if levels is None:
                columns[f"_slot_{index}"] = F.expr(
                    f"double({slot.sql}) AS _slot_{index}"
                )
            elif code_col not in columns:
                # The last code is reserved for unseen levels and gets no indicator.
                nominal_metadata = {
                    "ml_attr": {"type": "nominal", "num_vals": len(levels) + 1}
                }
                columns[code_col] = F.col(INPUTS)[slot.feature].alias(
                    code_col, metadata=nominal_metadata
                )
                indicator_cols[code_col] = f"_indicators_{slot.feature}"
        slots_df = encoded_df.select("*", *columns.values())
        if indicator_cols:
            one_hot = OneHotEncoder(
                inputCols=list(indicator_cols), outputCols=list(indicator_cols.values())
            )
            slots_df = one_hot.fit(slots_df).transform(slots_df)
        assembler = VectorAssembler(
            inputCols=[indicator_cols.get(name, name) for name in columns],
            outputCol=VECTOR,
        )
        # Strip the assembler's per-slot names, which would otherwise be serialised with every training job.
        stripped_vector = F.col(VECTOR).alias(VECTOR, metadata={"ml_attr": {}})
        return assembler.transform(slots_df).select(
            *map(quoted, encoded_df.columns), stripped_vector
        )


def _build_nominal_slots(place: int, value: str, n_levels: int) -> list[FeatureSlot]:
    """Build nominal slots declaring only values seen in training. Trees route others to the branch with more values."""
    if n_levels <= _LEVELS_PER_SLOT:
        return [FeatureSlot(place, value, n_levels if n_levels > 1 else 0)]
    slots = []
    for start in range(0, n_levels, _LEVELS_PER_SLOT):
        count = min(_LEVELS_PER_SLOT, n_levels - start)
        slot_sql = f"if({value} BETWEEN {start} AND {start + count - 1}, {value} - {start}, {count})"
        slots.append(FeatureSlot(place, slot_sql, count + 1))
    return slots


def assemble_slot_values(slots: Sequence[FeatureSlot]) -> Column:
    return F.expr(f"array({', '.join(f'double({slot.sql})' for slot in slots)})")


def vector(slots: Sequence[FeatureSlot]) -> Column:
    """Build the ``VECTOR`` column, with ML attribute metadata marking the nominal slots."""
    nominal_attrs = [
        {"idx": index, "num_vals": slot.n_values}
        for index, slot in enumerate(slots)
        if slot.n_values
    ]
    attributes = {
        "num_attrs": len(slots),
        "attrs": {"nominal": nominal_attrs} if nominal_attrs else {},
    }
    return array_to_vector(assemble_slot_values(slots)).alias(
        VECTOR, metadata={"ml_attr": attributes}
    )


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training data. ``rows`` has ``INPUTS``, ``LABEL``, the ID, ``WEIGHT`` and, for trees, ``ROUNDED``."""

    encoder: FeatureEncoder
    rows: DataFrame
    n_rows: int
    _vectors: dict[Hashable, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _distinct_slots: list[int] = field(
        default_factory=list, init=False, repr=False, compare=False
    )
    _storing: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    @property
    def tree_rows(self) -> DataFrame:
        """Training data for tree models: a ``VECTOR`` of the binned inputs, ``LABEL`` and ``WEIGHT``."""
        return self.tree_rows_of(self.encoder.slots())

    def tree_rows_of(self, slots: Sequence[FeatureSlot]) -> DataFrame:
        """Return ``tree_rows`` restricted to the given encoder slots."""
        binned_df = self.rows.withColumn(INPUTS, F.col(ROUNDED))
        return self._stored(tuple(slots), lambda: binned_df.select("*", vector(slots)))

    @property
    def distinct_slots(self) -> tuple[int, ...]:
        """Indices of the non-constant tree slots, deduplicated by how they order the rows. Never empty.

        Ties between splits go to the first slot, so a tree that considers all slots at every node never uses the rest.
        """
        with self._storing:
            if not self._distinct_slots:
                self._distinct_slots.extend(
                    _deduplicate_slots_by_ordering(self.rows, self.encoder.slots())
                    or [0]
                )
            return tuple(self._distinct_slots)

    def linear_rows(self, standardised: bool) -> DataFrame:
        """Return training data for linear models: a ``VECTOR`` of the linear slots, ``LABEL`` and ``WEIGHT``."""
        kind = "standardised" if standardised else "linear"
        return self._stored(
            kind, lambda: self.encoder.with_linear_vector(self.rows, standardised)
        )

    def _stored(self, kind: str, build_vector_df: Callable[[], DataFrame]) -> DataFrame:
        """Checkpoint the feature vectors once per ``kind`` and reuse them across fits, including concurrent ones.

        Each training iteration is a job that serialises its input's lineage, and the vector's query plan is large.
        """
        with self._storing:
            if kind not in self._vectors:
                self._vectors[kind] = checkpointed(
                    build_vector_df().select(VECTOR, LABEL, WEIGHT)
                )
            return self._vectors[kind]


def _deduplicate_slots_by_ordering(
    rows: DataFrame, slots: Sequence[FeatureSlot]
) -> list[int]:
    """Return the first non-constant slot index per row ordering, found by hashing each value's rows in value order."""
    hashed_df = rows.selectExpr(
        f"{ROUNDED} AS {INPUTS}", "xxhash64(monotonically_increasing_id()) AS row"
    )
    exploded_df = hashed_df.select(
        "row", F.posexplode(assemble_slot_values(slots)).alias("place", "value")
    )
    value_hashes_df = exploded_df.groupBy("place", "value").agg(
        F.bit_xor("row").alias("rows")
    )
    agg_exprs = {
        "n_values": "count(*)",
        "ordering": "xxhash64(sort_array(collect_list(struct(value, rows))).rows)",
    }
    first_index_by_key = {}
    for index, n_values, ordering_hash in sorted(
        value_hashes_df.groupBy("place").agg(*to_aliased_columns(agg_exprs)).collect()
    ):
        if n_values > 1:
            # Keep all high-cardinality slots: Spark rebins them, and may bin two with the same ordering differently.
            first_index_by_key.setdefault(
                (
                    (slots[index].n_values, ordering_hash)
                    if n_values < MAX_SLOT_CARDINALITY
                    else index
                ),
                index,
            )
    return list(first_index_by_key.values())


def build_training_set(
    dataset: DataFrame,
    roles: ColumnRoles,
    periods: Sequence[str],
    settings: RunSettings,
) -> TrainingSet:
    """Encode and weight the labelled rows in ``periods``, with no leakage from other rows.

    Rows are partitioned and sorted by ID, and the partition count depends only on the row count. This makes seeded
    training reproducible regardless of file layout and cluster size.
    """
    labelled_df = roles.labelled_rows_of(dataset, periods)
    n_rows, positives = labelled_df.selectExpr(
        "count(*)", f"sum({roles.label})"
    ).first()
    if not n_rows:
        raise Refused(
            f"There are no labelled rows to train on in the periods {list(periods)}"
        )
    encoder = FeatureEncoder.fit(labelled_df, roles)
    # More partitions mean fewer rows per task, but each one shuffles its own statistics for every tree node. The
    # best trade-off scales roughly with the square root of the row count.
    n_partitions = max(
        math.isqrt(n_rows // 5_000), math.ceil(n_rows / _MAX_PARTITION_ROWS)
    )
    weight_sql = class_weight_sql(
        settings.imbalance, LABEL, f"{positives}L", f"{n_rows - positives}L"
    )
    encoded_df = (
        encoder.encode(labelled_df)
        .select(
            INPUTS,
            *to_aliased_columns({LABEL: roles.label, "_id": quoted(roles.row_id)}),
        )
        .repartition(n_partitions, "_id")
        .sortWithinPartitions("_id")
        .select("*", *to_aliased_columns({WEIGHT: weight_sql}))
    )
    bin_centres = _compute_bin_centres(labelled_df, roles, encoder, settings.max_bins)
    binned_df = with_binned_inputs(
        encoded_df, [bin_centres.get(name, ()) for name in roles.features]
    )
    return TrainingSet(encoder, checkpointed(binned_df), n_rows)


def _compute_bin_centres(
    rows: DataFrame, roles: ColumnRoles, encoder: FeatureEncoder, n_bins: int
) -> dict[str, np.ndarray]:
    """Return up to ``n_bins`` observed values of each numeric feature as bin centres, in ascending order."""
    if not roles.numeric:
        return {}
    sample_df = rows.orderBy(
        F.xxhash64(quoted(roles.row_id)), quoted(roles.row_id)
    ).limit(_BIN_SAMPLE_ROWS)
    sample_table = sample_df.select(
        *to_aliased_columns(
            {name: finite_or_null(quoted(name)) for name in roles.numeric}
        )
    ).toArrow()

    def compute_centres(name: str) -> np.ndarray:
        values = sample_table[name].drop_null().to_numpy()
        if len(centres := np.unique(values)) > n_bins:
            centres = np.unique(
                np.quantile(
                    values, (np.arange(n_bins) + 0.5) / n_bins, method="inverted_cdf"
                )
            )
        if len(centres):
            # Missing values are imputed with the minimum and must share the lowest bin.
            centres[0] = encoder.ranges[name][0]
        return centres

    return {name: compute_centres(name) for name in roles.numeric}


def with_binned_inputs(
    encoded_df: DataFrame, bin_centres: Sequence[Sequence[float]]
) -> DataFrame:
    """Add ``ROUNDED``: each of the ``INPUTS`` rounded to its nearest bin centre, if it has any. Ties round down.

    Spark's ``maxBins`` limits both categorical levels and numeric bins, so numeric features are pre-binned. Trees split
    at the midpoint between two values, which is the bin edge, so unbinned values get the same predictions.
    """
    numeric_exprs, splits, binned_exprs = {}, {}, []
    for index, centres in enumerate(map(np.asarray, bin_centres)):
        value, bucket = f"{INPUTS}[{index}]", "0"
        if len(centres) > 1:
            upper_edges, first_indices = np.unique(
                centres[:-1] / 2 + centres[1:] / 2, return_index=True
            )
            centres = centres[[*first_indices, -1]]
            bucket = f"_bin_{index}"
            # Bucketizer's upper bounds are exclusive, but these bins must include their upper edge.
            splits[bucket] = [
                -math.inf,
                *np.nextafter(upper_edges, math.inf).tolist(),
                math.inf,
            ]
            numeric_exprs[f"_number_{index}"] = value
        centre_sql = f"from_json({literal(json.dumps(centres.tolist()))}, 'array<double>')[int({bucket})]"
        binned_exprs.append(
            f"if(isnull({value}), NULL, {centre_sql})" if len(centres) else value
        )
    binned_df = encoded_df.select("*", *to_aliased_columns(numeric_exprs))
    if splits:
        bucketizer = Bucketizer(
            splitsArray=list(splits.values()),
            inputCols=list(numeric_exprs),
            outputCols=list(splits),
        )
        binned_df = bucketizer.transform(binned_df)
    return binned_df.selectExpr(
        *map(quoted, encoded_df.columns),
        f"array({', '.join(binned_exprs)}) AS {ROUNDED}",
    )
