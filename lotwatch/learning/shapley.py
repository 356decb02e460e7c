"""Estimate Shapley values of predicted probabilities by permutation sampling, for any model family.

The value of a coalition is the predicted probability with all other features set to their baseline (typical) values.
Within a permutation, each feature is assigned its marginal contribution, so the contributions are exactly additive.
Each permutation is paired with its reverse (antithetic sampling), which cancels the error from pairwise interactions.
Coalitions are exploded into rows and scored by the model. Linear models use cumulative sums of their terms instead.
Records whose standard errors are still too large are sampled again in the next iteration.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.errors import Refused
from lotwatch.functions.sql import name_at_index, to_aliased_columns, quoted
from lotwatch.learning.inputs import INPUTS
from lotwatch.learning.models import LINEAR_FAMILIES, Model
from lotwatch.operators.joins import union_all
from lotwatch.operators.metrics import SCORE
from lotwatch.session import get_shuffle_partitions
from lotwatch.sources.workspace import checkpointed

_STANDARD_ERROR_SQL = (
    "sqrt(greatest(square - total * total / n_pairs, 0) / (n_pairs - 1) / n_pairs)"
)
# Maximum permutation pairs per row, and the approximate maximum number of contributions a task processes at once.
_ROW_PAIRS, _CHUNK_CREDITS = 16, 50_000


@dataclass(frozen=True)
class SamplingConfig:
    """Convergence settings for permutation sampling.

    Sampling starts with ``first_pairs`` permutation pairs and doubles the count until no standard error exceeds
    ``max_error``. Contributions lie between -1 and 1, so it always terminates.
    """

    max_error: float = 0.003
    first_pairs: int = 16
    seed: int = 42

    def __post_init__(self) -> None:
        if self.max_error <= 0 or self.first_pairs < 2:
            raise Refused(
                "Shapley values need a positive max_error, and at least two pairs of orders to measure it"
            )


def compute_shapley_values(
    model: Model, df: DataFrame, row_id: str, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return one row per record and ``feature``, with the estimated ``contribution`` and its ``standard_error``.

    A record's contributions plus ``base_probability``, the score of the baseline record, sum to its ``SCORE``.
    Permutations are seeded by the record id, so results do not depend on other records or on partitioning.
    """
    spark = df.sparkSession
    features = model.encoder.features
    typical = [
        "double(NULL)" if value is None else f"{float(value)!r}D"
        for value in model.encoder.typical()
    ]
    base_score = model.predict(
        spark.range(1).selectExpr(f"array({', '.join(typical)}) AS {INPUTS}")
    ).first()[SCORE]
    encoded_df = model.encoder.encode(df).selectExpr(f"{quoted(row_id)} AS id", INPUTS)
    records = checkpointed(
        model.predict(encoded_df).withColumn("record", F.monotonically_increasing_id())
    )

    aggs = {"n_pairs": "sum(n_pairs)"} | {
        name: f"array({', '.join(f'sum({name}[{slot}])' for slot in range(len(features)))})"
        for name in ("totals", "squares")
    }
    errors_sql = (
        f"zip_with(totals, squares, (total, square) -> {_STANDARD_ERROR_SQL}) AS errors"
    )
    sample_fn = (
        _sample_linear_contributions
        if model.family in LINEAR_FAMILIES
        else _sample_coalition_contributions
    )

    pending_df = records
    previous_dfs = []
    converged_dfs = []
    pairs = range(config.first_pairs)
    while True:
        # Each record is scored hundreds of times, so use more partitions than the data size would suggest.
        partitioned_df = pending_df.repartition(get_shuffle_partitions(spark), "record")
        samples_df = union_all(
            [
                *previous_dfs,
                sample_fn(model, partitioned_df, typical, pairs, config.seed),
            ]
        )
        sums_df = checkpointed(
            samples_df.groupBy("record")
            .agg(*to_aliased_columns(aggs))
            .selectExpr("*", errors_sql)
        )
        exceeds_tolerance = (
            F.nanvl(F.array_max("errors"), F.lit(0.0)) > config.max_error
        )
        converged_dfs.append(sums_df.filter(~exceeds_tolerance))
        if (unconverged_df := sums_df.filter(exceeds_tolerance)).isEmpty():
            break
        pending_df = records.join(unconverged_df, "record", "left_semi")
        previous_dfs = [unconverged_df]
        pairs = range(pairs.stop, 2 * pairs.stop)

    columns = {
        row_id: "id",
        "feature": name_at_index(features, "slot"),
        "contribution": "totals[slot] / n_pairs",
        "standard_error": "error",
        "base_probability": f"{base_score!r}D",
    }
    result_df = (
        union_all(converged_dfs)
        .join(records, "record")
        .selectExpr("*", "posexplode(errors) AS (slot, error)")
    )
    return result_df.select(*to_aliased_columns(columns), SCORE)


def mean_absolute_contributions(df: DataFrame) -> DataFrame:
    """Aggregate the output of ``compute_shapley_values`` by feature, largest mean absolute contribution first."""
    aggs = {
        "mean_abs_contribution": "avg(abs(contribution))",
        "mean_standard_error": "avg(standard_error)",
        "n_records": "count(*)",
    }
    return (
        df.groupBy("feature")
        .agg(*to_aliased_columns(aggs))
        .orderBy(F.desc("mean_abs_contribution"), "feature")
    )


def _sample_coalition_contributions(
    model: Model, records: DataFrame, typical: Sequence[str], pairs: range, seed: int
) -> DataFrame:
    """Return the mean feature contributions (``totals``) and their ``squares`` per record and permutation pair."""
    n_features = len(typical)
    sort_keys_sql = ", ".join(
        f"struct(xxhash64(draw, {slot}) AS lot, {slot} AS turn)"
        for slot in range(n_features)
    )
    ranks_sql = f"sort_array(array({sort_keys_sql})).turn AS turns"
    masked = (
        f"if((turns[{slot}] < size) = forward, {INPUTS}[{slot}], {value})"
        for slot, value in enumerate(typical)
    )
    coalitions_df = (
        records.selectExpr(
            "record",
            "id",
            INPUTS,
            f"explode(sequence({pairs.start}, {pairs.stop - 1})) AS pair",
        )
        .selectExpr("record", INPUTS, f"xxhash64({seed:d}, id, pair) AS draw")
        .selectExpr("*", ranks_sql)
        .selectExpr("*", f"explode(sequence(0, {n_features})) AS size")
        .selectExpr("*", "explode(array(true, false)) AS forward")
        .selectExpr(
            "record",
            "draw",
            "size",
            "forward",
            f"array({', '.join(masked)}) AS {INPUTS}",
        )
    )
    # The reversed permutation visits the complements of the same coalitions, so one difference per size covers both.
    diff_template = f"sum(if(size = {{}}, if(forward, {SCORE}, -{SCORE}), 0))"
    diffs_sql = f"array({', '.join(map(diff_template.format, range(n_features + 1)))})"
    return (
        model.predict(coalitions_df)
        .groupBy("record", "draw")
        .agg(*to_aliased_columns({"gaps": diffs_sql}))
        .selectExpr("*", ranks_sql)
        .selectExpr(
            "record",
            "1L AS n_pairs",
            "transform(turns, turn -> (gaps[turn + 1] - gaps[turn]) / 2) AS totals",
        )
        .selectExpr("*", "transform(totals, total -> total * total) AS squares")
    )


def _sample_linear_contributions(
    model: Model, records: DataFrame, typical: Sequence[str], pairs: range, seed: int
) -> DataFrame:
    """Compute the equivalent of ``_sample_coalition_contributions`` for a linear model.

    Uses the same permutations, but each output row holds sums over ``n_pairs`` pairs.
    """
    n_features = len(typical)
    terms_sql = f"array({', '.join(model.terms)}) AS terms"
    baseline_df = records.sparkSession.range(1).selectExpr(
        f"array({', '.join(typical)}) AS {INPUTS}"
    )
    base_terms = np.array(baseline_df.selectExpr(terms_sql).first().terms)
    base_log_odds = model.predictor.intercept + base_terms.sum()

    def score_coalitions(steps: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return 1 - 1 / (
                1 + np.exp(np.insert(steps, 0, base_log_odds, axis=1).cumsum(axis=1))
            )

    def sum_contributions(chunk: pa.RecordBatch) -> pa.RecordBatch:
        n_pairs = chunk["lots"].value_lengths().to_numpy().astype(np.int64)
        ranks = (
            chunk["lots"]
            .flatten()
            .flatten()
            .to_numpy()
            .reshape(-1, n_features)
            .argsort(axis=1, kind="stable")
        )
        deltas = (
            chunk["terms"].flatten().to_numpy().reshape(-1, n_features) - base_terms
        )
        steps = np.empty(ranks.shape)
        np.put_along_axis(steps, ranks, deltas.repeat(n_pairs, axis=0), axis=1)
        score_diffs = (
            score_coalitions(steps) - score_coalitions(steps[:, ::-1])[:, ::-1]
        )
        contribs = np.take_along_axis(np.diff(score_diffs) / 2, ranks, axis=1)
        starts = n_pairs.cumsum() - n_pairs
        offsets = np.arange(len(chunk) + 1) * n_features
        totals, squares = (
            pa.ListArray.from_arrays(offsets, np.add.reduceat(arr, starts).ravel())
            for arr in (contribs, contribs**2)
        )
        return pa.record_batch(
            {
                "record": chunk["record"],
                "n_pairs": n_pairs,
                "totals": totals,
                "squares": squares,
            }
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_rows = 1 + _CHUNK_CREDITS // (_ROW_PAIRS * n_features)
        for batch in batches:
            yield from (
                sum_contributions(batch.slice(start, n_rows))
                for start in range(0, len(batch), n_rows)
            )

    last = pairs.stop - 1
    seeds_sql = f"transform(sequence(start, least(start + {_ROW_PAIRS - 1}, {last})), pair -> xxhash64({seed:d}, id, pair))"
    sort_keys_sql = ", ".join(f"xxhash64(draw, {slot})" for slot in range(n_features))
    return (
        records.selectExpr("record", "id", terms_sql)
        .selectExpr(
            "*", f"explode(sequence({pairs.start}, {last}, {_ROW_PAIRS})) AS start"
        )
        .selectExpr(
            "record",
            "terms",
            f"transform({seeds_sql}, draw -> array({sort_keys_sql})) AS lots",
        )
        .mapInArrow(
            process_batches,
            "record bigint, n_pairs bigint, totals array<double>, squares array<double>",
        )
    )
