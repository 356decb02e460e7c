"""Enforce a table's type, not-null and unique key constraints on raw string records."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.parsing import PARSERS
from lotwatch.functions.sql import literal, quoted
from lotwatch.operators.joins import Counted
from lotwatch.sources.workspace import checkpointed

VIOLATIONS = "violations"
IS_VALID = f"size({VIOLATIONS}) = 0"
KEY_COLUMNS = ("key_no", "key")


@dataclass(frozen=True)
class TableConstraints:
    """The schema and constraints that a table's rows must satisfy.

    ``columns`` maps names to SQL types. ``defaults`` holds SQL values that replace nulls, and ``text_forms``
    holds parsers for string columns that require a specific format.
    """

    columns: Mapping[str, str]
    required: Collection[str] = ()
    unique_keys: Sequence[Sequence[str]] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    text_forms: Mapping[str, Callable[[str], str]] = field(default_factory=dict)


def parse_lines(
    raw_df: DataFrame, rules: TableConstraints, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the string columns of ``raw_df`` into the table's types, passing the ``keep`` columns through.

    Empty strings are treated as null, and values of non-string types are trimmed before parsing.
    ``VIOLATIONS`` lists the column_name, rule and raw_value of each field that is 'missing' (required but
    null) or 'unreadable' (cannot be parsed as its type).
    """
    parse_exprs = []
    typed_exprs = []
    violation_exprs = []
    for name, data_type in rules.columns.items():
        raw, value = quoted(name), quoted(f"_typed_{name}")
        is_present, checks = f"{raw} <> ''", []
        if name in rules.text_forms or data_type != "string":
            parse_expr = (
                rules.text_forms[name](raw)
                if data_type == "string"
                else PARSERS[data_type](f"trim({raw})")
            )
            parse_exprs.append(
                f"if({is_present}, {parse_expr}, {rules.defaults.get(name, 'NULL')}) AS {value}"
            )
            checks.append((f"{is_present} AND {value} IS NULL", "unreadable"))
        else:
            value = f"if({is_present}, {raw}, {rules.defaults.get(name, 'NULL')})"
        if name in rules.required:
            checks.append((f"{value} IS NULL", "missing"))
        typed_exprs.append(f"{value} AS {raw}")
        if checks:
            cases = [
                f"WHEN {condition} THEN named_struct('column_name', {literal(name)}, 'rule', '{rule}', 'raw_value', {raw})"
                for condition, rule in checks
            ]
            violation_exprs.append(f"CASE {' '.join(cases)} END")
    violations = f"array_compact(array({', '.join(violation_exprs)})) AS {VIOLATIONS}"
    return raw_df.selectExpr("*", *parse_exprs).selectExpr(
        *map(quoted, keep), *typed_exprs, violations
    )


def explode_keys(
    rows: DataFrame, keys: Sequence[Sequence[str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one row per key in ``keys``.

    ``key_no`` is the key's index, and ``key`` is an array of its values, or null if any of them is null.
    """
    key_exprs = [
        f"if({' AND '.join(f'{quoted(name)} IS NOT NULL' for name in key)},"
        f" array({', '.join(f'string({quoted(name)})' for name in key)}), NULL)"
        for key in keys
    ]
    return rows.selectExpr(
        *map(quoted, keep),
        f"posexplode(array({', '.join(key_exprs)})) AS (key_no, key)",
    )


def explode_unique_keys(
    rows: DataFrame, rules: TableConstraints, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply ``explode_keys`` to the table's unique keys, dropping keys that contain a null."""
    return explode_keys(rows, rules.unique_keys, keep).filter("key IS NOT NULL")


def find_batch_key_conflicts(
    rows: DataFrame, existing_df: DataFrame, rules: TableConstraints, batch_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return each batch's distinct keys, and those that are duplicated within the batch or already stored.

    When the incoming keys are few enough to broadcast, the existing keys are scanned without a shuffle.
    """
    key_counts = Counted(
        explode_unique_keys(rows, rules, [batch_col])
        .groupBy(batch_col, *KEY_COLUMNS)
        .count()
    )
    existing_matches = explode_unique_keys(existing_df, rules).join(
        key_counts.join_side(), list(KEY_COLUMNS)
    )
    conflicts = (
        key_counts.rows.filter("count > 1")
        .unionByName(existing_matches)
        .select(batch_col, *KEY_COLUMNS)
        .distinct()
    )
    return key_counts.rows.select(batch_col, *KEY_COLUMNS), conflicts


def find_rejected_batches(batch_keys: DataFrame, batch_col: str) -> DataFrame:
    """Return the batches that would violate a unique key if each were loaded atomically, in ascending order.

    A batch is accepted if it is the earliest for all its keys. Later batches that share a key with it are
    rejected, which frees their other keys for subsequent batches. Each iteration resolves all such batches at
    once and considers only keys that still conflict, so the number of iterations depends on the longest chain
    of conflicts rather than the number of batches.

    Keys shared by the same set of batches are equivalent, so only one representative key per set is processed.
    """
    batch_set_hashes = [
        F.bit_xor(F.xxhash64(F.lit(salt), batch_col)).alias(salt)
        for salt in ("upper", "lower")
    ]
    shared_keys = (
        batch_keys.groupBy(*KEY_COLUMNS)
        .agg(F.count("*").alias("rivals"), *batch_set_hashes)
        .filter("rivals > 1")
    )
    representative_keys = Counted(
        shared_keys.groupBy("upper", "lower")
        .agg(F.min(F.struct(*KEY_COLUMNS)).alias("one"))
        .select("one.*")
    )
    rejected = batch_keys.select(batch_col).limit(0)
    batch_keys = batch_keys.join(
        representative_keys.join_side(), list(KEY_COLUMNS), "left_semi"
    )
    while True:
        earliest_batches = batch_keys.groupBy(*KEY_COLUMNS).agg(
            F.min(batch_col).alias("leader"), F.count("*").alias("rivals")
        )
        conflicts = checkpointed(
            batch_keys.join(
                earliest_batches.filter("rivals > 1").drop("rivals"), list(KEY_COLUMNS)
            )
        )
        if conflicts.isEmpty():
            return rejected
        blocked = (
            conflicts.filter(F.col(batch_col) > F.col("leader"))
            .select(batch_col, "leader")
            .distinct()
        )
        unresolved = blocked.select(F.col(batch_col).alias("leader"))
        newly_rejected = blocked.join(unresolved, "leader", "left_anti").select(
            batch_col
        )
        rejected = checkpointed(rejected.unionByName(newly_rejected).distinct())
        batch_keys = conflicts.drop("leader").join(rejected, batch_col, "left_anti")


def get_latest_per_key(
    rows: DataFrame, key: str, order: Sequence[str], totals: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the greatest ``order`` for each key, with the ``totals`` columns summed per key."""
    payload = F.struct(
        *[name for name in rows.columns if name != key and name not in totals]
    )
    latest_df = rows.groupBy(key).agg(
        F.max_by(payload, F.struct(*order)).alias("_newest"),
        *[F.sum(name).alias(name) for name in totals],
    )
    return latest_df.select(key, "_newest.*", *totals).select(*rows.columns)
