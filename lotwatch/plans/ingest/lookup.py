"""Look up stored observations by record ID, sheet position, visit, content fingerprint or lot."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lotwatch.errors import Refused
from lotwatch.functions.sql import to_ddl, name_at_index, to_aliased_columns
from lotwatch.operators.constraints import KEY_COLUMNS, explode_keys
from lotwatch.operators.joins import Counted, lookup_join
from lotwatch.operators.key_filter import KeyFilter
from lotwatch.plans.ingest.observations import (
    IS_USABLE,
    OBSERVATION_KEYS,
    observation_index,
)
from lotwatch.plans.ingest.uploads import typed_uploads
from lotwatch.session import run_in_parallel
from lotwatch.sources.key_index import KeyIndex
from lotwatch.sources.literals import create_literal_df
from lotwatch.sources.schemas import FIELD_SAMPLES
from lotwatch.sources.tables import read_table
from lotwatch.sources.versioned import VersionedTable
from lotwatch.sources.workspace import make_unique_path


def store_observations(observations: DataFrame, target: str) -> KeyIndex:
    """Append observations to the table at ``target`` and update its key index.

    Rows are range-partitioned by lot and date, so each lot or visit spans few files. Including the record ID
    lets a large lot be split across partitions.
    """
    table = VersionedTable(observations.sparkSession, target)
    sort_columns = ["environmental_lot_key", "fecha", "record_id"]
    table.append(
        observations.select(*FIELD_SAMPLES)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    index = observation_index(table)
    index.update()
    return index


def find_observations(
    spark: SparkSession, table: str, key: str, values: DataFrame | Iterable[Sequence]
) -> DataFrame:
    """Return the full stored rows whose ``key``, one of ``OBSERVATION_KEYS``, matches any of ``values``.

    ``values`` is a DataFrame with the key columns, or rows with one value per key column. Values may be strings.
    """
    observation_table = VersionedTable(spark, table)
    if not observation_table.exists or key not in OBSERVATION_KEYS:
        raise Refused(
            f"A lookup needs a loaded table at {table}, and one of the keys {list(OBSERVATION_KEYS)}"
        )
    if not isinstance(values, DataFrame):
        key_columns = OBSERVATION_KEYS[key]
        string_rows = [
            [value if value is None else str(value) for value in row] for row in values
        ]
        if any(len(row) != len(key_columns) for row in string_rows):
            raise Refused(
                f"Each value of the key {key} needs the parts {list(key_columns)}"
            )
        values = create_literal_df(
            spark, string_rows, to_ddl(dict.fromkeys(key_columns, "string"))
        )
    return observation_index(observation_table).matching(key, values)


def find_stored_matches(lines: DataFrame, index: KeyIndex) -> DataFrame:
    """Return the match count and latest stored match for each ``line_id`` and key in the parsed ``lines``.

    Stored rows are aggregated by key before the join, so skewed keys cannot cause a many-to-many row explosion.
    """
    keys = list(index.keys.values())
    lookup_keys = explode_keys(lines, keys, ["line_id"])
    match_columns = ["ingested_at_utc", "record_id", "fecha", "ninfas_tallo"]
    stored_keys = explode_keys(
        index.candidates(lines, index.keys),
        keys,
        [*match_columns, "flag_duplicado_exacto"],
    )
    key_filter = KeyFilter(
        Counted(lookup_keys.select("key").dropna().distinct()), "key"
    )
    agg_exprs = {
        "n_matches": "count(*)",
        "n_usable": f"count_if({IS_USABLE})",
        "latest": f"max(struct({', '.join(match_columns)}))",
    }
    matches = (
        key_filter.keep(stored_keys.dropna(subset="key"), "key")
        .groupBy(*KEY_COLUMNS)
        .agg(*to_aliased_columns(agg_exprs))
    )
    return lookup_join(lookup_keys, matches, KEY_COLUMNS, "left").selectExpr(
        "line_id",
        f"{name_at_index(index.keys, 'key_no')} AS key_name",
        "coalesce(n_matches, 0) AS n_matches",
        "coalesce(n_usable, 0) AS n_usable",
        *(f"latest.{name} AS latest_{name}" for name in match_columns[1:]),
    )


def observation_lookup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Look up each valid uploaded line by every key in the indexed observation table.

    If no table exists at ``target``, it is first created from the observations in ``data_dir``.
    """
    table = VersionedTable(spark, target or make_unique_path(spark, "observations"))

    def get_or_create_index() -> KeyIndex:
        if table.exists:
            return observation_index(table)
        return store_observations(
            read_table(spark, data_dir, "field_samples"), table.path
        )

    return find_stored_matches(
        *run_in_parallel(
            spark, [lambda: typed_uploads(spark, data_dir), get_or_create_index]
        )
    )
