"""Load CSV deliveries into the observation table, accepting or rejecting each one atomically."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lotwatch.functions.sql import to_ddl, to_aliased_columns
from lotwatch.operators.constraints import (
    IS_VALID,
    find_batch_key_conflicts,
    find_rejected_batches,
    parse_lines,
)
from lotwatch.operators.joins import lookup_join, union_all
from lotwatch.plans.ingest.observations import (
    IS_ML_READY,
    OBSERVATION_CONSTRAINTS,
    UNIQUE_KEYS,
    observation_index,
    register_views,
    summarize_observations,
)
from lotwatch.session import run_in_parallel
from lotwatch.sources.deliveries import read_deliveries
from lotwatch.sources.schemas import FIELD_SAMPLES
from lotwatch.sources.versioned import VersionedTable
from lotwatch.sources.workspace import checkpointed

log = logging.getLogger(__name__)


def load_lines(lines: DataFrame, table: VersionedTable) -> DataFrame:
    """Append valid deliveries and return upload_id, status, n_lines, n_loaded and n_ml for every delivery.

    ``lines`` contains upload_id, malformed and the table's columns as strings. The result is equivalent to loading
    deliveries sequentially by ascending upload_id: 'bad_value' if a line cannot be parsed, otherwise
    'duplicate_key' if a key is duplicated within the delivery or already exists, otherwise 'loaded'. In practice,
    all deliveries are validated together and the accepted ones are appended in a single commit. Small loads use
    the key index to read only the relevant data files.
    """
    parsed_lines = checkpointed(
        parse_lines(lines, OBSERVATION_CONSTRAINTS, ["upload_id", "malformed"])
    )
    agg_exprs = {
        "n_lines": "count(*)",
        "n_ml": f"count_if({IS_ML_READY})",
        "faulty": f"any(malformed OR NOT {IS_VALID})",
    }
    deliveries = parsed_lines.groupBy("upload_id").agg(*to_aliased_columns(agg_exprs))
    existing_rows = observation_index(table).candidates(parsed_lines, UNIQUE_KEYS)
    batch_keys, conflicts = find_batch_key_conflicts(
        parsed_lines, existing_rows, OBSERVATION_CONSTRAINTS, "upload_id"
    )
    conflicting_ids = conflicts.selectExpr("upload_id", "true AS clashes").distinct()
    deliveries = checkpointed(deliveries.join(conflicting_ids, "upload_id", "left"))

    candidate_ids = deliveries.filter("NOT faulty AND clashes IS NULL").select(
        "upload_id"
    )
    rejected_ids = find_rejected_batches(
        lookup_join(batch_keys, candidate_ids, ["upload_id"]), "upload_id"
    )
    status_expr = "CASE WHEN faulty THEN 'bad_value' WHEN clashes OR outrun THEN 'duplicate_key' ELSE 'loaded' END"
    load_results = checkpointed(
        deliveries.join(
            rejected_ids.selectExpr("upload_id", "true AS outrun"), "upload_id", "left"
        )
        .selectExpr("*", f"{status_expr} AS status")
        .selectExpr(
            "upload_id",
            "status",
            "n_lines",
            "if(status = 'loaded', n_lines, 0) AS n_loaded",
            "if(status = 'loaded', n_ml, 0) AS n_ml",
        )
    )
    accepted_lines = lookup_join(
        parsed_lines,
        load_results.filter("status = 'loaded'").select("upload_id"),
        ["upload_id"],
    )
    table.append(accepted_lines.selectExpr(*FIELD_SAMPLES))
    return load_results


def load_deliveries(
    spark: SparkSession, source: str, target: str, line_breaks: bool = True
) -> DataFrame:
    """Load the CSV deliveries at ``source``, in name order, into the observation table at ``target``.

    Create the table if it does not exist. After loading, register the views, update the key index and reconcile
    row counts. The load is atomic and idempotent: an aborted load commits nothing, and a rerun rejects
    already loaded deliveries as duplicates.
    """
    table = VersionedTable(spark, target).create_if_absent(to_ddl(FIELD_SAMPLES))
    previous_snapshot = table.read()
    load_results = load_lines(
        read_deliveries(spark, source, list(FIELD_SAMPLES), line_breaks), table
    )
    register_views(table.read())

    loaded_counts = load_results.selectExpr("n_loaded AS total_rows", "n_ml AS ml_rows")
    expected = union_all([summarize_observations(previous_snapshot), loaded_counts])
    expected = expected.agg(
        *to_aliased_columns(
            {"total_rows": "sum(total_rows)", "ml_rows": "sum(ml_rows)"}
        )
    )
    actual = summarize_observations(table.read()).select(*expected.columns)
    expected, actual, _ = run_in_parallel(
        spark, [expected.first, actual.first, observation_index(table).update]
    )
    if actual != expected:
        raise RuntimeError(
            f"After the load, {target} holds {actual} instead of {expected}"
        )
    log.info(
        "%s now holds %d observations, %d of them fit for learning", target, *actual
    )
    return load_results
