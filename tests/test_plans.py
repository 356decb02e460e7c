"""Tests for physical plan properties that matter on a large cluster."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lotwatch.operators import constraints
from lotwatch.operators.joins import Counted
from lotwatch.plans.dataset import assembly, audit, category_qa, storage
from lotwatch.plans.explore import lot_keys
from lotwatch.plans.features import climate, plague
from lotwatch.plans.scores import alerts, evaluation
from lotwatch.plans.training import readiness
from lotwatch.sources import deliveries
from lotwatch.sources.workspace import checkpointed
from tests.support import get_bytes_read


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    """Return a function that captures a job's physical plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")

    def get_plan(job) -> str:
        job(session, tiny_dir).explain()
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    "job",
    [
        assembly.labelled_dataset,
        assembly.january_scoring_features,
        audit.spine_audit_summary,
    ],
)
def test_sources_are_aggregated_before_any_shuffle_and_joined_on_keys(plan_of, job):
    plan = plan_of(job)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "geometry_wkt" not in plan and "finca_raw" not in plan
    for broadcast in re.findall(
        r"BroadcastExchange.*?(?:Exchange|Scan [^\n]*)", plan, re.DOTALL
    ):
        is_hot_key_list = "TakeOrderedAndProject(limit=" in broadcast
        is_size_checked_lookup = re.search(
            r"Scan ExistingRDD\[target_rainy_year#\d+,enso_", broadcast
        )
        assert is_hot_key_list or is_size_checked_lookup
    for scan_stage in re.findall(
        r"Exchange(?:(?!Exchange).)*?FileScan", plan, re.DOTALL
    ):
        assert "Aggregate" in scan_stage


def test_largest_table_is_scanned_once_with_predicate_pushdown(plan_of):
    for job in (assembly.labelled_dataset, climate.climate_annual):
        (scan,) = [line for line in plan_of(job).splitlines() if "lot_climate" in line]
        assert "GreaterThanOrEqual(mes,6)" in scan


def test_history_features_require_no_join(plan_of):
    assert "Join" not in plan_of(plague.plague_history_features)


def test_period_filters_are_pushed_down(plan_of):
    assert re.search(r"PushedFilters: \[In\(zafra", plan_of(readiness.class_balance))


@pytest.mark.parametrize("job", [evaluation.score_curves, alerts.threshold_sweep])
def test_score_windows_are_partitioned_by_bucket(plan_of, job):
    windows = re.findall(r"windowspecdefinition\(([^)]*?) score#\d+ DESC", plan_of(job))
    assert windows and all("_bucket" in partition_keys for partition_keys in windows)


@pytest.mark.parametrize(
    "job", [lot_keys.source_key_samples, category_qa.categorical_top_values]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, job):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(job))


def test_few_rows_exceeding_byte_limit_are_not_broadcast(spark):
    small_df, large_df = (
        spark.range(9).selectExpr(f"array(repeat('x', {length})) AS key")
        for length in (9, 999)
    )
    assert (
        Counted(small_df, max_bytes=999).is_small
        and not Counted(large_df, max_bytes=999).is_small
    )


def test_build_reads_climate_once_despite_counting_feature_families(
    spark, tiny_dir, tmp_path
):
    sources = assembly.Sources.read(spark, tiny_dir)
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    storage.DatasetStore(spark, str(tmp_path)).build(
        replace(sources, lot_climate=sources.lot_climate.filter(count_rows_udf()))
    )
    assert rows_read.value == sources.lot_climate.count()


def test_batch_conflicts_are_resolved_on_one_representative_key_per_overlap(
    spark, monkeypatch
):
    row_counts = []
    monkeypatch.setattr(
        constraints,
        "checkpointed",
        lambda df: row_counts.append(df.count()) or checkpointed(df),
    )
    keys_df = spark.range(10_000).selectExpr(
        "id % 2 AS batch", "0 AS key_no", "array(string(id div 2)) AS key"
    )
    assert (
        constraints.find_rejected_batches(keys_df, "batch").collect() == [(1,)]
        and max(row_counts) == 2
    )


def test_large_delivery_header_is_read_without_full_scan(spark, tmp_path):
    file_size = 4 * deliveries.SMALL_FILE_BYTES
    (tmp_path / "large.csv").write_text(
        "a,b\n" + "first field,second field\n" * (file_size // 25)
    )
    (tmp_path / "small.csv").write_text("b,a\n1,2\n")
    bytes_before = get_bytes_read(spark)
    df = deliveries.read_deliveries(spark, str(tmp_path), ["a", "b"], line_breaks=False)
    assert get_bytes_read(spark) - bytes_before < file_size / 2
    assert sorted(df.select("a", "b").distinct().collect()) == [
        ("2", "1"),
        ("first field", "second field"),
    ]
