"""The sources and the observation views in Spark's catalog."""

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from lotwatch.errors import Refused
from lotwatch.plans.explore.source_catalog import (
    SOURCE_TABLES,
    register_sources,
    query_sources,
    source_catalog,
)
from lotwatch.sources import files
from lotwatch.sources.catalog import Catalog
from lotwatch.sources.schemas import TABLES
from lotwatch.sources.versioned import VersionedTable
from tests.support import load_json, get_single_path, make_samples_df

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_the_listing_describes_the_files_however_often_they_are_published(
    spark, rough_dir
):
    paths = {name: Path(rough_dir) / f"{name}.parquet" for name in SOURCE_TABLES}
    relations = {
        name: ("table", pq.read_table(path), path.stat().st_size)
        for name, path in paths.items()
    }
    usable = relations["field_samples"][1].filter(~pc.field("flag_duplicado_exacto"))
    fit = usable.filter(
        ~pc.field("flag_ninfas_posible_error_muestreo")
        & pc.field("ninfas_tallo").is_valid()
    )
    relations |= {
        "field_samples_usable": ("view", usable, None),
        "field_samples_ml": ("view", fit, None),
    }
    expected = [
        (
            name,
            kind,
            column,
            position,
            data_type,
            len(rows),
            rows[column].null_count,
            size,
        )
        for name, (kind, rows, size) in relations.items()
        for position, (column, data_type) in enumerate(
            TABLES.get(name, TABLES["field_samples"]).items(), start=1
        )
    ]
    for _ in range(2):
        assert sorted(source_catalog(spark, rough_dir).collect()) == sorted(expected)


def as_folder(rows, path):
    rows.write.mode("append").parquet(path)


def as_partitions(rows, path):
    rows.write.mode("append").partitionBy("environmental_lot_key").parquet(path)


def as_merges(rows, path):
    for _ in range(2):
        VersionedTable(rows.sparkSession, path).merge(rows, ["environmental_lot_key"])


@pytest.mark.parametrize("store", [as_folder, as_partitions, as_merges])
def test_the_views_follow_their_table(spark, tmp_path, store):
    path = str(tmp_path / "the samples")
    catalog = Catalog(spark, store.__name__)

    def sizes() -> list[int]:
        return [
            spark.sql(f"SELECT count(*) FROM {store.__name__}.{name}").first()[0]
            for name in catalog.names()
        ]

    store(
        make_samples_df(
            spark,
            ("a", "2020-06-01", 1.0),
            ("b", "2020-06-01", 1.0, {"flag_duplicado_exacto": True}),
        ),
        path,
    )
    assert register_sources(catalog, {"field_samples": path}) == {}
    before = catalog.relation("field_samples")
    assert catalog.names() == [
        "field_samples",
        "field_samples_ml",
        "field_samples_usable",
    ] and sizes() == [2, 1, 1]
    store(
        make_samples_df(spark, ("c", "2020-06-01", 1.0), ("d", "2020-06-01", None)),
        path,
    )
    catalog.refresh()
    assert sizes() == [4, 2, 3]
    assert (
        before.kind == "table"
        and 0 < before.size_bytes < catalog.relation("field_samples").size_bytes
    )


def test_empty_tables_are_listed_and_faulty_ones_reported(spark, tmp_path):
    VersionedTable(spark, tmp_path / "loaded").create_if_absent("a int")
    spark.range(0).write.parquet(str(tmp_path / "plain.parquet"))
    (tmp_path / "broken.parquet").write_text(
        "Deliberately not Parquet, made up for the test."
    )
    names = ["absent", "broken", "loaded", "plain"]
    listing = source_catalog(
        spark,
        str(tmp_path),
        names=names,
        database="odd_one",
        output_dir=str(tmp_path / "out"),
    )
    assert sorted(row[:7] for row in listing.collect()) == [
        ("loaded", "table", "a", 1, "int", 0, 0),
        ("plain", "table", "id", 1, "bigint", 0, 0),
    ]
    assert list(
        load_json(get_single_path(tmp_path.glob("out/*/catalog.json")))["problems"]
    ) == ["absent", "broken"]
    assert [Catalog(spark, "odd_one").exists(name) for name in names] == [
        False,
        False,
        True,
        True,
    ]
    with pytest.raises(Refused, match="no table absent"):
        Catalog(spark, "odd_one").relation("absent")


def test_a_managed_table_is_never_replaced(spark, tiny_dir):
    catalog = Catalog(spark, "managed")
    spark.range(3).write.saveAsTable("managed.enso_indices")
    problems = catalog.publish(
        {"enso_indices": files.join(tiny_dir, "enso_indices.parquet")}
    )
    assert (
        "managed table" in problems["enso_indices"]
        and spark.table("managed.enso_indices").count() == 3
    )


def test_sql_by_plain_names(spark, tiny_dir):
    samples = pq.read_table(Path(tiny_dir) / "field_samples.parquet")
    counted = query_sources(
        spark, tiny_dir, "SELECT count(*) FROM field_samples_usable"
    ).first()[0]
    assert counted == len(samples.filter(~pc.field("flag_duplicado_exacto")))
    assert spark.catalog.currentDatabase() == "default"
