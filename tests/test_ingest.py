"""Test delivery ingestion, upserts, the map extract and database extracts."""

import csv
import random
import uuid

import pytest

from lotwatch.errors import Refused
from lotwatch.operators.constraints import find_rejected_batches
from lotwatch.plans.ingest.deliveries import load_deliveries
from lotwatch.plans.ingest.map_extract import replace_shapes
from lotwatch.plans.ingest.uploads import (
    find_line_violations,
    split_valid_invalid_lines,
    upsert_lines,
)
from lotwatch.sources import deliveries
from lotwatch.sources.deliveries import read_deliveries
from lotwatch.sources.literals import create_literal_df
from lotwatch.sources.schemas import FIELD_SAMPLES
from lotwatch.sources.tables import read_table
from lotwatch.sources.versioned import VersionedTable
from tests.support import make_table_df


def record_id(number: int) -> str:
    return str(uuid.UUID(int=0xABC << 100 | number))


def line(number: int, **changes) -> dict:
    """Build a valid synthetic delivery line, with optional field overrides."""
    return {
        "record_id": record_id(number),
        "source_row": str(number),
        "ingested_at_utc": "2024-06-01T00:00:00Z",
        "ninfas_tallo": "0.7",
        **dict.fromkeys(
            ["source_file", "source_sheet", "dedupe_fingerprint", "observation_key"],
            "made-up",
        ),
        **dict.fromkeys(
            ["lote_candidato_repeticiones", "qa_flag_count", "cleaning_version"], "0"
        ),
        "qa_status": "ok",
        **changes,
    }


def make_uploads_df(spark, *lines):
    return make_table_df(
        spark,
        "sample_uploads",
        [{"line_id": n, "upload_id": 1, **row} for n, row in enumerate(lines)],
    )


def write_delivery_csv(path, *lines, order=sorted, encoding="utf-8") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        writer = csv.DictWriter(file, order({name for row in lines for name in row}))
        writer.writeheader()
        writer.writerows(lines)


def test_each_delivery_loads_atomically(spark, tmp_path):
    landing_dir = tmp_path / "drop zone"
    table_path = str(tmp_path / "table")
    farm_name = ' "La Ceiba",\nlote 2 '
    write_delivery_csv(
        landing_dir / "1 first.csv",
        line(1, finca_raw=farm_name, comentario="extra"),
        line(2, flag_duplicado_exacto="Y"),
    )
    write_delivery_csv(landing_dir / "2.csv", line(3), line(4, fecha="2020-02-30"))
    write_delivery_csv(
        landing_dir / "3.csv",
        line(3),
        line(4, fecha="2020-02-28"),
        order=lambda names: sorted(names)[::-1],
        encoding="utf-8-sig",
    )
    write_delivery_csv(
        landing_dir / "4.csv", line(5), line(6, record_id=record_id(1).upper())
    )
    write_delivery_csv(landing_dir / "5" / "a.csv", line(5))
    write_delivery_csv(landing_dir / "5" / "b.csv", line(7, ninfas_tallo=""))
    write_delivery_csv(landing_dir / "6.csv", line(8), line(9, source_row=" +08"))
    write_delivery_csv(landing_dir / "7.csv", line(10))
    (landing_dir / "7.csv").write_text(
        (landing_dir / "7.csv").read_text().rstrip() + ",one field too many\n"
    )

    assert sorted(load_deliveries(spark, str(landing_dir), table_path).collect()) == [
        ("1 first.csv", "loaded", 2, 2, 1),
        ("2.csv", "bad_value", 2, 0, 0),
        ("3.csv", "loaded", 2, 2, 2),
        ("4.csv", "duplicate_key", 2, 0, 0),
        ("5", "loaded", 2, 2, 1),
        ("6.csv", "duplicate_key", 2, 0, 0),
        ("7.csv", "bad_value", 1, 0, 0),
    ]
    usable_df = spark.table("field_samples_usable")
    assert dict(usable_df.dtypes) == FIELD_SAMPLES
    assert (usable_df.count(), spark.table("field_samples_ml").count()) == (5, 4)
    assert usable_df.filter("source_row = 1").first().finca_raw == farm_name

    assert load_deliveries(spark, str(landing_dir / "3.csv"), table_path).collect() == [
        ("3.csv", "duplicate_key", 2, 0, 0)
    ]
    assert VersionedTable(spark, table_path).read().count() == 6


def test_large_csv_without_multiline_fields_is_read_in_parallel(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    write_delivery_csv(tmp_path / "large.csv", *map(line, range(500)))
    lines_df = read_deliveries(
        session, str(tmp_path), ["source_row"], line_breaks=False
    )
    rows = lines_df.selectExpr(
        "int(source_row) AS number", "malformed", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row[:2] for row in rows) == [(number, False) for number in range(500)]
    assert len({row.task for row in rows}) > 4


@pytest.mark.parametrize("max_named_files", [0, 9])
@pytest.mark.parametrize("only_spark_opens", [False, True])
def test_large_files_are_parsed_with_per_file_headers(
    spark, tmp_path, monkeypatch, max_named_files, only_spark_opens
):
    monkeypatch.setattr(deliveries, "SMALL_FILE_BYTES", 9)
    monkeypatch.setattr(deliveries, "MAX_NAMED_FILES", max_named_files)
    file_contents = {
        "1": "a,b\n1,2\n",
        "2 %": "\ufeffa,b\r\n30,40\r\n",
        "3": "b,c,a\n5,6,7\n",
        "4": "",
    }
    for name, text in file_contents.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.drop{max_named_files}.link./in", tmp_path.as_uri()
    )
    source_path = (
        f"viewfs://drop{max_named_files}/in" if only_spark_opens else str(tmp_path)
    )
    assert sorted(read_deliveries(spark, source_path, ["a", "b"]).collect()) == [
        ("1.csv", False, "1", "2"),
        ("2 %.csv", False, "30", "40"),
        ("3.csv", False, "7", "5"),
    ]


def test_batch_conflict_resolution_matches_sequential_load(spark):
    rng = random.Random(3)
    batches = {batch_id: set(rng.sample(range(60), 3)) for batch_id in range(40)}
    batches |= {100 + offset: {1000 + offset, 1001 + offset} for offset in range(6)}
    loaded_keys, expected = set(), []
    for batch_id, keys in batches.items():
        if keys & loaded_keys:
            expected.append((batch_id,))
        else:
            loaded_keys |= keys
    batch_keys = [
        (batch_id, 0, [str(key)]) for batch_id, keys in batches.items() for key in keys
    ]
    batch_keys_df = create_literal_df(
        spark, batch_keys, "batch int, key_no int, key array<string>"
    )
    assert sorted(find_rejected_batches(batch_keys_df, "batch").collect()) == expected


def test_violations_report_column_name_and_raw_value(spark):
    stored_df = split_valid_invalid_lines(make_uploads_df(spark, line(1)))[0]
    lines_df = make_uploads_df(
        spark,
        line(
            2,
            qa_status="",
            area_ha=" ",
            observation_key="f" * 65,
            flag_fecha_corregida="",
        ),
        line(3, record_id=record_id(1).upper(), source_row=" 1"),
        line(4, record_id="none", source_sheet=None),
        line(4, record_id="none", source_sheet=None),
    )
    violations = {
        (row.line_id, row.column_name, row.rule, row.raw_value)
        for row in find_line_violations(lines_df, stored_df).collect()
    }
    assert violations == {
        (0, "qa_status", "missing", ""),
        (0, "area_ha", "unreadable", " "),
        (0, "observation_key", "unreadable", "f" * 65),
        (1, "record_id", "duplicate", record_id(1).upper()),
        (1, "source_row", "duplicate", " 1"),
        *((line_id, "record_id", "unreadable", "none") for line_id in (2, 3)),
        *((line_id, "source_sheet", "missing", None) for line_id in (2, 3)),
    }


def test_upsert_applies_only_strictly_newer_lines_and_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "table")
    quarantine = VersionedTable(spark, tmp_path / "quarantine")
    table.replace(
        split_valid_invalid_lines(make_uploads_df(spark, line(1), line(2)))[0].select(
            *FIELD_SAMPLES
        )
    )
    lines_df = make_uploads_df(
        spark,
        line(1, ninfas_tallo="9", ingested_at_utc="2024-06-01T02:00:00+02:00"),
        line(2, ninfas_tallo="9", ingested_at_utc="2024-06-02T00:00:00Z"),
        line(2, ninfas_tallo="", ingested_at_utc="2024-06-02T00:00:00Z"),
        line(3),
        line(4, fecha="yesterday"),
    )
    assert sorted(upsert_lines(lines_df, table, quarantine).collect()) == [
        (record_id(2), "updated", 2),
        (record_id(3), "inserted", 3),
    ]
    assert upsert_lines(lines_df, table, quarantine).isEmpty()
    assert sorted(table.read().select("source_row", "ninfas_tallo").collect()) == [
        (1, 0.7),
        (2, None),
        (3, 0.7),
    ]
    assert quarantine.read().selectExpr("fecha", "violations.rule").collect() == [
        ("yesterday", ["unreadable"])
    ]


def test_invalid_map_extract_leaves_shapes_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)

    def load_shapes(*lot_keys):
        rows = [{"environmental_lot_key": lot_key} for lot_key in lot_keys]
        return replace_shapes(
            make_table_df(
                spark,
                "lot_shapes",
                rows,
                shape_year=2020,
                mill_name="",
                area_ha=float("nan"),
            ),
            table,
        )

    assert load_shapes("a", "nan-nan", "nan-nan", None, "NAN-NAN").collect() == [
        (2, 2, 2020, 2020)
    ]
    for invalid_keys in (["b", "b"], [""]):
        with pytest.raises(Refused):
            load_shapes(*invalid_keys)
    stored_df = (
        VersionedTable(spark, tmp_path)
        .read()
        .select("environmental_lot_key", "mill_name", "area_ha")
    )
    assert sorted(stored_df.collect()) == [("NAN-NAN", None, None), ("a", None, None)]
