"""Read CSV deliveries as strings. A delivery is a single file or a directory of part files in a landing directory."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.errors import Refused
from lotwatch.functions.sql import to_ddl, to_aliased_columns
from lotwatch.operators.joins import lookup_join, union_all
from lotwatch.sources import files
from lotwatch.sources.csv_files import create_csv_reader
from lotwatch.sources.literals import create_empty_df
from lotwatch.sources.workspace import checkpointed

SMALL_FILE_BYTES = 16 << 20
# Each distinct header requires a separate scan.
MAX_DISTINCT_HEADERS = 200
# Files that don't have the most common header are loaded by explicit path up to this limit, and selected by a join above it.
MAX_NAMED_FILES = 10_000
_CSV_LOOKUP_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.[cC][sS][vV]"}
_FILE_PATH_EXPR = "_metadata.file_path AS path"


def read_deliveries(
    spark: SparkSession, source: str, columns: Sequence[str], line_breaks: bool = True
) -> DataFrame:
    """Read all CSV rows from ``source``, which may be a directory or a single file.

    The result contains ``upload_id`` (the delivery name), ``malformed`` (the row's field count differs from its
    header's) and ``columns`` as strings. Fields are mapped using each file's header: unknown columns are dropped
    and missing ones are null. If no value is multiline, set ``line_breaks=False`` to make large files splittable.
    """
    if not files.exists(spark, source):
        raise Refused(f"There are no deliveries at {source}")
    # The depth excludes the URI scheme and host, which different APIs format differently.
    depth = files.resolve_hadoop_path(spark, files.qualified(spark, source))[
        1
    ].depth() + files.is_folder(spark, source)
    path_expr = "regexp_replace(path, '^[^/]*(//[^/]*)?', '')"
    upload_id_expr = (
        f"url_decode(replace(split({path_expr}, '/')[{depth}], '+', '%2B'))"
    )

    dfs = []
    for header, raw_df in _scan_by_header(spark, str(source), line_breaks):
        field_by_name = {
            name: f"field_{position}" for position, name in enumerate(header)
        }
        exprs = {
            name: field_by_name.get(name, "CAST(NULL AS STRING)") for name in columns
        }
        dfs.append(
            raw_df.select(
                *to_aliased_columns(
                    {
                        "upload_id": upload_id_expr,
                        "malformed": "unparsed IS NOT NULL",
                        **exprs,
                    }
                )
            )
        )
    schema = to_ddl(
        {
            "upload_id": "string",
            "malformed": "boolean",
            **dict.fromkeys(columns, "string"),
        }
    )
    return union_all(dfs) if dfs else create_empty_df(spark, schema)


def _scan_by_header(
    spark: SparkSession, source: str, line_breaks: bool
) -> Iterator[tuple[list[str], DataFrame]]:
    """Yield each distinct header with a DataFrame of its files, since Spark applies one header to all files in a scan."""
    headers_df = _read_headers(spark, source)
    header_counts = (
        headers_df.groupBy("header")
        .count()
        .orderBy(F.desc("count"), "header")
        .take(MAX_DISTINCT_HEADERS + 1)
    )
    if len(header_counts) > MAX_DISTINCT_HEADERS:
        raise Refused(
            f"The files at {source} begin with over {MAX_DISTINCT_HEADERS} different lines; do they lack headers?"
        )
    n_variant_files, variant_header_by_path = (
        sum(n_files for _, n_files in header_counts[1:]),
        {},
    )
    if 0 < n_variant_files <= MAX_NAMED_FILES:
        variant_header_by_path = dict(
            headers_df.filter(F.col("header") != header_counts[0].header).collect()
        )

    for header_line, _ in header_counts:
        header = next(csv.reader([header_line]))
        fields = [*(f"field_{position}" for position in range(len(header))), "unparsed"]
        reader = create_csv_reader(spark, line_breaks).schema(
            to_ddl(dict.fromkeys(fields, "string"))
        )
        paths = [
            unquote(path)
            for path, line in variant_header_by_path.items()
            if line == header_line
        ]
        raw_df = reader.load(
            paths or source, **_CSV_LOOKUP_OPTIONS, columnNameOfCorruptRecord="unparsed"
        ).selectExpr("*", _FILE_PATH_EXPR)
        if n_variant_files > MAX_NAMED_FILES:
            raw_df = lookup_join(
                raw_df,
                headers_df.filter(F.col("header") == header_line).select("path"),
                ["path"],
            )
        elif variant_header_by_path and not paths:
            raw_df = raw_df.filter(~F.col("path").isin(*variant_header_by_path))
        yield header, raw_df


def _read_headers(spark: SparkSession, source: str) -> DataFrame:
    """Return the ``path`` and ``header`` of every non-empty file, read on the executors.

    A Spark scan cannot stop early, so Arrow is used to read only the first line of large files. Falls back to a
    scan if Arrow cannot open them.
    """

    def scan_headers(size_condition: str) -> DataFrame:
        lines_df = spark.read.options(**_CSV_LOOKUP_OPTIONS).text(source)
        first_blocks_df = lines_df.filter(
            f"_metadata.file_size {size_condition} AND _metadata.file_block_start = 0"
        )
        numbered_df = first_blocks_df.selectExpr(
            _FILE_PATH_EXPR, "value", "monotonically_increasing_id() AS position"
        )
        return numbered_df.groupBy("path").agg(
            F.min_by("value", "position").alias("header")
        )

    small_headers_df = scan_headers(f"<= {SMALL_FILE_BYTES}")
    large_files_df = (
        spark.read.format("binaryFile")
        .options(**_CSV_LOOKUP_OPTIONS)
        .load(source)
        .filter(f"length > {SMALL_FILE_BYTES}")
    )
    if large_files_df.isEmpty():
        return checkpointed(small_headers_df)
    large_headers_df = checkpointed(
        large_files_df.selectExpr(_FILE_PATH_EXPR).withColumn(
            "header", F.udf(_read_first_line, "string", useArrow=True)("path")
        )
    )
    all_readable = large_headers_df.filter("header IS NULL").isEmpty()
    return checkpointed(
        small_headers_df.union(
            large_headers_df if all_readable else scan_headers(f"> {SMALL_FILE_BYTES}")
        )
    )


def _read_first_line(uri: str) -> str | None:
    try:
        fs, path = pyarrow.fs.FileSystem.from_uri(uri)
        with io.TextIOWrapper(
            fs.open_input_file(path), "utf-8-sig", "replace"
        ) as stream:
            return stream.readline().removesuffix("\n")
    except (OSError, pa.ArrowException):
        return None
