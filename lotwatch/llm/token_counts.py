"""Compute document lengths in flat token files that have no index.

Files are split into blocks regardless of document boundaries. Each block is scanned independently for the
end-of-document id. A prefix scan over per-block summaries then gives each block the number of documents that ended
before it and the offset at which the last one ended. A document can therefore span any number of blocks, and no tokens
are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwatch.errors import Refused
from lotwatch.session import get_shuffle_partitions
from lotwatch.sources.workspace import checkpointed

_BLOCK_SCHEMA = "path string, first long, file_tokens long, ends array<long>"


@dataclass(frozen=True)
class TokenFormat:
    """Token file settings: the end-of-document id, the NumPy dtype of a token id and the scan block size in tokens."""

    end_id: int
    dtype: str = "<u2"
    block_tokens: int = 1 << 22

    def __post_init__(self) -> None:
        if not 0 <= self.end_id <= np.iinfo(self.dtype).max or self.block_tokens < 1:
            raise Refused(
                f"The end id must fit into {self.dtype}, and a block needs a token"
            )

    @property
    def width(self) -> int:
        return np.dtype(self.dtype).itemsize

    def search(
        self, file: pa.NativeFile, path: str, first: int, file_tokens: int
    ) -> pa.RecordBatch:
        """Find the document end offsets in the block starting at token ``first``. EOF also ends a document."""
        n_tokens = min(self.block_tokens, file_tokens - first)
        tokens = np.frombuffer(
            file.read_at(n_tokens * self.width, first * self.width),
            self.dtype,
            n_tokens,
        )
        ends = first + np.flatnonzero(tokens == self.end_id)
        if first + n_tokens == file_tokens and tokens[-1] != self.end_id:
            ends = np.append(ends, file_tokens)
        return pa.record_batch(
            {
                "path": [path],
                "first": [first],
                "file_tokens": [file_tokens],
                "ends": [ends],
            }
        )


def document_lengths(
    spark: SparkSession,
    path: str,
    token_format: TokenFormat,
    ranged: bool | None = None,
) -> DataFrame:
    """Return one row per document in ``path``, which is a token file or a directory that is read recursively.

    The columns are ``path``, ``document`` (zero-based index within the file), ``start`` (offset of the first token),
    ``n_tokens`` (excluding the end id) and ``terminated``, which is false for tokens after a file's last end id. Two
    consecutive end ids produce an empty document, and documents are not deduplicated. Empty files and directories
    produce no rows, and trailing bytes that do not form a complete token are ignored.

    If Arrow supports the filesystem, tasks use ranged reads. Otherwise, or with ``ranged=False``, Spark reads each file
    in full, which limits files to 2 GB.
    """
    listed = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    listed = listed.withColumn(
        "file_tokens", F.expr(f"length div {token_format.width}")
    ).filter("file_tokens > 0")
    if ranged is None:
        ranged = all(_arrow_can_open(row.path) for row in listed.select("path").take(1))
    blocks = checkpointed(
        (_scan_file_ranges if ranged else _scan_whole_files)(listed, token_format)
    )

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = blocks.selectExpr(
        "path", "first", "size(ends) AS n_ends", "try_element_at(ends, -1) AS last_end"
    )
    block_offsets = summaries.select(
        "path",
        "first",
        F.coalesce(F.sum("n_ends").over(preceding_window), F.lit(0)).alias("n_before"),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    ends = blocks.join(block_offsets, ["path", "first"]).select(
        "*", F.posexplode("ends").alias("place", "end")
    )
    return ends.selectExpr(
        "path",
        "n_before + place AS document",
        "if(place = 0, end_before, ends[place - 1]) + 1 AS start",
        "end - start AS n_tokens",
        "end < file_tokens AS terminated",
    )


def _open(path: str) -> pa.NativeFile:
    filesystem, fs_path = fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return filesystem.open_input_file(fs_path)


def _arrow_can_open(path: str) -> bool:
    try:
        _open(path).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def _scan_file_ranges(listed: DataFrame, token_format: TokenFormat) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                with _open(block["path"]) as file:
                    yield token_format.search(file, **block)

    block_starts = (
        f"explode(sequence(0L, file_tokens - 1, {token_format.block_tokens}L)) AS first"
    )
    blocks = listed.selectExpr("path", block_starts, "file_tokens")
    # Rows are tiny but expensive to process, so set the partition count explicitly rather than by data size.
    return blocks.repartition(
        get_shuffle_partitions(listed.sparkSession), "path", "first"
    ).mapInArrow(scan_partition, _BLOCK_SCHEMA)


def _scan_whole_files(listed: DataFrame, token_format: TokenFormat) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, file_tokens, content in zip(
                batch[0].to_pylist(), batch[1].to_pylist(), batch[2]
            ):
                for first in range(0, file_tokens, token_format.block_tokens):
                    yield token_format.search(
                        pa.BufferReader(content.as_buffer()), path, first, file_tokens
                    )

    return listed.select("path", "file_tokens", "content").mapInArrow(
        scan_partition, _BLOCK_SCHEMA
    )
