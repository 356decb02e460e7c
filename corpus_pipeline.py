"""Corpus pipeline: quality filtering, line deduplication, near-duplicate removal, decontamination and tokenisation.

Each stage takes a session, the previous stage's output and the data directory. Its result is written to shared
storage as Parquet and read back, so losing an executor recomputes at most one stage. All stages except the last
preserve their input columns, regardless of name. No stage truncates text, and empty input produces empty
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm import pieces
from lotwatch.llm.batches import limit_arrow_batch_size
from lotwatch.llm.decontamination import drop_contaminated
from lotwatch.llm.jaccard_join import (
    drop_near_duplicates_by_original_text,
    drop_near_duplicates,
)
from lotwatch.llm.line_dedup import remove_boilerplate
from lotwatch.llm.quality import QualityModel
from lotwatch.llm.queries import read_corpus_table
from lotwatch.sources import files
from lotwatch.sources.workspace import make_unique_path, trigger_shuffle_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a compression-based classifier trained on the ``labels`` table.

    Only the text is scored, so duplicate rows and null ids get no special handling. Null text is treated as empty.
    """
    return QualityModel.fit(docs, read_corpus_table(spark, sf_dir, "labels")).accepted(
        docs
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but the first document containing them, and drop documents left empty.

    ``n_chars`` is recomputed. Null and empty texts pass through, and duplicate rows count as one document. Ties on id
    are broken by a hash of the text, and null ids sort last.
    """
    cleaned = remove_boilerplate(docs)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Line deduplication strips the lines that duplicates share, so matching uses both the original text in ``documents``
    and the current text. One of any identical or tied rows is kept, null ids sort last, and all rows without words
    are kept.
    """
    docs = drop_near_duplicates_by_original_text(
        docs, read_corpus_table(spark, sf_dir, "documents")
    )
    trigger_shuffle_cleanup(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps passages in the ``benchmark`` table.

    Each row is evaluated independently of its id. Null and empty texts pass through.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``round_trips`` (whether decoding restores the text) and ``n_tokens``.

    Existing columns with these names are overwritten. Every row is encoded; null text gives null ids and zero tokens.
    """
    limit_arrow_batch_size(spark)
    passthrough_columns = [name for name in docs.columns if name != "text"]
    encoded = pieces.encode(
        docs, pieces.load_transducer(), passthrough_columns, verify=True
    )
    return encoded.withColumn(
        "n_tokens", F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("long")
    )


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output."""
    staging_dir = make_unique_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(files.join(staging_dir, name))
        docs = spark.read.parquet(files.join(staging_dir, name))
    return docs
