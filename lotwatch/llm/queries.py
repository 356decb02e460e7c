"""Corpus jobs. Each applies one operator with its default settings to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm import pieces
from lotwatch.llm.batches import limit_arrow_batch_size
from lotwatch.llm.decontamination import compute_benchmark_overlap
from lotwatch.llm.embedding_dedup import find_near_duplicate_vectors
from lotwatch.llm.filter_audit import audit_filters
from lotwatch.llm.html_extraction import extract_main_text
from lotwatch.llm.jaccard_join import find_near_duplicate_groups
from lotwatch.llm.license_scan import scan_licenses
from lotwatch.llm.license_templates import KEY_PHRASES, TEMPLATES
from lotwatch.llm.line_dedup import drop_recurring_lines
from lotwatch.llm.lm_scoring import LanguageModel
from lotwatch.llm.neighbours import VectorIndex
from lotwatch.llm.prefix_trie import PrefixTrie
from lotwatch.llm.quality import MIN_SCORE, QualityModel
from lotwatch.sources.tables import read_table


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``documents``, ``embeddings``, ``pages``, ``benchmark``, ``labels`` or ``conversations``.

    Also limits the session's Arrow batch size, since every job calls this first.
    """
    limit_arrow_batch_size(spark)
    return read_table(spark, data_dir, name, declared=False)


def in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, one of five deterministic folds. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(fold)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link near-duplicate vectors within each label (cosine threshold 0.98) and flag which to keep for each group."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components (Jaccard threshold 0.75 on five-word shingles)."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap in words, a digest of the matched item ids and a contamination flag."""
    overlap = compute_benchmark_overlap(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_blocks"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template already appears in an earlier document."""
    cleaned = drop_recurring_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "doc_id", "text", "bigint(size(dropped_lines)) AS n_dropped_lines", "is_emptied"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under models trained on four of the five folds."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(1).alias("held_out"), "text"
    )
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    train_tokens = F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens")
    scored = model.score(docs, keep=["doc_id", "held_out"])
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's key phrase positions and labels, all its license labels and its best match score."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"), TEMPLATES)
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span["template"] < len(KEY_PHRASES))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.start)) AS first_word",
        "bigint(array_max(base.start)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(spans.label)), ',') AS labels",
        "coalesce(array_max(spans.similarity), 0D) AS score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels from four of the five folds."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(0).alias("held_out"), "text"
    )
    model = QualityModel.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~in_fold(0))
    )
    return model.score(docs, ["doc_id", "held_out"]).withColumn(
        "predicted", (F.col("score") >= MIN_SCORE).cast("int")
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they round-trip to the original text."""
    encoded = pieces.encode(
        read_corpus_table(spark, data_dir, "documents"),
        pieces.load_transducer(),
        ["doc_id"],
        verify=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "token_ids",
        "bigint(coalesce(array_size(token_ids), 0)) AS n_tokens",
        "round_trips",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine of every 50th vector, pruning as much as measured recall allows."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = VectorIndex.build(vectors)
    queries = vectors.filter("vec_id % 50 = 0")
    relaxation, recall = index.tune(queries, k=5)
    neighbours = index.search(queries, 5, relaxation).withColumnRenamed(
        "neighbour_id", "vec_id"
    )
    return neighbours.withColumns(
        {"relaxation": F.lit(relaxation), "measured_recall": F.lit(recall)}
    )


def summarize_trie(trie: PrefixTrie) -> DataFrame:
    """Return the trie's nodes, each with a digest of the ids of the conversations that end there."""
    nodes = trie.nodes().join(trie.ending_digests(), "node", "left")
    return nodes.withColumn(
        "ends_sha256", F.expr("coalesce(ends_sha256, sha2('', 256))")
    ).drop("node", "parent")


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its conversation count and the tokens saved by sharing it."""
    return summarize_trie(
        PrefixTrie.build(read_corpus_table(spark, data_dir, "conversations"))
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, what each of five filters removes at each step of every ordering, and its Shapley value."""
    return audit_filters(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )
