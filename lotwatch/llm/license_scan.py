"""Detect license notices in text by diagonal voting, using only Spark SQL.

Every word n-gram is hashed and joined to its occurrences in the templates. Each match votes for a diagonal: its
position in the text minus its position in the template. A verbatim notice puts all its votes on one diagonal, while
an inserted or deleted word shifts later votes to an adjacent one, so nearby diagonals are merged. Each merged span is
verified by aligning its words with the template in order.

The texts are scanned once, and only the votes are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwatch.errors import Refused
from lotwatch.llm.batches import unpack_passthrough_columns, pack_passthrough_columns
from lotwatch.llm.license_templates import TEMPLATES, LicenseTemplate
from lotwatch.llm.words import NON_ALPHANUMERIC, ascii_lower, split_words
from lotwatch.sources.literals import create_literal_df

# The templates are broadcast, so their size is capped. The limit fits the full texts of all common licenses.
MAX_TEMPLATE_WORDS = 1_000_000
# A full license shares many short n-grams with any prose, so templates at least this long use twice the n-gram size.
LONG_TEMPLATE_WORDS = 100

# An n-gram repeated in a template votes for several diagonals. Keep the vote for the strongest, which sorts first.
_DEDUPLICATE_VOTES_SQL = (
    "filter(votes, (vote, at) -> at = 0 OR vote.place > votes[at - 1].place)"
)
# Fold over the votes in text order, counting the words that advance in both the text and the template.
_ALIGNMENT_SQL = """
    aggregate(
        votes,
        named_struct('text_end', 0, 'template_end', 0, 'n_aligned', 0),
        (seen, vote) -> if(
            vote.place + gram_words > seen.text_end AND vote.offset + gram_words > seen.template_end,
            named_struct(
                'text_end', vote.place + gram_words,
                'template_end', vote.offset + gram_words,
                'n_aligned', seen.n_aligned + gram_words
                    - greatest(seen.text_end - vote.place, seen.template_end - vote.offset, 0)),
            seen))
"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_cols``, ``n_words`` and the verified license ``spans`` in ``text`` for each input row.

    A span has ``start`` and ``end`` (zero-based word offsets, end exclusive), ``template`` (index into ``templates``),
    ``label`` and ``similarity`` (aligned words divided by the template or span length, whichever is greater).
    Spans are sorted and may overlap. Words are sequences of letters, digits and non-ASCII characters. Null and empty
    texts have no words or spans, and long texts are never truncated. Duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    template_ngrams, ngram_sizes = _build_template_ngrams(
        docs.sparkSession, templates, ngram_size
    )
    doc_keys = ["kept", "text_hash", "n_words"]
    diagonals = (
        _match_template_ngrams(docs, template_ngrams, ngram_sizes, passthrough_cols)
        .groupBy(*doc_keys, "notice", F.expr("place - offset AS diagonal"))
        .agg(
            F.collect_set(F.struct("place", "offset")).alias("votes"),
            F.count_if(F.isnull("notice")).alias("n_rows"),
        )
        .repartition(*doc_keys)
    )
    window = Window.partitionBy(*doc_keys, "notice").orderBy("diagonal")
    with_band_starts = diagonals.withColumn(
        "opens",
        F.col("diagonal") - F.lag("diagonal").over(window) > F.col("notice.slack"),
    )
    ranked_votes = F.expr(
        "transform(votes, vote -> struct(vote.place, -size(votes) AS weakness, vote.offset))"
    )
    bands = (
        with_band_starts.withColumns(
            {"band": F.count_if("opens").over(window), "votes": ranked_votes}
        )
        .groupBy(*doc_keys, "notice", "band")
        .agg(
            F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
    spans = (
        bands.select(
            *doc_keys,
            "n_rows",
            F.expr(_DEDUPLICATE_VOTES_SQL).alias("votes"),
            "notice.*",
        )
        .selectExpr("*", "votes[0].place AS start", f"{_ALIGNMENT_SQL} AS aligned")
        .withColumn("end", F.col("aligned.text_end"))
        .withColumn(
            "similarity",
            F.expr("try_divide(aligned.n_aligned, greatest(length, end - start))"),
        )
    )
    verified_span = F.expr(
        "if(similarity >= min_similarity, struct(start, end, template, label, similarity), NULL)"
    )
    doc_spans = spans.groupBy(*doc_keys).agg(
        F.sort_array(F.collect_list(verified_span)).alias("spans"),
        F.sum("n_rows").alias("n_rows"),
    )
    result_df = doc_spans.select("*", F.explode(F.sequence(F.lit(1), "n_rows")))
    return unpack_passthrough_columns(
        result_df, {"n_words": F.col("n_words").cast("long"), "spans": F.col("spans")}
    )


def _hash_words(words_col: str) -> Column:
    # Unicode lowercasing is much faster than ASCII-only, and the exact match check rejects any false positives.
    return F.transform(words_col, lambda word: F.xxhash64(F.lower(word)))


def _hash_ngram(ngram_sizes: Sequence[int], start: Column) -> Column:
    hashes = [
        F.xxhash64(*(F.col("hashes")[start + offset] for offset in range(size)))
        for size in ngram_sizes
    ]
    return F.coalesce(
        *(
            F.when(F.col("size") == size, ngram_hash)
            for size, ngram_hash in zip(ngram_sizes, hashes)
        ),
        F.lit(0),
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> tuple[DataFrame, list[int]]:
    """Return one row per template n-gram, and the n-gram sizes used. A template shorter than n is a single n-gram."""
    translation_table = bytes.maketrans(NON_ALPHANUMERIC, b" " * len(NON_ALPHANUMERIC))
    rows = []
    for template_idx, template in enumerate(templates):
        words = [
            word.decode()
            for word in template.text.encode()
            .translate(translation_table)
            .lower()
            .split()
        ]
        if not words:
            raise Refused(f"A template of {template.label} has no words")
        size = min(
            ngram_size * (2 if len(words) >= LONG_TEMPLATE_WORDS else 1), len(words)
        )
        max_gap = int(len(words) * (1 / template.min_similarity - 1))
        metadata = (
            template_idx,
            template.label,
            len(words),
            size,
            max_gap,
            float(template.min_similarity),
        )
        rows += [
            (metadata, offset, size, words[offset : offset + size])
            for offset in range(len(words) - size + 1)
        ]
    if len(rows) > MAX_TEMPLATE_WORDS:
        raise Refused(
            f"The templates have over {MAX_TEMPLATE_WORDS} words; scan for them in several batches"
        )
    fields = "template: int, label: string, length: int, gram_words: int, slack: int, min_similarity: double"
    ngrams = create_literal_df(
        spark, rows, f"notice struct<{fields}>, offset int, size int, run array<string>"
    )
    ngrams = ngrams.withColumn("hashes", _hash_words("run"))
    ngram_sizes = sorted({size for _, _, size, _ in rows})
    ngram_text = F.array_join("run", " ")
    ngram_hash = _hash_ngram(ngram_sizes, F.lit(0))
    return (
        ngrams.select(
            "notice", "offset", ngram_text.alias("run"), ngram_hash.alias("gram")
        ),
        ngram_sizes,
    )


def _match_template_ngrams(
    docs: DataFrame,
    template_ngrams: DataFrame,
    ngram_sizes: Sequence[int],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Return the n-grams that match a template, plus one empty sentinel n-gram (null ``notice``) per input row."""
    words = split_words(F.col("text"), NON_ALPHANUMERIC)
    texts = docs.select(
        pack_passthrough_columns(passthrough_cols),
        F.xxhash64("text").alias("text_hash"),
        words.alias("words"),
    )
    texts = texts.withColumns(
        {"hashes": _hash_words("words"), "n_words": F.size("words")}
    )
    with_sizes = texts.withColumn("size", F.explode(F.lit([0, *ngram_sizes]))).filter(
        "size <= n_words"
    )
    doc_ngrams = with_sizes.withColumn(
        "place", F.expr("explode(sequence(0, if(size = 0, 0, n_words - size)))")
    )
    ngram_text = ascii_lower(
        F.array_join(F.slice("words", F.col("place") + 1, F.col("size")), " ")
    )
    # An equality check would become a join key and be evaluated for every n-gram instead of only for hash matches.
    is_exact_match = F.levenshtein(ngram_text, F.col("run"), 0) == 0
    matches = doc_ngrams.join(
        F.broadcast(template_ngrams),
        (_hash_ngram(ngram_sizes, F.col("place")) == F.col("gram")) & is_exact_match,
        "left",
    )
    return matches.filter("size = 0 OR notice IS NOT NULL")
