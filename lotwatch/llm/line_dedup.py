"""Boilerplate line removal using template mining with a fixed-depth parse tree, in pure Spark SQL.

As in the Drain log parser (He et al., 2017), tokens that look like numbers or addresses are masked, each line is routed
to a leaf by its token count and leading tokens, and a line matches a template if enough tokens are equal by position.
Drain processes a leaf's lines sequentially, so its result is order-dependent. Here the remaining tokens are split into
more blocks than the allowed number of variable tokens, so matching lines share at least one whole block. The most
representative line for each block becomes its template, and the block's other lines are compared to it token by token.

A *passage* is a run of whole lines too long to be duplicated by chance. It counts as recurring once a second document
contains the same lines in the same order, ignoring blank lines.

Only hashes are shuffled. Each distinct line is counted before any join, and no step collects all the lines of a leaf.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lotwatch.functions.sql import quoted
from lotwatch.llm.batches import with_positional_names
from lotwatch.operators.joins import Counted, union_all
from lotwatch.operators.key_filter import KeyFilter
from lotwatch.sources.workspace import checkpointed

WILDCARD = "<*>"
_NON_SPACE_WHITESPACE = "\t\v\f\r"
# A line with at most this many tokens after its leading tokens gets one block per token.
_MIN_BLOCKS = 8
# Labels, such as link or button text, do not end with sentence punctuation.
_LABEL_END_PATTERN = r"[\p{L}\p{N}>»→…]$"


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for matching lines to templates and for treating a template as recurring."""

    leading_tokens: int = 2
    # A line is counted once per document, and lines confined to a single document never count as recurring.
    min_occurrences: int = 3
    # Shorter sentences, and templates with fewer literal tokens, are treated as coincidental matches.
    min_tokens: int = 3
    # A shorter label, such as "Read more", is recurring if at least this many documents contain it verbatim.
    min_label_occurrences: int = 5
    min_constant_share: float = 0.7
    # The document with the smallest id keeps its lines, so one copy of each passage remains in the corpus.
    keep_first: bool = True
    # A line, or a run of consecutive lines, with more than this many tokens is a passage.
    passage_tokens: int = 50


def drop_recurring_lines(
    docs: DataFrame, rules: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove recurring templates and passages from ``docs`` (``doc_id``, ``text``), keeping all rows and columns.

    Adds or replaces two columns. ``dropped_lines`` lists the zero-based numbers of the removed lines. ``is_emptied`` is
    true if they include every line long enough to have a template or, in a text without such lines, every non-blank
    line. Other lines are preserved regardless of length, and null and empty texts pass through unchanged. Rows with the
    same id and text count as one document. Ties on id are broken by a hash of the text, and null ids sort last. Empty
    input produces empty output.
    """
    parsed = checkpointed(_parse_lines(docs, rules))
    has_template = F.col("n_tokens") >= rules.min_tokens
    candidates = parsed.filter("leaf IS NOT NULL").drop("position")
    frequent_leaves = Counted(
        candidates.groupBy("leaf")
        .count()
        .filter(F.col("count") >= rules.min_occurrences)
    )
    # The filter's few false positives are harmless: their leaves have too few lines to form a recurring template.
    lines = checkpointed(KeyFilter(frequent_leaves, "leaf").keep(candidates, "leaf"))
    distinct = checkpointed(
        _aggregate_document_frequency(lines, "line", "leaf", "n_tokens", "tokens")
    )
    recurring = checkpointed(
        _match_recurring_templates(distinct, rules)
        .groupBy("line")
        .agg(F.min("first").alias("first"))
    )

    should_drop = (F.col("document") != F.col("first")) | F.lit(not rules.keep_first)
    matches = (
        lines.join(recurring, "line"),
        _find_repeated_passage_lines(parsed, rules),
    )
    dropped = union_all(
        df.filter(should_drop).select("document", "n_parsed", "number", "n_tokens")
        for df in matches
    )
    removals = dropped.groupBy("document", "n_parsed").agg(
        F.sort_array(F.collect_set("number")).alias("numbers"),
        F.size(F.collect_set(F.when(has_template, F.col("number")))).alias("n_lost"),
    )
    removals = Counted(removals).join_side()
    joined = docs.join(
        removals,
        _document_key(docs["doc_id"], docs["text"]) == removals["document"],
        "left",
    )

    text = F.when(removals["numbers"].isNull(), docs["text"]).otherwise(
        _remove_lines(docs["text"], removals["numbers"])
    )
    is_emptied = F.when(removals["n_parsed"] == 0, ~text.rlike(r"\S"))
    results = {
        "dropped_lines": F.coalesce(removals["numbers"], F.array()),
        "is_emptied": F.coalesce(
            is_emptied, removals["n_lost"] == removals["n_parsed"], F.lit(False)
        ),
    }
    columns = {
        name: docs[quoted(name)] for name in docs.columns if name.lower() not in results
    }
    return joined.select(
        *(
            column.alias(name)
            for name, column in (columns | {"text": text} | results).items()
        )
    )


def remove_boilerplate(
    docs: DataFrame, rules: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove recurring lines, drop the documents emptied as a result, and return only the input columns."""
    cleaned = drop_recurring_lines(
        with_positional_names(docs, "doc_id", "text"), rules
    ).filter("NOT is_emptied")
    return cleaned.drop("dropped_lines", "is_emptied").toDF(*docs.columns)


def _document_key(doc_id: Column, text: Column) -> Column:
    """Build a sortable key that identifies a document."""
    return F.struct(
        doc_id.isNull().alias("is_unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text).alias("hash"),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Passing the lines to a lambda splits the text once instead of once per line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining)[0]


def _tokenise_line(line: Column) -> Column:
    # Splitting on a single character avoids the regex engine.
    return F.array_remove(F.split(line, " "), "")


def _parse_lines(docs: DataFrame, rules: LineDedupConfig) -> DataFrame:
    """Return one row per non-blank line, with its document key, line number, hash, leaf and token hashes.

    Short sentences have a null leaf. ``position`` indexes the non-blank lines, and ``n_parsed`` counts the document's
    lines that can have a template. Spark interprets lambda bodies, so per-token work is kept to a minimum.
    """

    def tokenise_and_mask(line: Column, line_number: Column) -> Column:
        def to_struct(trimmed: Column, tokens: Column) -> Column:
            return F.struct(
                line_number.alias("number"),
                F.xxhash64(trimmed).alias("line"),
                tokens.alias("tokens"),
            )

        marked = F.replace(
            F.regexp_replace(line, "[0-9]", "@"), F.lit("://"), F.lit("@")
        )
        tokens = _tokenise_line(
            F.regexp_replace(marked, f"[{_NON_SPACE_WHITESPACE}]", " ")
        )
        masked = F.transform(
            tokens, lambda token: F.when(token.contains("@"), WILDCARD).otherwise(token)
        )
        masked_line = to_struct(
            F.btrim(line, F.lit(f" {_NON_SPACE_WHITESPACE}")), masked
        )
        plain_line = to_struct(F.trim(line), _tokenise_line(line))
        return F.when(
            line.rlike(f"[0-9@/{_NON_SPACE_WHITESPACE}]"), masked_line
        ).otherwise(plain_line)

    def build_line_record(line: Column, position: Column) -> Column:
        tokens = line["tokens"]
        has_leaf = (F.size(tokens) >= rules.min_tokens) | F.element_at(
            tokens, -1
        ).rlike(_LABEL_END_PATTERN)
        return F.struct(
            line["number"].alias("number"),
            position.alias("position"),
            line["line"].alias("line"),
            F.when(
                has_leaf,
                F.xxhash64(F.size(tokens), F.slice(tokens, 1, rules.leading_tokens)),
            ).alias("leaf"),
            F.size(tokens).alias("n_tokens"),
            F.transform(tokens, lambda token: F.hash(token)).alias("tokens"),
        )

    lines = F.transform(F.split("text", "\n"), tokenise_and_mask)
    lines = F.transform(
        F.filter(lines, lambda line: F.size(line["tokens"]) > 0), build_line_record
    )
    parsed_docs = docs.select(
        _document_key(F.col("doc_id"), F.col("text")).alias("document"),
        lines.alias("lines"),
    )
    n_parsed = F.size(
        F.filter("lines", lambda line: line["n_tokens"] >= rules.min_tokens)
    )
    # With a plain inline, the optimiser would add a non-empty check that parses every text a second time.
    exploded = parsed_docs.withColumn("n_parsed", n_parsed).select(
        "document", "n_parsed", F.inline_outer("lines")
    )
    return exploded.filter("line IS NOT NULL")


def _prefilter_and_join(rows: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, prefiltering ``rows`` before the shuffle because most have no match."""
    counted = Counted(small_df)
    return KeyFilter(counted, key).keep(rows, key).join(counted.rows, key)


def _support_aggregates() -> list[Column]:
    return [
        F.sum("occurrences").alias("occurrences"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ]


def _aggregate_document_frequency(rows: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key with its document count (``occurrences``) and its ``first`` and ``last`` document."""
    key_docs = rows.select(*keys, "document").distinct()
    key_docs = key_docs.selectExpr(
        "*", "1 AS occurrences", "document AS first", "document AS last"
    )
    return key_docs.groupBy(*keys).agg(*_support_aggregates())


def _find_shortest_passages(parsed: DataFrame, rules: LineDedupConfig) -> DataFrame:
    """Find the shortest ``passage`` of repeated ``lines`` starting at each line, and the shortest ending at it.

    These cover every longer passage, so two documents share a passage if and only if they share all those it contains.
    """
    repeated = parsed.groupBy("line").count().filter("count > 1").select("line")
    lines = _prefilter_and_join(parsed.drop("leaf", "tokens"), repeated, "line")
    lines = checkpointed(lines).repartition("document").distinct()
    doc_window = Window.partitionBy("document").orderBy("position")
    run_id = F.col("position") - F.row_number().over(doc_window)
    end = F.sum("n_tokens").over(doc_window)
    lines = lines.withColumns({"run": run_id, "end": end}).withColumn(
        "start", F.col("end") - F.col("n_tokens")
    )

    def build_passage(window: WindowSpec) -> Column:
        total = F.sum("n_tokens").over(window)
        longest = F.max("n_tokens").over(window)
        # One or two tokens next to a line that is already a passage on its own are a coincidental match.
        is_coincidental = (longest > rules.passage_tokens) & (total - longest).between(
            1, rules.min_tokens - 1
        )
        passage_hash = F.xxhash64(F.collect_list("line").over(window)).alias("passage")
        passage_lines = (
            F.collect_list(F.struct("number", "n_tokens")).over(window).alias("lines")
        )
        return F.when(
            (total > rules.passage_tokens) & ~is_coincidental,
            F.struct(passage_hash, passage_lines),
        )

    run_window = Window.partitionBy("document", "run")
    forward = build_passage(
        run_window.orderBy("start").rangeBetween(0, rules.passage_tokens)
    )
    backward = build_passage(
        run_window.orderBy("end").rangeBetween(-rules.passage_tokens, 0)
    )
    passages = lines.withColumn(
        "found", F.array_distinct(F.array_compact(F.array(forward, backward)))
    )
    return passages.select("document", "n_parsed", F.inline("found"))


def _find_repeated_passage_lines(
    parsed: DataFrame, rules: LineDedupConfig
) -> DataFrame:
    """Return the lines of each passage found in multiple documents, with the ``first`` document containing it."""
    passages = checkpointed(_find_shortest_passages(parsed, rules))
    recurring = checkpointed(
        _aggregate_document_frequency(passages, "passage").filter("occurrences > 1")
    )
    return passages.join(recurring, "passage").select(
        "document", "n_parsed", "first", F.inline("lines")
    )


def _select_candidate_templates(
    distinct: DataFrame, rules: LineDedupConfig
) -> DataFrame:
    """Pair each ``line`` with the top-ranked line (``template``) of each of its blocks, excluding self-pairs.

    Lines are ranked by how many lines share each of their blocks, summed on a log2 scale.
    """
    depth = rules.leading_tokens
    n_remaining = f"(n_tokens - {rules.leading_tokens})"
    n_blocks = f"least({n_remaining}, greatest(n_tokens - {_min_constant_tokens_sql(rules)} + 1, {_MIN_BLOCKS}))"
    start, end = (
        f"int({depth} + ({index}) * {n_remaining} DIV n_blocks)"
        for index in ("number", "number + 1")
    )
    blocks = (
        distinct.filter(f"{n_remaining} > 0 AND n_tokens >= {rules.min_tokens}")
        .selectExpr("line", "leaf", "n_tokens", "tokens", f"{n_blocks} AS n_blocks")
        .selectExpr("*", "explode(sequence(0L, n_blocks - 1)) AS number")
        .selectExpr(
            "line",
            f"xxhash64(leaf, number, slice(tokens, {start} + 1, {end} - {start})) AS block",
        )
    )
    shared_blocks = _prefilter_and_join(
        blocks, blocks.groupBy("block").count().filter("count > 1"), "block"
    )
    rank_aggregates = F.expr("sum(length(bin(count))) AS rank"), F.collect_list(
        "block"
    ).alias("blocks")
    ranked = checkpointed(shared_blocks.groupBy("line").agg(*rank_aggregates))
    block_lines = ranked.select("line", "rank", F.explode("blocks").alias("block"))
    templates = checkpointed(
        block_lines.groupBy("block").agg(
            F.expr("max(struct(rank, line)).line AS template")
        )
    )
    return (
        block_lines.join(templates, "block")
        .filter("line != template")
        .select("line", "template")
        .distinct()
    )


def _min_constant_tokens_sql(rules: LineDedupConfig) -> str:
    return f"bigint(ceil(n_tokens * {rules.min_constant_share!r}BD))"


def _match_recurring_templates(
    distinct: DataFrame, rules: LineDedupConfig
) -> DataFrame:
    """Return one row per line and matching recurring template, with the template's ``first`` document."""
    columns = ["line", "n_tokens", "occurrences", "first", "last"]
    candidates = _prefilter_and_join(
        distinct, _select_candidate_templates(distinct, rules), "line"
    )
    pairs = _prefilter_and_join(
        distinct.selectExpr("line AS template", "tokens AS wanted"),
        candidates,
        "template",
    )
    compared = pairs.selectExpr(
        "*",
        "array_compact(zip_with(tokens, wanted, (a, b) -> if(a = b, a, NULL))) AS same",
    )
    n_literals = F.size(F.array_remove("same", F.hash(F.lit(WILDCARD))))
    similar = compared.filter(
        F.expr(f"size(same) >= {_min_constant_tokens_sql(rules)}")
        & (n_literals >= rules.min_tokens)
    )
    matches = checkpointed(similar.select("template", *columns)).union(
        distinct.selectExpr("line AS template", *columns)
    )

    min_support = f"if(n_tokens < {rules.min_tokens}, {rules.min_label_occurrences}, {rules.min_occurrences})"
    templates = matches.groupBy("template", "n_tokens").agg(*_support_aggregates())
    templates = checkpointed(
        templates.filter(f"occurrences >= {min_support} AND first != last").select(
            "template", "first"
        )
    )
    return (
        matches.select("line", "template")
        .join(templates, "template")
        .select("line", "first")
    )
