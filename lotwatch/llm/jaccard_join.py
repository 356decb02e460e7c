"""Group near-duplicate texts using a pigeonhole join on parity sketches, with no false negatives.

1. Sketch every text and join the sketch blocks within each size band.
2. Sketches of similar texts differ in few blocks, so they must share one of their rarest. Keeping only those blocks
   (prefix filtering) avoids generating candidates for texts that share only boilerplate.
3. Texts that share a block form a *cell*, a candidate group keyed by the smallest sketch id. Near-duplicates share
   hundreds of blocks but few cells, so each text is shuffled only a few times.
4. Within a cell, verify pairs inside the Hamming bound against their shingle sets. Tasks emit only the edges that
   merge two components, and oversized cells are split into tiles.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.llm.batches import (
    Columns,
    to_binary_array,
    flatten_bytes,
    group_structs_by_row,
    map_groups,
    map_slices,
    find_run_starts,
    with_positional_names,
)
from lotwatch.llm.components import connected_components, explode_tiles
from lotwatch.llm.parity_sketch import ShingleSets, SimilarityConfig, Sketches
from lotwatch.llm.words import text_id
from lotwatch.operators.joins import Counted
from lotwatch.operators.key_filter import KeyFilter
from lotwatch.sources.workspace import checkpointed

# Use many more buckets than tasks so that hash partitioning balances the load.
_MIN_BUCKETS = 1024
# The hot key table is serialized with every task, at 24 bytes per key.
_MAX_HOT_KEYS = 100_000
_MIN_HOT_KEY_FREQUENCY = 4

_SKETCH_SUMMARY_SCHEMA = """
    n_shingles long,
    sketches array<struct<sketch: long, spare: long>>,
    repeated array<struct<key: long, holders: long, first_holder: long>>
"""


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning and skew settings. None of them affects the result."""

    bucket_keys: int = 1_000_000
    hot_key_holders: int = 1_000
    chunk_texts: int = 500
    chunk_shingles: int = 400_000

    def n_chunks(self, n_texts: Column, n_shingles: Column) -> Column:
        return F.least(
            n_texts,
            F.ceil(
                F.greatest(n_texts / self.chunk_texts, n_shingles / self.chunk_shingles)
            ),
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizes: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to its connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``component_size``.
    Words are split on whitespace. A text shorter than the shingle size is a single shingle; a null, empty or blank
    text has none and forms a singleton component. Texts are never truncated. Every row counts as a document, even if
    its id is null or duplicated, and a component with only null ids has a null ``component_id``. Other columns are
    ignored, and empty input returns no rows.
    """
    return _assign_duplicate_groups(docs, similarity, sizes).select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizes: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each near-duplicate group.

    Ties are broken by content, so exactly one row is kept. Rows with no words are always kept, even if duplicated.
    All columns are preserved, and empty input returns no rows.
    """
    duplicates = _assign_duplicate_groups(docs, similarity, sizes).where(
        "component_size > 1"
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")) & (
        F.col("text_id") == F.col("first_text")
    )
    row_counts = duplicates.groupBy(
        "doc_id", "text_id", is_canonical.alias("is_first")
    ).count()
    drop_keys = Counted(row_counts.where("NOT is_first OR count > 1"))

    def join_docs(keys_df: DataFrame, how: str) -> DataFrame:
        condition = docs["doc_id"].eqNullSafe(keys_df["doc_id"]) & (
            text_id(docs["text"]) == keys_df["text_id"]
        )
        return docs.join(keys_df, condition, how)

    deduplicated = join_docs(drop_keys.join_side(), "left_anti")
    if drop_keys.rows.where("is_first").isEmpty():
        return deduplicated
    row = F.struct("*")
    tied_rows = join_docs(drop_keys.join_side().where("is_first"), "left_semi").select(
        row.alias("row")
    )
    canonical_rows = tied_rows.groupBy(text_id(F.col("row.text"))).agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return deduplicated.union(canonical_rows.select("row.*"))


def drop_near_duplicates_by_original_text(
    docs: DataFrame,
    originals: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizes: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Deduplicate ``docs`` by their text before line removal, keeping the smallest remaining id in each group.

    A duplicate no longer matches anything once its shared lines are removed, so groups are computed on ``originals``.
    A row matches the original that has the same id and contains all its lines. Unmatched rows and rows tied on the
    smallest id are kept. All columns are preserved, and empty input returns no rows.
    """

    def hash_lines(df: DataFrame, prefix: str) -> DataFrame:
        hashes = F.transform(F.split("text", "\n"), lambda line: F.hash(line))
        return df.select(
            "doc_id",
            text_id(F.col("text")).alias(f"{prefix}_id"),
            hashes.alias(f"{prefix}_lines"),
        )

    duplicates = _assign_duplicate_groups(originals, similarity, sizes).where(
        "component_size > 1"
    )
    members = Counted(
        duplicates.selectExpr("doc_id", "text_id AS old_id", "component_id").distinct()
    )
    id_filter = KeyFilter(members, "doc_id")
    old_df = hash_lines(
        id_filter.keep(originals.select("doc_id", "text"), "doc_id"), "old"
    ).distinct()
    new_df = hash_lines(
        id_filter.keep(docs.select("doc_id", "text"), "doc_id"), "new"
    ).distinct()
    old_df = old_df.join(members.rows, ["doc_id", "old_id"])
    matched = new_df.join(old_df, "doc_id").where(
        "size(array_except(new_lines, old_lines)) = 0"
    )
    matched = checkpointed(matched.select("doc_id", "new_id", "component_id"))
    min_ids = checkpointed(
        matched.groupBy("component_id").agg(F.min("doc_id").alias("first_id"))
    )
    drop_keys = Counted(
        matched.join(min_ids, "component_id")
        .where("doc_id > first_id")
        .select("doc_id", "new_id")
    )
    renamed = with_positional_names(docs, "doc_id", "text")
    deduplicated = renamed.withColumn("new_id", text_id(F.col("text"))).join(
        drop_keys.join_side(), ["doc_id", "new_id"], "anti"
    )
    return deduplicated.select(*renamed.columns).toDF(*docs.columns)


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizes: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return all similar pairs of distinct texts: ``doc_a``, ``doc_b``, ``n_shared`` shingles and ``jaccard``.

    Each text is identified by its smallest id, so exact duplicates add no pairs. The output grows quadratically with
    the number of near-duplicates; use ``find_near_duplicate_groups`` to get the groups without that cost.
    """
    summaries, members, candidate_texts = _generate_candidates(docs, similarity, sizes)
    tiled = members.join(candidate_texts, "text_id").withColumn(
        "tile", explode_tiles(_assign_chunk("n_chunks"), F.col("n_chunks"))
    )
    schema = "text_a binary, text_b binary, n_shared long, jaccard double"
    pairs = map_groups(
        tiled,
        ["cell", "tile"],
        partial(_find_tile_pairs, similarity=similarity),
        schema,
    ).distinct()
    min_ids = checkpointed(summaries.groupBy("text_id").agg(F.min("doc_id")))
    doc_pairs = pairs.join(min_ids.toDF("text_a", "a"), "text_a").join(
        min_ids.toDF("text_b", "b"), "text_b"
    )
    ids = F.array_sort(F.array("a", "b"))
    return doc_pairs.select(
        ids[0].alias("doc_a"), ids[1].alias("doc_b"), "n_shared", "jaccard"
    )


def _generate_candidates(
    docs: DataFrame, similarity: SimilarityConfig, sizes: PartitionConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the sketch summary of each row, the cell memberships and the deduplicated texts of the members."""
    texts = docs.select("doc_id", text_id(F.col("text")).alias("text_id"), "text")
    schema = f"{texts.drop('text').schema.toDDL()}, {_SKETCH_SUMMARY_SCHEMA}"
    summaries = checkpointed(
        map_slices(
            texts, "text", partial(_summarise_sketches, similarity=similarity), schema
        )
    )
    members = _assign_cells(
        summaries, _count_shared_blocks(texts, summaries, similarity, sizes), sizes
    )
    candidate_ids = Counted(members.select("text_id").distinct()).join_side()
    candidate_texts = (
        texts.select("text_id", "text")
        .join(candidate_ids, "text_id", "left_semi")
        .dropDuplicates(["text_id"])
    )
    return summaries, members, checkpointed(candidate_texts)


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, sizes: PartitionConfig
) -> DataFrame:
    summaries, members, candidate_texts = _generate_candidates(docs, similarity, sizes)
    roots = _find_cell_components(members, candidate_texts, similarity, sizes).toDF(
        "text_id", "root"
    )

    nonblank_docs = (
        summaries.where("n_shingles > 0")
        .select("doc_id", "text_id", "n_shingles")
        .join(roots, "text_id", "left")
    )
    nonblank_docs = checkpointed(
        nonblank_docs.withColumn("root", F.coalesce("root", "text_id"))
    )
    canonical = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_id"))
    components = nonblank_docs.groupBy("root").agg(
        canonical["doc_id"].alias("component_id"),
        canonical["text_id"].alias("first_text"),
        F.count("*").alias("component_size"),
    )
    blank_docs = summaries.where("n_shingles = 0").selectExpr(
        "doc_id",
        "text_id",
        "n_shingles",
        "doc_id AS component_id",
        "text_id AS first_text",
        "1L AS component_size",
    )
    return (
        nonblank_docs.join(checkpointed(components), "root")
        .drop("root")
        .unionByName(blank_docs)
    )


def _count_shared_blocks(
    texts: DataFrame,
    summaries: DataFrame,
    similarity: SimilarityConfig,
    sizes: PartitionConfig,
) -> DataFrame:
    """Count each sketch's shared blocks by frequency (``holders``) and smallest sketch id (``first_holder``).

    Nearly all keys are unique, so they are packed into buckets for the shuffle, at 12 bytes per key.
    """
    n_buckets = max(
        _MIN_BUCKETS,
        (summaries.agg(F.sum("n_shingles")).first()[0] or 0) // sizes.bucket_keys,
    )
    repeated_keys = summaries.select(F.inline("repeated")).groupBy("key")
    key_counts = repeated_keys.agg(
        F.sum("holders").alias("holders"), F.min("first_holder").alias("first_holder")
    )
    hot_keys_df = key_counts.where(F.col("holders") >= sizes.hot_key_holders).orderBy(
        F.desc("holders"), "key"
    )
    hot = hot_keys_df.limit(_MAX_HOT_KEYS).toArrow().to_pandas().set_index("key")

    pack = partial(_pack_keys, similarity=similarity, hot=hot, n_buckets=n_buckets)
    packed = map_slices(
        texts.select("text_id", "text"),
        "text",
        pack,
        "bucket long, keys binary, sketches binary",
    )
    schema = "sketch long, holders long, first_holder long, n_blocks long"
    shared_blocks = map_groups(
        packed, ["bucket"], partial(_match_keys, hot=hot), schema
    )
    return shared_blocks.groupBy("sketch", "holders", "first_holder").agg(
        F.sum("n_blocks").alias("n_blocks")
    )


def _assign_cells(
    summaries: DataFrame, shared_blocks: DataFrame, sizes: PartitionConfig
) -> DataFrame:
    """Assign texts to cells, skipping each sketch's ``spare`` most frequent blocks and dropping single-text cells."""
    sketches = summaries.select(
        "text_id", "n_shingles", F.inline("sketches")
    ).distinct()
    frequency_window = Window.partitionBy("sketch").orderBy(
        F.desc("holders"), "first_holder"
    )
    ranked = shared_blocks.join(sketches, "sketch").withColumn(
        "n_passed", F.sum("n_blocks").over(frequency_window)
    )
    # The lowest bit of a sketch id encodes the band; the remaining bits identify the text.
    candidates = ranked.where("n_passed > spare").select(
        F.shiftright("first_holder", 1).alias("cell"), "text_id", "n_shingles"
    )
    members = checkpointed(candidates.distinct())
    cells = members.groupBy("cell").agg(
        F.count("*").alias("n_texts"), F.sum("n_shingles").alias("total")
    )
    cells = cells.where("n_texts > 1").select(
        "cell", sizes.n_chunks(F.col("n_texts"), F.col("total")).alias("n_chunks")
    )
    return checkpointed(members.join(checkpointed(cells), "cell"))


def _find_cell_components(
    members: DataFrame,
    candidate_texts: DataFrame,
    similarity: SimilarityConfig,
    sizes: PartitionConfig,
) -> DataFrame:
    """Compute connected components over the similar pairs in all cells.

    An oversized cell is first hashed into chunks with two different salts, which connects a large cluster of
    near-duplicates in linear time. Texts outside its largest component are then compared with all others, tile by tile.
    """

    def find_edges(df: DataFrame, tile: Column) -> DataFrame:
        tiled = df.join(candidate_texts, "text_id").select(
            "cell", tile.alias("tile"), "root", "text"
        )
        return map_groups(
            tiled,
            ["cell", "tile"],
            partial(_find_tile_links, similarity=similarity),
            "node binary, root binary",
        )

    salted_chunks = F.explode(
        F.array_distinct(
            F.array(_assign_chunk("n_chunks"), _assign_chunk("n_chunks", deal=1))
        )
    )
    roots = connected_components(
        find_edges(members.withColumn("root", F.col("text_id")), salted_chunks)
    )
    oversized = members.where("n_chunks > 1")
    if oversized.isEmpty():
        return roots

    oversized = oversized.join(roots.toDF("text_id", "root"), "text_id", "left")
    oversized = checkpointed(
        oversized.withColumn("root", F.coalesce("root", "text_id"))
    )
    components = oversized.groupBy("cell", "root").agg(
        F.count("*").alias("n_texts"), F.sum("n_shingles").alias("total")
    )
    largest = F.max(F.struct("n_texts", "total", "root"))
    cells = components.groupBy("cell").agg(
        largest["root"].alias("largest"),
        sizes.n_chunks(largest["n_texts"], largest["total"]).alias("n_settled"),
        sizes.n_chunks(
            F.sum("n_texts") - largest["n_texts"], F.sum("total") - largest["total"]
        ).alias("n_open"),
    )
    in_largest = F.col("root") == F.col("largest")
    n_pending_chunks = F.col("n_open")
    chunk_id = F.when(
        in_largest, n_pending_chunks + _assign_chunk("n_settled")
    ).otherwise(_assign_chunk("n_open"))
    n_paired_chunks = F.when(in_largest, n_pending_chunks).otherwise(
        n_pending_chunks + F.col("n_settled")
    )
    remaining_edges = find_edges(
        oversized.join(checkpointed(cells.where("n_open > 0")), "cell"),
        explode_tiles(chunk_id, n_paired_chunks),
    )
    return connected_components(roots.union(remaining_edges))


def _assign_chunk(n_chunks_col: str, deal: int = 0) -> Column:
    return F.pmod(F.xxhash64("text_id", "cell", F.lit(deal)), F.col(n_chunks_col))


def _get_numeric_text_ids(batch: pa.RecordBatch) -> np.ndarray:
    return flatten_bytes(batch["text_id"])[0].view(np.int64)[::2]


def _get_sketch_ids(batch: pa.RecordBatch, sketches: Sketches) -> np.ndarray:
    return (_get_numeric_text_ids(batch)[sketches.text] & ~1) | (sketches.band & 1)


def _summarise_sketches(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    """Return each text's shingle count and sketches. The first row also holds the batch's frequent key statistics."""
    shingle_sets = ShingleSets(batch["text"], similarity)
    sketches = shingle_sets.sketches()
    sketch_ids = _get_sketch_ids(batch, sketches)
    is_first_occurrence = ~pd.Index(sketch_ids).duplicated()[sketches.key_sketch]
    keys = sketches.keys[is_first_occurrence]
    key_sketch_ids = sketch_ids[sketches.key_sketch[is_first_occurrence]]
    unique_keys, counts = np.unique(keys, return_counts=True)
    is_frequent = pd.Index(keys).isin(unique_keys[counts >= _MIN_HOT_KEY_FREQUENCY])
    key_stats = (
        pd.Series(key_sketch_ids[is_frequent])
        .groupby(keys[is_frequent])
        .agg(["size", "min"])
    )
    stats_fields = {
        "key": key_stats.index,
        "holders": key_stats["size"],
        "first_holder": key_stats["min"],
    }
    return [
        batch["doc_id"],
        batch["text_id"],
        shingle_sets.sizes,
        group_structs_by_row(
            sketches.text, len(batch), sketch=sketch_ids, spare=sketches.spare
        ),
        group_structs_by_row(
            np.zeros(len(key_stats), int),
            len(batch),
            **{name: v.to_numpy() for name, v in stats_fields.items()},
        ),
    ]


def _pack_keys(
    batch: pa.RecordBatch,
    similarity: SimilarityConfig,
    hot: pd.DataFrame,
    n_buckets: int,
) -> Columns:
    """Bucket keys by their high bits and pack their low bits for the shuffle.

    Hot keys are instead salted with their sketch id and encoded as a negative index into ``hot``.
    """
    batch = batch.filter(~pd.Index(_get_numeric_text_ids(batch)).duplicated())
    sketches = ShingleSets(batch["text"], similarity).sketches()
    keys = sketches.keys
    sketch_ids = _get_sketch_ids(batch, sketches)[sketches.key_sketch]
    hot_idx = hot.index.get_indexer(keys)
    buckets = (np.where(hot_idx < 0, keys, keys ^ sketch_ids) >> 31) % n_buckets
    short_keys = np.where(hot_idx < 0, keys & 0x7FFFFFFF, hot_idx - len(hot)).astype(
        np.int32
    )
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    starts = find_run_starts(buckets[order])
    offsets = np.append(starts, len(order))
    return [
        buckets[order[starts]],
        to_binary_array(short_keys[order], offsets),
        to_binary_array(sketch_ids[order], offsets),
    ]


def _match_keys(bucket: pa.Table, hot: pd.DataFrame) -> Columns:
    keys = flatten_bytes(bucket["keys"])[0].view(np.int32)
    sketch_ids = flatten_bytes(bucket["sketches"])[0].view(np.int64)
    repeated_idx = np.flatnonzero(pd.Index(keys).duplicated(keep=False) | (keys < 0))
    order = repeated_idx[np.lexsort((sketch_ids[repeated_idx], keys[repeated_idx]))]
    order = order[find_run_starts(keys[order], sketch_ids[order])]
    keys, sketch_ids = keys[order], sketch_ids[order]

    starts = find_run_starts(keys)
    counts = np.diff(starts, append=len(keys))
    frequencies = np.repeat(counts, counts)
    min_sketch_ids = np.repeat(sketch_ids[starts], counts)
    frequencies[keys < 0], min_sketch_ids[keys < 0] = (
        hot[["holders", "first_holder"]].to_numpy()[keys[keys < 0]].T
    )
    shared_blocks = pa.table(
        {"sketch": sketch_ids, "holders": frequencies, "first_holder": min_sketch_ids}
    ).filter(frequencies > 1)
    return (
        shared_blocks.group_by(shared_blocks.column_names, use_threads=False)
        .aggregate([([], "count_all")])
        .columns
    )


def _find_tile_links(tile: pa.Table, similarity: SimilarityConfig) -> Columns:
    """Return a minimal set of edges that merges the tile's components (``root``) wherever their texts are similar."""
    tile = tile.sort_by("root")
    shingle_sets = ShingleSets(tile["text"], similarity)
    roots = tile["root"].combine_chunks().dictionary_encode()
    initial_labels = roots.indices.to_numpy()
    labels = initial_labels.copy()
    for i in range(1, len(tile)):
        for j in shingle_sets.within_distance(
            i, np.flatnonzero(labels[:i] != labels[i])
        ):
            if labels[j] != labels[i] and shingle_sets.overlap_if_linked(i, j):
                low, high = sorted((labels[i], labels[j]))
                labels[labels == high] = low
    starts = find_run_starts(initial_labels)
    merged_idx = starts[labels[starts] != initial_labels[starts]]
    return [
        roots.dictionary.take(initial_labels[merged_idx]),
        roots.dictionary.take(labels[merged_idx]),
    ]


def _find_tile_pairs(tile: pa.Table, similarity: SimilarityConfig) -> Columns:
    tile = tile.sort_by("text_id")
    shingle_sets = ShingleSets(tile["text"], similarity)
    candidate_pairs = (
        (i, j)
        for i in range(len(tile))
        for j in shingle_sets.within_distance(i, np.arange(i))
    )
    matches = [
        (*pair, overlap)
        for pair in candidate_pairs
        if (overlap := shingle_sets.overlap_if_linked(*pair))
    ]
    left_idx, right_idx, n_shared = np.array(matches, np.int64).reshape(-1, 3).T
    jaccard = n_shared / (
        shingle_sets.sizes[left_idx] + shingle_sets.sizes[right_idx] - n_shared
    )
    return [
        tile["text_id"].take(left_idx),
        tile["text_id"].take(right_idx),
        n_shared,
        jaccard,
    ]
