"""Cosine nearest-neighbour search over sharded vectors, with one vantage-point tree per shard.

A small routing tree, built from a sample, partitions the space into cells. Each vector is assigned to a cell, large
cells are split into shards of bounded size, and each shard gets its own tree. A query first searches one shard of its
own cell. The results set a minimum score (``floor``) that is used to prune the remaining cells and their leaves.

Pruning uses the triangle inequality, with the bound multiplied by a *relaxation* factor. At 1 the search is exact;
larger values prune more and may miss neighbours, and 0 is a brute-force search. The loss of recall depends on the
data, so ``tune`` measures it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotwatch.errors import Refused
from lotwatch.llm.batches import (
    append_columns,
    group_structs_by_row,
    map_groups,
    map_slices,
    find_run_starts,
)
from lotwatch.llm.vantage_tree import (
    VantageTree,
    required_depth,
    build_tree,
    leaf_bounds,
)
from lotwatch.sources import files
from lotwatch.sources.workspace import checkpointed

EXACT, BRUTE_FORCE = 1.0, 0.0
RELAXATIONS = (EXACT, 1.5, 2.5, 4.0, 6.0, 9.0)
_SHARD = ["cell", "shard"]
_TILE = ["cell", "shard", "block"]
_QUERY_COLUMNS = ["query", "id", "relaxation"]
# Exceeds the rounding difference between a cosine computed by matrix product and the same cosine summed row by row.
_COSINE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class IndexConfig:
    """Index sizing. Each task holds about ``shard_values`` indexed vector components, and as many query components.

    Cells are fitted on a sample of at most that size; no other vectors are collected to the driver.
    """

    shard_values: int = 1 << 20
    leaf_size: int = 128


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vantage-point tree index.

    ``entries`` has one row per vector, with its position in its shard. A shard's first rows also store its tree nodes.
    """

    entries: DataFrame
    router: VantageTree
    shards_per_cell: DataFrame
    shard_rows: int
    leaf_size: int
    columns: tuple[str, str]

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        shape: IndexConfig = IndexConfig(),
    ) -> VectorIndex:
        """Index every row that has an id and a valid vector.

        Vectors that are null, empty, all zero or contain a null or non-finite component are skipped. Shorter vectors
        are zero-padded. Duplicate rows remain separate candidates, other columns are ignored, and empty input
        produces an index that returns no results.
        """
        valid_df = checkpointed(
            _filter_valid_vectors(vectors_df, id_column, vector_column)
        )
        n_rows, width = valid_df.selectExpr(
            "count(*)", "coalesce(max(size(vector)), 1)"
        ).first()
        shard_rows = max(shape.shard_values // width, 2)
        sample = _to_unit_vectors(
            valid_df.orderBy(F.xxhash64("id"), "vector")
            .limit(shard_rows)
            .toArrow()["vector"],
            width,
        )
        _, vantages, radii = build_tree(
            sample,
            min(
                required_depth(n_rows, shard_rows // 2), required_depth(len(sample), 2)
            ),
        )
        router = VantageTree(sample[vantages], radii)
        entries, shard_counts = _build_shards(
            valid_df, router, shard_rows, shape.leaf_size
        )
        return cls(
            entries,
            router,
            shard_counts,
            shard_rows,
            shape.leaf_size,
            (id_column, vector_column),
        )

    def extended(self, vectors_df: DataFrame) -> VectorIndex:
        """Return an index with the rows appended as new shards, without rebuilding existing trees.

        Rows are filtered as in ``build``. Search at relaxation 1 stays exact, but many small appends slow it down.
        A row with an existing id becomes an additional candidate. Vectors wider than the index raise ``Refused``.
        """
        valid_df = checkpointed(_filter_valid_vectors(vectors_df, *self.columns))
        width = self.router.vantages.shape[1]
        if not valid_df.where(F.size("vector") > width).isEmpty():
            raise Refused(
                f"The index holds vectors of {width} components; build it anew for longer ones"
            )
        entries, shard_counts = _build_shards(
            valid_df, self.router, self.shard_rows, self.leaf_size
        )
        joined_df = entries.join(self.shards_per_cell, "cell", "left")
        renumbered_df = joined_df.withColumn(
            "shard", F.expr("shard + coalesce(n_shards, 0)")
        ).drop("n_shards")
        totals = (
            self.shards_per_cell.union(shard_counts)
            .groupBy("cell")
            .agg(F.expr("int(sum(n_shards)) AS n_shards"))
        )
        totals = F.broadcast(checkpointed(totals))
        return replace(
            self,
            entries=self.entries.unionByName(renumbered_df),
            shards_per_cell=totals,
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder. The metadata file is written last, so it marks the index as complete."""
        self.entries.write.parquet(files.join(folder, "entries"))
        self.shards_per_cell.write.parquet(files.join(folder, "cells"))
        metadata = {
            "width": self.router.vantages.shape[1],
            "vantages": self.router.vantages.tolist(),
            "radii": self.router.radii.tolist(),
            "shard_rows": self.shard_rows,
            "leaf_size": self.leaf_size,
            "columns": self.columns,
        }
        files.write_json(
            self.entries.sparkSession,
            files.join(folder, "index.json"),
            metadata,
            indent=None,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> VectorIndex:
        metadata = files.read_json(spark, files.join(folder, "index.json"))
        router = VantageTree(
            np.reshape(metadata["vantages"], (-1, metadata["width"])),
            np.array(metadata["radii"]),
        )
        entries, shard_counts = (
            spark.read.parquet(files.join(folder, name))
            for name in ("entries", "cells")
        )
        sizes = metadata["shard_rows"], metadata["leaf_size"]
        return cls(
            entries,
            router,
            F.broadcast(shard_counts),
            *sizes,
            tuple(metadata["columns"]),
        )

    def search(
        self, queries_df: DataFrame, k: int, relaxation: float = EXACT
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``neighbour_id`` and cosine ``score`` for each query's top ``k`` matches.

        ``queries_df`` must have the same id and vector columns as the indexed table. Rows with the query's own id are
        excluded, ties go to the smaller id, and queries without an id or a valid vector return no rows.
        """
        if k < 1 or relaxation < 0:
            raise Refused(
                "A search needs k of at least 1, and a relaxation that is not negative"
            )
        neighbours_df = self._nearest(
            _filter_valid_vectors(queries_df, *self.columns), k, [relaxation]
        )
        return neighbours_df.selectExpr(
            "id AS query_id", "rank", "neighbour_id", "score"
        )

    def recall(
        self,
        queries_df: DataFrame,
        k: int,
        relaxations: Sequence[float] = RELAXATIONS,
        n_probes: int = 256,
    ) -> dict[float, float]:
        """Measure recall at each relaxation against a brute-force search, using ``n_probes`` sampled queries."""
        probes = (
            _filter_valid_vectors(queries_df, *self.columns)
            .orderBy(F.xxhash64("id"), "vector")
            .limit(n_probes)
        )
        neighbours_df = self._nearest(probes, k, sorted({BRUTE_FORCE, *relaxations}))
        pairs_df = neighbours_df.groupBy("id", "neighbour_id").agg(
            F.collect_set("relaxation").alias("by")
        )
        recall_exprs = [
            F.avg(F.array_contains("by", float(factor)).cast("int"))
            for factor in relaxations
        ]
        recalls = (
            pairs_df.where(F.array_contains("by", BRUTE_FORCE))
            .agg(*recall_exprs)
            .first()
        )
        return {
            factor: 1.0 if recall is None else recall
            for factor, recall in zip(relaxations, recalls)
        }

    def tune(
        self, queries_df: DataFrame, k: int, min_recall: float = 0.97
    ) -> tuple[float, float]:
        """Return the largest factor in ``RELAXATIONS`` that meets ``min_recall``, and its measured recall."""
        return max(
            item
            for item in self.recall(queries_df, k).items()
            if item[1] >= min_recall or item[0] == EXACT
        )

    def _nearest(
        self, queries_df: DataFrame, k: int, relaxations: Sequence[float]
    ) -> DataFrame:
        router = self.router
        width = self.router.vantages.shape[1]

        def add_reachable_cells(batch: pa.RecordBatch) -> list[pa.Array]:
            pruning_args = [batch[name].to_numpy() for name in ("floor", "relaxation")]
            cells, rows = zip(
                *router.reachable(
                    _to_unit_vectors(batch["vector"], width), *pruning_args
                )
            )
            cell_ids = np.repeat(np.array(cells, np.int32), list(map(len, rows)))
            return [
                *batch.columns,
                group_structs_by_row(np.concatenate(rows), len(batch), cell=cell_ids),
            ]

        exploded_df = queries_df.withColumn(
            "relaxation", F.explode(F.lit([float(factor) for factor in relaxations]))
        )
        assigned_df = checkpointed(
            _assign_cells(exploded_df, router)
            .join(self.shards_per_cell, "cell", "left")
            .selectExpr(
                "monotonically_increasing_id() AS query",
                *("id", "relaxation", "vector", "cell", "double('-inf') AS floor"),
                "int(pmod(xxhash64(id), coalesce(n_shards, 1))) AS shard",
            )
        )
        first_pass_df = checkpointed(self._visit(assigned_df, assigned_df, k))
        schema = f"{first_pass_df.drop('found').schema.toDDL()}, cells array<struct<cell: int>>"
        routed_df = checkpointed(
            map_slices(
                first_pass_df.drop("found"), "vector", add_reachable_cells, schema
            )
        )
        cell_queries = routed_df.selectExpr(
            *_QUERY_COLUMNS,
            "vector",
            "floor",
            "struct(cell, shard) AS visited",
            "inline(cells)",
        )
        shard_queries = cell_queries.join(self.shards_per_cell, "cell").selectExpr(
            "*", "explode(sequence(0, n_shards - 1)) AS shard"
        )
        second_pass_df = self._visit(
            shard_queries.where("struct(cell, shard) != visited"), cell_queries, k
        )
        candidates_df = first_pass_df.union(second_pass_df).select(
            *_QUERY_COLUMNS, F.inline("found")
        )
        rank_expr = "row_number() OVER (PARTITION BY query ORDER BY score DESC, neighbour_id) AS rank"
        return candidates_df.selectExpr("*", rank_expr).where(f"rank <= {k:d}")

    def _visit(
        self, shard_queries: DataFrame, cell_queries: DataFrame, k: int
    ) -> DataFrame:
        """Search each (query, shard) pair and return its matches in the ``found`` column.

        Each cell's queries are split into blocks according to the cell's row count in ``cell_queries``.
        """
        block_counts = _count_partitions_per_cell(
            cell_queries, self.shard_rows, "n_blocks"
        )
        queries_df = shard_queries.select(*_QUERY_COLUMNS, *_SHARD, "vector", "floor")
        salted_queries = queries_df.join(block_counts, "cell").selectExpr(
            *queries_df.columns, "int(pmod(hash(query), n_blocks)) AS block"
        )
        replicated_entries = self.entries.join(block_counts, "cell").selectExpr(
            "*", "explode(sequence(0, n_blocks - 1)) AS block"
        )
        matches_schema = StructType.fromDDL(
            "found array<struct<neighbour_id: long, score: double>>"
        )
        search = partial(_search_shard, width=self.router.vantages.shape[1], k=k)
        return _map_tiles(
            salted_queries,
            replicated_entries,
            search,
            StructType([*queries_df.schema, *matches_schema]).toNullable(),
        )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(
        df[id_column].cast("long").alias("id"), df[vector_column].alias("vector")
    )
    is_finite = "forall(vector, x -> (abs(x) < double('inf')) IS TRUE)"
    return vectors_df.where(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _assign_cells(df: DataFrame, router: VantageTree) -> DataFrame:
    width = router.vantages.shape[1]
    return append_columns(
        df,
        "vector",
        lambda vectors: [router.home(_to_unit_vectors(vectors, width))],
        "cell int",
        None,
    )


def _build_shards(
    df: DataFrame, router: VantageTree, shard_rows: int, leaf_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the index entries for ``df`` and the shard count (``n_shards``) of each cell."""
    assigned_df = _assign_cells(df, router)
    shard_counts = _count_partitions_per_cell(assigned_df, shard_rows, "n_shards")
    sharded_df = assigned_df.join(shard_counts, "cell").withColumn(
        "shard", F.expr("int(pmod(xxhash64(id), n_shards))")
    )
    schema = (
        f"cell int, shard int, id long, vector {dict(df.dtypes)['vector']},"
        " place int, earlier_copies int, vantage int, radius double"
    )
    build_shard = partial(
        _build_shard_tree, width=router.vantages.shape[1], leaf_size=leaf_size
    )
    return (
        checkpointed(map_groups(sharded_df, _SHARD, build_shard, schema)),
        shard_counts,
    )


def _count_partitions_per_cell(
    df: DataFrame, partition_rows: int, alias: str
) -> DataFrame:
    """Count the partitions each cell needs. Safe to broadcast, as there are fewer cells than sampled rows."""
    return F.broadcast(
        checkpointed(
            df.groupBy("cell").agg(
                F.ceil(F.count("*") / partition_rows).cast("int").alias(alias)
            )
        )
    )


def _map_tiles(
    queries_df: DataFrame,
    entries: DataFrame,
    func: Callable[[pa.Table, pa.Table], list],
    schema: StructType,
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def process_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block):
            return arrow_schema.empty_table()
        return pa.table(
            [*block.select(schema.names[:-2]).columns, *func(block, shard)],
            schema=arrow_schema,
        )

    return (
        queries_df.groupBy(*_TILE)
        .cogroup(entries.groupBy(*_TILE))
        .applyInArrow(process_tile, schema)
    )


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """L2-normalise each vector and return its first ``width`` components."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    # Rescale first, so that squaring very large or small components does not overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :width]


def _build_shard_tree(shard: pa.Table, width: int, leaf_size: int) -> list:
    shard = shard.sort_by("id")
    points = _to_unit_vectors(shard["vector"], width)
    ids = shard["id"].to_numpy()
    order, vantages, radii = build_tree(points, required_depth(len(points), leaf_size))
    null_padding = [None] * (len(order) - len(radii))
    return [
        *shard.select([*_SHARD, "id", "vector"]).take(order).columns,
        np.arange(len(order)),
        _rank_duplicate_points(points, ids)[order],
        [*np.argsort(order)[vantages], *null_padding],
        [*radii, *null_padding],
    ]


def _rank_duplicate_points(points: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return each point's zero-based dense rank by id among identical points."""
    _, groups = np.unique(
        np.ascontiguousarray(points).view(f"V{8 * points.shape[1]}")[:, 0],
        return_inverse=True,
    )
    pairs, pair_indices = np.unique(
        np.stack([groups, ids], axis=1), axis=0, return_inverse=True
    )
    return pair_indices - find_run_starts(pairs[:, 0])[groups]


def _search_shard(block: pa.Table, shard: pa.Table, width: int, k: int) -> list:
    """Return each query's updated minimum score and its top ``k`` matches in the shard that meet the minimum."""
    queries = _to_unit_vectors(block["vector"], width)
    relaxations = block["relaxation"].to_numpy()
    top_k = _TopK(queries, block["id"].to_numpy(), block["floor"].to_numpy(), k)
    if len(shard):
        shard = shard.sort_by("place")
        points = _to_unit_vectors(shard["vector"], width)
        ids = shard["id"].to_numpy()
        tree = VantageTree(
            points[shard["vantage"].drop_null().to_numpy()],
            shard["radius"].drop_null().to_numpy(),
        )
        bounds = leaf_bounds(len(points), tree.n_leaves)
        query_leaves = tree.home(queries)
        # Ties go to the smaller id, so a point preceded by k duplicates other than the query cannot be in the top k.
        is_eligible = shard["earlier_copies"].to_numpy() <= k

        def search_leaf(leaf: int, rows: np.ndarray) -> None:
            candidates = bounds[leaf] + np.flatnonzero(
                is_eligible[bounds[leaf] : bounds[leaf + 1]]
            )
            top_k.offer(rows, points[candidates], ids[candidates])

        for leaf in np.unique(query_leaves):
            search_leaf(leaf, np.flatnonzero(query_leaves == leaf))
        for leaf, rows in tree.reachable(queries, top_k.floors, relaxations):
            search_leaf(leaf, rows[query_leaves[rows] != leaf])
    rows, ranks = np.nonzero(top_k.scores > -np.inf)
    matches = group_structs_by_row(
        rows,
        len(block),
        neighbour_id=top_k.ids[rows, ranks],
        score=top_k.scores[rows, ranks],
    )
    return [top_k.floors, matches]


class _TopK:
    """Tracks each query's top ``k`` candidates and the minimum score (``floors``) a new candidate must reach."""

    def __init__(
        self, queries: np.ndarray, query_ids: np.ndarray, min_scores: np.ndarray, k: int
    ):
        self._queries = queries
        self._own_ids = query_ids
        self._k = k
        self.floors = min_scores.copy()
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)

    def offer(self, rows: np.ndarray, points: np.ndarray, ids: np.ndarray) -> None:
        """Merge ``points`` into the top ``k`` of the queries at ``rows``.

        A matrix product prefilters the points. The rest are rescored individually, so that duplicates tie exactly.
        """
        k = self._k
        cosines = self._queries[rows] @ points.T
        min_scores = self.floors[rows]
        cosines[self._own_ids[rows, None] == ids] = -np.inf
        is_candidate = cosines > min_scores[:, None] - _COSINE_TOLERANCE
        if len(over_k := np.flatnonzero(is_candidate.sum(axis=1) > k)):
            is_candidate[over_k] &= (
                cosines[over_k]
                > np.partition(cosines[over_k], -k)[:, [-k]] - _COSINE_TOLERANCE
            )
        has_candidates = is_candidate.any(axis=1)
        rows, is_candidate = rows[has_candidates], is_candidate[has_candidates]
        query_idx, point_idx = np.nonzero(is_candidate)
        chunks = np.array_split(
            np.arange(len(query_idx)), len(query_idx) // len(self._queries) + 1
        )
        scores = np.concatenate(
            [
                (self._queries[rows[query_idx[chunk]]] * points[point_idx[chunk]]).sum(
                    1
                )
                for chunk in chunks
            ]
        )

        query_idx = np.concatenate([np.repeat(np.arange(len(rows)), k), query_idx])
        scores = np.concatenate([self.scores[rows].ravel(), scores])
        ids = np.concatenate([self.ids[rows].ravel(), ids[point_idx]])
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[find_run_starts(query_idx[order])[:, None] + np.arange(k)]
        self.scores[rows], self.ids[rows] = scores[top_idx], ids[top_idx]
        self.floors[rows] = np.maximum(self.floors[rows], self.scores[rows, -1])
