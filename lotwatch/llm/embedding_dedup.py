"""Find near-duplicate embeddings with an exact pigeonhole similarity join over subspaces.

Unit vectors with a cosine similarity of at least t lie within a squared distance of 2 - 2t. A rotation spreads that
distance over the coordinates, which are split into blocks. In at least one block, a matching pair is within that
block's share of the distance.

Each block is range-joined on a grid. A point is replicated to every cell within half the radius, so both points of a
pair land in the cell of their midpoint. To limit replication, only a coarse grid is shuffled, and each task refines its
cell in memory. Only points with a neighbour there are joined to their full vector for exact verification, and a pair
is counted only in its first block within range. Tasks return counts and spanning edges, never the full pair list.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.errors import Refused
from lotwatch.functions.sql import to_ddl
from lotwatch.llm.batches import (
    Columns,
    to_binary_array,
    flatten_bytes,
    map_groups,
    map_slices,
    ranges,
    find_run_starts,
)
from lotwatch.llm.components import connected_components, explode_tiles
from lotwatch.sources.workspace import checkpointed

# Quantise rotated coordinates to multiples of 1 / _QUANTISATION_SCALE so that all tasks compute identical distances.
_QUANTISATION_SCALE = 32_000
# Approximate fraction of points on each side of a split; points near the boundary are replicated to both sides.
_CELL_FRACTION_PER_SPLIT = 0.6
# Blocks are sized so that about this fraction of uniformly distributed vectors has a chance neighbour in a block.
_TARGET_FALSE_CANDIDATES = 0.02
_CROWDED_CHUNKS, _SCREENED_AT_ONCE = 16, 128
_CELL_KEYS = ["space", "block", "cell"]


@dataclass(frozen=True)
class _Subspaces:
    """The block layout and per-block grid for vectors of a given dimensionality."""

    n_dims: int
    block_dims: int
    min_cosine: float

    @property
    def n_blocks(self) -> int:
        return math.ceil(self.n_dims / self.block_dims)

    @property
    def radius(self) -> float:
        """The per-block search radius, padded by the worst-case quantisation error."""
        return (
            _QUANTISATION_SCALE * math.sqrt((2 - 2 * self.min_cosine) / self.n_blocks)
            + math.sqrt(self.block_dims)
            + 1
        )

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise, rotate and quantise vectors. Random signs and a Hartley transform avoid a rotation matrix."""
        padded_dims = self.n_blocks * self.block_dims
        signs = np.random.default_rng(0).choice([-1, 1], self.n_dims)
        spectrum = np.fft.fft(
            vectors * signs / np.linalg.norm(vectors, axis=1)[:, None],
            padded_dims,
            norm="ortho",
        )
        return np.rint((spectrum.real - spectrum.imag) * _QUANTISATION_SCALE).astype(
            np.int16
        )

    def _cuts(self, depth: int) -> list[np.ndarray]:
        """Return per-axis split points for a grid of 2**depth cells, balanced for uniformly random unit vectors."""
        distribution = NormalDist(
            0, _QUANTISATION_SCALE / math.sqrt(self.n_blocks * self.block_dims)
        )
        n_bins = [
            1 << len(range(axis, depth, self.block_dims))
            for axis in range(self.block_dims)
        ]
        return [
            np.rint([distribution.inv_cdf(i / count) for i in range(1, count)])
            for count in n_bins
        ]

    def _slabs_inside(
        self, parent_cell: int, parent_depth: int, depth: int
    ) -> list[tuple[int, int]]:
        """Return, per axis, the first and last bin of the grid at ``depth`` that lie inside ``parent_cell``."""
        coarse, fine = (
            [len(splits) + 1 for splits in self._cuts(level)]
            for level in (parent_depth, depth)
        )
        bins = [
            parent_cell // math.prod(coarse[axis + 1 :]) % count
            for axis, count in enumerate(coarse)
        ]
        return [
            (i * n_fine // n_coarse, (i + 1) * n_fine // n_coarse - 1)
            for i, n_coarse, n_fine in zip(bins, coarse, fine)
        ]

    def cells_within(
        self,
        points: np.ndarray,
        radius: float,
        depth: int,
        parent_cell: int = 0,
        parent_depth: int = 0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, cell) pairs for the cells inside ``parent_cell`` within ``radius`` of each point.

        With a zero radius, each point maps only to the cell that contains it.
        """
        point_idx = np.arange(len(points))
        cell = np.zeros(len(points), np.int64)
        sq_slack = np.full(len(points), radius**2)
        bin_bounds = self._slabs_inside(parent_cell, parent_depth, depth)
        for axis, splits in enumerate(self._cuts(depth)[:depth]):
            values = points[point_idx, axis]
            slack = np.sqrt(sq_slack)
            low, high = np.searchsorted(
                splits, [values - slack, values + slack], side="right"
            ).clip(*bin_bounds[axis])
            source_idx = np.repeat(np.arange(len(point_idx)), high - low + 1)
            bin_idx = ranges(low, high - low + 1)
            bin_edges = np.concatenate([[-np.inf], splits, [np.inf]])
            gap = values[source_idx] - np.clip(
                values[source_idx], bin_edges[bin_idx], bin_edges[bin_idx + 1]
            )
            point_idx = point_idx[source_idx]
            cell = cell[source_idx] * (len(splits) + 1) + bin_idx
            sq_slack = np.maximum(sq_slack[source_idx] - gap**2, 0)
        return point_idx, cell

    def in_range(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return 2 * left @ right.T + self.radius**2 >= (left**2).sum(axis=1)[
            :, None
        ] + (right**2).sum(axis=1)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    block_dims: int | None = None,
    chunk_rows: int = 1_000,
    task_cuts: int = 8,
) -> DataFrame:
    """Return the link count and connected component of each row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Two rows are linked if they have the same label and dimensionality, and a double-precision cosine similarity of at
    least ``min_cosine``. The output columns are ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest id in the component) and ``kept`` (whether ``vec_id`` equals ``component_id``).

    A row has no links if its label is null, or its vector is null, empty, zero or contains a null or non-finite
    value. Duplicate rows and rows with a null id are counted too, so rows that tie on the smallest id are all
    kept. Other columns are ignored, and empty input yields no rows.

    The last three arguments affect performance only: ``block_dims`` is the block width (by default sized for the
    largest label), ``chunk_rows`` the number of rows compared at once, and ``task_cuts`` the number of grid splits
    that a task performs in memory.
    """
    if not 0 < min_cosine < 1:
        raise Refused("The cosine threshold must lie between 0 and 1")
    is_valid = F.expr(
        "label IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    vector_hash = F.struct(
        *(
            F.xxhash64(F.lit(salt), "label", "embedding").alias(salt)
            for salt in ("upper", "lower")
        )
    )
    hashed = vectors.select(
        "vec_id", "label", "embedding", F.when(is_valid, vector_hash).alias("name")
    )
    deduped = hashed.filter("name IS NOT NULL").groupBy("name", "label", "embedding")
    deduped = deduped.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = checkpointed(
        deduped.withColumns(
            {"node": F.monotonically_increasing_id(), "n_dims": F.size("embedding")}
        )
    )

    depth = F.greatest(
        F.ceil(F.log(_CELL_FRACTION_PER_SPLIT, chunk_rows / F.count("*"))), F.lit(0)
    ).alias("depth")
    spaces = nodes.groupBy("label", "n_dims").agg(
        F.min("node").alias("space"), depth, F.count("*").alias("size")
    )
    spaces = checkpointed(spaces)
    block_dims = block_dims or _choose_block_width(
        spaces.agg(F.max("size")).first()[0] or 1, min_cosine
    )
    subspaces = partial(_Subspaces, block_dims=block_dims, min_cosine=min_cosine)

    points = checkpointed(_rotate_vectors(nodes, spaces, subspaces))
    tile_keys = [*_CELL_KEYS, "tile"]
    coarse_cells = checkpointed(_assign_coarse_cells(points, subspaces, task_cuts))
    prefilter = partial(
        _find_fine_cell_candidates,
        subspaces=subspaces,
        task_cuts=task_cuts,
        chunk_rows=chunk_rows,
    )
    task_rows = math.ceil(2 * chunk_rows / _CELL_FRACTION_PER_SPLIT**task_cuts)
    prefiltered = map_groups(
        _assign_tiles(coarse_cells, task_rows),
        tile_keys,
        prefilter,
        "space long, block long, cell long, node long",
    )
    candidates = _assign_tiles(
        checkpointed(prefiltered.distinct()).withColumn("n_points", F.lit(1)),
        chunk_rows,
    ).drop("space")
    verify = partial(_verify_tile, subspaces=subspaces)
    verified = checkpointed(
        map_groups(
            candidates.join(points, "node"),
            tile_keys,
            verify,
            "node long, root long, n_links long",
        )
    )

    link_counts = verified.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(verified.select("node", "root"))
    linked = nodes.join(link_counts, "node", "left").join(roots, "node", "left")
    linked = checkpointed(
        linked.selectExpr(
            "name",
            "first_id",
            "coalesce(root, node) AS root",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
    )
    components = checkpointed(
        linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    id_hashes = hashed.select("vec_id", "name")
    valid_rows = id_hashes.join(linked.join(components, "root"), "name").select(
        "vec_id", "n_links", "component_id"
    )
    result = valid_rows.union(
        id_hashes.filter("name IS NULL").selectExpr("vec_id", "0L", "vec_id")
    )
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _choose_block_width(n_vectors: int, min_cosine: float) -> int:
    """Return the smallest block width from 8 that meets the false-candidate target, capped at 16.

    Wider blocks increase replication in the grid, but fewer false candidates are joined to their full vectors. The
    squared block distance of an unrelated pair is chi-squared; its lower tail is approximated by the leading term.
    """

    def estimate_false_candidates(width: int) -> float:
        return (
            n_vectors
            * ((1 - min_cosine) * width / 2) ** (width / 2)
            / math.gamma(width / 2 + 1)
        )

    return next(
        (
            width
            for width in range(8, 16)
            if estimate_false_candidates(width) <= _TARGET_FALSE_CANDIDATES
        ),
        16,
    )


def _rotate_vectors(
    nodes: DataFrame, spaces: DataFrame, subspaces: partial[_Subspaces]
) -> DataFrame:
    """Add each distinct vector's rotated ``point``, its ``space`` of comparable vectors and that space's grid depth."""
    joined = nodes.join(spaces, ["label", "n_dims"]).select(
        "node", "copies", "space", "depth", "n_dims", "embedding"
    )

    def rotate(batch: pa.RecordBatch) -> Columns:
        batches = []
        for n_dims, sub_batch in _split_batch_by(batch, "n_dims"):
            rotated = subspaces(n_dims).rotated(_vectors(sub_batch))
            batches.append(sub_batch.append_column("point", _pack_points(rotated)))
        return pa.concat_batches(batches).columns

    schema = ", ".join(f"{name} {dtype}" for name, dtype in joined.dtypes)
    return map_slices(joined, "embedding", rotate, f"{schema}, point binary")


def _assign_coarse_cells(
    points: DataFrame, subspaces: partial[_Subspaces], task_cuts: int
) -> DataFrame:
    """Replicate each point's blocks to the coarse cells in range, packed into one row per batch slice and cell."""

    def pack_cells(batch: pa.RecordBatch, n_dims: int, depth: int) -> pa.RecordBatch:
        space = subspaces(n_dims)
        blocks = _unpack_points(batch).reshape(-1, space.block_dims)
        flat_idx, cell = space.cells_within(
            blocks, space.radius / 2, max(depth - task_cuts, 0)
        )
        row, block = np.divmod(flat_idx, space.n_blocks)
        keys = np.stack([batch["space"].to_numpy()[row], block, cell])
        order = np.lexsort(keys)
        keys = keys[:, order]
        nodes = batch["node"].to_numpy()[row[order]]
        starts = find_run_starts(*keys)
        offsets = np.append(starts, len(order))
        constants = np.full((len(starts), 2), (n_dims, depth)).T
        packed = to_binary_array(
            blocks[flat_idx[order]].astype(np.int16).ravel(), offsets * space.block_dims
        )
        columns = [
            *keys[:, starts],
            *constants,
            nodes[starts],
            np.diff(offsets),
            to_binary_array(nodes, offsets),
            packed,
        ]
        return pa.record_batch(dict(zip(dtypes, columns)))

    def assign_cells(batch: pa.RecordBatch) -> Columns:
        batches = [
            pack_cells(sub_batch, n_dims, depth)
            for n_dims, dims_batch in _split_batch_by(batch, "n_dims")
            for depth, sub_batch in _split_batch_by(dims_batch, "depth")
        ]
        return pa.concat_batches(batches).columns

    dtypes = dict.fromkeys([*_CELL_KEYS, "n_dims", "depth", "node", "n_points"], "long")
    dtypes |= {"nodes": "binary", "points": "binary"}
    return map_slices(
        points.select("node", "space", "depth", "n_dims", "point"),
        "point",
        assign_cells,
        to_ddl(dtypes),
    )


def _assign_tiles(members: DataFrame, max_points: int) -> DataFrame:
    """Split multi-point cells into chunks of up to roughly ``max_points`` and assign rows to tiles (chunk pairs)."""
    sizes = (
        members.groupBy(*_CELL_KEYS)
        .agg(F.sum("n_points").alias("size"))
        .filter("size > 1")
    )
    cells = checkpointed(
        sizes.select(*_CELL_KEYS, F.ceil(F.col("size") / max_points).alias("n_chunks"))
    )
    chunked = members.join(cells, _CELL_KEYS).withColumn(
        "chunk", F.pmod(F.xxhash64("node"), "n_chunks")
    )
    return chunked.withColumn("tile", explode_tiles(F.col("chunk"), F.col("n_chunks")))


def _find_fine_cell_candidates(
    tile: pa.Table, subspaces: partial[_Subspaces], task_cuts: int, chunk_rows: int
) -> Columns:
    """Split a coarse cell into fine cells and return the members that have a neighbour within the block radius.

    All members of an oversized cell are returned unfiltered, deferring their comparison to the tiled verification.
    """
    space_id, block, parent_cell, n_dims, depth = (
        tile[key][0].as_py() for key in (*_CELL_KEYS, "n_dims", "depth")
    )
    space = subspaces(n_dims)
    nodes = flatten_bytes(tile["nodes"])[0].view(np.int64)
    points = (
        flatten_bytes(tile["points"])[0]
        .view(np.int16)
        .reshape(len(nodes), -1)
        .astype(np.float64)
    )
    point_idx, cell = space.cells_within(
        points, space.radius / 2, depth, parent_cell, max(depth - task_cuts, 0)
    )
    order = np.argsort(cell, kind="stable")
    mask = np.ones(len(cell), bool)
    for cell_rows in np.split(order, find_run_starts(cell[order])[1:]):
        if len(cell_rows) <= _CROWDED_CHUNKS * chunk_rows:
            for batch in np.array_split(
                cell_rows, len(cell_rows) // _SCREENED_AT_ONCE + 1
            ):
                mask[batch] = (
                    np.count_nonzero(
                        space.in_range(
                            points[point_idx[batch]], points[point_idx[cell_rows]]
                        ),
                        axis=1,
                    )
                    > 1
                )
    return [
        np.full(mask.sum(), space_id),
        np.full(mask.sum(), block),
        cell[mask],
        nodes[point_idx[mask]],
    ]


def _verify_tile(tile: pa.Table, subspaces: partial[_Subspaces]) -> Columns:
    """Verify the candidate pairs owned by this tile and return each linked node with its local root and link count."""
    tile = tile.sort_by("node")
    n_dims, depth, block, cell = (
        tile[name][0].as_py() for name in ("n_dims", "depth", "block", "cell")
    )
    space = subspaces(n_dims)
    blocks = _unpack_points(tile).reshape(len(tile), space.n_blocks, space.block_dims)
    left, right, pair_mask = _range_join(tile, blocks[:, block], space)
    for prev_block in range(block):
        pair_mask &= ~space.in_range(
            blocks[left, prev_block], blocks[right, prev_block]
        )
        rows = pair_mask.any(axis=1)
        columns = pair_mask.any(axis=0)
        left = left[rows]
        right = right[columns]
        pair_mask = pair_mask[rows][:, columns]
    vectors = _vectors(tile)
    norms = np.linalg.norm(vectors, axis=1)
    pair_mask &= (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= space.min_cosine
    )

    rows, columns = np.nonzero(pair_mask)
    edges = np.stack([left[rows], right[columns]])
    _, midpoint_cell = space.cells_within(
        blocks[edges, block, :depth].mean(axis=0), 0.0, depth
    )
    edges = edges[:, midpoint_cell == cell]
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, edges.ravel(), tile["copies"].to_numpy()[edges[::-1].ravel()])
    nodes = tile["node"].to_numpy()
    linked = np.flatnonzero(n_links)
    return [
        nodes[linked],
        nodes[_find_local_roots(len(tile), edges)[linked]],
        n_links[linked],
    ]


def _range_join(
    tile: pa.Table, points: np.ndarray, space: _Subspaces
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of the tile's two chunks and a mask that marks each in-range pair once."""
    low, high = tile["tile"][0].as_py().values()
    left, right = (
        np.flatnonzero(tile["chunk"].to_numpy() == chunk) for chunk in (low, high)
    )
    pair_mask = space.in_range(points[left], points[right])
    return left, right, np.triu(pair_mask, 1) if low == high else pair_mask


def _find_local_roots(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots


def _split_batch_by(
    batch: pa.RecordBatch, column: str
) -> list[tuple[int, pa.RecordBatch]]:
    values = batch[column].to_numpy()
    return [
        (value, batch.filter(values == value)) for value in np.unique(values).tolist()
    ]


def _vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack equal-length embeddings as doubles, each scaled by a power of two so that squaring cannot overflow."""
    vectors = np.stack(rows["embedding"].to_numpy(zero_copy_only=False)).astype(
        np.float64
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


def _unpack_points(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        flatten_bytes(rows["point"])[0]
        .view(np.int16)
        .reshape(len(rows), -1)
        .astype(np.float64)
    )


def _pack_points(points: np.ndarray) -> pa.Array:
    return to_binary_array(points.ravel(), np.arange(len(points) + 1) * points.shape[1])
