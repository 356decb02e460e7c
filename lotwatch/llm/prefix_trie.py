"""Prefix trie over conversation turns, used to measure prefix sharing in a prefix cache or a packed training set.

Implemented as a z-fast trie (Belazzougui, Boldi and Vigna, 2010). A sequence of turns in which no conversation branches
or ends is compacted into one edge, keyed by its *handle*: the fingerprint of its prefix at the two-fattest depth on the
edge, i.e. the depth with the most trailing zero bits. Fat binary search finds where a new conversation diverges from
the trie, using one join per bit of its length. Conversations are inserted in batches of increasing size.

A *prefix* is identified by a 128-bit fingerprint and its length in code points, so no text is shuffled. A conversation
is one row with a prefix per turn. An edge stores its parent node's depth (``above``) and the ``path`` of prefixes
starting at that node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.errors import Refused
from lotwatch.functions.sql import to_aliased_columns, quoted
from lotwatch.operators.joins import Counted, salted_join, union_all
from lotwatch.sources import files
from lotwatch.sources.workspace import checkpointed

BATCH_GROWTH_FACTOR = 32
TURN_COLUMNS = ("conv_id", "turn", "role", "text")
_EMPTY_PREFIX = "named_struct('upper', 0L, 'lower', 0L, 'length', 0L)"
# Aggregates computed per subtree. The last two allow token savings to be derived without a second pass.
_SUBTREE_AGGREGATES = {
    "conv_id": "min",
    "n_convs": "sum",
    "n_leaves": "sum",
    "member_length": "sum",
    "stored_length": "sum",
}
# At most 2 ** _RUN_BITS ids are concatenated into a single string.
_RUN_BITS = 12


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as its compacted ``edges`` and the terminal ``prefix`` of each ``conv_id`` (``ends``)."""

    edges: DataFrame
    ends: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        columns: tuple[str, str, str, str] = TURN_COLUMNS,
        also: DataFrame | None = None,
        growth: int = BATCH_GROWTH_FACTOR,
    ) -> PrefixTrie:
        """Build a trie from ``turns``. ``columns`` names the conversation id, turn number, role and text columns.

        ``also`` can supply extra ids, so that conversations with no turns are counted at the root. Turns are ordered
        by number (nulls first), then by role and text hash. Duplicate rows count as separate turns. A null role or
        text is treated as empty, text length is unlimited, and rows with a null id are dropped. Other columns are
        ignored. With no conversations, the trie has no nodes, not even a root.

        Each batch is a random sample about ``growth`` times the size of all previous batches combined. This limits
        skew: few conversations in a batch diverge from the trie on the same turn, because a common prefix has most
        likely been inserted by an earlier batch.
        """
        conversations = checkpointed(_build_conversation_paths(turns, columns, also))
        return cls(
            _insert_in_batches(_root(conversations), conversations, growth),
            _get_terminal_prefixes(conversations),
        )

    def extended(
        self,
        turns: DataFrame,
        columns: tuple[str, str, str, str] = TURN_COLUMNS,
        also: DataFrame | None = None,
        growth: int = BATCH_GROWTH_FACTOR,
    ) -> PrefixTrie:
        """Return a new trie with these conversations added, equivalent to a full ``build`` but without the old texts.

        Raises ``Refused`` if an id is already in the trie. Empty input is a no-op.
        """
        conversations = checkpointed(_build_conversation_paths(turns, columns, also))
        if (
            duplicate := conversations.join(self.ends, "conv_id", "semi")
            .select("conv_id")
            .first()
        ):
            raise Refused(
                f"The trie already holds the conversation {duplicate.conv_id}"
            )
        edges = _root(conversations) if self.edges.isEmpty() else self.edges
        return PrefixTrie(
            _insert_in_batches(edges, conversations, growth),
            self.ends.union(_get_terminal_prefixes(conversations)),
        )

    def matches(
        self, turns: DataFrame, columns: tuple[str, str, str, str] = TURN_COLUMNS
    ) -> DataFrame:
        """Find the longest prefix match for each conversation in ``turns``, without inserting it.

        The input is interpreted as in ``build``. ``n_turns`` and ``n_tokens`` (code points) measure the whole
        conversation. ``shared_turns`` and ``shared_tokens`` measure the matched prefix, which ends at ``node`` and is
        what a prefix cache would save. An empty trie matches nothing.
        """
        conversations = checkpointed(_build_conversation_paths(turns, columns, None))
        exits = _find_exit_edges(
            checkpointed(conversations.select("path").distinct()), self.edges
        ).selectExpr(
            "element_at(path, -1) AS prefix",
            "bigint(size(path) - 1) AS n_turns",
            "element_at(path, -1).length AS n_tokens",
            "bigint(shared) AS shared_turns",
            "path[shared].length AS shared_tokens",
            f"{_prefix_id_sql('path[shared]')} AS node",
        )
        return _skew_safe_left_join(
            _get_terminal_prefixes(conversations), Counted(exits), "prefix", "conv_id"
        ).drop("prefix")

    def save(self, folder: str) -> None:
        """Write the trie as two new Parquet tables. Neither contains conversation text."""
        self.edges.write.parquet(files.join(folder, "edges"))
        self.ends.write.parquet(files.join(folder, "ends"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PrefixTrie:
        return cls(
            *(
                spark.read.parquet(files.join(folder, name))
                for name in ("edges", "ends")
            )
        )

    def endings(self) -> DataFrame:
        """Return each ``conv_id`` with its terminal ``node``."""
        return self.ends.selectExpr("conv_id", f"{_prefix_id_sql('prefix')} AS node")

    def nodes(self) -> DataFrame:
        """Return one row per distinct conversation prefix, including the root at ``depth`` 0.

        ``node`` and ``parent`` are node ids. ``conv_id`` is the smallest id of the ``n_convs`` conversations with this
        prefix; the node's turn can be looked up in that conversation at ``depth``. ``n_leaves`` counts the leaves in
        the subtree, which includes the node itself. ``saved_tokens`` is the number of code points saved by storing
        each turn in the subtree once.
        """
        edge_totals = checkpointed(_with_subtree_totals(self.edges, self.ends))
        parents = edge_totals.filter("n_children > 0").selectExpr(
            "prefix AS parent", "conv_id AS conv_id_above"
        )
        steps = _skew_safe_left_join(
            edge_totals, Counted(parents), "parent", "prefix"
        ).selectExpr(
            "*",
            "size(path) - 2 AS last_step",
            "stored_length + path[0].length AS stored_with_way",
            "posexplode(transform(sequence(1, size(path) - 1), i -> struct(path[i - 1] AS start, path[i] AS stop)))"
            " AS (step, turn)",
        )
        columns = {
            "node": _prefix_id_sql("turn.stop"),
            "parent": f"if(above < 0, NULL, {_prefix_id_sql('turn.start')})",
            "conv_id": "conv_id",
            "depth": "bigint(above + 1 + step)",
            "parent_conv_id": "if(step = 0, conv_id_above, conv_id)",
            "n_convs": "n_convs",
            "n_children": "if(step = last_step, n_children, 1)",
            "n_leaves": "n_leaves",
            "saved_tokens": "member_length - stored_with_way - (n_convs - 1) * turn.start.length",
        }
        return steps.select(*to_aliased_columns(columns))

    def ending_digests(self) -> DataFrame:
        """Return ``ends_sha256`` for each terminal ``node``: the hash of the sorted, comma-separated ids ending there.

        Ids are concatenated in parallel in bounded runs and streamed into the hash, so the full list is never in memory.
        """
        runs = self.endings().groupBy(
            "node", F.shiftright("conv_id", _RUN_BITS).alias("run")
        )
        concatenated = runs.agg(
            F.expr(
                "array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',') AS ids"
            )
        )
        sorted_runs = (
            concatenated.repartition("node")
            .sortWithinPartitions("node", "run")
            .select("node", "ids")
        )
        return sorted_runs.mapInArrow(
            _compute_digests, "node string, ends_sha256 string"
        )


def two_fattest(low: str, high: str) -> str:
    """Return SQL for the integer in ``(low, high]`` with the most trailing zero bits."""
    highest_diff_bit = f"length(bin({low} ^ {high})) - 1"
    return f"shiftleft(shiftright({high}, {highest_diff_bit}), {highest_diff_bit})"


def _prefix_id_sql(prefix: str) -> str:
    return f"concat(lpad(hex({prefix}.upper), 16, '0'), lpad(hex({prefix}.lower), 16, '0'))"


def _common_prefix_length_sql(path: str, other: str) -> str:
    """Return SQL for the number of leading turns shared by two paths that start at the same node."""
    return f"int(array_position(array_append(zip_with({path}, {other}, (a, b) -> a <=> b), false), false)) - 2"


def _skew_safe_left_join(
    rows: DataFrame, lookup: Counted, key: str, spread: str
) -> DataFrame:
    """Left join ``rows`` to ``lookup``, salting the join if the lookup is too large to broadcast.

    The join key can be heavily skewed: a third of all rows may hit the root or a single common prefix.
    """
    if lookup.is_small:
        return rows.join(lookup.join_side(), key, "left")
    return salted_join(rows, lookup.rows, [key], [spread], "left")


def _build_conversation_paths(
    turns: DataFrame, columns: tuple[str, ...], also: DataFrame | None
) -> DataFrame:
    """Build the ``path`` of each ``conv_id``. A fingerprint is the XOR of its turns' hashes, which include the depth."""
    conv_id, turn, role, text = map(quoted, columns)
    role = f"coalesce({role}, '')"
    text = f"coalesce({text}, '')"
    hashed = turns.filter(f"{conv_id} IS NOT NULL").selectExpr(
        f"bigint({conv_id}) AS conv_id",
        f"{turn} AS turn",
        f"{role} AS role",
        f"unhex(md5({text})) AS digest",
        f"length({text}) AS length",
    )
    running_window = (
        "OVER (PARTITION BY conv_id ORDER BY depth ROWS UNBOUNDED PRECEDING)"
    )
    hash_exprs = [
        f"bit_xor(xxhash64('{half}', depth, role, digest)) {running_window} AS {half}"
        for half in ("upper", "lower")
    ]
    paths = (
        hashed.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY conv_id ORDER BY turn, role, digest) AS depth",
        )
        .selectExpr(
            "conv_id", "depth", *hash_exprs, f"sum(length) {running_window} AS length"
        )
        .groupBy("conv_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(depth, struct(upper, lower, length) AS prefix))).prefix AS path"
            )
        )
    )
    if also is not None:
        paths = paths.join(
            also.selectExpr(f"bigint({conv_id}) AS conv_id").dropna().distinct(),
            "conv_id",
            "full",
        )
    return paths.selectExpr(
        "conv_id", f"concat(array({_EMPTY_PREFIX}), coalesce(path, array())) AS path"
    )


def _get_terminal_prefixes(conversations: DataFrame) -> DataFrame:
    return conversations.selectExpr("conv_id", "element_at(path, -1) AS prefix")


def _root(conversations: DataFrame) -> DataFrame:
    """Return the sentinel edge leading to the root, or no rows if there are no conversations."""
    return conversations.limit(1).selectExpr(
        "-1 AS above", f"array({_EMPTY_PREFIX}, {_EMPTY_PREFIX}) AS path"
    )


def _insert_in_batches(
    edges: DataFrame, conversations: DataFrame, growth: int
) -> DataFrame:
    """Insert the distinct paths in geometrically growing batches and return the updated ``edges``."""
    if growth < 2:
        raise Refused("Batches must grow by a factor of at least 2")
    distinct_paths = checkpointed(conversations.select("path").distinct())
    n_distinct = distinct_paths.count()
    start = 0
    end = growth
    bucket = F.pmod(F.xxhash64(F.element_at("path", -1)), F.lit(max(n_distinct, 1)))
    while start < n_distinct:
        edges = _insert_paths(
            edges,
            _find_exit_edges(
                distinct_paths.filter((bucket >= start) & (bucket < end)), edges
            ),
        )
        start, end = end, end * growth
    return edges


def _find_exit_edges(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """For each ``path``, find the number of turns ``shared`` with the trie and the first prefix of its exit edge.

    The search maintains a depth range containing the deepest node that the path fully matches. If that node is at least
    as deep as the range's two-fattest depth, some edge has its handle there; otherwise the range is cut off before it.
    """
    handle_offset = f"{two_fattest('above', '(above + size(path) - 1)')} - above"
    keyed_edges = edges.filter("above >= 0").selectExpr(
        f"explode(array(struct(true AS is_handle, path[{handle_offset}] AS prefix),"
        " struct(false AS is_handle, path[1] AS prefix))) AS probe",
        "above",
        "path AS edge",
    )
    edge_lookup, resolved = Counted(keyed_edges), []
    pending = paths.selectExpr(
        "path",
        "0 AS shared",
        "size(path) - 1 AS deepest",
        f"{_EMPTY_PREFIX} AS exit_edge",
    )
    while True:
        # Once the range is exhausted, a final probe checks for an outgoing edge that starts with the next turn.
        depth = f"if(shared < deepest, {two_fattest('shared', 'deepest')}, least(shared + 1, size(path) - 1))"
        probes = pending.selectExpr("*", f"{depth} AS depth").selectExpr(
            "*", "struct(shared < deepest AS is_handle, path[depth] AS prefix) AS probe"
        )
        matched_depth = f"above + {_common_prefix_length_sql('edge', 'slice(path, above + 1, size(edge))')}"
        probe_results = _skew_safe_left_join(
            probes, edge_lookup, "probe", "path"
        ).selectExpr("*", f"{matched_depth} AS reached")
        next_state = checkpointed(
            probe_results.selectExpr(
                "path",
                "coalesce(reached, shared) AS shared",
                "if(edge IS NULL, depth - 1, deepest) AS deepest",
                "coalesce(edge[1], exit_edge) AS exit_edge",
                "NOT probe.is_handle OR (reached < above + size(edge) - 1 OR reached = size(path) - 1) IS TRUE AS done",
            )
        )
        resolved.append(next_state.filter("done").select("path", "shared", "exit_edge"))
        pending = next_state.filter("NOT done").drop("done")
        if pending.isEmpty():
            return union_all(resolved)


def _insert_paths(edges: DataFrame, exits: DataFrame) -> DataFrame:
    """Add an edge for the unmatched suffix of each path, and split edges wherever a path branches or ends.

    Paths that diverge from the trie on the same turn are sorted, so each branches off its predecessor.
    """
    previous_path = "lag(path) OVER (PARTITION BY site ORDER BY path)"
    branches = checkpointed(
        exits.selectExpr("*", "path[least(shared + 1, size(path) - 1)] AS site")
        .selectExpr("*", f"{previous_path} AS before")
        .selectExpr(
            "path",
            "site",
            "if(before IS NULL, exit_edge, site) AS cut_site",
            f"coalesce({_common_prefix_length_sql('path', 'before')}, shared) AS above",
        )
    )
    split_points = branches.groupBy(F.col("cut_site").alias("site")).agg(
        F.expr("collect_set(path[above]) AS cuts")
    )
    suffixes = branches.filter("above < size(path) - 1").withColumn(
        "path", F.expr("slice(path, above + 1, size(path))")
    )
    unsplit_edges = edges.selectExpr("path[1] AS site", "above", "path").union(
        suffixes.select("site", "above", "path")
    )
    bounds = "filter(sequence(0, size(path) - 1), i -> i IN (0, size(path) - 1) OR array_contains(cuts, path[i]))"
    segment = "struct(above + bounds[i] AS above, slice(path, bounds[i] + 1, bounds[i + 1] - bounds[i] + 1) AS path)"
    with_bounds = unsplit_edges.join(split_points, "site", "left").selectExpr(
        "above", "path", f"{bounds} AS bounds"
    )
    return checkpointed(
        with_bounds.selectExpr(
            f"inline(transform(sequence(0, size(bounds) - 2), i -> {segment}))"
        )
    )


def _with_subtree_totals(edges: DataFrame, ends: DataFrame) -> DataFrame:
    """Annotate each edge with its end node's ``prefix``, ``parent``, ``n_children`` and ``_SUBTREE_AGGREGATES``.

    Leaves are aggregated into their parents. Internal nodes then propagate totals to their ancestors by pointer jumping.
    """
    agg_exprs = to_aliased_columns(
        {name: f"{func}({name})" for name, func in _SUBTREE_AGGREGATES.items()}
    )
    nodes = edges.selectExpr(
        "*", "element_at(path, -1) AS prefix", "if(above < 0, NULL, path[0]) AS parent"
    )
    child_counts = nodes.groupBy(F.col("parent").alias("prefix")).agg(
        F.count("*").alias("n_children")
    )
    terminal_stats = ends.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )
    node_stats = checkpointed(
        nodes.join(child_counts, "prefix", "left")
        .join(terminal_stats, "prefix", "left")
        .fillna(0, ["n_children", "n_convs"])
        .selectExpr(
            "*",
            "bigint(n_children = 0) AS n_leaves",
            "n_convs * prefix.length AS member_length",
            "prefix.length - path[0].length AS stored_length",
        )
    )
    leaves = node_stats.filter("n_children = 0")
    internal_nodes = node_stats.filter("n_children > 0")

    def merge_totals(
        base: DataFrame, contributions: DataFrame, target_expr: str
    ) -> DataFrame:
        combined = union_all(
            [
                base.select("prefix", "ancestor", *_SUBTREE_AGGREGATES),
                contributions.selectExpr(target_expr, *_SUBTREE_AGGREGATES),
            ]
        )
        return checkpointed(
            combined.groupBy("prefix").agg(
                F.max("ancestor").alias("ancestor"), *agg_exprs
            )
        )

    totals = merge_totals(
        internal_nodes.withColumnRenamed("parent", "ancestor"),
        leaves,
        "parent AS prefix",
    )
    while not (pending := totals.filter("ancestor IS NOT NULL")).isEmpty():
        ancestor_lookup = Counted(
            pending.selectExpr("prefix AS ancestor", "ancestor AS further")
        )
        advanced = _skew_safe_left_join(
            pending, ancestor_lookup, "ancestor", "prefix"
        ).withColumn("ancestor", F.col("further"))
        totals = merge_totals(
            union_all([advanced, totals.filter("ancestor IS NULL")]),
            pending,
            "ancestor AS prefix",
        )
    return leaves.unionByName(
        internal_nodes.drop(*_SUBTREE_AGGREGATES).join(
            totals.drop("ancestor"), "prefix"
        )
    )


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_runs(runs: Iterator[tuple[str, str]]) -> str:
        hasher = hashlib.sha256(next(runs)[1].encode())
        for _, ids in runs:
            hasher.update(f",{ids}".encode())
        return hasher.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = (
        {"node": node, "ends_sha256": hash_runs(runs)}
        for node, runs in groupby(rows, key=lambda row: row[0])
    )
    while chunk := list(islice(digests, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk)
