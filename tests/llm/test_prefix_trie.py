"""Compare PrefixTrie with a brute-force trie that enumerates every prefix. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from lotwatch.errors import Refused
from lotwatch.llm.prefix_trie import PrefixTrie, two_fattest
from lotwatch.llm.queries import conversation_prefixes, summarize_trie
from lotwatch.sources.literals import create_literal_df
from tests.llm.corpus import to_sorted_tuples, read_table_rows, with_conflicting_columns

pytestmark = pytest.mark.usefixtures("side_by_side")

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def make_turns_df(spark, conversations: dict[int, list[tuple]]):
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    return create_literal_df(
        spark, random.Random(0).sample(rows, len(rows)), TURNS_SCHEMA
    ).coalesce(2)


def brute_force_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    n_children = defaultdict(int)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for prefix in filter(None, ids_by_prefix):
        n_children[prefix[:-1]] += 1
    rows = []
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        rows.append(
            (
                *(
                    conv_ids[0],
                    len(prefix),
                    ids_by_prefix[prefix[:-1]][0] if prefix else None,
                    len(conv_ids),
                    n_children[prefix],
                ),
                sum(not n_children[node] for node in subtree),
                sum(
                    (len(ids_by_prefix[node]) - 1) * len(node[-1][1])
                    for node in subtree
                    if node
                ),
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return to_sorted_tuples(rows)


def make_branching_conversations(
    seed: int, n_conversations: int, max_suffix_length: int
) -> dict[int, list[tuple]]:
    """Generate conversations that extend earlier prefixes, giving branches, endings and duplicates at all depths."""
    rng = random.Random(seed)
    conversations = [[("system", "be brief")]]
    turns = [("user", "sí"), ("assistant", "sí"), ("user", "😀 no")]
    for _ in range(n_conversations - 1):
        parent = rng.choice(conversations)
        suffix = rng.choices(turns, k=rng.randint(0, max_suffix_length))
        conversations.append(parent[: rng.randint(1, len(parent))] + suffix)
    return dict(zip(rng.sample(range(-20_000, 20_000), n_conversations), conversations))


@pytest.mark.parametrize(
    "seed, n_conversations, longest_rest, growth", [(1, 300, 3, 7), (2, 60, 25, 4)]
)
def test_trie_matches_brute_force_and_is_path_compressed(
    spark, seed, n_conversations, longest_rest, growth
):
    conversations = make_branching_conversations(seed, n_conversations, longest_rest)
    trie = PrefixTrie.build(make_turns_df(spark, conversations), growth=growth)
    expected = brute_force_trie(conversations)
    assert to_sorted_tuples(summarize_trie(trie).collect()) == expected
    empty_digest = hashlib.sha256().hexdigest()
    assert trie.edges.count() == sum(
        row[1] == 0 or row[4] != 1 or row[7] != empty_digest for row in expected
    )


def test_saved_trie_can_be_extended_with_new_conversations(spark, tmp_path):
    conversations = list(make_branching_conversations(3, 60, 6).items())
    first_batch = dict(conversations[:30])
    second_batch = dict(conversations[30:]) | {50_000: conversations[7][1]}
    PrefixTrie.build(make_turns_df(spark, first_batch)).save(str(tmp_path / "trie"))
    loaded_trie = PrefixTrie.load(spark, str(tmp_path / "trie"))
    assert to_sorted_tuples(
        summarize_trie(
            loaded_trie.extended(make_turns_df(spark, second_batch))
        ).collect()
    ) == brute_force_trie(first_batch | second_batch)
    with pytest.raises(Refused, match="already holds"):
        loaded_trie.extended(make_turns_df(spark, first_batch))


def test_matches_returns_longest_common_prefix(spark):
    conversations = make_branching_conversations(4, 200, 6)
    indexed = dict(list(conversations.items())[::7])
    prefixes = {
        tuple(turns[:depth])
        for turns in indexed.values()
        for depth in range(len(turns) + 1)
    }
    expected = []
    for conv_id, turns in conversations.items():
        match_depth = max(
            depth for depth in range(len(turns) + 1) if tuple(turns[:depth]) in prefixes
        )
        lengths = [len(text) for _, text in turns]
        expected.append(
            (conv_id, len(turns), sum(lengths), match_depth, sum(lengths[:match_depth]))
        )
    trie = PrefixTrie.build(make_turns_df(spark, indexed))
    matches = trie.matches(make_turns_df(spark, conversations)).collect()
    assert to_sorted_tuples(row[:-1] for row in matches) == to_sorted_tuples(expected)
    assert {row.conv_id: row.node for row in matches if row.conv_id in indexed} == dict(
        trie.endings().collect()
    )


def test_empty_trie_matches_no_prefix_and_can_be_extended(spark):
    empty_trie = PrefixTrie.build(make_turns_df(spark, {}))
    conversations = {1: [("user", "hola")]}
    assert empty_trie.matches(make_turns_df(spark, conversations)).first()[:-1] == (
        1,
        1,
        4,
        0,
        0,
    )
    trie = empty_trie.extended(make_turns_df(spark, conversations)).extended(
        make_turns_df(spark, {})
    )
    assert to_sorted_tuples(summarize_trie(trie).collect()) == brute_force_trie(
        conversations
    )


def test_two_fattest_has_most_trailing_zero_bits_in_interval(spark):
    intervals = [(low, high) for high in range(70) for low in range(high)]
    rows = (
        create_literal_df(spark, intervals, "low int, high int")
        .selectExpr("*", two_fattest("low", "high"))
        .collect()
    )
    assert all(
        actual == max(range(low + 1, high + 1), key=lambda n: n & -n)
        for low, high, actual in rows
    )


def test_handles_edge_case_rows(spark):
    long_text = "é" * 2_000_000
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
        (2, 1, "user", long_text),
    ]
    rows += [
        (3, 0, "b", ""),
        (3, 0, "ab", "c"),
        (4, 0, "a", "bc"),
        (None, 0, "user", "nobody's"),
    ]
    extra_ids_df = create_literal_df(spark, [(1,), (0,), (0,), (None,)], "conv_id long")
    trie = PrefixTrie.build(
        with_conflicting_columns(create_literal_df(spark, rows, TURNS_SCHEMA)),
        also=extra_ids_df,
    )
    prefix = [("", ""), ("user", long_text)]
    expected = {
        0: [],
        1: prefix,
        2: [*prefix, ("user", long_text)],
        3: [("ab", "c"), ("b", "")],
        4: [("a", "bc")],
    }
    assert to_sorted_tuples(summarize_trie(trie).collect()) == brute_force_trie(
        expected
    )
    depths = {row.node: row.depth for row in trie.nodes().collect()}
    assert {row.conv_id: depths[row.node] for row in trie.endings().collect()} == {
        0: 0,
        1: 2,
        2: 3,
        3: 2,
        4: 1,
    }


def test_empty_table_produces_no_nodes(spark):
    assert summarize_trie(PrefixTrie.build(make_turns_df(spark, {}))).isEmpty()


def test_job_matches_brute_force(spark, tiny_dir):
    conversations = defaultdict(list)
    for conv_id, _, *turn in sorted(
        read_table_rows(tiny_dir, "conversations", "conv_id", "turn", "role", "text")
    ):
        conversations[conv_id].append(tuple(turn))
    assert to_sorted_tuples(
        conversation_prefixes(spark, tiny_dir).collect()
    ) == brute_force_trie(conversations)
