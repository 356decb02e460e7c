"""Check that results are unchanged when lookup tables are too large to broadcast."""

from functools import partial

from lotwatch.llm import line_dedup, prefix_trie
from lotwatch.llm.queries import texts_without_boilerplate, summarize_trie
from lotwatch.operators import joins
from tests.llm import test_line_dedup, test_prefix_trie
from tests.llm.corpus import to_sorted_tuples, read_table_rows

COUNTED_NO_BROADCAST = partial(joins.Counted, max_broadcast_rows=-1)


def test_prefix_trie_with_salted_joins(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "Counted", COUNTED_NO_BROADCAST)
    monkeypatch.setattr(joins, "_ROWS_PER_SALT", 3)
    conversations = test_prefix_trie.make_branching_conversations(3, 80, 3)
    trie = prefix_trie.PrefixTrie.build(
        test_prefix_trie.make_turns_df(spark, conversations)
    )
    assert to_sorted_tuples(
        summarize_trie(trie).collect()
    ) == test_prefix_trie.brute_force_trie(conversations)


def test_line_dedup_with_bloom_filters_and_shuffle_joins(spark, data_dir, monkeypatch):
    monkeypatch.setattr(line_dedup, "Counted", COUNTED_NO_BROADCAST)
    cleaned_texts = {
        row.doc_id: row.text
        for row in texts_without_boilerplate(spark, data_dir).collect()
    }
    assert cleaned_texts == test_line_dedup.brute_force_dedup(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    )
