import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotwatch.llm.words import (
    NON_ALPHANUMERIC,
    WHITE_SPACE,
    TokenizedTexts,
    ascii_lower,
    split_words,
)
from tests.llm.corpus import make_docs_df, plain_words, spaced_words

TEXTS = st.lists(
    st.none() | st.text("aaaaaabA É😀\x00\x0b\n_-1\xa0", max_size=60),
    min_size=2,
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_and_hashes_match_regex_tokenizer(texts):
    for separators, tokenize in (
        (WHITE_SPACE, spaced_words),
        (NON_ALPHANUMERIC, plain_words),
    ):
        tokenized = TokenizedTexts(pa.array(texts, pa.string())[1:], separators)
        expected = [word for text in texts[1:] for word in tokenize(text)]
        assert tokenized.counts.tolist() == [len(tokenize(text)) for text in texts[1:]]
        assert tokenized.spelled(np.arange(len(expected))).to_pylist() == expected
        assert (
            len(set(zip(expected, tokenized.hashes)))
            == len(set(expected))
            == len(set(tokenized.hashes))
        )


def test_split_words_matches_regex_tokenizer(spark):
    texts = [None, "", " \t", "Kelvin K İ É_a-B\x0b1\xa0x\x1cy", "😀 ,a,, "]
    docs_df = make_docs_df(spark, enumerate(texts))
    lowercase_text = ascii_lower(F.col("text"))
    rows = docs_df.select(
        "text",
        split_words(lowercase_text, WHITE_SPACE),
        split_words(lowercase_text, NON_ALPHANUMERIC),
    ).collect()
    assert all(
        (whitespace_split, alnum_words) == (spaced_words(text), plain_words(text))
        for text, whitespace_split, alnum_words in rows
    )
