"""Compare PieceTransducer with the SentencePiece library, using a public model and configuration variants."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwatch.errors import Refused
from lotwatch.llm import pieces
from lotwatch.llm.piece_model import PieceModel
from lotwatch.llm.piece_transducer import PieceTransducer
from lotwatch.llm.queries import encoded_documents
from tests.llm import corpus
from tests.llm.corpus import to_sorted_tuples, make_docs_df, random_sentence

FRAGMENTS = [
    " ",
    "   ",
    "\n",
    "\t",
    "\r",
    "▁",
    "a",
    "aa",
    "the",
    "tion",
    "=",
    "--",
    "...",
    "1",
    "é",
    "é",
    "ﬁ",
    "Ａ",
]
FRAGMENTS += [
    "中",
    "한",
    "😀",
    "𓀀",
    "\x00",
    "\xa0",
    "<s>",
    "<0x41>",
    "ｶﾞ",
    "Straße",
    "при",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=8,
)


def encode_protobuf_field(field_number, payload):
    """Encode a length-delimited protobuf field. Appending it to a model overrides the corresponding settings."""
    length_groups = [
        len(payload) >> shift & 0x7F
        for shift in range(0, max(len(payload).bit_length(), 1), 7)
    ]
    return (
        bytes(
            [
                field_number << 3 | 2,
                *(group | 0x80 for group in length_groups[:-1]),
                length_groups[-1],
            ]
        )
        + payload
    )


def public_model():
    return Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL).read_bytes()


def with_nfkc():
    normalizer_proto = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    return (
        public_model()
        + normalizer_proto
        + encode_protobuf_field(3, b"\x18\x01\x20\x01\x28\x01")
    )


def unigram_model():
    """Return a small serialized unigram model with synthetic scores and no byte fallback."""
    vocab = [
        "▁",
        "a",
        "aa",
        "▁a",
        "aaa",
        "t",
        "h",
        "e",
        "th",
        "he",
        "▁the",
        "tion",
        "on",
        "é",
        "-",
        "--",
        "---",
        "при",
    ]
    scores = (
        pa.array([-(2 + index**0.5)], pa.float32()).buffers()[1].to_pybytes()
        for index in range(len(vocab))
    )
    entries = [
        encode_protobuf_field(1, piece.encode()) + b"\x15" + score
        for piece, score in zip(vocab, scores)
    ]
    return b"".join(
        encode_protobuf_field(1, entry)
        for entry in [
            encode_protobuf_field(1, b"<unk>") + b"\x18\x02",
            encode_protobuf_field(1, b"<s>") + b"\x18\x03",
            *entries,
        ]
    )


@pytest.fixture(scope="module", params=[public_model, with_nfkc, unigram_model])
def pair(request):
    model_proto = request.param()
    model = PieceModel.parse(model_proto)
    return (
        model,
        PieceTransducer(model),
        sentencepiece.SentencePieceProcessor(model_proto=model_proto),
    )


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=public_model())


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(texts=TEXTS)
def test_encode_matches_sentencepiece(pair, texts):
    model, transducer, processor = pair
    for ids, expected in zip(
        transducer.encode(pa.array(texts)).to_pylist(),
        processor.encode(texts),
        strict=True,
    ):
        # Permutations of the same pieces have equal scores, and rounding error decides such ties in SentencePiece.
        assert ids == expected or (not model.is_bpe and sorted(ids) == sorted(expected))
        assert processor.decode(ids) == processor.decode(expected)


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    ids=st.lists(
        st.lists(st.integers(0, 300) | st.sampled_from([1, 2, 28705]), max_size=6),
        min_size=1,
        max_size=5,
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(pair, ids):
    model, transducer, processor = pair
    ids = [[token_id % len(model.pieces) for token_id in row] for row in ids]
    # The transducer ignores control tokens, even between the bytes of a multibyte character.
    expected = [
        processor.decode(
            [token_id for token_id in row if not processor.is_control(token_id)]
        )
        for row in ids
    ]
    assert (
        transducer.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == expected
    )


def test_job_matches_sentencepiece_and_round_trips(spark, data_dir, library):
    rows = corpus.read_table_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, ids, len(ids), True)
        for doc_id, text in rows
        for ids in [library.encode(text)]
    ]
    assert to_sorted_tuples(
        encoded_documents(spark, data_dir).collect()
    ) == to_sorted_tuples(expected)


def test_handles_edge_case_rows(spark, library):
    transducer = pieces.load_transducer()
    rows = [
        (1, None),
        (2, ""),
        (None, " "),
        *[(3, "twice")] * 2,
        (4, random_sentence(4, 300_000)),
        (5, "ab" * 10_000),
        (6, "a▁b"),
    ]
    docs_df = corpus.with_conflicting_columns(make_docs_df(spark, rows)).selectExpr(
        "*", "1 AS token_ids"
    )
    decoded = pieces.decode(
        pieces.encode(docs_df, transducer, verify=True), transducer
    ).collect()
    assert [
        (row.doc_id, row.token_ids, row.round_trips, row.text, row["a.b"])
        for row in decoded
    ] == [
        (
            doc_id,
            None if text is None else library.encode(text),
            doc_id != 6,
            text and text.replace("▁", " "),
            "untouched",
        )
        for doc_id, text in rows
    ]
    assert transducer.decode(pa.array([[None, -1, 32_000]])).to_pylist() == [" ⁇ " * 3]
    assert (
        pieces.decode(
            pieces.encode(make_docs_df(spark, []), transducer), transducer
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"not a model",
        unigram_model()
        + encode_protobuf_field(1, encode_protobuf_field(1, b"<x>") + b"\x18\x04"),
    ],
)
def test_rejects_invalid_or_unsupported_models(content):
    with pytest.raises(Refused):
        PieceModel.parse(content)
