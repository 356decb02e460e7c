from pathlib import Path

import numpy as np
import pytest

from lotwatch.errors import Refused
from lotwatch.llm.token_counts import TokenFormat, document_lengths
from tests.llm.corpus import to_sorted_tuples

pytestmark = pytest.mark.usefixtures("side_by_side")

EOS_TOKEN_ID = 0x0102
TOKEN_FILES = {
    "random.bin": np.random.default_rng(0)
    .choice([EOS_TOKEN_ID, 7, 8, 9, 10], 300)
    .tolist(),
    "long document.bin": [5] * 100 + [EOS_TOKEN_ID],
    "empty and equal documents.bin": [
        EOS_TOKEN_ID,
        EOS_TOKEN_ID,
        4,
        EOS_TOKEN_ID,
        4,
        EOS_TOKEN_ID,
        EOS_TOKEN_ID,
    ],
    "unterminated 100%.bin": [1, EOS_TOKEN_ID] + [3] * 19,
    "no end.bin": [6] * 7,
    # A read misaligned by one byte would find a false EOS token in these IDs.
    "misaligned.bin": [0x0200, 0x0001, 0x0200, EOS_TOKEN_ID],
    "deeper/empty.bin": [],
    "deeper/path=clash/one.bin": [9, EOS_TOKEN_ID],
}


def brute_force_document_spans(path, tokens):
    rows, start = [], 0
    for offset, token in enumerate(tokens):
        if token == EOS_TOKEN_ID:
            rows.append((Path(path).name, len(rows), start, offset - start, True))
            start = offset + 1
    return rows + [(Path(path).name, len(rows), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens", "ranged"),
    [("<u2", 1, True), ("<u2", 7, None), (">u4", 7, False), ("<i4", 1 << 22, None)],
)
def test_handles_documents_spanning_block_boundaries(
    spark, tmp_path, dtype, block_tokens, ranged
):
    for name, tokens in TOKEN_FILES.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(
            np.array(tokens, dtype).tobytes() + b"\x01" * (name == "no end.bin")
        )
    rows = document_lengths(
        spark, str(tmp_path), TokenFormat(EOS_TOKEN_ID, dtype, block_tokens), ranged
    ).collect()
    expected = [
        row
        for name, tokens in TOKEN_FILES.items()
        for row in brute_force_document_spans(name, tokens)
    ]
    assert to_sorted_tuples(
        (Path(row.path).name, *row[1:]) for row in rows
    ) == to_sorted_tuples(expected)


def test_empty_directory(spark, tmp_path):
    assert (
        document_lengths(spark, str(tmp_path), TokenFormat(EOS_TOKEN_ID)).collect()
        == []
    )


def test_rejects_eos_token_id_outside_dtype_range():
    with pytest.raises(Refused):
        TokenFormat(100_257, "<u2")
