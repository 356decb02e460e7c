"""Encode and decode a corpus with a SentencePiece model. Neither operation requires a shuffle."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lotwatch.errors import Refused
from lotwatch.llm.batches import Columns, append_columns
from lotwatch.llm.piece_model import PieceModel
from lotwatch.llm.piece_transducer import PieceTransducer

DEFAULT_MODEL = "piece_bpe_32k.model"


def load_transducer(model_file: str | Path | None = None) -> PieceTransducer:
    """Load and compile a model, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``. Executors do not need the file."""
    if model_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise Refused(
                f"Name a model file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}"
            )
        model_file = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return PieceTransducer(PieceModel.parse(Path(model_file).read_bytes()))


def encode(
    df: DataFrame,
    transducer: PieceTransducer,
    keep_cols: Sequence[str] | None = None,
    verify: bool = False,
) -> DataFrame:
    """Encode each row's full ``text`` into ``token_ids``, retaining ``keep_cols`` (all columns by default).

    Null text gives null and empty text gives an empty list; no BOS or EOS ids are added. With ``verify``, a
    ``round_trips`` column shows whether the ids decode to the exact input, which fails if normalisation changes the
    text. Rows are encoded independently, so duplicates get identical ids. Existing columns with the output names are
    overwritten, and empty input gives empty output.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        ids = transducer.encode(texts)
        return (
            [ids, pc.equal(transducer.decode(ids), texts).fill_null(True)]
            if verify
            else [ids]
        )

    return append_columns(
        df,
        "text",
        encode_batch,
        "token_ids array<int>" + (", round_trips boolean" if verify else ""),
        keep_cols,
    )


def decode(
    df: DataFrame, transducer: PieceTransducer, keep_cols: Sequence[str] | None = None
) -> DataFrame:
    """Decode each row's ``token_ids`` into ``text``, retaining ``keep_cols`` (all columns by default).

    An existing ``text`` column is overwritten. A null list gives null and an empty list gives an empty string. Control
    pieces produce no output, null or out-of-vocabulary ids decode as the unknown piece, and each invalid UTF-8 byte
    becomes U+FFFD.
    """
    return append_columns(
        df, "token_ids", lambda ids: [transducer.decode(ids)], "text string", keep_cols
    )
