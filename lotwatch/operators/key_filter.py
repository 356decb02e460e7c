"""Filter rows by key at scan time, before any aggregation or shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.sql import quoted
from lotwatch.operators.joins import MAX_BROADCAST_BYTES, Counted
from lotwatch.sources.workspace import checkpointed

# Each key sets a few bits in one 64-bit word. These values give a false positive rate of about 0.5%.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 5
_MAX_WORDS = MAX_BROADCAST_BYTES // 8
_WORDS_PER_CHUNK = 4096


class KeyFilter:
    """Filter that keeps every row whose key appears in ``key_col`` of ``keys``, with possible false positives.

    Small key sets are broadcast and matched exactly. Large ones use a broadcast Bloom filter of bounded size, so
    the caller still needs an exact join, but can defer it until after aggregation.
    """

    def __init__(self, keys: Counted, key_col: str):
        self._keys = keys.rows.select(F.col(quoted(key_col)).alias("_key"))
        self._n_words = min(keys.n_rows // _KEYS_PER_WORD + 1, _MAX_WORDS)
        self._words = None if keys.is_small else checkpointed(self._bloom_filter())

    def keep(self, df: DataFrame, key_col: str) -> DataFrame:
        key_expr = f"CAST({quoted(key_col)} AS {self._keys.dtypes[0][1]})"
        if self._words is None:
            return df.join(
                F.broadcast(self._keys), F.expr(f"{key_expr} = _key"), "left_semi"
            )
        word_index, bitmask = map(F.expr, self._word_and_bits(key_expr))
        return df.filter(
            F.bitwise_not(self._words.scalar()[word_index]).bitwiseAND(bitmask) == 0
        )

    def _word_and_bits(self, key_expr: str) -> tuple[str, str]:
        bit_offsets = (
            f"int(shiftright(xxhash64(1, {key_expr}), {6 * i}) & 63)"
            for i in range(_BITS_PER_KEY)
        )
        return f"int(pmod(xxhash64({key_expr}), {self._n_words}))", " | ".join(
            f"shiftleft(1L, {offset})" for offset in bit_offsets
        )

    def _bloom_filter(self) -> DataFrame:
        """Build the Bloom filter in chunks and return it as a single row holding an array of 64-bit words."""

        def collect_sorted_bits(order_col: str) -> str:
            return f"sort_array(collect_list(struct({order_col}, bits))).bits"

        zero_words = self._keys.sparkSession.range(self._n_words).selectExpr(
            "int(id) AS word", "0L AS bits"
        )
        words = zero_words.union(
            self._keys.selectExpr(*self._word_and_bits("_key"))
        ).groupBy("word")
        chunks = words.agg(F.bit_or("bits").alias("bits")).groupBy(
            F.expr(f"word DIV {_WORDS_PER_CHUNK} AS chunk")
        )
        return chunks.agg(F.expr(f"{collect_sorted_bits('word')} AS bits")).agg(
            F.expr(f"flatten({collect_sorted_bits('chunk')}) AS words")
        )
