"""A fixed-size broadcast bitmap that filters out most unmatched rows before a join's shuffle.

There are no false negatives. Too many keys only raise the false positive rate, leaving more work for the join.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
ID_KEY = "xxhash64(bigint(doc_id))"


class KeyBitmap:
    """Bitmap indexed by the low-order bits of `key`, a SQL expression that yields well-distributed 64-bit integers."""

    def __init__(self, rows: DataFrame, key: str):
        bits_by_word = rows.selectExpr(f"{key} & {BITS - 1} AS bit").groupBy(
            F.expr("shiftright(bit, 6) AS cell")
        )
        nonzero_words = bits_by_word.agg(
            F.expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits")
        ).toArrow()
        bitmap = np.zeros(BITS // 64, np.int64)
        bitmap[nonzero_words["cell"].to_numpy()] = nonzero_words["bits"].to_numpy()
        self._cells = rows.sparkSession.sparkContext.broadcast(bitmap)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership, with possible false positives but no false negatives. For use inside tasks."""
        bit_indices = keys & (BITS - 1)
        return (self._cells.value[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(
            bool
        )

    def passes(self, key: str) -> Column:
        """Return a filter condition that applies `may_hold` to the SQL expression `key`."""

        @F.arrow_udf("boolean")
        def might_contain(keys: pa.Array) -> pa.Array:
            return pa.array(self.may_hold(keys.to_numpy()))

        return might_contain(F.expr(key))


def split_by_id(docs: DataFrame, lookup_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into rows whose `doc_id` may be in `lookup_df` and rows whose id is definitely absent."""
    is_candidate = KeyBitmap(lookup_df, ID_KEY).passes(ID_KEY)
    return docs.filter(is_candidate), docs.filter(~is_candidate)
