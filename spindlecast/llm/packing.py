"""Pack tokenised documents into training sequences with little padding.

Each document is split into full context-length chunks plus a remainder. Only the histogram of chunk lengths is
collected to the driver. The packing plan is broadcast as rank ranges, which map the k-th chunk of each length to a
sequence and offset.
"""

import os
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.llm.arrays import split_batches, concat_ranges, to_binary
from spindlecast.llm.packing_plan import PackingStrategy, plan_sequences
from spindlecast.llm.ranking import with_shuffled_row_number
from spindlecast.llm.tables import stage
from spindlecast.llm.tokens import BatchEncoder
from spindlecast.runtime import create_literal_df

CONTEXT_LENGTH = 1024
_BATCH_BYTES = 6 * 1024**2
_SLOT_COLUMNS = dict.fromkeys(
    ("length", "first_rank", "repeats", "first_sequence", "offset"), "long"
)


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary, based on the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    context_length: int = CONTEXT_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each text, append `eos_id`, and split into chunks of at most `context_length` tokens.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian unsigned 32-bit integers). Long texts
    are never truncated. A null or empty text yields only the EOS token. Duplicate rows and rows with a null id each
    produce their own chunks; other columns are ignored.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            encoder = encoder or BatchEncoder(tokenizer_broadcast.value)
            ids, offsets = encoder.encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            n_chunks = -(-doc_lengths // context_length)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), n_chunks)
            start = context_length * concat_ranges(np.zeros_like(n_chunks), n_chunks)
            length = np.minimum(doc_lengths[doc_indices] - start, context_length)
            token_bytes = to_binary(
                np.insert(ids, offsets[1:], eos_id).astype("<u4"),
                np.append(0, np.cumsum(length)),
            )
            yield pa.record_batch(
                [
                    batch["doc_id"].take(doc_indices),
                    start,
                    length,
                    doc_lengths[doc_indices],
                    token_bytes,
                ],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        chunk_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_chunks(chunks: DataFrame, context_length: int = CONTEXT_LENGTH) -> DataFrame:
    """Add `sequence_id` and `offset` to `chunks`, which must have at least `doc_id`, `start` and `length`.

    Sequences are numbered from 0 and filled without gaps. Chunks of equal length are assigned in order of a hash of
    `doc_id` and `start`. Existing `sequence_id` and `offset` columns are replaced. Empty input yields an empty result.
    """
    chunks = stage(chunks.drop("sequence_id", "offset"))
    histogram = np.zeros(context_length + 1, np.int64)
    length_or_zero = F.when(
        F.col("length").between(1, context_length), F.col("length")
    ).otherwise(0)
    for length, count in chunks.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {context_length}"
        )
    slots = F.broadcast(
        _build_slots(chunks.sparkSession, plan_sequences(histogram))
    ).alias("slot")
    ranked_df = with_shuffled_row_number(
        chunks, "length", ["doc_id", "start"], "sequence_id"
    ).alias("piece")
    repeat_index = F.col("piece.sequence_id") - F.col("slot.first_rank")
    joined_df = ranked_df.join(
        slots,
        F.expr("piece.length = slot.length")
        & (repeat_index >= 0)
        & (repeat_index < F.col("slot.repeats")),
    )
    chunk_struct = F.struct("piece.*").withField(
        "sequence_id", F.col("slot.first_sequence") + repeat_index
    )
    return joined_df.select(chunk_struct.alias("placed"), "slot.offset").select(
        "placed.*", "offset"
    )


def assemble_sequences(
    packed_df: DataFrame, context_length: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into rows of `sequence_id`, `n_tokens`, chunk `offsets` and `ids`.

    `ids` is padded to `context_length` unless the token count is a power of two.
    """
    sequences = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        context_length
    )
    padded_ids = F.rpad(
        ids, (4 * padded_length).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def _build_slots(spark: SparkSession, strategies: list[PackingStrategy]) -> DataFrame:
    """Build a lookup table with one row per position in each packing strategy.

    The context length bounds both the number of strategies and their length.
    """
    rows, next_rank, sequence_id = [], Counter(), 0
    for lengths, repeats in strategies:
        offset = 0
        for length in lengths:
            rows.append((length, next_rank[length], repeats, sequence_id, offset))
            next_rank[length] += repeats
            offset += length
        sequence_id += repeats
    return create_literal_df(spark, rows, _SLOT_COLUMNS)
