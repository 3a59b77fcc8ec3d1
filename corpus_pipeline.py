"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized as Parquet on shared storage and read back, so
upstream stages are never recomputed and an executor failure only affects part of the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.llm.decontamination import drop_contaminated
from spindlecast.llm.jaccard_join import drop_near_duplicates
from spindlecast.llm.packing import (
    tokenize_and_chunk,
    default_tokenizer_file,
    pack_chunks,
)
from spindlecast.llm.quality_rules import keep_good_documents
from spindlecast.llm.repeated_passages import remove_repeats
from spindlecast.llm.tables import read_corpus_table, stage, temporary_stages


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return keep_good_documents(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard similarity of at least 80% on five-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 words or more, keeping the first occurrence, and recompute `n_chars` if present."""
    deduped_df = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_text(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that overlap an item of the `benchmark` table in `data_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def pack_into_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 1,024-token sequence."""
    return pack_chunks(tokenize_and_chunk(docs, default_tokenizer_file())).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_text),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`, then delete the intermediate tables.

    See each operator's docstring for how it handles null ids, duplicate rows and ties. Extra columns pass unchanged
    through every stage but the last, and empty input produces no chunks.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    *intermediate_transforms, final_transform = (transform for _, transform in STAGES)
    with temporary_stages(spark) as materialize:
        for transform in intermediate_transforms:
            docs = materialize(transform(spark, docs, data_dir))
        return stage(final_transform(spark, docs, data_dir))
