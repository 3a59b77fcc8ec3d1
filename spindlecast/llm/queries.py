"""Queries that apply the corpus operators to whole tables. Each takes a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.llm.decontamination import flag_contaminated
from spindlecast.llm.interpolation import score_documents
from spindlecast.llm.jaccard_join import cluster_near_duplicates
from spindlecast.llm.language_id import fit_language_model, predict_languages
from spindlecast.llm.packing import (
    tokenize_and_chunk,
    default_tokenizer_file,
    pack_chunks,
)
from spindlecast.llm.quality_rules import score_quality
from spindlecast.llm.repeated_passages import with_deduplicated_text
from spindlecast.llm.sharding import build_uniform_topology, locate_shard, assign_shards
from spindlecast.llm.style_tree import extract_main_text
from spindlecast.llm.tables import read_corpus_table
from spindlecast.llm.warc import archive_pages, index_pages, read_archives
from spindlecast.runtime import temporary_folder

SHARDS = 8


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, whether it passes the filter, and the rules that object to it."""
    scored_df = score_quality(read_corpus_table(spark, sf_dir, "documents"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "quality",
        F.array_join("objections", ",").alias("objections"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on six sevenths of the corpus."""
    scored_df = score_documents(
        read_corpus_table(spark, sf_dir, "documents"), trains=~_is_holdout(7)
    )
    held_out = (~F.col("trains")).alias("held_out")
    return scored_df.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def shard_placement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to eight shards in two regions, and report their shards after adding a ninth in a new region."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    digests = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    rebalanced_shard = locate_shard(
        F.col("doc_id"), build_uniform_topology(SHARDS + 1)
    )["shard"].alias("grown_shard")
    return assign_shards(digests, build_uniform_topology(SHARDS)).select(
        *digests.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard,
        "region",
        "rack",
    )


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back and index the records."""
    with temporary_folder(spark, "archives") as temp_dir:
        archives = archive_pages(
            read_corpus_table(spark, sf_dir, "pages"), f"{temp_dir}/pages"
        )
        return index_pages(read_archives(archives))


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site's template boilerplate."""
    return extract_main_text(read_corpus_table(spark, sf_dir, "pages"))


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark text, either verbatim or with a few words replaced."""
    return flag_contaminated(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "benchmark"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on three quarters of the corpus."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    predictions = predict_languages(
        docs, fit_language_model(docs.filter(~_is_holdout(4)))
    )
    return predictions.select(
        "doc_id", _is_holdout(4).alias("held_out"), "lang_pred", "score"
    )


def packed_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack tokenised documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks = tokenize_and_chunk(
        read_corpus_table(spark, sf_dir, "documents"), default_tokenizer_file()
    )
    return pack_chunks(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def near_duplicate_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 85% Jaccard similarity threshold on four-word shingles."""
    return cluster_near_duplicates(
        read_corpus_table(spark, sf_dir, "documents"), shingle_words=4, percent=85
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in duplicate passages of 50+ words, and remove all but the first occurrence."""
    count_exprs = (
        f"aggregate({name}, 0L, (total, span) -> total + span.end - span.start) AS {name}_words"
        for name in ("repeated", "removed")
    )
    deduplicated_df = with_deduplicated_text(
        read_corpus_table(spark, sf_dir, "documents")
    )
    return deduplicated_df.selectExpr(
        "row.doc_id", "size(repeated) > 0 AS has_repeat", *count_exprs, "text"
    )


def _is_holdout(n_folds: int) -> Column:
    """Return whether a document is in the holdout fold when `doc_id` is hashed into `n_folds` folds."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(2)
