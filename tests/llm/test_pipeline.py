"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from spindlecast.llm.packing import default_tokenizer_file
from tests.llm.support import make_documents_df, generate_words, with_clashing_columns


def write_tables(docs, benchmark_df, data_dir):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df.withColumnRenamed("doc_id", "item_id").write.parquet(
        str(data_dir / "benchmark.parquet")
    )


def test_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    rng, stage_inputs = random.Random(1), []

    def sentence(n_words):
        return " ".join(generate_words(rng, n_words)) + "."

    def spy_on(stage_fn):
        return lambda spark, docs, sf_dir: stage_inputs.append(
            docs.collect()
        ) or stage_fn(spark, docs, sf_dir)

    clean = [sentence(150) for _ in range(30)] + [sentence(30_000)]
    passage = sentence(60)
    benchmark_text = sentence(25)
    prefix = sentence(90)
    suffix = sentence(90)
    first_occurrence = f"{sentence(99)} {passage}"
    cases = [
        None,
        "",
        "buy " * 99,
        clean[0],
        clean[1] + " Thanks.",
        first_occurrence,
        f"{prefix} {passage} {suffix}",
    ]
    texts = (
        clean + cases + [f"{sentence(99)} {benchmark_text}", clean[2], sentence(150)]
    )
    ids = [*range(len(texts) - 2), 2, None]
    docs = with_clashing_columns(
        make_documents_df(spark, texts, ids).withColumn("n_chars", F.length("text")),
        "kept",
        "start",
    )
    write_tables(docs, make_documents_df(spark, [benchmark_text]), tmp_path)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage_fn)) for name, stage_fn in corpus_pipeline.STAGES],
    )

    packed = defaultdict(dict)
    for segment in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        packed[segment.doc_id][segment.start] = segment.ids
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    decoded = {
        doc_id: tokenizer.decode(np.frombuffer(b"".join(segments.values()), "<u4")[:-1])
        for doc_id, segments in packed.items()
    }
    assert decoded == {
        **dict(enumerate(clean)),
        36: first_occurrence,
        37: f"{prefix} {suffix}",
        None: texts[-1],
    }
    assert [len(rows) for rows in stage_inputs] == [41, 38, 36, 36, 35]
    assert all(
        list(row.asDict()) == docs.columns and row.n_chars == len(row.text)
        for row in stage_inputs[-1]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_tables(make_documents_df(spark, []), make_documents_df(spark, []), tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
