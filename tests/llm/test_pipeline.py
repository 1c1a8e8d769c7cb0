"""Tests for the corpus pipeline, using synthetic documents that give each stage something to remove."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.comparing import collect_rows
from tests.llm.corpora import (
    generate_words,
    with_conflicting_columns,
    create_documents_df,
)
from tests.samples import table
from txnrisk.session import stored


def write_corpus_tables(spark, data_dir, docs_df, labels, benchmark_items) -> str:
    tables = {
        "documents": docs_df,
        "labels": table(spark, "doc_id long, quality int, toxic int", labels),
        "benchmark": table(spark, "item_id long, text string", benchmark_items),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)

    def make_line(n_words: int = 60) -> str:
        return " ".join(generate_words(rng, n_words, 10**6))

    benchmark_text = make_line(30)
    passage = make_line()
    texts = {n: f"{make_line()}\n{make_line()}" for n in range(100)} | {
        None: make_line(),
        100: make_line(30_000),
    }
    junk = {n: make_line().upper().replace(" ", "!! ") for n in range(200, 230)}
    toxic = {n: f"{make_line()} nitwit {make_line()}" for n in range(300, 330)}
    duplicates = {
        400: texts[0],
        401: f"{passage}\n{make_line()}",
        402: f"{make_line()}\n{passage}",
    }
    other_cases = {
        500: texts[1].replace("\n", " "),
        600: f"{make_line()} {benchmark_text}",
        700: None,
        701: "",
    }
    rows = [*(texts | junk | toxic | duplicates | other_cases).items(), (2, texts[2])]
    labels = [
        (n, int(n not in junk), int(n in toxic))
        for n in (*range(80), *range(200, 225), *range(300, 325))
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows),
        "kept",
        "contaminated",
        "removed_lines",
        "n_tokens",
    )
    data_dir = write_corpus_tables(
        spark,
        tmp_path,
        docs_df,
        [*labels, (None, 0, 0), (5, None, None)],
        [(1, benchmark_text), (None, None)],
    )

    dropped_ids, input_dtypes = [], docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        previous_df, docs_df = docs_df, stored(stage(spark, docs_df, data_dir), name)
        dropped_ids.append(
            {
                row.doc_id
                for row in previous_df.select("doc_id")
                .exceptAll(docs_df.select("doc_id"))
                .collect()
            }
        )
    assert dropped_ids == [{*junk, *toxic, 700, 701}, {400}, {2, 500}, {600}, set()]
    assert [row.doc_id for row in docs_df.collect() if passage in row.text] == [401]
    assert set(
        collect_rows(docs_df.selectExpr("round_trips", "n_tokens = size(token_ids)"))
    ) == {(True, True)}


def test_empty_input_returns_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark,
        write_corpus_tables(spark, tmp_path, create_documents_df(spark, []), [], []),
    )
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "text",
        "n_tokens",
        "token_ids",
        "round_trips",
    ]
