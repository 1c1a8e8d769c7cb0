"""Tests that line deduplication exactly matches a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import lit, size

from tests.comparing import assert_same_rows, get_query_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
    create_documents_df,
)
from txnrisk.llm import queries, similar_lines
from txnrisk.llm.line_dedup import filter_repeated_lines, remove_repeated_lines
from txnrisk.session import stored


def brute_force_line_dedup(
    docs: list[tuple[int, str | None]], min_percent: int
) -> list[tuple]:
    """Return (doc_id, deduplicated text, removed line numbers) for each document."""
    seen, results = set(), []
    for doc_id, text in sorted(docs):
        retained_lines, removed_lines = [], []
        for line_number, line in enumerate((text or "").split("\n")):
            words = frozenset(re.findall(r"[^ \t\r]+", line))
            candidates = (
                other
                for other in seen
                if len(words) <= 2 * len(other) <= 4 * len(words)
            )
            if any(
                (100 + min_percent) * len(words & c)
                >= min_percent * (len(words) + len(c))
                > 0
                for c in candidates
            ):
                removed_lines.append(line_number)
            else:
                retained_lines.append(line)
            seen.add(words)
        results.append(
            (doc_id, None if text is None else "\n".join(retained_lines), removed_lines)
        )
    return results


@pytest.mark.parametrize("packed", [False, True])
@pytest.mark.parametrize(
    ("session", "min_percent", "counters"),
    [("spark", 80, 4096), ("harsh_spark", 50, 8), ("spark", 100, 1)],
)
def test_near_threshold_lines_and_edge_cases_match_brute_force(
    request, session, min_percent, counters, packed
):
    rng = random.Random(min_percent)
    originals = [
        generate_words(rng, length, 10**5)
        for length in (1, 2, 4, 5, 9, 10, 20, 40, 85, 100, 110, 300, 1500)
    ]
    lines = [
        " ".join(apply_random_edits(rng, words, rng.randrange(2 + len(words) // 2)))
        for words in originals
        for _ in range(30)
    ]
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[n::50]) for n in range(50)),
        *EDGE_CASE_TEXTS,
    ]
    cleaned = remove_repeated_lines(
        documents(request.getfixturevalue(session), texts),
        min_percent,
        counters,
        packed,
    )
    expected = brute_force_line_dedup(list(enumerate(texts)), min_percent)
    assert_same_rows(
        collect_rows(cleaned.select("doc_id", "text", "removed_lines")), expected
    )


def test_removed_lines_still_match_later_lines_and_null_ids_sort_last(spark):
    rows = [
        (None, "a b c d\nnew"),
        (1, "a b c d\n\ne d c b a"),
        (1, "a b c d\n\ne d c b a"),
        (2, "b c d e\n\nb c d"),
    ]
    cleaned = remove_repeated_lines(
        with_conflicting_columns(create_documents_df(spark, rows), "removed_lines"),
        counters=64,
    )
    expected = [(None, "new", [0]), *[(1, "a b c d\n", [2])] * 2, (2, "\nb c d", [0])]
    assert_same_rows(
        collect_rows(cleaned.select("doc_id", "text", "removed_lines")), expected
    )


def test_filter_drops_emptied_documents_and_preserves_schema(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a\nb", "b\n\na", "b\nown", None, ""]), "removed_lines"
    )
    docs = docs.withColumn("n_chars", lit(99).cast("long"))
    filtered = filter_repeated_lines(docs)
    assert filtered.dtypes == docs.dtypes
    expected = [
        ("a\nb", 99, "own"),
        ("own", 3, "own"),
        (None, 99, "own"),
        ("", 99, "own"),
    ]
    assert_same_rows(
        collect_rows(filtered.select("text", "n_chars", "removed_lines")), expected
    )


def test_handles_many_lines_and_duplicate_rows_in_linear_time(spark):
    docs = create_documents_df(
        spark, [(1, "a\nb\n" * 200_000 + "c"), *[(None, "d e\nc")] * 100_000]
    )
    cleaned = (
        remove_repeated_lines(docs, counters=64)
        .groupBy("text", size("removed_lines"))
        .count()
    )
    assert sorted(collect_rows(cleaned)) == [
        ("a\nb\nc", 399_998, 1),
        ("d e", 1, 100_000),
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_large_duplicate_group_after_below_threshold_line_keeps_one_line(spark, packed):
    prefix = " ".join(f"w{n}" for n in range(20))
    texts = [
        prefix.replace("w1 ", "a b ").replace("w2 ", "c "),
        *(f"{prefix} own{n}" for n in range(60_000)),
    ]
    cleaned = remove_repeated_lines(documents(spark, texts), packed=packed)
    assert sorted(collect_rows(cleaned.where("text != ''").select("doc_id"))) == [
        (0,),
        (1,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, []), counters=64).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, tiny_dir):
    docs = collect_rows(
        queries.read_table(spark, tiny_dir, "documents").select("doc_id", "text")
    )
    result = queries.deduplicated_lines(spark, tiny_dir)
    assert_same_rows(
        collect_rows(result.select("doc_id", "text", "removed_lines")),
        brute_force_line_dedup(docs, 80),
    )


def test_query_uses_no_python_udfs(spark, tmp_path, monkeypatch):
    plans = []
    documents(spark, ["a b c d e", "a b c d\nown"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    monkeypatch.setattr(
        similar_lines,
        "stored",
        lambda df, label: plans.append(get_query_plan(df)) or stored(df, label),
    )
    result = queries.deduplicated_lines(spark, str(tmp_path))
    assert sorted(collect_rows(result.select("doc_id", "text"))) == [
        (0, "a b c d e"),
        (1, "own"),
    ]
    assert plans and not re.search(
        "Python|Pandas|Arrow", "".join([*plans, get_query_plan(result)])
    )


def test_default_mode_matches_packed_mode_without_python_udfs(
    spark, medium_dir, monkeypatch
):
    plans = []
    docs = queries.read_table(spark, medium_dir, "documents")
    packed = remove_repeated_lines(docs, packed=True)
    monkeypatch.setattr(
        similar_lines,
        "stored",
        lambda df, label: plans.append(get_query_plan(df)) or stored(df, label),
    )
    result = remove_repeated_lines(docs)
    assert_same_rows(collect_rows(result), collect_rows(packed))

    all_plans = "".join([*plans, get_query_plan(result)])
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", all_plans)
    # The rarity table must stay a subquery; projecting it as a column would copy it into every row.
    assert "Subquery" in all_plans and not re.search(
        r"\[id=#\d+\] AS levels", all_plans
    )
