"""Test line deduplication against a brute-force count of the documents containing each line."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from cohortwatch.llm.lines import LineDedupRule, drop_shared_lines, build_keep_bitmaps
from tests.llm.corpora import to_sorted_tuples, make_documents, lower, random_sentence
from tests.support import spark_settings

LICENCE = "This made-up licence line is everywhere."


def brute_force_line_dedup(rows, rule):
    def normalize(line):
        return lower(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= rule.min_chars:
                doc_ids_by_line[normalize(line)].add(doc_id)
    select_canonical_id = max if rule.keep_largest_id else min
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or len(doc_ids_by_line[normalize(line)]) < rule.min_documents
            or select_canonical_id(doc_ids_by_line[normalize(line)]) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    line_pool = (
        [random_sentence(rng, 8) for _ in range(150)]
        + [LICENCE] * 60
        + ["é" * 19, "é" * 20, "", "short"] * 4
    )
    line_pool += [f" \t{LICENCE.upper()}\r", f" {LICENCE}", "É" * 20] * 3
    regular_rows = [
        (n * 7 - 90, "\n".join(rng.choices(line_pool, k=rng.randint(1, 9))))
        for n in range(120)
    ]
    long_text = "\n".join(
        LICENCE if n % 63 == 0 or n % 64 == 0 else f"line {n}" for n in range(20_000)
    )
    shared_line = "A line that two documents hold, one in two rows"
    edge_cases = [(1, None), (2, ""), (3, long_text), (None, LICENCE)]
    edge_cases += [
        (4, shared_line),
        (4, shared_line),
        (5, shared_line),
        (4, f"x\n{LICENCE}\n"),
    ]
    return regular_rows + edge_cases


@pytest.mark.parametrize(
    "rule",
    [
        LineDedupRule(),
        LineDedupRule(min_chars=5, min_documents=2, keep_largest_id=False),
    ],
)
@pytest.mark.parametrize("partitions", [1, 23])
def test_line_dedup_matches_brute_force_across_partition_and_batch_boundaries(
    spark, rows, rule, partitions
):
    settings = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with spark_settings(spark, settings):
        deduplicated_df = drop_shared_lines(
            make_documents(spark, rows), rule, counts=True
        )
        assert to_sorted_tuples(
            deduplicated_df.select("doc_id", "text", "n_lines", "n_dropped")
        ) == to_sorted_tuples(brute_force_line_dedup(rows, rule))


def test_bitmaps_store_only_words_with_dropped_lines(spark):
    rows = [
        (1, "\n" * 130 + LICENCE),
        (2, LICENCE),
        (3, f"{LICENCE}\n{LICENCE}"),
        (4, "untouched"),
    ]
    bitmaps_df = build_keep_bitmaps(make_documents(spark, rows)).select(
        "doc_id", "keep", "n_dropped"
    )
    assert to_sorted_tuples(bitmaps_df) == [(1, {2: ~0b100}, 1), (2, {0: ~0b1}, 1)]


def test_preserves_other_columns_and_handles_empty_input(spark):
    documents_df = make_documents(spark, [(n, LICENCE, None) for n in range(3)])
    deduplicated_df = drop_shared_lines(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        documents_df.withColumn(
            "text", F.when(F.col("doc_id") == 2, LICENCE).otherwise("")
        )
    )
    assert drop_shared_lines(make_documents(spark, [])).count() == 0
