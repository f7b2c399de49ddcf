"""Test the corpus jobs and pipeline on the sample tables. Rows added to the samples are synthetic."""

import hashlib
import html
import re
import zlib
from collections import Counter
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cohortwatch.llm import jobs, jobs_sql
from tests.llm.corpora import CONFLICTING_COLUMNS, random_sentence
from tests.support import assert_same_table, roc_auc, to_sorted_rows


def read(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (jobs.shared_line_report, "documents", jobs_sql.SHARED_LINE_REPORT),
        (jobs.similar_documents, "documents", jobs_sql.SIMILAR_DOCUMENTS),
        (jobs.archive_pages, "pages", jobs_sql.ARCHIVED_PAGES),
    ],
    ids=["lines", "jaccard", "archives"],
)
def test_result_matches_sql(spark, medium_dir, job, table, sql):
    with duckdb.connect() as connection:
        connection.register(table, read(medium_dir, table))
        assert_same_table(job(spark, medium_dir), pa.table(connection.sql(sql)))


@pytest.mark.parametrize(
    ("job", "label", "folds", "remainder"),
    [(jobs.toxicity_scores, "toxic", 3, 1), (jobs.quality_scores, "quality", 5, 0)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, job, label, folds, remainder
):
    def is_held_out(ids):
        return ids.map(
            lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds == remainder
        )

    scores_df = job(spark, medium_dir)
    labels = read(medium_dir, "labels").to_pandas()
    rows = scores_df.toPandas().merge(labels)
    held_out = rows[rows.held_out]
    assert (rows.held_out == is_held_out(rows.doc_id)).all()
    assert (
        roc_auc(held_out.score, held_out[label]) > 0.88
        and (held_out.predicted == held_out[label]).mean() > 0.94
    )

    labels.loc[is_held_out(labels.doc_id), label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    pq.write_table(
        read(medium_dir, "documents").select(["doc_id", "text"]),
        tmp_path / "documents.parquet",
    )
    assert_same_table(job(spark, str(tmp_path)), scores_df)


def test_main_text_of_sample_pages_matches_article_element(spark, medium_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read(medium_dir, "pages").to_pylist()
    }
    assert (
        dict(to_sorted_rows(jobs.page_texts(spark, medium_dir), "page_id", "text"))
        == expected
    )


def test_pipeline_applies_every_stage(spark, medium_dir, tmp_path):
    rng = Random(27)
    sample = read(medium_dir, "documents")
    original = random_sentence(rng, 300)
    shared_line = random_sentence(rng, 12)
    long_text = random_sentence(rng, 60_000)
    extra_docs = {
        5000: original,
        5001: f"{original} And more.",
        5002: None,
        5003: "",
        5004: long_text,
        None: "no id",
    }
    extra_docs |= {
        doc_id: f"{shared_line}\n{random_sentence(rng, 40)}"
        for doc_id in (5005, 5006, 5007)
    }
    extra_docs |= {5008: f"{long_text} you stupid worthless idiot"}
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*extra_docs.items(), (5009, "twice"), (5009, "twice")]
    ]
    documents = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
    for name in CONFLICTING_COLUMNS:
        documents = documents.append_column(name, pa.repeat("extra", len(documents)))
    pq.write_table(documents, tmp_path / "documents.parquet")
    pq.write_table(read(medium_dir, "labels"), tmp_path / "labels.parquet")

    tokens_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stage_outputs = [
        read(tmp_path / "out", name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        output.column_names == documents.column_names for output in stage_outputs
    )
    filtered, line_deduped, doc_deduped, mixed = (
        [(row["doc_id"], row["text"]) for row in output.to_pylist()]
        for output in stage_outputs
    )
    assert extra_docs.keys() - dict(filtered).keys() == {5008}
    assert len(line_deduped) == len(filtered) and [
        shared_line in dict(line_deduped)[n] for n in (5005, 5006, 5007)
    ] == [False, False, True]
    assert extra_docs.keys() - dict(doc_deduped).keys() == {5001, 5008} and set(
        doc_deduped
    ) < set(line_deduped)
    assert set(mixed) < set(doc_deduped) and set(
        Counter(row for row in mixed if row[0] != 5009).values()
    ) == {1, 2}
    expected_digests = Counter(
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in mixed
    )
    assert (
        Counter(to_sorted_rows(tokens_df, "doc_id", "decoded_sha256"))
        == expected_digests
    )


def test_pipeline_returns_no_tokens_for_empty_corpus(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(read(small_dir, name).slice(0, 0), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
