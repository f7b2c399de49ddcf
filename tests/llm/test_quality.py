"""Test the quality classifier's held-out accuracy. Low-quality examples are deliberately corrupted synthetic text."""

from random import Random

import pyarrow as pa
import pytest

from cohortwatch.llm.quality import fit_quality, extract_text_features, with_quality
from tests.llm.corpora import (
    make_documents,
    random_sentence,
    with_conflicting_columns,
    words,
)


def text(rng, is_high_quality):
    if is_high_quality:
        return " ".join(
            random_sentence(rng, rng.randint(4, 15)) for _ in range(rng.randint(2, 20))
        )
    tokens = words(rng, rng.randint(10, 100))
    return rng.choice(
        [
            " | ".join(tokens),
            "!! ".join(tokens).upper(),
            " ".join(sorted(tokens[:6] * 9)),
        ]
    )


def fit_quality_model(spark, positives_per_ten):
    rng = Random(19)
    rows = [(n, text(rng, n % 10 < positives_per_ten)) for n in range(3000)] + [
        (None, "no id"),
        (-1, None),
        (0, "twice"),
    ]
    positive_ids = [(n,) for n in range(1000) if n % 10 < positives_per_ten] + [
        (None,),
        (-1,),
        (0,),
        (9999,),
    ]
    return fit_quality(
        make_documents(spark, rows),
        with_conflicting_columns(spark.createDataFrame(positive_ids, "doc_id long")),
    )


@pytest.mark.parametrize("good_in_ten", [3, 8])
def test_estimates_prior_and_detects_low_quality_text_without_negative_labels(
    spark, good_in_ten
):
    model = fit_quality_model(spark, good_in_ten)
    rng = Random(20)
    assert model.prior == pytest.approx(good_in_ten / 10, abs=0.05)
    scored_rows = with_quality(
        make_documents(spark, [(n, text(rng, n % 2)) for n in range(400)]), model
    ).collect()
    assert sum((row.score >= 0.3) == row.doc_id % 2 for row in scored_rows) >= 392


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark):
    model = fit_quality_model(spark, 8)
    rng = Random(21)
    clean_text = " ".join(text(rng, True) for _ in range(3))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, clean_text, None),
        (4, clean_text),
        (4, clean_text),
    ]
    scored_rows = with_quality(
        make_documents(
            spark, [*rows, (5, clean_text + " | ".join(words(rng, 200_000)))]
        ),
        model,
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == 7 and scores[1] == scores[2] == scores[3] == 0
    assert scores[5] < 0.3 < scores[4] == pytest.approx(scores[None])


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a b a b", "b b", "", "b", "a b c"]
    assert extract_text_features(pa.array(texts)).tolist() == [
        extract_text_features(pa.array([doc_text]))[0].tolist() for doc_text in texts
    ]


def test_model_fit_on_empty_corpus_returns_neutral_score(spark):
    empty_df = make_documents(spark, [])
    model = fit_quality(empty_df, empty_df)
    assert (
        model.score(pa.array(["any text"])).tolist() == [0.5]
        and with_quality(empty_df, model).collect() == []
    )
