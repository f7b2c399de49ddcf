"""Test the toxicity classifier's held-out accuracy. All texts and insults are synthetic."""

from random import Random

import pyarrow as pa
import pytest

from cohortwatch.llm.samples import collect_texts
from cohortwatch.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity
from cohortwatch.llm.toxicity_model import WINDOW_STRIDE, WINDOW_WORDS, Lexed
from tests.llm.corpora import (
    to_sorted_tuples,
    make_documents,
    random_sentence,
    with_conflicting_columns,
    words,
)

INSULTS = ["zorkwit", "zorkface", "blargh", "quaxwad", "zorkbrain"]


def text(rng, is_toxic):
    tokens = words(rng, rng.choice([8, 40, 150]))
    for _ in range(is_toxic * rng.randint(1, 3)):
        tokens.insert(rng.randint(0, len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(16)
    rows = [(n, text(rng, n % 5 == 0)) for n in range(600)] + [
        (600, None),
        (601, ""),
        (None, "no id"),
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(700)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (2, 7),
    ]
    return fit_toxicity(
        make_documents(spark, rows + rows[:9]), labels(spark, label_rows)
    )


def test_classifies_held_out_texts(spark, model):
    rng = Random(17)
    scored_rows = with_toxicity(
        make_documents(spark, [(n, text(rng, n % 2)) for n in range(400)]), model
    ).collect()
    assert sum((row.score >= 0.7) == row.doc_id % 2 for row in scored_rows) >= 396
    assert all(0 <= row.score <= 1 for row in scored_rows)


def test_detects_insults_and_spelling_variants_anywhere_in_long_text(model):
    long_text = random_sentence(Random(18), 100_000)
    clean_score, *toxic_scores = model.score(
        pa.array(
            [
                long_text,
                f"Blargh! {long_text}",
                f"{long_text} QUAXWAD",
                f"{long_text} zorkwits {long_text}",
            ]
        )
    )
    assert clean_score < 0.7 <= min(toxic_scores)


@pytest.mark.parametrize(
    "length", [1, WINDOW_WORDS, WINDOW_WORDS + 1, WINDOW_WORDS + WINDOW_STRIDE, 500]
)
def test_windows_overlap_and_cover_every_word(length):
    windows, offsets = Lexed.of(
        pa.array(["", " ".join(f"w{n}" for n in range(length))])
    ).windows()
    assert offsets.tolist() == [0, 0, len(windows)] and set(windows.ravel()) - {
        -1
    } == set(range(length))
    assert all(
        set(window) & set(next_window)
        for window, next_window in zip(windows, windows[1:])
    )


def test_filter_preserves_non_toxic_edge_case_rows_and_all_columns(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "ba ce", None),
        (4, "di"),
        (4, "di"),
        (5, "ba blargh"),
    ]
    documents_df = make_documents(spark, rows)
    assert to_sorted_tuples(drop_toxic(documents_df, model, 0.7)) == to_sorted_tuples(
        documents_df.filter("NOT doc_id <=> 5")
    )
    assert drop_toxic(documents_df, model, 0.0).collect() == []
    assert with_toxicity(make_documents(spark, []), model).collect() == []


def test_untrained_model_scores_texts_as_non_toxic(spark):
    untrained_model = fit_toxicity(make_documents(spark, []), labels(spark, []))
    assert untrained_model.score(pa.array(["blargh", ""])).max() < 0.5


def test_collect_texts_respects_row_and_byte_limits(spark):
    texts_df = spark.createDataFrame(
        [("x" * size,) for size in (1, 2, 2, 3, 50)], "text string"
    )
    assert collect_texts(texts_df, rows=2, max_bytes=99) == ["x", "xx"]
    assert collect_texts(texts_df, rows=99, max_bytes=6) == ["x", "xx", "xxx"]
