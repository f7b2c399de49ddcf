"""Test MinHash fingerprints against exact Jaccard similarity."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortwatch.llm.fingerprints import MinHash, with_fingerprints
from cohortwatch.llm.words import hash_shingles
from tests.llm.corpora import make_documents, random_sentence, reference_shingles, words


@pytest.mark.parametrize(
    "scheme", [MinHash(), MinHash(bins=512, bits=1), MinHash(bins=200, bits=8)]
)
def test_similarity_estimate_is_unbiased_for_short_and_long_texts(spark, scheme):
    rng, rows = Random(2), []
    for length in [12, 40, 2000] * 60:
        base_words = words(rng, length)
        prefix_length = int(length * rng.uniform(0.6, 1))
        texts = " ".join(base_words), " ".join(
            base_words[:prefix_length] + words(rng, length - prefix_length)
        )
        a, b = (reference_shingles(text, 5) for text in texts)
        rows.append((length, *texts, len(a & b) / len(a | b)))
    pairs_df = spark.createDataFrame(
        rows, "length int, a string, b string, exact double"
    )
    error = scheme.likeness(F.col("a"), F.col("b")) - F.col("exact")
    fingerprints_df = pairs_df.withColumns(
        {column: scheme.fingerprint(column) for column in "ab"}
    )
    for row in (
        fingerprints_df.groupBy("length")
        .agg(F.avg(error).alias("bias"), F.stddev(error).alias("spread"))
        .collect()
    ):
        assert abs(row.bias) < 0.02 and row.spread < 0.05


def test_hashes_match_if_and_only_if_shingles_match():
    prefix = "x" * 40
    texts = [
        "",
        " \t",
        "a",
        "A",
        "a a",
        "a\0",
        "É",
        "é",
        "a b",
        "a\x0bb",
        "a b c d e f a b c d",
        "b a",
    ]
    texts += [
        prefix[:n] + suffix for n in (7, 8, 15, 16, 31, 32, 40) for suffix in "yz"
    ]
    hashes, offsets = hash_shingles(pa.array(texts), 3)
    hash_sets = [set(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]
    shingle_sets = [reference_shingles(text, 3) for text in texts]
    assert [[len(a & b) for a in hash_sets] for b in hash_sets] == [
        [len(a & b) for a in shingle_sets] for b in shingle_sets
    ]


def test_densification_fills_every_bin_with_hashes_from_the_same_text():
    texts = pa.array(["one two three four five six seven"])
    assert set(MinHash().least_hashes(texts)[0]) == set(hash_shingles(texts, 5)[0])
    assert MinHash(bins=16, bits=2).pack(
        np.arange(16, dtype=np.uint64)[None]
    ).tolist() == [[0b11100100] * 4]


def test_distinct_single_shingle_texts_have_distinct_fingerprints():
    packed = MinHash().pack(
        MinHash().signatures(pa.array([f"word{n}" for n in range(200)]))
    )
    assert len(np.unique(packed, axis=0)) == 200


def test_edge_case_rows_have_fingerprints(spark):
    long_text = random_sentence(Random(3), 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (4, "Two words"),
        (None, "two\tWORDS"),
        (5, long_text),
    ]
    result_rows = with_fingerprints(
        make_documents(spark, [*rows, (6, long_text[: len(long_text) // 2])])
    ).collect()
    by_id = {row.doc_id: row.fingerprint for row in result_rows}
    assert len(result_rows) == 8 and {
        len(fingerprint) for fingerprint in by_id.values()
    } == {256}
    assert (
        by_id[1] == by_id[2] == by_id[3] != by_id[4] == by_id[None]
        and by_id[5] != by_id[6]
    )
    assert with_fingerprints(make_documents(spark, [])).collect() == []
    assert (
        spark.range(1)
        .select(MinHash().likeness(F.lit(by_id[1]), F.lit(None)))
        .first()[0]
        is None
    )
