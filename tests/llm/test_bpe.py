"""Test byte-level BPE against tiktoken and a naive reference merge loop."""

from itertools import batched, product
from random import Random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwatch.llm import bpe
from cohortwatch.llm.bpe import (
    Encoder,
    Vocabulary,
    decode_documents,
    encode_documents,
    load_vocabulary,
)
from cohortwatch.llm.merges import RankQueue, merge_pretokens
from tests.llm.corpora import to_sorted_tuples, make_documents, random_sentence

EDGE_CASE_TEXTS = [
    "",
    "It's   we'll\r\n\r\n 12345 ٣٤ <|endoftext|> \x00\x1c\x1f\x85  ​ ",
    "漢字かな 😀👩‍👩‍👧 é привет",
    "a" * 100_001,
    " " * 3001 + "=" * 5000 + "\n" * 77,
    "".join(Random(7).choices("abcdefgh", k=50_000)),
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "check", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def test_document_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, expected_ids
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, None),
        (None, "no id"),
        (11, "twice"),
        (11, "twice"),
    ]
    rows.append((12, random_sentence(Random(8), 99_000)))
    encoded_df = encode_documents(
        make_documents(spark, rows), vocabulary, round_trip=True
    )
    expected = [
        (n, len(expected_ids(text)) // 4, expected_ids(text), (text or "").encode())
        for n, text in rows
    ]
    assert to_sorted_tuples(encoded_df) == to_sorted_tuples(expected)
    assert to_sorted_tuples(
        decode_documents(encoded_df, vocabulary)
    ) == to_sorted_tuples((row[0], row[3]) for row in expected)
    assert encode_documents(make_documents(spark, []), vocabulary).collect() == []


@settings(max_examples=60)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x2FFF, exclude_categories=["Cn"])),
        max_size=20,
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(vocabulary, expected_ids, texts):
    assert Encoder(vocabulary).encode(texts) == [expected_ids(text) for text in texts]


def test_pretokenization_matches_tiktoken_for_all_code_points(vocabulary, expected_ids):
    code_points = [*range(0xD800), *range(0xE000, 0x110000)]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in batch)
        for batch in batched(code_points, 64)
    ]
    encoded = Encoder(vocabulary).encode(texts)
    assert [
        hex(ord(text[0]))
        for text, ids in zip(texts, encoded)
        if ids != expected_ids(text)
    ] == []


def test_pretoken_caching_and_eviction_preserve_output(
    vocabulary, expected_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "MAX_REMEMBERED_TOKENS", 300)
    rng, encoder = Random(9), Encoder(vocabulary)
    for text in (random_sentence(rng, 50) for _ in range(12)):
        assert encoder.encode([text]) == [expected_ids(text)]


@pytest.mark.parametrize("seed", range(25))
def test_merges_by_rank_then_position_with_shuffled_ranks(seed):
    rng = Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    tokens = [bytes([value]) for value in range(256)] + rng.sample(multibyte_tokens, 40)
    ranks = {token: rank for rank, token in enumerate(tokens)}

    def reference_merge(piece):
        parts = [bytes([value]) for value in piece]
        while pairs := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in ranks
        ]:
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [ranks[part] for part in parts]

    pieces = [bytes(rng.choices(b"aab", k=rng.randint(1, 40))) for _ in range(60)]
    ids, lengths = merge_pretokens(pieces, Vocabulary.of(ranks).merges)
    assert [part.tolist() for part in np.split(ids, lengths.cumsum()[:-1])] == [
        reference_merge(piece) for piece in pieces
    ]


def test_rank_queue_pops_buckets_in_rank_order_across_bitmap_words():
    queue = RankQueue(300_000)
    ranks = [299_999, 4096, 64, 0, 63, 4095, 64]
    queue.push(np.array(ranks), np.arange(len(ranks)))
    popped = [queue.pop() for _ in set(ranks)]
    assert (
        [rank for rank, _ in popped] == sorted(set(ranks))
        and sorted(popped[2][1]) == [2, 6]
        and not queue
    )


def test_invalid_token_ids_decode_to_null(vocabulary):
    assert vocabulary.decode([None, b"\0", b"\xff\xff\xff\x7f", b""]).to_pylist() == [
        None,
        None,
        None,
        b"",
    ]
