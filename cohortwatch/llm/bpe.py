"""Byte-level BPE encoding and decoding of whole corpora, without a shuffle.

Token ids are stored as packed little-endian unsigned 32-bit integers, the format that training data loaders
memory-map.
"""

import base64
import os
from collections import defaultdict
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from cohortwatch.errors import InputError
from cohortwatch.llm.arrays import (
    build_batch,
    lengths_to_offsets,
    ranges,
    slice_batches,
)
from cohortwatch.llm.frames import (
    Batches,
    select_ids_and_texts,
    cast_id_to_long,
    map_batches,
    map_slices,
)
from cohortwatch.llm.merges import MergeTable, merge_pretokens

# The pre-tokenisation pattern that the published rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Hex code points of letters and numerals added after Unicode 16. The regex module recognises them but
# tiktoken does not, so they are split as symbols to match tiktoken.
NEWER_THAN_UNICODE_16 = """558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F""".split()
_NEWER_UNICODE_PATTERN = (
    "["
    + "".join(regex.sub(r"\w+", r"\\x{\g<0>}", span) for span in NEWER_THAN_UNICODE_16)
    + "]"
)

# Bytes of text whose uncached pre-tokens are batched into one run of the merge loop.
MERGE_BYTES = 6 << 20
# A task clears its pre-token cache once it holds more than this many tokens.
MAX_REMEMBERED_TOKENS = 1_500_000

_ENCODED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_tokens": pa.int64(), "token_ids": pa.binary()}
)
_DECODED_SCHEMA = pa.schema({"doc_id": pa.int64(), "decoded": pa.binary()})


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by id, the derived merge table and the pre-tokenisation pattern."""

    tokens: pa.Array
    merges: MergeTable
    pattern: str

    @classmethod
    def of(cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Build a vocabulary from token ranks, which must cover all 256 single bytes."""
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        if regex.compile(pattern).groups:
            raise ValueError("the split pattern must have no capturing groups")
        merges = MergeTable.of(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        return cls(
            pa.array(
                [id_to_token.get(rank) for rank in range(merges.size)], pa.binary()
            ),
            merges,
            pattern,
        )

    def decode(self, packed_ids: list[bytes | None]) -> pa.Array:
        """Decode each packed id sequence to bytes, or to null if it is null, truncated or has an unknown id."""
        valid_mask = [ids is not None and len(ids) % 4 == 0 for ids in packed_ids]
        packed_ids = [
            ids if is_valid else b"\xff" * 4
            for ids, is_valid in zip(packed_ids, valid_mask)
        ]
        ids = np.frombuffer(b"".join(packed_ids), "<u4")
        tokens = self.tokens.take(pa.array(ids, mask=ids >= len(self.tokens)))
        offsets = lengths_to_offsets([len(ids) // 4 for ids in packed_ids])
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), b"")


def load_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a vocabulary on the driver from a rank file with one base64 token and its rank per line.

    Defaults to the multilingual rank file in ``TOKENIZER_DIR``.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise InputError(
                "name a rank file, or set TOKENIZER_DIR to the folder that holds one"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
    with open(path, "rb") as rank_file:
        entries = [line.split() for line in rank_file if line.strip()]
    return Vocabulary.of(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


class Encoder:
    """Per-task BPE encoder that caches merge results so repeated pre-tokens are not merged again."""

    def __init__(self, vocabulary: Vocabulary):
        self._merges = vocabulary.merges
        self._pattern = regex.compile(vocabulary.pattern)
        self._forget()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Encode each text as packed token ids."""
        if len(self._ids) > MAX_REMEMBERED_TOKENS:
            self._forget()
        num_cached = len(self._numbers)
        has_newer_unicode = pc.match_substring_regex(
            pa.array(texts, pa.large_string()), _NEWER_UNICODE_PATTERN
        ).to_pylist()
        cache_indices = list(map(self._number_pieces, texts, has_newer_unicode))
        new_pretokens = [
            pretoken.encode() for pretoken in islice(self._numbers, num_cached, None)
        ]
        ids, lengths = merge_pretokens(new_pretokens, self._merges)
        self._ids = np.concatenate([self._ids, ids.astype("<u4")])
        self._lengths = np.concatenate([self._lengths, lengths])
        offsets = lengths_to_offsets(self._lengths)
        return [
            self._ids[ranges(offsets[indices], self._lengths[indices])].tobytes()
            for indices in cache_indices
        ]

    def _number_pieces(self, text: str, has_newer_unicode: bool) -> np.ndarray:
        if has_newer_unicode:
            masked = pc.replace_substring_regex(
                text, _NEWER_UNICODE_PATTERN, "\N{REPLACEMENT CHARACTER}"
            ).as_py()
            pretokens = [
                text[match.start() : match.end()]
                for match in self._pattern.finditer(masked)
            ]
        else:
            pretokens = self._pattern.findall(text, concurrent=False)
        return np.fromiter(
            map(self._numbers.__getitem__, pretokens), np.int32, len(pretokens)
        )

    def _forget(self) -> None:
        self._numbers = defaultdict(count().__next__)
        self._ids, self._lengths = np.empty(0, "<u4"), np.empty(0, np.int64)


def encode_documents(
    documents_df: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenise each row into ``doc_id, n_tokens, token_ids``. ``round_trip`` also decodes the ids into ``decoded``.

    Texts and pre-tokens are never truncated, and no special tokens are used. A null or empty text has no tokens.
    Rows are encoded independently: null ids and duplicate rows pass through, other columns are ignored, and an
    empty input produces an empty result.
    """
    schema = (
        _ENCODED_SCHEMA.append(_DECODED_SCHEMA.field("decoded"))
        if round_trip
        else _ENCODED_SCHEMA
    )

    def encode_batches(batches: Batches) -> Batches:
        encoder = Encoder(vocabulary)
        for batch in slice_batches(batches, max_bytes=MERGE_BYTES):
            packed_ids = encoder.encode(batch["text"].to_pylist())
            yield build_batch(
                schema,
                doc_id=batch["doc_id"],
                n_tokens=[len(ids) // 4 for ids in packed_ids],
                token_ids=packed_ids,
                decoded=vocabulary.decode(packed_ids) if round_trip else None,
            )

    return map_batches(select_ids_and_texts(documents_df), encode_batches, schema)


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` and return ``doc_id, decoded``.

    The result is binary, since an arbitrary id sequence may not decode to valid UTF-8. It is null where the ids
    are null, truncated or out of vocabulary.
    """

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        decoded = vocabulary.decode(batch["token_ids"].to_pylist())
        return build_batch(_DECODED_SCHEMA, doc_id=batch["doc_id"], decoded=decoded)

    return map_slices(
        encoded_df.select(cast_id_to_long(), "token_ids"),
        decode_batch,
        _DECODED_SCHEMA,
        "token_ids",
    )
