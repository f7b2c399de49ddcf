"""Cross-document line deduplication, for boilerplate such as licences, menus and signatures.

Only line hashes are sorted. They are range-partitioned by hash and document to avoid skew, so even a line that
appears in a third of the corpus is spread across many partitions. Each partition is streamed once to find first
occurrences. The result is a small bitmap per document.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.llm.arrays import (
    build_batch,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
)
from cohortwatch.llm.frames import (
    Batches,
    join_decisions,
    cast_id_to_long,
    map_batches,
    map_slices,
    sanitise_text,
)
from cohortwatch.llm.words import to_utf8_bytes
from cohortwatch.runtime import stage

WORD_BITS = 64

_KEY_COLUMNS = ["high", "low"]
_LINE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*_KEY_COLUMNS, "doc_id", "content")]
    + [("position", pa.int32())]
)
_DECISION_SCHEMA = _LINE_SCHEMA.append(pa.field("dropped", pa.bool_()))


@dataclass(frozen=True)
class LineDedupRule:
    """Criteria for dropping duplicate lines.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key has at least ``min_chars``
    code points and appears in at least ``min_documents`` documents, only one document retains it, with all of its
    occurrences: the one with the largest id, or the smallest if ``keep_largest_id`` is false.
    """

    min_chars: int = 20
    min_documents: int = 3
    keep_largest_id: bool = True

    def __post_init__(self) -> None:
        if self.min_documents < 2:
            raise ValueError("a shared line takes at least two documents")


def build_keep_bitmaps(
    documents: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Return ``doc_id, content, keep, n_dropped`` for each document with at least one dropped line.

    Bit ``i % 64`` of ``keep[i // 64]`` is set if line ``i`` is retained. The bitmap is sparse: words with all bits
    set are omitted, as are documents with no dropped lines. ``content`` is the hash of the text.

    A null or empty text counts as one empty line, and texts are never truncated. Rows that share an id count as
    one document, with a separate bitmap for each distinct text. Rows with a null id are skipped. Other columns
    are ignored, and empty input produces an empty result.
    """
    texts = documents.select(
        cast_id_to_long(),
        _content_hash().alias("content"),
        sanitise_text().alias("text"),
    )
    line_hashes = map_slices(
        texts.dropna(subset="doc_id"),
        partial(_hash_lines, rule.min_chars),
        _LINE_SCHEMA,
    )
    priority_order = F.desc("doc_id") if rule.keep_largest_id else F.asc("doc_id")
    # Materialise first, otherwise sampling for the range bounds would read and hash all texts a second time.
    sorted_hashes = stage(line_hashes).repartitionByRange(*_KEY_COLUMNS, priority_order)
    sorted_hashes = sorted_hashes.sortWithinPartitions(
        *_KEY_COLUMNS, priority_order, "position"
    )
    decisions = stage(
        map_batches(
            sorted_hashes,
            partial(_scan_duplicate_lines, rule.min_documents),
            _DECISION_SCHEMA,
        )
    )

    # Resolve keys at partition boundaries. Only their first few documents in each partition are still unresolved.
    key_window = Window.partitionBy(*_KEY_COLUMNS)
    boundary_duplicates = (
        decisions.filter(~F.col("dropped"))
        .withColumn("place", F.dense_rank().over(key_window.orderBy(priority_order)))
        .withColumn("holders", F.max("place").over(key_window))
        .filter((F.col("place") > 1) & (F.col("holders") >= rule.min_documents))
    )
    return _aggregate_bitmaps(
        decisions.filter("dropped").unionByName(
            boundary_duplicates.select(decisions.columns)
        )
    )


def drop_shared_lines(
    documents: DataFrame, rule: LineDedupRule = LineDedupRule(), counts: bool = False
) -> DataFrame:
    """Remove the duplicate lines identified by ``build_keep_bitmaps`` from the ``text`` column.

    All rows and other columns are preserved, even if every line is dropped. Null text remains null. ``counts`` adds
    ``n_lines`` (before deduplication) and ``n_dropped``, overwriting existing columns with those names.
    """
    with_bitmaps = join_decisions(
        documents, build_keep_bitmaps(documents, rule), _content_hash()
    )
    text = sanitise_text("row.text")
    filtered_text = F.when(F.col("keep").isNull(), F.col("row.text")).otherwise(
        filter_lines_by_bitmap(text, F.col("keep"))
    )
    row = F.col("row").withField("text", filtered_text)
    if counts:
        newline_count = F.octet_length(text) - F.octet_length(
            F.replace(text, F.lit("\n"))
        )
        row = row.withField("n_lines", newline_count.cast("long") + 1)
        row = row.withField("n_dropped", F.coalesce("n_dropped", F.lit(0)))
    return with_bitmaps.select(row.alias("row")).select("row.*")


def filter_lines_by_bitmap(text: Column, bitmap: Column) -> Column:
    """Return the lines of ``text`` whose bits are set in ``bitmap``, joined by newlines."""

    def filter_lines(lines: Column) -> Column:
        def filter_chunk(word: Column, word_index: Column) -> Column:
            chunk = F.slice(lines, word_index * WORD_BITS + 1, WORD_BITS)
            return F.filter(chunk, lambda _, bit: F.bit_get(word, bit) == 1)

        word_indices = F.sequence(
            F.lit(0), ((F.size(lines) - 1) / WORD_BITS).cast("int")
        )
        bitmap_words = F.transform(
            word_indices,
            lambda word_index: F.coalesce(
                F.try_element_at(bitmap, word_index), F.lit(-1)
            ),
        )
        return F.array_join(F.flatten(F.transform(bitmap_words, filter_chunk)), "\n")

    # Bind the lines to a lambda argument so the text is split once rather than once per bitmap word.
    return F.transform(F.array(F.split(text, "\n")), filter_lines)[0]


def _content_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def _hash_lines(min_chars: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the 128-bit hash and position of each line whose key has at least ``min_chars`` code points."""
    lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
    offsets = lengths_to_offsets(pc.list_value_length(lines).to_numpy())
    keys = pc.ascii_trim_whitespace(lines.flatten())
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    hash_halves = np.frombuffer(
        b"".join(
            map(xxhash.xxh3_128_digest, to_utf8_bytes(keys.take(eligible_indices)))
        ),
        "<i8",
    )
    row_indices = offsets_to_segment_ids(offsets)[eligible_indices]
    return build_batch(
        _LINE_SCHEMA,
        high=hash_halves[::2],
        low=hash_halves[1::2],
        doc_id=batch["doc_id"].take(row_indices),
        content=batch["content"].take(row_indices),
        position=eligible_indices - offsets[row_indices],
    )


def _scan_duplicate_lines(min_documents: int, batches: Batches) -> Batches:
    """Stream a sorted partition and yield its dropped and unresolved lines.

    Lines after a key's first ``min_documents`` documents are dropped immediately, so only those first documents
    are buffered. For the first and last keys they remain unresolved, since those keys may span adjacent partitions.
    """
    buffered, first_key = [], None
    for batch in batches:
        lines = pa.Table.from_batches([*buffered, batch])
        high, low, doc_ids = (
            lines[name].to_numpy() for name in (*_KEY_COLUMNS, "doc_id")
        )
        first_key = first_key or (high[0], low[0])
        key_offsets = find_run_offsets(high, low)
        key_indices = offsets_to_segment_ids(key_offsets)
        doc_indices = offsets_to_segment_ids(find_run_offsets(high, low, doc_ids))
        doc_rank = doc_indices - doc_indices[key_offsets[:-1]][key_indices]
        is_shared = (doc_rank[key_offsets[1:] - 1] + 1 >= min_documents)[key_indices]

        is_top_ranked = doc_rank < min_documents
        should_buffer = is_top_ranked & (key_indices == key_indices[-1])
        is_unresolved = (
            is_top_ranked
            & ~should_buffer
            & (high == first_key[0])
            & (low == first_key[1])
        )
        yield _build_decision_batch(
            lines.filter(
                is_shared & (doc_rank > 0) & ~should_buffer & ~is_unresolved
            ).drop_columns(_KEY_COLUMNS),
            True,
        )
        yield _build_decision_batch(lines.filter(is_unresolved), False)
        buffered = lines.filter(should_buffer).to_batches()
    if buffered:
        yield _build_decision_batch(pa.Table.from_batches(buffered), False)


def _build_decision_batch(lines: pa.Table, dropped: bool) -> pa.RecordBatch:
    columns = dict(zip(lines.column_names, lines.columns))
    return build_batch(
        _DECISION_SCHEMA, dropped=np.full(len(lines), dropped), **columns
    )


def _aggregate_bitmaps(dropped_lines: DataFrame) -> DataFrame:
    word_index = (F.col("position") / WORD_BITS).cast("int").alias("number")
    bit = F.expr(f"shiftleft(1L, position % {WORD_BITS})")
    bitmap_words = dropped_lines.groupBy("doc_id", "content", word_index).agg(
        F.bit_or(bit).alias("gone")
    )
    entries = F.sort_array(F.collect_list(F.struct("number", F.bitwise_not("gone"))))
    return bitmap_words.groupBy("doc_id", "content").agg(
        F.map_from_entries(entries).alias("keep"),
        F.sum(F.bit_count("gone")).alias("n_dropped"),
    )
