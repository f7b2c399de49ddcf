"""Main text extraction from web pages.

A block labeller is fitted on a bounded sample of the pages, then applied to every page within its partition,
without a shuffle.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.llm.arrays import slice_batches
from cohortwatch.llm.frames import sanitise_text
from cohortwatch.llm.html_blocks import leaf_blocks
from cohortwatch.llm.html_examples import build_training_pages
from cohortwatch.llm.html_model import BlockLabeller, train_labeller
from cohortwatch.llm.samples import sample_ids, collect_texts


@dataclass(frozen=True)
class PageSampleConfig:
    """Training sample settings for the block labeller.

    The sample is limited to ``rows`` whole pages and ``max_bytes``; ``layouts`` synthetic pages are built from it.
    """

    rows: int = 500
    max_bytes: int = 8 << 20
    layouts: int = 1500
    seed: int = 42


def fit_extractor(
    pages: DataFrame, config: PageSampleConfig = PageSampleConfig()
) -> BlockLabeller:
    """Fit a block labeller on the ``html`` of unlabelled ``pages``, or only on synthetic pages if there are none.

    To train on manually labelled pages instead, pass them to ``html_model.train_labeller``.
    """
    hashed = pages.select(sanitise_text("html").alias("html")).withColumn(
        "page", F.xxhash64("html")
    )
    sampled = hashed.join(
        F.broadcast(sample_ids(hashed.select("page"), config.rows, config.seed)), "page"
    )
    texts = collect_texts(sampled.select("html"), config.rows, config.max_bytes)
    return train_labeller(
        build_training_pages(texts, config.layouts, config.seed), config.seed
    )


def with_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add the main text of each page as ``text``, replacing any existing column of that name.

    Blocks are decoded, their whitespace is collapsed, and they are joined with newlines in page order; a
    ``<br>`` ends a block. Pages are never truncated. Null or empty HTML, or a page without main text, produces
    an empty string. Rows are processed independently: duplicates are preserved, other columns may be null, and
    empty input returns an empty result.
    """

    @F.arrow_udf("string")
    def extract_main_text(html: pa.Array) -> pa.Array:
        chunks = (
            batch["text"].to_pylist()
            for batch in slice_batches([pa.record_batch({"text": html})])
        )
        texts = [
            pa.array(labeller.main_texts(list(map(leaf_blocks, chunk))), pa.string())
            for chunk in chunks
        ]
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    return pages.withColumn(
        "text", extract_main_text.asNondeterministic()(sanitise_text("html"))
    )
