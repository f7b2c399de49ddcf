"""Jobs that run each corpus operator with its production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.llm.bpe import encode_documents, load_vocabulary
from cohortwatch.llm.embeddings import CosineJoin, find_near_duplicate_vectors
from cohortwatch.llm.extraction import fit_extractor, with_main_text
from cohortwatch.llm.frames import read_table, sanitise_text
from cohortwatch.llm.jaccard import JaccardJoin, find_similarity_components
from cohortwatch.llm.lines import LineDedupRule, drop_shared_lines
from cohortwatch.llm.mixing import MixConfig, plan_mix
from cohortwatch.llm.quality import fit_quality, with_quality
from cohortwatch.llm.samples import in_fold
from cohortwatch.llm.toxicity import fit_toxicity, with_toxicity
from cohortwatch.llm.toxicity_model import ToxicityModel
from cohortwatch.llm.warc import read_archives, resolve_revisits, write_archives
from cohortwatch.runtime import resolve_output_dir

SHARED_LINES = LineDedupRule(min_chars=20, min_documents=3, keep_largest_id=True)
TRAINING_MIX = MixConfig(weights=(3, 1, 2), budget=1.5, max_repeats=2)
SIMILAR_TEXTS = JaccardJoin(shingle_words=4, threshold=0.85)
SIMILAR_VECTORS = CosineJoin(threshold=0.95)
TOXIC_FROM, GOOD_FROM = 0.7, 0.3
# (number of id-based folds, fold whose labels are held out of training)
TOXICITY_HOLD_OUT = (3, 1)
QUALITY_HOLD_OUT = (5, 0)


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, number of shared lines dropped, and digest of the remaining text."""
    deduplicated = drop_shared_lines(
        read_table(spark, data_dir, "documents"), SHARED_LINES, counts=True
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(sanitise_text(), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, source size and target, and number of words sampled for the training mix."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def token_digests(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    documents = read_table(spark, data_dir, "documents")
    return encode_documents(
        documents, load_vocabulary(rank_file), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages, deduplicating large payloads, then build an index by reading the archives back."""
    archive_dir = f"{resolve_output_dir(spark, out_dir)}/archives"
    write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=1000
    )
    index = resolve_revisits(read_archives(spark, archive_dir, payloads=False))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct shingle count and the minimum id in its near-duplicate component."""
    return find_similarity_components(
        read_table(spark, data_dir, "documents"), SIMILAR_TEXTS
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, the minimum id in its component, and whether it is retained."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), SIMILAR_VECTORS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and other boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    extracted = with_main_text(pages, fit_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_HOLD_OUT))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and held-out flag."""
    scored = with_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored, TOXICITY_HOLD_OUT, TOXIC_FROM)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, predicted label and held-out flag."""
    documents = read_table(spark, data_dir, "documents")
    is_training = ~in_fold(*QUALITY_HOLD_OUT)
    positive_labels = read_table(spark, data_dir, "labels").filter(
        is_training & (F.col("quality") == 1)
    )
    model = fit_quality(documents.filter(is_training), positive_labels)
    return _select_predictions(
        with_quality(documents, model), QUALITY_HOLD_OUT, GOOD_FROM
    )


def _select_predictions(
    scored: DataFrame, hold_out: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", in_fold(*hold_out).alias("held_out"), "score", predicted
    )
