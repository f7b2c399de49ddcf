"""From raw documents to training tokens: filter, deduplicate twice, mix and encode.

Run it as ``python corpus_pipeline.py --data <folder> --out <new folder>``. The data folder contains
``documents.parquet`` and ``labels.parquet``. Every stage is written to Parquet and read back by the next, so
losing an executor recomputes at most part of one stage, and each stage's output can be inspected afterwards.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.llm.bpe import encode_documents, load_vocabulary
from cohortwatch.llm.frames import read_table
from cohortwatch.llm.jaccard import JaccardJoin, drop_near_duplicates
from cohortwatch.llm.jobs import SHARED_LINES, TOXIC_FROM, TRAINING_MIX, toxicity_model
from cohortwatch.llm.lines import drop_shared_lines
from cohortwatch.llm.mixing import mix_documents
from cohortwatch.llm.toxicity import drop_toxic
from cohortwatch.runtime import resolve_output_dir
from cohortwatch.session import build_session

NEAR_DUPLICATE_JOIN = JaccardJoin(shingle_words=5, threshold=0.8)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a network trained on the ``sf_dir`` labels. Keep null and empty texts."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXIC_FROM)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove widely shared lines from all but one document, and recompute ``n_chars``. No rows are dropped."""
    clean_df = drop_shared_lines(docs, SHARED_LINES)
    return (
        clean_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else clean_df
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per cluster. Keep rows with no words or a null id."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_JOIN)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to reach the target source proportions. Drop documents with no words."""
    return mix_documents(docs, TRAINING_MIX)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as packed token ids, with SHA-256 digests of the ids and of the decoded text."""
    encoded_df = encode_documents(docs, load_vocabulary(), round_trip=True)
    digests = {
        "ids_sha256": F.sha2("token_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded_df.withColumns(digests).drop("decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the tokenized mix, one row per sampled copy.

    See each stage's operator for how it handles nulls, very long texts, ties and duplicate rows. Extra columns
    of any name are passed through until the encoding stage, and empty input produces an empty result.
    """
    output_root = resolve_output_dir(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        result_df = stage_fn(spark, docs, sf_dir)
        path = f"{output_root}/{name}.parquet"
        result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder with the documents and their labels"
    )
    parser.add_argument(
        "--out", required=True, help="a new folder for the result of each stage"
    )
    options = parser.parse_args()
    run(build_session(), options.data, options.out).agg(
        F.count("*"), F.sum("n_tokens")
    ).show()
