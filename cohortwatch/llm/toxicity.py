"""Score and filter a corpus for toxicity.

The network is fitted on a bounded sample of labelled documents. It then scores every window of every
document within its existing partition, without a shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.llm.frames import select_ids_and_texts, cast_id_to_long, score_text
from cohortwatch.llm.samples import sample_ids, collect_texts
from cohortwatch.llm.toxicity_model import ToxicityModel, train_toxicity


@dataclass(frozen=True)
class ToxicitySampleConfig:
    """Training sample limits: at most ``rows`` untruncated documents and ``max_bytes`` of text per label."""

    rows: int = 3000
    max_bytes: int = 5 << 20
    seed: int = 42


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    config: ToxicitySampleConfig = ToxicitySampleConfig(),
) -> ToxicityModel:
    """Fit a model on the texts whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Other labels, null ids and labels with no matching document are ignored. Conflicting labels resolve to toxic,
    and duplicate texts count once. If either class has no examples, every text gets the same low score.
    """
    texts = select_ids_and_texts(documents)
    valid_labels = labels.select(
        cast_id_to_long(), F.col("toxic").cast("int").alias("toxic")
    ).filter(F.col("toxic").isin(0, 1))
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts, "doc_id", "left_semi")
    )

    def sample_texts(label: int) -> list[str]:
        sampled_ids = sample_ids(
            valid_labels.filter(F.col("toxic") == label).select("doc_id"),
            config.rows,
            config.seed,
        )
        return collect_texts(
            texts.join(F.broadcast(sampled_ids), "doc_id").select("text"),
            config.rows,
            config.max_bytes,
        )

    return train_toxicity(sample_texts(1), sample_texts(0), config.seed)


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 to ``documents``, replacing any existing column of that name.

    Only ``text`` is read, and it is never truncated. Texts that are null, empty or have no words score 0. Rows are
    scored independently: duplicates are preserved, other columns may be null, and empty input gives an empty result.
    """
    return documents.withColumn("score", score_text(model.score))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows of ``documents`` that score strictly below ``threshold``, preserving all columns."""
    return documents.filter(score_text(model.score) < threshold)
