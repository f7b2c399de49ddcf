"""Streaming jobs that update risk labels, scores and the priority list as student-years arrive."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.ml import dataset
from cohortwatch.ml.forest import RISK_FOREST, Forest, ForestSettings
from cohortwatch.operators import labels, triage
from cohortwatch.operators.labels import DEFAULT_RULE, RiskRule
from cohortwatch.operators.reshape import union_by_name
from cohortwatch.plans.modelling import saved_forest
from cohortwatch.schema import (
    DELTAS,
    INT,
    KEY,
    KEY_TYPES,
    LABEL,
    LABEL_INPUTS,
    NUMBER,
    SCORE,
    STUDENT,
    TEXT,
    YEAR,
    build_schema,
)
from cohortwatch.sources.layers import Layers
from cohortwatch.sources.store import TOMBSTONE_COLUMN, KeyedTable, Table
from cohortwatch.streaming.job import StreamJob

_LABEL_SCHEMA = build_schema(
    **KEY_TYPES, ano_next=INT, **dict.fromkeys(DELTAS, NUMBER), target_risco=INT
)
_PRIORITY_LIST_SCHEMA = build_schema(
    ano_referencia=INT,
    posicao=INT,
    ra=TEXT,
    nome=TEXT,
    fase_analitica=TEXT,
    pedra=TEXT,
    score_risco=NUMBER,
)
_SCORE_SCHEMA = build_schema(
    **KEY_TYPES,
    fase_analitica=TEXT,
    score_risco=NUMBER,
    pred_risco_threshold=INT,
    situacao=TEXT,
)

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# One state entry per student would exceed the executor heap, so default to the disk-backed RocksDB store.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class RiskLabels(StreamJob):
    """Maintains ``risk_labels``: labels a year once the next arrives, and relabels it if a late year fills a gap.

    The streaming state is each student's timeline, three numbers per year. Whenever a timeline changes,
    all of its years are relabelled and upserted, or tombstoned if they have no label.

    ``state_partitions`` cannot change after the first run, so size it for growth: about one per five million
    students. It defaults to the session's shuffle partitions, never to the number of available cores.
    """

    source = "student_years"
    required = (*KEY, *LABEL_INPUTS)

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        rule: RiskRule = DEFAULT_RULE,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, out_dir)
        self.rule = rule
        self.state_partitions = state_partitions or int(
            spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        )
        self.labels = KeyedTable(
            spark, self.layers.path("risk_labels"), _LABEL_SCHEMA, KEY
        )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        rule: RiskRule = DEFAULT_RULE,
        state_partitions: int | None = None,
    ) -> Self:
        return cls(spark, out_dir, rule, state_partitions)

    def settings(self) -> dict[str, str]:
        store_conf = {
            name: self.spark.conf.get(name, value)
            for name, value in _ROCKSDB_STATE_STORE_CONF.items()
        }
        return store_conf | {_SHUFFLE_PARTITIONS_KEY: str(self.state_partitions)}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        timeline = F.sort_array(F.collect_set(F.struct(YEAR, *LABEL_INPUTS)))
        next_record = F.get("timeline", F.col("index") + 1)
        next_values = [next_record[name].alias(f"{name}_next") for name in LABEL_INPUTS]
        return (
            stream_df.groupBy(STUDENT)
            .agg(timeline.alias("timeline"))
            .select("*", F.posexplode("timeline").alias("index", "now"))
            .select(STUDENT, "now.*", next_record[YEAR].alias("ano_next"), *next_values)
            .transform(labels.with_deltas)
            .withColumn(LABEL, self.rule.label())
            .withColumn(TOMBSTONE_COLUMN, F.isnull(LABEL))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.labels.holds_batch(batch_id):
            # Spark commits a micro-batch's state only when its rows are consumed, even on a replay.
            batch_df.write.format("noop").mode("append").save()
        self.labels.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.labels.read()


class PriorityList(StreamJob):
    """Maintains ``live_priority_list`` by ranking each micro-batch together with each year's current top 20."""

    source = "scored_students"
    required = (*KEY, SCORE)

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self.listed = Table(
            spark, self.layers.path("live_priority_list"), _PRIORITY_LIST_SCHEMA
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = (
            union_by_name([batch_df, self.listed.read()])
            if self.listed.exists()
            else batch_df
        )
        self.listed.replace(triage.highest_risk(candidates_df), batch_id)

    def result(self) -> DataFrame:
        return self.listed.read()


class ModelScoring(StreamJob):
    """Appends a score and a status to ``live_scores`` for each incoming row in the scoring year."""

    source = "student_years"
    required = tuple(KEY)

    def __init__(
        self,
        spark: SparkSession,
        model: Forest,
        out_dir: str | None = None,
        threshold: float = triage.DEFAULT_THRESHOLD,
    ):
        super().__init__(spark, out_dir)
        self.model = model
        self.threshold = threshold
        self.scores = Table(spark, self.layers.path("live_scores"), _SCORE_SCHEMA)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        forest: ForestSettings = RISK_FOREST,
        trained_threshold: bool = False,
    ) -> Self:
        """Create the job with the model in ``out_dir``, fitting a forest on the panel and saving it if missing.

        The threshold defaults to 0.4; set ``trained_threshold`` to use the one selected by the modelling run.
        """
        layers = Layers(spark, out_dir)
        threshold = triage.DEFAULT_THRESHOLD
        if trained_threshold:
            threshold = layers.report("selected_threshold").read().first().threshold
        return cls(
            spark, saved_forest(layers, data_dir, forest), layers.root, threshold
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return dataset.select_current_cohort(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.scores.append(
            triage.with_status(self.model.score(batch_df), self.threshold), batch_id
        )

    def result(self) -> DataFrame:
        return self.scores.read()


def stream_risk_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the whole panel and return the risk labels."""
    return RiskLabels(spark, out_dir).backfill(data_dir)


def stream_priority_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream all of ``scored_students`` and return the 20 highest-risk students per year."""
    return PriorityList(spark, out_dir).backfill(data_dir)


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forest: ForestSettings = RISK_FOREST,
) -> DataFrame:
    """Stream the panel through the saved and reloaded forest, and return the current year's scores."""
    return ModelScoring.create(spark, data_dir, out_dir, forest).backfill(data_dir)
