"""Streaming results match batch results regardless of arrival order or restarts."""

import random
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortwatch.ml import dataset
from cohortwatch.ml.forest import fit_forest
from cohortwatch.plans import exports_sql, inbox, modelling
from cohortwatch.schema import FLAG, KEY, LABEL, SCORE
from cohortwatch.sources.inputs import read_panel
from cohortwatch.sources.layers import Layers
from cohortwatch.streaming import deliveries, results_sql, risk, tallies
from tests.awkward_tables import make_edge_case_tables
from tests.sent_files import make_xlsx
from tests.support import (
    make_arrow_table,
    assert_same_table,
    make_df,
    to_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes a file to the landing directory, then runs the job until it catches up."""
    landing_dir = tmp_path / "landing"
    file_counter = count()
    landing_dir.mkdir()

    def write_and_run(job, records):
        pq.write_table(
            make_arrow_table(job.source, records),
            landing_dir / f"{next(file_counter)}.parquet",
        )
        job.start(str(landing_dir), files_per_batch=1).awaitTermination()
        return job.result()

    return write_and_run


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (deliveries.SheetsToSilver, results_sql.SILVER_FROM_SHEETS),
        (tallies.DeliveryQuality, results_sql.DAILY_DELIVERY_QUALITY),
        (tallies.AttendanceFeatures, exports_sql.ATTENDANCE_FEATURES),
        (risk.RiskLabels, results_sql.RISK_LABELS),
        (risk.PriorityList, results_sql.HIGHEST_RISK),
    ],
    ids=["silver", "quality", "attendance", "labels", "priorities"],
)
def test_batch_replay_after_failure_is_idempotent(
    spark, tmp_path, deliver, monkeypatch, kind, expected
):
    tables = make_edge_case_tables(seed=7)
    data_dir = write_tables(tmp_path / "tables", **tables)
    failing_job = kind.create(spark, data_dir, data_dir)
    rows = tables[failing_job.source]
    original_store = failing_job.store
    random.Random(0).shuffle(rows)

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError("stopped before Spark could commit the batch")

    deliver(kind.create(spark, data_dir, data_dir), rows[0::3])
    monkeypatch.setattr(failing_job, "store", store_then_fail)
    with pytest.raises(StreamingQueryException, match="stopped before"):
        deliver(failing_job, rows[1::3])
    assert_same_table(
        deliver(kind.create(spark, data_dir, data_dir), rows[2::3]),
        run_sql(data_dir, expected),
    )


def test_corrections_move_a_row_between_silver_and_quarantine(spark, tmp_path, deliver):
    job = deliveries.SheetsToSilver(spark, str(tmp_path / "out"))

    def ingest_row(row_id, ida):
        row = {
            "row_id": row_id,
            "workbook": "w",
            "headers": ["RA", "IDA"],
            "cells": ["a", ida],
        }
        silver_df = deliver(job, [{**row, "sheet": "2023"}, {**row, "sheet": "Resumo"}])
        return to_sorted_rows(silver_df, "ida"), to_sorted_rows(
            job.quarantine.read(), "row_id", "failed_fields"
        )

    assert ingest_row(10, "7") == ([(7.0,)], [])
    assert ingest_row(20, "77") == ([], [(20, "ida")])
    assert ingest_row(15, "8") == ([], [(20, "ida")])
    assert ingest_row(30, "9") == ([(9.0,)], [])
    assert to_sorted_rows(job.refused.read(), "sheet", "linhas") == [("Resumo", 1)] * 4


def test_late_arriving_year_updates_or_deletes_preceding_label(
    spark, tmp_path, deliver
):
    job = risk.RiskLabels(spark, str(tmp_path / "out"))

    def ingest_years(**ida_by_year):
        rows = [
            {"ra": "a", "ano_referencia": int(year[1:]), "ida": ida}
            for year, ida in ida_by_year.items()
        ]
        return to_sorted_rows(deliver(job, rows), "ano_referencia", "ano_next", LABEL)

    assert ingest_years(y2020=9, y2024=2) == [(2020, 2024, 1)]
    assert ingest_years(y2022=9) == [(2020, 2022, 0), (2022, 2024, 1)]
    assert ingest_years(y2021=None) == [(2021, 2022, 0), (2022, 2024, 1)]


def test_late_or_corrupt_workbook_does_not_overwrite_existing_rows(
    spark, tmp_path, deliver
):
    job = deliveries.WorkbookInbox(spark, str(tmp_path / "out"))

    def ingest_workbook(file_id, content):
        metadata = {
            "file_id": file_id,
            "site": "s",
            "file_kind": "workbook",
            "file_path": "w",
        }
        return to_sorted_rows(
            deliver(job, [{**metadata, "file_bytes": content}]), "ra", "file_id"
        )

    assert ingest_workbook(5, make_xlsx({"2023": [["RA"], ["a"]]})) == [("a", 5)]
    assert ingest_workbook(9, b"made-up bytes that are no workbook") == [("a", 5)]
    assert ingest_workbook(2, make_xlsx({"2023": [["RA"], ["a"], ["b"]]})) == [
        ("a", 5),
        ("b", 2),
    ]
    assert to_sorted_rows(job.refused.read(), "file_id") == [(9,)]


def test_streamed_workbooks_match_batch_load(spark, medium_dir):
    streamed_df = deliveries.stream_workbook_inbox(spark, medium_dir)
    assert_same_table(streamed_df, inbox.load_workbook_files(spark, medium_dir))


def test_reloaded_model_matches_fitted_model_scores_without_refitting(
    spark, small_dir, tmp_path, monkeypatch
):
    fitted_models = []
    Layers(spark, str(tmp_path)).report("selected_threshold").replace(
        spark.sql("SELECT 0.3D AS threshold")
    )

    def fit_and_record(training, settings):
        fitted_models.append(fit_forest(training, settings=settings))
        return fitted_models[-1]

    monkeypatch.setattr(modelling, "fit_forest", fit_and_record)
    risk.stream_model_scoring(spark, small_dir, str(tmp_path))
    resumed_df = risk.stream_model_scoring(spark, small_dir, str(tmp_path))

    (forest,) = fitted_models
    expected_df = forest.score(
        dataset.select_current_cohort(read_panel(spark, small_dir))
    )
    assert (
        to_sorted_rows(resumed_df, *KEY, SCORE)
        == to_sorted_rows(expected_df, *KEY, SCORE)
        != []
    )
    assert resumed_df.filter(f"{FLAG} != int({SCORE} >= 0.4)").isEmpty()
    assert not resumed_df.filter(f"{SCORE} BETWEEN 0.3 AND 0.4").isEmpty()
    assert (
        risk.ModelScoring.create(
            spark, small_dir, str(tmp_path), trained_threshold=True
        ).threshold
        == 0.3
    )


def test_attendance_batch_does_not_scan_stored_features(
    spark, tmp_path, deliver, monkeypatch
):
    tables = make_edge_case_tables(seed=7)
    data_dir = write_tables(tmp_path / "tables", **tables)
    job = tallies.AttendanceFeatures.create(spark, data_dir, data_dir)
    rows = tables["tb_diario_frequencia"]
    deliver(job, rows[::2])
    with monkeypatch.context() as patch:
        patch.setattr(job.features, "_scan", None)
        job.store(make_df(spark, job.source, rows[1::2]), 1)
    assert_same_table(job.result(), run_sql(data_dir, exports_sql.ATTENDANCE_FEATURES))


def test_state_store_uses_configured_partition_count(spark, tmp_path, deliver):
    deliver(
        risk.RiskLabels(spark, str(tmp_path), state_partitions=3),
        [{"ra": "a", "ano_referencia": 2022}],
    )
    assert len(list(tmp_path.glob("checkpoints/RiskLabels/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
