"""Tests that the CLI runs batch and streaming jobs and reports invalid input."""

import shutil

import pytest

from cohortwatch import cli
from cohortwatch.errors import InputError
from cohortwatch.ml.forest import Forest
from cohortwatch.schema import KEY, LABEL, SCORE
from cohortwatch.sources.layers import Layers
from tests.support import assert_same_table, to_sorted_rows

SMALL_FOREST_ARGS = "--trees 8 --max-depth 4"


@pytest.fixture
def command(spark):
    """Provide a function that runs a CLI command with the given input and output directories and returns its result."""

    def run_command(command_line, data_dir, out_dir):
        return cli.run(
            spark,
            cli.build_parser().parse_args(
                [*command_line.split(), "--data", str(data_dir), "--out", str(out_dir)]
            ),
        )

    return run_command


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(command in help_text for command in cli.JOBS | cli.STREAMING_JOBS)


def test_job_writes_layers_and_prints_result(spark, small_dir, tmp_path, capsys):
    cli.main(["publish", "--data", small_dir, "--out", str(tmp_path)])
    assert Layers(spark, str(tmp_path)).silver.exists()
    assert "ano_referencia" in capsys.readouterr().out


def test_query_help_lists_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "top_share_watchlist The top 15% of each year" in " ".join(
        capsys.readouterr().out.split()
    )


@pytest.mark.parametrize("name", ["risk_rate", "stratified_split"])
def test_query_result_is_written_as_report(spark, small_dir, tmp_path, name):
    cli.main(["query", name, "--data", small_dir, "--out", str(tmp_path)])
    assert_same_table(
        Layers(spark, str(tmp_path)).report(name).read(),
        cli.QUERIES[name](spark, small_dir),
    )


def test_streaming_job_processes_available_data_and_stops(spark, small_dir, tmp_path):
    shutil.copy(f"{small_dir}/scored_students.parquet", tmp_path)
    args = [
        "watch-priorities",
        "--data",
        f"{tmp_path}/*.parquet",
        "--out",
        str(tmp_path / "out"),
    ]
    assert cli.run(spark, cli.build_parser().parse_args(args)).count() == 60


def test_invalid_input_exits_with_one_line_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(
            ["run-all", "--rebuild", "--data", str(tmp_path), "--out", str(tmp_path)]
        )
    assert capsys.readouterr().err.endswith(f"is absent from {tmp_path}\n")


def test_report_includes_upserted_rows(spark, command, small_dir, tmp_path):
    published_count = command("publish", small_dir, tmp_path).count()
    merged_count = (
        command("upsert", small_dir, tmp_path).where("ano_referencia >= 2022").count()
    )
    command(f"report {SMALL_FOREST_ARGS}", tmp_path, tmp_path)
    assert (
        Layers(spark, tmp_path)
        .report("dataset_overview")
        .read()
        .first()
        .registros_silver
        == merged_count
        > published_count
    )


def test_ingest_and_triage_apply_risk_rule_year_and_list_length_options(
    spark, command, small_dir, tmp_path
):
    gold_df = command("ingest --ida-fall 2 --ian-rise 9", small_dir, tmp_path)
    assert gold_df.where(
        f"{LABEL} != int((delta_ida_next <= -2 OR delta_defasagem_next > 0) <=> true)"
    ).isEmpty()
    triage_df = command(
        f"triage --year 2022 --list-length 7 {SMALL_FOREST_ARGS}", tmp_path, tmp_path
    )
    assert to_sorted_rows(triage_df, *KEY) == to_sorted_rows(gold_df, *KEY)
    assert (
        to_sorted_rows(
            Layers(spark, tmp_path).report("priority_list").read(), "ano_referencia"
        )
        == [(2022,)] * 7
    )

    single_run_df = command(
        f"ingest-triage --ida-fall 2 --ian-rise 9 {SMALL_FOREST_ARGS}",
        small_dir,
        tmp_path / "at once",
    )
    common_columns = [
        name for name in single_run_df.columns if name in triage_df.columns
    ]
    assert to_sorted_rows(single_run_df, *common_columns) == to_sorted_rows(
        triage_df, *common_columns
    )
    latest_year_pdf = (
        single_run_df.where("ano_referencia = 2023")
        .toPandas()
        .sort_values([SCORE, "ra"], ascending=[False, True])
    )
    assert (
        list(latest_year_pdf.posicao[:20]) == list(range(1, 21))
        and single_run_df.dropna(subset="posicao").count() == 20
    )
    with pytest.raises(InputError, match="5 to 50"):
        command("triage --list-length 51", tmp_path, tmp_path)


def test_all_layers_round_trip_through_csv(spark, command, small_dir, tmp_path):
    source = Layers(spark, tmp_path / "first")
    target = Layers(spark, tmp_path / "second")
    assert (
        command(
            f"run-all --by-student --list-length 9 {SMALL_FOREST_ARGS}",
            small_dir,
            source.root,
        ).count()
        == 9
    )
    assert Forest.load(spark, source.model_path).trees_per_part == [8]
    with pytest.raises(InputError, match="no file"):
        command("import-csv", tmp_path / "csv", target.root)
    for _ in range(2):
        command("export-csv", source.root, tmp_path / "csv")
    command("import-csv", tmp_path / "csv", target.root)
    for layer in ("silver", "quarantine", "gold", "scored"):
        # CSV does not distinguish empty strings from nulls.
        assert to_sorted_rows(getattr(target, layer).read()) == to_sorted_rows(
            getattr(source, layer).read().replace("", None)
        )
    for query in ("query risk_rate", "query priority_list"):
        assert_same_table(
            command(query, target.root, target.root),
            command(query, source.root, source.root),
        )
