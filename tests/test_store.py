"""Stored tables stay consistent after failed writes and replayed batches."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortwatch import filesystem, runtime
from cohortwatch.errors import InputError
from cohortwatch.functions.literals import create_small_dataframe
from cohortwatch.schema import INT, NUMBER, TEXT, build_schema
from cohortwatch.sources import store
from cohortwatch.sources.store import TOMBSTONE_COLUMN, KeyedTable, Table, CounterTable
from tests.support import to_sorted_rows, spark_settings

KEY_VALUE_SCHEMA = build_schema(key=TEXT, value=INT)
CSV_EDGE_CASES = [
    '"',
    '""',
    "a\r\nb",
    "\r",
    "\n",
    " a ",
    "#",
    "\\",
    "a,b",
    "NA",
    "text",
    None,
]


@pytest.fixture
def pairs(spark):
    return lambda **values: create_small_dataframe(
        spark, values.items(), KEY_VALUE_SCHEMA
    )


def test_replace_supersedes_previous_version_without_affecting_existing_readers(
    spark, tmp_path, pairs
):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA, partition_by=["key"])
    previous_df = table.replace(pairs(a=1, b=2))
    assert to_sorted_rows(table.replace(pairs(a=3))) == [("a", 3)]
    assert to_sorted_rows(previous_df) == [("a", 1), ("b", 2)]
    assert [Path(path).name for path in table.superseded()] == ["v00000001-full"]


def test_failed_write_preserves_existing_data(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.replace(pairs(a=1))
    failing_df = spark.range(0, 4, numPartitions=4).selectExpr(
        "string(id) AS key", "int(1 / (id - 3)) AS value"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(failing_df, batch_id=0)
    assert to_sorted_rows(table.read()) == [("a", 1)]
    table.upsert(pairs(b=2), batch_id=0)
    assert to_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_version_without_success_marker_is_ignored(spark, tmp_path, pairs):
    pairs(a=1).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(str(tmp_path / "v00000001-full"))
    table = Table(spark, str(tmp_path))
    assert not table.exists()
    with pytest.raises(InputError, match="no finished table"):
        table.read()


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path))
    for batch_id in (0, 0, 1, 1):
        table.append(pairs(a=batch_id), batch_id)
    assert to_sorted_rows(table.read()) == [("a", 0), ("a", 1)]
    with pytest.raises(InputError, match="ahead of its stream"):
        table.append(pairs(a=2), 0)


@pytest.mark.parametrize("compact_after", [1, 16])
def test_upsert_keeps_highest_sequence_with_or_without_compaction(
    spark, tmp_path, pairs, compact_after
):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], ["value"], compact_after
    )
    table.upsert(pairs(a=5, b=5, c=5), 0)
    table.upsert(pairs(b=7, c=7).withColumn(TOMBSTONE_COLUMN, F.lit(True)), 1)
    table.upsert(pairs(a=4, b=6, c=8), 2)
    table.upsert(pairs(a=9), 2)
    assert to_sorted_rows(table.read()) == [("a", 5), ("c", 8)]
    assert len(table.locations()) == min(compact_after, 3)


@pytest.mark.parametrize("kind", [Table, CounterTable, KeyedTable])
def test_small_batches_are_compacted_without_rewriting_large_table(
    spark, tmp_path, pairs, monkeypatch, kind
):
    monkeypatch.setattr(store, "VERSIONS_PER_FOLDER", 4)
    table = kind(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, [] if kind is Table else ["key"]
    )
    table.compact_after = 3
    table.replace(spark.range(20_000).selectExpr("string(id) AS key", "100 AS value"))
    for batch_id in [*range(8), 7]:
        table.append(pairs(**{"0": 1, f"new{batch_id}": 1}), batch_id)

    assert len(table.locations()) <= 3 and table.locations()[0].endswith(
        "v00000001-full"
    )
    expected = {Table: [1] * 8 + [100], CounterTable: [108], KeyedTable: [1]}[kind]
    assert (
        sorted(value for _, value in to_sorted_rows(table.read().filter("key = '0'")))
        == expected
    )
    assert table.read().filter("key != '0'").count() == 19_999 + 8
    assert len(table.superseded()) + len(table.locations()) == len(
        list(tmp_path.rglob("_SUCCESS"))
    )


def test_locations_skips_listing_superseded_version_directories(
    spark, tmp_path, monkeypatch
):
    for version_dir in [
        "v00000001-full",
        "from00000256/v00000300-delta",
        "from00512000/v00512001-since2",
    ]:
        (tmp_path / version_dir).mkdir(parents=True)
        (tmp_path / version_dir / "_SUCCESS").touch()
    listed_paths = set()
    names_in = filesystem.names_in
    monkeypatch.setattr(
        filesystem,
        "names_in",
        lambda _, path: listed_paths.add(path) or names_in(spark, path),
    )
    assert len(Table(spark, str(tmp_path)).locations()) == 2
    assert listed_paths == {str(tmp_path), str(tmp_path / "from00512000")}


@given(
    st.lists(st.tuples(st.text(min_size=1), st.floats(allow_nan=False)), min_size=30)
)
@example([(text, 0.1) for text in CSV_EDGE_CASES])
@example([(None, None), ("\ufeffa", 5e-324), ("3.0", -0.0), ('"\x00', 1e23)])
def test_csv_round_trip_preserves_values(spark, tmp_path_factory, rows):
    schema = build_schema(text=TEXT, number=NUMBER)
    original_df = create_small_dataframe(spark, rows, schema)
    table = Table(spark, str(tmp_path_factory.mktemp("csv")), schema, file_format="csv")
    assert sorted(map(repr, to_sorted_rows(table.replace(original_df)))) == sorted(
        map(repr, rows)
    )


def test_stage_writes_to_configured_checkpoint_dir(spark, tmp_path, pairs):
    with spark_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with spark_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            staged_df = runtime.stage(pairs(a=1))
    assert all(str(tmp_path) in path for path in staged_df.inputFiles())


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
