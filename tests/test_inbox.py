"""Tests that loading XLSX and CSV files gives the same results as loading the source tables directly."""

import io
import os
import random
from contextlib import suppress
from itertools import groupby, product

import pytest

from cohortwatch.errors import InputError
from cohortwatch.layouts import EXPORT_COLUMNS, LEGACY_COLUMNS
from cohortwatch.operators import harmonize, relational
from cohortwatch.operators.ranking import deduplicate_keep_last
from cohortwatch.plans import exports_sql, inbox, ingestion_sql
from cohortwatch.schema import KEY, PANEL_COLUMNS, SCORED
from cohortwatch.sources import codecs, folders
from cohortwatch.sources.codecs import DECODING_ERRORS, NULL_VALUES, read_xlsx
from cohortwatch.sources.inbox import to_pascal_case, load_exports, resolve_exports
from cohortwatch.sources.layers import Layers
from tests.awkward_tables import make_edge_case_tables
from tests.sent_files import make_csv, make_xlsx, make_xlsx_from_xml
from tests.support import (
    assert_same_table,
    make_df,
    to_sorted_rows,
    run_sql,
    spark_settings,
    write_tables,
)

ENRICHED_SILVER = f"""
    SELECT silver.*, source_system, {", ".join(exports_sql.FEATURES)}
    FROM ({ingestion_sql.SILVER}) silver JOIN ({ingestion_sql.ENRICHED_PANEL}) USING (ra, ano_referencia)"""


def round_trip_value(value):
    """Return the value as it would be read back from a file, with null markers converted to None."""
    if isinstance(value, list):
        return [round_trip_value(item) for item in value]
    return None if value in NULL_VALUES else value


def make_inbox_rows(files: dict[str, bytes]) -> list[dict]:
    """Build inbox rows, in arrival order, from files keyed by ``site/kind/name``."""
    return [
        dict(
            zip(["site", "file_kind"], path.split("/")),
            file_id=file_id,
            file_path=path,
            file_bytes=content,
        )
        for file_id, (path, content) in enumerate(files.items(), start=1)
    ]


def make_legacy_grid(rows):
    values = [[row[name] for name in LEGACY_COLUMNS] for row in rows]
    return [[name.upper() for name in LEGACY_COLUMNS], *values]


def make_export_grid(rows, columns, missing=None):
    values = [
        [missing if row[name] is None else row[name] for name in columns]
        for row in rows
    ]
    return [[to_pascal_case(name) for name in columns], *values]


def read_rejections(spark, out_dir, *columns):
    return to_sorted_rows(
        Layers(spark, str(out_dir)).report("refused_files").read(), *columns
    )


@pytest.fixture(scope="module")
def tables():
    normalized = {
        name: [
            {column: round_trip_value(value) for column, value in row.items()}
            for row in rows
        ]
        for name, rows in make_edge_case_tables(seed=2).items()
    }
    for name, order_column in {
        "sheet_rows": "row_id",
        "legacy_wide": "line_no",
    }.items():
        normalized[name] = [
            {**row, order_column: position}
            for position, row in enumerate(normalized[name])
        ]
    return normalized


@pytest.fixture(scope="module")
def files(tables):
    input_files = {}
    for index, (_, rows) in enumerate(
        groupby(tables["sheet_rows"], key=lambda row: row["headers"])
    ):
        rows = list(rows)
        grid = [rows[0]["headers"], *[row["cells"] for row in rows]]
        input_files[f"a/workbook/{index}.xlsx"] = make_xlsx(
            {rows[0]["sheet"]: grid}, shared_strings=index < 20
        )

    lines = tables["legacy_wide"]
    input_files["a/legacy/first.CSV"] = make_csv(
        make_legacy_grid(lines[:20]), ";", "\r\n", byte_order_mark=True
    )
    input_files["b/legacy/second.xlsx"] = make_xlsx(
        {"x": make_legacy_grid(lines[20:40]), "y": [["NOME"], ["ignored"]]}
    )
    input_files["a/legacy/third.csv"] = make_csv(make_legacy_grid(lines[40:]), ";")

    for table, columns in EXPORT_COLUMNS.items():
        name, rows = to_pascal_case(table), tables[table]
        input_files[f"a/export/{name}.csv"] = make_csv(make_export_grid(rows, columns))
        preferred_path = f"a/export/Originais Anonimizados/{name.upper()}.csv"
        input_files[preferred_path] = make_csv(make_export_grid(rows[:15], columns))
        reordered = make_export_grid(rows[15:], columns[::-1], missing="N/A")
        input_files[f"b/export/{name}.csv"] = make_csv(
            reordered, line_end="\r\n", byte_order_mark=True
        )
    input_files["c/export/TbAluno.csv"] = make_csv(
        [["IdAluno", "NomeAluno"], [1, "from an incomplete export"]]
    )
    return input_files


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, tables, files):
    return write_tables(
        tmp_path_factory.mktemp("inbox"), **tables, inbox_files=make_inbox_rows(files)
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (inbox.load_workbook_files, ingestion_sql.SHEET_PANEL),
        (inbox.load_legacy_files, ingestion_sql.LEGACY_PANEL),
        (inbox.export_files_to_features, exports_sql.RELATIONAL_FEATURES),
    ],
    ids=["workbooks", "legacy", "exports"],
)
def test_file_loaders_match_reference_sql(spark, data_dir, job, expected):
    assert_same_table(job(spark, data_dir).drop("file_id"), run_sql(data_dir, expected))


def test_inbox_ingestion_writes_silver_and_quarantine(
    spark, data_dir, tmp_path, at_any_size
):
    silver_df = inbox.ingest_inbox_to_silver(spark, data_dir, str(tmp_path))
    assert_same_table(silver_df, run_sql(data_dir, ENRICHED_SILVER))
    rejects_df = Layers(spark, str(tmp_path)).quarantine.read()
    columns = [*KEY, "failed_fields"]
    assert to_sorted_rows(rejects_df, *columns) == to_sorted_rows(
        run_sql(data_dir, ingestion_sql.QUARANTINE), *columns
    )
    reasons = set(read_rejections(spark, tmp_path, "site", "reason"))
    assert {("c", "lacks table TbDiarioAula"), ("a", "no ra header")} <= reasons


def test_folder_ingestion_matches_inbox_ingestion(spark, data_dir, files, tmp_path):
    for mtime, (path, content) in enumerate(
        {**files, "a/notes/todo.txt": b"ignored"}.items(), start=1
    ):
        file = tmp_path / "sent here" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
        os.utime(file, (mtime, mtime))
    silver_df = inbox.ingest_folder_to_silver(spark, str(tmp_path / "sent here"))
    assert_same_table(silver_df, run_sql(data_dir, ENRICHED_SILVER))


def test_scan_workbooks_preserves_cell_positions_and_raw_text(
    spark, tmp_path, at_any_size
):
    rich_text = (
        "<r><t>in </t></r><r><rPr/><t>runs_x000D_</t></r><rPh><t>guide</t></rPh>"
    )
    shared_strings = ["<t>RA</t>", rich_text, "<t>NA</t>"]
    first_sheet = """
        <row r="1"><c r="A1" t="s"><v>0</v></c><c r="AB1"><v>2023</v></c></row>
        <row r="4"><c r="A4" t="s"><v>1</v></c><c r="B4" t="b"><v>0</v></c><c r="C4" t="e"><v>#REF!</v></c>
                   <c r="D4" t="s"><v>2</v></c><c r="E4"/><c r="AB4"><f>1+1</f><v>7.50</v></c></row>
        <row><c t="b"><v>1</v></c><c t="str"><v> null</v></c></row>"""
    headerless_sheet = '<row r="2"><c r="B2" t="inlineStr"><is><t>x</t></is></c></row>'
    workbook = make_xlsx_from_xml(
        {"First": first_sheet, "Empty": "", "Headless": headerless_sheet},
        shared_strings,
    )
    duplicate_files = {"a/workbook/1": workbook, "a/workbook/2": workbook}
    cells_df = inbox.scan_workbooks(
        spark, write_tables(tmp_path, inbox_files=make_inbox_rows(duplicate_files))
    )
    expected_cells = [
        (1, "First", 4, 1, "RA", "in runs\r"),
        (1, "First", 4, 2, None, "False"),
        (1, "First", 4, 28, "2023", "7.50"),
        (1, "First", 5, 1, "RA", "True"),
        (1, "First", 5, 2, None, " null"),
        (3, "Headless", 2, 2, None, "x"),
    ]
    assert to_sorted_rows(cells_df) == [
        (file_id, *cell) for file_id in (1, 2) for cell in expected_cells
    ]


def test_deduplication_keeps_last_by_file_sheet_and_row(spark, tmp_path):
    def make_sheet(*rows):
        return [["RA", "IDA"], *rows]

    earlier = {
        "2023": make_sheet(["a", 1], ["a", 2], ["b", 3], ["c", 4]),
        "2023 bis": make_sheet(["b", 5], ["c", 6]),
    }
    inputs = {
        "s/workbook/earlier": make_xlsx(earlier),
        "s/workbook/later": make_xlsx({"2023": make_sheet(["c", 7])}),
    }
    panel_df = inbox.load_workbook_files(
        spark, write_tables(tmp_path, inbox_files=make_inbox_rows(inputs))
    )
    assert to_sorted_rows(panel_df, "ra", "ida", "file_id") == [
        ("a", 2.0, 1),
        ("b", 5.0, 1),
        ("c", 7.0, 2),
    ]


def test_corrupt_files_are_rejected_without_partial_loads(spark, tmp_path):
    # The corrupt files below are intentional test inputs.
    valid_workbook = make_xlsx({"2023": [["RA"], ["kept"]]})
    many_rows = '<row><c t="str"><v>RA</v></c></row>' * 10_000
    export_csv = b"IdAluno,NomeAluno,AnoConclusao\n1,kept,2023"
    input_files = {
        "s/workbook/good": valid_workbook,
        "s/workbook/cut off": valid_workbook[:-40],
        "s/workbook/breaks late": make_xlsx_from_xml({"2023": many_rows + "<row>"}),
        "s/workbook/empty": b"",
        "s/legacy/good.csv": b"NOME\n\nkept\n",
        "s/legacy/latin.csv": b"NOME\n" + b"lost\n" * 10_000 + "José".encode("latin-1"),
        "s/legacy/open quote.csv": b'NOME\nlost\n"lost',
        "s/legacy/nameless.csv": b"IDA_2020\n7\n",
        **{
            f"s/export/{to_pascal_case(table)}.csv": export_csv
            for table in EXPORT_COLUMNS
        },
        "s/export/TbDiarioAula.csv": b"\xff",
    }
    data_dir = write_tables(tmp_path, inbox_files=make_inbox_rows(input_files))
    silver_df = inbox.ingest_inbox_to_silver(spark, data_dir, str(tmp_path / "out"))
    assert to_sorted_rows(silver_df, *KEY, "hist_disciplinas") == [
        ("kept", year, None) for year in range(2020, 2024)
    ]
    rejections = read_rejections(spark, tmp_path / "out", "file_path", "reason")
    reasons = {path: reason.split(":")[0] for path, reason in rejections}
    assert reasons.pop("s/legacy/nameless.csv") == "no nome header"
    assert list(reasons.values()) == ["cannot be decoded"] * 6


def test_single_byte_workbook_corruption_raises_only_known_decoding_errors():
    # Simulate corruption by overwriting one byte at a time.
    workbook = make_xlsx({"2023": [["RA", "IDA"], ["a", 7]]})
    for offset, value in product(range(len(workbook)), (0, 1, 12, 14, 255)):
        corrupted = workbook[:offset] + bytes([value]) + workbook[offset + 1 :]
        with suppress(*DECODING_ERRORS):
            for sheet in read_xlsx(corrupted):
                list(sheet.rows)


def test_resolve_exports_ranks_by_name_folder_length_and_arrival_order(spark):
    paths = [
        "s/export/TbAluno_old.csv",
        "s/export/deep/down/tbaluno.CSV",
        "s/export/TbDiarioAula.csv",
        "s/export/ORIGINAIS anonimizados/TbDiarioAula.csv",
        "s/export/TbHistoricoNotas (12).csv",
        "s/export/TbHistoricoNotas (2).csv",
        "s/export/TbHistoricoNotas (1).csv",
        "s/export/TbFaseNotaAluno.txt",
    ]
    resolved_df = resolve_exports(
        make_df(spark, "inbox_files", make_inbox_rows(dict.fromkeys(paths, b"")))
    )
    assert to_sorted_rows(
        resolved_df, "table_name", "match_kind", "candidates", "file_id"
    ) == [
        ("TbAluno", "exact", 1, 2),
        ("TbAlunoTurmaHistorico", "missing", 0, None),
        ("TbDiarioAula", "exact", 2, 4),
        ("TbDiarioFrequencia", "missing", 0, None),
        ("TbFaseNotaAluno", "missing", 0, None),
        ("TbHistoricoNotas", "prefix", 3, 6),
    ]


def test_export_file_can_match_two_tables_with_shared_prefix(spark):
    content = b"IdAluno,IdTurma\n1,2.5\n"
    input_files = {
        f"s/export/{to_pascal_case(table)}.csv": content
        for table in EXPORT_COLUMNS
        if table != "tb_aluno"
    }
    exports = load_exports(make_df(spark, "inbox_files", make_inbox_rows(input_files)))
    assert to_sorted_rows(exports.tables["tb_aluno"]) == [(1, None)]
    assert to_sorted_rows(exports.tables["tb_aluno_turma_historico"]) == [
        (1, None, None)
    ]


def test_reads_export_folder_with_native_csv_reader(spark, tables, data_dir, tmp_path):
    folder = tmp_path / "export" / "copy [1]"
    folder.mkdir(parents=True)
    for table, columns in EXPORT_COLUMNS.items():
        with pytest.raises(InputError, match=to_pascal_case(table)):
            folders.read_export_folder(spark, str(tmp_path))
        grid = make_export_grid(tables[table], columns[::-1], missing="NULL")
        (folder / f"{to_pascal_case(table)}.csv").write_bytes(
            make_csv(grid, byte_order_mark=True)
        )
    exports = folders.read_export_folder(spark, str(tmp_path), quoted_line_breaks=True)
    features_df = relational.relational_features(exports)
    assert_same_table(features_df, run_sql(data_dir, exports_sql.RELATIONAL_FEATURES))


def test_legacy_csv_preserves_line_order_across_partitions(spark, tmp_path):
    lines = [[f"aluno-{index % 3}", index, "NA"] for index in range(3000)]
    (tmp_path / "base.csv").write_bytes(
        make_csv([[" Nome", "DEFASAGEM_2022", "Pedra_2022"], *lines], ";")
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        wide_df = folders.read_legacy_csv(spark, str(tmp_path / "base.csv"))
        assert wide_df.rdd.getNumPartitions() > 5
        latest_df = deduplicate_keep_last(
            harmonize.legacy_records(wide_df), KEY, ["line_no"]
        ).select(*PANEL_COLUMNS)
        actual = to_sorted_rows(
            latest_df.filter("ano_referencia = 2022"), "ra", "defasagem", "pedra"
        )
    assert actual == [
        ("RA-0", 2997.0, None),
        ("RA-1", 2998.0, None),
        ("RA-2", 2999.0, None),
    ]


def test_external_layer_csv_columns_are_resolved_by_header(spark, tmp_path):
    headers = ["score_risco", "other", "target_risco", "ra", "nome", "ano_referencia"]
    (tmp_path / "a [1].csv").write_bytes(
        make_csv([headers, ["0.25", "x", "1.0", "007", "a,\nb", 2023], [1]])
    )
    reordered = [["ano_referencia", "nome", "ra"], ["2024.0", "NA", " x "]]
    (tmp_path / "b.csv").write_bytes(
        make_csv(reordered, line_end="\r\n", byte_order_mark=True)
    )
    scored_df = folders.read_layer_csv(spark, str(tmp_path), SCORED)
    assert set(scored_df.schema) == {field for field in SCORED if field.name in headers}
    assert to_sorted_rows(
        scored_df, "ra", "nome", "target_risco", "score_risco", "ano_referencia"
    ) == [
        (" x ", "NA", None, None, 2024),
        ("007", "a,\nb", 1, 0.25, 2023),
        (None, None, None, 1.0, None),
    ]
    (tmp_path / "c.csv").write_bytes(make_csv([["ra"], ["no year"]]))
    with pytest.raises(InputError, match="ano_referencia"):
        folders.read_layer_csv(spark, str(tmp_path), SCORED)


def test_splittable_reader_matches_default_reader_for_large_site(spark, tmp_path):
    lines = [[f"aluno-{index % 3}", index % 10] for index in range(3000)]
    export_csv = b"IdAluno,NomeAluno,AnoConclusao\n1,aluno-1,2022"
    input_files = {
        f"big/export/{to_pascal_case(table)}.csv": export_csv
        for table in EXPORT_COLUMNS
    }
    input_files["big/legacy/base.csv"] = make_csv([["NOME", "IDA_2022"], *lines], ";")
    input_files["small/legacy/base.csv"] = b"NOME\naluno-7\n"
    for path, content in input_files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    with spark_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        silver_df = inbox.ingest_folder_to_silver(
            spark, str(tmp_path), large_sites=["big"]
        )
    assert silver_df.count() == 12
    assert_same_table(silver_df, inbox.ingest_folder_to_silver(spark, str(tmp_path)))


@pytest.mark.parametrize("block_bytes", [16, 2**20])
def test_batch_csv_reader_matches_row_by_row_reader(monkeypatch, block_bytes):
    def read_batched(content):
        rows = [
            row
            for line_nos, cells in codecs.read_csv(content, ",")
            for row in zip(line_nos, cells.to_pylist())
        ]
        return sorted(rows, key=lambda row: row[0])

    def read_row_by_row(content):
        return list(
            enumerate(
                codecs.csv_records(
                    io.StringIO(content.decode("utf-8-sig"), newline=""), ","
                ),
                1,
            )
        )

    def try_read(reader, content):
        with suppress(*DECODING_ERRORS):
            return reader(content)

    # Fuzz with synthetic CSV files, some intentionally malformed.
    monkeypatch.setattr(codecs, "CSV_BLOCK_BYTES", block_bytes)
    rng = random.Random(0)
    fields = [
        b"",
        b"a",
        "é".encode(),
        b"NA",
        b'"NA"',
        b'""',
        b'"x,""\r\n\n"',
        b" ",
        b"\0",
        b"long" * 9,
    ] * 20
    fields += [b'"', b'a"b', b'"a"b', b"\xff"]
    for _ in range(3000):
        records = [
            b",".join(rng.choices(fields, k=rng.choice([0, 1, 2, 2, 2, 3])))
            for _ in range(rng.randrange(9))
        ]
        content = rng.choice([b"", b"\xef\xbb\xbf"]) + rng.choice(
            [b"\n", b"\r\n", b"\r"]
        ).join(records)
        assert try_read(read_batched, content) == try_read(
            read_row_by_row, content
        ), content


def test_well_formed_csv_uses_python_parser_only_for_header(monkeypatch):
    monkeypatch.setattr(codecs, "csv_records", lambda *_: iter([["a", "b"]]))
    assert (
        sum(len(line_nos) for line_nos, _ in codecs.read_csv(b'a,"b"\n' * 500_000, ","))
        == 500_000
    )
