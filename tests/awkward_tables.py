"""Synthetic input tables for the tests, with a high rate of the edge cases occasionally seen in real data."""

import random
from datetime import UTC, datetime, timedelta

from cohortwatch.layouts import LEGACY_COLUMNS, SHEET_LAYOUTS
from cohortwatch.schema import INDICATORS

NUMBER_TEXT = [
    "7",
    " 6.3\t",
    "+1",
    ".5",
    "7.",
    "1E-1",
    "10",
    "0",
    "5.1",
    "4.4",
    "\xa08\xa0",
    None,
    None,
]
BAD_NUMBER_TEXT = [
    "7,5",
    "NaN",
    "7d",
    "1_0",
    "",
    "1e999",
    "Infinity",
    "0x10",
    "-1",
    "10.01",
    "31",
    "2019",
]
DATE_TEXT = [
    "2022-03-01",
    "2023-12-31 23:59:59",
    " 2024-02-29\n",
    "2023-01-01 00:00:00",
    "2022-11-05",
]
BAD_DATE_TEXT = [
    "2023-02-29",
    "31/01/2023",
    "2023-01-01 24:00:00",
    "2023-1-1",
    "2023-01-01T10:00:00",
    "",
]
PHASES = [
    "3",
    "3.0",
    " fase 03 ",
    "FASE\xa05",
    "4 m",
    "07c",
    "Álfa",
    "alfa 2",
    "1AB",
    "2ª",
    "",
    "NULO",
    None,
]
TIERS = [
    "Jaspe",
    "jaspe",
    "Jaspe ",
    "Ônix",
    "",
    'a "b",\r\nc',
    "\U0001f48e",
    "Ａ",
    None,
]
NAMES = [
    *[
        f"{prefix}{number}"
        for prefix in ("Aluno-", " ALUNO ", "aluno_0")
        for number in range(12)
    ],
    *["Aluno 3x", "Aluno--3", "RA-3", "", " ", None],
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables except the inbox. Non-unique keys are skewed: one has about a third of the rows."""
    rng = random.Random(seed)
    scored_rows = _random_scored_rows(rng)
    return {
        "sheet_rows": _random_sheet_rows(rng),
        "legacy_wide": [
            _random_legacy_line(rng, line_no) for line_no in rng.sample(range(1000), 60)
        ],
        **_random_exports(rng),
        "student_years": _random_student_years(rng, range(2019, 2026)),
        "scored_students": scored_rows,
        "lookup_requests": _random_requests(rng, scored_rows),
    }


def make_constant_tables() -> dict[str, list[dict]]:
    """Build a panel and a scored table in which every measure is constant or missing and no student is at risk."""
    rows = [
        {
            "ra": f"RA-{student_id}",
            "ano_referencia": year,
            "ida": 0.1,
            "ieg": 0.7,
            "ipv": 3.3,
            "iaa": 9.9,
        }
        for student_id in range(47)
        for year in (2022, 2023, 2024)
    ]
    scored_rows = [
        {**row, "target_risco": 0, "score_risco": 0.4, "tipo_base_score": "flat"}
        for row in rows
    ]
    return {"student_years": rows, "scored_students": scored_rows}


def _random_number_text(rng: random.Random) -> str | None:
    return rng.choice(BAD_NUMBER_TEXT if rng.random() < 0.08 else NUMBER_TEXT)


def _random_cell(rng: random.Random, column: str | None) -> str | None:
    if column == "ra":
        padded_id = f" RA-{rng.randrange(40)}\n"
        edge_case_id = rng.choice(["ra-1", "", " ", None, "RA-7"])
        return rng.choice(["RA-1", padded_id, edge_case_id])
    if column == "ano_ingresso":
        return rng.choice(["2019", "2020.0", "1990", None, None, "2"])
    choices = {
        "nome": NAMES,
        "fase": PHASES,
        "turma": [" A ", " ", None],
        "pedra": TIERS,
    }
    return (
        rng.choice(choices[column]) if column in choices else _random_number_text(rng)
    )


def _random_sheet_rows(rng: random.Random) -> list[dict]:
    rows, row_ids = [], rng.sample(range(10_000), 400)
    for sheet_index in range(40):
        year = rng.choice(list(SHEET_LAYOUTS))
        layout = SHEET_LAYOUTS[year]
        normalized_headers = rng.sample(list(layout), len(layout) - 2) + rng.sample(
            [*layout, "obs", "inde 23"], 3
        )
        if sheet_index % 10 == 0:
            normalized_headers = [
                header for header in normalized_headers if header != "ra"
            ]
        reformat = rng.choice(
            [
                str.upper,
                str.title,
                lambda text: " " + text.replace(" ", "\xa0\n") + "\t",
            ]
        )
        headers = [
            reformat(text.replace("genero", "gênero")) for text in normalized_headers
        ] + [None]
        sheet = rng.choice(
            [f"Alunos{year}", f"t 120 - {year} (rev. 2025)"] * 4
            + ["Resumo", "Metas 2025"]
        )
        for _ in range(10):
            cells = [
                _random_cell(rng, layout.get(header)) for header in normalized_headers
            ]
            received_at = datetime(2025, 1, 1, tzinfo=UTC) + timedelta(
                hours=rng.randrange(96), seconds=-1
            )
            metadata = {
                "row_id": row_ids.pop(),
                "workbook": f"site{sheet_index % 9}.xlsx",
                "sheet": sheet,
            }
            max_cells = rng.choice([0, 5, 99, 99, 99, 99])
            rows.append(
                {
                    **metadata,
                    "received_at": received_at,
                    "headers": headers,
                    "cells": cells[:max_cells],
                }
            )
    return rows


def _random_legacy_line(rng: random.Random, line_no: int) -> dict:
    column_kinds = {
        "nome": "nome",
        "anos_pm_2020": "ano_ingresso",
        "ano_ingresso_2022": "ano_ingresso",
    }
    column_kinds |= {"fase_2021": "fase", "turma_2022": "turma"}
    return {
        "line_no": line_no,
        **{name: _random_cell(rng, column_kinds.get(name)) for name in LEGACY_COLUMNS},
    }


def _random_exports(rng: random.Random) -> dict[str, list[dict]]:
    def random_id(upper_bound: int) -> int | None:
        return rng.choice(
            [1, rng.randrange(upper_bound), rng.choice([None, *range(upper_bound)])]
        )

    def random_date() -> str | None:
        return rng.choice(DATE_TEXT * 3 + BAD_DATE_TEXT + [None])

    def make_table(size: int, **column_factories) -> list[dict]:
        rows = [
            {name: factory() for name, factory in column_factories.items()}
            for _ in range(size)
        ]
        return rows + rows[: size // 10]

    def random_student_id() -> int | None:
        return random_id(30)

    def random_number() -> str | None:
        return _random_number_text(rng)

    years = [
        "2022",
        "2023.0",
        " 2024 ",
        "23",
        "2022.5",
        "2022/2023",
        "3e9",
        "2.023e3",
        None,
    ]
    statuses = ["P", "p\xa0", "F", " fj", "falta", "PRESENTE", "X", " ", None]
    return {
        "tb_aluno": make_table(
            40, id_aluno=lambda: random_id(25), nome_aluno=lambda: rng.choice(NAMES)
        ),
        "tb_diario_aula": make_table(
            40, id_diario_aula=lambda: random_id(25), data_aula=random_date
        ),
        "tb_diario_frequencia": make_table(
            600,
            id_diario_frequencia=lambda: random_id(5),
            id_diario_aula=lambda: random_id(30),
            id_aluno=random_student_id,
            st_presenca_falta=lambda: rng.choice(statuses),
        ),
        "tb_fase_nota_aluno": make_table(
            150,
            id_aluno=random_student_id,
            id_turma=lambda: random_id(3),
            nota_fase=random_number,
            faltas=random_number,
            quant_aulas_dadas=random_number,
        ),
        "tb_aluno_turma_historico": make_table(
            99,
            id_aluno=random_student_id,
            id_turma=lambda: random_id(3),
            data_ocorrencia=random_date,
        ),
        "tb_historico_notas": make_table(
            150,
            id_aluno=random_student_id,
            id_disciplina=lambda: rng.choice(
                [0, 1, 63, 64, 65, -1, -64, 2**40 + 1, None]
            ),
            ano_conclusao=lambda: rng.choice(years),
            nota_final=random_number,
            quantidade_faltas_anual=random_number,
        ),
    }


def _random_student_years(rng: random.Random, years: range) -> list[dict]:
    def random_measures() -> dict:
        grades = [
            7.0,
            6.3,
            5.1,
            4.4,
            4.0,
            6.0,
            0.25,
            0.35,
            0.05,
            rng.uniform(0, 10),
            None,
        ]
        return {
            **{name: rng.choice(grades) for name in [*INDICATORS, "matematica"]},
            "idade": rng.choice([9.0, 10.0, 17.0, None]),
            "ano_ingresso": rng.choice([2019.0, None]),
            "defasagem": rng.choice([-2.0, -1.0, -0.0, 0.0, 1.0, None]),
            "fase": rng.choice(PHASES),
            "pedra": rng.choice(TIERS),
            "turma": rng.choice(TIERS),
            "genero": rng.choice(["F", "M", None]),
        }

    student_ids = [
        *[f"RA-{number}" for number in range(260)],
        "",
        "ra-1",
        "Zé",
        "\U0001f48e",
        "Ａ",
        "a | b",
        "a",
    ]
    return [
        {"ra": ra, "nome": rng.choice(["b | c", "c", None]), "ano_referencia": year}
        | (random_measures() if rng.random() < 0.9 else {})
        for ra in student_ids
        for year in years
        if rng.random() < 0.75
    ]


def _random_scored_rows(rng: random.Random) -> list[dict]:
    return [
        {
            **row,
            "fase_analitica": row.get("fase"),
            "target_risco": rng.choice([0, 0, 1, None]),
            "score_risco": rng.choice(
                [0.0, 0.3, 0.5, 0.6, 0.7, 0.8, 0.9925, rng.random(), rng.random()]
            ),
            "score_baseline": rng.choice([rng.random(), 0.5, None]),
            "tipo_base_score": rng.choice(["a", "A "]),
            "threshold_modelo": rng.choice([0.6, 0.55, None]),
        }
        for row in _random_student_years(rng, range(2021, 2025))
    ]


def _random_requests(rng: random.Random, scored_rows: list[dict]) -> list[dict]:
    requests = []
    for request_id in range(120):
        row = rng.choice(
            [scored_rows[0], rng.choice(scored_rows), rng.choice(scored_rows[-8:])]
        )
        label = f"{row['ra']} | {row['nome'] or 'sem nome'}"
        requests.append(
            {
                "request_id": request_id,
                "requested_at": datetime(2025, 3, 1, tzinfo=UTC),
                "ano_referencia": rng.choice(
                    [row["ano_referencia"]] * 5 + [1999, None]
                ),
                "aluno_label": rng.choice(
                    [label] * 5 + [f" {label}", label.lower(), "a | b | c", None]
                ),
            }
        )
    return requests + requests[:30]
