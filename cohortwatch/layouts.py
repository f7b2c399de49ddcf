"""Column mappings from each source to the canonical schema. Add a year here when a new layout appears."""

from collections.abc import Mapping

# For each year, normalised source header -> canonical column.
Layouts = Mapping[int, Mapping[str, str]]

# Headers of the yearly spreadsheets, in canonical column order.
SHEET_LAYOUTS: Layouts = {
    2022: {
        "ra": "ra",
        "nome": "nome",
        "fase": "fase",
        "turma": "turma",
        "idade 22": "idade",
        "genero": "genero",
        "ano ingresso": "ano_ingresso",
        "instituicao de ensino": "instituicao_ensino",
        "pedra 22": "pedra",
        "inde 22": "inde",
        "ian": "ian",
        "ida": "ida",
        "ieg": "ieg",
        "iaa": "iaa",
        "ips": "ips",
        "ipv": "ipv",
        "atingiu pv": "atingiu_pv",
        "defas": "defasagem",
        "fase ideal": "fase_ideal",
        "matem": "matematica",
        "portug": "portugues",
        "ingles": "ingles",
    },
    2023: {
        "ra": "ra",
        "nome anonimizado": "nome",
        "fase": "fase",
        "turma": "turma",
        "idade": "idade",
        "genero": "genero",
        "ano ingresso": "ano_ingresso",
        "instituicao de ensino": "instituicao_ensino",
        "pedra 2023": "pedra",
        "inde 2023": "inde",
        "inde 23": "inde",
        "ian": "ian",
        "ida": "ida",
        "ieg": "ieg",
        "iaa": "iaa",
        "ips": "ips",
        "ipp": "ipp",
        "ipv": "ipv",
        "atingiu pv": "atingiu_pv",
        "defasagem": "defasagem",
        "fase ideal": "fase_ideal",
        "mat": "matematica",
        "por": "portugues",
        "ing": "ingles",
    },
    2024: {
        "ra": "ra",
        "nome anonimizado": "nome",
        "fase": "fase",
        "turma": "turma",
        "idade": "idade",
        "genero": "genero",
        "ano ingresso": "ano_ingresso",
        "instituicao de ensino": "instituicao_ensino",
        "pedra 2024": "pedra",
        "inde 2024": "inde",
        "ian": "ian",
        "ida": "ida",
        "ieg": "ieg",
        "iaa": "iaa",
        "ips": "ips",
        "ipp": "ipp",
        "ipv": "ipv",
        "atingiu pv": "atingiu_pv",
        "defasagem": "defasagem",
        "fase ideal": "fase_ideal",
        "mat": "matematica",
        "por": "portugues",
        "ing": "ingles",
        "escola": "escola",
        "ativo/ inativo": "status_ativo",
        "ativo/ inativo.1": "status_ativo",
    },
}

# Columns of the wide-format legacy table, excluding the name. It has no 2022 institution, so 2021's is reused.
LEGACY_LAYOUTS: Layouts = {
    2020: {
        "fase_turma_2020": "turma",
        "idade_aluno_2020": "idade",
        "anos_pm_2020": "ano_ingresso",
        "instituicao_ensino_aluno_2020": "instituicao_ensino",
        "pedra_2020": "pedra",
        "inde_2020": "inde",
        "ian_2020": "ian",
        "ida_2020": "ida",
        "ieg_2020": "ieg",
        "iaa_2020": "iaa",
        "ips_2020": "ips",
        "ipp_2020": "ipp",
        "ipv_2020": "ipv",
        "ponto_virada_2020": "atingiu_pv",
    },
    2021: {
        "fase_2021": "fase",
        "turma_2021": "turma",
        "instituicao_ensino_aluno_2021": "instituicao_ensino",
        "pedra_2021": "pedra",
        "inde_2021": "inde",
        "ian_2021": "ian",
        "ida_2021": "ida",
        "ieg_2021": "ieg",
        "iaa_2021": "iaa",
        "ips_2021": "ips",
        "ipp_2021": "ipp",
        "ipv_2021": "ipv",
        "ponto_virada_2021": "atingiu_pv",
        "defasagem_2021": "defasagem",
        "nivel_ideal_2021": "fase_ideal",
    },
    2022: {
        "fase_2022": "fase",
        "turma_2022": "turma",
        "ano_ingresso_2022": "ano_ingresso",
        "instituicao_ensino_aluno_2021": "instituicao_ensino",
        "pedra_2022": "pedra",
        "inde_2022": "inde",
        "ian_2022": "ian",
        "ida_2022": "ida",
        "ieg_2022": "ieg",
        "iaa_2022": "iaa",
        "ips_2022": "ips",
        "ipp_2022": "ipp",
        "ipv_2022": "ipv",
        "ponto_virada_2022": "atingiu_pv",
        "defasagem_2022": "defasagem",
        "nivel_ideal_2022": "fase_ideal",
        "nota_mat_2022": "matematica",
        "nota_port_2022": "portugues",
        "nota_ing_2022": "ingles",
    },
}
LEGACY_COLUMNS = [
    "nome",
    *dict.fromkeys(name for layout in LEGACY_LAYOUTS.values() for name in layout),
]

# The six tables exported from the school system. Ids are integers; all other columns are strings.
EXPORT_COLUMNS = {
    "tb_aluno": ["id_aluno", "nome_aluno"],
    "tb_diario_aula": ["id_diario_aula", "data_aula"],
    "tb_diario_frequencia": [
        "id_diario_frequencia",
        "id_diario_aula",
        "id_aluno",
        "st_presenca_falta",
    ],
    "tb_fase_nota_aluno": [
        "id_aluno",
        "id_turma",
        "nota_fase",
        "faltas",
        "quant_aulas_dadas",
    ],
    "tb_aluno_turma_historico": ["id_aluno", "id_turma", "data_ocorrencia"],
    "tb_historico_notas": [
        "id_aluno",
        "id_disciplina",
        "ano_conclusao",
        "nota_final",
        "quantidade_faltas_anual",
    ],
}
