"""Schemas for the student panel and its derived layers, and the years used by each job.

Column names and category codes are Portuguese because staff and downstream reports read them.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
NUMBER = DoubleType()
INT = IntegerType()
LONG = LongType()


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


STUDENT = "ra"
YEAR = "ano_referencia"
KEY = [STUDENT, YEAR]
KEY_TYPES = {STUDENT: TEXT, YEAR: INT}
LABEL = "target_risco"
SCORE = "score_risco"
COHORT = "tipo_base_score"
THRESHOLD = "threshold_modelo"
FLAG = "pred_risco_threshold"

ANALYSIS_YEARS = [2022, 2023, 2024]
TRAINING_YEARS = [2022, 2023]
SCORING_YEAR = 2024
LABELLED_COHORT = "historico_rotulado_2022_2023"
CURRENT_COHORT = "aplicacao_2024_sem_target"

# Overall index, level adequacy, academic performance, engagement, self-assessment, psychosocial,
# psycho-pedagogical and turning point.
INDICATORS = ["inde", "ian", "ida", "ieg", "iaa", "ips", "ipp", "ipv"]

# The canonical columns that every source is mapped to, in order.
PANEL_TYPES = {
    "ra": TEXT,
    "nome": TEXT,
    "ano_referencia": INT,
    "fase": TEXT,
    "turma": TEXT,
    "idade": NUMBER,
    "genero": TEXT,
    "ano_ingresso": NUMBER,
    "instituicao_ensino": TEXT,
    "pedra": TEXT,
    "inde": NUMBER,
    "ian": NUMBER,
    "ida": NUMBER,
    "ieg": NUMBER,
    "iaa": NUMBER,
    "ips": NUMBER,
    "ipp": NUMBER,
    "ipv": NUMBER,
    "atingiu_pv": TEXT,
    "defasagem": NUMBER,
    "fase_ideal": NUMBER,
    "matematica": NUMBER,
    "portugues": NUMBER,
    "ingles": NUMBER,
    "escola": TEXT,
    "status_ativo": TEXT,
}
PANEL_COLUMNS = list(PANEL_TYPES)
PANEL = build_schema(**PANEL_TYPES)

# Validation error details stored with the key and source of each quarantined row.
ERROR_TYPES = {"failed_fields": TEXT, "error_count": INT, "errors": TEXT}
QUARANTINE = build_schema(
    **KEY_TYPES, source_system=TEXT, row_index=LONG, **ERROR_TYPES
)

# Measures whose change defines the risk label, and their look-ahead columns (next values and deltas).
LABEL_INPUTS = ["ida", "ian", "defasagem"]
NEXT_VALUES = [f"{name}_next" for name in LABEL_INPUTS]
DELTAS = [f"delta_{name}_next" for name in LABEL_INPUTS]
LOOK_AHEAD = NEXT_VALUES + DELTAS

# Gold drops sparsely populated columns and imputes the core measures with their medians.
GOLD_DROPPED_COLUMNS = ["fase_ideal", "atingiu_pv", "escola", "status_ativo", "ingles"]
GOLD_IMPUTED_COLUMNS = ["ian", "ida", "ieg", "iaa", "ips", "inde", "defasagem"]
GOLD = build_schema(
    **{
        name: data_type
        for name, data_type in PANEL_TYPES.items()
        if name not in GOLD_DROPPED_COLUMNS
    },
    **dict.fromkeys(LOOK_AHEAD, NUMBER),
    target_risco=INT,
)

# To prevent target leakage, model features include only values known at observation time.
NUMERIC_FEATURES = [
    YEAR,
    "idade",
    "ano_ingresso",
    *INDICATORS,
    "defasagem",
    "matematica",
    "portugues",
]
CATEGORICAL_FEATURES = ["genero", "instituicao_ensino", "pedra", "fase_analitica"]
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
FEATURE_TYPES = {name: PANEL_TYPES.get(name, TEXT) for name in FEATURES}

SCORED = build_schema(
    ra=TEXT,
    nome=TEXT,
    **FEATURE_TYPES,
    target_risco=INT,
    tipo_base_score=TEXT,
    score_risco=NUMBER,
    threshold_modelo=NUMBER,
    pred_risco_threshold=INT,
    score_risco_pct=NUMBER,
)
