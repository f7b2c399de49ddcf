"""Small test corpora and reference implementations. All texts are synthetic."""

import re
import string
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """row row_id row_hash content keep n_dropped size copies target col digest id anchor key vector
component_id bucket score features page payload original fingerprint n_tokens a.b""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va ñé ßö".split()


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples and add the conflicting columns."""
    rows = [(*row, "web")[:3] for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(
            partitions
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def words(rng: Random, count: int) -> list[str]:
    """Generate ``count`` pronounceable words of one to three syllables."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_sentence(rng: Random, count: int) -> str:
    """Generate a sentence of ``count`` words."""
    return " ".join(words(rng, count)).capitalize() + "."


def lower(text: str | None) -> str:
    """Lowercase only the ASCII letters in ``text``."""
    return (text or "").translate(_LOWER)


def split(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    """Compute the set of word shingles in pure Python."""
    tokens = split(lower(text))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_connected_components(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node id in its connected component."""
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def to_sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples in a deterministic order, preserving duplicates."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
