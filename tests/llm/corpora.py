"""Small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from propensa.sources.tables import create_literal_df

Doc = tuple[int | None, str | None]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "block bucket chunk count first high kept key lines root row seed start".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "12 34",
    "x" * 3000,
    "é ü 語 \U0001f600 a\x00b",
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ra te vo di pu"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def words_of(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def with_edge_case_rows(texts: Sequence[str | None]) -> list[Doc]:
    """Number texts from 0, then add edge-case texts, null IDs, a duplicate row and a duplicate ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, (None, texts[0]), (None, None), rows[1], (2, texts[-1])]


def documents(spark: SparkSession, rows: Iterable[Doc]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose name collisions."""
    df = create_literal_df(spark, rows, "doc_id long, text string").repartition(3)
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]}
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
