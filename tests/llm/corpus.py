"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = {
    "en": "th he in er an re on at nd ou ing tion".split(),
    "de": "ch sch ei ung keit ver ge ü ä tz pf ß".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ж".split(),
}
# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "score lang_pred kept n_words fingerprint component_id id row place count start length piece shard slot "
    "partition n_tokens n_bytes block weight identity secrets masked_0 is_known_0 bucket candidates a.b "
    "copies digest occurrence"
).split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate random words from a language's syllables, in lines of varying length."""
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(word + rng.choice(separators) for word in words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return spark.createDataFrame(full_rows, SCHEMA).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators use. They must not affect any result."""
    return df.select("*", *[F.lit("extra").alias(name) for name in CLASHING_COLUMNS])


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, a duplicate row, and blank, short, long, non-ASCII and duplicate texts."""
    duplicate_row = (-4, generate_text(1, 60), "en", "web")
    return [
        (-9, None, "en", "web"),
        (-8, "", None, None),
        (-7, " \t\r\n\x0b\x0c ", "en", None),
        (-6, "12 + 34 = 46", None, "web"),
        (-5, "x", "en", "web"),
        duplicate_row,
        duplicate_row,
        (-3, generate_text(1, 60), "en", "news"),
        (-2, "Ünï çödé 😀 汉字 İ é \x00 <|endoftext|> " * 9, None, "news"),
        (2**40, generate_text(2, 90_000), "en", "books"),
        (None, generate_text(3, 40), "en", "web"),
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Convert rows to plain tuples and sort them in a null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def compute_component_ids(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    parents = {vertex: vertex for vertex in ids}

    def find_root(vertex: int) -> int:
        while parents[vertex] != vertex:
            vertex = parents[vertex]
        return vertex

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {vertex: find_root(vertex) for vertex in parents}
