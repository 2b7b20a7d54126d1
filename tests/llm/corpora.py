"""Small synthetic corpora and shared test helpers."""

import random
import string
from collections.abc import Iterable

from pyspark.sql.functions import create_map, lit

from dayloom.workspace import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row id doc size count words lines marks salt node kept key place first n_rows removed draw copies".split()


def generate_random_text(rng: random.Random, n_words: int) -> str:
    """Generate words of random letters, so that any two texts have negligible overlap."""
    words = (
        rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def table(spark, rows: Iterable[tuple], schema: str, n_partitions: int = 3):
    return create_small_dataframe(spark, rows, schema).repartition(n_partitions)


def documents(spark, texts: Iterable[str | None]):
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS}
        | {"tags": create_map(lit("a"), lit(1))}
    )


def make_edge_case_documents(spark):
    """Create documents with nulls in each field, blank and long texts, duplicate rows and IDs, and name conflicts."""
    rng = random.Random(0)
    duplicate_text = generate_random_text(rng, 30)
    long_text = generate_random_text(rng, 40_000)
    rows = [
        (1, generate_random_text(rng, 40), "en", "web", 5),
        (2, None, None, None, None),
        (3, "", "en", "web", 0),
        (4, " \t\n\x0b\x0c\r ", "en", "books", 7),
        (5, duplicate_text, "en", "books", 1),
        (5, duplicate_text, "en", "books", 1),
        (6, generate_random_text(rng, 25), "en", None, 1),
        (6, generate_random_text(rng, 35), "en", "web", 1),
        (None, generate_random_text(rng, 20), "en", "web", 1),
        (7, long_text, "en", "books", 1),
        (8, "Größe 大小 \U0001f600 \0 end", "de", "web", 1),
    ]
    return with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))


def reference_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component, using union-find."""
    parents = {node: node for node in node_ids}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def uses_python_workers(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
