"""Test line deduplication and its banded edit distance against brute-force references."""

import random

import pytest
from pyspark.sql.functions import concat, count_if, levenshtein, lit

from dayloom.llm import line_dedup
from dayloom.llm.edit_distance import within_edit_distance
from dayloom.llm.line_dedup import (
    LineMatchConfig,
    dedup_lines,
    dedup_lines_and_drop_emptied,
)
from dayloom.llm.tiles import in_grid
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_random_text,
    uses_python_workers,
    table,
)

LETTERS = "abé大\U0001f600"


def apply_random_edits(rng, line, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", rng.choice(LETTERS)])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def is_within_edit_distance(a, b, max_edits):
    """Check the edit distance by recursively trying substitution, deletion and insertion at the first mismatch."""
    mismatch = next((pos for pos, (x, y) in enumerate(zip(a, b)) if x != y), None)
    if mismatch is None or max_edits == 0:
        return mismatch is None and abs(len(a) - len(b)) <= max_edits
    return any(
        is_within_edit_distance(a[mismatch + i :], b[mismatch + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def test_banded_edit_distance_matches_levenshtein(spark):
    rng = random.Random(0)
    lengths = [0, 1, 2, 5, 9, 90]
    lines = [
        "".join(rng.choices(LETTERS[: 2 + n % 4], k=rng.choice(lengths)))
        for n in range(3000)
    ]
    rows = [(line, apply_random_edits(rng, line, rng.randrange(12))) for line in lines]
    pairs_df = table(spark, rows, "a string, b string")
    mismatches = [
        within_edit_distance(pairs_df.a, pairs_df.b, max_edits)
        != (levenshtein("a", "b") <= max_edits)
        for max_edits in (0, 1, 2, 5)
    ]
    assert pairs_df.select(*map(count_if, mismatches)).first() == (0, 0, 0, 0)


@pytest.mark.parametrize(
    "match",
    [
        LineMatchConfig(),
        LineMatchConfig(max_edits=3, min_chars=4, tile_rows=8),
        LineMatchConfig(tile_rows=2, crowd_rows=5),
    ],
    ids=["default", "tiled", "indexed anew"],
)
def test_removed_lines_match_brute_force(spark, match):
    rng = random.Random(1)
    lengths = (3, 8, 19, 20, 21, 47, 48, 49, 59, 60, 61, 63, 64, 65, 80, 130)
    base_lines = [generate_random_text(rng, 30)[:length] for length in lengths]
    lines = [
        apply_random_edits(rng, base, rng.randrange(7))
        for base in base_lines
        for _ in range(25)
    ]
    lines += [f"{base_lines[-1]} {generate_random_text(rng, 1)}" for _ in range(60)] + [
        "",
        " ",
        "\t\r",
    ] * 4
    rng.shuffle(lines)

    def is_duplicate(line, earlier):
        is_long = min(len(line), len(earlier)) >= match.min_chars
        return line.strip() and is_within_edit_distance(
            line, earlier, match.max_edits if is_long else 0
        )

    is_removed = [
        any(is_duplicate(line, earlier) for earlier in lines[:pos])
        for pos, line in enumerate(lines)
    ]
    starts = range(0, len(lines), 8)
    expected = [
        (
            doc_id,
            "\n".join(lines[start + i] for i in range(8) if not is_removed[start + i]),
            [i for i in range(8) if is_removed[start + i]],
        )
        for doc_id, start in enumerate(starts)
    ]
    result_df = dedup_lines(
        documents(spark, ["\n".join(lines[start : start + 8]) for start in starts]),
        match,
    )
    assert sorted(result_df.collect()) == expected
    assert not uses_python_workers(result_df)


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    rng, candidate_counts = random.Random(2), []
    template = "This made-up entry was posted in the section for general news by {:.24}"
    lines = [template.format(generate_random_text(rng, 9)) for _ in range(900)]

    def in_grid_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.select("line_id").distinct().count())
        return in_grid(candidates_df, *args)

    monkeypatch.setattr(line_dedup, "in_grid", in_grid_spy)
    result_df = dedup_lines(
        documents(spark, [*lines, lines[7][2:]]),
        LineMatchConfig(tile_rows=50, crowd_rows=100),
    )
    assert [row.doc_id for row in result_df.collect() if row.removed_lines] == [900]
    assert candidate_counts[0] < 90


def test_keeps_edge_case_rows_and_drops_their_near_duplicates(spark):
    docs_df = make_edge_case_documents(spark)
    edited_text = concat(lit("x"), "text", lit("y"))
    duplicates_df = docs_df.filter("doc_id IN (1, 7)").withColumns(
        {"doc_id": docs_df.doc_id + 100, "text": edited_text}
    )
    assert sorted(
        dedup_lines_and_drop_emptied(docs_df.union(duplicates_df)).collect(), key=repr
    ) == sorted(docs_df.collect(), key=repr)


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
