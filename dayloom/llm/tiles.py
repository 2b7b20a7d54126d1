"""Split the pairwise comparisons of an arbitrarily large group into tiles that each fit in one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from dayloom.llm.corpus import count_blocks

_SMALL_BLOCKS = 8
_MAX_BLOCK_SCALE = 16


def grid_side(n_rows: Column, tile_rows: int) -> Column:
    """Return the number of blocks along one side of the grid.

    Beyond eight blocks, the block size grows up to 16 times ``tile_rows`` to reduce row replication.
    """
    return greatest(
        least(count_blocks(n_rows, tile_rows), lit(_SMALL_BLOCKS)),
        count_blocks(n_rows, _MAX_BLOCK_SCALE * tile_rows),
    )


def in_grid(
    members: DataFrame,
    member_hash: Column,
    is_row: Column,
    n_rows: Column,
    n_columns: Column,
) -> DataFrame:
    """Replicate each group member down one grid column and, if ``is_row`` is true, across one grid row.

    Adds ``cell``, ``in_row`` and ``in_column``. Each (row member, column member) pair occurs in exactly one cell.
    When few members satisfy ``is_row``, the output size is therefore linear in the group size.
    """
    row_index = pmod(member_hash, n_rows).cast("long")
    column_index = pmod(member_hash, n_columns).cast("long")
    column_cells = sequence(
        column_index,
        (n_rows.cast("long") - 1) * n_columns + column_index,
        n_columns.cast("long"),
    )
    row_cells = sequence(row_index * n_columns, (row_index + 1) * n_columns - 1)
    cells = when(is_row, array_union(column_cells, row_cells)).otherwise(column_cells)
    cell = col("cell")
    return members.withColumn("cell", explode(cells)).withColumns(
        {
            "in_row": is_row & (floor(cell / n_columns) == row_index),
            "in_column": cell % n_columns == column_index,
        }
    )
