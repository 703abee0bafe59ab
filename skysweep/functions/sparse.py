"""Build dense wide rows from sparse cells."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    repeat,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from skysweep.functions import ColumnOrName, as_column


def collect_cells(index_col: str, value_col: str) -> Column:
    """Aggregate a row's non-null cells into an array sorted by 1-based column index."""
    cell = struct(col(index_col).alias("at"), col(value_col).alias("value"))
    return sort_array(collect_list(when(col(value_col).isNotNull(), cell)))


def _render_cells_with_gaps(
    cells: Column, render: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``render(gap, value)`` to each cell; ``gap`` counts the empty cells just before it."""

    def render_cell(cell: Column, index: Column) -> Column:
        prev_position = coalesce(get(cells, index - 1)["at"], lit(0))
        return render((cell["at"] - prev_position - 1).cast("int"), cell["value"])

    return transform(cells, render_cell)


def _trailing_gap(cells: Column, width: ColumnOrName) -> Column:
    last_position = coalesce(try_element_at(cells, lit(-1))["at"], lit(0))
    return (as_column(width) - last_position).cast("int")


def to_dense_array(cells: ColumnOrName, width: ColumnOrName) -> Column:
    """Expand sparse cells to an array of ``width`` elements, with nulls for missing cells."""
    cells = as_column(cells)
    runs = _render_cells_with_gaps(
        cells, lambda gap, v: concat(array_repeat(lit(None), gap), array(v))
    )
    return concat(flatten(runs), array_repeat(lit(None), _trailing_gap(cells, width)))


def to_dense_text(cells: ColumnOrName, width: ColumnOrName) -> Column:
    """Expand sparse cells to ``width`` comma-prefixed fields, leaving missing cells empty."""
    cells = as_column(cells)
    runs = _render_cells_with_gaps(
        cells, lambda gap, text: concat(repeat(lit(","), gap + 1), text)
    )
    return concat(array_join(runs, ""), repeat(lit(","), _trailing_gap(cells, width)))
