import pytest

from tallynet.operators.structure import (
    BackwardElimination,
    SearchConfig,
    extract_search_log,
)
from tests import brute_force
from tests.events import EventLogReader
from tests.examples import generate_correlated_rows
from tests.support import assert_rows_equal, create_counts_df

ZERO_CELL_LOG_COLUMNS = (
    "child",
    "candidate",
    "given",
    "observed_cells",
    "zero_cells",
    "score",
    "kept",
)


def test_a_search_with_zero_cells_shuffles_no_row_per_cell(spark):
    rows = [
        (number % 40, *row)
        for number, row in enumerate(generate_correlated_rows(2, 3000, 4))
    ]
    counts = create_counts_df(spark, rows)
    search = BackwardElimination(counts, [SearchConfig(2)], zero_cells=True)
    state = search.start()
    events = EventLogReader(spark)
    state = search.advance(state)
    assert events.total("shuffle.write.recordsWritten") < counts.rows + 100
    assert_rows_equal(
        extract_search_log(state.frame, cell_counts=True).select(
            *ZERO_CELL_LOG_COLUMNS
        ),
        brute_force.zero_cell_log(rows, 2),
    )


@pytest.mark.parametrize("zero_cells", [False, True])
def test_the_log_does_not_depend_on_how_cells_are_divided(
    spark, monkeypatch, zero_cells
):
    """The codes lie far apart, so an assignment takes several words."""
    for name, size in {
        "CHUNK_ROWS": 16,
        "BUCKET_CELLS": 8,
        "TASK_CELLS": 60,
        "SLICE_CELLS": 7,
    }.items():
        monkeypatch.setattr(f"tallynet.operators.block_cells.{name}", size)
    rows = generate_correlated_rows(3, 500, 8)
    state = BackwardElimination(
        create_counts_df(spark, rows), [SearchConfig(2)], zero_cells
    ).run()
    if zero_cells:
        assert_rows_equal(
            extract_search_log(state, cell_counts=True).select(*ZERO_CELL_LOG_COLUMNS),
            brute_force.zero_cell_log(rows, 2),
        )
    else:
        assert_rows_equal(
            extract_search_log(state).drop("search", "threshold"),
            brute_force.search_log(rows, 2),
        )
