from __future__ import annotations

from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame

from tests.support import collect_sorted_rows, write_tables


@pytest.fixture
def given(tmp_path) -> Callable[..., str]:
    """Provide a helper that writes a table from rows for a subset of its columns and returns the data directory."""

    def write_input_table(name: str, columns: str, rows: Sequence[Sequence]) -> str:
        records = [
            {"row_no": i} | dict(zip(columns.split(), row, strict=True))
            for i, row in enumerate(rows)
        ]
        return write_tables(tmp_path, **{name: records})

    return write_input_table


@pytest.fixture
def expect() -> Callable[..., None]:
    """Provide a helper that asserts a DataFrame has exactly the expected rows, ignoring order and rounding error."""

    def assert_rows_equal(df: DataFrame, *expected_rows: tuple) -> None:
        actual_rows = collect_sorted_rows(df)
        assert len(actual_rows) == len(expected_rows), actual_rows
        for row in expected_rows:
            assert (
                tuple(
                    pytest.approx(value) if isinstance(value, float) else value
                    for value in row
                )
                in actual_rows
            )

    return assert_rows_equal
