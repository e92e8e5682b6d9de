"""Assertions for comparing Spark results with reference SQL that DuckDB runs on the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOLERANCE = 1e-9


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert _get_schema_signature(actual) == _get_schema_signature(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in expected.column_names:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        if pa.types.is_floating(expected_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=TOLERANCE,
                atol=TOLERANCE,
            )
        else:
            is_equal = pc.fill_null(
                pc.equal(actual_col, expected_col), False
            ).to_numpy()
        mismatches = np.flatnonzero(
            ~(
                is_equal
                | (actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy())
            )
        )
        examples = [
            table.take(mismatches[:1]).to_pylist() for table in (actual, expected)
        ]
        assert (
            not mismatches.size
        ), f"{name} differs in {mismatches.size} rows: got {examples[0]}, not {examples[1]}"


def assert_has_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Like :func:`assert_same_rows`, but compare only the columns in ``expected``."""
    assert_same_rows(actual.select(expected.column_names), expected)


def _get_schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_").split("[")[0])
        for field in table.schema
    ]


def _sort_rows(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
