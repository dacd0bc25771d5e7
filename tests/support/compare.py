"""Compare tables as multisets of rows, ignoring row order."""

import io
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa

from boutbook.queries.catalog import with_shared_sql


def to_row_multiset(table) -> Counter:
    """Count each row of a DataFrame or Arrow table, rounding floats to 12 significant digits."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = (
        [
            f"{value + 0.0:.12g}" if isinstance(value, float) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    )
    return Counter(zip(*columns))


def assert_same_rows(actual, expected) -> None:
    actual = to_row_multiset(actual)
    expected = to_row_multiset(expected)
    extra_rows = list(actual - expected)
    missing_rows = list(expected - actual)
    assert (
        not extra_rows and not missing_rows
    ), f"surplus: {extra_rows[:3]}\nmissing: {missing_rows[:3]}"


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in ascending order, nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def run_sql(data_dir: str, sql: str, **overrides: pa.Table) -> pa.Table:
    """Run SQL in DuckDB, exposing each Parquet file in ``data_dir`` as a view unless overridden."""
    with duckdb.connect() as connection:
        for name, table in overrides.items():
            connection.register(name, table)
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem not in overrides:
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def select(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement with the shared SQL definitions in scope and return its rows as tuples."""
    table = run_sql(data_dir, with_shared_sql(statement))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_physical_plan(df, mode: str = "simple") -> str:
    """Return a DataFrame's physical plan, or its final executed plan once an action has run."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()
