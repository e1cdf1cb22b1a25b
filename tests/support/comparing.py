"""Helpers for running the reference SQL and comparing results regardless of row order."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa

from tillcast.queries.expected import load_expected_sql
from tillcast.schemas import INPUT_TABLES


def compute_expected_result(query_name, data_dir):
    """Run the query's reference SQL in DuckDB against the tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            table_path = Path(data_dir) / f"{table}.parquet"
            if table_path.exists():
                files = table_path / "*.parquet" if table_path.is_dir() else table_path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(load_expected_sql()[query_name]).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert two Arrow tables have the same columns, types and rows, within a float tolerance."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    pd.testing.assert_frame_equal(
        _sort_rows(actual), _sort_rows(expected), rtol=1e-9, atol=1e-9
    )


def _sort_rows(table):
    df = table.to_pandas(integer_object_nulls=True)
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in df.columns if name not in float_cols]
    sorted_index = (
        df.round(dict.fromkeys(float_cols, 6))
        .sort_values(exact_cols + float_cols)
        .index
    )
    return df.loc[sorted_index].reset_index(drop=True)
