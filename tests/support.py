"""Test helpers to build inputs, compare results with SQL definitions and inspect query plans."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cloud_estate.plans.definitions import build_sql_definition
from cloud_estate.plans.period import PERIOD_START
from cloud_estate.sources.schemas import SCHEMAS_BY_TABLE


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from the start of the reporting period."""
    return PERIOD_START + timedelta(**offset)


def make_arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def table(spark: SparkSession, table_name: str, *rows: Mapping) -> DataFrame:
    """Create a DataFrame from the rows using the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS_BY_TABLE[table_name], rows))


def make_dataframe(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    column_names = StructType.fromDDL(schema).fieldNames()
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    return spark.createDataFrame(make_arrow_table(schema, records))


def add_files(input_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each named table and return the input directory path."""
    for table_name, rows in tables.items():
        table_dir = input_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        # Write to a temporary file and rename it so a running stream never sees a partial file.
        pq.write_table(
            make_arrow_table(SCHEMAS_BY_TABLE[table_name], rows),
            table_dir / "_arriving",
        )
        (table_dir / "_arriving").rename(table_dir / f"part-{part_number}.parquet")
    return str(input_dir)


def run_sql(input_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS_BY_TABLE:
            path = Path(input_dir) / f"{table_name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def get_expected_rows(input_dir: str, query_name: str) -> list[tuple]:
    return _normalize_rows(run_sql(input_dir, build_sql_definition(query_name)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples sorted in ascending order, nulls first."""
    rows = _normalize_rows((df.select(*columns) if columns else df).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_definition(df: DataFrame, input_dir: str, query_name: str) -> None:
    expected = run_sql(input_dir, build_sql_definition(query_name))
    assert df.columns == expected.column_names
    actual_counts = Counter(_normalize_rows(df.toArrow()))
    expected_counts = Counter(_normalize_rows(expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus, such as {extra[:3]}; {len(missing)} lacking: {missing[:3]}"


@contextmanager
def recorded_writes() -> Iterator[dict[str, DataFrame]]:
    """Record each DataFrame written to Parquet within the context, keyed by output path."""
    dfs_by_path = {}
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        dfs_by_path[path] = writer._df
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield dfs_by_path


def get_shuffle_columns(*dfs: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the DataFrames' physical plans."""
    with redirect_stdout(StringIO()) as explain_output:
        for df in dfs:
            df.select("*").explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", explain_output.getvalue()
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


def _normalize_rows(arrow_table: pa.Table) -> list[tuple]:
    return [
        tuple(map(_normalize_value, row.values())) for row in arrow_table.to_pylist()
    ]


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value
