"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidytill.schemas import INPUT_TABLES
from tidytill.sources.tables import input_path
from tidytill.sql_definitions import inline_dependencies


def create_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from the rows, repartitioned so that expressions run through Spark's codegen."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema).repartition(
        3
    )


def write_dataset(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write the input tables as Parquet and return the directory. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, ()), schema),
            input_path(output_dir, name),
        )
    return str(output_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a self-contained DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(input_path(data_dir, name))
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def select(data_dir: str, dependencies: str, query: str) -> list[tuple]:
    """Return the sorted rows of a query over the library's SQL definitions named in `dependencies`."""
    return collect_sorted_rows(
        run_sql(data_dir, inline_dependencies(f"-- uses: {dependencies}\n{query}\n"))
    )


def _sort_key(row: tuple) -> list:
    non_float_keys = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return [
        [value is None for value in row],
        non_float_keys,
        [float(f"{v:.9g}") for v in row if isinstance(v, float)],
    ]


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect the rows as tuples, sorted deterministically by value."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-7)
    return left == right


def assert_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows in any order, within floating-point tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row!r} instead of {expected_row!r}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _normalized_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0].removeprefix("large_"))
        for field in table.schema
    ]


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert _normalized_schema(actual) == _normalized_schema(
        expected
    ), f"{_normalized_schema(actual)} instead of {_normalized_schema(expected)}"
    assert_rows(actual, expected)


def evaluate(
    spark: SparkSession, column_fn, values: Iterable, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_df(spark, enumerate(values), f"position int, value {data_type}").select(
        "position", column_fn("value")
    )
    return [result for _, result in sorted(df.collect(), key=lambda row: row[0])]


def copy_dataset_with_overrides(data_dir: str, output_dir: Path, **queries: str) -> str:
    """Copy a dataset, replacing the named tables with the results of DuckDB queries."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        table = run_sql(
            data_dir, inline_dependencies(queries.get(name, f"FROM {name}") + "\n")
        )
        pq.write_table(table, input_path(output_dir, name), row_group_size=5_000)
    return str(output_dir)


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and count the rows decoded by its Parquet scans."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance using the standard dynamic programming algorithm."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and count the rows written by its shuffles."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return rows_written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())
