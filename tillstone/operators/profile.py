"""Table profiling: row counts and column statistics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.functions.sqltext import identifier, literal
from tillstone.operators.relational import union_tagged
from tillstone.runtime.sizing import file_count

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8% and takes 16 KiB.
_SKETCH_BITS = 14


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table, including empty tables."""
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_tagged(counts, "table_name")


def count_files_and_rows(tables: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Return the `file_count` and `row_count` of each stored table, with its name in `tag_column`."""
    counts = {
        name: df.selectExpr(f"{file_count(df)}L AS file_count", "count(*) AS row_count")
        for name, df in tables.items()
    }
    return union_tagged(counts, tag_column)


def column_statistics(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count, approximate distinct count, min and max in a single pass."""
    stats_sql = ", ".join(_column_stats_sql(name, dtype) for name, dtype in df.dtypes)
    return df.selectExpr(f"array({stats_sql}) AS columns").selectExpr("inline(columns)")


def _column_stats_sql(name: str, dtype: str) -> str:
    column = identifier(name)
    cast_template = (
        "substring_index(string({}), '.', 1)"
        if dtype.startswith("timestamp")
        else "string({})"
    )
    sketch = f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_SKETCH_BITS})"
    return f"""struct(
        {literal(name)} AS column_name,
        count(*) AS row_count,
        count(*) - count({column}) AS null_count,
        least(hll_sketch_estimate({sketch}), count({column})) AS distinct_estimate,
        {cast_template.format(f"min({column})")} AS min_value,
        {cast_template.format(f"max({column})")} AS max_value)"""
