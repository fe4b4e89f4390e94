"""Small literal tables and constant values built from job parameters rather than files."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillstone.functions.sqltext import identifier, literal


def values_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Build a small inline table. Unlike `createDataFrame`, it needs no Python worker and has a known size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def to_typed_literal(value, field: StructField) -> str:
        return f"CAST({literal(None if value is None else str(value))} AS {field.dataType.simpleString()})"

    values_sql = ", ".join(
        f"({', '.join(map(to_typed_literal, row, schema))})" for row in rows
    )
    if not values_sql:
        return empty_table(spark, schema)
    return spark.sql(
        f"VALUES {values_sql} AS constants({', '.join(map(identifier, schema.names))})"
    )


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema, without reading any files."""
    return spark.read.schema(schema).parquet()


def evaluate_constant(spark: SparkSession, expression: Column | str):
    """Evaluate a constant expression. Spark folds it during planning, so no job runs."""
    column = F.expr(expression) if isinstance(expression, str) else expression
    [(value,)] = spark.sql("VALUES (1)").select(column.alias("value")).collect()
    return value
