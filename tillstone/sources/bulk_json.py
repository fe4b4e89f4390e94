"""JSON Lines for bulk loading into search servers: {"insert": {"index": ..., "id": ..., "doc": {...}}}.

Columns listed in `embedded` contain JSON text, which is serialised as nested JSON rather than as a string.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstone.functions.sqltext import identifier, let, literal
from tillstone.operators.json_values import json_at, valid_json
from tillstone.operators.relational import with_column_evaluated_once


def write_bulk_json(
    df: DataFrame, path: str, index: str, batch_size: int, embedded: Sequence[str] = ()
) -> None:
    """Write rows with an `id` to a new folder, as UTF-8 files of at most `batch_size` lines.

    Invalid embedded JSON is written as null.
    """
    if batch_size < 1:
        raise ValueError(f"a batch holds at least one document, not {batch_size}")

    def build_member_sql(name: str) -> str:
        if name in embedded:
            value = f"coalesce(translate({valid_json(identifier(name))}, '\\r\\n', '  '), 'null')"
        else:
            value = let(
                "listed",
                f"to_json(array({identifier(name)}))",
                "substr(listed, 2, length(listed) - 2)",
            )
        return f"{literal(json.dumps(name) + ':')} || {value}"

    doc_members = ", ".join(
        build_member_sql(name) for name in df.columns if name != "id"
    )
    prefix = literal(f'{{"insert":{{"index":{json.dumps(index)},')
    line_sql = f"""{prefix} || {build_member_sql("id")} || ',"doc":{{' || concat_ws(',', {doc_members}) || '}}}}}}'"""
    df.selectExpr(line_sql).write.option("maxRecordsPerFile", batch_size).text(path)


def read_bulk_json(
    spark: SparkSession,
    path: str,
    index: str,
    doc_schema: str,
    embedded: Sequence[str] = (),
) -> DataFrame:
    """Read bulk JSON as `id` plus the `doc_schema` columns. Fail on any record that is not an insert into `index`."""
    line_schema = f"insert struct<index string, id bigint, doc struct<{doc_schema}>>"
    lines_df = spark.read.text(path).toDF("line").filter("trim(line) != ''")
    parsed_df = with_column_evaluated_once(
        lines_df,
        "insert",
        F.from_json("line", line_schema, {"mode": "FAILFAST"})["insert"],
    )
    is_insert = f"insert.index = {literal(index)} AND insert.id IS NOT NULL AND insert.doc IS NOT NULL"
    error_message = literal(f"a line is no insert of a document into {index}")
    columns = [
        (
            F.expr(json_at("line", "insert", "doc", name))
            if name in embedded
            else F.col("insert.doc")[name]
        ).alias(name)
        for name in StructType.fromDDL(doc_schema).names
    ]
    return parsed_df.select(
        F.expr(f"if({is_insert}, insert.id, raise_error({error_message})) AS id"),
        *columns,
    )
