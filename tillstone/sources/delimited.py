"""CSV and TSV readers and writers that round-trip rows losslessly.

Spark's defaults are lossy: they trim whitespace, escape quotes with a backslash, rewrite line breaks in
fields and read empty strings as null. Here quotes are doubled, null is an unquoted empty field and an
empty string is a quoted empty field, which is also what most databases expect.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstone.sources.store import Release

# Multiline CSV is not splittable, so cap the rows per file to limit the work of each read task.
ROWS_PER_FILE = 250_000

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write UTF-8 files, each with a header, to a folder that does not exist yet."""
    df.write.options(**_DIALECT, sep=separator, maxRecordsPerFile=ROWS_PER_FILE).csv(
        path
    )


def read_csv(
    spark: SparkSession, path: str, schema: str | StructType, separator: str = ","
) -> DataFrame:
    """Read files whose header matches the schema's columns in order. Fail on malformed records."""
    # Spark reads an unquoted empty field as `nullValue`. A random sentinel never matches real data, so a
    # quoted empty field stays an empty string.
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    reader = spark.read.options(
        **_DIALECT,
        **strict_options,
        sep=separator,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
    )
    return reader.schema(schema).csv(path)


def read_csv_by_header(
    spark: SparkSession, path: str, schema: str, separator: str = ","
) -> DataFrame:
    """Like `read_csv`, but match columns by name, allowing reordered or extra columns."""
    declared_schema = StructType.fromDDL(schema)
    header_schema = (
        spark.read.options(**_DIALECT, sep=separator, multiLine=True).csv(path).schema
    )
    missing_columns = [
        name for name in declared_schema.names if name not in header_schema.names
    ]
    if missing_columns:
        raise ValueError(f"the header in {path} lacks {missing_columns}")
    file_fields = [
        declared_schema[field.name] if field.name in declared_schema.names else field
        for field in header_schema
    ]
    return read_csv(spark, path, StructType(file_fields), separator).select(
        declared_schema.names
    )


def publish_report(release: Release, name: str, df: DataFrame) -> DataFrame:
    """Write the TSV report `name`, and return the rows read back from its files."""
    folder = release.export_folder(name)
    write_csv(df, folder, "\t")
    return read_csv(release.spark, folder, df.schema, "\t")


def publish_summary(release: Release, name: str, df: DataFrame) -> DataFrame:
    """Like `publish_report`, but write a small result as a single file sorted by the first column."""
    return publish_report(
        release, name, df.repartition(1).sortWithinPartitions(df.columns[0])
    )
