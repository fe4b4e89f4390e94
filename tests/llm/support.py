"""Small synthetic corpora and reference implementations shared by several tests."""

import random
from collections.abc import Hashable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row bucket digest content slice count hits words blob rules tokens lines removed draw source_key "
    "size score copies target epoch n_lines fingerprint component_id cell node part number odd.name"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\v\f\r",
    "\x00",
    "one",
    "İ K ß ǅ 😀   \u0085",
    "a\r\nb\r\n",
]


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from the rows and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with an extra column for every potentially conflicting name."""
    return add_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def create_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return add_conflicting_columns(
        table(spark, rows, "vec_id long, embedding array<float>, label int")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("untouched") for name in CONFLICTING_COLUMN_NAMES}
    )


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate text of random words, each with one to four syllables."""
    syllables = "ka lo mi ren tus va ne dor phi su é ñu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def connected_component_ids(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_invalid_vectors(dimensions: int) -> list:
    """Return vectors that the operators skip: null, empty, all-zero, or with a null or non-finite component."""
    padding = [1.0] * (dimensions - 1)
    return [None, [], [0.0] * dimensions, [-0.0] * dimensions] + [
        [invalid_value, *padding] for invalid_value in (None, np.nan, -np.inf)
    ]


def as_stored(vector: np.ndarray) -> list[float]:
    """Round a vector to float32, the precision of an array<float> column."""
    return vector.astype(np.float32).tolist()


def dot_product(left: Sequence[float], right: Sequence[float]) -> float:
    total = 0.0
    for x, y in zip(left, right):
        total += x * y
    return total
