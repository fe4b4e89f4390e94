"""DataFrame helpers shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.functions.hashing import uniform

# Size of the broadcast bitmap in 64-bit words. It still filters out most rows when it holds ten million hashes.
_BITMAP_WORDS = 2**20


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def digest_128(*columns: Column | str) -> list[Column]:
    """Return a 128-bit hash as two longs, `digest` and `digest_2`. A 64-bit hash collides over billions of values."""
    return [
        F.xxhash64(*columns).alias("digest"),
        F.xxhash64(F.lit(1), *columns).alias("digest_2"),
    ]


def pack_row(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack all input columns into a `row` struct so that their names cannot collide with intermediate columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def unpack_row(rows: DataFrame, **results: Column) -> DataFrame:
    """Reverse `pack_row` and add result columns. A result replaces any input column with the same name."""
    columns = [
        results.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *columns, *(column.alias(name) for name, column in results.items())
    )


def maybe_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key`, a long hash, is in `wanted`, without shuffling them. May return false positives."""
    return _join_with_bitmap(rows, wanted, key, "left_semi")


def surely_not_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows that `maybe_among` filters out."""
    return _join_with_bitmap(rows, wanted, key, "left_anti")


def _join_with_bitmap(
    rows: DataFrame, wanted: DataFrame, key: str, how: str
) -> DataFrame:
    word_index = f"pmod(shiftright({key}, 6), {_BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, int({key} & 63))"
    bitmap = wanted.groupBy(F.expr(word_index).alias("word_no")).agg(
        F.expr(f"bit_or({bit_mask}) AS bits")
    )
    return rows.join(
        F.broadcast(bitmap),
        F.expr(f"word_no = {word_index} AND (bits & {bit_mask}) != 0"),
        how,
    )


def bounded_sample(rows: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Sample at most `max_rows` rows by hashing their unique key, so the result is independent of partitioning."""
    sample_hash = uniform(seed, key)
    # Pre-filter so that the number of rows reaching the final sort and limit is independent of the table size.
    fraction = (2 * max_rows + 100) / max(rows.count(), 1)
    return rows.filter(sample_hash < fraction).orderBy(sample_hash, key).limit(max_rows)
