"""Hash functions for shard routing, checksums and deterministic random numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's xxhash64 starts from seed 42 and uses each argument's hash as the seed of the next.
# This value hashes to 0 under seed 42, so the next argument is hashed with seed 0.
_ZERO_SEED = -365884300664092260


def routing_hash(*keys: Column | str) -> Column:
    """Return the signed XXH64 hash with seed 0. For a single bigint key, this matches any standard XXH64 client."""
    return F.xxhash64(F.lit(_ZERO_SEED), *keys)


def unsigned_mod(value: Column, divisor: int) -> Column:
    """Return `value` modulo `divisor`, treating `value` as an unsigned 64-bit integer."""
    high_bits = F.shiftrightunsigned(value, 1) % divisor
    return (high_bits * 2 + value.bitwiseAND(1)) % divisor


def shard_of(num_shards: int, *keys: Column | str) -> Column:
    """Return the shard number for a key, from 1 to `num_shards`."""
    return (unsigned_mod(routing_hash(*keys), num_shards) + 1).cast("int")


def row_hash(*columns: Column | str) -> Column:
    """Return a 64-bit row hash. Unlike plain xxhash64, it distinguishes ('a', null) from (null, 'a')."""
    return F.xxhash64(
        *(part for column in columns for part in (column, F.isnull(column)))
    )


def checksum(hashes: Column | str) -> Column:
    """Aggregate hashes into their sum modulo 2^64, or 0 for empty input.

    The result is independent of row order, and the checksum of partial checksums equals that of all their rows.
    """
    total = F.coalesce(F.sum(_to_column(hashes).cast("decimal(20,0)")), F.lit(0))
    return F.pmod(total, F.expr(f"{2**64}BD")).cast("decimal(20,0)")


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and columns, not on partitioning."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
