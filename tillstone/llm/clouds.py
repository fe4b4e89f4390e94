"""Connect a cloud (a dense cluster of near-duplicate fingerprints) without pairwise comparisons.

Each cloud uses its centre as a pivot. Wherever two fingerprints differ, exactly one of them differs
from the centre. So if they are within Hamming distance `r`, flipping bits towards the centre brings
both to a common waypoint in at most `r` flips in total. The waypoint serves as a join key: the
fingerprint that reaches it in the fewest flips is within `r` of all that match there, so edges to
that fingerprint preserve connectivity.

A fingerprint close to the centre has few waypoints, so the work is linear in the size of the cloud.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.operators.joins import lookup_join
from tillstone.runtime.scratch import materialize
from tillstone.runtime.sizing import shuffle_partitions

_MAX_WAYPOINTS_PER_ROW = 2048
_ROWS_PER_BATCH = 64
_BIT_MASKS = np.int64(1) << np.arange(64)


def cloud_radius(max_distance: int) -> int:
    """Return the largest Hamming distance from the centre at which a member stays within the waypoint limit."""

    def count_waypoints(radius: int) -> int:
        return sum(math.comb(radius, steps) for steps in range(max_distance + 1))

    return max(
        radius
        for radius in range(65)
        if count_waypoints(radius) <= _MAX_WAYPOINTS_PER_ROW
    )


def compute_bucket_centres(bucketed_df: DataFrame) -> DataFrame:
    """Compute the `centre` of each `bucket` as the bitwise majority vote of its fingerprints."""
    bit_exprs = (
        f"if(avg(getbit(fingerprint, {bit})) > 0.5, shiftleft(1L, {bit}), 0L)"
        for bit in range(64)
    )
    return bucketed_df.groupBy("bucket").agg(
        F.expr(" | ".join(bit_exprs)).alias("centre")
    )


def find_edges_within_distance(members_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`one`, `other`) that transitively connect fingerprints of one `centre` within `max_distance`."""
    members_df = members_df.select("fingerprint", "centre").distinct()
    # In any matching pair, one side reaches the common waypoint in at most half of `max_distance` steps.
    nearest_df = _generate_waypoints(members_df, max_distance // 2).groupBy("point")
    nearest_df = materialize(
        nearest_df.agg(F.min(F.struct("steps", "fingerprint")).alias("nearest"))
    )
    candidates_df = lookup_join(
        _generate_waypoints(members_df, max_distance), nearest_df, "point"
    )
    matches_df = candidates_df.filter(
        f"steps + nearest.steps <= {max_distance} AND fingerprint != nearest.fingerprint"
    )
    return matches_df.selectExpr(
        "fingerprint AS one", "nearest.fingerprint AS other"
    ).distinct()


def _generate_waypoints(members_df: DataFrame, max_steps: int) -> DataFrame:
    # Each row fans out into many, so set the partition count explicitly instead of relying on the small input size.
    repartitioned_df = members_df.repartition(
        shuffle_partitions(members_df.sparkSession), "fingerprint"
    )
    waypoints_df = repartitioned_df.mapInArrow(
        partial(_expand_waypoint_batches, max_steps=max_steps),
        "fingerprint long, point long",
    )
    return waypoints_df.withColumn("steps", F.expr("bit_count(fingerprint ^ point)"))


def _expand_waypoint_batches(
    batches: Iterable[pa.RecordBatch], max_steps: int
) -> Iterator[pa.RecordBatch]:
    """Yield each fingerprint's waypoints. Bits are flipped in descending order to avoid duplicates."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            chunk = batch[start : start + _ROWS_PER_BATCH]
            fingerprints = points = chunk["fingerprint"].to_numpy()
            flippable = fingerprints ^ chunk["centre"].to_numpy()
            yield pa.record_batch([fingerprints, points], ["fingerprint", "point"])
            for _ in range(max_steps):
                rows, bits = np.nonzero(flippable[:, None] & _BIT_MASKS)
                fingerprints = fingerprints[rows]
                points = points[rows] ^ _BIT_MASKS[bits]
                flippable = flippable[rows] & (_BIT_MASKS[bits] - 1)
                yield pa.record_batch([fingerprints, points], ["fingerprint", "point"])
