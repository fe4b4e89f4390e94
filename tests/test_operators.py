import math
import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, get_query_plan, collect_rows
from tillstone.errors import IntegrityError
from tillstone.operators import components, quantiles, relational
from tillstone.operators.changes import delete_where, update_where
from tillstone.operators.constraints import (
    Check,
    ForeignKey,
    NotNull,
    Unique,
    enforce_constraints,
    violation_counts,
)
from tillstone.operators.joins import many_to_many_join, lookup_join
from tillstone.operators.numbering import with_dense_ids, with_running_total
from tillstone.operators.reconcile import verify_copies_match
from tillstone.operators.rollup import Rollup
from tillstone.search import analysis


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing of small shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half of the keys are 0 and a quarter are null."""
    return spark.range(2000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_with_hot_keys_matches_standard_join(
    spark, as_if_large, skewed, how
):
    lookup_df = spark.range(900).selectExpr("int(id DIV 2) AS key", "id AS value")
    assert_rows_equal(
        lookup_join(skewed, lookup_df, "key", how),
        collect_rows(skewed.join(lookup_df, "key", how)),
    )


def test_lookup_join_distributes_hot_key_across_partitions(
    spark, as_if_large, many_partitions, skewed
):
    joined_df = lookup_join(
        skewed, spark.range(2000).toDF("key").groupBy("key").count(), "key", "left"
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in joined_df.select(
            F.spark_partition_id(), "count"
        ).collect()
    )
    assert sum(partition_sizes.values()) == 2000 and max(partition_sizes.values()) < 750


def test_lookup_join_broadcasts_small_table_without_salting(spark, skewed):
    plan = get_query_plan(lookup_join(skewed, spark.range(10).toDF("key"), "key"))
    assert "BroadcastHashJoin" in plan and "salt" not in plan


def test_many_to_many_join_handles_hot_keys_on_both_sides(spark, as_if_large, skewed):
    right_df = spark.range(90).selectExpr(
        "CASE WHEN id < 30 THEN 0 WHEN id < 60 THEN 1 ELSE id END AS key", "id AS value"
    )
    assert_rows_equal(
        many_to_many_join(skewed, right_df, "key"),
        collect_rows(skewed.join(right_df, "key")),
    )


def test_dense_ids_and_running_totals_continue_across_partitions(
    spark, many_partitions
):
    df = spark.range(5000).selectExpr(
        "string(id * 7919 % 5000) AS name", "id % 5 AS size"
    )
    sorted_rows = sorted(collect_rows(df))
    assert_rows_equal(
        with_dense_ids(df, ["name"], "no"),
        [(dense_id, *row) for dense_id, row in enumerate(sorted_rows, 1)],
    )
    totals = accumulate(size for _, size in sorted_rows)
    assert_rows_equal(
        with_running_total(df, ["name"], "size", "total"),
        [(*row, total) for row, total in zip(sorted_rows, totals)],
    )


def test_exact_quantiles_use_floor_index(spark):
    probabilities = {"lowest": 0, "p29": 0.29, "p95": 0.95, "highest": 1}
    assert collect_rows(
        quantiles.exact_quantiles(spark.range(1, 101), "id", probabilities)
    ) == [(100, 50.5, 1, 30, 96, 100)]


def test_interpolated_quantile_splits_ranges_exceeding_task_limit(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "VALUES_PER_TASK", 20)
    rng = random.Random(5)
    groups = {
        "crowded": [1000 + rng.random() * 1e-7 for _ in range(500)] + [1001.0],
        "constant": [-2.5] * 300,
        "wide": [
            rng.choice((-1, 1)) * 10.0 ** rng.randint(-300, 300) for _ in range(200)
        ]
        + [0.0, -0.0, 5e-324],
        "single": [3.0],
    }
    df = spark.createDataFrame(
        [(name, value) for name, values in groups.items() for value in [*values, None]],
        "name string, x double",
    )
    expected = []
    for name, values in groups.items():
        sorted_values = sorted(values)
        position = 0.37 * (len(values) - 1)
        lower = sorted_values[math.floor(position)]
        upper = sorted_values[math.ceil(position)]
        expected.append(
            (
                name,
                len(values),
                pytest.approx(
                    lower + (upper - lower) * (position % 1), rel=1e-13, abs=0
                ),
            )
        )
    assert sorted(
        collect_rows(
            quantiles.interpolated_quantile(df, "x", 0.37, ["name"]).drop("mean")
        )
    ) == sorted(expected)


def test_exact_quantiles_handle_decimals_across_many_groups(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "VALUES_PER_TASK", 2)
    df = spark.range(3000).selectExpr(
        "id % 300 AS key", "CAST(9000000 + id * 0.01 AS decimal(22,2)) AS amount"
    )
    medians_df = quantiles.exact_quantiles(
        df, "amount", {"median": 0.5}, ["key"]
    ).select("key", "median")
    assert_rows_equal(
        medians_df, [(key, 9000000 + Decimal(1500 + key) / 100) for key in range(300)]
    )


def test_connected_components_are_labelled_by_min_node_id(spark):
    chain = [(n, n + 1) for n in range(400)]
    star = [(1000, 1000 + n) for n in range(300)]
    pairs = [(n * 1000, n * 1000 + 1) for n in range(2, 40)] * 2
    labels = collect_rows(
        components.connected_components(spark.createDataFrame(chain + star + pairs))
    )
    assert sorted(node for node, _ in labels) == sorted(
        {node for edge in chain + star + pairs for node in edge}
    )
    assert all(component == node // 1000 * 1000 for node, component in labels)
    assert len({component for _, component in labels}) == 40


def test_constraints_follow_sql_null_semantics(spark):
    child_values = "('1', '11', 1), ('11', '1', 9), ('11', '1', 9), (NULL, '', NULL), (NULL, '', 0)"
    tables = {
        "child": spark.sql(f"VALUES {child_values} AS t(a, b, parent_id)"),
        "parent": spark.sql("VALUES (0), (1), (1), (NULL) AS t(id)"),
    }
    expected_violations = {
        Unique("child", ("a", "b")): 2,
        NotNull("child", ("a", "b")): 2,
        NotNull("child", ("b",)): 0,
        Check("child", "parent_id > 0"): 1,
        ForeignKey("child", "parent_id", "parent", "id"): 2,
    }
    assert_rows_equal(
        violation_counts(tables, list(expected_violations)),
        [(rule.table, rule.name, count) for rule, count in expected_violations.items()],
    )
    with pytest.raises(IntegrityError, match="2 rows of parent break 'unique id'"):
        enforce_constraints(tables, [Unique("parent", ("id",))])


def test_update_uses_original_values_and_null_conditions_match_no_rows(spark):
    df = spark.sql(
        "VALUES (1, 2, true), (3, 3, true), (4, NULL, true), (5, 6, NULL) AS t(a, b, hit)"
    )
    swapped_df = update_where(df, F.col("hit"), {"a": F.col("b"), "b": F.col("a")})
    assert_rows_equal(
        swapped_df.drop("hit"),
        [(2, 1, True), (3, 3, False), (None, 4, True), (5, 6, False)],
    )
    assert_rows_equal(delete_where(df, F.col("hit")), [(5, 6, None)])


def test_repeat_rows_splits_large_counts_into_chunks(spark, monkeypatch):
    monkeypatch.setattr(relational, "COPIES_PER_TASK", 10)
    df = spark.sql(
        "VALUES ('none', 0), ('one', 1), ('even', 20), ('many', 95) AS t(name, copies)"
    )
    assert Counter(
        name for (name,) in relational.repeat_rows(df, "copies").collect()
    ) == {"one": 1, "even": 20, "many": 95}


def test_top_k_per_key_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 2, Partial" in get_query_plan(
        relational.top_k_per_key(skewed, ["key"], 2, "id")
    )


def test_same_totals_detects_sum_and_key_mismatches(spark):
    rollup = Rollup(("key",), {"n": "bigint"})
    partials_df = spark.sql("VALUES ('a', 1), ('a', 2), ('zero', 0) AS t(key, n)")
    totals_df = rollup.add_up(partials_df)
    assert rollup.same_totals(partials_df, totals_df)
    assert not rollup.same_totals(partials_df, totals_df.filter("key != 'zero'"))
    assert not rollup.same_totals(partials_df.filter("n != 1"), totals_df)


def test_verify_copies_match_rejects_empty_copy(spark):
    with pytest.raises(IntegrityError):
        verify_copies_match(["id"], {"source": spark.range(3), "copy": spark.range(0)})


def test_postings_are_independent_of_shared_stem_limit(spark, monkeypatch):
    monkeypatch.setattr(analysis, "SHARED_STEMS", 1)
    documents_df = spark.sql(
        "VALUES (1, 'Games games gaming', 'a hoping game') AS t(id, title, description)"
    )
    assert_rows_equal(
        analysis.postings(documents_df),
        [("game", 1, [1, 2, 3], [3]), ("hope", 1, [], [2])],
    )
