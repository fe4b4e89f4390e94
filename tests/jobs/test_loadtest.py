"""Tests for the synthetic data generators and their reports. Expected values derive from the generator formulas."""

import math
from datetime import date

import pytest

from tests.support.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.support.tables import read_rows
from tillstone.plans import loadtest, search
from tillstone.plans.loadtest import sql
from tillstone.sources.store import Store
from tillstone.sources.tables import read_table


def test_generated_clickstream_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        loadtest.generate_clickstream(spark, data_dir),
        sql.SYNTHETIC_CLICKSTREAM,
        data_dir,
    )


def test_shop_tables_are_deterministic_and_match_source_schemas_and_counts(
    spark, data_dir, output
):
    report = collect_rows(loadtest.generate_shop_load_data(spark, data_dir, output))
    assert len(report) == 4
    for table, row_count, _ in report:
        assert row_count == len(read_rows(data_dir, table))
        assert (
            Store(spark, output).read(table).dtypes
            == read_table(spark, data_dir, table).dtypes
        )
    assert_rows_equal(loadtest.generate_shop_load_data(spark, data_dir), report)
