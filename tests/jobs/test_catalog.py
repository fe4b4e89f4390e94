import json
import re

import pytest

from tests.support.awkward_rows import CHANGE_CASES, make_product
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_query_plan,
    collect_rows,
    find_table_scans,
)
from tests.support.plain_catalog import (
    validate_change,
    deduplicate_and_sort_changes,
    parse_json,
    replay_changes,
)
from tests.support.random_feed import generate_change_feed
from tests.support.tables import list_data_files, read_rows, stored_rows, write_tables
from tillstone.plans import catalog, search, upkeep
from tillstone.plans.catalog import sql
from tillstone.plans.catalog.exchange import load_bulk_lines, with_attributes
from tillstone.sources.store import Release, Store


def index_products_by_id(products_df) -> dict:
    """Return products keyed by id, with tags parsed so that comparisons ignore JSON formatting."""
    return {
        row.id: {**row.asDict(), "tags": parse_json(row.tags)}
        for row in products_df.collect()
    }


def test_csv_export_round_trip(spark, data_dir):
    assert_matches_sql(
        catalog.catalog_csv_export(spark, data_dir), sql.EXPORTED_PRODUCTS, data_dir
    )


def test_bulk_load_round_trip(spark, data_dir, output):
    loaded_df = catalog.bulk_load_catalog(spark, data_dir, output, batch_size=25)
    products = read_rows(data_dir, "products")
    assert index_products_by_id(loaded_df) == {
        row["id"]: {
            **row,
            "tags": parse_json(row["tags"]),
            "created_at": row["created_at"].replace(microsecond=0),
        }
        for row in products
    }
    batches = [
        file.read_bytes().splitlines()
        for file in list_data_files(Store(spark, output), "bulk_lines", "txt")
    ]
    assert max(map(len, batches)) == 25
    inserts = {
        record["id"]: record
        for record in (
            json.loads(line)["insert"] for batch in batches for line in batch
        )
    }
    assert (
        inserts[-2]["index"] == "products"
        and list(inserts[-2]["doc"]) == list(products[0])[1:]
    )
    assert (
        inserts[-2]["doc"]["tags"],
        inserts[-2]["doc"]["created_at"],
        inserts[-2]["doc"]["price"],
    ) == ({}, -2, 10)


# The second line of each file is corrupted on purpose.
@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (
            '{"insert": {"index": "products", "id": 2, "doc": {"title": "cut',
            "FAILED_READ_FILE|MALFORMED",
        ),
        (
            '{"insert": {"index": "products", "id": 2, "doc": {"in_stock": "yes"}}}',
            "FAILED_READ_FILE|MALFORMED",
        ),
        ('{"delete": {"index": "products", "id": 2}}', "no insert"),
        (
            '{"insert": {"index": "products", "id": 1, "doc": {"title": "again"}}}',
            "unique id",
        ),
    ],
    ids=["cut_off", "wrong_type", "other_action", "repeated_id"],
)
def test_bulk_load_fails_on_invalid_line(spark, tmp_path, output, line, complaint):
    (tmp_path / "lines.json").write_text(
        '{"insert": {"index": "products", "id": 1, "doc": {"title": "fine"}}}\n' + line
    )
    with pytest.raises(Exception, match=complaint), Release(spark, output) as release:
        load_bulk_lines(release, str(tmp_path / "lines.json"))
    assert Store(spark, output).names() == []


def test_attributes_backfill_uses_tags_or_default_and_is_idempotent(
    spark, data_dir, output
):
    report = {
        row.id: row
        for row in catalog.add_product_attributes(spark, data_dir, output).collect()
    }
    products = read_rows(data_dir, "products")
    store = Store(spark, output)
    for row in products:
        tags = parse_json(row["tags"])
        uses_default = not (isinstance(tags, dict) and tags)
        expected = {"warranty_months": 12} if uses_default else tags
        actual = report[row["id"]]
        assert (
            parse_json(actual.attributes),
            actual.attribute_keys,
            actual.defaulted,
        ) == (
            expected,
            sorted(expected),
            uses_default,
        )
    assert_rows_equal(
        [row.values() for row in stored_rows(store, "products")],
        [(*row.values(), report[row["id"]].attributes) for row in products],
    )
    retagged_df = store.read("products").selectExpr(
        "* EXCEPT (tags)", """'{"new": 1}' AS tags"""
    )
    assert_rows_equal(
        with_attributes(retagged_df).select("id", "attributes"),
        [row[:2] for row in report.values()],
    )


def test_rejected_changes_report_first_validation_failure(spark, data_dir, output):
    rejects = collect_rows(catalog.product_change_rejects(spark, data_dir, output))
    reasons = {row[0]: row[3] for row in rejects}
    assert [reasons.get(change["change_id"]) for change, _ in CHANGE_CASES] == [
        reason for _, reason in CHANGE_CASES
    ]
    validation_results = [
        (row["change_id"], row["op"], row["product_id"], validate_change(row)[0])
        for row in deduplicate_and_sort_changes(read_rows(data_dir, "product_changes"))
    ]
    assert_rows_equal(rejects, [row for row in validation_results if row[3]])
    store = Store(spark, output)
    assert sorted(row["change_id"] for row in stored_rows(store, "valid_changes")) == [
        row[0] for row in validation_results if not row[3]
    ]
    assert {
        row["change_id"]: row["doc"] for row in stored_rows(store, "rejected_changes")
    }[5] == "[]"


def test_merged_changes_match_sequential_replay(spark, data_dir, tmp_path, as_if_large):
    generated_products, generated_changes = generate_change_feed(seed=1)
    products = read_rows(data_dir, "products") + generated_products
    changes = read_rows(data_dir, "product_changes") + generated_changes
    merged_df = catalog.apply_product_changes(
        spark, write_tables(tmp_path, products=products, product_changes=changes)
    )
    assert index_products_by_id(merged_df) == {
        row["id"]: row for row in replay_changes(products, changes)
    }


def test_lookup_by_id_before_and_after_changes(spark, data_dir, output):
    def to_lookup_result(row: dict | None) -> tuple:
        return (
            (False, None, None, None)
            if row is None
            else (True, row["title"], row["price"], row["rating"])
        )

    products = read_rows(data_dir, "products")
    changes = read_rows(data_dir, "product_changes")
    before, after = (
        {row["id"]: row for row in rows}
        for rows in (products, replay_changes(products, changes))
    )
    lookup_ids = {change["product_id"] for change in changes} - {None}
    expected = [
        (key, *to_lookup_result(before.get(key)), *to_lookup_result(after.get(key)))
        for key in lookup_ids
    ]
    assert_rows_equal(catalog.lookup_products_by_id(spark, data_dir, output), expected)

    key = max(lookup_ids & set(after))
    fetched_df = upkeep.fetch_products(spark, output, ids=[key])
    [scan] = find_table_scans("products_by_id", get_query_plan(fetched_df))
    assert re.search(
        rf"PartitionFilters: .*bucket.*\nPushedFilters: .*EqualTo\(id,{key}\)", scan
    )
    assert_rows_equal(fetched_df.select("id", "title"), [(key, after[key]["title"])])


def test_category_predictions_are_accurate_and_deterministic(spark, samples):
    first_run, second_run = (
        sorted(
            catalog.learn_product_categories(spark, str(samples / "sf0.01")).collect()
        )
        for _ in range(2)
    )
    assert first_run == second_run and len(first_run) == len(
        read_rows(samples / "sf0.01", "products")
    )
    assert sum(row.agrees for row in first_run) / len(first_run) > 0.93
    assert all(
        0 <= row.confidence <= 1
        and row.agrees == (row.category == row.predicted_category)
        for row in first_run
    )


def test_category_prediction_has_no_label_leakage(spark, tmp_path):
    training_rows = [
        make_product(n, f"Optical Mouse M{n}", category="mice") for n in range(5)
    ]
    training_rows += [
        make_product(n, f"Braided Cable C{n}", category="cables") for n in range(5, 11)
    ]
    training_rows += [make_product(11, "", category="mice")]
    predictions = []
    for i, label in enumerate(("cables", "only its own")):
        input_dir = write_tables(
            tmp_path / str(i),
            products=[
                *training_rows,
                make_product(99, "Mouse with many unique words", category=label),
            ],
        )
        predictions.append(
            {
                row.id: row
                for row in catalog.learn_product_categories(spark, input_dir).collect()
            }
        )
    assert (
        predictions[0][99].predicted_category
        == predictions[1][99].predicted_category
        == "mice"
    )
    assert predictions[0][99].confidence == pytest.approx(predictions[1][99].confidence)
    assert predictions[0][11].predicted_category == "cables"


def test_classifier_handles_thousands_of_categories(spark, tmp_path):
    products = [
        make_product(n, f"kind{n // 2} aisle{n // 40}", category=f"c{n // 2}")
        for n in range(4002)
    ]
    predictions_df = catalog.learn_product_categories(
        spark, write_tables(tmp_path, products=products)
    )
    assert collect_rows(
        predictions_df.selectExpr(
            "count_if(agrees)", "count(DISTINCT predicted_category)"
        )
    ) == [(4002, 2001)]


def test_json_numbers_preserve_precision(spark, data_dir, tmp_path):
    numbers = [
        "1e400",
        "1e-400",
        "1234567" * 6 + "1",
        "12.0000000000000001e0",
        "1200E-2",
        "0.12e+2",
        "-12",
        "-0.0",
    ]
    template = '{"warranty_months": "x", "in": [N, "1: \\" 2"],\n"warranty_months": N}'
    tags = [template.replace("N", number) for number in numbers]
    products = [make_product(n, "Old", tags=text) for n, text in enumerate(tags)]
    base_change = read_rows(data_dir, "product_changes")[0]
    changes = [
        {
            **base_change,
            "change_id": n,
            "op": "replace",
            "product_id": n,
            "doc": f'{{"title": "New", "tags": {text}}}',
        }
        for n, text in enumerate(tags)
    ]
    input_dir = write_tables(tmp_path, products=products, product_changes=changes)
    result_dfs = [
        catalog.bulk_load_catalog(spark, input_dir).select("id", "tags"),
        catalog.apply_product_changes(spark, input_dir)
        .filter("title = 'New'")
        .select("id", "tags"),
        catalog.add_product_attributes(spark, input_dir).select("id", "attributes"),
    ]
    for result_df in result_dfs:
        assert [parse_json(text) for _, text in sorted(result_df.collect())] == list(
            map(parse_json, tags)
        )
    for fragment, expected_ids in {
        "12": {4, 5},
        "10e399": {0},
        "0": {7},
        numbers[3]: {3},
    }.items():
        matches_df = search.json_containment_search(
            spark, input_dir, fragment=f'{{"warranty_months": {fragment}}}'
        )
        assert {row.id for row in matches_df.collect()} == expected_ids
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
