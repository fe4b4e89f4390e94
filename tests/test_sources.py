import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import read_rows, stored_rows, write_file
from tillstone.errors import ConcurrentReleaseError
from tillstone.runtime.scratch import materialize, new_scratch_folder, scratch_scope
from tillstone.runtime.threads import run_concurrently
from tillstone.sources.delimited import read_csv, read_csv_by_header, write_csv
from tillstone.sources.keyed import KeySet
from tillstone.sources.layout import Layout
from tillstone.sources.revisions import RecordTable
from tillstone.sources.store import Release, Store
from tillstone.sources.tables import split_into_blocks, read_table

PARITY_LAYOUT = Layout(("parity",), ("id",), {"parity": "int(id % 2)"})


def read_stored_ids(store: Store, table: str) -> list[int]:
    return sorted(row["id"] for row in stored_rows(store, table))


def test_release_publishes_atomically_with_snapshot_isolation(spark, output):
    with Release(spark, output) as first:
        first.replace("one", spark.range(2))
        first.replace("untouched", spark.range(1))
    old_snapshot = Store(spark, output)
    with Release(spark, output) as second:
        second.replace("one", second.read("one").selectExpr("id + 10 AS id"))
        second.append("other", spark.range(3))
        assert read_stored_ids(second, "other") == [0, 1, 2]
        assert Store(spark, output).names() == ["one", "untouched"]
    assert read_stored_ids(old_snapshot, "one") == [0, 1]
    latest_snapshot = Store(spark, output)
    assert [
        read_stored_ids(latest_snapshot, table) for table in latest_snapshot.names()
    ] == [[10, 11], [0, 1, 2], [0]]


def test_failed_write_publishes_nothing(spark, output):
    with pytest.raises(Exception, match="made-up failure"), Release(
        spark, output
    ) as release:
        release.replace("good", spark.range(2))
        release.replace(
            "bad",
            spark.range(1).selectExpr("int(raise_error('made-up failure')) AS id"),
        )
    assert Store(spark, output).names() == []


def test_concurrent_releases_publish_only_first_commit(spark, output):
    with pytest.raises(ConcurrentReleaseError), Release(spark, output) as slow_release:
        slow_release.notes["by"] = "slow"
        with Release(spark, output) as fast_release:
            fast_release.notes["by"] = "fast"
    assert Store(spark, output).notes == {"by": "fast"}


def test_table_lifecycle(spark, output):
    with Release(spark, output) as release:
        release.create("numbers", "id bigint", PARITY_LAYOUT)
        assert release.read("numbers").dtypes == [("id", "bigint"), ("parity", "int")]
        assert release.read("numbers").isEmpty()
        release.append("numbers", spark.range(0, 3), PARITY_LAYOUT)
        release.append("numbers", spark.range(2, 4), PARITY_LAYOUT)
        with pytest.raises(ValueError, match="numbers holds"):
            release.append(
                "numbers", spark.range(1).selectExpr("int(id) AS id"), PARITY_LAYOUT
            )
        release.create("clone", release.schema("numbers"))
    assert_rows_equal(release.read("numbers"), [(0, 0), (1, 1), (2, 0), (2, 0), (3, 1)])
    assert release.read("clone").dtypes == release.read("numbers").dtypes

    with Release(spark, output) as pruned:
        pruned.drop_partitions("numbers", "parity", lambda parity: parity == "1")
        pruned.drop("clone")
    assert (pruned.names(), read_stored_ids(pruned, "numbers")) == (
        ["numbers"],
        [0, 2, 2],
    )
    assert pruned.unused_folders() == sorted(
        set(release.folders("numbers")) - set(pruned.folders("numbers"))
    )
    assert read_stored_ids(release, "numbers") == [0, 1, 2, 2, 3]


def test_release_removes_only_its_own_retired_folders(spark, output):
    releases = []
    for start in (0, 10, 20):
        with Release(spark, output) as release:
            release.replace("numbers", spark.range(start, start + 2), PARITY_LAYOUT)
        releases.append(release)
    oldest, middle, latest = releases
    assert [
        release.remove_own_retired_folders() for release in (middle, middle, latest)
    ] == [2, 0, 0]
    assert [
        read_stored_ids(release, "numbers") for release in (oldest, middle, latest)
    ] == [[0, 1], [], [20, 21]]


@pytest.mark.parametrize("count", [0, 3, 500])
def test_fetch_returns_current_records_for_small_and_large_key_sets(
    spark, output, count
):
    table = RecordTable("squares", "id")
    with Release(spark, output) as release:
        table.rewrite(release, spark.range(400).selectExpr("id", "id * id AS square"))
    with Release(spark, output) as release:
        table.revise(
            release, spark.range(2), spark.range(1).selectExpr("id", "-1L AS square")
        )
    keys = KeySet(
        spark.range(count).selectExpr("explode(array(id, id, NULL)) AS wanted")
    )
    assert_rows_equal(
        table.fetch(release, keys),
        [(n, n * n or -1) for n in range(min(count, 400)) if n != 1],
    )


def test_read_fails_on_missing_partition(spark, output):
    with Release(spark, output) as release:
        release.replace("numbers", spark.range(4), PARITY_LAYOUT)
    manifest = json.loads(Path(output, "_releases/00000001.json").read_text())
    manifest["folders"]["numbers"][0] += "7"
    Path(output, "_releases/00000002.json").write_text(json.dumps(manifest))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Store(spark, output).read("numbers")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(
            master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert new_scratch_folder(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    ).startswith("hdfs:///shared/tillstone-app-1/")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_folder(make_cluster_session({}))


def test_scratch_scope_removes_only_its_own_scratch_tables(spark):
    def exists_on_disk(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    outer_df = materialize(spark.range(1))
    with scratch_scope(spark), Release(spark) as release:
        [scoped_df] = run_concurrently(spark, lambda: materialize(outer_df))
        release.replace("kept", scoped_df)
    assert (
        exists_on_disk(outer_df),
        exists_on_disk(scoped_df),
        exists_on_disk(release.read("kept")),
    ) == (True, False, True)


def test_csv_round_trip_preserves_nulls_and_special_characters(spark, output):
    values = [
        None,
        "",
        " ",
        "a\r\nb",
        "\r",
        "\n",
        '"',
        '""',
        "\\",
        'a\\"b',
        " x ",
        "\0",
        "#x",
        "\\N",
        "\t",
        "\ufeffx",
        "a,b",
        ' "a" ',
    ]
    df = spark.createDataFrame(
        [(value, value) for value in values], "first string, last string"
    )
    write_csv(df, output)
    assert_rows_equal(
        read_csv(spark, output, df.schema), [(value, value) for value in values]
    )


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("name,extra,id\nAnn,x,7\n")
    assert collect_rows(
        read_csv_by_header(spark, str(tmp_path), "id int, name string")
    ) == [(7, "Ann")]
    with pytest.raises(ValueError, match="lacks"):
        read_csv_by_header(spark, str(tmp_path), "id int, city string")


# The records are intentionally malformed.
@pytest.mark.parametrize("record", ["x,Ann", "1", "1,Ann,more", '1,"An"n"'])
def test_read_csv_fails_on_malformed_record(spark, tmp_path, record):
    (tmp_path / "rows.csv").write_text(f"id,name\n{record}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_csv(spark, str(tmp_path), "id int, name string").collect()


def test_split_into_blocks_covers_each_row_exactly_once(spark, data_dir, tmp_path):
    searches = read_rows(data_dir, "saved_searches")
    for file_index in range(7):
        write_file(
            tmp_path / "saved_searches.parquet" / f"{file_index}.parquet",
            "saved_searches",
            searches[file_index::7],
        )
    blocks = split_into_blocks(
        read_table(spark, str(tmp_path), "saved_searches"), 3, "id"
    )
    assert_rows_equal(
        [row for block in blocks for row in collect_rows(block)],
        [row.values() for row in searches],
    )
