from datetime import date, datetime

import pytest

from tests.support.tables import stored_rows
from tillstone import cli
from tillstone.runtime.files import Folder
from tillstone.runtime.session import tune_shuffle_partitions
from tillstone.runtime.sizing import shuffle_partitions
from tillstone.sources.store import Store


def test_cli_options_match_job_parameters():
    parser = cli.build_parser()
    args = parser.parse_args(
        [
            "recent_metrics",
            "--data-dir",
            "tables",
            "--as-of",
            "2026-05-01T10:00",
            "--minutes",
            "5",
        ]
    )
    assert (args.data_dir, args.as_of, args.minutes) == (
        "tables",
        datetime(2026, 5, 1, 10),
        5,
    )
    args = parser.parse_args(
        ["compare_replicas", "--data-dir", "tables", "--copies", "east", "west"]
    )
    assert (args.output, args.source, args.copies) == (None, "r1", ["east", "west"])
    assert all(job_name in parser.format_help() for job_name in cli.JOBS)
    with pytest.raises(SystemExit):
        parser.parse_args(["top_products"])


@pytest.mark.parametrize(
    "command",
    [
        "monthly_region_sales --blocks 0",
        "stream_sales_rollup --batch-files 0",
        "stream_metric_windows --minutes 0",
        "load_user_dictionary --shards 0",
        "bulk_load_catalog --batch-size 0",
        "gauge_panel --step-seconds 0",
        "search_proximity --within 0",
    ],
)
def test_rejects_option_below_minimum(spark, data_dir, command):
    with pytest.raises(ValueError, match="at least"):
        cli.main([*command.split(), "--data-dir", data_dir])


def test_shuffle_partitions_derive_from_input_size_unless_configured(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(Folder, "total_bytes", lambda folder: 2**40)
    session = spark.newSession()
    tune_shuffle_partitions(session, data_dir)
    assert shuffle_partitions(session) == shuffle_partitions(spark)
    session.conf.unset("spark.sql.shuffle.partitions")
    tune_shuffle_partitions(session, data_dir)
    assert shuffle_partitions(session) == 8192


def test_warehouse_load_and_maintenance_commands(
    spark, data_dir, output, tmp_path, capsys
):
    cli.main(
        [
            "load_sales_warehouse",
            "--data-dir",
            data_dir,
            "--output",
            output,
            "--save-to",
            str(tmp_path / "report"),
        ]
    )
    assert (tmp_path / "report" / "_SUCCESS").exists()
    cli.main(["expire_table", "--output", output, "--as-of", "2026-07-15"])
    cli.main(["compact_table", "--output", output, "--table", "recent"])
    assert min(
        row["order_date"] for row in stored_rows(Store(spark, output), "recent")
    ) > date(2026, 4, 16)
    cli.main(["list_unused_folders", "--output", output])
    assert "/sales_month=2026-03-01" not in "".join(
        Store(spark, output).folders("recent")
    )
    assert "/recent/load=" in capsys.readouterr().out
