"""Helpers for reading and writing Parquet test tables without Spark."""

import os
from pathlib import Path

import pyarrow
import pyarrow.parquet


def read_rows(data_dir, table: str) -> list[dict]:
    return pyarrow.parquet.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def write_file(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the schema of the given sample table. Missing columns are written as null."""
    schema = pyarrow.parquet.read_schema(
        Path(os.environ["TEST_DATA_DIR"], "sf0.001", f"{table}.parquet")
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(pyarrow.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table to `data_dir` as Parquet and return the directory path."""
    for table, rows in tables.items():
        write_file(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def list_data_files(store, table: str, suffix: str = "parquet") -> list[Path]:
    """Return the sorted data file paths of a stored table or export."""
    folders = [Path(folder.removeprefix("file:")) for folder in store.folders(table)]
    return sorted(file for folder in folders for file in folder.glob(f"*.{suffix}"))


def stored_rows(store, table: str) -> list[dict]:
    """Read all rows from a stored table's data files. Partition columns are not included."""
    return [
        row
        for file in list_data_files(store, table)
        for row in pyarrow.parquet.ParquetFile(file).read().to_pylist()
    ]


def assert_files_sorted(store, table: str, sort_key) -> None:
    for file in list_data_files(store, table):
        keys = [
            sort_key(row)
            for row in pyarrow.parquet.ParquetFile(file).read().to_pylist()
        ]
        assert keys == sorted(keys), file
