"""Where corpus jobs keep intermediate tables and the archive files they write.

Everything lands below the cluster's shared folder, so a lost executor costs
only the tasks it was running and later stages read finished files.
"""

from __future__ import annotations

from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tidewater.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to a fresh shared folder and read back.

    Cuts the lineage, and gives the planner the table's measured size.
    """
    path = run_folder(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh shared folder for files that tasks write themselves."""
    return run_folder(spark, f"llm/{name}")


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(path)


def open_new_file(path: str) -> BinaryIO:
    """A binary output stream at ``path``, a local path or a URI; makes the folder."""
    filesystem, inner = _resolve(path)
    filesystem.create_dir(inner.rpartition("/")[0], recursive=True)
    return filesystem.open_output_stream(inner, compression=None)


def open_file(path: str) -> BinaryIO:
    """A seekable binary input file at ``path``, a local path or a URI."""
    filesystem, inner = _resolve(path)
    return filesystem.open_input_file(inner)


def delete_file(path: str) -> None:
    """Delete a file that the calling job has written itself."""
    filesystem, inner = _resolve(path)
    filesystem.delete_file(inner)
