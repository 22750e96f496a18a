"""Binary files that tasks write to and read from the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def open_folder(url: str):
    """The file system and path of a folder URL: local, HDFS, S3 or GCS."""
    from pyarrow import fs

    if "://" not in url and not url.startswith("file:"):
        return fs.LocalFileSystem(), url
    return fs.FileSystem.from_uri(url if "://" in url else url.replace("file:", "file://", 1))


def one_task_each(files: DataFrame, most: int = 10_000) -> DataFrame:
    """A table with a row per file, told apart by its first column, dealt evenly over as many tasks, up to a limit."""
    return files.repartitionByRange(max(1, min(files.count(), most)), files.columns[0])


def new_name(stem: str, suffix: str) -> str:
    """A file name no other attempt of the task uses, so that retries never share a file."""
    return f"{stem}-{uuid.uuid4().hex}{suffix}"
