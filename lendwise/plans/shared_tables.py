"""Tables that several jobs of one application need, each written once.

They lie under the shared checkpoint folder.  Their key holds the state of the input files, so changed
input is never answered from an old table.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendwise.plans.store import file_system, path_exists
from lendwise.session import new_work_dir

_folders: dict[tuple, str] = {}
_locks: dict[tuple, threading.Lock] = {}


def input_version(spark: SparkSession, path: str) -> tuple:
    """Changes whenever the file or folder at ``path`` is rewritten."""
    fs, hpath = file_system(spark, path)
    content = fs.getContentSummary(hpath)
    return path, fs.getFileStatus(hpath).getModificationTime(), content.getLength(), content.getFileCount()


def written_once(spark: SparkSession, name: str, key: tuple, build: Callable[[], DataFrame]) -> DataFrame:
    """The Parquet table ``name`` for ``key``; the first caller writes what ``build`` returns."""
    key = (spark.sparkContext.applicationId, name, *key)
    # Callers wait for a table that they share, not for each other's.
    with _locks.setdefault(key, threading.Lock()):
        folder = _folders.get(key)
        if folder is None or not path_exists(spark, f"{folder}/_SUCCESS"):
            folder = new_work_dir(spark, name)
            build().write.parquet(folder)
            _folders[key] = folder
    return spark.read.parquet(folder)
