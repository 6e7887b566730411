"""Warehouses loaded once per session and input folder.

Every question reads the warehouse loaded from the feed in an input folder. The
first request loads it below the session's shared work folder; later requests in
the same session reuse the written tables instead of repeating the load.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hirelens.session import fresh_folder
from hirelens.sources import feed
from hirelens.warehouse import Warehouse, load_warehouse

_loaded: dict[tuple, Warehouse] = {}
_lock = threading.Lock()


def _feed_signature(spark: SparkSession, path: str) -> tuple:
    """What changes when the feed does; storage that only Spark can open is listed by Spark."""
    try:
        st = os.stat(path)
        return (st.st_size, st.st_mtime_ns)
    except OSError:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        return tuple(files.agg(F.count("path"), F.sum("length"), F.max("modificationTime")).first())


def warehouse_for(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse of the posting feed in ``data_dir``, loaded at most once per session."""
    path = feed.table_path(data_dir, feed.POSTINGS)
    key = (spark.sparkContext.applicationId, os.path.abspath(path) if "://" not in path else path,
           _feed_signature(spark, path))
    with _lock:
        wh = _loaded.get(key)
        if wh is None:
            wh = load_warehouse(spark, path, fresh_folder(spark, "warehouse"))
            _loaded[key] = wh
        return wh
