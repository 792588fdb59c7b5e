"""Landing remote files listed in a manifest.

Each manifest row names a source ``url`` and the ``path`` (relative to the landing
folder) to land it at. The rows are spread over tasks; each task streams its bodies
to the landing folder under a temporary name and renames them when complete, so a
retried task never leaves a partial file. A fetch that fails - an HTTP error status,
a missing file, a refused connection - becomes a row with the error instead of
stopping the job. The record of what was landed is the returned table, stored once
at ``result_path`` so the fetches run exactly once.

URLs are opened with the standard library (``http``, ``https``, ``ftp`` and
``file``); the landing folder is any ``pyarrow.fs`` location.
"""

from __future__ import annotations

import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from edulake.sinks.layers import read_path, write_table
from edulake.sources.files import store_stream, unfinished_files

FETCH_SCHEMA = "url string, path string, bytes long, error string"
TIMEOUT_SECONDS = 120


def _land(url: str, landing: str, path: str, unfinished: str) -> int:
    with urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS) as response:
        status = getattr(response, "status", None)
        if status is not None and status >= 400:
            raise OSError(f"HTTP status {status}")
        return store_stream(response, f"{landing.rstrip('/')}/{path.lstrip('/')}", unfinished)


def _fetch(landing: str, unfinished: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            sizes, errors = [], []
            for url, path in zip(pdf["url"], pdf["path"]):
                if ".." in str(path).split("/"):
                    sizes.append(None)
                    errors.append("unsafe landing path")
                    continue
                try:
                    sizes.append(_land(url, landing, path, unfinished))
                    errors.append(None)
                except Exception as exc:
                    sizes.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"url": pdf["url"], "path": pdf["path"], "bytes": pd.Series(sizes, dtype="Int64"), "error": errors})

    return run


def fetch_manifest(manifest: DataFrame, landing_dir: str, result_path: str, partitions: int | None = None) -> DataFrame:
    """Land every ``(url, path)`` of ``manifest`` below ``landing_dir``; one result row per fetch."""
    spark = manifest.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with unfinished_files(landing_dir) as unfinished:
        fetched = manifest.select("url", "path").repartition(n, "url", "path").mapInPandas(_fetch(landing_dir, unfinished), FETCH_SCHEMA)
        write_table(fetched, result_path)
    return read_path(spark, result_path)
