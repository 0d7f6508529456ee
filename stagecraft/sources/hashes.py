"""Content hashes of files, and how tasks open files."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

CHUNK_BYTES = 1 << 20


def fs_and_path(uri: str):
    import pyarrow.fs as pafs

    if uri.startswith("file:"):
        # Spark writes local paths as ``file:/path``; names are not percent-encoded.
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(), os.path.abspath(uri)
    return pafs.FileSystem.from_uri(uri)


def open_input(uri: str):
    fs, path = fs_and_path(uri)
    return fs.open_input_file(path)


def file_md5(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """``path, md5``: content hashes computed on the executors, streaming each
    file in chunks (no size limit, nothing sent to the driver)."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path in batch["path"]:
                h = hashlib.md5()
                with open_input(path) as raw:
                    for chunk in iter(lambda: raw.read(CHUNK_BYTES), b""):
                        h.update(chunk)
                out.append((path, h.hexdigest()))
            yield pd.DataFrame(out, columns=["path", "md5"])

    n = partitions or max(1, files.sparkSession.sparkContext.defaultParallelism)
    return files.select("path").repartition(n, "path").mapInPandas(digest, "path string, md5 string")
