"""Locate and load pretrained tokenizer files."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import Broadcast
from pyspark.sql import SparkSession

from flawmill.sources.files import join_path, hadoop_path

# Far larger than any published vocabulary; guards against broadcasting a huge file from a wrong path.
MAX_FILE_BYTES = 256 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a file in ``folder``, defaulting to the local folder set in ``TOKENIZER_DIR``."""
    if folder is not None:
        return join_path(folder, name)
    if not (tokenizer_dir := os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "pass the folder of the tokenizer files, or name it in TOKENIZER_DIR"
        )
    return join_path(
        f"file://{tokenizer_dir}" if tokenizer_dir.startswith("/") else tokenizer_dir,
        name,
    )


def broadcast_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast the contents of a vocabulary file, so executors do not need access to its path."""
    file_system, location = hadoop_path(spark, path)
    if (size := file_system.getFileStatus(location).getLen()) > MAX_FILE_BYTES:
        raise ValueError(f"{path} has {size} bytes, too many for a vocabulary")
    stream = file_system.open(location)
    try:
        return spark.sparkContext.broadcast(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def make_cached_loader[T](
    spark: SparkSession, path: str, load: Callable[[bytes], T]
) -> Callable[[], T]:
    """Return a function that applies ``load`` to the file's contents, caching the result per worker across tasks."""
    content = broadcast_file(spark, path)
    cache = spark.sparkContext.broadcast([])

    def get_or_load() -> T:
        if not cache.value:
            cache.value.append(load(content.value))
        return cache.value[0]

    return get_or_load
