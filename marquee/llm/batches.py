"""Arrow batches cut to a bounded amount of text."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Bytes of text that a task works on at a time.
TEXT_BYTES = 4 << 20


def by_text(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of ``column``; a longer text comes alone."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        total = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(total, total[start] + size, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end
    release_memory()


def release_memory() -> None:
    """Give back what Arrow and the C library have set aside: a worker lives on between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs run inside send Python at most ``rows`` rows at a time, for rows of many megabytes each."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Texts cut at single spaces: where each text's words start (and the last one ends),
    each word's number, and the distinct words by number. NULL counts as empty."""
    words = pc.split_pattern(pc.fill_null(texts, ""), " ")
    coded = pc.list_flatten(words).dictionary_encode()
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)])
    return bounds, coded.indices.to_numpy(), coded.dictionary.to_pylist()
