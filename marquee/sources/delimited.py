"""Delimited text in and out: landed tab-separated dumps and CSV exports.

Dumps are read with quoting off, so every field comes back byte for byte
(a leading double quote, the '\\N' placeholder, 'NA' and '007' stay as they are)
and only an empty field becomes NULL. Lines with the wrong number of fields
fail the read instead of being padded. Gzip is decompressed by the reader; a
gzip file cannot be split, so one task reads a large dump. :func:`read_gzip_dump`
has it only inflate the lines, which all tasks then parse.

CSV exports double embedded quotes and keep outer spaces, so values with
commas, quotes, newlines or outer spaces survive a write and read back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.sources.files import filesystem, tasks_can_open

#: Bytes of a gzipped dump's lines that are inflated, handed on and parsed at a time.
BLOCK = 1 << 20
#: The same in lines, for storage that only Spark's readers can open.
LINES_TOGETHER = 10_000
#: How blocks of lines are compressed between tasks.
SHUFFLE_CODEC = "zstd"
#: What a blank line may hold.
BLANK = bytes(range(0x21))

DUMP_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": "",
    "mode": "FAILFAST",
    # Every column is parsed even when few are read, so that ragged lines never pass, and
    # only a line feed ends a line: a carriage return belongs to its field.
    "columnPruning": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_dump(
    spark: SparkSession, path: str, schema: StructType | str | None = None, partitions: int | None = None
) -> DataFrame:
    """Read a gzipped (or plain) tab-separated dump with a header as text rows."""
    reader = spark.read.options(**DUMP_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return df.repartition(partitions) if partitions else df


def read_gzip_dump(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """The rows that :func:`read_dump` gives for one gzipped file, parsed by many tasks.

    Consecutive lines stay together, as neighbours compress well.
    """
    names = read_dump(spark, path).columns
    columns = ", ".join("`" + name.replace("`", "``") + "` string" for name in names)
    into = [partitions] if partitions else []
    if tasks_can_open(path):
        blocks = spark.range(1, numPartitions=1).mapInArrow(lambda _: compressed(inflated(path)), "number long, size long, lines binary")
        return blocks.repartition(*into, "number").select("size", "lines").mapInArrow(lambda found: parsed(found, names), columns)
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.monotonically_increasing_id().alias("line"))
    run = F.floor(F.col("line") / LINES_TOGETHER)
    dealt = lines.where("line > 0").repartition(*into, run)
    # The reader of delimited files skips blank lines too.
    rows = dealt.where(F.col("value").rlike(r"[^\x00-\x20]"))
    return rows.select(F.from_csv("value", columns, DUMP_OPTIONS | {"header": "false"}).alias("row")).select("row.*")


def inflated(path: str) -> Iterator[pa.RecordBatch]:
    """The lines after the first of a gzipped file, in numbered blocks of whole lines."""
    files, name = filesystem(path)
    number, held, header = 0, [], True
    with files.open_input_stream(name, compression="gzip", buffer_size=BLOCK) as source:
        while True:
            data = source.read(BLOCK)
            end = data.rfind(b"\n") + 1 if data else 0
            if data and not end:
                held.append(data)
                continue
            lines, held = b"".join([*held, data[:end]]), [data[end:]]
            if header:
                lines, header = lines.partition(b"\n")[2], False
            if lines:
                yield pa.RecordBatch.from_pydict({"number": pa.array([number]), "lines": pa.array([lines], pa.binary())})
                number += 1
            if not data:
                return


def compressed(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of lines on their way to other tasks: a whole block compresses much better than
    the small pieces in which Spark compresses what it shuffles."""
    for block in blocks:
        found = block["lines"].to_pylist()
        packed = [pa.compress(lines, SHUFFLE_CODEC, asbytes=True) for lines in found]
        yield pa.RecordBatch.from_pydict({"number": block["number"], "size": [len(lines) for lines in found], "lines": packed})


def parsed(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of :func:`compressed` blocks of lines, as :data:`DUMP_OPTIONS` has them read."""
    for batch in batches:
        for size, packed in zip(batch["size"], batch["lines"], strict=True):
            lines = pa.decompress(packed.as_py(), size.as_py(), SHUFFLE_CODEC, asbytes=True)
            yield pa.RecordBatch.from_arrays(cells(lines, len(names)), names=names)


def cells(lines: bytes, width: int) -> list[pa.Array]:
    """The ``width`` columns of tab-separated lines; an empty field is NULL, and blank lines don't count."""
    try:
        lines.decode()
    except UnicodeDecodeError:
        lines = lines.decode(errors="replace").encode()
    lines = lines if lines.endswith(b"\n") else lines + b"\n"
    data = np.frombuffer(lines, np.uint8)
    if data[0] <= 0x20 or (data[1:][data[:-1] == 0x0A] <= 0x20).any():
        lines = b"".join(line + b"\n" for line in lines.split(b"\n") if line.strip(BLANK))
        data = np.frombuffer(lines, np.uint8)
    separates = (data == 0x09) | (data == 0x0A)
    ends = np.flatnonzero(separates)
    last = np.flatnonzero(data[ends] == 0x0A)
    if not np.array_equal(last, np.arange(width - 1, len(ends), width)) or len(ends) % width:
        raise ValueError(f"malformed dump: a line doesn't have {width} fields")
    bounds = np.concatenate([[0], ends - np.arange(len(ends))]).astype(np.int32)
    filled = np.packbits(bounds[1:] > bounds[:-1], bitorder="little")
    fields = pa.StringArray.from_buffers(len(ends), pa.py_buffer(bounds), pa.py_buffer(data[~separates]), pa.py_buffer(filled))
    return [fields.take(pa.array(np.arange(column, len(ends), width))) for column in range(width)]


def write_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV part files with one header line each; replaces ``path``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, infer_types: bool = False) -> DataFrame:
    """Read CSV written by :func:`write_csv` (or any RFC 4180 CSV with a
    header), optionally inferring int, double or text per column."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("inferSchema", "true" if infer_types else "false")
        .csv(path)
    )
