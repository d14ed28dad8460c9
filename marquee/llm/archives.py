"""WARC archives: writing pages, and making monolithic gzip archives readable record by record.

Some tools compress a whole archive as one gzip stream, so that no record can be
read without inflating everything before it. The normaliser inflates such a
stream once, writes every record as a gzip member of its own, and notes each
member's place in a sidecar index; readers then fetch single records.

Tasks write files to a folder that all executors share, under names that depend
only on the task, and move them into place when complete: a task that runs
again leaves the same files.
"""

from __future__ import annotations

import base64
import hashlib
import json
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import by_text
from marquee.llm.row_keys import row_key, staying
from marquee.session import WorkTables
from marquee.sources.catalogue import Catalogue
from marquee.sources.files import filesystem

CHUNK = 1 << 18
#: A low gzip level: archives are written and read often, and higher ones take twice the time.
LEVEL = 2
#: Bytes of archive that one task reads records from.
READ_BYTES = 32 << 20
PAGE = "urn:page:"


class Placed:
    """A file written under a passing name and moved to ``path`` once it is complete."""

    def __init__(self, path: str):
        self.files, self.path = filesystem(path)
        self.passing = f"{self.path}.{uuid.uuid4().hex}"

    def __enter__(self) -> pa.NativeFile:
        self.out = self.files.open_output_stream(self.passing, compression=None)
        return self.out

    def __exit__(self, failed, *_) -> None:
        self.out.close()
        if failed is None:
            self.files.move(self.passing, self.path)


def record(page_id: int | None, url: str | None, digest: str, size: int, payload: bytes | None, refers_to: int | None) -> bytes:
    """A response record with its payload, or without one a revisit record of the page it refers to."""
    name = lambda i: f"<{PAGE}{'' if i is None else i}>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size + (payload or b"")
    fields = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": urllib.parse.quote(url or f"{PAGE}{page_id}", safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if payload is None:
        fields |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode() + block + b"\r\n\r\n"


class Inflated:
    """The inflated bytes of a gzip file of one or many members, read in order with little memory."""

    def __init__(self, raw):
        self.raw, self.held, self.inflate = raw, b"", zlib.decompressobj(31)

    def more(self) -> bool:
        data = self.inflate.unconsumed_tail or self.inflate.unused_data
        if self.inflate.eof:
            self.inflate = zlib.decompressobj(31)
        data = data or self.raw.read(CHUNK)
        if data:
            self.held += self.inflate.decompress(data, CHUNK)
        return bool(data)

    def line(self) -> bytes:
        while b"\n" not in self.held and self.more():
            pass
        line, end, self.held = self.held.partition(b"\n")
        return line + end

    def read(self, size: int) -> Iterator[bytes]:
        """``size`` bytes, in parts."""
        while size:
            if not self.held and not self.more():
                raise EOFError("the archive ends within a record")
            part, self.held = self.held[:size], self.held[size:]
            size -= len(part)
            yield part


def header(source: Inflated) -> tuple[bytes, dict[str, str]]:
    """The next record's header as bytes and as fields; empty at the end of the archive."""
    lines = [source.line()]
    while lines[-1] in (b"\r\n", b"\n"):
        lines = [source.line()]
    while lines[-1].strip():
        lines.append(source.line())
    fields = dict(x.decode().strip().split(": ", 1) for x in lines[1:-1])
    return b"".join(lines), {k.lower(): v for k, v in fields.items()}


def normalise(path: str, target: str) -> list[tuple[str, int, int]]:
    """Rewrite the archive at ``path`` with a gzip member per record.

    The sidecar ``target``.index has a JSON line per record: its id, offset and
    length. Returns (target, offset, length) for each. Records stream through, so
    neither an archive nor a record needs to fit in memory.
    """
    files, name = filesystem(path)
    index = []
    with files.open_input_stream(name, compression=None) as raw, Placed(target) as out, Placed(f"{target}.index") as sidecar:
        source = Inflated(raw)
        while (head := header(source))[0]:
            begin, pack = out.tell(), zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
            out.write(pack.compress(head[0]))
            for part in source.read(int(head[1]["content-length"])):
                out.write(pack.compress(part))
            out.write(pack.compress(b"\r\n\r\n") + pack.flush())
            index.append((target, begin, out.tell() - begin))
            sidecar.write(json.dumps({"id": head[1]["warc-record-id"], "offset": begin, "length": index[-1][2]}).encode() + b"\n")
    return index


def read_record(data: bytes) -> tuple[dict[str, str], int, str]:
    """A member's WARC fields, and the length and digest of its payload."""
    source = Inflated(pa.BufferReader(data))
    fields = header(source)[1]
    size, block = int(fields["content-length"]), b""
    parts = source.read(size)
    while b"\r\n\r\n" not in block:
        block += next(parts)
    http, _, start = block.partition(b"\r\n\r\n")
    stated = int(http.lower().partition(b"content-length:")[2].split()[0])
    digest, length = hashlib.sha1(start), len(start)
    for part in parts:
        digest.update(part)
        length += len(part)
    if fields["warc-type"] == "revisit":
        return fields, stated, fields["warc-payload-digest"].removeprefix("sha1:")
    return fields, length, base64.b32encode(digest.digest()).decode()


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) and return the archives' paths.

    The payload is the page in UTF-8, empty for NULL. Of equal payloads of at
    least ``revisit_bytes``, the page with the smallest id is a response and the
    others are revisits of it: also rows that repeat that page, and pages without
    an id. When no page of equal payloads has an id, one of them is the response.
    Each archive is one gzip stream.
    """
    work = WorkTables(pages.sparkSession)
    pages = pages.select(F.col("page_id").cast("bigint"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    digest, size = F.sha1("payload").alias("digest"), F.length("payload").alias("size")
    rows = work.save(pages.select(row_key(pages).alias("_row"), "page_id", "url", digest, size, F.monotonically_increasing_id().alias("place")))
    order = F.min(F.struct(F.col("page_id").isNull().alias("missing"), "page_id", "place")).alias("_first")
    groups = rows.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(order, F.count(F.lit(1)).alias("n"))
    first = work.save(groups.where(F.col("n") > 1).select("digest", F.col("_first.page_id").alias("refers_to"), "_first.place"))
    again = rows.join(first.withColumnRenamed("place", "_kept"), "digest").where(F.col("place") != F.col("_kept"))
    again = work.save(again.select("_row", "page_id", "url", "digest", "size", "refers_to"))
    # Revisits need no payload, so only responses are read from the pages again.
    less = again.groupBy("_row").agg(F.count(F.lit(1)).alias("less"))
    times = rows.groupBy("_row").agg(F.count(F.lit(1)).alias("rows")).join(less, "_row", "left")
    kept = staying(pages, times.select("_row", "rows", (F.col("rows") - F.coalesce("less", F.lit(0))).alias("stay")), work)
    kept = kept.select("page_id", "url", digest, size, "payload", F.lit(None).cast("bigint").alias("refers_to"))
    records = kept.union(again.select("page_id", "url", "digest", "size", F.lit(None).cast("binary"), "refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/whole-{TaskContext.get().partitionId():06d}.warc.gz"
        pack = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
        with Placed(path) as out:
            for batch in by_text(batches, "payload"):
                for row in batch.to_pylist():
                    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                    out.write(pack.compress(record(row["page_id"], row["url"], digest, row["size"], row["payload"], row["refers_to"])))
            out.write(pack.flush())
        yield pa.RecordBatch.from_pydict({"path": [path]})

    filesystem(folder)[0].create_dir(filesystem(folder)[1])
    return work.save(records.mapInArrow(write, "path string"))


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Normalise each archive of ``archives`` (path) and return the records' places (path, offset, length)."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                places = normalise(path, path.replace("whole-", "records-"))
                columns = zip(*places, strict=True) if places else ([], [], [])
                types = (pa.string(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["path", "offset", "length"])

    # A task per archive: the table of paths itself is tiny and would be read by one.
    return archives.repartition(max(archives.count(), 1)).mapInArrow(rewrite, "path string, offset long, length long")


def read_archives(places: DataFrame) -> DataFrame:
    """The records at ``places`` (path, offset, length): (page_id, payload_bytes, payload_digest, record_type, refers_to).

    Only the records asked for are read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda name: int(name) if (name := (name or "").removeprefix(f"<{PAGE}").removesuffix(">")) else None
        for batch in batches:
            rows, opened, archive = [], None, None
            for place in batch.to_pylist():
                if place["path"] != opened:
                    files, name = filesystem(place["path"])
                    opened, archive = place["path"], files.open_input_file(name)
                archive.seek(place["offset"])
                fields, size, digest = read_record(archive.read(place["length"]))
                rows.append((number(fields["warc-record-id"]), size, digest, fields["warc-type"], number(fields.get("warc-refers-to"))))
            columns = zip(*rows, strict=True) if rows else ([],) * 5
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    total = places.agg(F.sum("length")).first()[0] or 0
    places = places.repartitionByRange(total // READ_BYTES + 1, "path", "offset").sortWithinPartitions("path", "offset")
    return places.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, normalise the archives, and list the records read back from them."""
    work = WorkTables(spark)
    archives = write_archives(Catalogue(spark, root).raw("pages"), f"{work.folder}/archives")
    return read_archives(work.save(normalise_archives(archives)))
