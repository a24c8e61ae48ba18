"""Write web pages as WARC archives that allow access to single records.

Pages are first written as WARC text under ordinary gzip compression, where one
stream spans the whole file and a reader must start at its beginning. The
normaliser inflates each such stream once, writes every record again as a gzip
member of its own, and keeps each member's offset in an index beside the
archive. Any record can then be read by inflating its member alone. Streams are
inflated piece by piece and archives are closed at a size in bytes, so long pages
need no more memory than short ones.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.joins import broadcast_if_small

RECORD_END = "\r\n\r\n"
RECORDS_A_FILE = 500

#: An archive is closed once its members reach this size.
ARCHIVE_BYTES = 32 << 20
#: Compressed bytes inflated at a time.
PIECE_BYTES = 1 << 16

#: Shorter payloads are stored in full each time; a reference would save nothing.
MIN_SHARED_BYTES = 1_000

_RECORD_ID = re.compile(rb"\r\nWARC-Record-ID: <urn:page:(.*?)>\r\n")
_GZIP = zlib.MAX_WBITS | 16

RECORD = "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"
_RECORD_ARROW = pa.schema([("page_id", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string())])


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line breaks in values become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def page_records(pages: DataFrame, page: str = "page_id", url: str = "url", html: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """One WARC record a page, as the text column ``record``.

    Of pages with equal payloads of ``MIN_SHARED_BYTES`` or more, that with the
    largest id is stored in full and the others refer to it. A null payload
    counts as empty. Rows that repeat the largest id are stored in full each.
    """
    rows = pages.select(F.col(page).alias("page"), F.col(url).cast("string").alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html")).withColumn("size", F.octet_length("html"))
    shared = rows.where(F.col("size") >= MIN_SHARED_BYTES).groupBy("digest").agg(F.max("page").alias("holder"), F.count(F.lit(1)).alias("copies"))
    shared = shared.where("copies > 1").drop("copies")
    rows = rows.join(broadcast_if_small(shared), "digest", "left")
    refers = F.col("holder").isNotNull() & ~F.col("page").eqNullSafe(F.col("holder"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(refers, "").otherwise(F.col("html")))
    head = F.concat(
        F.lit("WARC/1.0\r\n"),
        _header("WARC-Type", F.when(refers, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page").cast("string"), F.lit("")), F.lit(">"))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("WARC-Refers-To", F.when(refers, F.concat(F.lit("<urn:page:"), F.col("holder").cast("string"), F.lit(">")))),
        _header("WARC-Profile", F.when(refers, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
    )
    return rows.withColumn("block", block).select(F.concat(head, "block").alias("record"))


def write_streams(records: DataFrame, path: str, records_a_file: int = RECORDS_A_FILE) -> None:
    """Write records as files of one gzip stream each."""
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", records_a_file).text(path)


def inflate_pieces(stream: bytes | memoryview) -> Iterator[bytes]:
    """The content of a gzip stream, piece by piece."""
    inflater = zlib.decompressobj(_GZIP)
    for at in range(0, len(stream), PIECE_BYTES):
        yield inflater.decompress(stream[at : at + PIECE_BYTES])


def split_records(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """The records of an inflated archive, each with its end mark, found by their stated lengths."""
    waiting, end = bytearray(), None
    for piece in pieces:
        waiting += piece
        while True:
            if end is None:
                head = waiting.find(b"\r\n\r\n") + 4
                if head < 4:
                    break
                end = head + int(re.search(rb"\r\nContent-Length: (\d+)", waiting[:head])[1]) + len(RECORD_END)
            if len(waiting) < end:
                break
            yield bytes(waiting[:end])
            del waiting[:end]
            end = None
    if waiting:
        raise ValueError("the archive ends inside a record")


def gzip_member(data: bytes, level: int = 6) -> bytes:
    """A gzip member that ends in a zero byte.

    The last byte is the highest of the content's length, so it is zero below
    16 MiB; a longer record is followed by an empty member.
    """

    def pack(part: bytes) -> bytes:
        packer = zlib.compressobj(level, zlib.DEFLATED, _GZIP)
        return packer.compress(part) + packer.flush()

    member = pack(data)
    return member if member.endswith(b"\0") else member + pack(b"")


def normalise(spark: SparkSession, streams: str, path: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Rewrite whole-file gzip archives below ``streams`` as archives with one member a record.

    Below ``path``, ``kind=records/archive=NAME`` holds an archive and
    ``kind=index/archive=NAME`` its gzipped index: lines of a record's page id,
    offset and length. Each source file is inflated once, and becomes several
    archives if its members exceed ``archive_bytes``.
    """

    def archive(name: str, members: list[bytes], index: list[bytes]) -> pa.RecordBatch:
        # The text writer puts back the last byte of each, which is zero, as its line separator.
        data = [b"".join(members)[:-1], gzip_member(b"".join(index))[:-1]]
        return pa.RecordBatch.from_arrays([pa.array(["records", "index"]), pa.array([name] * 2), pa.array(data, pa.binary())], ["kind", "archive", "value"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                name, part = source.rsplit("/", 1)[-1].split(".")[0], 0
                members, index, at = [], [], 0
                for record in split_records(inflate_pieces(memoryview(content.as_buffer()))):
                    members.append(gzip_member(record))
                    index.append(b"%s\t%d\t%d\n" % (_RECORD_ID.search(record)[1], at, len(members[-1])))
                    at += len(members[-1])
                    if at >= archive_bytes:
                        yield archive(f"{name}-{part}", members, index)
                        members, index, at, part = [], [], 0, part + 1
                if members or not part:
                    yield archive(f"{name}-{part}", members or [gzip_member(b"")], index)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(streams).select("path", "content")
    archives = files.mapInArrow(run, "kind string, archive string, value binary")
    archives.withColumn("value", F.col("value").cast("string")).write.partitionBy("kind", "archive").option("lineSep", "\0").text(path)


def _parse(record: bytes) -> tuple[str | None, int, str, str, str | None]:
    """Page id, payload size, payload digest, record type and the id referred to."""

    def header(name: bytes, where: bytes) -> str | None:
        found = re.search(rb"\r\n" + name + rb": (.*?)\r\n", where)
        return found[1].decode() if found else None

    head, _, block = record.partition(b"\r\n\r\n")
    http, _, payload = block[: -len(RECORD_END)].partition(b"\r\n\r\n")
    head, http = head + b"\r\n", http + b"\r\n"
    page, refers = header(b"WARC-Record-ID", head), header(b"WARC-Refers-To", head)
    kind, digest, size = header(b"WARC-Type", head), header(b"WARC-Payload-Digest", head).removeprefix("sha1:"), int(header(b"Content-Length", http))
    if kind == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"the payload of {page} does not match its digest")
    return page[len("<urn:page:") : -1] or None, size, digest, kind, refers and refers[len("<urn:page:") : -1]


def _records_of(members: Iterable[bytes]) -> pa.RecordBatch:
    """What the records say, as a batch with the columns of ``RECORD``."""
    rows = [_parse(member) for member in members]
    return pa.RecordBatch.from_pylist([dict(zip(_RECORD_ARROW.names, row)) for row in rows], _RECORD_ARROW)


def _files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{path}/kind={kind}").select(F.col("archive").cast("string"), "content")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record below ``path``, in one pass over the archives and without a shuffle.

    Returns ``page_id`` and ``refers_to`` as text, ``payload_bytes``,
    ``payload_digest`` and ``record_type``. A stored payload that differs from
    its digest is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield _records_of(filter(None, inflate_members(memoryview(content.as_buffer()))))

    return _files(spark, path, "records").mapInArrow(run, RECORD)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """``archive``, ``page_id`` (as text), ``at`` and ``length`` of every record's member below ``path``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("archive").to_pylist(), batch.column("content")):
                lines = [line.rsplit(b"\t", 2) for line in zlib.decompress(content.as_py(), _GZIP).splitlines()]
                ids, starts, lengths = [page.decode() or None for page, _, _ in lines], [int(at) for _, at, _ in lines], [int(n) for _, _, n in lines]
                columns = [pa.array([archive] * len(lines), pa.string()), pa.array(ids, pa.string()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["archive", "page_id", "at", "length"])

    return _files(spark, path, "index").mapInArrow(run, "archive string, page_id string, at long, length long")


def find_records(spark: SparkSession, path: str, pages: DataFrame, page: str = "page_id") -> DataFrame:
    """The records of the wanted ``pages``, as ``read_archives`` gives them, found by the index.

    Only archives with a wanted record are kept, and only its member is inflated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, places in zip(batch.column("content"), batch.column("places").to_pylist()):
                archive = memoryview(content.as_buffer())
                yield _records_of(inflate_member(archive[p["at"] : p["at"] + p["length"]]) for p in places)

    wanted = pages.select(F.col(page).cast("string").alias("page_id")).distinct()
    places = read_index(spark, path).join(broadcast_if_small(wanted), "page_id", "left_semi")
    places = places.groupBy("archive").agg(F.collect_list(F.struct("at", "length")).alias("places"))
    places = broadcast_if_small(places, size=F.size("places") * 16 + 100)
    return _files(spark, path, "records").join(places, "archive").select("content", "places").mapInArrow(run, RECORD)


def inflate_members(archive: bytes | memoryview) -> Iterator[bytes]:
    """The content of each gzip member of an archive, in turn."""
    at = 0
    while at < len(archive):
        inflater, parts = zlib.decompressobj(_GZIP), []
        while not inflater.eof:
            piece = archive[at : at + PIECE_BYTES]
            if not len(piece):
                raise ValueError("the archive ends inside a member")
            parts.append(inflater.decompress(piece))
            at += len(piece) - len(inflater.unused_data)
        yield b"".join(parts)


def inflate_member(data: bytes | memoryview) -> bytes:
    """The content of the first gzip member in ``data``."""
    return zlib.decompressobj(_GZIP).decompress(data)
