"""Write pages to WARC 1.1 files and read them back through a capture index.

Tasks write directly to the archive folder, one gzip member per record, so any record can be read by
its byte range. Each task attempt uses unique file names. Only files referenced by the index belong
to the archive: a failed task may leave an orphaned file behind.
"""

from __future__ import annotations

import zlib
from base64 import b32encode
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from hashlib import sha1
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    first,
    floor,
    sha2,
    struct,
    unhex,
    when,
)

from ledgerloom.defaults import RUN_TIME
from ledgerloom.llm import capture_index
from ledgerloom.llm.columns import null_to_empty
from ledgerloom.llm.tables import repartition_if_small, read_table
from ledgerloom.llm.task_files import Rows, create_file, map_rows, open_file
from ledgerloom.operators.joins import lookup, may_be_among, salted_lookup
from ledgerloom.sources.files import Location, OwnedDirectory
from ledgerloom.sources.scratch import get_checkpoint_dir, stage
from ledgerloom.sources.sizes import is_broadcastable

FILE_BYTES = 1 << 30

RECORD_FIELDS = (
    "page_id long, url string, record_type string, payload binary, payload_bytes long, "
    "payload_digest string, refers_to long, refers_to_url string"
)

# The standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_GZIP_LEVEL = 4
# Files are split into ranges of this size. Records in the same range are read by the same task.
_READ_RANGE_BYTES = 1 << 22


@dataclass(frozen=True)
class Archive:
    """A folder of WARC files and their index. Fetched records use the ``RECORD_FIELDS`` schema.

    A revisit has a null ``payload`` but reports the size and digest of the one it ``refers_to``.
    Returned URLs have spaces, control and non-ASCII characters percent-encoded. Reading a corrupt
    record raises an error.
    """

    folder: str

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Fetch the records matching any ``url`` after normalization, each exactly once."""
        return self._read(capture_index.find_urls(urls, f"{self.folder}/index"))

    def fetch_domains(self, domains: DataFrame) -> DataFrame:
        """Fetch the records on any ``domain`` or its subdomains, each exactly once."""
        return self._read(capture_index.find_domains(domains, f"{self.folder}/index"))

    def with_payloads(self, records: DataFrame) -> DataFrame:
        """Fill in the ``payload`` of each revisit record from its original response."""
        original_urls = records.select(col("refers_to_url").alias("url")).dropna()
        responses = self.fetch(original_urls).filter(col("record_type") == "response")
        payloads = responses.groupBy("payload_digest").agg(
            first("payload").alias("original")
        )
        joined = lookup(records, payloads, ["payload_digest"], "left")
        filled = joined.withColumn("payload", coalesce("payload", "original"))
        return filled.select(records.columns)

    def _read(self, captures: DataFrame) -> DataFrame:
        # Set the partition count explicitly: index rows are tiny and do not reflect the read cost.
        n_partitions = int(
            captures.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        range_id = floor(col("offset") / _READ_RANGE_BYTES)
        partitioned = captures.drop("key").repartition(n_partitions, "file", range_id)
        read_partition = partial(_read_records, folder=self.folder)
        return map_rows(
            partitioned.sortWithinPartitions("file", "offset"),
            read_partition,
            RECORD_FIELDS,
        )


def open_archive(spark: SparkSession, folder: str) -> Archive:
    """Open the archive in ``folder``, which must be accessible from every executor."""
    return Archive(str(Location(spark, folder)))


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = RUN_TIME,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    block_captures: int = capture_index.CAPTURES_PER_BLOCK,
) -> Archive:
    """Write one record per row of ``page_id``, ``url`` and ``html`` into a new archive.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID is stored as a response and the rest as revisits. Null HTML and URLs are treated as empty,
    and null IDs sort first. Ties on ID are broken by URL, and exact duplicate rows produce
    identical records. Pages are never truncated. Empty input produces an empty archive.
    """
    archive = open_archive(pages.sparkSession, folder)
    if (Location(pages.sparkSession, folder) / "index/shards").exists():
        raise FileExistsError(f"{folder} already holds an archive")
    page = struct(
        col("page_id").cast("long").alias("id"), null_to_empty("url").alias("url")
    )
    rows = pages.select(
        page.alias("page"), null_to_empty("html").cast("binary").alias("payload")
    )
    records = _with_originals(rows, min_revisit_bytes).select(
        capture_index.url_key("page.url").alias("key"),
        "page",
        "payload",
        when(col("original") != col("page"), col("original")).alias("original"),
    )
    timestamp = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    write_partition = partial(
        _write_files,
        folder=archive.folder,
        date=f"{timestamp:%Y-%m-%dT%H:%M:%SZ}",
        limit=file_bytes,
    )
    captures = stage(map_rows(records, write_partition, capture_index.CAPTURE_SCHEMA))
    capture_index.write_index(captures, f"{archive.folder}/index", block_captures)
    return archive


def archive_pages(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then fetch every URL and return the metadata of its records.

    Without ``output_dir``, the archive is written to a temporary folder in the shared checkpoint
    directory and deleted when the application exits.
    """
    if output_dir is None:
        temp_dir = OwnedDirectory(
            spark, get_checkpoint_dir(spark), "ledgerloom-archive"
        )
        temp_dir.remove_at_exit()
        output_dir = str(temp_dir)
    pages = repartition_if_small(read_table(spark, source, "pages"), "page_id")
    records = write_archive(pages, output_dir).fetch(pages)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ``original`` page for each duplicate payload, avoiding a shuffle of other pages."""
    # Compare payloads by SHA-256, since the SHA-1 used by WARC is vulnerable to collision attacks.
    rows = pages.withColumn("content", unhex(sha2("payload", 256)))
    by_content = rows.filter(F.length("payload") >= min_bytes).groupBy("content")
    originals = by_content.agg(
        F.max("page").alias("original"), count("*").alias("copies")
    )
    duplicates = stage(originals.filter(col("copies") > 1).drop("copies"))
    if is_broadcastable(duplicates):
        return rows.join(broadcast(duplicates), "content", "left")
    is_candidate = may_be_among(duplicates, ["content"])
    joined = salted_lookup(rows.filter(is_candidate), duplicates, ["content"], "left")
    return joined.unionByName(rows.filter(~is_candidate), allowMissingColumns=True)


def _write_files(rows: Rows, folder: str, date: str, limit: int) -> Rows:
    for first_row in rows:
        file_id = uuid4()
        filename = f"{file_id.hex}.warc.gz"
        warcinfo_headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{file_id.urn}>",
            "WARC-Date": date,
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        with create_file(f"{folder}/warc/{filename}") as file:
            file.write(
                _build_gzip_member(
                    warcinfo_headers,
                    b"software: ledgerloom\r\nformat: WARC File Format 1.1\r\n",
                )
            )
            for row in chain([first_row], rows):
                record = _build_page_record(
                    row["page"], row["payload"], row["original"], date
                )
                offset, length = file.tell(), file.write(record)
                yield {
                    "key": row["key"],
                    "file": filename,
                    "offset": offset,
                    "length": length,
                }
                if offset + length >= limit:
                    break


def _build_page_record(
    page: dict, payload: bytes, original: dict | None, date: str
) -> bytes:
    digest = _digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": quote(original["url"], punctuation),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["id"],
        }
    return _build_gzip_member(
        headers,
        _encode_headers("HTTP/1.1 200 OK", http_headers)
        + (b"" if original else payload),
    )


def _read_records(captures: Rows, folder: str) -> Rows:
    for filename, file_captures in groupby(captures, itemgetter("file")):
        with open_file(f"{folder}/warc/{filename}") as file:
            for _, range_captures in groupby(
                file_captures, lambda capture: capture["offset"] // _READ_RANGE_BYTES
            ):
                for spans in _group_contiguous_ranges(range_captures):
                    start, end = spans[0].start, spans[-1].stop
                    data = file.read_at(end - start, start)
                    yield from (
                        _parse_record(data[span.start - start : span.stop - start])
                        for span in spans
                    )


def _group_contiguous_ranges(captures: Rows) -> list[list[range]]:
    """Group the captures' contiguous byte ranges so that each group needs only one read."""
    groups: list[list[range]] = []
    for capture in captures:
        if not groups or groups[-1][-1].stop != capture["offset"]:
            groups.append([])
        groups[-1].append(
            range(capture["offset"], capture["offset"] + capture["length"])
        )
    return groups


def _parse_record(gzip_member: bytes) -> dict:
    headers, body = _split_headers_and_body(zlib.decompress(gzip_member, _GZIP_WBITS))
    http_headers, payload = _split_headers_and_body(
        body[: int(headers["Content-Length"])]
    )
    size = int(http_headers["Content-Length"])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and (len(payload), _digest(payload)) != (size, digest):
        raise ValueError(
            f"the payload of record {headers['WARC-Record-ID']} is damaged"
        )
    page_id, refers_to = (
        headers.get(f"WARC-{prefix}Page-ID") for prefix in ("", "Refers-To-")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "payload": payload if is_response else None,
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": refers_to and int(refers_to),
        "refers_to_url": headers.get("WARC-Refers-To-Target-URI"),
    }


def _build_gzip_member(headers: dict, block: bytes) -> bytes:
    record = (
        _encode_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_WBITS)


def _encode_headers(first_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]),
        body,
    )


def _digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _record_id(page: dict, digest: str, date: str) -> str:
    record_uuid = uuid5(NAMESPACE_URL, f"{page['url']} {page['id']} {digest} {date}")
    return f"<{record_uuid.urn}>"
