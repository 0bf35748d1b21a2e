"""Test that archives are valid WARC files and that every page can be fetched through the index."""

import gzip
from base64 import b32encode
from hashlib import sha1

import pytest

from ledgerloom.llm.capture_index import url_key
from ledgerloom.llm.warc import archive_pages, write_archive
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, stored
from tests.support.compare import sort_rows, rows

PAGE_SCHEMA = "page_id long, url string, html string"
REPORT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)

# Synthetic pages, skewed toward one URL and one payload. Some values mimic WARC syntax.
PAGES = [
    *(
        (n, f"http://h{n % 7}.example.com/{n}", generate_text(n % 50, 30))
        for n in range(120)
    ),
    *((n, "https://busy.example.org/", "the same") for n in range(200, 260)),
    *(
        (n, "http://example.community/", text)
        for n, text in enumerate(EDGE_CASE_TEXTS, 300)
    ),
    (400, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (
        401,
        "http://example.com:8080/ü x\r\nWARC-Type: revisit",
        generate_text(1, 200_000),
    ),
    (
        401,
        "http://example.com:8080/ü x\r\nWARC-Type: revisit",
        generate_text(1, 200_000),
    ),
    (None, "not a url", "the same"),
]


def reference_report(pages):
    max_page_ids = {}
    for page_id, _, html in pages:
        max_page_ids[html or ""] = max(page_id or 0, max_page_ids.get(html or "", 0))
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = max_page_ids[html or ""]
        record_fields = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        yield page_id, len(payload), b32encode(
            sha1(payload).digest()
        ).decode(), *record_fields


def read_record_headers(folder):
    """Yield each record's headers, reading the files sequentially without the index."""
    for path in folder.glob("warc/*.warc.gz"):
        with gzip.open(path) as file:
            while version := file.readline():
                lines = (line.decode()[:-2] for line in iter(file.readline, b"\r\n"))
                headers = dict(line.split(": ", 1) for line in lines)
                file.read(int(headers["Content-Length"]))
                assert (version, file.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                yield headers


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("web") / "an archive"


@pytest.fixture(scope="module")
def pages(spread_spark):
    return spread_spark.createDataFrame(PAGES, PAGE_SCHEMA).selectExpr(
        "*", "1 AS key", "2 AS payload"
    )


@pytest.fixture(scope="module")
def archive(pages, folder):
    return write_archive(pages, str(folder), file_bytes=9000, block_captures=8)


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "https://me@WWW.Example.com:443/A/b?z=1&a=2#top": "com,example)/a/b?a=2&z=1",
        "http://example.com": "com,example)/",
        "m.example.com:81?q": "com,example,m:81)/?q",
        None: ")/",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(rows(urls_df.select("url", url_key("url")))) == expected


def test_all_pages_round_trip(archive, pages):
    records_df = archive.with_payloads(archive.fetch(pages))
    actual = rows(records_df, *REPORT_COLUMNS, "payload")
    assert [row[:-1] for row in actual] == sort_rows(reference_report(PAGES))
    assert {row[0]: row[-1] for row in actual} == {
        n: (html or "").encode() for n, _, html in PAGES
    }


def test_warc_files_are_valid_without_index(archive, folder):
    records = list(read_record_headers(folder))
    warcinfo_records = [
        record for record in records if record["WARC-Type"] == "warcinfo"
    ]
    assert len(warcinfo_records) == len(list(folder.glob("warc/*"))) > 3
    assert len(records) - len(warcinfo_records) == len(PAGES)
    responses = {
        record["WARC-Record-ID"]: record
        for record in records
        if record["WARC-Type"] == "response"
    }
    for revisit in (record for record in records if record["WARC-Type"] == "revisit"):
        original = responses[revisit["WARC-Refers-To"]]
        assert original["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]


def test_fetches_by_url_and_by_domain(spark, archive):
    urls = [
        "https://www.H3.example.com/10#x",
        "h3.example.com/10",
        "busy.example.org",
        "a.a",
        "z.z",
    ]
    records_df = archive.fetch(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )
    assert rows(records_df, "page_id") == [(n,) for n in (10, *range(200, 260))]
    domains_df = spark.createDataFrame(
        [("example.com",), ("h1.example.com",)], "domain string"
    )
    assert rows(archive.fetch_domains(domains_df), "page_id") == [
        (n,) for n in (*range(120), 401, 401)
    ]


def test_write_fails_if_archive_exists(archive, pages, folder):
    with pytest.raises(FileExistsError):
        write_archive(pages, str(folder))


def test_small_payloads_are_not_deduplicated_and_corruption_is_detected(
    spark, tmp_path
):
    pages = spark.createDataFrame(
        [(n, "u", "abcd"[: 3 + n // 2]) for n in range(4)], PAGE_SCHEMA
    )
    archive = write_archive(pages, str(tmp_path), min_revisit_bytes=4)
    assert rows(archive.fetch(pages), "page_id", "refers_to") == [
        (0, None),
        (1, None),
        (2, 3),
        (3, None),
    ]
    # Deliberately corrupt the checksum of each file's last record.
    for path in tmp_path.glob("warc/*"):
        path.write_bytes(path.read_bytes()[:-8] + bytes(8))
    with pytest.raises(Exception, match="incorrect data check"):
        archive.fetch(pages).collect()


def test_empty_input_produces_empty_archive(spark, pages, tmp_path):
    assert (
        rows(
            write_archive(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path)).fetch(
                pages
            )
        )
        == []
    )


def test_sample_report_matches_reference(spark, sample):
    expected = reference_report(stored(sample, "pages", "page_id", "url", "html"))
    assert rows(archive_pages(spark, sample), *REPORT_COLUMNS) == sort_rows(expected)
