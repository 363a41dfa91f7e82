"""Tests for WARC archives, using round trips and direct reads of the raw files. All pages are synthetic."""

import gzip
import re
import shutil
from hashlib import sha256

import pytest

from latebell.llm.queries import archived_pages
from latebell.llm.warc import (
    coalesce_ranges,
    index_archives,
    read_payloads,
    read_records,
    write_archives,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import assert_matches_sql, with_clashing_columns

PAGES = {
    -7: ("http://example.org/é", "é" * 50),
    1: ("http://example.org/a b\r\nWARC-Type: revisit", "é" * 50),
    2: (None, None),
    3: ("", "x" * 99),
    4: ("http://example.org/short", "x" * 99),
    5: ("http://example.org/trap", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"),
    6: ("http://example.org/long", "".join(map(str, range(700_000)))),
}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    crawl_dir = tmp_path_factory.mktemp("with space") / "crawl é"
    rows = [(page_id, *page) for page_id, page in PAGES.items()]
    df = spark.createDataFrame(
        [*rows, rows[0], (None, "u", "h")], "page_id BIGINT, url STRING, html STRING"
    )
    return crawl_dir, write_archives(
        with_clashing_columns(df),
        str(crawl_dir),
        "2024-05-01T00:00:00Z",
        file_bytes=600,
    )


def test_query_matches_sql_definition(spark, corpus_dir):
    assert_matches_sql(archived_pages, spark, corpus_dir)


def test_all_records_round_trip(archive):
    crawl_dir, index_df = archive
    urls = {
        1: "http://example.org/a%20b%0D%0AWARC-Type:%20revisit",
        2: "about:blank",
        3: "about:blank",
    }
    payloads = {page_id: (html or "").encode() for page_id, (_, html) in PAGES.items()}
    records = {
        page_id: ("response", None, payload) for page_id, payload in payloads.items()
    }
    records[1] = "revisit", -7, None
    expected = [
        (n, urls.get(n, PAGES[n][0]), sha256(payloads[n]).hexdigest(), *records[n])
        for n in PAGES
    ]
    assert_same_rows(read_records(index_df, str(crawl_dir)), expected)


def test_filtered_index_reads_only_matching_records(archive):
    crawl_dir, index_df = archive
    result_df = read_records(
        index_df.where("url LIKE '%short' OR url LIKE '%trap'"),
        str(crawl_dir),
        max_gap=0,
    )
    assert_same_rows(result_df.select("page_id"), [(4,), (5,)])


def test_files_contain_valid_records_with_contiguous_index_ranges(archive):
    crawl_dir, index_df = archive
    files = sorted((crawl_dir / "archives").iterdir())
    entries = index_df.orderBy("offset").collect()
    assert 1 < len(files) < len(entries)
    for file in files:
        content, end = file.read_bytes(), 0
        assert file.name == f"{sha256(content).hexdigest()[:32]}.warc.gz"
        for entry in (entry for entry in entries if entry.file == file.name):
            assert entry.offset == end
            end += entry.length
            header, _, block = gzip.decompress(content[entry.offset : end]).partition(
                b"\r\n\r\n"
            )
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and b"\r\nWARC-Date: 2024-05-01T00:00:00Z\r\n" in header
            )
            assert (
                block[int(re.search(rb"\r\nContent-Length: (\d+)", header)[1]) :]
                == b"\r\n\r\n"
            )
        assert end == len(content)


def test_revisit_resolves_payload_from_response_outside_filtered_index(archive):
    crawl_dir, index_df = archive
    result_df = read_payloads(
        with_clashing_columns(index_df.where("page_id IN (1, 2, 4)")), str(crawl_dir)
    )
    assert_same_rows(
        result_df.select("page_id", "payload"),
        [(1, "é".encode() * 50), (2, b""), (4, b"x" * 99)],
    )


def test_rebuilt_index_matches_original(spark, archive, tmp_path):
    crawl_dir, index_df = archive
    shutil.copytree(crawl_dir / "archives", tmp_path / "copy é/archives")
    assert_same_rows(index_archives(spark, str(tmp_path / "copy é")), index_df)


def build_raw_warc_record(headers: str, block: bytes) -> bytes:
    return (
        f"WARC/1.0\r\n{headers}\r\ncontent-length:{len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def write_crawl(crawl_dir, content: bytes) -> str:
    (crawl_dir / "archives").mkdir()
    (crawl_dir / "archives/crawl 1.warc.gz").write_bytes(content)
    return str(crawl_dir)


def test_indexes_and_reads_third_party_archives(spark, tmp_path):
    headers = "Content-Type: application/http\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Payload-Digest: sha1:AB"
    records = [
        build_raw_warc_record("warc-type: warcinfo", b"a\r\n\r\nb"),
        build_raw_warc_record(
            f"WARC-Type: response\r\nWARC-Target-URI:\r\n\thttp://a/\r\n{headers}",
            b"HTTP/2 200\r\n\r\n\xff",
        ),
        build_raw_warc_record(
            f"WARC-Type: revisit\r\nWARC-Target-URI: http://b/\r\n{headers}", b""
        ),
        build_raw_warc_record("WARC-Type: revisit\r\nWARC-Target-URI: http://c/", b""),
    ]
    path = write_crawl(tmp_path, b"".join(map(gzip.compress, records)))
    payloads = {
        None: b"a\r\n\r\nb",
        "http://a/": b"\xff",
        "http://b/": b"\xff",
        "http://c/": None,
    }
    assert_same_rows(
        read_payloads(index_archives(spark, path), path),
        [(None, *row) for row in payloads.items()],
    )


def test_empty_file_produces_empty_index(spark, tmp_path):
    assert index_archives(spark, write_crawl(tmp_path, b"")).isEmpty()


@pytest.mark.parametrize(
    ("records", "end", "complaint"), [(1, -3, "ends inside"), (2, None, "exactly one")]
)
def test_rejects_truncated_or_multi_record_gzip_member(
    spark, tmp_path, records, end, complaint
):
    # The corruption is synthetic.
    content = gzip.compress(
        build_raw_warc_record("WARC-Type: resource", b"a") * records
    )[:end]
    with pytest.raises(Exception, match=complaint):
        index_archives(spark, write_crawl(tmp_path, content))


def test_rejects_existing_output_directory(spark, archive):
    with pytest.raises(FileExistsError):
        write_archives(
            spark.createDataFrame([], "page_id BIGINT, url STRING, html STRING"),
            str(archive[0]),
        )


def test_coalesces_nearby_ranges_up_to_max_bytes():
    ranges = [(0, 10), (10, 20), (25, 30), (36, 40), (40, 80), (80, 90), (90, 500)]
    assert list(coalesce_ranges(ranges, max_gap=5, max_bytes=50)) == [
        ranges[:3],
        ranges[3:5],
        ranges[5:6],
        ranges[6:],
    ]
    assert list(coalesce_ranges([], 5, 50)) == []
