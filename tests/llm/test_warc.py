"""Test WARC archives and their index. All pages are synthetic and corruption is simulated."""

import gzip
import json
import re

import pytest
from pyspark.errors import PythonException

from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_random_text,
    run_corpus_sql,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from tidytill.llm import queries
from tidytill.llm.warc import read_captures, write_archives
from tidytill.sql_definitions import get_sql_definition

PAGES_SCHEMA = "page_id long, url string, html string"
HOT_URL = "https://www.hot.example/"
PAGES = [
    *(
        (n, f"http://h{n % 7}.example/{n}?q=é", f"<p>page {n % 40}</p>")
        for n in range(-5, 60)
    ),
    *((100 + n, HOT_URL, f"capture {n}") for n in range(30)),
    *((200 + n, text, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    (300, "http://a.example/\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (301, "http://long.example/" + "x" * 70_000, make_random_text(1, 300_000)),
]


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    crawl_dir = tmp_path_factory.mktemp("warc") / "a crawl"
    pages_df = make_df(
        spark, [*PAGES, PAGES[0], (None, HOT_URL, "no id")], PAGES_SCHEMA
    )
    write_archives(
        add_conflicting_columns(pages_df),
        str(crawl_dir),
        min_revisit_bytes=1,
        block_entries=8,
    )
    return crawl_dir


def test_pages_round_trip_and_duplicates_reference_last_capture(
    spark, crawl, cluster_scale
):
    last_id_by_html = {html: page_id for page_id, _, html in PAGES if html}
    captures_df = read_captures(make_df(spark, PAGES * 2, PAGES_SCHEMA), str(crawl))
    assert sorted(
        captures_df.select("page_id", "payload", "record_type", "refers_to").collect()
    ) == [
        (
            (page_id, (html or "").encode(), "response", None)
            if last_id_by_html.get(html, page_id) == page_id
            else (page_id, html.encode(), "revisit", last_id_by_html[html])
        )
        for page_id, _, html in PAGES
    ]


def test_url_lookup_returns_exactly_the_matching_captures(spark, crawl):
    lookup_keys = [
        (None, "http://WWW.HOT.example/#top"),
        (101, HOT_URL),
        (7, HOT_URL),
        (None, "x://zz/"),
    ]
    captures_df = read_captures(
        make_df(spark, lookup_keys, "page_id long, url string"), str(crawl)
    )
    assert sorted(captures_df.select("page_id", "url").collect()) == [
        (100 + n, HOT_URL) for n in range(30)
    ]


def test_archives_are_valid_warc_and_index_is_sorted(crawl):
    record_types = []
    for archive in (crawl / "archives").glob("*.warc.gz"):
        remaining = gzip.decompress(archive.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            length = int(re.search(rb"\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            record_types += re.findall(rb"\nWARC-Type: (\w+)", header)
            remaining = remaining[length + 4 :]
    assert (record_types.count(b"response"), record_types.count(b"revisit")) == (
        len(PAGES) - 25,
        25,
    )

    files = sorted((crawl / "index/blocks").glob("*.idx.gz"))
    lines = [
        json.loads(line)
        for path in files
        for line in gzip.decompress(path.read_bytes()).splitlines()
    ]
    entries = [line[:2] for line in lines if line[2].endswith(".warc.gz")]
    assert entries == sorted(entries) and ["example,hot,www)/", 100] in entries
    assert len(entries) == len(PAGES) > 4 * (len(lines) - len(entries))


def test_reads_only_requested_byte_range_and_detects_corruption(spark, tmp_path):
    pages_df = make_df(spark, PAGES[:3], PAGES_SCHEMA).coalesce(1)
    write_archives(pages_df, str(tmp_path / "crawl"))
    (archive,) = (tmp_path / "crawl/archives").glob("*.warc.gz")
    archive.write_bytes(archive.read_bytes()[:-20])
    assert (
        len(
            read_captures(
                pages_df.filter("page_id = -5"), str(tmp_path / "crawl")
            ).collect()
        )
        == 1
    )
    with pytest.raises(PythonException, match="CorruptFileError"):
        read_captures(pages_df, str(tmp_path / "crawl")).collect()


def test_empty_crawl_returns_no_captures_and_cannot_be_overwritten(spark, tmp_path):
    empty_df = make_df(spark, [], PAGES_SCHEMA)
    crawl_dir = str(tmp_path / "crawl")
    write_archives(empty_df, crawl_dir)
    assert read_captures(make_df(spark, PAGES[:3], PAGES_SCHEMA), crawl_dir).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(empty_df, crawl_dir)


def test_query_matches_sql_definition(spark, medium_tables):
    expected = run_corpus_sql(
        get_sql_definition(queries.archive_round_trip), medium_tables
    )
    assert_same_rows(
        collect_rows(queries.archive_round_trip(spark, medium_tables)), expected
    )
