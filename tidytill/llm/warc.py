"""Read and write crawled pages as WARC 1.1 archives (ISO 28500), indexed for random access.

The output directory contains ``archives`` and ``index`` (see ``capture_index``). Each record is a
separate gzip member, so it can be read by byte range. Identical payloads are deduplicated: one
page is stored as a response record and the others as revisit records that refer to it.
"""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.llm.capture_index import look_up, write_index
from tidytill.llm.storage import (
    CorruptFileError,
    RangeReader,
    task_file,
    resolve_new_output_dir,
)
from tidytill.llm.tasks import map_rows, deduplicate_by_key
from tidytill.operators.joins import lookup_join
from tidytill.runtime.filesystem import Location
from tidytill.runtime.parallelism import shuffle_partitions
from tidytill.runtime.workspace import stage

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_RANGE_COLUMNS = ("file", "offset", "length")
# Size of the archive splits used to group nearby records into one read task.
_SPLIT_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    block_entries: int = 1000,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    When pages share a payload of at least ``min_revisit_bytes``, the one with the largest id is
    stored as the response. Null HTML is written as an empty payload and a null URL as
    ``about:blank``. Payloads and URLs are never truncated. Rows are deduplicated by id, keeping
    the one with the greatest HTML and URL. Rows with a null id are dropped, extra columns are
    ignored, and empty input produces an empty index.
    """
    output_dir = resolve_new_output_dir(pages.sparkSession, path)
    crawl_id = uuid.uuid4()
    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records_df = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", ["html", "url"]
    ).select(
        F.col("page_id").cast("bigint"),
        _escape_target_uri(F.col("url")).alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    originals_df = (
        records_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("last"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .selectExpr("content", "last.page_id AS original", "last.url AS original_url")
    )
    records_df = lookup_join(records_df, originals_df, ["content"], "page_id").drop(
        "content"
    )

    def make_record_id(fragment: int | str) -> str:
        return f"<urn:uuid:{crawl_id}#{fragment}>"

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        if (first_row := next(rows, None)) is None:
            return
        with task_file(f"{output_dir}/archives", ".warc.gz") as (filename, file):
            info_headers = {
                "WARC-Filename": filename,
                "Content-Type": "application/warc-fields",
            }
            file.write(
                _serialize_record(
                    "warcinfo",
                    make_record_id(filename),
                    warc_date,
                    info_headers,
                    b"software: tidytill\r\n",
                )
            )
            for page_id, url, payload, original_id, original_url in chain(
                [first_row], rows
            ):
                headers = {
                    "WARC-Target-URI": url,
                    "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
                    "Content-Type": "application/http;msgtype=response",
                }
                record_type, block = (
                    "response",
                    _HTTP_HEADER_TEMPLATE % len(payload) + _BLANK_LINE,
                )
                if original_id in (None, page_id):
                    block += payload
                else:
                    record_type = "revisit"
                    headers |= {
                        "WARC-Profile": _REVISIT_PROFILE,
                        "WARC-Refers-To": make_record_id(original_id),
                        "WARC-Refers-To-Target-URI": original_url,
                        "WARC-Refers-To-Date": warc_date,
                    }
                record = _serialize_record(
                    record_type, make_record_id(page_id), warc_date, headers, block
                )
                yield url, page_id, filename, file.tell(), file.write(
                    record
                ), record_type == "revisit"

    schema = "url string, page_id long, file string, offset long, length long, revisit boolean"
    write_index(
        stage(map_rows(records_df, write_partition, schema), "captures"),
        f"{output_dir}/index",
        block_entries,
    )


def read_captures(requests_df: DataFrame, path: str) -> DataFrame:
    """Look up captures in the index by ``url`` and ``page_id``, and read them from the archives.

    A null id matches all captures of the URL, ignoring scheme and fragment. Unmatched requests
    return no rows, and a capture requested more than once is returned once. The output columns
    are ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest`` and ``payload``.
    Revisit records resolve to the original response's payload. A payload digest mismatch raises
    ``CorruptFileError``.
    """
    base_uri = Location(requests_df.sparkSession, path).uri
    lookup_keys_df = requests_df.select(
        _escape_target_uri(F.col("url")).alias("url"), "page_id"
    )
    entries_df = stage(
        look_up(lookup_keys_df, f"{base_uri}/index").distinct(), "entries"
    )

    def read_revisits(rows: Iterator[tuple]) -> Iterator[tuple]:
        with RangeReader(f"{base_uri}/archives") as reader:
            for byte_range in rows:
                headers, _ = _parse_record(reader.read(*byte_range))
                original_ref = (
                    _parse_page_id(headers["WARC-Refers-To"]),
                    headers["WARC-Refers-To-Target-URI"],
                )
                yield *_parse_record_identity(headers), *original_ref

    def read_payloads(rows: Iterator[tuple]) -> Iterator[tuple]:
        with RangeReader(f"{base_uri}/archives") as reader:
            for *byte_range, page_id, url, digest, refers_to in rows:
                headers, block = _parse_record(reader.read(*byte_range))
                payload = block.partition(_BLANK_LINE)[2]
                if refers_to is None:
                    page_id, url, digest = _parse_record_identity(headers)
                if digest != _digest(payload):
                    raise CorruptFileError(
                        f"The payload of page {page_id} has another digest"
                    )
                record_type = headers["WARC-Type"] if refers_to is None else "revisit"
                yield page_id, url, record_type, refers_to, digest, payload

    schema = (
        "page_id long, url string, digest string, refers_to long, original_url string"
    )
    revisit_ranges_df = _partition_reads(
        entries_df.filter("revisit").select(*_RANGE_COLUMNS), F.lit(0)
    )
    revisits_df = stage(map_rows(revisit_ranges_df, read_revisits, schema), "revisits")
    original_keys_df = revisits_df.selectExpr(
        "original_url AS url", "refers_to AS page_id"
    )
    originals_df = look_up(original_keys_df, f"{base_uri}/index").selectExpr(
        "page_id AS refers_to", *_RANGE_COLUMNS
    )
    reads_df = (
        lookup_join(revisits_df, originals_df, ["refers_to"], "page_id")
        .select(*_RANGE_COLUMNS, "page_id", "url", "digest", "refers_to")
        .unionByName(
            entries_df.filter("NOT revisit").select(*_RANGE_COLUMNS),
            allowMissingColumns=True,
        )
    )
    return map_rows(
        _partition_reads(reads_df, F.col("page_id")),
        read_payloads,
        "page_id long, url string, record_type string, refers_to long, payload_digest string, "
        "payload binary",
    )


def _escape_target_uri(url: Column) -> Column:
    """Percent-encode whitespace so the URL is safe in a header. Null becomes ``about:blank``."""
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(url, F.lit("about:blank"))


def _partition_reads(reads_df: DataFrame, salt: Column) -> DataFrame:
    """Repartition reads by archive split; ``salt`` avoids skew from many reads of one record."""
    split_index = F.floor(F.col("offset") / _SPLIT_BYTES)
    partitioned_df = reads_df.repartition(
        shuffle_partitions(reads_df.sparkSession), "file", split_index, salt
    )
    return partitioned_df.sortWithinPartitions("file", "offset")


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _serialize_record(
    record_type: str,
    record_id: str,
    warc_date: str,
    extra_headers: Mapping[str, str],
    block: bytes,
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": warc_date,
        **extra_headers,
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    ]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
    return gzip.compress(record, 3, mtime=0)


def _parse_record(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return headers, body[: int(headers["Content-Length"])]


def _parse_page_id(record_id: str) -> int:
    return int(record_id.rstrip(">").rpartition("#")[2])


def _parse_record_identity(headers: Mapping[str, str]) -> tuple[int, str, str]:
    """Return the page id, URL and payload digest from a record's headers."""
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    return _parse_page_id(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], digest
