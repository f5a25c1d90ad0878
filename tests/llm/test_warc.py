import gzip
import hashlib
import io
import random
import tracemalloc
from base64 import b32encode

import pyarrow.parquet as pq
import pytest

from itemlake.llm import queries, warc
from itemlake.llm.warc_format import MAX_LINE_BYTES, read_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    pages,
    random_text,
    to_sorted_tuples,
    with_conflicting_columns,
)

# Synthetic page content that mimics the boundary between two WARC records.
EMBEDDED_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)


def sha1(data):
    return b32encode(hashlib.sha1(data).digest()).decode()


def records(pages_df, output_dir, **options):
    warc.write_archives(warc.page_chunks(pages_df, **options), str(output_dir))
    return warc.list_records(warc.read_chunks(pages_df.sparkSession, str(output_dir)))


def test_payloads_round_trip_across_chunk_sizes_with_incremental_digests(
    spark, tmp_path
):
    htmls = [
        *EDGE_CASE_TEXTS[1:],
        EMBEDDED_WARC_HEADER,
        "x" * 7000,
        random_text(1, 300_000),
    ]
    output_dir = str(tmp_path / "a folder é%20")
    chunks = warc.page_chunks(pages(spark, htmls).coalesce(1), chunk_bytes=1000)
    assert warc.write_archives(chunks, output_dir, archive_bytes=1000) > 2
    payloads = [b""] * len(htmls)
    for chunk in (
        warc.read_chunks(spark, output_dir, chunk_bytes=7000)
        .orderBy("chunk_no")
        .collect()
    ):
        payloads[chunk.page_id] += chunk.data
        payload_prefix = payloads[chunk.page_id]
        assert len(chunk.data) <= 7000 and (
            chunk.bytes_so_far,
            chunk.digest_so_far,
        ) == (len(payload_prefix), sha1(payload_prefix))
        assert chunk.is_last == (payload_prefix == htmls[chunk.page_id].encode())
    assert payloads == [html.encode() for html in htmls]


def test_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    urls = ["http://a.example/x y\r\nPage-ID: 77", None, "", "u", "u", "u", "u", "u"]
    pages_df = pages(
        spark,
        ["same", "same", "same", None, "", "own", "own", "same"],
        urls,
        [1, 9, 5, 2, 3, 4, 4, None],
    )
    records_df = records(with_conflicting_columns(pages_df), tmp_path / "out")
    columns = [
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "intact",
    ]
    assert to_sorted_tuples(records_df.select(columns)) == [
        (1, "revisit", 9, 4, sha1(b"same"), True),
        (2, "revisit", 3, 0, sha1(b""), True),
        (3, "response", None, 0, sha1(b""), True),
        (4, "response", None, 3, sha1(b"own"), True),
        (4, "response", None, 3, sha1(b"own"), True),
        (5, "revisit", 9, 4, sha1(b"same"), True),
        (9, "response", None, 4, sha1(b"same"), True),
        (None, "revisit", 9, 4, sha1(b"same"), True),
    ]
    assert (
        b"".join(
            gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.gz")
        ).count(b"same")
        == 1
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    records_df = records(
        pages(spark, ["ab", "ab", "abc", "abc"]), tmp_path / "out", min_revisit_bytes=3
    )
    assert to_sorted_tuples(
        records_df.filter("record_type = 'revisit'").select("page_id", "refers_to")
    ) == [(2, 3)]


def test_reads_third_party_archives(spark, tmp_path):
    # Synthetic records covering a folded header field, a digest mismatch, and a revisit whose response is missing.
    (tmp_path / "other.warc").write_bytes(
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <a>\r\nWARC-Target-URI: one\r\n two\r\n"
        b"WARC-Payload-Digest: sha1:WRONG\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <b>\r\nWARC-Refers-To: <c>\r\n"
        b"Content-Length: 0\r\n\r\n\r\n\r\n"
    )
    records_df = warc.list_records(warc.read_chunks(spark, str(tmp_path)))
    records_df = records_df.select("record_id", "url", "payload_bytes", "intact")
    assert to_sorted_tuples(records_df) == [
        ("<a>", "one two", 2, False),
        ("<b>", None, None, None),
    ]


def test_large_record_is_streamed_with_bounded_memory():
    size = 64 * 2**20
    archive = gzip.compress(
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % size + bytes(size), 1
    )
    tracemalloc.start()
    total_bytes = sum(
        len(chunk.data)
        for _, chunk in read_records(gzip.open(io.BytesIO(archive)), 2**16)
    )
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total_bytes == size and peak_memory < 2**21


@pytest.mark.parametrize(
    "damaged",
    [b"<html>", b"WARC/1.1\r\nWARC-Ty", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"],
)
def test_malformed_archive_raises_value_error(damaged):
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(damaged), 4))


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    assert records(pages(spark, []), tmp_path / "out").collect() == []
    with pytest.raises(FileExistsError):
        records(pages(spark, ["a"]), tmp_path / "out")


def test_report_includes_every_page(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    payloads = {row["page_id"]: row["html"].encode() for row in rows}
    expected = [(page_id, len(data), sha1(data)) for page_id, data in payloads.items()]
    report = queries.archived_pages(spark, sample_dir)
    assert to_sorted_tuples(
        report.select("page_id", "payload_bytes", "payload_digest")
    ) == to_sorted_tuples(expected)


def test_revisits_match_brute_force(spark, tmp_path):
    rng = random.Random(2)
    htmls = dict(
        zip(
            rng.sample(range(1000), 200), ("é" * rng.randint(0, 40) for _ in range(200))
        )
    )
    records_df = records(
        pages(spark, list(htmls.values()), ids=list(htmls)),
        tmp_path / "out",
        min_revisit_bytes=10,
    )
    for page_id, record_type, refers_to in records_df.select(
        "page_id", "record_type", "refers_to"
    ).collect():
        response_page_id = max(
            other_id for other_id, html in htmls.items() if html == htmls[page_id]
        )
        is_revisit = response_page_id != page_id and len(htmls[page_id]) >= 5
        assert (record_type, refers_to) == (
            ("revisit", response_page_id) if is_revisit else ("response", None)
        )
    assert records_df.count() == 200


def test_rejects_oversized_header_line():
    # Synthetic record with a header line that deliberately exceeds MAX_LINE_BYTES.
    record = (
        b"WARC/1.1\r\nContent-Length: 0\r\nNote: " + b"x" * MAX_LINE_BYTES + b"\r\n\r\n"
    )
    with pytest.raises(ValueError, match="header line"):
        list(read_records(io.BytesIO(record), 100))
