"""Test WARC round trips and compare the capture index with an in-memory sort. All pages are synthetic."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import datetime

from hypothesis import given
from hypothesis import strategies as st

from coilyard.functions.records import create_local_df
from coilyard.llm import capture_index, jobs, warc, warc_records
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, generate_text
from tests.support import collect_sorted_tuples, write_tables

WHEN = datetime(2024, 3, 31, 2, 30)
PAGES_SCHEMA = (
    "page_id long, url string, html string, captured_at timestamp_ntz, payload int"
)


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        "one",
        "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n",
        *["<p>hot</p>"] * 30,
        generate_text(1, 5000),
    ]
    pages = [
        {"page_id": 50 - 3 * i, "url": f"http://a.net/{i % 7}", "html": html}
        for i, html in enumerate(htmls)
    ]
    min_id_by_html = {page["html"] or "": page["page_id"] for page in pages}
    expected = []
    for page in reversed(pages):
        payload = (page["html"] or "").encode()
        original_id = min_id_by_html[page["html"] or ""]
        type_and_ref = (
            ("response", None)
            if original_id == page["page_id"]
            else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page["page_id"], len(payload), digest, *type_and_ref))
    result_df = jobs.archive_pages(
        spark, write_tables(tmp_path / "in", pages=pages), tmp_path / "out"
    )
    assert [row[:5] for row in collect_sorted_tuples(result_df)] == expected

    records = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "out/archives").glob("part-*")
    )
    assert (
        records.count(b"WARC/1.1\r\nWARC-Type: ") == len(pages)
        and records.count(b"<p>hot</p>") == 1
    )


def test_edge_case_and_large_pages_round_trip_by_offset(spark, tmp_path):
    large_html = "é" * (9 * 2**20)
    rows = [(1, "http://a.net/a b\r\nX: y", "hi", WHEN, 0)] * 2 + [
        (2, None, "hi", None, 0),
        (3, "u", large_html, WHEN, 0),
    ]
    warc.write_archives(
        create_local_df(spark, [*rows, (None, "u", "x", WHEN, 0)], PAGES_SCHEMA),
        str(tmp_path / "w"),
        3,
    )
    actual = collect_sorted(warc.read_archives(spark, str(tmp_path / "w")), "page_id")
    assert [
        (row.url, row.captured_at, row.record_type, row.is_intact) for row in actual
    ] == [
        ("http://a.net/a%20b%0D%0AX:%20y", WHEN, "response", True),
        ("about:blank", datetime(1970, 1, 1), "response", True),
        ("u", WHEN, "response", True),
    ]
    for row, html in zip(actual, ["hi", "hi", large_html]):
        member = (tmp_path / "w" / row.archive.rpartition("/")[2]).read_bytes()[
            row.offset : row.offset + row.length
        ]
        payload_matches = row.payload == html.encode() and gzip.decompress(
            member
        ).endswith(f"\r\n\r\n{html}\r\n\r\n".encode())
        assert payload_matches


def test_corrupt_records_do_not_affect_other_records():
    # Deliberately corrupt the second record, tamper with the third and truncate the last.
    members = [
        warc_records.encode_record(warc_records.Capture(i, "u", WHEN), b"payload")
        for i in range(5)
    ]
    members[1] = members[1][:40] + b"????" + members[1][44:]
    members[2] = gzip.compress(
        gzip.decompress(members[2]).replace(b"\npayload", b"\nchanged")
    )
    actual = [
        (record.page_id, record.is_intact)
        for record in warc_records.decode_archive(b"".join(members)[:-9])
    ]
    assert actual == [(0, True), (None, False), (2, False), (3, True), (None, False)]


def test_reads_uncompressed_third_party_archives(spark, tmp_path):
    def make_record(record_type: str, block: bytes, length: int | None = None) -> bytes:
        header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Date: 2024-03-31T02:30:00Z\r\nWARC-Target-URI: <http://a.net/>"
        return (
            f"{header}\r\nContent-Length: {length or len(block)}\r\n\r\n".encode()
            + block
            + b"\r\n\r\n"
        )

    # The second and third records deliberately declare an invalid Content-Length.
    nested = make_record("resource", b"inner")
    records = [
        make_record("resource", nested),
        make_record("request", b"abc", 10**30),
        make_record("request", b"", -4),
        nested,
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))
    actual = collect_sorted(warc.read_archives(spark, str(tmp_path)), "offset")
    assert [row.length for row in actual] == [len(record) for record in records]
    assert [
        (row.is_intact, row.url, row.captured_at, row.payload) for row in actual
    ] == [
        (True, "http://a.net/", WHEN, nested),
        *[(False, None, None, None)] * 2,
        (True, "http://a.net/", WHEN, b"inner"),
    ]


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=11))
def test_loser_tree_merge_matches_builtin_sort(runs):
    assert list(capture_index.loser_tree_merge(runs)) == sorted(
        item for run in runs for item in run
    )


def test_url_key_normalises_urls(spark):
    expected_keys = {
        "https://me@WWW.Example.org:443/A?b=2&a=1#x": "org,example)/a?a=1&b=2",
        "http://blog.example.org": "org,example,blog)/",
        "about:blank": "about:blank",
        None: "",
    }
    urls = create_local_df(spark, [(url,) for url in expected_keys], "url string")
    assert (
        dict(urls.select("url", capture_index.url_key("url")).collect())
        == expected_keys
    )


def test_capture_index_is_sorted_across_runs_and_ranges(spark, monkeypatch):
    monkeypatch.setattr(capture_index, "RANGE_CAPTURES", 40)
    rng = random.Random(4)
    urls = [
        None,
        "http://é.net/",
        *["http://hot.net/"] * 30,
        *(f"http://s{n}.net/" for n in range(40)),
    ]
    timestamps = [None, *(datetime(1969 + year, 1, 1) for year in range(9))]
    rows = [
        (
            rng.choice(urls),
            rng.choice(timestamps),
            rng.choice([None, 1, 2]),
            "file",
            offset,
            "old",
        )
        for offset in range(600)
    ]
    schema = "url string, captured_at timestamp_ntz, page_id long, archive string, offset long, position string"
    records = create_local_df(spark, rows + rows[:5], schema).repartition(7)
    index = collect_sorted(capture_index.index_captures(records), "position")

    sort_keys = [
        (row.url_key, row.captured_at or datetime.min, row.page_id or 0, row.offset)
        for row in index
    ]
    assert [row.position for row in index] == list(range(605)) and sort_keys == sorted(
        sort_keys
    )
    capture_counts = Counter()
    for row in index:
        assert row.capture_no == capture_counts[row.url_key]
        capture_counts[row.url_key] += 1
