"""Tests for WARC write/read round trips and the sort order of the capture index."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from minespark.llm import jobs, warc
from minespark.llm.capture_index import build_capture_index, merge_runs, url_key
from minespark.sources.tables import create_small_dataframe
from tests.llm import samples
from tests.support import assert_same_rows

NOON = datetime(2024, 2, 29, 12, tzinfo=UTC)
# Synthetic pages that mimic WARC headers and record delimiters.
PAGES = [
    (1, "https://example.com/a", "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (2, "https://example.com/\r\nWARC-Type: revisit", "same"),
    (3, None, "same"),
    (4, "", None),
    (5, "https://example.com/ü", ""),
    (6, "https://example.com/long", samples.prose(1, 900_000)),
]


def create_pages_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    )


def test_every_page_is_archived_as_response_or_revisit(
    spark, data_dir, tmp_path, either_route
):
    rows = [
        *PAGES,
        PAGES[1],
        PAGES[2],
        (None, "x", "same"),
        *((-n, "hot", "same") for n in range(40)),
    ]
    rows += [
        (page_id + 10, *rest)
        for page_id, *rest in samples.read_rows(
            data_dir, "pages", "page_id", "url", "html"
        )
    ]
    max_id_by_html = {
        html or "": page_id
        for page_id, _, html in sorted(rows, key=lambda row: row[0] or 0)
    }
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = max_id_by_html[html or ""]
        type_and_ref = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    actual = jobs.archived_pages(
        spark, samples.write(tmp_path, "pages", rows)
    ).collect()
    assert_same_rows([row[:5] for row in actual], expected)
    assert sorted(row.position for row in actual) == list(range(len(rows)))


def test_records_round_trip_and_are_readable_by_offset(spark, tmp_path):
    archive_dir = str(tmp_path / "an archive 100%")
    pages_df = samples.with_conflicting_columns(
        create_pages_df(spark, PAGES), "digest payload original date"
    )
    summary_df = warc.write_archives(
        pages_df, archive_dir, lit(NOON), min_revisit_bytes=5
    )
    assert summary_df.agg(F.sum("records")).first()[0] == len(PAGES)
    records = (
        warc.read_archives(spark, archive_dir)
        .filter(col("captured_at") == lit(NOON))
        .collect()
    )
    assert {row.page_id: row.payload.decode() for row in records} == {
        n: html or "" for n, _, html in PAGES
    }
    for row in records:
        member = gzip.decompress(
            Path(archive_dir, Path(row.file).name).read_bytes()[row.offset :][
                : row.length
            ]
        )
        assert member.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        ) and member.endswith(row.payload + b"\r\n\r\n")
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, archive_dir, lit(NOON))


def test_read_skips_temp_files_and_raises_on_truncated_file(spark, tmp_path):
    member = gzip.compress(
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    (tmp_path / "whole.warc.gz").write_bytes(member)
    (tmp_path / "_draft-of-a-lost-task").write_bytes(member[:-5])
    assert_same_rows(
        warc.read_archives(spark, str(tmp_path)).select("record_type", "payload_bytes"),
        [("warcinfo", 2)],
    )
    (tmp_path / "cut.warc.gz").write_bytes(member[:-5])
    with pytest.raises(PythonException, match="ends inside"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_url_key_canonicalizes_equivalent_urls(spark):
    expected_keys = {
        "https://WWW.Example.com:443/A/?b=2&a=1#top": "com,example)/a?a=1&b=2",
        "http://user@example.com/a?a=1&b=2": "com,example)/a?a=1&b=2",
        "http://blog.example.com": "com,example,blog)/",
        "http://example.com:8080/": "com,example:8080)/",
        "No Address": "no address",
        None: "",
    }
    assert_same_rows(
        create_small_dataframe(spark, zip(expected_keys), "url string").withColumn(
            "key", url_key(col("url"))
        ),
        expected_keys.items(),
    )


def test_capture_index_is_globally_sorted_across_runs_and_ranges(spark):
    rng = random.Random(0)
    urls = ["http://hot.example/"] * 12 + [None, "http://é.example/😀"]
    urls += [f"http://s{n}.example/" for n in range(20)]
    timestamps = [None] + [NOON + timedelta(days=day) for day in range(5)]
    rows = [
        (
            rng.choice(urls),
            rng.choice(timestamps),
            rng.choice(["a", "b", None]),
            n % 400,
        )
        for n in range(600)
    ]
    captures_df = create_small_dataframe(
        spark,
        rows + rows[:9],
        "url string, captured_at timestamp, file string, offset bigint",
    )
    captures_df = samples.with_conflicting_columns(captures_df, "position _run")
    index = (
        build_capture_index(captures_df, run_captures=17, range_captures=50)
        .orderBy("position")
        .collect()
    )
    sort_keys = [
        (row.url_key, row.captured_at or datetime.min, row.file or "", row.offset)
        for row in index
    ]
    assert sort_keys == sorted(sort_keys) and [row.position for row in index] == list(
        range(609)
    )
    capture_counts = Counter()
    for row in index:
        assert row.capture == capture_counts[row.url_key]
        capture_counts[row.url_key] += 1


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted)))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)
