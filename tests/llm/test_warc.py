"""Tests for WARC processing. All records are synthetic, and some are intentionally malformed."""

import datetime as dt
import gzip
import random

import pytest
from pyspark.sql.functions import col

from digitlens.llm.archives import read_archives
from digitlens.llm.warc import (
    NOT_MODIFIED_PROFILE,
    canonical_url,
    parse_records,
    resolve_revisits,
)
from tests.llm.corpora import with_colliding_columns
from tests.support import frame, collect_sorted_tuples

PROFILE = f"http://netpreserve.org/warc/1.1{NOT_MODIFIED_PROFILE}"


def record(warc_type, name, page, minute, block, *fields):
    timestamp = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute)
    header_lines = [
        "WARC/1.1",
        *fields,
        f"WARC-Type: {warc_type}",
        f"warc-record-id: {name}",
        f"WARC-Target-URI: http://example.org/{page}",
        f"WARC-Date: {timestamp.isoformat()}Z",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*header_lines, "", ""]).encode() + block + b"\r\n\r\n"


def make_http_response(status, headers, payload=b""):
    return (
        "\r\n".join([f"HTTP/1.1 {status} Whatever", *headers, "", ""]).encode()
        + payload
    )


def response(name, page, minute, *headers, status=200, fields=()):
    return record(
        "response",
        name,
        page,
        minute,
        make_http_response(status, headers, name.encode()),
        *fields,
    )


def revisit(name, page, minute, *headers, fields=()):
    block = make_http_response(304, headers) if headers else b""
    return record(
        "revisit", name, page, minute, block, *fields, f"WARC-Profile: {PROFILE}"
    )


def parse_raw_records(spark, records):
    return parse_records(
        with_colliding_columns(frame(spark, "record binary", zip(records)))
    )


def test_canonical_urls(spark):
    urls = {
        "HTTPS://user@WWW.Example.org.:443/A/b?z=1&utm_source=x&a=2#top": "example.org/A/b?a=2&z=1",
        "<http://example.org:80>": "example.org/",
        "http://example.org:443?gclid=1": "example.org:443/",
        "http://[::1]:8080/a/?utm=1&&": "[::1]:8080/a/?utm=1",
        "dns:example.org": None,
        "": None,
        None: None,
    }
    result = frame(spark, "url string", zip(urls)).select(
        "url", canonical_url(col("url"))
    )
    assert dict(result.collect()) == urls


def test_parsing_preserves_payload_bytes(spark):
    large_payload = random.Random(1).randbytes(3 << 20)
    payloads = [b"", b"\r\n\r\n\n\n", b"\xff\xe2\x00\r\n\r\nWARC/1.1", large_payload]
    blocks = [
        make_http_response(200, ["A: é", "Folded: one", "\ttwo"], payload)
        for payload in payloads
    ]
    blocks.append(b"HTTP/1.0 200 OK\nA: \xe2\n\nbare")
    rows = parse_raw_records(
        spark, [record("response", "id", "", 0, block) for block in blocks]
    ).collect()
    assert [row.payload for row in rows] == [*payloads, b"bare"]
    assert list(map(tuple, rows[0].headers)) == [("a", "é"), ("folded", "one two")]
    assert {(row.status, row.truncated) for row in rows} == {(200, False)}


@pytest.mark.parametrize(
    ("suffix", "pack"), [("warc", bytes), ("warc.gz", gzip.compress)]
)
def test_archives_round_trip_with_warc_records_embedded_in_payloads(
    spark, tmp_path, suffix, pack
):
    embedded = response("quoted", "", 0) * 2
    payloads = [
        b"",
        embedded,
        b"\r\n\r",
        b"\xff\r\n\r\nWARC/",
        random.Random(2).randbytes(3 << 20),
    ]
    blocks = [
        b"",
        embedded,
        *(make_http_response(200, ["ETag: 1"], payload) for payload in payloads),
    ]
    records = [
        record("response", f"id{i}", "", i, block) for i, block in enumerate(blocks)
    ]
    truncated = response("cut short", "other", 0)[:-8]
    files = {
        "a": [*records, truncated],
        "b": [],
        "c": [revisit("again", "", 60, "ETag: 1")] * 2,
    }
    for name, file_records in files.items():
        (tmp_path / f"{name}.{suffix}").write_bytes(b"".join(map(pack, file_records)))

    parsed = parse_records(read_archives(spark, str(tmp_path)))
    assert collect_sorted_tuples(parsed) == collect_sorted_tuples(
        parse_raw_records(spark, files["a"] + files["c"])
    )
    resolved = resolve_revisits(parsed).select("outcome", "payload")
    assert collect_sorted_tuples(resolved) == [("resolved", payloads[-1])] * 2


def test_large_uncompressed_file_is_split_across_partitions(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "4999"})
    records = [(revisit if n % 2 else response)(f"id{n}", n, n) for n in range(200)]
    (tmp_path / "large.warc").write_bytes(b"".join(records))
    result = read_archives(spark, str(tmp_path))
    assert result.rdd.getNumPartitions() > 5
    assert collect_sorted_tuples(parse_records(result)) == collect_sorted_tuples(
        parse_raw_records(spark, records)
    )


@pytest.mark.parametrize("strict", [True, False])
def test_revisit_resolution_outcomes(spark, strict):
    etag = 'ETag: "1"'
    other_etag = 'ETag: "2"'
    last_modified = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
    records = [
        response("old", "a", 1, other_etag),
        response("new", "a?utm_medium=x", 2, etag, last_modified),
        response("new", "a?utm_medium=x", 2, etag, last_modified),
        response("error", "a", 3, etag, status=500),
        response("cut", "a", 4, etag, fields=["WARC-Truncated: length"]),
        response("short", "a", 4, etag)[:-6],
        response("tie1", "b", 1),
        response("tie2", "b", 1),
        revisit("by_tag", "a#top", 5, 'etag: W/"1"'),
        revisit("by_tag", "a#top", 5, 'etag: W/"1"'),
        revisit("by_warc_field", "a", 5, fields=['WARC-Etag: "1"']),
        revisit("by_date", "a", 5, last_modified),
        revisit("stale", "a", 5, other_etag, last_modified),
        revisit("simultaneous", "a", 2, other_etag),
        revisit("early", "a", 1, other_etag),
        revisit("bare", "b", 5),
        revisit("undated", "a", 5, etag, fields=["WARC-Date: yesterday"]),
        revisit("nowhere", "a", 5, etag, fields=["WARC-Target-URI:"]),
        revisit(
            "other_profile",
            "a",
            5,
            etag,
            fields=["WARC-Profile: identical-payload-digest"],
        ),
        *(None, b"", b"\xff\xfe not a record"),
    ]
    result = resolve_revisits(
        with_colliding_columns(parse_raw_records(spark, records)),
        require_validator=strict,
    )
    no_validator_outcome, no_validator_payload = (
        ("no_validator", None) if strict else ("resolved", b"tie2")
    )
    assert collect_sorted_tuples(
        result.select("record_id", "outcome", "validator", "original_id", "payload")
    ) == [
        ("bare", no_validator_outcome, None, "tie2", no_validator_payload),
        ("by_date", "resolved", "last-modified", "new", b"new"),
        ("by_tag", "resolved", "etag", "new", b"new"),
        ("by_tag", "resolved", "etag", "new", b"new"),
        ("by_warc_field", "resolved", "etag", "new", b"new"),
        ("early", "no_earlier_response", None, None, None),
        ("nowhere", "malformed", None, None, None),
        ("simultaneous", "resolved", "etag", "old", b"old"),
        ("stale", "validator_mismatch", "etag", "new", None),
        ("undated", "malformed", None, None, None),
    ]


def test_only_permitted_headers_are_updated(spark):
    stored_headers = [
        "ETag: x",
        "Content-Length: 4",
        "Vary: a",
        "Vary: b",
        "Server: old",
        "Hop: stored",
    ]
    revisit_headers = [
        "ETag: x",
        "Content-Length: 0",
        "VARY: c",
        "Age: 1",
        "Connection: a, Hop",
        "Hop: 1",
    ]
    records = parse_raw_records(
        spark,
        [
            response("page", "", 1, *stored_headers),
            revisit("again", "", 2, *revisit_headers),
        ],
    )
    assert list(map(tuple, resolve_revisits(records).first().headers)) == [
        ("content-length", "4"),
        ("server", "old"),
        ("hop", "stored"),
        ("etag", "x"),
        ("vary", "c"),
        ("age", "1"),
    ]
    assert resolve_revisits(records.limit(0)).isEmpty()


def test_resolve_revisits_matches_brute_force_with_skewed_urls(spark, as_if_large):
    rng = random.Random(19)
    pages = ["hot"] * 30 + [f"page{n}" for n in range(10)]
    responses = [(rng.randrange(300), f"full{n}", rng.choice(pages)) for n in range(12)]
    revisits = [
        (rng.randrange(300), f"again{n}", rng.choice(pages)) for n in range(2000)
    ]
    records = [
        response(name, page, minute, "ETag: x") for minute, name, page in responses
    ]
    records += [
        revisit(name, page, minute, "ETag: x") for minute, name, page in revisits
    ]

    def get_expected_payload(minute, page):
        earlier = [
            entry for entry in responses if entry[2] == page and entry[0] < minute
        ]
        return max(earlier)[1].encode() if earlier else None

    result = resolve_revisits(parse_raw_records(spark, records)).select(
        "record_id", "payload"
    )
    assert collect_sorted_tuples(result) == sorted(
        (name, get_expected_payload(minute, page)) for minute, name, page in revisits
    )
