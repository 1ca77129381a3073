"""Resolve not-modified revisit records in WARC archives (ISO 28500) to their original content.

When a server responds with 304, a crawler stores a revisit record with no payload. The payload
comes from the latest earlier full response for the same URL, provided their validators match. That
response's headers are updated with those from the 304 (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    when,
    zip_with,
)

from digitlens.operators.joins import Lookup
from digitlens.operators.ordered import RunningAggregate, SortedRanges
from digitlens.sources.folders import materialize

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# Headers a 304 must not update: hop-by-hop headers and those describing the stored payload.
PROTECTED_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

# Query parameters used only for visitor tracking.
TRACKING_PARAMETER = r"(?i)^(?:utm_[a-z]+|gclid|fbclid|msclkid)(?:=|$)"

# Capture groups: scheme, host, port, path and query.
_WEB_URL_PATTERN = (
    r"(?i)^\s*<?(https?)://(?:[^/?#]*@)?(?:www\.)?(\[[^\]]+\]|[^/?#:>\s]+)(?::0*(\d*))?"
    r"([^?#>\s]*)(?:\?([^#>\s]*))?"
)
_HEADER_FIELD_PATTERN = r"\n([^:\s]+):[ \t]*([^\r\n]*)"
_IS_FULL_RESPONSE = "record_type = 'response' AND status = 200 AND NOT truncated"
_HAS_URL_AND_TIMESTAMP = "url IS NOT NULL AND captured_at IS NOT NULL"


def canonical_url(url: Column) -> Column:
    """Normalize an HTTP(S) URL for matching, e.g. ``example.com/a?x=1``; null for other input.

    Drops the scheme, user info, ``www.``, default port, fragment and tracking parameters.
    Lowercases the host and sorts the query parameters. The path is unchanged, or ``/`` if empty.
    """
    scheme, host, port, path, query = (
        regexp_extract(url, _WEB_URL_PATTERN, n) for n in range(1, 6)
    )
    default_port = when(lower(scheme) == "https", "443").otherwise("80")
    parameters = F.filter(
        split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER)
    )
    authority = concat_ws(
        ":", rtrim(lower(host), lit(".")), when(~port.isin(lit(""), default_port), port)
    )
    base_url = concat(authority, coalesce(nullif(path, lit("")), lit("/")))
    sorted_query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(host != "", concat_ws("?", base_url, sorted_query))


def _parse_header_fields(header: Column) -> Column:
    """Parse the fields after the start line into ordered (lowercase name, value) structs."""
    unfolded = regexp_replace(header, r"\r?\n[ \t]+", " ")
    names, values = (
        regexp_extract_all(unfolded, lit(_HEADER_FIELD_PATTERN), group)
        for group in (1, 2)
    )
    return zip_with(
        names,
        values,
        lambda name, value: struct(
            lower(name).alias("name"), rtrim(value).alias("value")
        ),
    )


def _value(fields_col: str, name: str) -> Column:
    """Return the first value of a header field, or null if it is missing or empty."""
    position = array_position(col(fields_col)["name"], name).cast("int")
    return nullif(get(col(fields_col), position - 1)["value"], lit(""))


def _split_header_and_body(
    df: DataFrame, message_col: str, header_col: str, body_col: str
) -> DataFrame:
    """Split the binary ``message_col`` at its first blank line, which may end in CRLF or LF."""
    text = col(message_col).cast("string")
    header = substring_index(substring_index(text, "\n\r\n", 1), "\n\n", 1)
    header_len = octet_length(header_col)
    sep_len = when(
        substring(message_col, header_len + 2, 1) == lit(b"\r"), 3
    ).otherwise(2)
    return df.withColumn(header_col, header).withColumn(
        body_col, substr(message_col, header_len + sep_len + 1)
    )


def parse_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Parse uncompressed WARC records, one per row of the binary ``record_col``.

    Returns the WARC fields ``record_id``, ``record_type``, ``profile``, ``target_uri`` and
    ``captured_at``, and the HTTP fields ``status``, ``headers``, ``etag``, ``last_modified`` and
    ``payload``. ``truncated`` is true if the record has a WARC-Truncated header or is shorter than
    its Content-Length. Missing or unparseable values are null. Other input columns are ignored.
    """
    raw_df = records.select(col(record_col).cast("binary").alias("record"))
    warc_df = _split_header_and_body(raw_df, "record", "warc_head", "rest")
    content_len = _value("warc", "content-length").try_cast("int")
    blocks_df = warc_df.withColumn(
        "warc", _parse_header_fields(col("warc_head"))
    ).withColumn("block", substring("rest", 1, coalesce(content_len, length("rest"))))
    http_df = _split_header_and_body(blocks_df, "block", "http_head", "payload")
    is_truncated = _value("warc", "warc-truncated").isNotNull() | (
        length("block") < content_len
    )
    status = regexp_extract("http_head", r"^HTTP/\S+ +(\d{3})", 1).try_cast("int")

    def get_validator(name: str) -> Column:
        # Some crawlers omit a revisit's HTTP message and store its validators as WARC fields.
        return coalesce(_value("headers", name), _value("warc", f"warc-{name}"))

    return http_df.withColumn("headers", _parse_header_fields(col("http_head"))).select(
        _value("warc", "warc-record-id").alias("record_id"),
        lower(_value("warc", "warc-type")).alias("record_type"),
        _value("warc", "warc-profile").alias("profile"),
        _value("warc", "warc-target-uri").alias("target_uri"),
        _value("warc", "warc-date").try_cast("timestamp_ltz").alias("captured_at"),
        coalesce(is_truncated, lit(False)).alias("truncated"),
        status.alias("status"),
        "headers",
        get_validator("etag").alias("etag"),
        get_validator("last-modified").alias("last_modified"),
        "payload",
    )


def merge_headers(stored: Column, updates: Column) -> Column:
    """Upsert ``updates`` into the ``stored`` headers, replacing all fields with the same name.

    Skips ``PROTECTED_HEADERS`` and any header listed in the Connection field of ``updates``.
    """
    connection = array_join(
        F.filter(updates, lambda f: f["name"] == "connection")["value"], ","
    )
    hop_by_hop_names = split(lower(connection), r"\s*,\s*")

    def is_updatable(field: Column) -> Column:
        name = field["name"]
        return ~name.isin(*PROTECTED_HEADERS) & ~array_contains(hop_by_hop_names, name)

    def is_replaced(field: Column) -> Column:
        return array_contains(updates["name"], field["name"]) & is_updatable(field)

    return concat(
        F.filter(stored, lambda f: ~is_replaced(f)), F.filter(updates, is_updatable)
    )


def _match_revisits(records: DataFrame) -> DataFrame:
    """Return each revisit, without its payload, with the preceding response's id as ``original_id``.

    The as-of join is a running maximum over responses and revisits ordered by time. It runs on
    sorted range partitions, which can split a single URL, so hot URLs do not cause skew.
    """
    is_revisit = expr(
        f"record_type = 'revisit' AND endswith(profile, '{NOT_MODIFIED_PROFILE}')"
    )
    revisit_fields = when(
        is_revisit, struct("target_uri", "headers", "etag", "last_modified")
    )
    # Filtering before the checkpoint would make Spark re-parse each record for every predicate.
    events = materialize(
        records.select(
            canonical_url(col("target_uri")).alias("url"),
            "captured_at",
            when(expr(_IS_FULL_RESPONSE), True)
            .when(is_revisit, False)
            .alias("is_response"),
            "record_id",
            revisit_fields.alias("revisit"),
        )
    ).filter(
        f"NOT is_response OR (is_response AND record_id IS NOT NULL AND {_HAS_URL_AND_TIMESTAMP})"
    )
    sorted_events = SortedRanges.cut(
        events, ["url"], ["captured_at", "is_response", "record_id"]
    )
    latest_response = RunningAggregate(
        "max", "IF(is_response, (captured_at, record_id), NULL)"
    )
    return materialize(
        sorted_events.with_running({"latest": latest_response})
        .rows.filter("NOT is_response")
        .selectExpr(
            "record_id",
            "url",
            "captured_at",
            "revisit",
            "latest.record_id AS original_id",
        )
    )


def _select_original_responses(records: DataFrame) -> DataFrame:
    """Return each full response as an ``original`` struct keyed by ``original_id``.

    Filters with ``explode`` so that Spark parses each record only once.
    """
    response = struct(
        "record_id", "captured_at", "headers", "etag", "last_modified", "payload"
    )
    full_responses = records.select(
        explode(when(expr(_IS_FULL_RESPONSE), array(response))).alias("original")
    )
    return full_responses.selectExpr("original.record_id AS original_id", "original")


def resolve_revisits(records: DataFrame, require_validator: bool = True) -> DataFrame:
    """Resolve the not-modified revisits in ``records``, the output of ``parse_records``.

    Returns one row per revisit with its ``record_id``, ``target_uri``, canonical ``url`` and
    ``captured_at``, the ``original_id`` and ``original_at`` of the latest full response strictly
    before it, and an ``outcome``:

    - ``resolved``: the ``validator`` matches. Only these rows have ``headers`` and a ``payload``.
    - ``validator_mismatch``: the server validated a version other than the latest archived one.
    - ``no_validator``: no validator to compare. Resolved instead if ``require_validator`` is false.
    - ``no_earlier_response``: no full response for the URL precedes the revisit.
    - ``malformed``: the revisit's URL or timestamp is missing or unparseable.

    Uses weak ETag comparison if both records have an ETag, and falls back to Last-Modified. A full
    response has status 200, an id, a URL and a timestamp, and is not truncated; its payload may be
    empty. Timestamp ties go to the highest id. Duplicate responses are deduplicated, while
    duplicate revisits each produce a row. Other records and columns are ignored, and empty input
    gives an empty result. Payloads are shuffled once and never sorted by URL.
    """
    originals = Lookup(
        _select_original_responses(records), ["original_id"], small=False
    )
    joined_df = originals.join(_match_revisits(records), "left", once=True)

    same_etag = "regexp_replace(revisit.etag, '^W/', '') = regexp_replace(original.etag, '^W/', '')"
    same_last_modified = "revisit.last_modified = original.last_modified"
    validator_sql = f"""CASE WHEN ({same_etag}) IS NOT NULL THEN 'etag'
                         WHEN ({same_last_modified}) IS NOT NULL THEN 'last-modified' END"""
    outcome_sql = f"""CASE WHEN NOT ({_HAS_URL_AND_TIMESTAMP}) THEN 'malformed'
                       WHEN original_id IS NULL THEN 'no_earlier_response'
                       WHEN NOT coalesce({same_etag}, {same_last_modified}) THEN 'validator_mismatch'
                       WHEN {require_validator} AND validator IS NULL THEN 'no_validator'
                       ELSE 'resolved' END"""
    is_resolved = col("outcome") == "resolved"
    headers = merge_headers(col("original.headers"), col("revisit.headers"))
    return (
        joined_df.withColumn("validator", expr(validator_sql))
        .withColumn("outcome", expr(outcome_sql))
        .select(
            *(
                "record_id",
                "revisit.target_uri",
                "url",
                "captured_at",
                "outcome",
                "validator",
            ),
            "original_id",
            col("original.captured_at").alias("original_at"),
            when(is_resolved, headers).alias("headers"),
            when(is_resolved, col("original.payload")).alias("payload"),
        )
    )
