"""Expressions over transfer-log rows: error kinds, retry policy, signatures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from urlferry.functions._col import ColumnOrName, to_col

# Error kinds that the retry policy retries.
RETRYABLE_KINDS = ("throttled", "server_error", "connect", "timeout", "short_read")

# Exception names in error text, and the kind each one means, in the order
# they are tested.
ERROR_TEXT_KINDS = (
    ("FileNotFoundException", "not_found"),
    ("ConnectException", "connect"),
    ("SocketTimeoutException", "timeout"),
    ("Premature EOF", "short_read"),
)


def attempt_kind(
    http_status: ColumnOrName = "http_status",
    error: ColumnOrName = "error",
    content_length: ColumnOrName = "content_length",
    bytes_received: ColumnOrName = "bytes_received",
) -> Column:
    """Classify one attempt: 'not_found', 'throttled', 'server_error',
    'client_error', 'connect', 'timeout', 'short_read', 'ok' or 'other'.

    HTTP status decides first, then known exception names in the error text,
    then a body shorter than its advertised length."""
    st, err = to_col(http_status), to_col(error)
    cl, got = to_col(content_length), to_col(bytes_received)
    k = (
        F.when(st.isin(404, 410), "not_found")
        .when(st == 429, "throttled")
        .when(st.between(500, 599), "server_error")
        .when(st.between(400, 499), "client_error")
    )
    for needle, kind in ERROR_TEXT_KINDS:
        k = k.when(err.contains(needle), kind)
    k = k.when(err.isNull() & cl.isNotNull() & (got < cl), "short_read")
    k = k.when(err.isNull() & (st.isNull() | st.between(200, 299)), "ok")
    return k.otherwise("other")


def is_retryable(kind: ColumnOrName) -> Column:
    """Whether the retry policy may try again after an attempt of this kind."""
    return F.coalesce(to_col(kind).isin(*RETRYABLE_KINDS), F.lit(False))


def error_signature(error: ColumnOrName = "error") -> Column:
    """Group key for error text: its first line without CR, with every
    space-separated token holding ':/' replaced by '<url>' and every run of
    ASCII digits by '#'."""
    first = F.replace(F.substring_index(to_col(error), "\n", 1), F.lit("\r"), F.lit(""))
    no_urls = F.regexp_replace(first, r"[^ ]*:/[^ ]*", "<url>")
    return F.regexp_replace(no_urls, r"[0-9]+", "#")


def ended_at(started_at: ColumnOrName = "started_at", elapsed_ms: ColumnOrName = "elapsed_ms") -> Column:
    """When an attempt finished: its start plus its duration in milliseconds."""
    return F.timestamp_add("MILLISECOND", to_col(elapsed_ms), to_col(started_at))
