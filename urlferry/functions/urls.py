"""URL and file-name expressions.

Every function here returns a native Spark ``Column``: no Python UDF, so
Catalyst compiles them into whole-stage code and pushes projections through.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from urlferry.functions._col import ColumnOrName, to_col

# Schemes that files can be fetched by.
DEFAULT_SCHEMES = ("http", "https", "ftp", "file", "jar")
# Schemes whose URLs carry an authority (``scheme://host``).
AUTHORITY_SCHEMES = ("http", "https", "ftp")
# Default ports dropped when comparing URLs: http 80, https 443, ftp 21.
DEFAULT_PORTS = {"http": "80", "https": "443", "ftp": "21"}

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c: ColumnOrName) -> Column:
    """Lower-case ASCII letters only; every other character stays as is."""
    return F.translate(to_col(c), _UPPER, _LOWER)


def clean_line(c: ColumnOrName) -> Column:
    """A manifest line as a URL: drop one leading byte-order mark, then trim
    spaces, tabs, CR and LF at both ends. Inner text and case are kept."""
    no_bom = F.regexp_replace(to_col(c), "^\ufeff", "")
    return F.regexp_replace(no_bom, "^[ \t\r\n]+|[ \t\r\n]+$", "")


def url_scheme(c: ColumnOrName) -> Column:
    """Lower-cased text before the first ':' when it is a well-formed scheme
    (a letter, then letters, digits, '+', '-' or '.'); null otherwise."""
    raw = F.regexp_extract(to_col(c), r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)
    return F.when(raw != "", ascii_lower(raw))


def is_valid_url(c: ColumnOrName, allowed_schemes=DEFAULT_SCHEMES) -> Column:
    """True exactly when the URL can be fetched: an allowed scheme, no
    whitespace or control character, and the shape that scheme needs
    (``//host`` for http, https and ftp; a '/' path for file; an archive
    entry ``!/`` for jar). Never null."""
    u = to_col(c)
    scheme = url_scheme(u)
    after = F.regexp_extract(u, r"^[A-Za-z][A-Za-z0-9+.\-]*:(.*)$", 1)
    shape = (
        F.when(scheme.isin(*AUTHORITY_SCHEMES), after.rlike(r"^//[^/?#]+"))
        .when(scheme == "file", after.startswith("/"))
        .when(scheme == "jar", after.contains("!/"))
        .otherwise(F.lit(True))
    )
    clean_chars = ~u.rlike(r"[\s\p{Z}\p{Cc}]")
    ok = scheme.isin(*allowed_schemes) & clean_chars & shape
    return F.coalesce(ok, F.lit(False))


def can_be_fetched(url: str, allowed_schemes=DEFAULT_SCHEMES) -> bool:
    """:func:`is_valid_url` of one URL, for code that runs inside tasks."""
    scheme, colon, after = url.partition(":")
    scheme = scheme.lower()
    if not colon or scheme not in allowed_schemes or any(unicodedata.category(c)[0] == "Z" or unicodedata.category(c) == "Cc" for c in url):
        return False
    if scheme in AUTHORITY_SCHEMES:
        return re.match("//[^/?#]", after) is not None
    return after.startswith("/") if scheme == "file" else "!/" in after if scheme == "jar" else True


def file_name(c: ColumnOrName) -> Column:
    """Destination name: drop trailing '/', then keep the text after the last
    '/'. Query strings, fragments, ports and escapes stay exactly as written."""
    return F.substring_index(F.regexp_replace(to_col(c), "/+$", ""), "/", -1)


def url_authority(c: ColumnOrName) -> Column:
    """Text between '//' and the next '/', '?' or '#' for http, https and
    ftp URLs; null for other schemes."""
    u = to_col(c)
    auth = F.regexp_extract(u, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    return F.when(url_scheme(u).isin(*AUTHORITY_SCHEMES), auth)


def url_host(c: ColumnOrName) -> Column:
    """Origin host: the authority without any ':port', ASCII lower-cased;
    null for URLs without an authority (file, jar, invalid)."""
    auth = url_authority(c)
    return ascii_lower(F.regexp_replace(auth, ":.*$", ""))


def url_port(c: ColumnOrName) -> Column:
    """The decimal port of the authority as an int; null when absent."""
    digits = F.regexp_extract(url_authority(c), r":([0-9]+)$", 1)
    return F.when(digits != "", digits.try_cast("int"))


def canonical_url(c: ColumnOrName) -> Column:
    """A comparison form of a URL: scheme and authority lower-cased, the
    scheme's default port removed, and the fragment dropped. Path, query and
    escapes are otherwise kept."""
    u = to_col(c)
    scheme = url_scheme(u)
    auth = ascii_lower(url_authority(u))
    port_default = F.coalesce(
        *[F.when(scheme == s, F.lit(":" + p)) for s, p in DEFAULT_PORTS.items()]
    )
    auth_trim = F.when(
        auth.endswith(port_default),
        F.substring(auth, F.lit(1), F.length(auth) - F.length(port_default)),
    ).otherwise(auth)
    tail_with_auth = F.regexp_extract(u, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*(.*)$", 1)
    tail_plain = F.regexp_extract(u, r"^[A-Za-z][A-Za-z0-9+.\-]*:(.*)$", 1)
    body = F.when(
        scheme.isin(*AUTHORITY_SCHEMES),
        F.concat(scheme, F.lit("://"), auth_trim, tail_with_auth),
    ).otherwise(F.concat(scheme, F.lit(":"), tail_plain))
    return F.regexp_replace(body, "#.*$", "")


def unsafe_name_reason(c: ColumnOrName) -> Column:
    """Why a derived name cannot be a flat file name: 'empty', 'dot' ('.' or
    '..'), 'colon', 'backslash' or 'nul', first that applies; null when safe."""
    n = to_col(c)
    return (
        F.when(n == "", "empty")
        .when(n.isin(".", ".."), "dot")
        .when(n.contains(":"), "colon")
        .when(n.contains("\\"), "backslash")
        .when(n.contains("\u0000"), "nul")
    )


def strip_trailing_slash(c: ColumnOrName) -> Column:
    """An output directory as given, without trailing '/'."""
    return F.regexp_replace(to_col(c), "/+$", "")


def join_path(directory: ColumnOrName, name: ColumnOrName) -> Column:
    """``directory + '/' + name`` with the directory's trailing '/' removed;
    the name is appended as plain text, never parsed."""
    return F.concat(strip_trailing_slash(directory), F.lit("/"), to_col(name))
