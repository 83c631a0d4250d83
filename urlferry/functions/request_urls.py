"""The ASCII form of URLs, as a web server accepts them.

URLs that are ASCII already stay in native expressions. Only the others go
through Python, whose codec knows internationalised host names.
"""

from __future__ import annotations

import re
from encodings import idna

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from urlferry.functions._col import ColumnOrName, to_col
from urlferry.functions.urls import ascii_lower

#: Scheme, authority, and the rest up to a fragment.
PARTS = r"(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^#]*)"
#: The characters that end a label of a host name.
DOTS = re.compile("([.。．｡])")


def ascii_host(host: str) -> str | None:
    """A host name whose non-ASCII labels are in their IDNA 2003 form; null when one has none."""
    labels = []
    for label in DOTS.split(host):
        if DOTS.fullmatch(label):
            label = "."
        elif not label.isascii():
            try:
                label = idna.ToASCII(label).decode("ascii")
            except UnicodeError:
                return None
            if re.search(r"[/?#@:\s]", label):  # it would end the host name elsewhere
                return None
        labels.append(label)
    return "".join(labels)


def ascii_url(url: str) -> str | None:
    """``url`` with its host in ASCII form and all other non-ASCII characters
    percent-encoded as UTF-8, without its fragment. Null when the host, or
    other text of the authority, has no such form."""
    m = re.match(PARTS, url)
    if m is None:
        return None
    user, at, place = m[2].rpartition("@")
    host, colon, port = place.partition(":")
    host = ascii_host(host)
    if host is None or not (user + port).isascii():
        return None
    rest = m[3] if m[3].startswith("/") else "/" + m[3]
    rest = re.sub(r"[^\x00-\x7F]", lambda c: "".join(f"%{b:02X}" for b in c[0].encode("utf-8", "replace")), rest)
    return f"{m[1].lower()}://{user}{at}{host}{colon}{port}{rest}"


def request_url(url: ColumnOrName) -> Column:
    """:func:`ascii_url` of a column."""
    url = to_col(url)
    rest = F.regexp_extract(url, PARTS, 3)
    plain = F.concat(ascii_lower(F.regexp_extract(url, PARTS, 1)), F.lit("://"), F.regexp_extract(url, PARTS, 2),
                     F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))
    other = url.rlike(r"[^\x00-\x7F]")

    def convert(urls: pd.Series) -> pd.Series:
        return urls.map(ascii_url, na_action="ignore")

    return F.when(other, F.pandas_udf(convert, "string")(F.when(other, url))).when(url.rlike(PARTS), plain)
