"""Glob matching of manifest paths, as equi-join keys plus a LIKE filter.

A PATHS item is a plain path or a glob in which '*' matches any run of
characters other than '/' and '?' matches one such character. Matching every
item against every path would be a cross join. Instead each item gets a join
key, its literal directory prefix before the first wildcard, and each path is
exploded into all of its directory prefixes (a path has few). Paths and items
also join on their number of '/': since wildcards never match '/', a match
needs equal counts, and with equal counts every '/' of the path is matched by
a literal '/' of the item. That makes a SQL LIKE pattern ('*' -> '%',
'?' -> '_') exact, so the residual filter is a plain LIKE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from urlferry.functions._col import ColumnOrName, to_col


def slash_count(c: ColumnOrName) -> Column:
    """Number of '/' characters."""
    col = to_col(c)
    return F.length(col) - F.length(F.replace(col, F.lit("/"), F.lit("")))


def glob_like_pattern(item: ColumnOrName) -> Column:
    """A LIKE pattern (escape '\\') equal to the glob once '/' counts match."""
    p = to_col(item)
    for a, b in (("\\", "\\\\"), ("%", "\\%"), ("_", "\\_"), ("*", "%"), ("?", "_")):
        p = F.replace(p, F.lit(a), F.lit(b))
    return p


def glob_key(item: ColumnOrName) -> Column:
    """Join key of an item: its text up to the last '/' before the first
    wildcard ('' when there is none)."""
    head = F.regexp_extract(to_col(item), r"^([^*?]*)", 1)
    return F.regexp_extract(head, r"^(.*/)", 1)


def path_prefixes(path: ColumnOrName) -> Column:
    """Every directory prefix of a path that ends in '/', plus ''. Exploding
    this gives the path side of the glob join."""
    parts = F.split(to_col(path), "/", -1)
    n = F.size(parts)
    ends = F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1)))
    prefixes = F.transform(ends, lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")))
    return F.concat(F.array(F.lit("")), F.when(n > 1, prefixes).otherwise(F.array().cast("array<string>")))
