"""Scanning texts for credentials: known formats plus high-entropy strings.

Known formats are found by pattern. Beyond them, a window slides over every
long run of token characters; where its Shannon entropy reaches the threshold
of the run's character class, the run is reported, unless it is on the allow
list. Words and numbers, as in the paths of URLs, are cut out of a run before.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urlferry.llm.columns import named
from urlferry.session import ship_package
from urlferry.tables import read_table

#: Known formats: kind, pattern, group that holds the secret, least length.
FORMATS = (
    ("assign", re.compile(
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
#: Runs that may be random: kind, characters, window, least entropy in bits of a window.
CLASSES = (
    ("entropy_hex", re.compile(r"[0-9A-Fa-f]{20,}"), 20, 3.0),
    ("entropy_token", re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 20, 3.7),
)
#: A text without these words has no assignment, and without a long run none of the others.
ASSIGNED = ("password", "passwd", "secret", "token", "api_key", "apikey")
LONG_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20}")
#: What separators leave of a run, the words in it, and how many readable characters in a row are no chance.
PIECE, WORD, READABLE = re.compile(r"[A-Za-z0-9]+"), re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])"), 8
VOWEL = re.compile(r"[aeiouyAEIOUY]")
#: Parts of a path that are long enough for the allow list.
PART = re.compile(r"[^/=]{20,}")
#: Long strings that are no secrets: dates and numbers, UUIDs, placeholders.
ALLOWED = (
    r"[0-9_/+=-]+",
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"(?i:.*(example|placeholder|changeme|your[_-]).*)",
)
KINDS = tuple(k for k, *_ in FORMATS) + tuple(k for k, *_ in CLASSES)
SPANS = "array<struct<kind:string,start:int,end:int>>"


def highest_entropy(text: str, window: int) -> float:
    """The largest Shannon entropy, in bits, of any ``window`` characters of ``text``.

    The sum of n*log(n) over the character counts is kept up to date as one
    character enters the window and one leaves it.
    """
    weigh = [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    counts: dict[str, int] = {}
    total, best = 0.0, 0.0
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        total += weigh[n + 1] - weigh[n] if n < window else 0.0
        counts[c] = n + 1
        if i + 1 >= window:
            best = max(best, math.log2(window) - total / window)
            left = text[i + 1 - window]
            n = counts[left]
            total -= weigh[n] - weigh[n - 1]
            counts[left] = n - 1
    return best


def find_spans(text: str | None, allowed: re.Pattern, with_names: bool = False) -> list[tuple[str, int, int]]:
    """Secrets of one text as (kind, start, end), by start and then kind.

    An assigned secret's span is its value, or reaches from its name to the
    end of the value if ``with_names``.
    """
    if not text:
        return []
    lower, long_run = text.lower(), LONG_RUN.search(text)
    if not long_run and not any(w in lower for w in ASSIGNED):
        return []
    found, names = [], {}
    for kind, pattern, group, least in FORMATS if long_run else FORMATS[:1]:
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(group), KINDS.index(kind), m.end(group)))
                names[found[-1]] = m.start(), KINDS.index(kind), m.end()
    for kind, pattern, window, least in CLASSES if long_run else ():
        known = _merged((start, end) for start, _, end in found)  # runs of one class don't overlap
        for m in pattern.finditer(text):
            for start, end in _uncovered(m.start(), m.end(), known):
                if end - start < window or allowed.fullmatch(text, start, end):
                    continue
                fine = [p.span() for p in PART.finditer(text, start, end) if allowed.fullmatch(p[0])]
                for s, e in (u for part in _uncovered(start, end, fine) for u in _unreadable(text, *part)):
                    run = text[s:e]
                    if e - s >= window and _is_mixed(run) and not allowed.fullmatch(run) and highest_entropy(run, window) >= least:
                        found.append((s, KINDS.index(kind), e))
    if with_names:
        found = [names.get(span, span) for span in found]
    return [(KINDS[k], start, end) for start, k, end in sorted(found)]


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, overlapping ones as one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _uncovered(start: int, end: int, known: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What the known spans, in order and apart, leave of a run."""
    left = []
    for i in range(bisect_right(known, start, key=itemgetter(1)), len(known)):
        if known[i][0] >= end:
            break
        if known[i][0] > start:
            left.append((start, known[i][0]))
        start = known[i][1]
    return left + [(start, end)] if start < end else left


def _unreadable(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The stretches of a run that aren't made of words and numbers, as the paths and slugs of URLs are.

    A random string can hold a few short words by chance, so only ``READABLE``
    characters of words in a row end a stretch, and the rest must be mostly
    unreadable.
    """
    pieces = [(m.start(), m.end(), _is_readable(m[0])) for m in PIECE.finditer(text, start, end)]
    stretches, at, inside = [], start, []
    for readable, group in groupby(pieces, lambda p: p[2]):
        group = list(group)
        if readable and group[-1][1] - group[0][0] >= READABLE:
            stretches.append((at, group[0][0], inside))
            at, inside = group[-1][1], []
        else:
            inside += group
    stretches.append((at, end, inside))
    out = []
    for s, e, inside in stretches:
        if sum(b - a for a, b, readable in inside if not readable) * 3 >= sum(b - a for a, b, _ in inside) * 2 > 0:
            out.append((s if s == start else inside[0][0], e if e == end else inside[-1][1]))
    return out


def _is_readable(piece: str) -> bool:
    """Whether letters and digits are a number, a word, words in camel case, or a word with a number."""
    if piece.isdigit():
        return True
    letters = piece.strip("0123456789")
    if not letters.isalpha() or piece[0].isdigit() and piece[-1].isdigit():
        return False
    words = WORD.findall(letters)
    return len(words) == 1 or (
        len(letters) >= 3.5 * len(words) and 4 * len(VOWEL.findall(letters)) >= len(letters)
        and not any(w.isupper() and len(w) > 5 for w in words))


def _is_mixed(run: str) -> bool:
    """Whether a run has letters and digits, or letters of both cases."""
    return any(c.isalpha() for c in run) and (any(c.isdigit() for c in run) or run not in (run.lower(), run.upper()))


def allow_list(patterns: tuple[str, ...]) -> re.Pattern:
    """One pattern that fits what any of ``patterns`` fits."""
    return re.compile("|".join(f"(?:{p})" for p in patterns) or r"(?!)", re.ASCII | re.DOTALL)


def secret_spans(text: Column, allowed: tuple[str, ...] = ALLOWED, with_names: bool = False) -> Column:
    """Secrets of a text column as an array of (kind, start, end).

    Positions count code points, the end exclusive. Matches of a known format
    are always reported; the allow list only suppresses high-entropy runs. Of a
    run that overlaps a reported secret, what lies beside it is measured. Null and empty texts have
    no spans. An assigned secret's span begins at its value, or at the name
    before it if ``with_names``.
    """
    allow = allow_list(allowed)

    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_spans(t, allow, with_names)]
                             for t in texts], dtype=object)

    return F.pandas_udf(spans, SPANS)(text)


def mask_secrets(df: DataFrame, text_col: str = "text", mask: str = "[secret]",
                 allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``df`` with every secret in ``text_col`` replaced by ``mask``.

    Overlapping secrets are masked as one. Null texts stay null.
    """
    ship_package(df.sparkSession)
    allow = allow_list(allowed)

    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: mask_text(t, find_spans(t, allow), mask))

    return df.withColumn(text_col, F.pandas_udf(masked, "string")(named(text_col)))


def mask_text(text: str | None, spans: list[tuple[str, int, int]], mask: str) -> str | None:
    """``text`` with the spans, sorted by start, replaced."""
    if not spans:
        return text
    out, done = [], 0
    for _, start, end in spans:
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join(out) + text[done:]


def document_secrets_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: secrets of each known format, and the spans found.

    ``spans`` lists every span as ``kind:start:end``, an assigned secret's
    from its name on; ``base_sha256`` is the digest of the same list for the
    known formats alone.
    """
    ship_package(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", secret_spans(F.col("text"), with_names=True).alias("found"))
    known = F.filter("found", lambda s: s["kind"].isin(*[k for k, *_ in FORMATS]))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return docs.select(
        "doc_id", *[number(kind) for kind, *_ in FORMATS],
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
