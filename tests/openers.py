"""Transports that imitate remote servers for the copy tests; no network
is used. Every byte they serve is made up for the tests."""

from __future__ import annotations

import http.client
import io

from urlferry.sources import transport as T


class MemoryOpener:
    """Serves ``bodies`` (url -> bytes). Honours byte ranges unless
    ``ignore_range``; ``advertise`` overrides the advertised length;
    ``redirects`` maps a url to another url."""

    def __init__(self, bodies, ignore_range=False, advertise=None, redirects=None):
        self.bodies = dict(bodies)
        self.ignore_range = ignore_range
        self.advertise = dict(advertise or {})
        self.redirects = dict(redirects or {})

    def open(self, url, start=0, timeout=60.0, hop=0):
        if url in self.redirects:
            return T.Response(location=self.redirects[url])
        if url not in self.bodies:
            raise T.FetchError(T.NOT_FOUND, f"HTTP 404 for {url}")
        body = self.bodies[url]
        length = self.advertise.get(url, len(body))
        if self.ignore_range or start <= 0:
            return T.Response(io.BytesIO(body), length, start=0)
        return T.Response(io.BytesIO(body[start:]), length, start=min(start, len(body)))


class FlakyOpener(MemoryOpener):
    """Refuses the first ``failures[url]`` connections to each url."""

    def __init__(self, bodies, failures):
        super().__init__(bodies)
        self.failures = dict(failures)
        self.seen: dict = {}

    def open(self, url, start=0, timeout=60.0, hop=0):
        n = self.seen.get(url, 0) + 1
        self.seen[url] = n
        if n <= self.failures.get(url, 0):
            raise T.FetchError(T.CONNECT, "connection refused")
        return super().open(url, start, timeout, hop)


class HttpStatusOpener(MemoryOpener):
    """Answers every url in ``statuses`` with that HTTP error status."""

    def __init__(self, bodies, statuses):
        super().__init__(bodies)
        self.statuses = dict(statuses)

    def open(self, url, start=0, timeout=60.0, hop=0):
        code = self.statuses.get(url)
        if code is not None:
            raise T.FetchError(T.IO, f"HTTP {code}", retryable=code in T.RETRY_STATUSES)
        return super().open(url, start, timeout, hop)


class _CutStream(io.BytesIO):
    """Ends as a cut chunked reply does."""

    def read(self, n=-1):
        data = super().read(n)
        if not data:
            raise http.client.IncompleteRead(b"")
        return data


class CutOpener(MemoryOpener):
    """Cuts the first ``times`` replies after byte ``cut`` of a longer body;
    a port that is no number fails as in the standard library."""

    def __init__(self, bodies, cut, times):
        super().__init__(bodies)
        self.cut, self.times = cut, times

    def open(self, url, start=0, timeout=60.0, hop=0):
        if ":port/" in url:
            raise http.client.InvalidURL("nonnumeric port: 'port'")
        r = super().open(url, start, timeout, hop)
        if self.times and len(self.bodies[url]) > self.cut:
            self.times -= 1
            r.stream = _CutStream(r.stream.read()[:self.cut - r.start])
        return r


class UnreliableOpener(MemoryOpener):
    """Throttles the first requests for a body, cuts the next ones after
    ``cut_after`` bytes, may ignore byte ranges and refuse HEAD. ``modified``
    maps urls to times; the body of ``fails`` never comes."""

    def __init__(self, bodies, throttled=0, cut=0, cut_after=0, ranges=True, head=True, modified=None, fails=None):
        super().__init__(bodies, ignore_range=not ranges)
        self.throttled, self.cut, self.cut_after, self.answers_head = throttled, cut, cut_after, head
        self.modified, self.fails, self.bodies_asked = dict(modified or {}), fails, 0

    def open(self, url, start=0, timeout=60.0, hop=0):
        r = super().open(url, start, timeout, hop)
        self.bodies_asked += 1
        if url == self.fails:
            raise T.FetchError(T.CONNECT, "connection refused")
        if self.bodies_asked <= self.throttled:
            raise T.FetchError(T.THROTTLED, "HTTP 429")
        if self.bodies_asked <= self.throttled + self.cut:
            r.stream = io.BytesIO(r.stream.read(self.cut_after))
        return r

    def head(self, url, start=0, timeout=60.0, hop=0, method="HEAD"):
        if method == "HEAD" and not self.answers_head:
            raise T.FetchError(T.IO, "HTTP 405", retryable=False)
        r = super().open(url)
        r.modified = self.modified.get(url)
        return r
