"""Worker-side transport: open a URL as a byte stream, follow redirects, retry.

This is the small per-row helper that copy tasks call inside ``mapInArrow``;
the distributed work (which URLs, in which task, with which plan) is decided
by the DataFrame jobs in ``urlferry.sinks`` and ``urlferry.sources.fetch``.

An *opener* is any picklable object with a method
``open(url, start=0, timeout=60.0, hop=0) -> Response``. It either returns a
``Response`` (a stream, possibly a redirect) or raises ``FetchError``. With a
method ``head`` of the same form and an argument ``method``, HEAD or GET,
lengths are asked for without a body. The
default ``UrlOpener`` speaks http, https, ftp, file and jar through the
standard library; callers may pass their own, for example to read from a
mirror or to test without a network.
"""

from __future__ import annotations

import http.client
import io
import os
import time
import urllib.error
import urllib.parse
import urllib.request
import zipfile
from bisect import bisect_right
from datetime import datetime, timezone
from email.utils import parsedate_to_datetime
from functools import partial

from urlferry.functions.request_urls import ascii_url

# Error kinds reported per file.
CONNECT = "connect"
NOT_FOUND = "not_found"
IO = "io"
SHORT_READ = "short_read"
THROTTLED = "throttled"
EXISTS = "exists"

# Most redirect hops followed before a fetch fails.
MAX_REDIRECTS = 20
# HTTP statuses worth a retry: too many requests and server errors.
RETRY_STATUSES = frozenset({408, 429, 500, 502, 503, 504})
# Longest wait, in seconds, that a server may ask for; beyond it, the file is left to the next run.
LONGEST_WAIT = 300.0


class FetchError(Exception):
    """A failed open or read. ``kind`` is one of the error kinds above;
    ``retryable`` says whether another attempt may succeed, ``wait`` how many
    seconds the server asks to wait before it."""

    def __init__(self, kind: str, message: str = "", retryable: bool | None = None, wait: float = 0.0):
        super().__init__(message or kind)
        self.kind = kind
        self.retryable = kind in (CONNECT, SHORT_READ, THROTTLED) if retryable is None else retryable
        self.wait = wait
        self.attempts = 0


class Response:
    """An open source. ``stream`` yields bytes from offset ``start`` of the
    resource (0 when a byte range was asked for but not honoured); ``length``
    is the advertised length of the whole resource, None when unknown.
    A redirect has ``location`` set and no stream. ``modified`` is when the
    resource last changed, if the source says so."""

    def __init__(self, stream=None, length: int | None = None, start: int = 0,
                 location: str | None = None, modified: datetime | None = None):
        self.stream = stream
        self.length = length
        self.start = start
        self.location = location
        self.modified = modified
        self.meter: Metered | None = None

    def read(self, n: int) -> bytes:
        data = self.stream.read(n)
        if self.meter is not None:
            self.meter.received += len(data)
        return data

    def close(self) -> None:
        if self.stream is not None:
            try:
                self.stream.close()
            except Exception:
                pass


class Metered:
    """An opener that counts the bytes read from the bodies it opens."""

    def __init__(self, opener):
        self.opener = opener
        self.received = 0

    def open(self, *args, **kwargs) -> Response:
        resp = self.opener.open(*args, **kwargs)
        resp.meter = self
        return resp


class _NoRedirect(urllib.request.HTTPRedirectHandler):
    """Hand redirects back to the caller so hops are counted in one place."""

    def redirect_request(self, req, fp, code, msg, headers, newurl):
        return None


def as_fetch_error(e: Exception) -> FetchError:
    """Any failure of an open or a read as a ``FetchError``, so that it
    becomes one file's report row and the other files go on."""
    if isinstance(e, FetchError):
        return e
    if isinstance(e, http.client.IncompleteRead):
        return FetchError(SHORT_READ, str(e))
    again = isinstance(e, (OSError, http.client.HTTPException)) and not isinstance(e, http.client.InvalidURL)
    return FetchError(IO, f"{type(e).__name__}: {e}", retryable=again)


def request_url(url: str) -> str:
    """``url`` as a request can carry it: the host in its ASCII form, and all
    characters that a request line cannot hold percent-encoded as UTF-8."""
    ready = ascii_url(url)
    if ready is None:
        raise FetchError(IO, "the host has no ASCII form", retryable=False)
    return urllib.parse.quote(ready, safe="%/:?#[]@!$&'()*+,;=~|{}^`\\\"<>")


def _date(value: str | None) -> datetime | None:
    """The time that an HTTP header names; null when absent or malformed."""
    try:
        return parsedate_to_datetime(value).astimezone(timezone.utc) if value else None
    except ValueError:
        return None


def _seconds_asked(value: str | None) -> float:
    """The wait that a ``Retry-After`` header asks for, as seconds or as a date."""
    if value and value.strip().isdigit():
        return float(value)
    date = _date(value)
    return max(0.0, (date - datetime.now(timezone.utc)).total_seconds()) if date else 0.0


def _content_range_start_total(value: str | None):
    """(start, total) of a ``bytes a-b/total`` header; None parts when absent."""
    if not value or not value.startswith("bytes "):
        return None, None
    span, _, total = value[6:].partition("/")
    first = span.split("-", 1)[0]
    start = int(first) if first.isdigit() else None
    return start, int(total) if total.isdigit() else None


class UrlOpener:
    """Standard-library transport for http, https, ftp, file and jar URLs.

    Byte ranges: http asks with ``Range`` and trusts only a 206 whose
    ``Content-Range`` starts at the offset; files are opened there. Members of
    archives (jar) are read as :class:`ArchiveMembers` does. Payloads are never
    decoded (no ``Accept-Encoding`` is sent).
    """

    #: ``open`` takes an ``end``, so that a server sends no more than is read.
    takes_end = True

    def __init__(self, user_agent: str = "urlferry"):
        self.user_agent = user_agent
        self.archives = ArchiveMembers(self)

    def open(self, url: str, start: int = 0, timeout: float = 60.0, hop: int = 0, end: int | None = None) -> Response:
        scheme = url.split(":", 1)[0].lower()
        if scheme == "file":
            return self._open_file(url, start)
        if scheme == "jar":
            return self.archives.open(url, start, timeout, hop)
        if scheme in ("http", "https"):
            return self._open_http(url, start, timeout, end=end)
        if scheme == "ftp":
            return self._open_ftp(url, timeout)
        raise FetchError(IO, f"unsupported scheme: {scheme}", retryable=False)

    def head(self, url: str, start: int = 0, timeout: float = 60.0, hop: int = 0, method: str = "HEAD") -> Response:
        """Like ``open``, for what the headers say: http is asked with ``method``, and no body is read."""
        scheme = url.split(":", 1)[0].lower()
        if scheme in ("http", "https"):
            return self._open_http(url, 0, timeout, method)
        return self.archives.head(url, start, timeout, hop) if scheme == "jar" else self.open(url, start, timeout, hop)

    def _open_file(self, url: str, start: int) -> Response:
        path = urllib.request.url2pathname(urllib.parse.urlsplit(url).path)
        try:
            f = open(path, "rb")
        except FileNotFoundError as e:
            raise FetchError(NOT_FOUND, str(e)) from e
        except OSError as e:
            raise FetchError(IO, str(e), retryable=False) from e
        status = os.fstat(f.fileno())
        f.seek(min(start, status.st_size))
        return Response(f, status.st_size, start=min(start, status.st_size), modified=datetime.fromtimestamp(status.st_mtime, timezone.utc))

    def _open_http(self, url: str, start: int, timeout: float, method: str = "GET", end: int | None = None) -> Response:
        url = request_url(url)
        req = urllib.request.Request(url, method=method, headers={"User-Agent": self.user_agent,
                                                   "Accept-Encoding": "identity"})
        if start > 0 or end is not None:
            req.add_header("Range", f"bytes={start}-" + ("" if end is None else str(end - 1)))
        opener = urllib.request.build_opener(_NoRedirect)
        try:
            r = opener.open(req, timeout=timeout)
        except urllib.error.HTTPError as e:
            if e.code in (301, 302, 303, 307, 308) and e.headers.get("Location"):
                return Response(location=urllib.parse.urljoin(url, e.headers["Location"]))
            if e.code in (404, 410):
                raise FetchError(NOT_FOUND, f"HTTP {e.code}") from e
            if e.code == 416 and start > 0:
                return Response(io.BytesIO(b""), start, start=start)
            if e.code == 429:
                raise FetchError(THROTTLED, "HTTP 429", wait=_seconds_asked(e.headers.get("Retry-After"))) from e
            raise FetchError(IO, f"HTTP {e.code}", retryable=e.code in RETRY_STATUSES,
                             wait=_seconds_asked(e.headers.get("Retry-After"))) from e
        except (urllib.error.URLError, TimeoutError, ConnectionError, OSError) as e:
            raise FetchError(CONNECT, str(e)) from e
        length = r.headers.get("Content-Length")
        length = int(length) if length and length.isdigit() else None
        modified = _date(r.headers.get("Last-Modified"))
        if r.status == 206:
            got_start, total = _content_range_start_total(r.headers.get("Content-Range"))
            if got_start != start:
                r.close()
                raise FetchError(IO, "Content-Range does not start at the asked offset")
            return Response(r, total, start=start, modified=modified)
        return Response(r, length, start=0, modified=modified)

    def _open_ftp(self, url: str, timeout: float) -> Response:
        try:
            r = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.URLError as e:
            text = str(e)
            kind = NOT_FOUND if "550" in text else CONNECT
            raise FetchError(kind, text) from e
        except (TimeoutError, ConnectionError, OSError) as e:
            raise FetchError(CONNECT, str(e)) from e
        length = r.headers.get("Content-length")
        return Response(r, int(length) if length and length.isdigit() else None, start=0)


class RemoteFile:
    """A remote file that can be read at any place, for readers that seek.

    Reading on from where the last read ended goes on with the same request.
    No request goes past ``end``, which the reader sets to where it will stop,
    as long as the opener can be told; nothing is read ahead. A server that
    ignores byte ranges is read from the start and the bytes before the place
    discarded.
    """

    def __init__(self, opener, url: str, length: int, timeout: float):
        self.opener, self.url, self.length, self.timeout = opener, url, length, timeout
        self.end, self.place, self.reply, self.reply_end = length, 0, None, 0

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self.place

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self.place = max(0, offset + {io.SEEK_SET: 0, io.SEEK_CUR: self.place, io.SEEK_END: self.length}[whence])
        return self.place

    def release(self) -> None:
        """Ends the request that is open."""
        if self.reply is not None:
            self.reply.close()
            self.reply = None

    def read(self, n: int = -1) -> bytes:
        left = max(0, self.length - self.place)
        left = left if n is None or n < 0 else min(n, left)
        if left and (self.reply is None or self.reply.start != self.place or self.place + left > self.reply_end):
            self.release()
            self.reply_end = max(self.end, self.place + left)
            ask = partial(self.opener.open, end=self.reply_end) if getattr(self.opener, "takes_end", False) else None
            self.reply = open_following(self.opener, self.url, self.place, self.timeout, ask=ask)
            skip_to(self.reply, self.place)
        parts = []
        while left:
            data = self.reply.read(left)
            if not data:
                self.release()
                raise FetchError(SHORT_READ, f"the archive ended at byte {self.place} of {self.length}")
            parts.append(data)
            left -= len(data)
            self.place += len(data)
            self.reply.start = self.place
        return b"".join(parts)


class _Member:
    """The unpacked bytes of a member; closing it ends the request for them."""

    def __init__(self, stream, file: RemoteFile):
        self.read, self.stream, self.file = stream.read, stream, file

    def close(self) -> None:
        self.stream.close()
        self.file.release()


class ArchiveMembers:
    """An opener that reads ``jar:ARCHIVE_URL!/MEMBER`` out of ZIP archives that
    ``opener`` serves, and hands other URLs on to it.

    Only the directory of an archive and the members asked for are fetched, by
    byte range, and nothing is stored on disk. The directory of the last
    archive is kept, so members of one archive should follow each other.
    """

    def __init__(self, opener):
        self.opener = opener
        self.last: tuple[str, RemoteFile, zipfile.ZipFile, list[int]] | None = None

    def __getstate__(self):
        return {"opener": self.opener, "last": None}

    def _find(self, url: str, timeout: float) -> tuple[RemoteFile, zipfile.ZipFile, zipfile.ZipInfo]:
        archive_url, mark, member = url[4:].partition("!/")
        if not mark:
            raise FetchError(IO, "jar URL without '!/'", retryable=False)
        if self.last is None or self.last[0] != archive_url:
            self.last = None
            length, _ = probe_length(self.opener, archive_url, retries=0, timeout=timeout)
            if length is None:
                raise FetchError(IO, "the archive has no known length", retryable=False)
            file = RemoteFile(self.opener, archive_url, length, timeout)
            try:
                archive = zipfile.ZipFile(file)
            except zipfile.BadZipFile as e:
                raise FetchError(IO, str(e), retryable=False) from e
            finally:
                file.release()
            self.last = archive_url, file, archive, sorted([i.header_offset for i in archive.infolist()] + [archive.start_dir])
        _, file, archive, starts = self.last
        try:
            info = archive.getinfo(member)
        except KeyError as e:
            raise FetchError(NOT_FOUND, f"no entry {member}") from e
        file.end = starts[min(bisect_right(starts, info.header_offset), len(starts) - 1)]
        return file, archive, info

    def open(self, url: str, start: int = 0, timeout: float = 60.0, hop: int = 0) -> Response:
        if url[:4].lower() != "jar:":
            return self.opener.open(url, start=start, timeout=timeout, hop=hop)
        file, archive, info = self._find(url, timeout)
        try:
            return Response(_Member(archive.open(info), file), info.file_size)
        except Exception as e:
            file.release()
            self.last = None  # the archive may have changed since its directory was read
            if isinstance(e, (zipfile.BadZipFile, NotImplementedError, RuntimeError)):
                raise FetchError(IO, str(e), retryable=False) from e
            raise

    def head(self, url: str, start: int = 0, timeout: float = 60.0, hop: int = 0, method: str = "HEAD") -> Response:
        if url[:4].lower() != "jar:":
            head = getattr(self.opener, "head", None)
            return head(url, start=start, timeout=timeout, hop=hop, method=method) if head else self.opener.open(url, start=start, timeout=timeout, hop=hop)
        return Response(length=self._find(url, timeout)[2].file_size)


def open_following(opener, url: str, start: int = 0, timeout: float = 60.0,
                   max_redirects: int = MAX_REDIRECTS, ask=None) -> Response:
    """Open ``url``, following redirects; a cycle or more than
    ``max_redirects`` hops is an 'io' failure that is not retried. ``ask``
    takes the place of the opener's ``open``."""
    ask = ask or opener.open
    seen = {url}
    current = url
    for hop in range(max_redirects + 1):
        r = ask(current, start=start, timeout=timeout, hop=hop)
        if r.location is None:
            return r
        current = r.location
        if current in seen:
            raise FetchError(IO, "redirect cycle", retryable=False)
        seen.add(current)
    raise FetchError(IO, f"more than {max_redirects} redirects", retryable=False)


def skip_to(resp: Response, offset: int, chunk: int = 1 << 16) -> None:
    """Discard bytes until the stream stands at ``offset`` of the resource."""
    left = offset - resp.start
    while left > 0:
        got = resp.read(min(chunk, left))
        if not got:
            raise FetchError(SHORT_READ, "stream ended before the resume offset")
        left -= len(got)
    resp.start = max(resp.start, offset)


def with_retries(action, retries: int, retry_wait_s: float):
    """Run ``action(attempt)`` until it succeeds, fails for good, or has been
    tried ``retries + 1`` times. Returns (result, attempts); a final failure
    is re-raised with ``attempts`` set. Between attempts it waits as long as
    the server asks, and ``retry_wait_s`` at least."""
    attempt = 0
    while True:
        attempt += 1
        try:
            return action(attempt), attempt
        except Exception as e:
            error = as_fetch_error(e)
            if not error.retryable or attempt > retries or error.wait > LONGEST_WAIT:
                error.attempts = attempt
                raise error from e
        if (wait := max(retry_wait_s, error.wait)) > 0:
            time.sleep(wait)


def read_all(opener, url: str, *, retries: int = 4, retry_wait_s: float = 1.0,
             timeout: float = 60.0, max_redirects: int = MAX_REDIRECTS,
             chunk: int = 1 << 16):
    """Fetch a whole resource into memory. Returns (bytes, attempts)."""

    def attempt(_):
        r = open_following(opener, url, 0, timeout, max_redirects)
        try:
            parts = []
            while True:
                b = r.read(chunk)
                if not b:
                    break
                parts.append(b)
            data = b"".join(parts)
        finally:
            r.close()
        if r.length is not None and len(data) < r.length:
            raise FetchError(SHORT_READ, f"got {len(data)} of {r.length} bytes")
        return data

    return with_retries(attempt, retries, retry_wait_s)


def probe(opener, url: str, *, retries: int = 4, retry_wait_s: float = 1.0,
          timeout: float = 60.0, max_redirects: int = MAX_REDIRECTS) -> tuple[Response, int]:
    """What a source says of a resource without its body being read. Returns
    (closed response, attempts).

    A server that refuses to give headers alone, or gives no length with them,
    is asked as for the body, and the connection closed after the headers.
    """
    head = getattr(opener, "head", None)

    def attempt(_):
        try:
            r = open_following(opener, url, 0, timeout, max_redirects, head)
        except FetchError as e:
            if head is None or e.kind != IO or e.retryable:
                raise
            r = open_following(opener, url, 0, timeout, max_redirects, partial(head, method="GET"))
        r.close()
        if r.length is None and head is not None:
            r = open_following(opener, url, 0, timeout, max_redirects, partial(head, method="GET"))
            r.close()
        return r

    return with_retries(attempt, retries, retry_wait_s)


def probe_length(opener, url: str, **options) -> tuple[int | None, int]:
    """Advertised length without reading the payload. Returns (length, attempts)."""
    response, attempts = probe(opener, url, **options)
    return response.length, attempts
