"""URL filter, chat formatting, secret scan and main-text extraction on small rows.

All URLs, chat turns, credentials and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from urlferry.llm import chat_format, html_text, secret_scan, url_filter


def test_urls_follow_the_longest_rule(spark):
    rules = url_filter.parse_rules(spark, url_filter.PAGE_RULES + "block org/fr/spam\nallow org/fr/spam")
    cases = {
        "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://A.Example.NET/de?x=/en/": ("a.example.net", "/de", "net/", "block"),
        "http://example.com/de/1#top": ("example.com", "/de/1", "example.com/de/", "block"),
        "http://badexample.com/de/1": ("badexample.com", "/de/1", None, "allow"),
        "http://x.org/fr/spam/1": ("x.org", "/fr/spam/1", "org/fr/spam", "block"),
        "http://net": ("net", "", None, "allow"),
        "//no.scheme.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(u, "kept", "replaced") for u in cases] * 2
    got = url_filter.judge_urls(spark.createDataFrame(rows, "url string, other string, Host string"), rules).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url] and r.other == "kept"
    empty = spark.createDataFrame([], "url string")
    assert url_filter.judge_urls(empty, rules).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(spark.createDataFrame(rows, "url string, a string, b string"), rules.limit(0), default="block").collect()} == {"block"}


def test_chats_read_back_exactly(spark):
    tricky = ["\\### Assistant: </turn> ok", "<|turn|>assistant<|text|>x<|end|>", "<", "\\", "<\\|", "\\\\<|", "", "a\nb", "é😀" * 5000]
    rows = [(1, 0, "user", tricky[0]), (1, 1, "assistant", tricky[0]), (None, None, None, None)]
    rows += [(2, i, "user<|" if i % 2 else "assistant", t) for i, t in enumerate(tricky)] + [(3, 5, "user", None)] * 2
    df = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, segments string")
    got = {r.conv_id: r for r in chat_format.chat_digests(df).collect()}
    assert set(got) == {1, 2, 3, None}
    for conv, r in got.items():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(t for role, t in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert got[1].order_valid and not any(got[c].order_valid for c in (2, 3, None))
    assert chat_format.format_chats(df.limit(0)).count() == 0


def test_secrets_of_each_kind(spark):
    random = "q7Zp1Xv9Lk3Rt8Wb2Nc6"
    texts = [
        "api_key = 'abc123' and token: abc", "AKIA" + "A1" * 8, "x " + "0a1b2c3d" * 3, f"run {random} end", "a" * 100_000,
        "TOKEN=" + random, "123e4567-e89b-12d3-a456-426614174000", "token: token = abcdefgh", "é password:secret1", "", None]
    got = [[tuple(s) for s in r[0]] for r in spark.createDataFrame([(t,) for t in texts], "text string")
           .select(secret_scan.secret_spans(F.col("text"))).collect()]
    assert got == [
        [("assign", 11, 17)], [("access", 0, 20)], [("hex", 2, 26)], [("entropy_token", 4, 24)], [("hex", 0, 100_000)],
        [("assign", 6, 26)], [], [], [("assign", 11, 18)], [], []]
    df = spark.createDataFrame([(1, texts[0], "m"), (2, None, None), (2, None, None)], "id long, text string, mask string")
    assert sorted(map(str, (r.text for r in secret_scan.mask_secrets(df).collect()))) == ["None", "None", "api_key = '[secret]' and token: abc"]


def test_listed_secrets_are_whole_matches(spark, tmp_path):
    texts = ["my api_key = 'abc123', AKIA" + "A1" * 8, "é Password:secret1 token=" + "0a1b2c3d" * 3, None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in secret_scan.document_secrets_from_tables(spark, str(tmp_path)).collect()}
    listed = ["assign:3:20,access:23:43", "assign:2:18,assign:19:49,hex:25:49", ""]
    assert [(r.n_assign, r.n_access, r.n_hex) for _, r in sorted(got.items())] == [(1, 1, 0), (2, 0, 1), (0, 0, 0)]
    for i, spans in enumerate(listed):
        assert got[i].spans == spans and got[i].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()


def test_entropy_is_that_of_the_best_window():
    from collections import Counter
    from math import isclose, log2

    text = "aaaaaaaaabcdefghijaaaabbbb0123456789xyz"
    windows = [text[i:i + 10] for i in range(len(text) - 9)]
    best = max(-sum(n / 10 * log2(n / 10) for n in Counter(w).values()) for w in windows)
    assert isclose(secret_scan.highest_entropy(text, 10), best, abs_tol=1e-9)


def test_main_text(spark):
    around = "<nav><a href='/a'>Menu</a></nav><div class='cookie-notice'>We use cookies, many, many cookies.</div>"
    body = "<h1>A&amp;B</h1><p>One, <b>t</b>wo,\n  three.<br>Four<p>Five &eacute;<ul><li>Six<li>Seven</ul>"
    after = ("<form><p>Your name, please, now</p></form><section id=comments><p>First, really, I say, first!</p></section>"
             "<aside><p>Read, this, too</p></aside><footer>&copy; 2026</footer>")
    pages = {
        f"<html><head><title>T</title><script>var t='</p>';</script></head><body>{around}<article>{body}</article>{after}</body></html>":
            "A&B One, two, three. Four Five é Six Seven",
        f"<body>{around}<div id=x><div><p>Some text, which goes on, and on.</p></div><div><p>More text, which ends, here.</p></div></div>{after}":
            "Some text, which goes on, and on. More text, which ends, here.",
        "<article><p>Cut off, in the middle, of a <a hre": "Cut off, in the middle, of a",
        "no markup": "no markup", "": "", None: "", "<nav>only a menu</nav>": "",
        "<article>" + "<p>long, text</p>" * 20_000 + "</article>": " ".join(["long, text"] * 20_000),
    }
    df = spark.createDataFrame([(h, "x", 1) for h in pages] * 2, "html string, TEXT string, n int")
    got = html_text.extract_text(df)
    assert got.columns == ["n", "text"]
    assert [r.text for r in got.collect()] == list(pages.values()) * 2


def test_a_stray_quote_in_a_tag_swallows_no_text():
    page = """<article><p>One<img alt="a"">two<img alt="b"">three <a title='x>y' href=a"b>four</a><i class = "ad">not</i></article>"""
    assert html_text.main_text(page) == "Onetwothree four"


def test_what_holds_the_article_is_never_dropped():
    text = "".join(f"<p>Part {i} of the text, which goes on, and on, for a while.</p>" for i in range(6))
    want = " ".join(f"Part {i} of the text, which goes on, and on, for a while." for i in range(6))
    menu = "<nav><a href=/>Home</a></nav><div class=cookie-notice><p>We use cookies, many, many.</p></div><div class='main-menu'>Menu</div>"
    notes = "<label>Name</label><input><section class='comments'><article><p>First, I say!</p></article></section><footer><p>Imprint, and more</p></footer>"
    for start, end in (
            ("<form id=aspnetForm>", "</form>"), ("<form><article>", "</article></form>"), ("<div class='content no-sidebar'>", "</div>"),
            ("<div class=has-sidebar><article>", "</article></div>"), ("<div class=widget><main>", "</main></div>"),
            ("<article><section id='related-work'>", "</section></article>"), ("<section class='social-science'>", "</section>"),
            ("<main><form class=form>", "</form></main>"), ("<head><title>T</title><div>", "</div>")):
        assert html_text.main_text(f"{start}{menu}{text}{notes}{end}") == want, start
        assert html_text.main_text(f"{menu}{start}{text}{end}{notes}") == want, start
    short = "<article><p>Short.</p></article>"
    assert html_text.main_text(f"{short}<section id=comments>{text}</section><form>{text}</form><aside>{text}</aside>") == "Short."


def test_the_whole_article_is_kept_around_its_densest_part():
    long = "<p>" + "Words, and more words. " * 20 + "</p>"
    table = "<table><tbody>" + ("<tr>" + "<td>1</td>" * 10 + "</tr>") * 20 + "</tbody></table>"
    links = "<div><a href=/a>One</a> <a href=/b>Two</a> <a href=/c>Three</a></div>"
    for page in (
            f"<article>{long * 8}{table}</article>", f"<div>{long * 8}{table}</div>",
            f"<article><h1>Head</h1><p>Lead</p><div><div>{long * 10}</div></div></article>",
            f"<main><h1>Head</h1><p>Lead</p><div><div>{long * 10}</div></div></main>",
            f"<div><h1>Head</h1><p>Lead</p><div><div>{long * 10}</div></div>The <b>end</b></div>",
            f"<div>Direct <b>text</b> first<div>{long * 3}</div>and last</div>"):
        want = " ".join(re.sub(r"</?(?!b>)\w+>", " ", page).replace("<b>", "").replace("</b>", "").split())
        assert html_text.main_text(f"<body>{links}{page}<a href=/d>Four</a></body>") == want, page[:60]


def test_secrets_beside_known_ones_and_without_digits_are_found():
    allow = secret_scan.allow_list(secret_scan.ALLOWED)
    access, key, letters = "AKIA" + "B2" * 8, "hT9/vQx2LmZ+8sKdW4pRyN7cGfJ1uEbA6oXi3VtM", "qZpXvLkRtWbNcGfJhDsY"  # made up
    for text, secrets in {
            f"{access}/{key}": [access, key], f"{'0a1b2c3d' * 3}-{key}": ["0a1b2c3d" * 3, key], f"{key}_token=abc123": [key, "abc123"],
            f"see {letters} here": [letters]}.items():
        masked = secret_scan.mask_text(text, secret_scan.find_spans(text, allow), "*")
        assert not any(s in masked for s in secrets) and masked.count("*") == len(secrets), masked


def test_paths_and_slugs_are_no_secrets():
    allow = secret_scan.allow_list(secret_scan.ALLOWED)
    token, key = "q7Zp1Xv9Lk3Rt8Wb2Nc6", "hT9/vQx2LmZ+8sKdW4pRyN7cGfJ1uEbA6oXi3VtM"  # made up
    for url in ("https://a.org/news/2024/05/government-announces-new-budget", "/wiki/List_of_countries_by_population_2020",
                "/questions/11227809/why-is-processing-a-sorted-array-faster", "/images/IMG_20240501_123456-large-1024x768.jpg",
                "/files/123e4567-e89b-12d3-a456-426614174000/view", "/api/AbstractSingletonProxyFactoryBean"):
        assert secret_scan.find_spans(url, allow) == [], url
        for secret in (token, key):
            text = f"{url}/{secret}"
            masked = secret_scan.mask_text(text, secret_scan.find_spans(text, allow), "*")
            assert secret not in masked and masked.endswith("*") and masked.startswith(url[:20]), masked


@pytest.mark.parametrize("html", [
    "<p>text</p>" + "if a <b and " * 40_000, "<div>" * 40_000 + "text" + "</b>" * 40_000, "<b><p>some, text</p>" * 40_000,
    "<ul><li>item" * 40_000, "<div class=menu>" * 40_000 + "text", "text<script>" + "</script " * 40_000,
], ids=["tags without an end", "stray end tags", "unclosed elements", "nested lists", "nested menus", "script without an end"])
def test_long_pages_take_time_in_proportion(html):
    began = time.process_time()
    assert html_text.main_text(html)
    assert time.process_time() - began < 15  # minutes, if each tag were compared with all others


def test_long_lists_of_secrets_take_time_in_proportion():
    # made-up digests
    digests = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(40_000)]
    allowed = secret_scan.allow_list(secret_scan.ALLOWED)
    began = time.process_time()
    assert len(secret_scan.find_spans("\n".join(digests), allowed)) == len(digests)
    assert secret_scan.find_spans("/".join(f"theword/{d[:22].upper()}" for d in digests), allowed)
    assert time.process_time() - began < 15


def slow_verdict(url: str | None) -> tuple:
    """Every rule is tried on the URL, and the longest that fits decides."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for line in url_filter.PAGE_RULES.split("\n"):
        if line:
            action, rule = line.split()
            of, _, prefix = rule.partition("/")
            if f".{host}".endswith(f".{of}") and path.startswith(f"/{prefix}"):
                fits.append((len(rule), rule, action))
    return (host, path, *max(fits)[1:]) if fits else (host, path, None, "allow")


def test_verdicts_equal_those_of_trying_every_rule(spark):
    rng = random.Random(4)  # the URLs are made up for the test
    urls = [None, "", "example.net/en/", "x://", "http://NET", "http://net/", "http://É.net/en/", "http://.net/x", "http://a..org/fr/x"]
    for _ in range(1500):
        host = ".".join(rng.choices(["example", "net", "com", "org", "www", "Net", "xnet"], k=rng.randint(1, 4)))
        urls.append(f"http://{host}" + "".join(rng.choices(["/", "en", "de", "fr", "/en/", "/de/", "/fr/", "?", "#", "x"], k=rng.randint(0, 5))))
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = url_filter.judge_urls(df, url_filter.parse_rules(spark, url_filter.PAGE_RULES)).collect()
    assert sorted((r.url or "", r.host, r.path, str(r.rule), r.verdict) for r in got) == sorted(
        (u or "", h, p, str(rule), v) for u in urls for h, p, rule, v in [slow_verdict(u)])
