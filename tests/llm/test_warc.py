"""Derived WARC records: odd encodings, broken markup, and plain patterns as a slow second version."""

from __future__ import annotations

import gzip
import html
import json
import random
import re
import time
import zlib

import pytest

from intervallake.llm.warc import derivatives, digest, page_links, page_text, page_title

HIDDEN = re.compile(r"<!--.*?-->|<(script|style|noscript|template)\b.*?</\1\s*>", re.S | re.I)
TITLE = re.compile(r"<title>(.*?)</title\s*>", re.S | re.I)
BREAK = re.compile(r"<(?:/?(?:p|div)|br)\b[^>]*>", re.I)
LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)


def plain_text(page):
    visible = re.sub(r"<[/!?a-zA-Z][^>]*>", "", BREAK.sub("\n", TITLE.sub("", HIDDEN.sub(" ", page))))
    lines = (" ".join(html.unescape(line).split()) for line in visible.split("\n"))
    return "\n".join(line for line in lines if line)


def test_broken_markup_equals_plain_patterns():
    """The pages are made up of random pieces of markup."""
    pieces = ["<!--", "-->", "<script>", "<SCRIPT ", "</script >", "<style>", "</style>", "<title>", "</Title>", "<p>",
              "</div>", "<br", ">", "<", "<a ", "<a href=x>", "<a class=b href = 'y z'>", 'href="/q?a&amp;b"', "</a>", " one ",
              "two", "&lt;", "\n", "'"]
    draw = random.Random(7)
    for _ in range(20_000):
        page = "".join(draw.choices(pieces, k=draw.randrange(14)))
        assert page_text(page) == plain_text(page), page
        title = TITLE.search(page)
        assert page_title(page) == (title and " ".join(html.unescape(title[1]).split())), page
        links = [html.unescape("".join(g)).strip() for g in LINK.findall(HIDDEN.sub(" ", page))]
        assert page_links(page, "") == links, page


@pytest.mark.parametrize("piece", ["<!--", "<script ", "<title>", "<title ", "<a ", "<p ", "<a href=", "<a href='", "<a<p>", "</script", "&#1"])
def test_a_megabyte_of_unclosed_markup(piece):
    page = piece * (1_000_000 // len(piece))
    began = time.process_time()
    page_text(page), page_title(page), page_links(page, "http://a.example/")
    assert time.process_time() - began < 10


def test_encodings(spark):
    text = "<title>Größe</title><p>Straße &#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;"
    shown = "Straße � A"
    body = text.encode()
    chunked = b"".join(b"%x;note\r\n%s\r\n" % (len(body[i:i + 999]), body[i:i + 999]) for i in range(0, len(body), 999))
    raw = zlib.compressobj(wbits=-15)
    zipped = gzip.compress(body[:50]) + gzip.compress(body[50:])
    cases = [
        ("", "", body, shown), ("; charset=idna", "", body, shown), ("; charset=undefined", "", body, shown),
        ("; charset=hex", "", body, shown), ("; charset=latin-1", "", text.encode("latin-1"), shown),
        ("; charset=unicode_escape", "", rb"a\ud800b", "a�b"),
        ("", "Content-Encoding: gzip\r\n", zipped, shown), ("", "Content-Encoding: gzip\r\n", body, shown),
        ("", "Content-Encoding: deflate\r\n", zlib.compress(body), shown),
        ("", "Content-Encoding: deflate\r\n", raw.compress(body) + raw.flush(), shown),
        ("", "Content-Encoding: br\r\n", b"\x0b\x02\x80", ""),
        ("", "Transfer-Encoding: chunked\r\n", chunked + b"0\r\n\r\n", shown),
        ("", "Transfer-Encoding: chunked\r\n", chunked, shown), ("", "Transfer-Encoding: chunked\r\n", body, shown),
    ]
    rows = [(str(i), None, None, f"HTTP/1.1 200 OK\r\nContent-Type: text/html{kind}\r\n{more}\r\n".encode() + payload,
             "sha1:STATED" if i == 0 else None) for i, (kind, more, payload, _) in enumerate(cases)]
    found = derivatives(spark.createDataFrame(
        rows, "record_id string, target_uri string, date string, block binary, payload_digest string")).collect()
    assert {int(r.refers_to): r.block for r in found if r.warc_type == "conversion"} == {
        i: case[3] for i, case in enumerate(cases)}
    digests = {int(r.refers_to): r.source_payload_digest for r in found}
    assert digests[0] == "sha1:STATED" and digests[11] == digests[1] == digest(body) and digests[6] == digest(zipped)
    assert json.loads(next(r.block for r in found if r.warc_type == "metadata"))["title"] == "Größe"
