"""Derive metadata and plain-text records from WARC response records.

Each response gives two new records that refer to it: ``metadata`` with its HTTP headers, title
and links as JSON, and ``conversion`` with the text of the page.  New records take over target
and date, name the digest of the payload they were made from, and have an identifier derived
from the response's, so building them again gives the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = """record_id string, warc_type string, refers_to string, target_uri string, date string,
    content_type string, source_payload_digest string, block_digest string, block string"""
_COLUMNS = [c.split()[0] for c in SCHEMA.split(",")]

_HIDDEN = re.compile(r"<(!--)|<(script|style|noscript|template)\b", re.I)
_TITLE = re.compile(r"<(title)\b", re.I)
_CLOSERS = {"!--": re.compile("-->"), **{name: re.compile(rf"</{name}\s*>", re.I) for name in (
    "script", "style", "noscript", "template", "title")}}
_BREAK = re.compile(r"<(?:/?(?:p|div|h[1-6]|li|ul|ol|tr|table|section|article|header|footer|nav|pre|blockquote)|br)"
                    r"\b[^>]*>", re.I)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
_ANCHOR = re.compile(r"<a\b", re.I)
_HREF = re.compile(r"\bhref\s*=\s*", re.I)
_VALUE = re.compile(r""""([^"]*)"|'([^']*)'|([^\s>"']+)""")
_LONG_NUMBER = re.compile(r"&#([0-9]{9,});?")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-f]{1,8})\s*(?:;[^\r\n]*)?\r\n", re.I)
_PIECE = 1 << 16


def digest(block: bytes) -> str:
    """A labelled digest as WARC headers carry it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in order and payload of an HTTP response."""
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    pairs = (line.partition(":") for line in lines if ":" in line)
    return status, [(name.strip(), value.strip()) for name, _, value in pairs], payload


def unchunked(body: bytes) -> bytes:
    """A chunked body in one piece; one that is not chunked as it is, one cut short as far as it goes."""
    parts, at = [], 0
    while size := _CHUNK_SIZE.match(body, at):
        end = size.end() + int(size[1], 16)
        parts.append(body[size.end():end])
        at = end + 2
        if end == size.end():
            break
    return b"".join(parts) if parts else body


def _inflated(body: bytes, window: int) -> bytes:
    parts, rest, stream = [], b"", zlib.decompressobj(window)
    try:
        for at in range(0, len(body), _PIECE):
            rest = body[at:at + _PIECE]
            while rest:
                parts.append(stream.decompress(rest))
                rest = stream.unused_data
                if stream.eof:
                    stream = zlib.decompressobj(window)
    except zlib.error:
        pass
    return b"".join(parts)


def decoded_payload(payload: bytes, codings: str) -> bytes:
    """The payload without its content codings, of which gzip and deflate are known.

    What a broken stream gave before it broke is kept.  A payload that is not compressed at all,
    as archives often store it, is taken as it is.  One in another coding has no readable text.
    """
    for coding in reversed([c.strip().lower() for c in codings.split(",")]):
        if coding in ("gzip", "x-gzip", "deflate"):
            payload = _inflated(payload, 47) or coding == "deflate" and _inflated(payload, -15) or payload
        elif coding not in ("", "identity"):
            return b""
    return payload


def decoded_text(payload: bytes, charset: str | None) -> str:
    """Text in the declared encoding, or in UTF-8 if there is no such encoding for text."""
    try:
        text = payload.decode(charset or "utf-8", "replace")
    except (LookupError, UnicodeError):
        text = payload.decode("utf-8", "replace")
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace") if charset else text


def closed_elements(page: str, opener: re.Pattern) -> Iterator[tuple[int, int, int, int]]:
    """Start, inner start, inner end and end of each element that is closed, outermost first.

    An element of which no end follows is looked for once, so the time taken follows the page's length.
    """
    unclosed, at = set(), 0
    while found := opener.search(page, at):
        name, at = found[found.lastindex].lower(), found.end()
        if name not in unclosed:
            closer = _CLOSERS[name].search(page, at)
            if closer:
                yield found.start(), at, closer.start(), closer.end()
                at = closer.end()
            else:
                unclosed.add(name)


def _without(page: str, opener: re.Pattern, instead: str) -> str:
    kept, at = [], 0
    for start, _, _, end in closed_elements(page, opener):
        kept += [page[at:start], instead]
        at = end
    return "".join([*kept, page[at:]])


def _replaced(tag: re.Pattern, instead: str, text: str) -> str:
    """Tags replaced; behind the last ``>`` there can be none, so that part is not searched."""
    end = text.rfind(">") + 1
    return tag.sub(instead, text[:end]) + text[end:]


def _unescaped(text: str) -> str:
    """Entities resolved; a number too large for any character becomes a replacement character."""
    def short(number: re.Match) -> str:
        digits = number[1].lstrip("0")
        return f"&#{digits or 0};" if len(digits) < 9 else "\ufffd"
    return html.unescape(_LONG_NUMBER.sub(short, text))


def page_title(page: str) -> str | None:
    """The page's first title, white space collapsed."""
    for _, start, end, _ in closed_elements(page, _TITLE):
        return " ".join(_unescaped(page[start:end].partition(">")[2]).split())
    return None


def page_text(page: str) -> str:
    """Visible text: blocks on lines of their own, white space collapsed, entities resolved."""
    shown = _without(_without(page, _HIDDEN, " "), _TITLE, "")
    visible = _replaced(_TAG, "", _replaced(_BREAK, "\n", shown))
    lines = (" ".join(_unescaped(line).split()) for line in visible.split("\n"))
    return "\n".join(line for line in lines if line)


def page_links(page: str, base: str) -> list[str]:
    """Targets of all links in order, resolved against the page's address; broken ones as written."""
    shown, found, at, tag_end = _without(page, _HIDDEN, " "), [], 0, 0
    while anchor := _ANCHOR.search(shown, at):
        at = anchor.end()
        if tag_end < at:
            tag_end = shown.find(">", at)
            if tag_end < 0:
                tag_end = len(shown)
        for name in _HREF.finditer(shown, at, tag_end):
            value = _VALUE.match(shown, name.end())
            if value:
                link, at = _unescaped(value[value.lastindex]).strip(), value.end()
                try:
                    found.append(urljoin(base, link))
                except ValueError:
                    found.append(link)
                break
        else:
            at = tag_end
    return found


def _derived(record_id: str, uri: str | None, date: str | None, block: bytes, stated: str | None) -> Iterator[tuple]:
    status, headers, payload = split_response(block)
    first = {name.lower(): value for name, value in reversed(headers)}
    if "chunked" in first.get("transfer-encoding", "").lower():
        payload = unchunked(payload)
    charset = re.search(r"charset=[\"']?([\w.:-]+)", first.get("content-type", ""), re.I)
    page = decoded_text(decoded_payload(payload, first.get("content-encoding", "")), charset and charset[1])
    facts = {"status": status, "headers": headers, "title": page_title(page), "links": page_links(page, uri or "")}
    for warc_type, content_type, text in (
            ("metadata", "application/json", json.dumps(facts, ensure_ascii=False)),
            ("conversion", "text/plain; charset=utf-8", page_text(page))):
        name = uuid.uuid5(uuid.NAMESPACE_URL, f"{record_id} {warc_type}")
        yield (f"<urn:uuid:{name}>", warc_type, record_id, uri, date, content_type,
               stated or digest(payload), digest(text.encode("utf-8", "surrogatepass")), text)


def derivatives(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for each row of ``responses``.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` and the HTTP response as binary
    ``block``, and may have the ``payload_digest`` that the source record states, which is then
    carried over; other columns are ignored.  Chunked, gzip and deflate bodies are decoded.  A null block counts as empty and gives empty text.
    Rows without ``record_id`` cannot be referred to and give nothing.  Repeated rows give
    repeated records.  Bytes that do not fit the page's encoding become replacement characters.
    """

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r for source in zip(*(c.to_pylist() for c in batch.columns)) if source[0] is not None
                    for r in _derived(*source[:3], source[3] or b"", source[4])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.string()) for c in (zip(*rows) if rows else [()] * len(_COLUMNS))],
                names=_COLUMNS)

    stated = F.col("payload_digest") if "payload_digest" in responses.columns else F.lit(None)
    return responses.select("record_id", "target_uri", "date", "block", stated.cast("string")).mapInArrow(derive, SCHEMA)


def serialized(record: dict) -> bytes:
    """One derived record in WARC/1.1 form."""
    block = record["block"].encode()
    headers = [("WARC-Type", record["warc_type"]), ("WARC-Record-ID", record["record_id"]),
               ("WARC-Refers-To", record["refers_to"]), ("WARC-Target-URI", record["target_uri"]),
               ("WARC-Date", record["date"]), ("WARC-Source-Payload-Digest", record["source_payload_digest"]),
               ("WARC-Block-Digest", record["block_digest"]), ("Content-Type", record["content_type"]),
               ("Content-Length", str(len(block)))]
    lines = [f"{name}: {value}\r\n" for name, value in headers if value is not None]
    return b"WARC/1.1\r\n" + "".join(lines).encode() + b"\r\n" + block + b"\r\n\r\n"
