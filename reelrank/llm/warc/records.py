"""Build and parse WARC 1.1 records (ISO 28500): a version line, header fields, a content block and two CRLFs."""

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
RECORD_END = b"\r\n\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Extension field (allowed by the spec) that stores the id of the record's source page.
PAGE_ID_FIELD = "WARC-Page-ID"
COPY_BUFFER_BYTES = 1 << 20


class MalformedArchiveError(ValueError):
    """Raised when the input is not a sequence of complete WARC records."""


@dataclass(frozen=True)
class WarcHeader:
    """A record's raw header bytes and its parsed fields, keyed by lowercase name."""

    raw: bytes
    fields: Mapping[str, str]

    @property
    def block_bytes(self) -> int:
        length = self.fields.get("content-length", "")
        if not length.isdecimal():
            raise MalformedArchiveError(f"a record has the Content-Length {length!r}")
        return int(length)


def build_page_record(
    page_id: int | None,
    url: str | None,
    digest: str,
    size: int,
    payload: bytes,
    original: int | None,
    date: str,
) -> bytes:
    """Serialise a page as a response record, or as a revisit if ``original`` identifies a page with the same payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    if original is None:
        block += payload
    fields = {
        "WARC-Type": RESPONSE if original is None else REVISIT,
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        # Percent-encode the URL so that embedded line breaks can't terminate the field.
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
        }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + RECORD_END


def read_header(stream: BinaryIO) -> WarcHeader | None:
    """Read the next record's header, or return None at the end of the stream."""
    version = stream.readline(COPY_BUFFER_BYTES)
    while version.isspace():
        version = stream.readline(COPY_BUFFER_BYTES)
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise MalformedArchiveError(f"a record starts with {version[:20]!r}")
    lines, fields, name = [version], {}, None
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise MalformedArchiveError("the archive ends inside a header")
        lines.append(line)
        text = line.decode(errors="replace")
        if name is not None and text[0] in " \t":
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return WarcHeader(b"".join([*lines, line]), fields)


def read_block(stream: BinaryIO, header: WarcHeader) -> Iterator[bytes]:
    """Yield the content block after ``header`` in bounded chunks. Content-Length alone determines where it ends."""
    remaining = header.block_bytes
    while remaining:
        chunk = stream.read(min(remaining, COPY_BUFFER_BYTES))
        if not chunk:
            raise MalformedArchiveError("the archive ends inside a record")
        remaining -= len(chunk)
        yield chunk


def extract_payload(header: WarcHeader, block: bytes) -> bytes:
    """Return the content block with any HTTP header removed."""
    is_http = header.fields.get("content-type", "").startswith("application/http")
    return block.partition(b"\r\n\r\n")[2] if is_http else block


def _make_record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic id, so task retries write the same id and a revisit can reference its response."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"
