"""WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from string import punctuation
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"
UNKNOWN_URI = "about:blank"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
READ_BYTES = 1 << 14
BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A WARC record's header fields and content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The HTTP body of the content block."""
        return self.block.partition(BLANK_LINE)[2]

    def compressed(self, level: int) -> bytes:
        """Serialize to a gzip member with no timestamp, recomputing the content length and block digest."""
        fields = {
            **self.fields,
            "WARC-Block-Digest": compute_digest(self.block),
            "Content-Length": len(self.block),
        }
        header = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
        )
        return zlib.compress(
            b"".join([header.encode(), BLANK_LINE, self.block, BLANK_LINE]),
            level,
            GZIP_WINDOW,
        )


def compute_digest(content: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, prefixed with `sha1:`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(key: bytes) -> str:
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.sha1(key).digest()[:16], version=5)}>"


def build_info_record(file_name: str, date: str) -> Record:
    """Build the `warcinfo` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{date} {file_name}".encode()),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return Record(fields, b"software: rollmark\r\nformat: WARC File Format 1.1\r\n")


def build_page_record(
    date: str,
    key: bytes,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_key: bytes | None,
) -> Record:
    """Build a page's response record, or a revisit record without the payload if `original_key` is given.

    Whitespace, control characters and non-ASCII characters in the URL are percent-encoded.
    """
    fields = {
        "WARC-Type": REVISIT if original_key else RESPONSE,
        "WARC-Record-ID": _record_id(date.encode() + key),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=punctuation) if url else UNKNOWN_URI,
        "WARC-Payload-Digest": compute_digest(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    if page_id is not None:
        fields[PAGE_ID_FIELD] = str(page_id)
    if original_key:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date.encode() + original_key),
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    return Record(
        fields, http_headers.encode() + BLANK_LINE + (b"" if original_key else payload)
    )


def _parse_record(member: bytes) -> Record:
    header, _, rest = member.partition(BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    record = Record(fields, rest[: int(fields["Content-Length"])])
    if (
        rest[len(record.block) :] != BLANK_LINE
        or compute_digest(record.block) != fields["WARC-Block-Digest"]
    ):
        raise ValueError("a block does not match its length or digest")
    if (
        fields["WARC-Type"] == RESPONSE
        and compute_digest(record.payload) != fields["WARC-Payload-Digest"]
    ):
        raise ValueError("a payload does not match its digest")
    return record


def read_records(stream: BinaryIO) -> Iterator[tuple[int, Record]]:
    """Yield (gzip member offset, record) for each record in the stream, verifying its digests."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(READ_BYTES):
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        chunks = []
        start = offset
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(READ_BYTES)):
                raise ValueError("the file ends inside a record")
            chunks.append(decompressor.decompress(buffer))
            offset = offset + len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield start, _parse_record(b"".join(chunks))
