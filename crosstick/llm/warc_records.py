"""Serialize and parse WARC 1.1 records for HTML pages, one gzip member per record to allow random access."""

import base64
import hashlib
import string
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A WARC response or revisit record. A revisit has the original's size and digest but no payload."""

    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    payload_digest: str
    payload_bytes: int
    payload: bytes | None

    @classmethod
    def of_page(
        cls, page_id: int | None, url: str | None, payload: bytes, refers_to: int | None
    ) -> "Record":
        record_type, body = (
            ("response", payload) if refers_to is None else ("revisit", None)
        )
        return cls(
            page_id,
            _encode_uri(url),
            record_type,
            refers_to,
            _payload_digest(payload),
            len(payload),
            body,
        )

    @classmethod
    def parse(cls, member: bytes) -> "Record":
        """Parse one gzip member. Raise ValueError if the payload does not match its digest."""
        warc_header, _, remainder = zlib.decompress(member, _GZIP_WBITS).partition(
            _BLANK_LINE
        )
        fields = _parse_headers(warc_header)
        http_header, _, payload = remainder[: int(fields["Content-Length"])].partition(
            _BLANK_LINE
        )
        page_id, refers_to = (
            int(fields[key]) if key in fields else None
            for key in ("Page-ID", "Refers-To-Page-ID")
        )
        url = fields["WARC-Target-URI"]
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if fields["WARC-Type"] == "revisit":
            return cls(
                page_id,
                url,
                "revisit",
                refers_to,
                digest,
                int(_parse_headers(http_header)["Content-Length"]),
                None,
            )
        if _payload_digest(payload) != digest:
            raise ValueError(f"the payload of {url} does not match its digest")
        return cls(page_id, url, "response", None, digest, len(payload), payload)

    def member(
        self, warc_date: str, original_url: str | None, compression_level: int
    ) -> bytes:
        """Serialize the record as a gzip member. Page IDs are stored in two WARC extension fields."""
        http_fields = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": self.payload_bytes,
        }
        block = _format_headers("HTTP/1.1 200 OK", http_fields) + (self.payload or b"")
        fields = {
            "WARC-Type": self.record_type,
            "WARC-Record-ID": self._record_id(self.page_id, self.url, warc_date),
            "WARC-Date": warc_date,
            "WARC-Target-URI": self.url,
            "WARC-Payload-Digest": f"sha1:{self.payload_digest}",
            "Page-ID": self.page_id,
        }
        if self.refers_to is not None:
            fields |= {
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": self._record_id(
                    self.refers_to, _encode_uri(original_url), warc_date
                ),
                "WARC-Refers-To-Target-URI": _encode_uri(original_url),
                "WARC-Refers-To-Date": warc_date,
                "Refers-To-Page-ID": self.refers_to,
            }
        fields |= {
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        return zlib.compress(
            _format_headers("WARC/1.1", fields) + block + _BLANK_LINE,
            compression_level,
            _GZIP_WBITS,
        )

    def _record_id(self, page_id: int | None, url: str, warc_date: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {warc_date} {page_id} {self.payload_digest}').urn}>"


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _format_headers(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
