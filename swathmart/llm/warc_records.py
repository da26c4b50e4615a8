"""Serialize and parse WARC 1.1 response and revisit records."""

from base64 import b32encode
from hashlib import sha1
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote, unquote

RESPONSE, REVISIT = "response", "revisit"

# The standard WARC profile for a revisit whose payload is identical to the referenced record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


class WarcRecord(NamedTuple):
    """A parsed WARC record. A revisit has no payload and references its response by `original_id`."""

    record_id: str
    page_id: int | None
    url: str | None
    record_type: str
    original_id: str | None
    payload_digest: str
    payload: bytes | None


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of `content`."""
    return b32encode(sha1(content).digest()).decode()


def serialize_record(
    record_id: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: str | None,
    date: str,
) -> bytes:
    """Serialize a response record, or a revisit without the payload if `original_id` is given."""
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _BLANK_LINE
        + (b"" if original_id else payload)
    )
    target_uri = None if url is None else quote(url, safe=punctuation)
    fields = {
        "WARC-Type": REVISIT if original_id else RESPONSE,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Refers-To": original_id and f"<{original_id}>",
        "WARC-Profile": original_id and _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        # Two custom fields. Page-URL preserves the original URL if the target URI needed escaping.
        "Page-ID": page_id,
        "Page-URL": None if target_uri == url else quote(url, safe=""),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(content: bytes) -> WarcRecord:
    """Parse the output of `serialize_record`. Raise `ValueError` on a length or digest mismatch."""
    header, _, body = content.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields.get("Content-Length", 0))
    if version != _VERSION or body[length:] != _BLANK_LINE:
        raise ValueError("not a whole WARC record")
    expected_digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == RESPONSE:
        payload = body[body.index(_BLANK_LINE) + len(_BLANK_LINE) : length]
        if digest(payload) != expected_digest:
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} has another digest"
            )
    return WarcRecord(
        record_id=fields["WARC-Record-ID"].strip("<>"),
        page_id=int(fields["Page-ID"]) if "Page-ID" in fields else None,
        url=(
            unquote(fields["Page-URL"])
            if "Page-URL" in fields
            else fields.get("WARC-Target-URI")
        ),
        record_type=fields["WARC-Type"],
        original_id=fields.get("WARC-Refers-To", "").strip("<>") or None,
        payload_digest=expected_digest,
        payload=payload,
    )
