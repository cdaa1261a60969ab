"""Record-level web archive I/O: read ARC versions 1 and 2, and read and write WARC 1.1."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

# Fields of a record's header line, keyed by ARC version.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: (
        "url",
        "ip",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "offset",
        "file_name",
        "length",
    ),
}

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_READ_CHUNK_BYTES = 1 << 24


class ArchiveError(ValueError):
    """Raised when an archive is malformed and cannot be read past the current position."""


@dataclass(frozen=True)
class Record:
    """A WARC record: named fields plus a content block, split into HTTP headers (possibly empty) and a payload."""

    fields: Mapping[str, str]
    head: bytes
    payload: bytes

    def as_revisit(self, record_id: str, url: str, date: str) -> "Record":
        """Return a revisit record that omits the payload and refers to the response with an identical one."""
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": url,
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
        return Record({**self.fields, **revisit_fields}, self.head, b"")

    def to_bytes(self) -> bytes:
        """Serialize the record in WARC 1.1 format."""
        block = self.head + self.payload
        fields = {
            **self.fields,
            "WARC-Block-Digest": compute_warc_digest(block),
            "Content-Length": len(block),
        }
        header_lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"".join(
            [b"WARC/1.1\r\n", header_lines.encode(), b"\r\n", block, b"\r\n\r\n"]
        )


def compute_warc_digest(data: bytes) -> str:
    """Compute the Base32-encoded SHA-1 digest conventionally used in web archives."""
    return (
        "sha1:"
        + base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()
    )


def convert_arc(stream: BinaryIO, file_name: str) -> Iterator[Record]:
    """Convert each record of an uncompressed ARC stream to a WARC record.

    A version block becomes a warcinfo record and determines the layout of subsequent header lines. An
    HTTP capture becomes a response record, and anything else a resource record. Record ids are derived
    from ``file_name`` and the record's index, header and payload, so the output is deterministic.
    """
    version, warcinfo_id = None, None
    for index, line in enumerate(filter(bytes.strip, iter(stream.readline, b""))):
        header_line = line.rstrip(b"\r\n").decode(errors="backslashreplace")
        block = _read_block(stream, header_line.rpartition(" ")[2])
        if is_version_block := header_line.startswith("filedesc:"):
            version = next(
                (
                    candidate
                    for candidate in ARC_FIELDS
                    if block.startswith(b"%d " % candidate)
                ),
                None,
            )
        if version is None:
            raise ArchiveError("No version block of ARC 1 or 2")
        # Split from the right because crawlers left unescaped spaces in URLs.
        values = header_line.rsplit(" ", len(ARC_FIELDS[version]) - 1)
        if len(values) < len(ARC_FIELDS[version]):
            raise ArchiveError(f"Record {index} has too few fields for ARC {version}")
        header = dict(zip(ARC_FIELDS[version], values, strict=True))

        http_headers, payload = split_http_response(block)
        digest = compute_warc_digest(payload)
        record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{file_name} {index} {header_line} {digest}').urn}>"
        record_type = (
            "warcinfo"
            if is_version_block
            else "response" if http_headers else "resource"
        )
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": _to_warc_date(header["date"]),
        }
        if is_version_block:
            warcinfo_id = record_id
        else:
            fields["WARC-Target-URI"] = re.sub(
                r"[\x00-\x20]", lambda match: f"%{ord(match[0]):02X}", header["url"]
            )
            fields |= {"WARC-Warcinfo-ID": warcinfo_id, "WARC-Payload-Digest": digest}
            if header["ip"] not in ("0.0.0.0", "-"):
                fields["WARC-IP-Address"] = header["ip"]
        content_type = (
            header["content_type"]
            if "/" in header["content_type"]
            else "application/octet-stream"
        )
        fields["Content-Type"] = (
            "application/http;msgtype=response" if http_headers else content_type
        )
        yield Record(fields, http_headers, payload)


def read_warc(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of an uncompressed WARC stream, with field names lowercased."""
    for line in filter(bytes.strip, iter(stream.readline, b"")):
        if not line.startswith(b"WARC/"):
            raise ArchiveError(f"A record starts with {line[:20]!r}")
        fields, name = {}, ""
        while (
            header_line := stream.readline()
            .rstrip(b"\r\n")
            .decode(errors="backslashreplace")
        ):
            if header_line[0] in " \t" and name:
                fields[name] += " " + header_line.strip(" \t")
            else:
                name, _, value = header_line.partition(":")
                fields[name := name.lower()] = value.strip(" \t")
        block = _read_block(stream, fields.get("content-length", ""))
        is_http = fields.get("content-type", "").startswith("application/http")
        yield Record(fields, *(split_http_response(block) if is_http else (b"", block)))


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers and body; a non-HTTP block is returned entirely as the body."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_end = (
        match.end() if (match := _HEADER_END_PATTERN.search(block)) else len(block)
    )
    return block[:header_end], block[header_end:]


def _read_block(stream: BinaryIO, declared_length: str) -> bytes:
    """Read a block in chunks, so that a corrupt length cannot trigger an allocation larger than the file."""
    if not (declared_length.isascii() and declared_length.isdigit()):
        raise ArchiveError(f"{declared_length[:20]!r} is not a length")
    chunks, remaining = [], int(declared_length)
    while remaining and (chunk := stream.read(min(remaining, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise ArchiveError(f"A record of {declared_length} bytes is cut short")
    return b"".join(chunks)


def _to_warc_date(timestamp: str) -> str:
    """Convert a 14-digit UTC ARC timestamp to ISO 8601. Early files omit the seconds or the entire time of day."""
    if not re.fullmatch("[0-9]{8,17}", timestamp):
        raise ArchiveError(f"{timestamp[:20]!r} is not a time")
    try:
        return (
            datetime.fromisoformat(f"{timestamp[:8]}T{timestamp[8:14]:0<6}").isoformat()
            + "Z"
        )
    except ValueError as error:
        raise ArchiveError(f"{timestamp!r} is not a time") from error
