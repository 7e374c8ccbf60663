"""Serialise and parse WARC 1.1 files that store each record as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import string
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

RESPONSE, REVISIT = "response", "revisit"
# Standard WARC profile for a revisit whose payload is identical to that of the referenced record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class Record:
    """A parsed WARC record. Header names in `fields` are lowercased."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The HTTP body, without the headers."""
        return self.block.partition(_BLANK_LINE)[2]


def serialise(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Return a gzipped record, omitting null fields and adding the block's length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        _BLANK_LINE.join([header, block, b""]), compression_level, _GZIP_WBITS
    )


def parse(stream: pa.NativeFile) -> Iterator[Record]:
    """Yield the records in a stream. Raises `ValueError` if it is truncated or not valid WARC."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(1 << 14):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not buffer:
                raise ValueError(f"the record at byte {offset} is cut off")
            parts.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = (
                decompressor.unused_data if decompressor.eof else stream.read(1 << 16)
            )
        header, _, body = b"".join(parts).partition(_BLANK_LINE)
        version, *lines = header.decode(errors="replace").split("\r\n")
        pairs = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip() for name, _, value in pairs}
        content_length = int(fields.get("content-length", 0))
        if not version.startswith("WARC/") or body[content_length:] != _BLANK_LINE:
            raise ValueError(f"the gzip member at byte {offset} is not one WARC record")
        yield Record(offset, length, fields, body[:content_length])
        offset += length


def http_head(content_length: int) -> bytes:
    return (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {content_length}\r\n\r\n"
    ).encode()


def labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def as_uri(url: str | None) -> str:
    """Percent-encode characters that are unsafe in a header, such as spaces and newlines.

    A null or empty URL becomes `about:blank`.
    """
    return quote(url, safe=string.punctuation) if url else "about:blank"


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and the path within it."""
    scheme, _, rest = path.partition(":")
    if path.startswith("/") or scheme == "file":
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)


def create_file(path: str) -> pa.NativeFile:
    file_system, fs_path = resolve_filesystem(path)
    return file_system.open_output_stream(
        fs_path, compression=None, buffer_size=_BUFFER_BYTES
    )


def read_file(path: str) -> Iterator[Record]:
    file_system, fs_path = resolve_filesystem(path)
    with file_system.open_input_stream(
        fs_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        yield from parse(file)
