"""Serialize and parse WARC 1.1 records (ISO 28500) stored in Zstandard frames (RFC 8878).

An archive may start with a skippable frame containing an optionally compressed dictionary. Each subsequent frame
holds one record, so records can be read directly by offset and a corrupt record does not affect the others.
"""

import base64
import hashlib
import io
import re
import struct
import sys
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for data frames, skippable frames, and the skippable frame that holds the dictionary.
DATA_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

VERSIONS = (b"WARC/1.0", b"WARC/1.1")
MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
BLANK_LINE = b"\r\n\r\n"

MAX_HEADER_BYTES = 32 << 20
MAX_DICTIONARY_BYTES = 32 << 20
# Maximum size of a binary value in Spark and Arrow.
MAX_BLOCK_BYTES = (1 << 31) - 1
SEARCH_BYTES = 64 << 10

_HEADER_NAME_PATTERN = re.compile(r"[\w!#$%&'*+.^`|~-]+", re.ASCII)
_HEADER_VALUE_PATTERNS = {
    "warc-record-id": re.compile(r"<[A-Za-z][\w+.-]*:\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}


class InvalidArchiveError(ValueError):
    """Raised when a Zstandard frame or WARC record is malformed."""


_ARCHIVE_ERRORS = (InvalidArchiveError, zstandard.ZstdError)


class Split(NamedTuple):
    """An input split covering the frames that start in the byte range [`start`, `end`).

    `dictionary_at` is the offset of the last dictionary frame before the split, if any.
    """

    start: int = 0
    end: int = sys.maxsize
    dictionary_at: int | None = None


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack("<II", DICTIONARY_MAGIC, len(compressed)) + compressed


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block digest and content length to `headers`."""
    headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = "".join(f"\r\n{name}: {value}" for name, value in headers.items())
    return b"".join((VERSIONS[-1], lines.encode(), BLANK_LINE, block, BLANK_LINE))


def find_splits(stream: BinaryIO, split_bytes: int) -> Iterator[Split]:
    """Split an archive at the first frame boundary after every `split_bytes` bytes.

    Nothing is decompressed, and the final split is not read. Frames are traversed by length, because scanning for
    the magic number would also match archives embedded in payloads.
    """
    file_size = stream.seek(0, io.SEEK_END)
    start = stream.seek(0)
    dictionary_offset = None
    while file_size - start > split_bytes:
        split_dictionary_offset = dictionary_offset
        while (offset := stream.tell()) < start + split_bytes:
            try:
                if _read_magic_number(_read_next_frame(stream)) == DICTIONARY_MAGIC:
                    dictionary_offset = offset
            except _ARCHIVE_ERRORS:
                _seek_past_corrupt_frame(stream, offset)
        yield Split(start, offset, split_dictionary_offset)
        start = offset
    if start < file_size:
        yield Split(start, file_size, dictionary_offset)


def read_records(
    stream: BinaryIO, split: Split = Split()
) -> Iterator[tuple[int, dict[str, str] | None, bytes | None, str | None]]:
    """Yield (offset, headers, payload, None) for valid records and (offset, None, None, error) for invalid ones.

    Lengths in a corrupt frame cannot be trusted, so reading resumes at the next magic number after its start.
    """
    decompressor = zstandard.ZstdDecompressor()
    if split.dictionary_at is not None:
        stream.seek(split.dictionary_at)
        # A corrupt dictionary is reported by the split that contains it.
        with suppress(*_ARCHIVE_ERRORS):
            decompressor = _create_dictionary_decompressor(_read_next_frame(stream))
    stream.seek(split.start)
    while (offset := stream.tell()) < split.end:
        try:
            if (frame := _read_next_frame(stream)) is None:
                return
            if _read_magic_number(frame) == DICTIONARY_MAGIC:
                decompressor = _create_dictionary_decompressor(frame)
            elif _read_magic_number(frame) == DATA_MAGIC:
                yield offset, *parse_record(decompressor.read_to_iter(frame)), None
        except _ARCHIVE_ERRORS as error:
            yield offset, None, None, str(error)
            _seek_past_corrupt_frame(stream, offset)


def parse_record(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Parse a record into its headers (with lowercase names) and payload (the block without any HTTP headers).

    Stops consuming chunks once the declared length is exceeded, to guard against decompression bombs.
    """
    prefix = _read_chunks_until(
        chunks, lambda buffer: BLANK_LINE in buffer or len(buffer) > MAX_HEADER_BYTES
    )
    raw_headers, _, body = prefix.partition(BLANK_LINE)
    if len(raw_headers) > MAX_HEADER_BYTES:
        raise InvalidArchiveError("the headers do not end")
    headers = _parse_headers(raw_headers)
    if (content_length := int(headers["content-length"])) > MAX_BLOCK_BYTES:
        raise InvalidArchiveError(
            f"no row can hold a Content-Length of {content_length}"
        )
    body = _read_chunks_until(
        chain([body], chunks),
        lambda buffer: len(buffer) > content_length + len(BLANK_LINE),
    )
    block = body[:content_length]
    if body[content_length:] != BLANK_LINE:
        raise InvalidArchiveError(
            f"the record does not end after its Content-Length of {content_length}"
        )
    _verify_digest(headers, "warc-block-digest", block)

    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_headers, _, payload = (
        block.partition(BLANK_LINE) if is_http else (b"", b"", block)
    )
    is_partial = headers["warc-type"] == "revisit" or headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    if not is_partial and b"transfer-encoding:" not in http_headers.lower():
        _verify_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _read_chunks_until(
    chunks: Iterator[bytes], should_stop: Callable[[bytearray], bool]
) -> bytes:
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if should_stop(buffer):
            break
    return bytes(buffer)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = re.sub(rb"\r\n[ \t]+", b" ", raw_headers).split(b"\r\n")
    if version not in VERSIONS:
        raise InvalidArchiveError("the record does not begin with a known WARC version")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.decode(errors="replace").partition(":")
        name, value = name.lower(), value.strip(" \t")
        if not (colon and _HEADER_NAME_PATTERN.fullmatch(name)):
            raise InvalidArchiveError("a header line is malformed")
        if name in headers and name in MANDATORY_HEADERS:
            raise InvalidArchiveError(f"{name} is repeated")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value

    needs_target = headers.get("warc-type") in TYPES_WITH_TARGET
    for name in (*MANDATORY_HEADERS, *(["warc-target-uri"] if needs_target else [])):
        if not headers.get(name):
            raise InvalidArchiveError(f"{name} is missing")
        if name in _HEADER_VALUE_PATTERNS and not _HEADER_VALUE_PATTERNS[
            name
        ].fullmatch(headers[name]):
            raise InvalidArchiveError(f"{name} is malformed")
    return headers


def _verify_digest(headers: Mapping[str, str], header_name: str, data: bytes) -> None:
    """Verify `data` against a Base32 or hex digest header. Missing headers and unsupported algorithms are skipped."""
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise InvalidArchiveError(f"{header_name} does not match")


def _read_magic_number(frame: bytes) -> int:
    return int.from_bytes(frame[:4], "little")


def _create_dictionary_decompressor(frame: bytes) -> zstandard.ZstdDecompressor:
    dictionary = frame[8:]
    if dictionary.startswith(zstandard.FRAME_HEADER):
        chunks = zstandard.ZstdDecompressor().read_to_iter(dictionary)
        dictionary = _read_chunks_until(
            chunks, lambda buffer: len(buffer) > MAX_DICTIONARY_BYTES
        )
    if len(dictionary) > MAX_DICTIONARY_BYTES:
        raise InvalidArchiveError("the dictionary is too large")
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _read_next_frame(stream: BinaryIO) -> bytes | None:
    """Read the next complete frame by following its block headers, without decompressing it. Return None at EOF."""
    parts = [stream.read(4)]

    def read_exact(n_bytes: int) -> bytes:
        parts.append(stream.read(n_bytes))
        if len(parts[-1]) < n_bytes:
            raise InvalidArchiveError("the archive is cut off")
        return parts[-1]

    magic = _read_magic_number(parts[0])
    if not parts[0]:
        return None
    if magic in SKIPPABLE_MAGICS:
        read_exact(int.from_bytes(read_exact(4), "little"))
    elif magic == DATA_MAGIC:
        has_checksum = read_exact(1)[0] & 4
        is_last_block = False
        read_exact(zstandard.frame_header_size(b"".join(parts)) - 5)
        while not is_last_block:
            block_header = int.from_bytes(read_exact(3), "little")
            is_last_block = block_header & 1
            is_rle_block = block_header >> 1 & 3 == 1
            block_size = block_header >> 3
            if block_size > zstandard.BLOCKSIZE_MAX:
                raise InvalidArchiveError("a Zstandard block has an impossible length")
            read_exact(1 if is_rle_block else block_size)
        read_exact(4 if has_checksum else 0)
    else:
        raise InvalidArchiveError("no Zstandard frame begins here")
    return b"".join(parts)


def _seek_past_corrupt_frame(stream: BinaryIO, offset: int) -> None:
    """Seek to the next data frame magic number after that of the corrupt frame at `offset`, or to EOF."""
    stream.seek(offset)
    # A compressed dictionary is itself a data frame after the 8-byte skippable frame header, so skip its magic too.
    offset += 9 if _read_magic_number(stream.read(4)) == DICTIONARY_MAGIC else 1
    while True:
        stream.seek(offset)
        window = stream.read(SEARCH_BYTES)
        if (magic_index := window.find(zstandard.FRAME_HEADER)) >= 0:
            stream.seek(offset + magic_index)
        if magic_index >= 0 or len(window) < SEARCH_BYTES:
            return
        offset += SEARCH_BYTES - len(zstandard.FRAME_HEADER)
