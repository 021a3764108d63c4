"""Binary file format for token shards. All numbers are little-endian.

    planes     for each block of `block_tokens` token IDs, one Zstandard frame per byte plane or bit plane
    index      int64 start offset of each frame, followed by the end offset of the last frame
    documents  for each document, an int64 ID, a validity flag for that ID, and an int64 token count
    footer     see `_FOOTER`

The high bytes of token IDs are far more predictable than the low bytes. Compressing planes separately gives each
its own entropy tables. The index allows random access to any token range without decoding earlier blocks.
"""

import struct
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from martwright.llm.tokenizing import TOKEN_ID_DTYPE
from martwright.llm.words import lengths_to_offsets

MAGIC = b"MWTOKEN1"
# Bits per token ID, bits per plane, tokens per block, index offset, frame count, document count, magic bytes.
_FOOTER = struct.Struct("<BBIqqq8s")
_OFFSET_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])


@dataclass(frozen=True)
class BitPlaneCodec:
    """Transposes blocks of token IDs below 2 ** `id_bits` to and from 8-bit or 1-bit planes."""

    id_bits: int
    plane_bits: int
    block_tokens: int

    def __post_init__(self):
        if (
            self.plane_bits not in (1, 8)
            or not 1 <= self.id_bits <= 32
            or self.block_tokens < 1
        ):
            raise ValueError(
                "planes have 1 or 8 bits, ids at most 32 bits, and blocks at least one id"
            )

    @property
    def shifts(self) -> range:
        return range(0, self.id_bits, self.plane_bits)

    def split(self, ids: np.ndarray) -> list[bytes]:
        planes = ((ids >> shift).astype(np.uint8) for shift in self.shifts)
        return [
            (np.packbits(plane & 1) if self.plane_bits == 1 else plane).tobytes()
            for plane in planes
        ]

    def join(self, planes: list[bytes], n_tokens: int) -> np.ndarray:
        ids = np.zeros(n_tokens, TOKEN_ID_DTYPE)
        for shift, data in zip(self.shifts, planes, strict=True):
            plane = np.frombuffer(data, np.uint8)
            ids |= (
                np.unpackbits(plane, count=n_tokens) if self.plane_bits == 1 else plane
            ).astype(TOKEN_ID_DTYPE) << shift
        return ids


class ShardWriter:
    """Streams documents into a shard, buffering less than one block of token IDs between calls."""

    def __init__(self, stream: pa.NativeFile, codec: BitPlaneCodec, level: int):
        self._stream, self._planes = stream, codec
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._offsets = [0]
        self._documents = bytearray()
        self._pending = np.empty(0, TOKEN_ID_DTYPE)
        self.n_documents = self.n_tokens = 0

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append a batch of documents. `ids` holds their concatenated token IDs."""
        columns = [
            doc_ids.fill_null(0),
            doc_ids.is_valid().to_numpy(zero_copy_only=False),
            lengths,
        ]
        self._documents += np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE).tobytes()
        self.n_documents, self.n_tokens = self.n_documents + len(
            doc_ids
        ), self.n_tokens + len(ids)
        self._pending = np.concatenate((self._pending, ids))
        while len(self._pending) >= self._planes.block_tokens:
            self._write_block()

    def finish(self) -> None:
        if len(self._pending):
            self._write_block()
        codec_params = (
            self._planes.id_bits,
            self._planes.plane_bits,
            self._planes.block_tokens,
        )
        self._stream.write(np.array(self._offsets, _OFFSET_DTYPE).tobytes())
        self._stream.write(self._documents)
        self._stream.write(
            _FOOTER.pack(
                *codec_params,
                self._offsets[-1],
                len(self._offsets) - 1,
                self.n_documents,
                MAGIC,
            )
        )

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._planes.block_tokens])
        for frame in map(self._compressor.compress, self._planes.split(block)):
            self._stream.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class ShardReader:
    """Random-access shard reader. Document d has ID `doc_ids[d]` and spans tokens `starts[d]` to `starts[d + 1]`."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = max(file.size() - _FOOTER.size, 0)
        footer = file.read_at(_FOOTER.size, footer_offset)
        if len(footer) < _FOOTER.size or not footer.endswith(MAGIC):
            raise ValueError("not a complete token shard")
        *codec_params, index_offset, n_frames, n_documents, _ = _FOOTER.unpack(footer)
        metadata = file.read_at(footer_offset - index_offset, index_offset)
        self.planes = BitPlaneCodec(*codec_params)
        self._offsets = np.frombuffer(metadata, _OFFSET_DTYPE, n_frames + 1)
        documents = np.frombuffer(
            metadata, _DOCUMENT_DTYPE, n_documents, self._offsets.nbytes
        )
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.starts = lengths_to_offsets(documents["n_tokens"])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs at positions [`start`, `end`), reading only the blocks that contain them."""
        if not 0 <= start <= end <= self.starts[-1]:
            raise IndexError(f"the shard has no ids from {start} to {end}")
        block_size = self.planes.block_tokens
        blocks = [
            self._block(block_index)
            for block_index in range(start // block_size, -(-end // block_size))
        ]
        return np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *blocks])[
            start % block_size :
        ][: end - start]

    def _block(self, block_index: int) -> np.ndarray:
        block_size = self.planes.block_tokens
        n_planes = len(self.planes.shifts)
        offsets = self._offsets[
            block_index * n_planes : (block_index + 1) * n_planes + 1
        ]
        data = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        planes = [
            self._decompressor.decompress(data[start:end])
            for start, end in pairwise(offsets - offsets[0])
        ]
        return self.planes.join(
            planes, min(block_size, self.starts[-1] - block_index * block_size)
        )
