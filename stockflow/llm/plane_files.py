"""Token id file format in which each block is transposed into separately compressed planes.

A plane holds the same byte or bit position of every id in a block. High-order planes are nearly or
entirely constant, so they compress very well. All integers are little-endian::

    frames   one zstandard frame per plane per block, least significant plane first
    index    u64 offset of each frame, followed by the end offset of the last frame
    footer   u64 id count, u32 ids per block, u32 bits per plane (8 or 1), magic bytes
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard

_MAGIC = b"IDPLANE1"
_FOOTER_FORMAT = "<QII8s"
_ID_BITS = 32


class PlaneWriter:
    """Appends token ids to a stream, buffering less than one block between calls."""

    def __init__(self, stream: BinaryIO, block_ids: int, plane_bits: int):
        if plane_bits not in (1, 8) or block_ids < 1:
            raise ValueError(
                "Planes are 1 or 8 bits wide, and a block holds at least one id"
            )
        self._stream = stream
        self._block_ids = block_ids
        self._plane_bits = plane_bits
        self._compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._waiting = np.zeros(0, "<u4")
        self._index = [0]
        self.size = 0

    def append(self, ids: np.ndarray) -> None:
        self.size += len(ids)
        self._waiting = np.concatenate((self._waiting, ids), dtype="<u4")
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block()
        footer = struct.pack(
            _FOOTER_FORMAT, self.size, self._block_ids, self._plane_bits, _MAGIC
        )
        self._stream.write(np.array(self._index, "<u8").tobytes() + footer)

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._block_ids])
        planes = block.view(np.uint8).reshape(-1, 4).T
        if self._plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        for plane in planes:
            frame = self._compressor.compress(plane.tobytes())
            self._stream.write(frame)
            self._index.append(self._index[-1] + len(frame))


class PlaneReader:
    """Reads any range of token ids, decompressing only the blocks that overlap it."""

    def __init__(self, stream: BinaryIO):
        footer_offset = stream.seek(0, 2) - struct.calcsize(_FOOTER_FORMAT)
        stream.seek(max(footer_offset, 0))
        footer = stream.read()
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("Not a complete file of token ids")
        self.size, self._block_ids, self._plane_bits, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        self._planes = _ID_BITS // self._plane_bits
        index_bytes = 8 * (-(-self.size // self._block_ids) * self._planes + 1)
        stream.seek(footer_offset - index_bytes)
        self._index = np.frombuffer(stream.read(index_bytes), "<u8")
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        self._latest = (-1, np.zeros(0, "<u4"))

    def read(self, start: int, count: int) -> np.ndarray:
        stop, chunks = start + count, [np.zeros(0, "<u4")]
        if not 0 <= start <= stop <= self.size:
            raise IndexError(
                f"Ids {start} to {stop} are not among the file's {self.size}"
            )
        while start < stop:
            block_index, offset = divmod(start, self._block_ids)
            if self._latest[0] != block_index:
                self._latest = block_index, self._read_block(block_index)
            chunks.append(self._latest[1][offset : offset + stop - start])
            start += len(chunks[-1])
        return np.concatenate(chunks)

    def _read_block(self, block_index: int) -> np.ndarray:
        frame_offsets = self._index[
            block_index * self._planes : (block_index + 1) * self._planes + 1
        ]
        self._stream.seek(int(frame_offsets[0]))
        frames = (self._stream.read(size) for size in np.diff(frame_offsets).tolist())
        planes = np.array(
            [memoryview(self._decompressor.decompress(frame)) for frame in frames]
        )
        if self._plane_bits == 1:
            bits = np.unpackbits(planes, axis=1)[:, : self._block_ids]
            planes = np.packbits(bits, axis=0, bitorder="little")
        return np.ascontiguousarray(planes.T).view("<u4").ravel()
