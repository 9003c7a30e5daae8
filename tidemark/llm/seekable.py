"""Reader and writer for token files, which follow the Zstandard seekable format.

=================  ==========================================================================
document frames    one independent Zstandard frame of little-endian token ids per document
document index     a skippable frame: the bytes per token id, then each document's 64-bit id
seek table         a skippable frame: compressed size, original size and checksum per frame
=================  ==========================================================================

A reader loads the seek table and document index, then fetches only the frames it needs. ``zstd -d``
decompresses a whole file to raw token ids.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tidemark.errors import InputError
from tidemark.llm.arrays import sizes_to_offsets

# Two of the sixteen skippable-frame magic numbers, and the magic number of the seekable footer.
INDEX_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80

_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"
_HEADER_BYTES, _ENTRY_BYTES, _FOOTER_BYTES = map(
    struct.calcsize, (_HEADER, _ENTRY, _FOOTER)
)
# Adjacent frames are coalesced into reads of roughly this many bytes.
_READ_BYTES = 4 << 20


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class TokenFileWriter:
    """Appends documents to a stream, buffering 20 bytes of metadata per document until :meth:`finish`."""

    def __init__(self, stream: pa.NativeFile, id_bytes: int, level: int = 3) -> None:
        self._stream, self._type = stream, f"<u{id_bytes}"
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._index = bytearray([id_bytes])
        self._table = bytearray()

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        content = ids.astype(self._type).tobytes()
        self._index += struct.pack("<q", doc_id)
        self._write_frame(self._compressor.compress(content), content)

    def finish(self) -> None:
        self._write_frame(
            struct.pack(_HEADER, INDEX_MAGIC, len(self._index)) + self._index, b""
        )
        seek_table = self._table + struct.pack(
            _FOOTER, len(self._table) // _ENTRY_BYTES, CHECKSUM_FLAG, SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_HEADER, SEEK_TABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._table += struct.pack(_ENTRY, len(frame), len(content), _checksum(content))


class TokenFileReader:
    """Provides random access to the documents in a token file. Raises :class:`InputError` on corrupt data.

    ``doc_ids`` lists the documents, and ``token_starts`` holds each one's token offset within the file.
    """

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.size() - _FOOTER_BYTES
        num_frames, flags, magic = (
            struct.unpack(_FOOTER, file.read_at(_FOOTER_BYTES, footer_offset))
            if footer_offset > 0
            else (0, 0, 0)
        )
        if (flags, magic) != (
            CHECKSUM_FLAG,
            SEEKABLE_MAGIC,
        ) or not 0 < num_frames * _ENTRY_BYTES < footer_offset:
            raise InputError("A token file doesn't end with a seek table")
        seek_table = np.frombuffer(
            file.read_at(
                num_frames * _ENTRY_BYTES, footer_offset - num_frames * _ENTRY_BYTES
            ),
            "<u4",
        ).reshape(-1, 3)
        self._offsets = sizes_to_offsets(seek_table[:, 0].astype(np.int64))
        self._checksums = seek_table[:, 2]
        if self._offsets[-1] + _HEADER_BYTES + seek_table.nbytes != footer_offset:
            raise InputError("The seek table of a token file doesn't fit its size")
        index = file.read_at(int(seek_table[-1, 0]), int(self._offsets[-2]))
        self._type = np.dtype(f"<u{index[_HEADER_BYTES]}")
        self.doc_ids = np.frombuffer(index, "<i8", offset=_HEADER_BYTES + 1)
        self.token_starts = sizes_to_offsets(
            seek_table[:-1, 1].astype(np.int64) // self._type.itemsize
        )

    def read(
        self, frame_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Yield ``(frame indices, token ids)`` in batches of a few megabytes. Indices must be in ascending order."""
        batch_ids = (
            sizes_to_offsets(
                self._offsets[frame_indices + 1] - self._offsets[frame_indices]
            )[:-1]
            // _READ_BYTES
        )
        for batch in filter(
            len, np.split(frame_indices, np.flatnonzero(np.diff(batch_ids)) + 1)
        ):
            contiguous_runs = np.split(batch, np.flatnonzero(np.diff(batch) > 1) + 1)
            yield batch, [
                ids
                for run in contiguous_runs
                for ids in self._read_run(int(run[0]), int(run[-1]))
            ]

    def _read_run(self, first_frame: int, last_frame: int) -> Iterator[np.ndarray]:
        offsets = self._offsets[first_frame : last_frame + 2].tolist()
        compressed = memoryview(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        )
        for frame, (start, end) in enumerate(pairwise(offsets), first_frame):
            try:
                content = self._decompressor.decompress(
                    compressed[start - offsets[0] : end - offsets[0]]
                )
            except zstandard.ZstdError as error:
                raise InputError(
                    f"The frame of document {self.doc_ids[frame]} is damaged"
                ) from error
            if _checksum(content) != self._checksums[frame]:
                raise InputError(
                    f"The frame of document {self.doc_ids[frame]} is damaged: its checksum differs"
                )
            yield np.frombuffer(content, self._type)
