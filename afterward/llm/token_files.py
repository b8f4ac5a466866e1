"""Reader and writer for token files, which conform to the Zstandard seekable format.

    one zstandard frame per document   its token ids, little-endian, two or four bytes each
    a skippable frame                  the bytes per token id, then each document's id as int64
    the seek table                     per frame: compressed size, uncompressed size, low 32 bits of the content's XXH64

Any zstandard tool can therefore decompress a file to the raw stream of token ids.
"""

import struct
from collections.abc import Iterable, Iterator
from io import SEEK_END
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

# Magic numbers and the checksum flag of the seekable format.
DOCUMENTS_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80

FRAME_HEADER = "<II"
ENTRY = "<III"
FOOTER = "<IBI"


class TokenFileWriter:
    """Appends documents to a token file. The file is not readable until ``finish`` is called."""

    def __init__(self, sink: BinaryIO, id_bytes: int, level: int):
        self._sink, self._id_bytes = sink, id_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()
        self._doc_ids = bytearray()
        self.n_documents = self.n_bytes = 0

    def add(self, doc_id: int, token_ids: np.ndarray) -> None:
        content = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write(self._compressor.compress(content), content)
        self._doc_ids += struct.pack("<q", doc_id)
        self.n_documents += 1

    def finish(self) -> None:
        self._write(
            _encode_skippable_frame(
                DOCUMENTS_MAGIC, bytes([self._id_bytes]) + self._doc_ids
            ),
            b"",
        )
        footer = struct.pack(FOOTER, self.n_documents + 1, CHECKSUM_FLAG, FOOTER_MAGIC)
        self._sink.write(
            _encode_skippable_frame(SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._sink.write(frame)
        self._entries += struct.pack(
            ENTRY, len(frame), len(content), _checksum(content)
        )
        self.n_bytes += len(frame)


def read_documents(
    source: BinaryIO, frames: Iterable[int] | None = None
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (document id, token offset in the file, token ids) for each of ``frames``, or for all frames by default.

    Only the requested frames are decompressed. Raises ``ValueError`` if the seek table, the document index or a
    requested frame is corrupt.
    """
    seek_table = _read_seek_table(source)
    offsets, uncompressed_offsets = (
        np.cumsum(sizes) - sizes for sizes in seek_table.T[:2]
    )
    source.seek(offsets[-1])
    doc_index = source.read(seek_table[-1, 0])
    header_size = struct.calcsize(FRAME_HEADER)
    if doc_index[:header_size] != struct.pack(
        FRAME_HEADER, DOCUMENTS_MAGIC, 1 + 8 * (len(seek_table) - 1)
    ):
        raise ValueError("the list of documents is damaged")
    id_bytes = doc_index[header_size]
    doc_ids = np.frombuffer(doc_index, "<i8", offset=header_size + 1)

    decompressor = zstandard.ZstdDecompressor()
    for frame in range(len(doc_ids)) if frames is None else frames:
        compressed_size, size, checksum = seek_table[frame].tolist()
        source.seek(offsets[frame])
        try:
            content = decompressor.decompress(source.read(compressed_size))
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {frame} is damaged") from error
        if len(content) != size or _checksum(content) != checksum:
            raise ValueError(f"frame {frame} is damaged")
        yield int(doc_ids[frame]), int(
            uncompressed_offsets[frame]
        ) // id_bytes, np.frombuffer(content, f"<u{id_bytes}")


def _read_seek_table(source: BinaryIO) -> np.ndarray:
    footer_offset = source.seek(0, SEEK_END) - struct.calcsize(FOOTER)
    if footer_offset >= 0:
        source.seek(footer_offset)
        n_frames, flags, magic = struct.unpack(FOOTER, source.read())
        table_size = n_frames * struct.calcsize(ENTRY)
        if (flags, magic) == (
            CHECKSUM_FLAG,
            FOOTER_MAGIC,
        ) and 0 < table_size <= footer_offset:
            source.seek(footer_offset - table_size)
            return (
                np.frombuffer(source.read(table_size), "<u4")
                .reshape(n_frames, 3)
                .astype(np.int64)
            )
    raise ValueError("the seek table is missing or damaged")


def _encode_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(FRAME_HEADER, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
