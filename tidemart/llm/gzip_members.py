"""Stream a multi-member gzip file without copying it, resuming after corrupt members."""

import re
import zlib
from collections.abc import Iterable, Iterator
from io import BufferedReader, RawIOBase
from typing import BinaryIO

_MEMBER_START = re.compile(rb"\x1f\x8b\x08")
_PADDING = re.compile(rb"\x00*")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
# Deflate's maximum compression ratio is about 1000:1, so one chunk expands to at most about 16 MB.
_COMPRESSED_CHUNK_BYTES = 1 << 14


class StoredFile:
    """The bytes of a plain or gzipped file. ``is_damaged`` is only reliable after all streams are consumed."""

    def __init__(self, content: memoryview):
        self.is_damaged = False
        self._content = content
        self._position = 0

    def stretches(self) -> Iterator[BinaryIO]:
        """Yield a stream per run of members, ending at corruption or EOF. Consume each before requesting the next."""
        if not _MEMBER_START.match(self._content):
            yield BufferedReader(_ChunkReader([self._content]))
            return
        while self._position < len(self._content):
            yield BufferedReader(_ChunkReader(self._inflated_run()))

    def _inflated_run(self) -> Iterator[bytes]:
        try:
            while self._position < len(self._content):
                yield from self._inflated_member()
        except (EOFError, zlib.error):
            self.is_damaged = True
            next_member = _MEMBER_START.search(self._content, self._position + 1)
            self._position = next_member.start() if next_member else len(self._content)

    def _inflated_member(self) -> Iterator[bytes]:
        """Decompress one member. The last chunk is withheld until the checksum passes, truncating corrupt records."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        offset = self._position
        pending = b""
        while not decompressor.eof:
            compressed = self._content[offset : offset + _COMPRESSED_CHUNK_BYTES]
            if not compressed:
                yield pending
                raise EOFError("the file ends within a member")
            offset += len(compressed)
            if decompressed := decompressor.decompress(compressed):
                yield pending
                pending = decompressed
        self._position = _PADDING.match(
            self._content, offset - len(decompressor.unused_data)
        ).end()
        yield pending


class _ChunkReader(RawIOBase):
    def __init__(self, chunks: Iterable[bytes | memoryview]):
        self._chunks = map(memoryview, filter(len, chunks))
        self._rest = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or next(self._chunks, b"")
        size = min(len(buffer), len(chunk))
        buffer[:size], self._rest = chunk[:size], chunk[size:]
        return size
