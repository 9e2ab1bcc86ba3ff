"""Random access to the members of a ZIP file, following PKWARE's application note (APPNOTE.TXT).

Only the required byte ranges are read: the file tail, the central directory and requested members.
"""

import io
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signature and struct format of each record type. "x" skips the bytes of unused fields.
_END = b"PK\x05\x06", "<4x6xHLLH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<4x4xQ4x"
_ZIP64_END = b"PK\x06\x06", "<4x28xQQQ"
_CENTRAL_HEADER = b"PK\x01\x02", "<4x4xHH8xLLHHH8xL"
_LOCAL_HEADER = b"PK\x03\x04", "<4x22xHH"

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_FIELD_ID = 1
_ENCRYPTED_FLAG, _UTF8_FLAG = 1 << 0, 1 << 11

_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    stored_size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the byte offset of the member's data.

        Reads the local header, because its field lengths can differ from the central directory's.
        """
        size = _record_size(_LOCAL_HEADER)
        lengths = _unpack_record(_LOCAL_HEADER, file.read_at(size, self.header_offset))
        return self.header_offset + size + sum(lengths)

    def open(self, file: pa.NativeFile) -> io.BufferedReader:
        """Open the member's uncompressed content as a stream."""
        stream = open_range(file, self.data_offset(file), self.stored_size)
        if self.method not in (STORED, DEFLATED):
            raise ValueError(
                f"{self.name} has the unsupported compression method {self.method}"
            )
        return (
            stream
            if self.method == STORED
            else io.BufferedReader(_InflatingReader(stream))
        )


def read_directory(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members listed in the central directory. Raise ``ValueError`` if it is corrupt."""
    count, size, offset = _find_directory(file)
    directory = open_range(file, offset, size)
    for _ in range(count):
        fields = _unpack_record(
            _CENTRAL_HEADER, directory.read(_record_size(_CENTRAL_HEADER))
        )
        flags, method, stored_size, uncompressed_size, *lengths, header_offset = fields
        name, extra, _ = map(directory.read, lengths)
        if flags & _ENCRYPTED_FLAG:
            raise ValueError("the ZIP file is encrypted")
        _, stored_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, stored_size, header_offset], extra
        )
        encoding = "utf-8" if flags & _UTF8_FLAG else "cp437"
        yield Member(name.decode(encoding), method, stored_size, header_offset)


def open_range(file: pa.NativeFile, offset: int, length: int) -> io.BufferedReader:
    """Open a stream over exactly ``length`` bytes of the file, starting at ``offset``."""
    if offset + length > file.size():
        raise ValueError("a range reaches beyond the end of the file")
    return io.BufferedReader(
        _RangeReader(file, offset, length), max(1, min(length, _BUFFER_BYTES))
    )


def _find_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's member count, size and offset."""
    end_size = _record_size(_END)
    locator_size = _record_size(_ZIP64_LOCATOR)
    tail_size = min(file.size(), locator_size + end_size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature can also appear in the comment, so only accept a record whose comment ends at EOF.
    limit = max(len(tail) - end_size + len(_END[0]), 0)
    while (start := tail.rfind(_END[0], 0, limit)) >= 0:
        count, size, offset, comment_length = _unpack_record(
            _END, tail[start : start + end_size]
        )
        if start + end_size + comment_length == len(tail):
            locator = tail[max(start - locator_size, 0) : start]
            if not locator.startswith(_ZIP64_LOCATOR[0]):
                return count, size, offset
            (zip64_end_offset,) = _unpack_record(_ZIP64_LOCATOR, locator)
            return _unpack_record(
                _ZIP64_END, file.read_at(_record_size(_ZIP64_END), zip64_end_offset)
            )
        limit = start
    raise ValueError("no ZIP directory was found")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, in order."""
    overflow_count = values.count(_ZIP64_SENTINEL)
    while overflow_count and len(extra) >= 4:
        field_id, length = struct.unpack_from("<HH", extra)
        if (
            field_id == _ZIP64_FIELD_ID
            and min(length, len(extra) - 4) >= 8 * overflow_count
        ):
            zip64_values = iter(struct.unpack_from(f"<{overflow_count}Q", extra, 4))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + length :]
    if overflow_count:
        raise ValueError("a ZIP64 extra field is missing")
    return values


def _record_size(record_spec: tuple[bytes, str]) -> int:
    return struct.calcsize(record_spec[1])


def _unpack_record(record_spec: tuple[bytes, str], data: bytes) -> tuple[int, ...]:
    signature, layout = record_spec
    if len(data) != _record_size(record_spec) or not data.startswith(signature):
        raise ValueError("the ZIP directory is damaged")
    return struct.unpack(layout, data)


class _RangeReader(io.RawIOBase):
    def __init__(self, file: pa.NativeFile, offset: int, length: int):
        self._file = file
        self._offset = offset
        self._end = offset + length

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        read_size = min(len(buffer), self._end - self._offset)
        data = self._file.read_at(read_size, self._offset) if read_size else b""
        buffer[: len(data)] = data
        self._offset += len(data)
        return len(data)


class _InflatingReader(io.RawIOBase):
    def __init__(self, deflated: io.BufferedReader):
        self._deflated = deflated
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._inflater.eof:
            chunk = self._inflater.unconsumed_tail or self._deflated.read(len(buffer))
            data = self._inflater.decompress(chunk, len(buffer))
            if not (chunk or data or self._inflater.eof):
                raise ValueError("a deflated member is cut off")
        buffer[: len(data)] = data
        return len(data)
