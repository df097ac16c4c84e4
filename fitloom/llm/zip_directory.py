"""Locate the members of a ZIP or ZIP64 file using a few range reads."""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

from fitloom.errors import InputError


@dataclass(frozen=True)
class ZipRecordFormat:
    """Signature and `struct` format of a ZIP record type. Unused fields are skipped as padding."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        """Size in bytes of the fixed-length part of the record."""
        return struct.calcsize(self.layout)

    def parse(self, data: bytes, offset: int) -> tuple:
        """Validate and unpack the record at `offset` in `data`."""
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise InputError("The ZIP directory is damaged.")
        return struct.unpack_from(self.layout, data, offset)

    def read(self, package: pa.NativeFile, offset: int) -> tuple:
        """Read and unpack the record at `offset` in `package`."""
        return self.parse(package.read_at(self.size, offset), 0)


# Record formats and constants from the ZIP specification (APPNOTE.TXT).
END = ZipRecordFormat(b"PK\x05\x06", "<10xHIIH")
LOCATOR_64 = ZipRecordFormat(b"PK\x06\x07", "<8xQ4x")
END_64 = ZipRecordFormat(b"PK\x06\x06", "<32xQQQ")
ENTRY = ZipRecordFormat(b"PK\x01\x02", "<8xHH4xIIIHHH8xI")
LOCAL_HEADER = ZipRecordFormat(b"PK\x03\x04", "<26xHH")
LONGEST_COMMENT = 0xFFFF
OVERFLOWED = 0xFFFFFFFF
ZIP64_FIELD = 1
ENCRYPTED_FLAG, UTF8_FLAG = 0x1, 0x800
STORED, DEFLATED = 0, 8

READ_BYTES = 1 << 20


@dataclass(frozen=True)
class ZipMember:
    """A file in a ZIP package, with its local header offset, compressed size and CRC-32."""

    name: str
    method: int
    header: int
    size: int
    checksum: int

    def start(self, package: pa.NativeFile) -> int:
        """Return the data offset. The local header's name and extra field lengths may differ from the directory's."""
        return (
            self.header
            + LOCAL_HEADER.size
            + sum(LOCAL_HEADER.read(package, self.header))
        )

    def chunks(self, package: pa.NativeFile) -> Iterator[bytes]:
        """Yield the uncompressed content in chunks. A checksum mismatch raises InputError after the last chunk."""
        if self.method not in (STORED, DEFLATED):
            raise InputError(f"{self.name} is neither stored nor deflated.")
        start = self.start(package)
        end = start + self.size
        raw_chunks = (
            package.read_at(min(READ_BYTES, end - offset), offset)
            for offset in range(start, end, READ_BYTES)
        )
        checksum = 0
        for chunk in (
            inflate(raw_chunks, -zlib.MAX_WBITS)
            if self.method == DEFLATED
            else raw_chunks
        ):
            checksum = zlib.crc32(chunk, checksum)
            yield chunk
        if checksum != self.checksum:
            raise InputError(f"{self.name} does not match its checksum.")


def inflate(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding at most READ_BYTES at a time."""
    decompressor, has_pending_output = None, False
    for chunk in chunks:
        while chunk or has_pending_output:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            try:
                output = decompressor.decompress(chunk, READ_BYTES)
            except zlib.error as error:
                raise InputError("A member cannot be decompressed.") from error
            yield output
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            has_pending_output = len(output) == READ_BYTES and not decompressor.eof
    if decompressor and not decompressor.eof:
        raise InputError("A compressed member is cut off.")


def _locate_central_directory(package: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(package.size(), LOCATOR_64.size + END.size + LONGEST_COMMENT)
    tail = package.read_at(tail_size, package.size() - tail_size)
    # The signature can also occur in the ZIP comment; the real end record is the one whose comment ends at EOF.
    offset = tail.rfind(
        END.signature, 0, max(tail_size - END.size + len(END.signature), 0)
    )
    while offset >= 0 and offset + END.size + END.parse(tail, offset)[-1] != tail_size:
        offset = tail.rfind(END.signature, 0, offset)
    if offset < 0:
        raise InputError("The file is no ZIP package, or is cut off.")
    locator_offset = offset - LOCATOR_64.size
    if locator_offset >= 0 and tail.startswith(LOCATOR_64.signature, locator_offset):
        return END_64.read(package, *LOCATOR_64.parse(tail, locator_offset))
    return END.parse(tail, offset)[:-1]


def _read_zip64_values(extra: bytes) -> Iterator[int]:
    """Yield the 64-bit values from the ZIP64 extra field, which replace the 32-bit fields that overflowed."""
    offset = 0
    while offset + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, offset)
        if field_id == ZIP64_FIELD:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, offset + 4)
        offset += 4 + size


def list_members(package: pa.NativeFile) -> list[ZipMember]:
    """Return the members listed in the central directory."""
    num_entries, directory_size, directory_offset = _locate_central_directory(package)
    directory = package.read_at(directory_size, directory_offset)
    offset = 0
    members = []
    for _ in range(num_entries):
        (
            flags,
            method,
            crc,
            compressed_size,
            file_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = ENTRY.parse(directory, offset)
        extra_offset = offset + ENTRY.size + name_size
        name = directory[extra_offset - name_size : extra_offset].decode(
            "utf-8" if flags & UTF8_FLAG else "cp437"
        )
        if flags & ENCRYPTED_FLAG:
            raise InputError(f"{name} is encrypted.")
        zip64_values = _read_zip64_values(
            directory[extra_offset : extra_offset + extra_size]
        )
        _, compressed_size, header_offset = (
            next(zip64_values, value) if value == OVERFLOWED else value
            for value in (file_size, compressed_size, header_offset)
        )
        members.append(ZipMember(name, method, header_offset, compressed_size, crc))
        offset = extra_offset + extra_size + comment_size
    return members
