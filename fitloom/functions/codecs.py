"""Decoders for WAVE, PNG, PPM and BMP bytes. Images are decoded in bands of rows to bound memory use per task."""

import io
import re
import struct
import wave
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BAND_PIXELS = 2_000_000

JPEG_SIGNATURE = b"\xff\xd8"
_JPEG_END = b"\xff\xd9"
# Matches any marker, skipping the stuffed zeros, fill bytes and restart markers that occur inside a scan.
_JPEG_MARKER = re.compile(rb"\xff[^\x00\xff\xd0-\xd7]")
_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# (first row, first column, row step, column step) for each of the seven passes of an interlaced PNG.
_PNG_ADAM7_PASSES = (
    (0, 0, 8, 8),
    (0, 4, 8, 8),
    (4, 0, 8, 4),
    (0, 2, 4, 4),
    (2, 0, 4, 2),
    (0, 1, 2, 2),
    (1, 0, 2, 1),
)
_PPM_HEADER = re.compile(rb"P6" + rb"(?:\s|#[^\r\n]*[\r\n])+(\d+)" * 3 + rb"\s")


class DecodeError(ValueError):
    """Raised when a file is empty, in an unsupported format or truncated. The message gives the cause."""


class PixelBand(NamedTuple):
    """RGB values in [0, 1] for the given rows and columns of a `height` x `width` image."""

    height: int
    width: int
    rows: range
    columns: range
    pixels: np.ndarray


def read_wave(content: bytes, max_seconds: float) -> tuple[np.ndarray, int, int]:
    """Decode a complete PCM WAVE into (first `max_seconds` as mono in [-1, 1), sample rate, total frame count)."""
    try:
        with wave.open(io.BytesIO(content)) as reader:
            channels, sample_width, sample_rate, n_frames = reader.getparams()[:4]
            data = reader.readframes(n_frames)
    except (wave.Error, EOFError, RuntimeError, struct.error) as error:
        raise DecodeError(
            f"not a PCM WAVE: {str(error) or 'no complete header'}"
        ) from error
    if len(data) < n_frames * channels * sample_width:
        raise DecodeError("the samples are cut off")
    if not n_frames or not 0 < sample_rate < 2**31 or sample_width > 4:
        raise DecodeError("no usable samples")

    # Widen samples to 32 bits by copying them into the high bytes. Only 8-bit samples are unsigned.
    raw = np.frombuffer(data, np.uint8).reshape(n_frames, channels, sample_width)[
        : int(max_seconds * sample_rate) + 2
    ]
    padded = np.zeros((*raw.shape[:2], 4), np.uint8)
    padded[:, :, 4 - sample_width :] = raw ^ 0x80 if sample_width == 1 else raw
    return padded.view("<i4")[:, :, 0].mean(axis=1) / 2.0**31, sample_rate, n_frames


def _split_into_bands(rows: range, width: int) -> Iterator[range]:
    if not rows or width <= 0:
        raise DecodeError("the picture has no pixels")
    band_height = max(BAND_PIXELS // width, 1)
    return (
        rows[start : start + band_height] for start in range(0, len(rows), band_height)
    )


def _unfilter_by_diagonal(
    filter_types: np.ndarray, scanlines: np.ndarray, prev_line: np.ndarray
) -> np.ndarray:
    """Unfilter one anti-diagonal at a time, as a pixel depends only on its left, upper and upper-left neighbours."""
    height, width, pixel_bytes = scanlines.shape
    decoded = np.zeros((pixel_bytes, height + 1, width + 1), np.int16)
    decoded[:, 0, 1:], decoded[:, 1:, 1:] = prev_line.T, scanlines.transpose(2, 0, 1)
    flat = decoded.reshape(pixel_bytes, -1)
    is_paeth = filter_types == 4
    # Doubled weights of the left and upper neighbours for the None, Sub, Up and Average filters.
    left_weight, up_weight = np.array([[0, 2, 0, 1, 0], [0, 0, 2, 1, 0]], np.int16)[
        :, filter_types
    ]
    for diagonal in range(height + width - 1):
        rows = slice(max(diagonal - width + 1, 0), min(diagonal + 1, height))
        start, stop = (
            rows.start * width + diagonal,
            (rows.stop - 1) * width + diagonal + 1,
        )
        up_left, up, left, current = (
            flat[:, start + offset : stop + offset : width]
            for offset in (0, 1, width + 1, width + 2)
        )
        up_delta = up - up_left
        left_delta = left - up_left
        dist_left = np.abs(up_delta)
        dist_up = np.abs(left_delta)
        paeth = np.where(
            np.abs(up_delta + left_delta) < np.minimum(dist_left, dist_up),
            up_left,
            np.where(dist_up < dist_left, up, left),
        )
        current += np.where(
            is_paeth[rows],
            paeth,
            (left_weight[rows] * left + up_weight[rows] * up) >> 1,
        )
        current &= 255
    return decoded[:, 1:, 1:].transpose(1, 2, 0).astype(np.uint8, order="C")


def _unfilter_scanlines(
    filter_types: np.ndarray, scanlines: np.ndarray, prev_line: np.ndarray
) -> np.ndarray:
    """Unfilter PNG scanlines shaped (row, pixel, byte). `prev_line` is the preceding scanline, already unfiltered."""
    if filter_types.max() > 4:
        raise DecodeError("unknown PNG row filter")
    if filter_types.max() > 2:
        return _unfilter_by_diagonal(filter_types, scanlines, prev_line)
    decoded = np.where(
        filter_types[:, None, None] == 1,
        np.cumsum(scanlines, axis=1, dtype=np.uint8),
        scanlines,
    )
    for row in np.flatnonzero(filter_types == 2):
        decoded[row] += decoded[row - 1] if row else prev_line
    return decoded


def _parse_png_chunks(content: bytes) -> dict[bytes, list[bytes]]:
    chunks, offset = {}, len(_PNG_SIGNATURE)
    while b"IEND" not in chunks:
        size, chunk_type = struct.unpack_from(">I4s", content, offset)
        if struct.unpack_from(">I", content, offset + 8 + size)[0] != zlib.crc32(
            content[offset + 4 : offset + 8 + size]
        ):
            raise DecodeError("a PNG chunk fails its checksum")
        chunks.setdefault(chunk_type, []).append(
            content[offset + 8 : offset + 8 + size]
        )
        offset += size + 12
    return chunks


def _read_png(content: bytes) -> Iterator[PixelBand]:
    chunks = _parse_png_chunks(content)
    width, height, bit_depth, colour_type, _, _, interlaced = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"][0]
    )
    if bit_depth not in (1, 2, 4, 8, 16) or not width * height:
        raise DecodeError("the PNG has no pixels or an unknown bit depth")
    channels = _PNG_CHANNELS[colour_type]
    decompressor = zlib.decompressobj()
    compressed = b"".join(chunks[b"IDAT"])
    pixel_bytes = max(channels * bit_depth // 8, 1)

    def to_rgb(values: np.ndarray, n_cols: int) -> np.ndarray:
        if bit_depth == 16:
            values = values.view(">u2")
        elif bit_depth < 8:
            bits = np.unpackbits(values, axis=1, count=n_cols * channels * bit_depth)
            values = bits.reshape(len(values), -1, bit_depth) @ (
                1 << np.arange(bit_depth, dtype=np.uint8)[::-1]
            )
        values = values.reshape(len(values), n_cols, channels)
        if colour_type == 3:
            return (
                np.frombuffer(chunks[b"PLTE"][0], np.uint8).reshape(-1, 3)[
                    values[:, :, 0]
                ]
                / 255
            )
        return values[:, :, [0, 1, 2] if channels > 2 else [0, 0, 0]] / (
            2**bit_depth - 1
        )

    for first_row, first_col, row_step, col_step in (
        _PNG_ADAM7_PASSES if interlaced else [(0, 0, 1, 1)]
    ):
        if first_row >= height or first_col >= width:
            continue
        columns = range(first_col, width, col_step)
        decoded = None
        stride = (len(columns) * channels * bit_depth + 7) // 8 + 1
        for rows in _split_into_bands(range(first_row, height, row_step), len(columns)):
            data = np.frombuffer(
                decompressor.decompress(compressed, len(rows) * stride), np.uint8
            ).reshape(len(rows), stride)
            scanlines = data[:, 1:].reshape(len(rows), -1, pixel_bytes)
            compressed = decompressor.unconsumed_tail
            decoded = _unfilter_scanlines(
                data[:, 0],
                scanlines,
                np.zeros_like(scanlines[0]) if decoded is None else decoded[-1],
            )
            yield PixelBand(
                height,
                width,
                rows,
                columns,
                to_rgb(decoded.reshape(len(rows), -1), len(columns)),
            )


def _read_ppm(content: bytes) -> Iterator[PixelBand]:
    header = _PPM_HEADER.match(content)
    if not header or not 0 < int(header[3]) < 65536:
        raise DecodeError("malformed PPM header")
    width, height, max_value = map(int, header.groups())
    values = np.frombuffer(
        content,
        ">u2" if max_value > 255 else np.uint8,
        width * height * 3,
        header.end(),
    )
    for rows in _split_into_bands(range(height), width):
        yield PixelBand(
            height,
            width,
            rows,
            range(width),
            values.reshape(height, width, 3)[rows] / max_value,
        )


def _read_bmp(content: bytes) -> Iterator[PixelBand]:
    data_offset, header_size, width, height, _, bit_depth, compression = (
        struct.unpack_from("<IIiiHHI", content, 10)
    )
    if compression or bit_depth not in (8, 24, 32):
        raise DecodeError("compressed BMP or unknown bit depth")
    pixel_bytes = bit_depth // 8
    stride = (width * bit_depth + 31) // 32 * 4
    for rows in _split_into_bands(range(abs(height)), width):
        scanlines = np.frombuffer(
            content, np.uint8, abs(height) * stride, data_offset
        ).reshape(-1, stride)
        values = scanlines[:: -1 if height > 0 else 1][
            rows, : width * pixel_bytes
        ].reshape(-1, width, pixel_bytes)
        if bit_depth == 8:
            values = np.frombuffer(
                content[14 + header_size : data_offset], np.uint8
            ).reshape(-1, 4)[values[:, :, 0]]
        yield PixelBand(
            abs(height), width, rows, range(width), values[:, :, 2::-1] / 255
        )


def read_bands(content: bytes) -> Iterator[PixelBand]:
    """Yield bands that cover each pixel of an image exactly once. The format is detected from the file signature."""
    for signature, decoder in (
        (_PNG_SIGNATURE, _read_png),
        (b"P6", _read_ppm),
        (b"BM", _read_bmp),
    ):
        if content.startswith(signature):
            try:
                return (yield from decoder(content))
            except DecodeError:
                raise
            except (
                ValueError,
                LookupError,
                OverflowError,
                struct.error,
                zlib.error,
            ) as error:
                raise DecodeError("the picture is cut off or malformed") from error
    raise DecodeError(
        "not a complete PNG, PPM, BMP or JPEG" if content else "the file is empty"
    )


def read_image(content: bytes) -> np.ndarray:
    """Decode a full image into a (height, width, 3) array of RGB values in [0, 1]."""
    bands = list(read_bands(content))
    image = np.empty((bands[0].height, bands[0].width, 3))
    for band in bands:
        image[np.ix_(band.rows, band.columns)] = band.pixels
    return image


def is_complete_jpeg(content: bytes) -> bool:
    """Check that a JPEG's markers reach the end-of-image marker, since decoders silently pad truncated files."""
    marker = (
        _JPEG_MARKER.search(content, 2) if content.startswith(JPEG_SIGNATURE) else None
    )
    while marker and marker[0] != _JPEG_END:
        marker = _JPEG_MARKER.search(
            content,
            marker.end() + int.from_bytes(content[marker.end() : marker.end() + 2]),
        )
    return bool(marker)
