"""Encoders for small WAV, PNG, PPM, BMP and JPEG test files."""

import struct
import zlib

import numpy as np


def make_sine_wave(
    frequency_hz: float, seconds: float = 0.5, sample_rate: int = 22_050
) -> np.ndarray:
    return 0.5 * np.sin(
        2 * np.pi * frequency_hz * np.arange(int(seconds * sample_rate)) / sample_rate
    )


def encode_wav(
    samples: np.ndarray,
    sample_rate: int = 22_050,
    width: int = 2,
    extra_chunk: bool = False,
) -> bytes:
    """Encode samples in [-1, 1), one column per channel, as a PCM WAV file."""
    channels = 1 if samples.ndim == 1 else samples.shape[1]
    quantized = np.floor(samples.ravel() * 2 ** (8 * width - 1)).astype("<i4") + (
        128 if width == 1 else 0
    )
    data = quantized.view(np.uint8).reshape(-1, 4)[:, :width].tobytes()
    block_align = channels * width
    fmt_chunk = struct.pack(
        "<4sIHHIIHH",
        b"fmt ",
        16,
        1,
        channels,
        sample_rate,
        sample_rate * block_align,
        block_align,
        8 * width,
    )
    note_chunk = b"note\x03\0\0\0abc\0" if extra_chunk else b""
    body = (
        b"WAVE" + fmt_chunk + note_chunk + b"data" + struct.pack("<I", len(data)) + data
    )
    return b"RIFF" + struct.pack("<I", len(body)) + body


def encode_png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def _apply_png_filters(pixels: np.ndarray, bit_depth: int) -> bytes:
    height, _, channels = pixels.shape
    bits = (pixels.reshape(height, -1, 1).astype(int) >> np.arange(bit_depth)[::-1]) & 1
    pixel_bytes = max(channels * bit_depth // 8, 1)
    padded = np.pad(
        np.packbits(bits.reshape(height, -1), axis=1).astype(int),
        ((1, 0), (pixel_bytes, 0)),
    )
    current = padded[1:, pixel_bytes:]
    left = padded[1:, :-pixel_bytes]
    up = padded[:-1, pixel_bytes:]
    up_left = padded[:-1, :-pixel_bytes]
    paeth = np.choose(
        np.abs(left + up - up_left - np.stack([left, up, up_left])).argmin(axis=0),
        [left, up, up_left],
    )
    predictors = [0 * current, left, up, (left + up) // 2, paeth]
    return b"".join(
        bytes([row % 5, *((current[row] - predictors[row % 5][row]) % 256)])
        for row in range(height)
    )


def encode_png(
    pixels: np.ndarray,
    bit_depth: int = 8,
    palette: np.ndarray | None = None,
    interlaced: bool = False,
) -> bytes:
    """Encode a (height, width, channels) array with 1 to 4 channels as a PNG, cycling through all five row filters."""
    height, width, channels = pixels.shape
    color_type = {1: 0, 2: 4, 3: 2, 4: 6}[channels] if palette is None else 3
    passes = [
        pixels[::8, ::8],
        pixels[::8, 4::8],
        pixels[4::8, ::4],
        pixels[::4, 2::4],
        pixels[2::4, ::2],
    ]
    passes = [*passes, pixels[::2, 1::2], pixels[1::2]] if interlaced else [pixels]
    data = zlib.compress(
        b"".join(
            _apply_png_filters(subimage, bit_depth)
            for subimage in passes
            if subimage.size
        )
    )
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            encode_png_chunk(
                b"IHDR",
                struct.pack(
                    ">IIBBBBB", width, height, bit_depth, color_type, 0, 0, interlaced
                ),
            ),
            (
                b""
                if palette is None
                else encode_png_chunk(b"PLTE", palette.astype(np.uint8).tobytes())
            ),
            encode_png_chunk(b"IDAT", data[:5]),
            encode_png_chunk(b"IDAT", data[5:]),
            encode_png_chunk(b"IEND", b""),
        ]
    )


def encode_ppm(pixels: np.ndarray) -> bytes:
    return (
        b"P6\n# a comment\n%d %d\n255\n" % pixels.shape[1::-1]
        + pixels.astype(np.uint8).tobytes()
    )


def encode_bmp(pixels: np.ndarray, top_down: bool = False) -> bytes:
    height, width, _ = pixels.shape
    scanlines = (pixels if top_down else pixels[::-1])[:, :, ::-1].astype(np.uint8)
    data = b"".join(
        scanline.tobytes() + bytes(-3 * width % 4) for scanline in scanlines
    )
    info_header = struct.pack(
        "<IiiHHIIiiII",
        40,
        width,
        -height if top_down else height,
        1,
        24,
        0,
        len(data),
        0,
        0,
        0,
        0,
    )
    return struct.pack("<2sIII", b"BM", 54 + len(data), 0, 54) + info_header + data


def encode_jpeg(spark, pixels: np.ndarray) -> bytes:
    """Encode pixels as a JPEG using ImageIO in the Spark session's JVM."""
    jvm = spark.sparkContext._jvm
    image = jvm.javax.imageio.ImageIO.read(
        jvm.java.io.ByteArrayInputStream(encode_png(pixels))
    )
    output_stream = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(image, "jpg", output_stream)
    return bytes(output_stream.toByteArray())
