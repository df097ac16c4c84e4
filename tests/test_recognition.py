"""Tests for the JVM image decoding used by the recognition job. All test images are synthetic."""

import os
import struct
from pathlib import Path

import numpy as np
import pytest
from fitloom.plans.signs import recognition
from fitloom.runtime import get_shared_folder, create_small_dataframe
from fitloom.sources import jpegs
from tests.support.frames import table
from tests.support.media_files import encode_jpeg


def encode_packed_bmp(
    pixels: np.ndarray, bit_depth: int, colour_table: bytes = b"", compression: int = 0
) -> bytes:
    """Encode a BMP from one integer per pixel; `colour_table` holds the palette or the bit field masks."""
    scanlines = (
        np.packbits(pixels, axis=1)
        if bit_depth == 1
        else pixels.astype(f"<u{bit_depth // 8}").view(np.uint8)
    )
    data = np.pad(scanlines, ((0, 0), (0, -scanlines.shape[1] % 4)))[::-1].tobytes()
    data_offset = 54 + len(colour_table)
    header = struct.pack(
        "<IiiHHII16x", 40, *pixels.shape[::-1], 1, bit_depth, compression, len(data)
    )
    return (
        struct.pack("<2sI4xI", b"BM", data_offset + len(data), data_offset)
        + header
        + colour_table
        + data
    )


def write_files(root: Path, contents: dict[str, bytes]) -> None:
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)


def test_small_jpegs_are_packed_into_shared_partitions(spark, configure):
    configure("spark.sql.files.maxPartitionBytes", "4m")
    num_files = 3 * spark.sparkContext.defaultParallelism
    jpeg_bytes = encode_jpeg(spark, np.full((9, 13, 3), 128))
    files_df = create_small_dataframe(
        spark,
        [(f"a/{i}.jpg", jpeg_bytes) for i in range(num_files)],
        "file_path string, file_bytes binary",
    )
    decoded = jpegs.with_jpegs_decoded(
        files_df, lambda df: df.selectExpr("*", "spark_partition_id() task")
    ).collect()
    assert len(decoded) == num_files and all(
        row.file_bytes.startswith(b"P6 13 9") for row in decoded
    )
    assert len({row.task for row in decoded}) <= num_files // 3
