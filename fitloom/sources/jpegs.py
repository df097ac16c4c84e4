"""Decode images in the JVM: JPEG, and BMP with packed, bit-field or compressed pixels.

Spark's image data source provides the decoders but can only read files. Images from a folder are read in place.
Images from a table are staged in the shared folder, in batches that bound each file listing, and deleted once decoded.
"""

import math
import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.codecs import JPEG_SIGNATURE, is_complete_jpeg
from fitloom.operators.cleaning import union_all
from fitloom.operators.files import map_files
from fitloom.operators.joins import lookup_join
from fitloom.runtime import (
    collect_bounded,
    materialise,
    new_folder_path,
    spread,
    task_count,
)
from fitloom.sources.media import escape_glob_path, relative_file_path
from fitloom.sources.stores import resolve_filesystem

FILES_PER_BATCH = 200_000
# Folder scans filter by path for up to this many images, and by extension above that.
MAX_EXPLICIT_PATHS = 10_000
# By default Spark packs 32 small files into a task, so task startup costs more than decoding them.
FILES_PER_TASK = 4_000


def _needs_jvm_decoder(content: Column) -> Column:
    def has_bytes_at(offset: int, expected: bytes) -> Column:
        return content.substr(offset + 1, len(expected)).eqNullSafe(F.lit(expected))

    # The BMP header stores the bit depth at offset 28, followed by the compression method.
    is_raw_8bit, is_raw_24bit, is_raw_32bit = (
        has_bytes_at(28, bytes([depth, 0, 0, 0, 0, 0])) for depth in (8, 24, 32)
    )
    return has_bytes_at(0, JPEG_SIGNATURE) | has_bytes_at(0, b"BM") & ~(
        is_raw_8bit | is_raw_24bit | is_raw_32bit
    )


def _is_truncated_jpeg(content: bytes) -> bool:
    return content.startswith(JPEG_SIGNATURE) and not is_complete_jpeg(content)


def _to_ppm(pictures: pa.Array) -> pa.Array:
    """Encode Spark's decoded greyscale or BGR images as PPM bytes. Images that failed to decode become invalid JPEGs."""

    def encode(image: dict) -> bytes:
        if image["width"] < 0:
            return JPEG_SIGNATURE
        pixels = np.frombuffer(image["data"], np.uint8).reshape(-1, image["nChannels"])
        rgb = pixels[:, [2, 1, 0] if image["nChannels"] > 1 else [0, 0, 0]]
        return b"P6 %d %d 255\n" % (image["width"], image["height"]) + rgb.tobytes()

    return pa.array((encode(image.as_py()) for image in pictures), pa.binary())


def _decode_jpeg_batch(
    df: DataFrame, approx_count: int, folder: str, predicate: str = "true"
) -> DataFrame:
    """Decode the images in `folder` that match `predicate` and join them to `df` on `_name` as `file_bytes`."""
    images = df.sparkSession.read.load(
        escape_glob_path(folder), "image", recursiveFileLookup=True
    )
    selected_images = images.select(
        relative_file_path(folder).alias("_name"), "image"
    ).filter(predicate)
    selected_images = selected_images.coalesce(
        task_count(df, approx_count, FILES_PER_TASK)
    )
    ppm_bytes = F.arrow_udf(_to_ppm, "binary")("image").alias("file_bytes")
    return lookup_join(selected_images.select("_name", ppm_bytes), df, ["_name"])


def _decode_from_folder(
    images: DataFrame, folder: str, postprocess: Callable
) -> list[DataFrame]:
    flagged_df = materialise(
        map_files(
            images,
            lambda data: {"_cut": _is_truncated_jpeg(data)},
            ["file_bytes"],
            "_cut boolean",
        )
    )
    complete_df = flagged_df.filter("NOT _cut").withColumn("_name", F.col("file_path"))
    count = complete_df.count()
    hash_expr = (
        "xxhash64(_name)"
        if count <= MAX_EXPLICIT_PATHS
        else "xxhash64(substring_index(_name, '.', -1))"
    )
    hashes = [
        f"{row[0]}L"
        for row in collect_bounded(
            complete_df.selectExpr(hash_expr).distinct(), 1 << 20, "extensions"
        )
    ]
    decoded_df = _decode_jpeg_batch(
        complete_df, count, folder, f"{hash_expr} IN ({', '.join(hashes) or 'NULL'})"
    )
    return [
        postprocess(decoded_df),
        postprocess(
            flagged_df.filter("_cut").withColumn("file_bytes", F.lit(JPEG_SIGNATURE))
        ),
    ]


def _decode_in_batches(images: DataFrame, postprocess: Callable) -> list[DataFrame]:
    count = images.count()
    num_batches = math.ceil(count / FILES_PER_BATCH)
    folder = new_folder_path(images.sparkSession, "photos")
    filesystem, staging_dir = resolve_filesystem(folder)
    for batch_id in range(num_batches):
        filesystem.create_dir(f"{staging_dir}/{batch_id}")

    def stage_image(content: bytes) -> dict:
        if _is_truncated_jpeg(content):
            return {}
        # A retried task generates new file names, so partial files from a failed attempt match no row.
        file_id = uuid.uuid4()
        with filesystem.open_output_stream(
            f"{staging_dir}/{file_id.int % num_batches}/{file_id.hex}"
        ) as file:
            file.write(content)
        return {"_wave": file_id.int % num_batches, "_name": file_id.hex}

    staged_df = materialise(
        map_files(images, stage_image, ["file_bytes"], "_wave int, _name string")
    )
    dfs = [
        postprocess(
            staged_df.filter("_name IS NULL").withColumn(
                "file_bytes", F.lit(JPEG_SIGNATURE)
            )
        )
    ]
    for batch_id in range(num_batches):
        decoded_df = _decode_jpeg_batch(
            staged_df.filter(F.col("_wave") == batch_id),
            count // num_batches,
            f"{folder}/{batch_id}",
        )
        dfs.append(materialise(postprocess(decoded_df)))
        filesystem.delete_dir(f"{staging_dir}/{batch_id}")
    return dfs


def with_jpegs_decoded(
    files: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    folder: str | None = None,
) -> DataFrame:
    """Replace `file_bytes` with PPM bytes for every image that needs the JVM decoder.

    `transform` must be row-wise. It is applied to each part of the result, so checkpoints store tensors or metrics
    instead of raw pixels. If the files were read from a folder, pass it as `folder` to avoid copying them.
    """
    needs_jvm = _needs_jvm_decoder(F.col("file_bytes"))
    if files.filter(needs_jvm).isEmpty():
        return transform(spread(files, "file_path"))

    def postprocess(df: DataFrame) -> DataFrame:
        return transform(df.select(*files.columns))

    images = files.filter(needs_jvm)
    dfs = (
        _decode_in_batches(images, postprocess)
        if folder is None
        else _decode_from_folder(images, folder, postprocess)
    )
    return union_all([transform(spread(files.filter(~needs_jvm), "file_path")), *dfs])
