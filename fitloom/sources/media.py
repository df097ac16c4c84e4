"""Read labelled media files as rows of `file_path` (relative to the dataset root) and `file_bytes`."""

import re
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.errors import InputError
from fitloom.operators.cleaning import union_all
from fitloom.runtime import cores, create_small_dataframe
from fitloom.sources.csv_files import translate_missing_path_error
from fitloom.sources.stores import resolve_filesystem


@dataclass(frozen=True)
class MediaKind:
    """A media type, its file extensions and the minimum number of decodable files a study requires."""

    name: str
    extensions: tuple[str, ...]
    minimum: int

    def is_listed(self) -> Column:
        """Check whether the path matches `label/name.extension`, exactly one folder deep. Case-sensitive."""
        return F.col("file_path").rlike(
            rf"\A[^/]+/[^/]*\.(?:{'|'.join(self.extensions)})\z"
        )

    def listed(self, files: DataFrame) -> DataFrame:
        """Return the files matching `is_listed`, with their folder as `label` and their bytes or, if absent, size."""
        label = F.substring_index("file_path", "/", 1).alias("label")
        content_col = "file_bytes" if "file_bytes" in files.columns else "size_bytes"
        return files.filter(self.is_listed()).select("file_path", label, content_col)

    def at_any_depth(self, files: DataFrame) -> DataFrame:
        """Return all files with a supported extension. `label` is the folder where `is_listed` matches, else null."""
        label = F.when(self.is_listed(), F.substring_index("file_path", "/", 1)).alias(
            "label"
        )
        has_supported_extension = F.col("file_path").rlike(
            rf"\.(?:{'|'.join(self.extensions)})\z"
        )
        return files.filter(has_supported_extension).select(
            "file_path", label, "file_bytes"
        )


AUDIO = MediaKind("audio", ("wav",), 50)
IMAGE = MediaKind("image", ("png", "jpg", "jpeg", "ppm", "bmp"), 100)


def list_media_folder(spark: SparkSession, root: str) -> DataFrame:
    """List the `file_path` and `size_bytes` of every file in the class folders under `root`, including empty files.

    The class folders are listed on the executors, and no file content is read.
    """
    filesystem, root_path = resolve_filesystem(root)
    if filesystem.get_file_info(root_path).type != fs.FileType.Directory:
        raise InputError(f"{root} is no folder.")
    labels = [
        (entry.base_name,)
        for entry in filesystem.get_file_info(fs.FileSelector(root_path))
        if not entry.is_file
    ]

    def list_class_files(batches):
        for label in (
            label for batch in batches for label in batch["label"].to_pylist()
        ):
            files = [
                entry
                for entry in filesystem.get_file_info(
                    fs.FileSelector(f"{root_path}/{label}")
                )
                if entry.is_file
            ]
            paths = pa.array(
                [f"{label}/{entry.base_name}" for entry in files], pa.string()
            )
            yield pa.record_batch(
                {
                    "file_path": paths,
                    "size_bytes": pa.array([entry.size for entry in files], pa.int64()),
                }
            )

    labels_df = create_small_dataframe(spark, labels, "label string")
    return labels_df.repartition(cores(labels_df)).mapInArrow(
        list_class_files, "file_path string, size_bytes long"
    )


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path.rstrip("/"))


def relative_file_path(root: str) -> Column:
    """Return each scanned file's path relative to `root`. Filtering on it prunes files before they are read."""
    prefix = resolve_filesystem(root)[1].rstrip("/") + "/"
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.instr(path, prefix) + len(prefix))


def stream_media_folder(
    spark: SparkSession, root: str, kind: MediaKind, files_per_batch: int
) -> DataFrame:
    """Stream the paths and bytes of files of the given media type as they arrive at any depth under `root`."""
    reader = spark.readStream.schema(
        "path string, modificationTime timestamp, length long, content binary"
    ).options(
        recursiveFileLookup=True,
        pathGlobFilter=f"*.{{{','.join(kind.extensions)}}}",
        maxFilesPerTrigger=files_per_batch,
        # By default Spark ignores files more than a week older than the newest file.
        maxFileAge="36500d",
    )
    files = reader.load(escape_glob_path(root), "binaryFile")
    return files.select(relative_file_path(root), "content").toDF(
        "file_path", "file_bytes"
    )


def _read_files_by_extension(
    spark: SparkSession, root: str, extension: str
) -> DataFrame:
    pattern = f"{escape_glob_path(root)}/*/*.{extension}"
    files = spark.read.format("binaryFile").load(pattern)
    return files.select(F.substring_index("path", "/", -2), "content").toDF(
        "file_path", "file_bytes"
    )


def read_media_folder(spark: SparkSession, root: str, kind: MediaKind) -> DataFrame:
    """Read files of the given media type from the class folders under `root`. Spark skips empty files."""
    dfs = []
    for extension in kind.extensions:
        with suppress(InputError), translate_missing_path_error(root):
            dfs.append(_read_files_by_extension(spark, root, extension))
    if not dfs:
        raise InputError(f"Found no {kind.name} files in class folders under {root}.")
    return union_all(dfs)
