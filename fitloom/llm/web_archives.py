"""Read and write Web Archive Collection Zipped (WACZ) packages: uncompressed WARC members with CDXJ indexes.

Packages are read without extraction. The first stage parses each package's ZIP directory and indexes into byte
ranges. These are repartitioned by offset to spread a large package across tasks, and the second stage reads only
those ranges. Paths are URIs on any filesystem that PyArrow can access from the executors.
"""

import hashlib
import io
import json
import posixpath
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.errors import InputError
from fitloom.functions.arrays import slices
from fitloom.llm.columns import utf8_bytes
from fitloom.llm.url_filter import parse_url_parts
from fitloom.llm.warc_records import (
    GZIP_WBITS,
    decode_record,
    encode_record,
    payload_digest,
    scan_records,
    encode_target_uri,
)
from fitloom.llm.zip_directory import STORED, ZipMember, inflate, list_members
from fitloom.operators.joins import Salting, lookup_join
from fitloom.runtime import materialise, get_shuffle_partitions
from fitloom.sources.stores import resolve_filesystem

PACKAGE_BYTES = 1 << 30
PACKAGE_RECORDS = 200_000
RANGE_BYTES = 4 << 20
BATCH_ROWS = 512
WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
ARCHIVE_ENDINGS = (".warc", ".warc.gz")
INDEX_ENDINGS = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")

LOCATIONS = (
    "path string, offset long, length long, url string, mime string, status string"
)
RECORDS = (
    "page_id long, url string, date string, record_id string, record_type string, payload binary, payload_bytes long, "
    "payload_digest string, refers_to long, refers_to_record string, path string, offset long, error string"
)


def _mark_revisits(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's `payload` and, for duplicate payloads, a reference to the `original` record."""
    page_id = F.col("page_id").cast("long")
    url_parts = parse_url_parts()
    record_hash = F.md5(
        F.to_json(F.struct(page_id, "url", F.xxhash64(utf8_bytes("html"))))
    )
    sort_key = F.concat(
        F.array_join(F.reverse(F.split(url_parts["host"], r"\.")), ","),
        F.lit(")"),
        F.lower(url_parts["path"]),
    )
    records_df = pages_df.select(
        page_id,
        F.col("url").cast("string"),
        utf8_bytes("html").alias("payload"),
        F.regexp_replace(
            record_hash, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>"
        ).alias("record_id"),
        sort_key.alias("sort_key"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    record_key = F.struct("page_id", "record_id")
    by_content = records_df.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals_df = by_content.agg(
        F.max(record_key).alias("original"), F.count("*").alias("count")
    ).where("count > 1")
    joined_df = lookup_join(
        records_df, materialise(originals_df.drop("count")), ["content"], "left"
    )
    return joined_df.withColumn(
        "original", F.when(F.col("original") != record_key, F.col("original"))
    ).drop("content")


def _write_package(
    stream, pages: Iterator[dict], date: datetime, max_bytes: int
) -> int:
    """Write pages until the package reaches its size or record limit, and return the number written."""
    index_lines = []
    size = 0
    checksum = hashlib.sha256()
    warc_date = f"{date:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{date:%Y%m%d%H%M%S}"
    with zipfile.ZipFile(stream, "w") as package:
        with package.open(WARC_MEMBER, "w", force_zip64=True) as member:
            for page in pages:
                digest = payload_digest(page["payload"])
                record = encode_record(page, digest, warc_date)
                entry = {
                    "url": page["url"],
                    "mime": "warc/revisit" if page["original"] else "text/html",
                }
                entry |= {
                    "status": "200",
                    "digest": f"sha1:{digest}",
                    "offset": size,
                    "length": len(record),
                }
                entry["filename"] = posixpath.basename(WARC_MEMBER)
                index_lines.append(
                    f"{encode_target_uri(page['sort_key'])} {timestamp} {json.dumps(entry)}\n"
                )
                checksum.update(record)
                size += member.write(record)
                if size >= max_bytes or len(index_lines) == PACKAGE_RECORDS:
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr(INDEX_MEMBER, index, zipfile.ZIP_DEFLATED, 1)
        members = (WARC_MEMBER, checksum, size), (
            INDEX_MEMBER,
            hashlib.sha256(index),
            len(index),
        )
        resources = [
            {
                "name": posixpath.basename(path),
                "path": path,
                "hash": f"sha256:{hasher.hexdigest()}",
                "bytes": length,
            }
            for path, hasher, length in members
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(manifest))
    return len(index_lines)


def write_packages(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one record per page to new packages in `folder`; return each package's `path` and `records` count.

    The payload is the UTF-8 encoded html, or empty if it is null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest page_id becomes the response record and the rest become revisit records.
    Null ids sort first, a hash of the url breaks ties, and rows identical in all three columns produce identical
    records. Null ids and urls are omitted from their records, and other columns are ignored. Empty input produces
    no packages.

    A package is renamed to its final name only once it is complete. A retried task may leave orphaned packages
    that the result does not list, so read the returned paths if each record must appear exactly once.
    """
    date = (date or datetime.now(UTC)).astimezone(UTC)

    def write_partition(batches):
        filesystem, directory = resolve_filesystem(folder)
        rows = (
            row for batch in slices(batches, BATCH_ROWS) for row in batch.to_pylist()
        )
        for first_row in rows:
            filename = f"{uuid.uuid4().hex}.wacz"
            filesystem.create_dir(directory)
            with filesystem.open_output_stream(
                f"{directory}/_{filename}", buffer_size=1 << 20
            ) as stream:
                record_count = _write_package(
                    stream, chain([first_row], rows), date, package_bytes
                )
            filesystem.move(f"{directory}/_{filename}", f"{directory}/{filename}")
            yield pa.record_batch(
                {"path": [f"{folder}/{filename}"], "records": [record_count]}
            )

    return materialise(
        _mark_revisits(pages_df, min_revisit_bytes).mapInArrow(
            write_partition, "path string, records long"
        )
    )


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` of every package under `folder`, searching recursively."""
    options = {"pathGlobFilter": "*.{wacz,zip}", "recursiveFileLookup": "true"}
    return (
        spark.read.format("binaryFile").options(**options).load(folder).select("path")
    )


def _lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chain(chunks, [b"\n"]):
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines


def _read_index_entries(package: pa.NativeFile, index: ZipMember) -> Iterator[dict]:
    chunks = index.chunks(package)
    for line in _lines(
        inflate(chunks, GZIP_WBITS) if index.name.endswith(".gz") else chunks
    ):
        if line.strip() and not line.startswith(b"!"):
            try:
                yield json.loads(line.split(b" ", 2)[2])
            except (IndexError, ValueError) as error:
                raise InputError(f"{index.name} is no CDXJ index.") from error


def _locate_records(package: pa.NativeFile) -> Iterator[dict]:
    members = list_members(package)
    data_offsets = {
        member: member.start(package)
        for member in members
        if member.name.endswith(ARCHIVE_ENDINGS)
    }
    archives = {posixpath.basename(member.name): member for member in data_offsets}
    if (
        not data_offsets
        or len(archives) < len(data_offsets)
        or any(member.method != STORED for member in data_offsets)
    ):
        raise InputError(
            "A package needs archive members that are stored, under distinct file names."
        )
    unindexed = dict(data_offsets)
    indexes = [member for member in members if member.name.endswith(INDEX_ENDINGS)]
    for entry in chain.from_iterable(
        _read_index_entries(package, index) for index in indexes
    ):
        offset = int(entry["offset"])
        length = int(entry["length"])
        archive = archives.get(posixpath.basename(entry["filename"]))
        if archive is None or not 0 <= offset <= offset + length <= archive.size:
            raise InputError("An index points outside the archive members.")
        unindexed.pop(archive, None)
        metadata = {
            name: str(entry[name])
            for name in ("url", "mime", "status")
            if entry.get(name) is not None
        }
        yield {"offset": data_offsets[archive] + offset, "length": length, **metadata}
    for archive, start in unindexed.items():
        stream = pa.BufferedInputStream(
            package.get_stream(start, archive.size), RANGE_BYTES
        )
        yield from scan_records(io.BufferedReader(stream), start)


def _read_record_locations(path: str) -> Iterator[dict]:
    filesystem, file_path = resolve_filesystem(path)
    with filesystem.open_input_file(file_path) as package:
        try:
            yield from (
                {"path": path, **location} for location in _locate_records(package)
            )
        except InputError as error:
            raise InputError(f"{path}: {error}") from error


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return the `path`, file `offset`, `length`, `url`, `mime` and `status` of every record in the packages.

    Archive members that no index references are scanned instead, and their records have null `mime` and `status`.
    Reading fails if a package is corrupt, has no archive member, or has a ZIP-compressed archive member.
    """
    schema = to_arrow_schema(StructType.fromDDL(LOCATIONS))

    def read_locations(batches):
        entries = (
            entry
            for batch in batches
            for path in batch["path"].to_pylist()
            for entry in _read_record_locations(path)
        )
        return (
            pa.RecordBatch.from_pylist(list(rows), schema)
            for rows in batched(entries, BATCH_ROWS)
        )

    return (
        packages_df.select("path")
        .repartition(get_shuffle_partitions(packages_df), "path")
        .mapInArrow(read_locations, LOCATIONS)
    )


def _read_range(path: str, locations: list[dict]) -> Iterator[dict]:
    """Fetch nearby records with a single range read and decode them."""
    range_start, (filesystem, file_path) = locations[0]["offset"], resolve_filesystem(
        path
    )
    with filesystem.open_input_file(file_path) as package:
        data = package.read_at(
            max(location["offset"] + location["length"] for location in locations)
            - range_start,
            range_start,
        )
    for location in locations:
        start = location["offset"] - range_start
        try:
            record = decode_record(data[start : start + location["length"]])
        except InputError as error:
            record = {"error": str(error)}
        yield record | {"path": path, "offset": location["offset"]}


def read_records(index: DataFrame, where: Column | str | None = None) -> DataFrame:
    """Read the records listed by `read_index`. With `where`, only the byte ranges of matching rows are read.

    A revisit record has no payload, only the size and digest of the payload it `refers_to`. A corrupt record has
    only `path`, `offset` and `error` set.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORDS))

    def read_partition(batches):
        locations = (row for batch in batches for row in batch.to_pylist())
        for (path, _), range_locations in groupby(
            locations, lambda location: (location["path"], location["range"])
        ):
            for rows in batched(_read_range(path, list(range_locations)), BATCH_ROWS):
                yield pa.RecordBatch.from_pylist(list(rows), schema)

    filtered_df = index if where is None else index.where(where)
    locations_df = filtered_df.select(
        "path",
        F.floor(F.col("offset") / RANGE_BYTES).alias("range"),
        "offset",
        "length",
    )
    partitioned_df = locations_df.repartition(
        get_shuffle_partitions(index), "path", "range"
    ).sortWithinPartitions("path", "offset")
    return partitioned_df.mapInArrow(read_partition, RECORDS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the response it refers to, if that response is in `records`."""
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits_df = records.where(is_revisit).drop("payload")
    non_revisits_df = records.where(~is_revisit)
    payloads_df = (
        non_revisits_df.select("record_id", "payload")
        .dropDuplicates(["record_id"])
        .toDF("refers_to_record", "payload")
    )
    return non_revisits_df.unionByName(
        Salting.of(revisits_df, "refers_to_record").join(
            revisits_df, payloads_df, "left"
        )
    )
