"""Test web archive round trips and reading packages built with the standard library. All records are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest

from fitloom.errors import InputError
from fitloom.llm import web_archives, zip_directory
from fitloom.llm.warc_records import GZIP_WBITS, scan_records
from fitloom.llm.web_archives import (
    list_packages,
    read_index,
    read_records,
    resolve_revisits,
    write_packages,
)
from fitloom.llm.zip_directory import DEFLATED, STORED, inflate, list_members
from fitloom.runtime import create_small_dataframe
from tests.llm.corpora import assert_rows_equal, with_clashing_columns

SCHEMA = "page_id long, url string, html string"
PAGES = [
    (1, "http://a.test/", "<p>é</p>"),
    (9, "http://b.test/é x\r\nWARC-Type: forged", "<p>é</p>"),
    (None, "http://c.test/", "<p>é</p>"),
    (-2, None, None),
    (3, "", ""),
    (4, "http://d.test/", "\r\n\r\nWARC/1.1\r\n\r\nPK\x05\x06"),
    (5, "http://e.test/", "long " * 1_000_000),
    (6, "http://f.test/", "twice"),
    (6, "http://f.test/", "twice"),
]


def make_archive(members: dict[str, tuple[bytes, int]]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06 looks like the end of a directory"
        for name, (content, method) in members.items():
            package.writestr(name, content, method)
    return buffer.getvalue()


def make_resource_record(url: str, payload: bytes) -> bytes:
    header = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: {url}\r\nContent-Length: {len(payload)}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


@pytest.mark.parametrize(
    "least, refers_to", [(0, {1: 9, None: 9, -2: 3}), (1, {1: 9, None: 9})]
)
def test_round_trip(spark, tmp_path, monkeypatch, least, refers_to):
    monkeypatch.setattr(web_archives, "RANGE_BYTES", 700)
    pages_df = with_clashing_columns(
        create_small_dataframe(spark, PAGES, SCHEMA)
    ).coalesce(2)
    packages_df = write_packages(
        pages_df, f"file://{tmp_path}/a b", least, package_bytes=900
    )
    records_df = resolve_revisits(read_records(read_index(packages_df)))
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in refers_to else "response"
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                record_type,
                refers_to.get(page_id),
                payload,
            )
        )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert_rows_equal(records_df.select(*columns), expected)
    assert packages_df.count() == len(list((tmp_path / "a b").iterdir())) > 2
    for path in (tmp_path / "a b").iterdir():
        with zipfile.ZipFile(path) as package:
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )


@pytest.mark.parametrize("zip64", [False, True])
def test_lists_members_from_zip_and_zip64_central_directories(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    members = {
        "a.txt": (b"stored" * 9, STORED),
        "é/b": (b"deflated" * 99, DEFLATED),
        "c": (b"", STORED),
    }
    data = make_archive(members)
    package = pa.BufferReader(data)
    assert (b"PK\x06\x06" in data) == zip64
    actual = {
        member.name: (b"".join(member.chunks(package)), member.method)
        for member in list_members(package)
    }
    assert actual == members
    for corrupt_data in (data[:-5], b"", data.replace(b"PK\x01\x02", b"????")):
        with pytest.raises(InputError):
            list_members(pa.BufferReader(corrupt_data))


def test_reads_third_party_package_by_byte_range_and_reports_corrupt_record(
    spark, tmp_path
):
    valid_record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:note\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    byte_ranges = [("urn:note", 4, len(valid_record)), ("urn:damaged", 0, 4)]
    entries = [
        {"url": url, "offset": str(offset), "length": str(length), "filename": "x.warc"}
        for url, offset, length in byte_ranges
    ]
    index = b"".join(
        gzip.compress(f"key 2020 {json.dumps(entry)}\n".encode()) for entry in entries
    )
    members = {
        "indexes/index.cdx.gz": (index, STORED),
        "archive/x.warc": (b"junk" + valid_record, STORED),
    }
    (tmp_path / "crawl 1.wacz").write_bytes(make_archive(members))
    index = read_index(list_packages(spark, str(tmp_path)))
    note_df = read_records(index, "url = 'urn:note'")
    assert_rows_equal(
        note_df.select("url", "record_type", "payload"),
        [("urn:note", "resource", b"hi")],
    )
    assert read_records(index).filter("error IS NOT NULL").count() == 1


def test_scans_unindexed_members(spark, tmp_path):
    noise = hashlib.shake_128().digest(200_000)
    payloads = {
        "urn:empty": b"",
        "urn:nested": make_resource_record("urn:inner", b"x"),
        "urn:noise": noise,
        "urn:z": b"z",
    }
    records = [make_resource_record(url, payload) for url, payload in payloads.items()]
    entry = {
        "url": "urn:z",
        "offset": 0,
        "length": len(records[-1]),
        "filename": "known.warc",
    }
    members = {
        "plain.warc": (b"".join(records), STORED),
        "zipped.warc.gz": (b"".join(map(gzip.compress, records)), STORED),
        "empty.warc": (b"", STORED),
        "known.warc": (records[-1], STORED),
        "known.warc.cdxj": (f"key 2020 {json.dumps(entry)}".encode(), DEFLATED),
    }
    (tmp_path / "crawl.zip").write_bytes(make_archive(members))
    records_df = read_records(
        read_index(list_packages(spark, str(tmp_path))), "url LIKE 'urn:%'"
    )
    assert_rows_equal(
        records_df.select("url", "payload"),
        [*payloads.items(), *payloads.items(), ("urn:z", b"z")],
    )


def test_scan_rejects_archives_with_invalid_record_boundaries():
    record = make_resource_record("urn:a", b"payload")
    compressed = gzip.compress(record)
    truncated = (record[:-6], record[:20], compressed[:-3])
    corrupt = (record + b"junk", compressed[:-1] + b"?")
    for invalid_data in (*truncated, *corrupt, gzip.compress(record * 2)):
        with pytest.raises(InputError):
            list(scan_records(io.BufferedReader(io.BytesIO(invalid_data))))


def test_members_inflate_in_bounded_chunks_and_raise_on_truncation_or_bad_checksum(
    monkeypatch,
):
    monkeypatch.setattr(zip_directory, "READ_BYTES", 100)
    data = gzip.compress(b"a" * 50_000) + gzip.compress(b"b" * 123)
    for size in (1, 7, len(data)):
        chunks = list(
            inflate(
                (data[offset : offset + size] for offset in range(0, len(data), size)),
                GZIP_WBITS,
            )
        )
        assert (
            b"".join(chunks) == b"a" * 50_000 + b"b" * 123
            and max(map(len, chunks)) == 100
        )
    with pytest.raises(InputError, match="cut off"):
        list(inflate([data[:-9]], GZIP_WBITS))
    package = pa.BufferReader(
        make_archive({"index": (b"offset 100", STORED)}).replace(b"100", b"900")
    )
    with pytest.raises(InputError, match="checksum"):
        list(list_members(package)[0].chunks(package))


def test_empty_input_writes_no_packages(spark, tmp_path):
    assert (
        read_records(
            read_index(
                write_packages(create_small_dataframe(spark, [], SCHEMA), str(tmp_path))
            )
        ).count()
        == 0
    )
    assert not list(tmp_path.iterdir())
