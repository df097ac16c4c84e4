"""Tests for byte-range reads of CSV files with quoted line breaks, against Python's csv module. All data is synthetic."""

import csv
import io
import random

import pytest

from fitloom.sources import quoted_lines
from fitloom.sources.csv_files import read_csv, read_records
from fitloom.sources.quoted_lines import read_lines

CSV_FRAGMENTS = [
    "a",
    "é語",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\n\n",
    "\r\n",
    '",\n"',
    "#",
    "\\",
    "1,2,3\n",
]


def make_random_csv(seed: int, num_records: int, line_end: str) -> str:
    rng = random.Random(seed)
    buffer = io.StringIO(newline="")
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow(["id", "two\nlines", "a.b"])
    for i in range(num_records):
        writer.writerow(
            [
                f"{seed}-{i}",
                *(
                    "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, 5)))
                    for _ in range(2)
                ),
            ]
        )
        buffer.write(
            rng.choice(
                [
                    "",
                    "",
                    line_end,
                    f'stray-{i},5" nail,"x\ny"{line_end}',
                    f"short{line_end}",
                ]
            )
        )
    writer.writerow(["long", "no quote on these lines\n" * 200, "end"])
    return buffer.getvalue()


def parse_with_stdlib_csv(text: str) -> list[list[str]]:
    return [
        row + [""] * (3 - len(row))
        for row in csv.reader(io.StringIO(text, newline=""))
        if row
    ]


def collect_sorted_rows(df) -> list[list[str]]:
    return sorted([value or "" for value in row] for row in df.collect())


@pytest.mark.parametrize("line_end, range_bytes", [("\n", 331), ("\r\n", 257)])
def test_single_file_is_read_in_multiple_partitions(
    spark, configure, tmp_path, line_end, range_bytes
):
    configure("spark.sql.files.maxPartitionBytes", range_bytes)
    text = make_random_csv(1, 300, line_end)
    path = tmp_path / "one.csv"
    path.write_bytes(b"\xef\xbb\xbf" + text.removesuffix(line_end).encode())
    assert read_lines(spark, str(path)).rdd.getNumPartitions() > 40
    header, *expected = parse_with_stdlib_csv(text)
    actual = read_records(spark, str(path), header=True)
    assert actual.columns == header and collect_sorted_rows(actual) == sorted(expected)


def test_large_byte_range_is_repartitioned_across_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(quoted_lines, "LOT_LINES", 7)
    monkeypatch.setattr(quoted_lines, "TASK_LINES", 140)
    text = make_random_csv(4, 300, "\n")
    path = tmp_path / "one.csv"
    path.write_bytes(text.encode())
    assert read_lines(spark, str(path)).rdd.getNumPartitions() == 1
    actual = read_records(spark, str(path), header=True)
    expected = parse_with_stdlib_csv(text)[1:]
    assert collect_sorted_rows(actual) == sorted(expected)
    assert max(actual.rdd.glom().map(len).collect()) < len(expected) / 3


def test_reads_folder_with_single_line_and_multiline_records(spark, tmp_path):
    texts = [
        make_random_csv(2, 20, "\n"),
        make_random_csv(3, 20, "\r"),
        'x,"y,z",1\n\nv,,2\n',
        'open,1,"never\nclosed',
    ]
    texts.append('return,"only\rthis",1\n')
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    actual = read_records(spark, str(tmp_path), "a string, b string, c string")
    assert collect_sorted_rows(actual) == sorted(
        row for text in texts for row in parse_with_stdlib_csv(text)
    )


def test_read_csv_infers_schema_and_skips_each_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('\nn,note\n1,"one\nmore"\nNA,two\n')
    (tmp_path / "b.csv").write_text("n,note\n3,three\n")
    assert set(read_csv(spark, str(tmp_path)).collect()) == {
        (1, "one\nmore"),
        (None, "two"),
        (3, "three"),
    }
