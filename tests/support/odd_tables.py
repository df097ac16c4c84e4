"""Edge-case rows to add to the test tables. All rows, including the corrupt files, are synthetic."""

from datetime import datetime
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.media_files import (
    encode_bmp,
    encode_png,
    encode_ppm,
    make_sine_wave,
    encode_wav,
)

RED_PIXELS = np.full((9, 70, 3), [255, 0, 0])
NOISE_PIXELS = np.random.default_rng(1).integers(0, 256, (70, 21, 4))

UPLOAD_FILES = {
    "exam/empty.csv": b"",
    "exam/header only.csv": b"Score,Study Hours\r\n",
    "exam/latin.csv": b"Score,name\n1,Ren\xe9\n",
    "exam/open quote.csv": b'Score,note\n1,"never closed\n2,x\n',
    "exam/kinds.csv": (
        '\ufeff\n"Exam, Score",b,c,d,e,É\n 1 ,1e3,TRUE,NA,"a\r\nb",x"y,surplus\n\n+2,.5,false,,""""\n'.encode()
    ),
    "cover/long.csv": b'class,note,CLASS_\n1,"' + b'ab""c,\n' * 40_000 + b'",2\n',
    "loans/numeric.csv": b"Status\n0\n1.0\n 1\n",
    "loans/order.csv": b"y,Loan Status\n1,Approved\n1,Denied\n",
    "loans/one class.csv": b"target\nY\n yes\t\n",
    "loans/third word.csv": b"target\nY\nN\nPending\n",
    "loans/short line.csv": b"a,target\n1,Y\n2,N\n3\n",
    "ratings/ids.data": (
        b"3.7\t-2.9\t4\n9223372036854775807\t1e3\t-1\n9223372036854775808\t1\t1\n.5\t1\t1e999\n\n1\t2\n"
    ),
    "ratings/headerless.csv": b"\xef\xbb\xbf1,2,3\r\n1,2,3\r\n",
    "ratings/junk.csv": b"stars,uid,iid\nfive,1,2\n",
    "titles/pipes.item": b'1|Caf\xe9 "x|y\r\n\r\nx|no id\r\n2.9| \r\n3\r\n',
    "titles/no role.csv": b"a,b\n1,x\n",
    "weekly/repeats.csv": (
        b"ds,y,note\n2020-01-04,1.5\n2020-01-04,1.5,\n2020-01-04,1.5,,surplus\n2021-02-30,1\n2020-01-04,1.50\n"
    ),
}
AUDIO_FILES = {
    "folk/long stereo.wav": encode_wav(
        np.column_stack([make_sine_wave(330, 31, 8000), make_sine_wave(440, 31, 8000)]),
        8000,
        width=1,
    ),
    "folk/one sample.wav": encode_wav(np.array([0.25]), 44_100, extra_chunk=True),
    "folk/silence.wav": encode_wav(np.zeros(3000)),
    "folk/no samples.wav": encode_wav(np.zeros(0)),
    "folk/cut.wav": encode_wav(make_sine_wave(440))[:-9],
    "folk/empty.wav": b"",
    "folk/loud.WAV": encode_wav(make_sine_wave(440)),
    "folk/live/nested.wav": encode_wav(make_sine_wave(440)),
    "top.wav": encode_wav(make_sine_wave(440)),
}
IMAGE_FILES = {
    "0/red card.jpg": encode_png(RED_PIXELS),
    "0/é alpha.png": encode_png(NOISE_PIXELS),
    "10/grey.png": encode_png(NOISE_PIXELS[:, :, :1]),
    "2/noise.bmp": encode_bmp(NOISE_PIXELS[:, :, :3]),
    "2/one pixel.ppm": encode_ppm(NOISE_PIXELS[:1, :1, :3]),
    "2/cut.png": encode_png(RED_PIXELS)[:-5],
    "2/cut.bmp": encode_bmp(RED_PIXELS)[:-5],
    "2/empty.ppm": b"",
    "2/loud.PNG": encode_png(RED_PIXELS),
}


def _make_file_rows(contents: dict[str, bytes]) -> list[tuple]:
    return [(path, datetime(2020, 1, 1), content) for path, content in contents.items()]


def _make_weekly_sales_rows(store_id: int, amounts: list) -> list[tuple]:
    return [
        (store_id, 1, str(np.datetime64("2019-01-05") + 7 * week), str(amount))
        for week, amount in enumerate(amounts)
    ]


# Each tuple holds a row's leading column values; the remaining columns are null.
EDGE_CASE_ROWS = {
    "student_records": [
        *[
            (
                9001,
                inf,
                nan,
                None,
                *[None] * 4,
                "",
                None,
                None,
                "Low",
                "Low",
                "a.b`c",
                50.0,
            )
        ]
        * 3,
        (
            9002,
            5.0,
            80.0,
            7.0,
            60,
            1,
            1,
            100,
            "Low",
            True,
            "No",
            "Low",
            "Low",
            "Public",
            -inf,
        ),
        (9003,),
    ],
    "mall_shoppers": [
        *((9000 + i, None, None, "60", " 50.0 ") for i in range(100)),
        *[(9200, "x", 1, "1e2", "+.5e2")] * 2,
        (9201, None, None, "1e999", "Infinity"),
        (9202, None, None, "\t5", "5d"),
        (-5, None, None, "900", "-3"),
    ],
    "cover_plots": [
        *[(9001, *[None] * 11, 2)] * 3,
        (9002, *[None] * 11, -8),
        (9003, 2000),
    ],
    "loan_applications": [
        *(
            (9000 + i, 1, 80, 100, 50, 10, 700, 0.5, "Graduate", True, "", "\tYES\n")
            for i in range(9)
        ),
        *[(9100, *[None] * 6, inf, *[None] * 3, " no")] * 2,
        (9101, *[None] * 10, "Denied"),
        (9102,),
    ],
    "movie_ratings": [
        *[(7001, 1, 4.0)] * 6,
        *((7100 + i, movie_id, 3.0) for i in range(30) for movie_id in (1, 2)),
        (7002, 1, 0.0),
        (7003, 800_001, 5.0),
        (7004, 800_002, 0.0),
        (7004, 2, -2.0),
        (7004, 3, 1.0),
        (7005, 1, inf),
        (None, 1, 3.0),
        (7006,),
    ],
    "movie_titles": [
        (9001, 1, ' a "b", \\c\r\nd\r '),
        (9002, 2, "NA"),
        (9003, 2, ""),
        (9004, 3, '""'),
        (9005, 4, "lone\rreturn"),
        (9006, 5, "ends in\\"),
        (9007,),
    ],
    "store_weeks": [
        *_make_weekly_sales_rows(901, [5] * 90),
        *_make_weekly_sales_rows(902, list(range(90))),
        *_make_weekly_sales_rows(903, [0] * 13),
        *_make_weekly_sales_rows(904, [1, 2, 3, 4]),
        *[(905, 1, " 2020-02-29 23:59:59 ", "-1.5e2")] * 2,
        (905, 1, "2020-02-29", "1e999"),
        (905, 1, "2020-02-29T10:00:00", "1"),
        (905, 1, "2020-2-9", "1"),
        (905, 1, "2020-02-29 24:00:00", "1"),
        (905, 1),
    ],
    "audio_files": _make_file_rows(AUDIO_FILES),
    "sign_images": _make_file_rows(IMAGE_FILES),
    "dataset_files": _make_file_rows(UPLOAD_FILES),
    "frozen_filters": [],
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    for name, rows in EDGE_CASE_ROWS.items():
        base_table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            [dict(zip(base_table.column_names, row)) for row in rows], base_table.schema
        )
        pq.write_table(
            pa.concat_tables([edge_case_table, base_table]),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
