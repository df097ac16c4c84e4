"""Tests for the train/validation/test split of sign images and the image classification study."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from fitloom.plans.signs import queries, study
from tests.support import plain_media
from tests.support.frames import to_pandas, table, read_csv_output


def test_three_way_split_is_stratified_by_label(spark, medium):
    actual = to_pandas(queries.sign_three_way_split(spark, medium))
    holdout_size = -(-3 * len(actual) // 10)
    assert set(actual.file_path) == set(plain_media.load_images(medium))
    assert Counter(actual.split) == {
        "train": len(actual) - holdout_size,
        "validation": holdout_size // 2,
        "test": holdout_size - holdout_size // 2,
    }
    for _, group in actual.groupby("label"):
        assert (
            abs(
                (group.split != "train").sum() - holdout_size * len(group) / len(actual)
            )
            < 1
        )


def test_study_runs_on_image_folder(spark, medium, tmp_path):
    for row in table(medium, "sign_images").itertuples():
        (tmp_path / "signs" / row.file_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "signs" / row.file_path).write_bytes(row.file_bytes)
    backbone_path = f"{medium}/frozen_filters.parquet"
    ranking = to_pandas(
        study.run(
            spark,
            str(tmp_path / "signs"),
            backbone_path,
            str(tmp_path / "out"),
            epochs=5,
        )
    )
    assert (
        set(ranking.model) == {"pixel_network", "transfer"}
        and ranking.accuracy.min() > 0.3
    )
    epochs = (
        read_csv_output(tmp_path / "out/accuracy_per_epoch")
        .groupby("model")
        .epoch.max()
    )
    assert epochs.pixel_network == 5 and epochs.transfer <= 6
    assert (
        read_csv_output(tmp_path / "out/confusion_counts").row_count.sum()
        == ranking.test_rows.sum()
    )
