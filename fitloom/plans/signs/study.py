"""Image classification study: compare a network trained on pixels with a softmax head on frozen embeddings."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.layers import Embedder
from fitloom.operators.images import (
    SHAPE,
    SIDE,
    Augmentation,
    inspect_pictures,
    picture_tensors,
)
from fitloom.operators.joins import lookup_join
from fitloom.operators.labels import class_sizes
from fitloom.operators.manifests import capped
from fitloom.operators.networks import Recipe, train_network
from fitloom.operators.splits import three_way_split
from fitloom.plans.common import (
    MEDIA_COMPARISON_SCHEMA,
    compare_media_models,
    filter_test_rows,
)
from fitloom.runtime import (
    concurrent_map,
    run_concurrently,
    materialise,
    create_small_dataframe,
)
from fitloom.sources.backbones import read_backbone
from fitloom.sources.jpegs import with_jpegs_decoded
from fitloom.sources.media import IMAGE, read_media_folder
from fitloom.sources.reports import ReportWriter

EPOCHS, BATCH_SIZE, MIN_HEAD_EPOCHS = 12, 32, 6
PIXEL_SIDE, PIXEL_UNITS = 16, (32,)
PIXEL_STEPS, HEAD_STEPS = 3, 5
AUGMENTATION = Augmentation()
HEAD_DROPOUT = 0.25


def _downsample_pixels(tensors: np.ndarray) -> np.ndarray:
    pool_size = SIDE // PIXEL_SIDE
    return (
        tensors.reshape(len(tensors), PIXEL_SIDE, pool_size, PIXEL_SIDE, pool_size, -1)
        .mean(axis=2)
        .mean(axis=3)
    )


def pixel_recipe(
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    augmentation: Augmentation | None = None,
) -> Recipe:
    """Configure a network with one hidden layer and a softmax output, trained from scratch on 16x16 pooled pixels."""
    return Recipe(
        SHAPE,
        epochs,
        PIXEL_STEPS,
        batch_size,
        PIXEL_UNITS,
        _downsample_pixels,
        augmentation,
    )


def transfer_recipe(
    embed: Embedder,
    epochs: int = MIN_HEAD_EPOCHS,
    batch_size: int = BATCH_SIZE,
    augmentation: Augmentation = AUGMENTATION,
) -> Recipe:
    """Configure a softmax head with dropout, trained on frozen embeddings of augmented images."""
    return Recipe(
        SHAPE,
        epochs,
        HEAD_STEPS,
        batch_size,
        frozen=embed,
        augmentation=augmentation,
        dropout=HEAD_DROPOUT,
    )


def split_images(images: DataFrame) -> DataFrame:
    """Return the paths and labels of the decodable images, split 70/15/15 into train, validation and test."""
    decodable_df = (
        with_jpegs_decoded(images, inspect_pictures)
        .filter(F.isnull("reason"))
        .select("file_path", "label")
    )
    return three_way_split(materialise(decodable_df), "file_path", "label")


def decode_and_split_images(
    images: DataFrame, folder: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the same split as `split_images`, without and with the `tensor` column. Each file is decoded once."""
    tensors = materialise(
        with_jpegs_decoded(images, picture_tensors, folder).select(
            "file_path", "label", "tensor"
        )
    )
    split_df = materialise(
        three_way_split(materialise(tensors.drop("tensor")), "file_path", "label")
    )
    return split_df, lookup_join(tensors, split_df.drop("label"), ["file_path"])


def run_sign_study(
    files: DataFrame,
    embed: Embedder,
    reports: ReportWriter,
    max_per_class: int | None = None,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    augmentation: Augmentation = AUGMENTATION,
    folder: str | None = None,
) -> DataFrame:
    """Run the study on files from a table or a `folder`. Return no rows if there are too few decodable images."""
    spark = files.sparkSession
    images = capped(IMAGE.listed(files), max_per_class)
    split_df, tensors = decode_and_split_images(images, folder)
    split_sizes, files_per_class = run_concurrently(
        spark,
        lambda: class_sizes(split_df, "split"),
        lambda: class_sizes(images, "label"),
    )
    num_decodable = sum(split_sizes.values())
    has_enough_images = num_decodable >= IMAGE.minimum
    reports.summary(
        files_per_class=files_per_class,
        undecodable=sum(files_per_class.values()) - num_decodable,
        enough_pictures=has_enough_images,
        **split_sizes
    )
    if not has_enough_images:
        return create_small_dataframe(spark, [], MEDIA_COMPARISON_SCHEMA)

    head_epochs = max(MIN_HEAD_EPOCHS, epochs // 2)
    recipes = {
        "pixel_network": pixel_recipe(epochs, batch_size, augmentation),
        "transfer": transfer_recipe(embed, head_epochs, batch_size, augmentation),
    }
    training_results = dict(
        zip(
            recipes,
            concurrent_map(
                spark, lambda name: train_network(tensors, recipes[name]), recipes
            ),
        )
    )
    predictions = {
        name: result.network.score(filter_test_rows(tensors))
        for name, result in training_results.items()
    }
    return compare_media_models(
        reports, predictions, training_results, list(class_sizes(split_df, "label"))
    )


def run(
    spark: SparkSession,
    data_dir: str,
    backbone: str,
    output: str | None = None,
    max_per_class: int | None = None,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    no_flips: bool = False,
) -> DataFrame:
    """Compare two classifiers on road sign images stored in one folder per class."""
    files = read_media_folder(spark, data_dir, IMAGE)
    reports = ReportWriter(spark, "road_sign_study", output)
    augmentation = Augmentation(flip_chance=0.0) if no_flips else AUGMENTATION
    embed = read_backbone(spark, backbone)
    return run_sign_study(
        files, embed, reports, max_per_class, epochs, batch_size, augmentation, data_dir
    )
