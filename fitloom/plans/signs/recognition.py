"""Recognition job: train and save the transfer learning model once, then classify incoming images as a stream."""

from collections.abc import Callable
from functools import partial

from pyarrow import fs
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fitloom.errors import InputError
from fitloom.functions.layers import Embedder
from fitloom.operators.images import picture_embeddings
from fitloom.operators.networks import Network, train_network
from fitloom.operators.splits import UNLABELLED
from fitloom.plans.signs.study import decode_and_split_images, transfer_recipe
from fitloom.runtime import create_small_dataframe
from fitloom.sources.backbones import read_backbone
from fitloom.sources.csv_files import translate_missing_path_error
from fitloom.sources.jpegs import with_jpegs_decoded
from fitloom.sources.media import IMAGE, read_media_folder, stream_media_folder
from fitloom.sources.reports import ReportWriter
from fitloom.sources.stores import resolve_filesystem
from fitloom.streaming.jobs import FILES_SCHEMA
from fitloom.streaming.tables import Feed

PREDICTIONS_SCHEMA = (
    "file_path string, label string, predicted string, probability double"
)


def classify(
    files: DataFrame, network: Network, folder: str | None = None
) -> DataFrame:
    """Return the most likely class (`predicted`) and its `probability` for decodable images at any directory depth.

    Each image is embedded individually, so its result is exactly the same regardless of batch composition.
    """
    embed = partial(picture_embeddings, embed=network.recipe.frozen)
    embeddings = with_jpegs_decoded(IMAGE.at_any_depth(files), embed, folder)
    scored_df = network.classify(
        embeddings.withColumn("inputs", array_to_vector("embedding"))
    )
    predictions = scored_df.select(
        "file_path", "label", "prediction", F.array_max("probabilities")
    )
    return predictions.toDF("file_path", "label", "predicted", "probability")


def start_recognition_stream(
    spark: SparkSession, feed: Feed, embed: Embedder, in_place: bool = False
) -> StreamingQuery:
    """Start a stream that appends one prediction per new image path, using the model saved in the feed's folder.

    The landing folder contains Parquet tables of files or, if `in_place` is set, the image files themselves.
    """
    network = Network.load(spark, f"{feed.folder}/model", transfer_recipe(embed))
    if in_place:
        files = stream_media_folder(spark, feed.landing, IMAGE, feed.files_per_batch)
        folder = feed.landing
    else:
        files = feed.read(spark, FILES_SCHEMA).dropDuplicates(["file_path"])
        folder = None
    return feed.append_batches(files, partial(classify, network=network, folder=folder))


def train_recogniser(
    files: DataFrame, embed: Embedder, reports: ReportWriter, folder: str | None = None
) -> bool:
    """Train on labelled images and save the split, per-epoch accuracy and best model. Return False if too few exist."""
    split_df, tensors = decode_and_split_images(IMAGE.listed(files), folder)
    if split_df.count() < IMAGE.minimum:
        return False
    network, _, history = train_network(tensors, transfer_recipe(embed))
    history_df = create_small_dataframe(
        reports.spark, history, "epoch int, train_accuracy double, val_accuracy double"
    )
    reports.csv(accuracy_per_epoch=history_df.coalesce(1))
    reports.table("split", split_df.select("file_path", "split"))
    network.save(reports.spark, reports.path("model"))
    return True


def recognise_signs(
    files: DataFrame,
    embed: Embedder,
    feed: Feed,
    run_stream: Callable[[], object],
    folder: str | None = None,
) -> DataFrame:
    """Train on `files` unless the feed has a saved model, call `run_stream`, and return all predictions so far.

    Each row has the `split` its image was assigned at training time, or UNLABELLED if it had none.
    The result is empty if no model is available.
    """
    spark = files.sparkSession
    reports, (filesystem, directory) = ReportWriter(
        spark, "stream_sign_recognition", feed.folder
    ), resolve_filesystem(feed.folder)
    # Training writes the labels last, so their _SUCCESS marker means the model is complete.
    model_exists = (
        filesystem.get_file_info(f"{directory}/model/labels/_SUCCESS").type
        == fs.FileType.File
    )
    predictions = create_small_dataframe(
        spark, [], f"{PREDICTIONS_SCHEMA}, split string"
    )
    if model_exists or train_recogniser(files, embed, reports, folder):
        run_stream()
        split_df = spark.read.parquet(reports.path("split"))
        predictions = (
            spark.read.schema(PREDICTIONS_SCHEMA)
            .parquet(feed.table)
            .join(split_df, "file_path", "left")
        )
    return predictions.fillna(UNLABELLED, "split").select(
        "file_path", "label", "split", "predicted", "probability"
    )


def run(
    spark: SparkSession,
    backbone: str,
    output: str,
    data_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Classify the sign images added to a folder or table since the last run with the same output path."""
    if (data_dir is None) == (files is None):
        raise InputError("Name either a folder of pictures or a table of files.")
    embed = read_backbone(spark, backbone)
    feed = Feed(data_dir or files, output)
    with translate_missing_path_error(feed.landing):
        existing_files = (
            read_media_folder(spark, data_dir, IMAGE)
            if data_dir
            else spark.read.parquet(files)
        )

    def run_stream() -> None:
        start_recognition_stream(
            spark, feed, embed, in_place=files is None
        ).awaitTermination()

    return recognise_signs(existing_files, embed, feed, run_stream, data_dir)
