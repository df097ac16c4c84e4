"""Queries that validate and load raw inputs: `dataset_files`, the media tables and the study tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.roles import ROLE_CANDIDATES, find_role_index
from fitloom.operators.cleaning import (
    to_finite_double,
    count_duplicates,
    union_all,
    union_with_source,
)
from fitloom.operators.labels import infer_binary_mappings, class_sizes
from fitloom.operators.profiling import profile_columns, histograms
from fitloom.operators.ranking import top_k
from fitloom.operators.timeseries import (
    parse_and_validate_rows,
    stable_sum,
    sum_by_timestamp,
    usable_rows,
)
from fitloom.plans.exams.study import SCORE_BINS
from fitloom.plans.shoppers.study import MEASURE_BINS
from fitloom.runtime import run_concurrently, materialise, spread
from fitloom.sources import uploads
from fitloom.sources.jpegs import with_jpegs_decoded
from fitloom.sources.media import AUDIO, IMAGE, list_media_folder
from fitloom.sources.reports import ReportWriter
from fitloom.sources.tables import load_table

STUDY_TABLES = (
    "student_records",
    "mall_shoppers",
    "cover_plots",
    "loan_applications",
    "store_weeks",
)
SUPERVISED_KEYS = {
    "student_records": "student_id",
    "cover_plots": "plot_id",
    "loan_applications": "loan_id",
}
MEDIA_TABLES = {AUDIO: "audio_files", IMAGE: "sign_images"}
FOLDERS_WITH_HEADERS = ("exam", "shoppers", "cover", "loans", "weekly")


def _load_uploads(spark: SparkSession, sf_dir: str, folder: str = "") -> DataFrame:
    return load_table(spark, sf_dir, "dataset_files").filter(
        F.col("file_path").startswith(folder)
    )


def csv_schema_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer column types and count missing values for each uploaded CSV, and report rejected files."""
    path = F.col("file_path")
    files_df = uploads.parse_csv_files(
        _load_uploads(spark, sf_dir).filter(
            ~path.startswith("ratings/") & ~path.startswith("titles/")
        )
    )
    ReportWriter(spark, "csv_schema_inference").csv(
        rejected_files=uploads.get_rejected_files(files_df)
    )
    return uploads.infer_schemas(files_df)


def column_role_binding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each folder's roles to columns in its uploaded files, allowing for header name variants."""
    has_header = F.substring_index("file_path", "/", 1).isin(*FOLDERS_WITH_HEADERS)
    files_df = uploads.parse_csv_files(_load_uploads(spark, sf_dir).filter(has_header))
    bindings = [
        F.when(
            F.col("file_path").startswith(f"{folder}/") & F.isnotnull("header"),
            F.struct(
                F.lit(role).alias("role"),
                find_role_index(F.col("names"), candidates).alias("position"),
            ),
        )
        for folder in FOLDERS_WITH_HEADERS
        for role, candidates in ROLE_CANDIDATES[folder].items()
    ]
    bindings_df = files_df.select(
        "file_path", "header", F.inline(F.array_compact(F.array(*bindings)))
    )
    return bindings_df.select(
        "file_path",
        "role",
        F.get("header", "position").alias("column_name"),
        "position",
    )


def ratings_file_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest mixed-format rating files into one typed table, and report files that produced no rows."""
    files_df = _load_uploads(spark, sf_dir, "ratings/")
    reports = ReportWriter(spark, "ratings_file_ingest")
    ratings_df = reports.table("ratings", uploads.ingest_ratings(files_df))
    ingested_paths_df = ratings_df.select("file_path").distinct()
    reports.csv(
        unusable_files=files_df.select("file_path").join(
            ingested_paths_df, "file_path", "left_anti"
        )
    )
    return ratings_df


def titles_file_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest title files (pipe-delimited Latin-1, or CSV with a header row) into one typed table."""
    titles_df = uploads.ingest_titles(_load_uploads(spark, sf_dir, "titles/"))
    return ReportWriter(spark, "titles_file_ingest").table("titles", titles_df)


def sales_file_ingest(
    spark: SparkSession, sf_dir: str, date_format: str | None = None
) -> DataFrame:
    """Combine sales files with differing headers into one time series, deduplicating records within each file."""
    roles = ROLE_CANDIDATES["weekly"]
    reports = ReportWriter(spark, "sales_file_ingest")
    files_df = uploads.with_role_positions(
        uploads.parse_csv_files(_load_uploads(spark, sf_dir, "weekly/")), roles
    )
    records_df = uploads.extract_role_records(files_df, list(roles))
    record_counts_df = records_df.groupBy(*records_df.columns).count().drop("fields")
    deduplicated_df = materialise(
        parse_and_validate_rows(record_counts_df, "date", "measure", date_format)
    )

    def write_summary() -> None:
        duplicate_count = deduplicated_df.agg(F.sum(F.col("count") - 1)).first()[0] or 0
        reports.summary(
            duplicates_removed=duplicate_count,
            records_by_status=class_sizes(deduplicated_df, "status"),
        )

    run_concurrently(
        spark,
        write_summary,
        lambda: reports.csv(rejected_files=uploads.get_rejected_files(files_df)),
    )
    file_totals_df = sum_by_timestamp(
        usable_rows(deduplicated_df), ["file_path"], "amount", "sales"
    )
    return file_totals_df.groupBy("ts").agg(
        stable_sum(F.col("sales")).alias("sales"),
        F.sum("row_count").alias("record_count"),
        F.count("*").alias("file_count"),
    )


def binary_target_mapping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each uploaded loan file's raw target values to 0 and 1, flagging those that cannot be mapped."""
    files_df = uploads.with_role_positions(
        uploads.parse_csv_files(_load_uploads(spark, sf_dir, "loans/")),
        ROLE_CANDIDATES["loans"],
    )
    targets_df = uploads.extract_role_records(files_df, ["target"]).withColumnRenamed(
        "target", "raw_value"
    )
    return infer_binary_mappings(targets_df, "file_path")


def _load_media_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    files_by_kind = {
        kind.name: kind.listed(load_table(spark, sf_dir, table))
        for kind, table in MEDIA_TABLES.items()
    }
    return union_with_source(files_by_kind, "kind")


def duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the exact duplicate rows in each study table."""
    return union_with_source(
        {
            name: count_duplicates(load_table(spark, sf_dir, name))
            for name in STUDY_TABLES
        },
        "table_name",
    )


def missing_value_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the kind, missing count and distinct count of each non-key column in the deduplicated supervised tables."""
    tables = {
        name: load_table(spark, sf_dir, name).distinct().drop(key)
        for name, key in SUPERVISED_KEYS.items()
    }
    return union_with_source(
        {name: profile_columns(df) for name, df in tables.items()}, "table_name"
    )


def measure_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute equal-width histograms of exam scores, incomes and spending scores."""

    def compute_histograms(
        table: str, key: str, columns: list[str], num_bins: int
    ) -> DataFrame:
        df = materialise(
            load_table(spark, sf_dir, table).select(key, *columns).distinct()
        )
        return histograms(
            df, {name: to_finite_double(df, name) for name in columns}, num_bins
        )

    histogram_dfs = run_concurrently(
        spark,
        lambda: compute_histograms(
            "student_records", "student_id", ["exam_score"], SCORE_BINS
        ),
        lambda: compute_histograms(
            "mall_shoppers",
            "shopper_id",
            ["annual_income_k", "spending_score"],
            MEASURE_BINS,
        ),
    )
    return union_all(histogram_dfs)
