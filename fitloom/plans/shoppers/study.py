"""Segmentation study: cluster shoppers by income and spending with k-means and DBSCAN."""

from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.errors import InputError
from fitloom.functions.roles import (
    ROLE_CANDIDATES,
    find_role_column,
    require_role_column,
    quoted_col,
)
from fitloom.operators.cleaning import to_finite_double, with_row_key
from fitloom.operators.dbscan import (
    DbscanParams,
    DbscanScore,
    best_score_index,
    dbscan,
    race_dbscan_params,
    score_dbscan_params,
)
from fitloom.operators.encoding import fit_encoder
from fitloom.operators.kmeans import sweep_k_with_bounds, sweep_k
from fitloom.operators.points import Points, join_point_labels
from fitloom.operators.profiling import group_means, histograms
from fitloom.operators.silhouette_bounds import SilhouetteInterval
from fitloom.plans.common import deduplicate_with_counts
from fitloom.runtime import run_concurrently, materialise, create_small_dataframe
from fitloom.sources.csv_files import read_csv
from fitloom.sources.reports import ReportWriter

MEASURE_BINS = 20
CLUSTER_COUNTS = range(2, 11)
SILHOUETTE_ANCHORS = 2048

# DBSCAN search grid: neighbourhood radii (in standard deviations) and minimum neighbourhood sizes.
EPS_VALUES = (0.25, 0.3, 0.35, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
MIN_SAMPLES_VALUES = (4, 5, 6, 8)
DBSCAN_PARAM_GRID = [
    DbscanParams(*pair) for pair in product(EPS_VALUES, MIN_SAMPLES_VALUES)
]
DEFAULT_DBSCAN_PARAMS = DbscanParams(0.5, 5)


def prepare_shopper_features(
    df: DataFrame, key_col: str, income_col: str, spending_col: str
) -> DataFrame:
    """Convert deduplicated rows to `key`, `row`, parsed `inputs`, imputed `income` and `spending`, and `point`.

    Unparseable values are imputed with the median. `point` is the standardised (income, spending) pair.
    """
    inputs = F.struct(
        to_finite_double(df, income_col).alias("income"),
        to_finite_double(df, spending_col).alias("spending"),
    )
    parsed_df = materialise(
        df.select(
            quoted_col(key_col).alias("key"),
            F.struct("*").alias("row"),
            inputs.alias("inputs"),
        )
    )
    encoder = fit_encoder(parsed_df, scale=True)
    if len(encoder.numbers) < 2:
        raise InputError(
            f"{income_col} and {spending_col} must each hold at least one number."
        )
    imputed_count = F.isnull("inputs.income").cast("int") + F.isnull(
        "inputs.spending"
    ).cast("int")
    imputed_cols = {feature.column: feature.filled() for feature in encoder.numbers}
    return parsed_df.withColumns(
        {**imputed_cols, "point": encoder.point(), "imputed_count": imputed_count}
    )


@dataclass(frozen=True)
class DensitySearch:
    """DBSCAN grid search results: point labels and a score for each parameter set in DBSCAN_PARAM_GRID."""

    points: Points
    scores: list[DbscanScore]
    bounds: dict[int, SilhouetteInterval] = field(default_factory=dict)

    @classmethod
    def run(cls, points: Points, num_anchors: int | None = None) -> "DensitySearch":
        """Run DBSCAN for all parameter sets at once. Silhouette scores are exact unless `num_anchors` is given."""
        labelled_points = dbscan(points, DBSCAN_PARAM_GRID)
        return cls(
            labelled_points,
            score_dbscan_params(labelled_points, len(DBSCAN_PARAM_GRID), num_anchors),
        )

    @classmethod
    def race(cls, points: Points) -> "DensitySearch":
        """Select the same parameters as exact silhouette scoring, tightening `bounds` only as far as needed."""
        labelled_points = dbscan(points, DBSCAN_PARAM_GRID)
        return cls(
            labelled_points,
            *race_dbscan_params(labelled_points, len(DBSCAN_PARAM_GRID)),
        )

    @property
    def best(self) -> int:
        """The index of the best parameter set, or of the default if none yields at least two clusters."""
        best_index = best_score_index(self.scores)
        return (
            DBSCAN_PARAM_GRID.index(DEFAULT_DBSCAN_PARAMS)
            if best_index is None
            else best_index
        )

    def table(self) -> DataFrame:
        """Return the search results with one row per parameter set."""
        rows = [
            (i + 1, *DBSCAN_PARAM_GRID[i], *score, i == self.best)
            for i, score in enumerate(self.scores)
        ]
        schema = (
            "setting_no int, eps double, min_samples int, "
            "clusters int, noise_rows long, silhouette double, is_best boolean"
        )
        return create_small_dataframe(
            self.points.rows.sparkSession, rows, schema
        ).coalesce(1)


def segment_shoppers(
    raw_df: DataFrame, reports: ReportWriter, estimate: bool = False
) -> DataFrame:
    """Return the deduplicated rows with k-means and DBSCAN labels, detecting the input columns from their names.

    The best k and DBSCAN parameters match those from exact silhouette scoring, but are selected using guaranteed
    bounds on the scores, which are written alongside their midpoints. Only near ties are scored exactly;
    `estimate` uses sampling to avoid exact scoring altogether.
    """
    spark = raw_df.sparkSession
    income_col, spending_col = (
        require_role_column(raw_df.columns, "shoppers", role)
        for role in ("income", "spending")
    )
    deduped_df, dedup_counts = deduplicate_with_counts(raw_df)
    shoppers = prepare_shopper_features(
        *with_row_key(deduped_df), income_col, spending_col
    )
    points = Points.of(shoppers)
    measures = {
        income_col: F.col("inputs.income"),
        spending_col: F.col("inputs.spending"),
    }
    sweep, search, imputed_count, _ = run_concurrently(
        spark,
        lambda: (
            sweep_k(points, CLUSTER_COUNTS, SILHOUETTE_ANCHORS)
            if estimate
            else sweep_k_with_bounds(points, CLUSTER_COUNTS)
        ),
        lambda: (
            DensitySearch.run(points, SILHOUETTE_ANCHORS)
            if estimate
            else DensitySearch.race(points)
        ),
        lambda: shoppers.agg(F.sum("imputed_count")).first()[0],
        lambda: reports.csv(histograms=histograms(shoppers, measures, MEASURE_BINS)),
    )

    label_cols = {
        "kmeans_cluster": sweep.best_cluster(F.col("point")),
        "dbscan_cluster": F.col("labels")[search.best],
    }
    segmented_df = join_point_labels(
        shoppers,
        search.points.rows.withColumns(label_cols).select("point", *label_cols),
    )
    result = segmented_df.select(
        *(F.col("row")[name].alias(name) for name in raw_df.columns), *label_cols
    )
    bounds = [("kmeans", k, *interval) for k, interval in sweep.bounds.items()]
    bounds += [("dbscan", i + 1, *interval) for i, interval in search.bounds.items()]
    reports.csv(
        silhouette_bounds=create_small_dataframe(
            spark, bounds, "method string, setting int, lower double, upper double"
        ),
        customer_clusters_with_labels=result,
        kmeans_avg_spending_by_cluster=group_means(
            segmented_df, "kmeans_cluster", "spending", "avg_spending_score"
        ),
        dbscan_avg_spending_by_cluster=group_means(
            segmented_df, "dbscan_cluster", "spending", "avg_spending_score"
        ),
        kmeans_diagnostics=sweep.diagnostics(spark),
        dbscan_search=search.table(),
    )
    reports.summary(
        **dedup_counts,
        values_imputed=imputed_count,
        age_column=find_role_column(raw_df.columns, ROLE_CANDIDATES["shoppers"]["age"]),
        best_k=sweep.best_k,
        **DBSCAN_PARAM_GRID[search.best]._asdict(),
        dbscan_silhouette=search.scores[search.best].silhouette,
    )
    return result


def run(
    spark: SparkSession, csv: str, output: str | None = None, estimate: bool = False
) -> DataFrame:
    """Segment shoppers by income and spending from a CSV with a header row."""
    return segment_shoppers(
        read_csv(spark, csv),
        ReportWriter(spark, "shopper_segmentation", output),
        estimate,
    )
