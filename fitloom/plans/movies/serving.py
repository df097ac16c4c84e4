"""Serving job: generate movie recommendations with titles for requested users, based on all users' ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.errors import InputError
from fitloom.functions.roles import require_role_column, quoted_col
from fitloom.operators.cleaning import union_with_source
from fitloom.operators.recommenders import NUM_RECOMMENDATIONS, filter_valid_ratings
from fitloom.plans.movies.study import all_recommendations, with_titles
from fitloom.runtime import materialise
from fitloom.sources.csv_files import read_csv
from fitloom.sources.ratings import read_ratings, read_titles
from fitloom.sources.reports import ReportWriter


def serve_recommendations(
    ratings: DataFrame,
    titles: DataFrame | None,
    requests: DataFrame,
    reports: ReportWriter,
    k: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return exactly k rows per requested user_id and recommender, with rank, movie_id, score and title.

    Requests are deduplicated and null IDs are dropped. Users with fewer than k recommendations or no valid
    ratings are padded with a null movie_id and score and an empty title. Only the requested users are scored.
    """
    if k < 1:
        raise InputError("A list needs a length k of at least 1.")
    users = materialise(requests.select("user_id").dropna().distinct())
    recs_by_model = all_recommendations(
        filter_valid_ratings(ratings), k, requests=users
    )
    rank_grid = users.withColumn("model", F.explode(F.lit(list(recs_by_model))))
    rank_grid = rank_grid.withColumn("rank", F.explode(F.sequence(F.lit(1), F.lit(k))))
    recs_with_titles = with_titles(union_with_source(recs_by_model, "model"), titles)
    result = materialise(
        rank_grid.join(recs_with_titles, rank_grid.columns, "left").fillna("", "title")
    )
    reports.csv(recommendations=result)
    return result


def run(
    spark: SparkSession,
    ratings: str,
    users: str,
    movies: str | None = None,
    output: str | None = None,
    k: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend movies to the users in a CSV file, with each of three recommenders."""
    users_df = read_csv(spark, users)
    user_id = (
        quoted_col(require_role_column(users_df.columns, "ratings", "user"))
        .try_cast("long")
        .alias("user_id")
    )
    ratings_df = materialise(read_ratings(spark, ratings))
    titles_df = read_titles(spark, movies) if movies else None
    return serve_recommendations(
        ratings_df,
        titles_df,
        users_df.select(user_id),
        ReportWriter(spark, "recommend_requested_users", output),
        k,
    )
