"""DuckDB SQL equivalents of the movie rating queries."""

RATINGS_CTE = """
ratings AS (SELECT * FROM movie_ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)),
cells AS (SELECT user_id, movie_id, avg(rating) AS rating, count(*) AS rating_count FROM ratings GROUP BY ALL)"""


def _cosine_similarity_cte(id_col: str, join_key: str) -> str:
    return f"""
    norms AS (SELECT {id_col} AS id, sqrt(sum(rating * rating)) AS norm FROM cells GROUP BY ALL),
    dots AS (
        SELECT x.{id_col} AS a, y.{id_col} AS b, sum(x.rating * y.rating) AS dot, count(*) AS shared
        FROM cells x JOIN cells y ON x.{join_key} = y.{join_key} AND x.{id_col} <> y.{id_col}
        WHERE x.rating <> 0 AND y.rating <> 0 GROUP BY ALL
    ),
    cosines AS (
        SELECT a, b, dot / (m.norm * n.norm) AS similarity, shared
        FROM dots JOIN norms m ON m.id = a JOIN norms n ON n.id = b WHERE dot > 0
    )"""


def _top_unseen_sql(decimals: int) -> str:
    return f"""
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(score, {decimals}) DESC, movie_id))::INT
           AS rank, movie_id, score
    FROM scores ANTI JOIN (SELECT * FROM cells WHERE rating > 0) USING (user_id, movie_id) QUALIFY rank <= 10
    """


_NEIGHBOURS_CTE = f"""
{RATINGS_CTE}, {_cosine_similarity_cte("user_id", "movie_id")},
neighbours AS (
    SELECT a AS user_id, (row_number() OVER (PARTITION BY a ORDER BY round(similarity, 9) DESC, b))::INT AS rank,
           b AS neighbour_id, similarity
    FROM cosines QUALIFY rank <= 25
)"""

RATING_DATASET_COUNTS = f"""
WITH {RATINGS_CTE}
SELECT (SELECT count(*) FROM movie_ratings) AS raw_rows, count(*) AS usable_rows, count(DISTINCT user_id) AS users,
       count(DISTINCT movie_id) AS movies, (SELECT count(*) FROM cells) AS cells
FROM ratings
"""

USER_MOVIE_MATRIX = f"WITH {RATINGS_CTE} SELECT *, rating > 0 AS seen FROM cells"

RATINGS_LEAVE_ONE_OUT = f"""
WITH {RATINGS_CTE}
SELECT *, if(count(*) OVER (PARTITION BY user_id) >= 5 AND row_number() OVER lottery = 1, 'test', 'train') AS split
FROM ratings
WINDOW lottery AS (PARTITION BY user_id ORDER BY md5(concat_ws(':', 42, user_id, movie_id, rated_at)), rating)
"""

RATINGS_WITH_TITLES = f"""
WITH {RATINGS_CTE},
titles AS (SELECT movie_id, arg_max(title, line_no) AS title FROM movie_titles WHERE title <> '' GROUP BY ALL)
SELECT user_id, movie_id, rating, coalesce(title, movie_id::VARCHAR) AS title
FROM ratings LEFT JOIN titles USING (movie_id)
"""

MOVIE_SIMILARITY = f"""
WITH {RATINGS_CTE}, {_cosine_similarity_cte("movie_id", "user_id")}
SELECT a AS movie_a, b AS movie_b, similarity, shared AS shared_users FROM cosines WHERE a < b
"""

NEAREST_USERS = f"WITH {_NEIGHBOURS_CTE} SELECT * FROM neighbours"

USER_BASED_RECOMMENDATIONS = f"""
WITH {_NEIGHBOURS_CTE},
scores AS (
    SELECT n.user_id, movie_id, sum(similarity * rating) / sum(similarity) AS score
    FROM neighbours n JOIN cells c ON c.user_id = neighbour_id WHERE rating > 0 GROUP BY ALL
)
{_top_unseen_sql(9)}
"""

ITEM_BASED_RECOMMENDATIONS = f"""
WITH {RATINGS_CTE}, {_cosine_similarity_cte("movie_id", "user_id")},
scores AS (
    SELECT user_id, b AS movie_id, sum(similarity * rating) AS score
    FROM cells c JOIN cosines ON a = c.movie_id WHERE rating > 0 GROUP BY user_id, b
)
{_top_unseen_sql(6)}
"""
