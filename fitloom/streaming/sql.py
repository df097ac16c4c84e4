"""DuckDB SQL queries that compute the final results of the streaming aggregations."""

from fitloom.plans.movies.sql import RATINGS_CTE
from fitloom.plans.sales.sql import SALES_ROWS

SALES_TOTALS_PER_STORE = f"""
WITH {SALES_ROWS} SELECT store_id, ts, sum(amount) AS sales, count(*) AS row_count FROM usable GROUP BY ALL
"""

CURRENT_RATING_MATRIX = f"""
WITH {RATINGS_CTE}
SELECT user_id, movie_id, avg(rating) AS rating, count(*) AS rating_count, max(rated_at) AS last_rated_at
FROM ratings GROUP BY ALL
"""
