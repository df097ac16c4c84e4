"""DuckDB SQL equivalents of the shopper queries."""

from fitloom.plans.sql_parts import safe_stddev, number

_SCALED_CTE = f"""
parsed AS (
    SELECT shopper_id, {number("annual_income_k")} AS x, {number("spending_score")} AS y
    FROM (SELECT DISTINCT * FROM mall_shoppers)
),
filled AS (
    SELECT shopper_id, coalesce(x, median(x) OVER ()) AS income, coalesce(y, median(y) OVER ()) AS spending,
           (x IS NULL)::INT + (y IS NULL)::INT AS imputed_count
    FROM parsed
),
moments AS (
    SELECT avg(income) AS mx, avg(spending) AS my, {safe_stddev("income")} AS sx, {safe_stddev("spending")} AS sy
    FROM filled
),
scaled AS (
    SELECT shopper_id, income, spending, (income - mx) / sx AS income_z, (spending - my) / sy AS spending_z,
           imputed_count
    FROM filled, moments
)"""

SHOPPER_SCALED_FEATURES = f"WITH {_SCALED_CTE} SELECT * FROM scaled"

SHOPPER_SEGMENT_QUALITY = f"""
WITH {_SCALED_CTE},
points AS (
    SELECT income_z AS x, spending_z AS y, 2 * (income_z > 0)::INT + (spending_z > 0)::INT AS segment, count(*) AS n
    FROM scaled GROUP BY ALL
),
means AS (
    SELECT p.x, p.y, p.segment, p.n, q.segment AS other,
           sum(q.n * sqrt((p.x - q.x) ** 2 + (p.y - q.y) ** 2))
           / nullif(sum(q.n) - (p.segment = q.segment)::INT, 0) AS d
    FROM points p, points q GROUP BY p.x, p.y, p.segment, p.n, q.segment
),
sides AS (
    SELECT x, y, segment, n, min(d) FILTER (other = segment) AS a, min(d) FILTER (other <> segment) AS b
    FROM means GROUP BY ALL
)
SELECT segment, sum(n)::BIGINT AS size,
       sum(n * (x * x + y * y)) - (sum(n * x) ** 2 + sum(n * y) ** 2) / sum(n) AS inertia,
       sum(n * coalesce((b - a) / nullif(greatest(a, b), 0), 0 * b)) / sum(n) AS silhouette
FROM sides GROUP BY segment
"""
