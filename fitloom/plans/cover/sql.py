"""DuckDB reference queries for the forest cover results."""

from fitloom.plans.sql_parts import seeded_hash

_PLOTS_CTE = f"""
plots AS (
    SELECT *, row_number() OVER (PARTITION BY cover_type ORDER BY {seeded_hash("plot_id")}) AS draw
    FROM (SELECT DISTINCT * FROM cover_plots WHERE cover_type IS NOT NULL)
),
classes AS (SELECT cover_type, count(*) AS m, sum(count(*)) OVER () AS n FROM plots GROUP BY cover_type)"""


def _quotas_cte(sample_size_expr: str) -> str:
    return f"""
    quotas AS (
        SELECT cover_type, due + (turn <= t - sum(due) OVER ())::INT AS quota FROM (
            SELECT *, t * m // n AS due, row_number() OVER (ORDER BY t * m % n DESC, cover_type) AS turn
            FROM (SELECT *, {sample_size_expr} AS t FROM classes)
        )
    )"""


COVER_CLASS_WEIGHTS = f"""
WITH {_PLOTS_CTE}
SELECT cover_type, m AS row_count, n / (count(*) OVER () * m) AS balanced_weight, (n - m) / m AS positive_weight,
       row_number() OVER (ORDER BY m, cover_type) = 1 AS is_rarest
FROM classes
"""

COVER_STRATIFIED_SPLIT = f"""
WITH {_PLOTS_CTE}, {_quotas_cte("(n + 4) // 5")}
SELECT plot_id, cover_type, if(draw <= quota, 'test', 'train') AS split FROM plots JOIN quotas USING (cover_type)
"""

COVER_STRATIFIED_SAMPLE = f"""
WITH {_PLOTS_CTE}, {_quotas_cte("n // 4")}
SELECT cover_type, row_number() OVER (PARTITION BY cover_type ORDER BY plot_id) AS draw_no, plot_id
FROM plots JOIN quotas USING (cover_type) WHERE draw <= quota
"""

COVER_STRATIFIED_FOLDS = f"""
WITH {_PLOTS_CTE}
SELECT plot_id, cover_type, ((row_number() OVER (ORDER BY cover_type, draw) - 1) % 3)::INT AS fold FROM plots
"""

_SOIL_BASELINE_CTE = f"""
{_PLOTS_CTE},
modes AS (
    SELECT soil, first(cover_type ORDER BY m DESC, cover_type) AS predicted
    FROM (SELECT soil, cover_type, count(*) AS m FROM plots GROUP BY ALL) GROUP BY soil
),
scored AS (
    SELECT cover_type AS actual, predicted FROM plots JOIN modes ON plots.soil IS NOT DISTINCT FROM modes.soil
)"""

COVER_CONFUSION_MATRIX = f"""
WITH {_SOIL_BASELINE_CTE}
SELECT a.cover_type AS actual, p.cover_type AS predicted,
       (SELECT count(*) FROM scored s WHERE s.actual = a.cover_type AND s.predicted = p.cover_type) AS row_count
FROM classes a, classes p
"""

COVER_CLASSIFICATION_REPORT = f"""
WITH {_SOIL_BASELINE_CTE},
counted AS (
    SELECT cover_type, m, count_if(predicted = cover_type) AS called,
           count_if(predicted = cover_type AND actual = cover_type) AS hits
    FROM classes, scored GROUP BY ALL
),
rates AS (SELECT *, if(called > 0, hits / called, 0) AS p, hits / m AS r, 2 * hits / (m + called) AS f FROM counted)
SELECT cover_type::VARCHAR AS entry, p AS precision, r AS recall, f AS f1, m AS support FROM rates
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(m)::BIGINT FROM rates
UNION ALL SELECT 'weighted avg', wavg(p, m), wavg(r, m), wavg(f, m), sum(m)::BIGINT FROM rates
UNION ALL SELECT 'accuracy', sum(hits) / sum(m), sum(hits) / sum(m), sum(hits) / sum(m), sum(m)::BIGINT FROM rates
"""
