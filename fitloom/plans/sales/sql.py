"""DuckDB SQL equivalents of the sales queries."""

from fitloom.plans.sql_parts import number

_TIME_PATTERN = r" *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)? *"

SALES_ROWS = f"""
parsed AS (
    SELECT *, if(regexp_full_match(week_date, '{_TIME_PATTERN}'), try_cast(trim(week_date) AS TIMESTAMP), NULL) AS ts,
           {number("weekly_sales")} AS amount
    FROM (SELECT DISTINCT * FROM store_weeks)
),
usable AS (SELECT * FROM parsed WHERE ts IS NOT NULL AND amount IS NOT NULL)"""

_SERIES = f"{SALES_ROWS}, series AS (SELECT store_id, dept_id, ts, sum(amount) AS sales FROM usable GROUP BY ALL)"
_TOTALS = (
    f"{SALES_ROWS}, totals AS (SELECT ts, sum(amount) AS sales FROM usable GROUP BY ts)"
)
_ROLLING = """
if(row_number() OVER w >= 4, avg(sales) OVER (w ROWS 3 PRECEDING), NULL) AS rolling_4,
if(row_number() OVER w >= 12, avg(sales) OVER (w ROWS 11 PRECEDING), NULL) AS rolling_12
"""
_IN_ORDER = "WINDOW w AS (PARTITION BY store_id, dept_id ORDER BY ts), whole AS (PARTITION BY store_id, dept_id)"

_FEATURES = f"""
{_SERIES},
features AS (
    SELECT *, year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS day, (isodow(ts) - 1)::INT AS dayofweek,
           weekofyear(ts)::INT AS weekofyear, quarter(ts)::INT AS quarter, (day(ts) = 1)::INT AS is_month_start,
           (ts::DATE = last_day(ts))::INT AS is_month_end,
           lag(sales, 1) OVER w AS lag_1, lag(sales, 2) OVER w AS lag_2,
           lag(sales, 4) OVER w AS lag_4, lag(sales, 8) OVER w AS lag_8,
           avg(sales) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rolling_mean_4,
           avg(sales) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS rolling_mean_12,
           stddev_samp(sales) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rolling_std_4
    FROM series {_IN_ORDER} QUALIFY row_number() OVER w > 12
),
sides AS (
    SELECT *, (row_number() OVER w)::INT AS position,
           if(row_number() OVER w <= 4 * count(*) OVER whole // 5, 'train', 'test') AS split
    FROM features {_IN_ORDER}
)"""


def _decomposition_sql(table: str, keys: str) -> str:
    return f"""
    SELECT *, sales - trend - seasonal AS residual FROM (
        SELECT *, avg(sales - trend) OVER (PARTITION BY {keys}, month(ts)) AS seasonal FROM (
            SELECT *, if(count(*) OVER centred >= 6, avg(sales) OVER centred, NULL) AS trend
            FROM {table} WINDOW centred AS (PARTITION BY {keys} ORDER BY ts ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING)
        )
    )"""


SALES_ROW_VALIDATION = f"""
WITH {SALES_ROWS}
SELECT *, CASE WHEN ts IS NULL THEN 'bad_date' WHEN amount IS NULL THEN 'bad_amount' ELSE 'ok' END AS status FROM parsed
"""

SALES_TOTAL_BY_DATE = f"""
WITH {SALES_ROWS} SELECT ts, sum(amount) AS sales, count(*) AS row_count FROM usable GROUP BY ts
"""

SALES_TOTAL_ROLLING_AVERAGES = (
    f"WITH {_TOTALS} SELECT *, {_ROLLING} FROM totals WINDOW w AS (ORDER BY ts)"
)

SALES_TOTAL_DECOMPOSITION = f"WITH {_TOTALS} {_decomposition_sql('totals', 'true')}"

SALES_ROLLING_AVERAGES = f"WITH {_SERIES} SELECT *, {_ROLLING} FROM series {_IN_ORDER}"

SALES_SEASONAL_DECOMPOSITION = (
    f"WITH {_SERIES} {_decomposition_sql('series', 'store_id, dept_id')}"
)

SALES_TIME_FEATURES = f"WITH {_FEATURES} SELECT * FROM features"

SALES_CHRONOLOGICAL_SPLIT = (
    f"WITH {_FEATURES} SELECT store_id, dept_id, ts, sales, position, split FROM sides"
)

SALES_EXPANDING_FOLDS = f"""
WITH {_SERIES},
placed AS (SELECT *, row_number() OVER w AS place, count(*) OVER whole AS n FROM series {_IN_ORDER})
SELECT store_id, dept_id, fold::INT AS fold, ts, sales,
       if(place <= n - (4 - fold) * (n // 5), 'train', 'validation') AS role
FROM placed, range(4) AS folds(fold) WHERE n >= 5 AND place <= n - (3 - fold) * (n // 5)
"""

SALES_BASELINE_LEADERBOARD = f"""
WITH {_FEATURES},
errors AS (
    SELECT store_id, dept_id, model, sales, abs(sales - forecast) AS miss
    FROM sides UNPIVOT (forecast FOR model IN (lag_1, rolling_mean_4, rolling_mean_12)) WHERE split = 'test'
),
scores AS (
    SELECT store_id, dept_id, model, count(*) AS test_rows, avg(miss) AS mae, sqrt(avg(miss * miss)) AS rmse,
           100 * avg(miss / greatest(abs(sales), 1e-9)) AS mape,
           if(min(sales) = max(sales), (rmse < 1e-6)::DOUBLE, 1 - avg(miss * miss) / var_pop(sales)) AS r2
    FROM errors GROUP BY store_id, dept_id, model
)
SELECT *, (row_number() OVER (PARTITION BY store_id, dept_id ORDER BY round(rmse, 6), model))::INT AS rank FROM scores
"""
