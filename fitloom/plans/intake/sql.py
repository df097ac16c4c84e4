"""DuckDB SQL equivalents of the intake queries."""

from fitloom.plans.sql_parts import number

DUPLICATE_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, rows_before, rows_before - rows_after AS duplicates_removed, rows_after
    FROM (SELECT count(*) AS rows_before FROM {table}),
         (SELECT count(*) AS rows_after FROM (SELECT DISTINCT * FROM {table}))
    """
    for table in (
        "student_records",
        "mall_shoppers",
        "cover_plots",
        "loan_applications",
        "store_weeks",
    )
)

MISSING_VALUE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name,
           CASE WHEN cell.type IN ('VARCHAR', 'BOOLEAN') THEN 'categorical' ELSE 'numeric' END AS kind,
           count(*) AS row_count, count(*) - count(value) AS missing_count, count(DISTINCT value) AS distinct_count
    FROM (
        SELECT *, CASE WHEN cell.type <> 'DOUBLE' OR cell.text NOT LIKE '%nan' THEN cell.text END AS value
        FROM (
            UNPIVOT (
                SELECT {{'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}}
                FROM (SELECT * EXCLUDE ({key}) FROM (SELECT DISTINCT * FROM {table}))
            ) ON COLUMNS(*) INTO NAME column_name VALUE cell
        )
    )
    GROUP BY column_name, kind
    """
    for table, key in (
        ("student_records", "student_id"),
        ("cover_plots", "plot_id"),
        ("loan_applications", "loan_id"),
    )
)

MEASURE_HISTOGRAMS = f"""
WITH shoppers AS (SELECT DISTINCT * FROM mall_shoppers),
readings AS (
    SELECT * FROM (
        SELECT 'exam_score' AS measure, 25 AS bins, exam_score AS x FROM (SELECT DISTINCT * FROM student_records)
        UNION ALL SELECT 'annual_income_k', 20, {number("annual_income_k")} FROM shoppers
        UNION ALL SELECT 'spending_score', 20, {number("spending_score")} FROM shoppers
    ) WHERE isfinite(x)
),
ranges AS (
    SELECT measure, bins, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM readings GROUP BY ALL
),
slots AS (SELECT *, unnest(range(bins))::INT AS bin FROM ranges)
SELECT s.measure, bin, lo + (hi - lo) * bin / s.bins AS lower_edge, lo + (hi - lo) * (bin + 1) / s.bins AS upper_edge,
       count(x) AS row_count
FROM slots s LEFT JOIN readings r
  ON r.measure = s.measure AND bin = least(s.bins - 1, floor(s.bins * (x - lo) / (hi - lo) + 1e-9))
GROUP BY ALL
"""

_MEDIA_FILES_CTE = r"""
listed AS (
    SELECT kind, file_path, split_part(file_path, '/', 1) AS label, octet_length(file_bytes) AS size_bytes
    FROM (
        SELECT 'audio' AS kind, * FROM audio_files WHERE regexp_full_match(file_path, '[^/]+/[^/]*\.wav')
        UNION ALL
        SELECT 'image', * FROM sign_images WHERE regexp_full_match(file_path, '[^/]+/[^/]*\.(png|jpg|jpeg|ppm|bmp)')
    )
)"""

MEDIA_MANIFEST = f"""
WITH {_MEDIA_FILES_CTE}
SELECT *, (dense_rank() OVER (PARTITION BY kind ORDER BY label) - 1)::INT AS label_index,
       count(*) OVER (PARTITION BY kind, label) AS label_files
FROM listed
"""

MEDIA_CAP_PER_CLASS = f"""
WITH {_MEDIA_FILES_CTE}
SELECT kind, file_path, label, (row_number() OVER (PARTITION BY kind, label ORDER BY file_path))::INT AS position,
       size_bytes
FROM listed QUALIFY position <= 40
"""
