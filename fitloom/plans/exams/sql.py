"""DuckDB reference queries for the exam results."""

from fitloom.plans.sql_parts import safe_stddev, seeded_hash

_NUMERIC_COLUMNS = "hours_studied, attendance, sleep_hours, previous_score, tutoring_sessions, physical_activity, max_points"
_CATEGORICAL_COLUMNS = "parental_involvement, internet_access, extracurricular, family_income, teacher_quality, school_type"

_SPLIT_STUDENTS_CTE = f"""
students AS (
    SELECT *, if(row_number() OVER (ORDER BY {seeded_hash("student_id")}) <= (count(*) OVER () + 4) // 5, 'test', 'train')
              AS split
    FROM (SELECT DISTINCT * FROM student_records WHERE isfinite(exam_score))
)"""

EXAM_RANDOM_SPLIT = (
    f"WITH {_SPLIT_STUDENTS_CTE} SELECT student_id, exam_score, split FROM students"
)

EXAM_DESIGN_MATRIX = f"""
WITH {_SPLIT_STUDENTS_CTE},
numbers AS (
    SELECT student_id, split, name, if(isfinite(x), x, NULL) AS x
    FROM students UNPIVOT INCLUDE NULLS (x FOR name IN ({_NUMERIC_COLUMNS}))
),
medians AS (SELECT name, median(x) AS fill FROM numbers WHERE split = 'train' AND x IS NOT NULL GROUP BY name),
filled AS (SELECT student_id, split, name, coalesce(x, fill) AS x FROM numbers JOIN medians USING (name)),
scales AS (SELECT name, avg(x) AS mean, {safe_stddev("x")} AS scale FROM filled WHERE split = 'train' GROUP BY name),
texts AS (
    SELECT student_id, split, name, x
    FROM (SELECT * REPLACE (internet_access::VARCHAR AS internet_access) FROM students)
         UNPIVOT INCLUDE NULLS (x FOR name IN ({_CATEGORICAL_COLUMNS}))
),
known AS (SELECT name, x, count(*) AS n FROM texts WHERE split = 'train' AND x IS NOT NULL GROUP BY ALL),
modes AS (SELECT name, first(x ORDER BY n DESC, x) AS fill FROM known GROUP BY name)
SELECT student_id, 'num__' || name AS feature, split, (x - mean) / scale AS value FROM filled JOIN scales USING (name)
UNION ALL
SELECT student_id, 'cat__' || name || '_' || x, split, 1.0
FROM (SELECT student_id, split, name, coalesce(x, fill) AS x FROM texts JOIN modes USING (name))
JOIN known USING (name, x)
"""
