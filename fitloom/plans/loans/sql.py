"""DuckDB SQL equivalents of the loan queries."""

_NUMERIC_COLUMNS = (
    "dependents",
    "income",
    "amount",
    "assets",
    "term_years",
    "credit_score",
    "bureau_score",
)
_CATEGORICAL_COLUMNS = ("education", "self_employed", "loan_purpose")

_LOANS_CTE = r"""
loans AS (
    SELECT *, CASE WHEN token IN ('y', 'yes', 'approved', 'approve', '1', 'true', 'loanapproved') THEN 1
                   WHEN token IN ('n', 'no', 'rejected', 'reject', '0', 'false', 'loandenied') THEN 0 END AS label
    FROM (SELECT DISTINCT *, lower(regexp_replace(loan_status, '^\s+|\s+$', '', 'g')) AS token FROM loan_applications)
),
labelled AS (SELECT * FROM loans WHERE label IS NOT NULL)"""

_SCORE_COUNTS_CTE = f"""
{_LOANS_CTE},
scored AS (SELECT label, bureau_score AS score FROM labelled WHERE isfinite(bureau_score)),
steps AS (
    SELECT score, sum(label) AS gained, (sum(sum(label)) OVER down)::BIGINT AS tp,
           (sum(sum(1 - label)) OVER down)::BIGINT AS fp
    FROM scored GROUP BY score WINDOW down AS (ORDER BY score DESC)
)"""

LOAN_TARGET_ENCODING = f"WITH {_LOANS_CTE} SELECT loan_id, token, label FROM loans"

LOAN_SCORE_METRICS = f"""
WITH {_SCORE_COUNTS_CTE},
counted AS (
    SELECT count(*) AS n, count(*) FILTER (label = 1) AS positives, count(*) FILTER (score >= 0.5) AS called,
           count(*) FILTER (label = 1 AND score >= 0.5) AS hits,
           count(*) FILTER (label = (score >= 0.5)::INT) AS correct
    FROM scored
)
SELECT n AS row_count, positives, if(n > 0, correct / n, 0) AS accuracy, if(called > 0, hits / called, 0) AS precision,
       if(positives > 0, hits / positives, 0) AS recall, if(hits > 0, 2 * hits / (positives + called), 0) AS f1,
       (SELECT avg((sign(p.score - q.score) + 1) / 2) FROM scored p, scored q WHERE p.label = 1 AND q.label = 0)
           AS roc_auc,
       (SELECT sum(gained * tp / (tp + fp)) / nullif(sum(gained), 0) FROM steps) AS avg_precision
FROM counted
"""

LOAN_PRECISION_RECALL_CURVE = f"""
WITH {_SCORE_COUNTS_CTE}
SELECT row_number() OVER (ORDER BY score DESC) AS point_no, score AS threshold, tp AS true_positives,
       fp AS false_positives, tp / (tp + fp) AS precision, coalesce(tp / nullif(max(tp) OVER (), 0), 1) AS recall
FROM steps
UNION ALL SELECT 0, NULL, 0, 0, 1, 0
"""

_IMPUTED_COLUMN_EXPRS = [
    *(
        f"if(isfinite({c}), {c}, (SELECT median({c}) FROM labelled WHERE isfinite({c}))) AS {c}"
        for c in _NUMERIC_COLUMNS
    ),
    *(
        f"coalesce({c}, (SELECT {c} FROM labelled WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1))"
        f" AS {c}"
        for c in _CATEGORICAL_COLUMNS
    ),
]
# A categorical mismatch adds 2 to the squared distance because the one-hot vectors differ in two positions.
_SQUARED_DISTANCE_TERMS = [
    *(f"(a.{c} - b.{c}) ** 2" for c in _NUMERIC_COLUMNS),
    *(f"2 * (a.{c} <> b.{c})::INT" for c in _CATEGORICAL_COLUMNS),
]

LOAN_MINORITY_NEIGHBOURS = f"""
WITH {_LOANS_CTE},
minority AS (
    SELECT loan_id, {", ".join(_IMPUTED_COLUMN_EXPRS)} FROM labelled
    WHERE label = (SELECT (2 * sum(label) <= count(*))::INT FROM labelled)
),
pairs AS (
    SELECT a.loan_id, b.loan_id AS neighbour_id, sqrt({" + ".join(_SQUARED_DISTANCE_TERMS)}) AS distance
    FROM minority a JOIN minority b ON a.loan_id <> b.loan_id
)
SELECT loan_id, (row_number() OVER (PARTITION BY loan_id ORDER BY round(distance, 9), neighbour_id))::INT AS rank,
       neighbour_id, distance
FROM pairs QUALIFY rank <= 5
"""
