"""DuckDB reference queries for the ``evaluation`` jobs with default options."""

from duebook.plans.histories_sql import WITH_HISTORIES

_WITH_SCORED = f"""{WITH_HISTORIES}, scored AS (
    SELECT source, outcome_repaid AS y,
           1 / (1 + exp(-(1.2e0 - 0.00015e0 * balance_amount::DOUBLE - 1.5e0 * debt_ratio))) AS p
    FROM labeled WHERE balance_amount IS NOT NULL AND debt_ratio IS NOT NULL
)"""

MODEL_EVALUATION_SQL = f"""{_WITH_SCORED}, ranked AS (
    SELECT *, rank() OVER (PARTITION BY source ORDER BY p) + (count(*) OVER (PARTITION BY source, p) - 1) / 2 AS midrank
    FROM (SELECT * FROM scored UNION ALL SELECT 'all', y, p FROM scored)
)
SELECT source, count(y) AS n_scored, count(*) FILTER (y = 1) AS n_repaid, avg(((p > 0.5) = (y = 1))::INT) AS accuracy,
       (sum(midrank * y) - n_repaid * (n_repaid + 1) / 2) / nullif(n_repaid * (n_scored - n_repaid), 0) AS auc
FROM (VALUES ('collections'), ('invoice_delay'), ('all')) names(source) LEFT JOIN ranked USING (source)
GROUP BY source
"""

CONFUSION_SQL = f"""{_WITH_SCORED}
SELECT predicted, actual, count(y) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(predicted, actual)
LEFT JOIN scored ON predicted = (p > 0.5)::INT AND actual = y
GROUP BY ALL
"""

THRESHOLD_SWEEP_SQL = f"""{_WITH_SCORED}
SELECT pct::INT AS threshold_pct,
       count(*) FILTER (p > pct / 100 AND y = 1) AS tp, count(*) FILTER (p > pct / 100 AND y = 0) AS fp,
       count(*) FILTER (p <= pct / 100 AND y = 0) AS tn, count(*) FILTER (p <= pct / 100 AND y = 1) AS fn,
       (tp + tn) / nullif(count(y), 0) AS accuracy
FROM range(1, 100) thresholds(pct) LEFT JOIN (SELECT unnest(range(1, 100)) AS pct, * FROM scored) USING (pct)
GROUP BY pct
"""

CALIBRATION_SQL = f"""{_WITH_SCORED}
SELECT source, least(floor(10 * p), 9)::INT AS band, count(*) AS n, avg(p) AS mean_probability,
       avg(y) AS share_repaid, avg((p - y) ** 2) AS brier_score
FROM scored GROUP BY ALL
"""
