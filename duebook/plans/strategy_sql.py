"""DuckDB SQL equivalents of the ``strategy`` jobs with their default options."""

RECOVERY_HISTORY_SQL = """
SELECT id::VARCHAR AS record_id, expected_recovery_amount AS balance_amount, actual_recovery_amount AS actual_recovery,
       if(balance_amount IS NULL, NULL, actual_recovery::DOUBLE / greatest(balance_amount, 1)::DOUBLE) AS recovery_rate,
       recovery_strategy
FROM bank_debt
"""

STRATEGY_BANDS_SQL = """
WITH bands AS (
    SELECT recovery_strategy, min(expected_recovery_amount) AS min_balance,
           max(expected_recovery_amount) AS max_balance, count(*) AS n
    FROM bank_debt GROUP BY recovery_strategy
)
SELECT *, EXISTS (SELECT 1 FROM bands other
                  WHERE other.recovery_strategy IS NOT NULL
                    AND other.recovery_strategy IS DISTINCT FROM band.recovery_strategy
                    AND other.min_balance <= band.max_balance
                    AND band.min_balance <= other.max_balance) AS overlaps_other
FROM bands band
"""

_CUTOFFS = "(SELECT unnest([1000, 2000, 3000, 5000]) AS cutoff)"

# Divide integer cents {0} by the integer {1}, round half away from zero, and convert to a decimal amount.
_ROUNDED_QUOTIENT = (
    "((sign({0}) * ((2 * abs({0}) + {1}) // nullif(2 * {1}, 0)))::DECIMAL(30,0) * 0.01)"
)

_WITH_LIFTS = f"""WITH sides AS (
    SELECT cutoff, window_width,
           count(*) FILTER (x < cutoff) AS n_below, count(*) FILTER (x >= cutoff) AS n_above,
           count(y) FILTER (x < cutoff) AS known_below, count(y) FILTER (x >= cutoff) AS known_above,
           (100 * sum(y) FILTER (x < cutoff))::HUGEINT AS cents_below,
           (100 * sum(y) FILTER (x >= cutoff))::HUGEINT AS cents_above,
           cents_above * known_below - cents_below * known_above AS lift_cents, known_below * known_above AS pairs
    FROM (SELECT cutoff, unnest([25, 50, 100, 200, 400, 800]) AS window_width FROM {_CUTOFFS})
    LEFT JOIN (SELECT expected_recovery_amount AS x, actual_recovery_amount AS y FROM bank_debt)
           ON x >= cutoff - window_width AND x < cutoff + window_width
    GROUP BY cutoff, window_width
), lifts AS (
    SELECT *, {_ROUNDED_QUOTIENT.format("lift_cents", "pairs")}::DECIMAL(19,2) AS recovery_lift,
           lift_cents > 5000 * pairs AS worth_it
    FROM sides
)"""

THRESHOLD_STUDY_SQL = f"""{_WITH_LIFTS}
SELECT cutoff, n_below, n_above,
       {_ROUNDED_QUOTIENT.format("cents_below", "known_below")}::DECIMAL(18,2) AS avg_recovery_below,
       {_ROUNDED_QUOTIENT.format("cents_above", "known_above")}::DECIMAL(18,2) AS avg_recovery_above,
       recovery_lift, 50 AS cost_increment, worth_it,
       if(worth_it IS NULL, 'There is insufficient data at ' || cutoff || ' to compare the two strategies.',
          'Stepping up at ' || cutoff || ' lifts recovery by $' || format('{{:,.2f}}', recovery_lift)
          || ' per debtor and costs $50 more, so it is ' || if(worth_it, 'worth it.', 'not worth it.')) AS finding
FROM lifts WHERE window_width = 100
"""

WINDOW_SWEEP_SQL = f"{_WITH_LIFTS} SELECT cutoff, window_width, n_below, n_above, recovery_lift, worth_it FROM lifts"

DISCONTINUITY_SQL = f"""
WITH debts AS (
    SELECT cutoff, (expected_recovery_amount - cutoff)::DOUBLE AS x, actual_recovery_amount::DOUBLE AS y
    FROM {_CUTOFFS} JOIN bank_debt
      ON expected_recovery_amount >= cutoff - 500 AND expected_recovery_amount < cutoff + 500
    WHERE actual_recovery_amount IS NOT NULL
), fitted AS (
    SELECT *, regr_slope(y, x) OVER side AS b, regr_intercept(y, x) OVER side AS a
    FROM debts WINDOW side AS (PARTITION BY cutoff, x >= 0)
), lines AS (
    SELECT cutoff, x >= 0 AS above, count(*) AS n, n >= 3 AND min(x) < max(x) AS usable,
           any_value(b) AS slope, any_value(a) AS intercept,
           if(usable, sum((y - a - b * x) ** 2) / (n - 2) * (1 / n + avg(x) ** 2 / regr_sxx(y, x)), NULL) AS variance
    FROM fitted GROUP BY cutoff, above
)
SELECT c.cutoff, coalesce(lo.n, 0) AS n_below, coalesce(hi.n, 0) AS n_above,
       if(lo.usable AND hi.usable, lo.slope, NULL) AS slope_below,
       if(lo.usable AND hi.usable, hi.slope, NULL) AS slope_above,
       if(lo.usable AND hi.usable, hi.intercept - lo.intercept, NULL) AS jump,
       sqrt(lo.variance + hi.variance) AS std_error, jump > 50 AS worth_it
FROM {_CUTOFFS} c
LEFT JOIN lines lo ON lo.cutoff = c.cutoff AND NOT lo.above
LEFT JOIN lines hi ON hi.cutoff = c.cutoff AND hi.above
"""
