"""Reference SQL for the jobs whose result plain SQL can state.

Each constant is a query over tables registered under their own names
(``engine_cycles``, ``lifetime_samples``) that returns the same rows as
the job of the same name; the test suite runs them in DuckDB and compares.
The fixed-model jobs use the hand-check model: alpha 100, beta 2, location
100.
"""

FAILURE_EVENTS_SQL = """
SELECT id, cycle, 0 AS rul
FROM engine_cycles
WHERE cycle = max_cycle
"""

SCORE_FAILURE_2P_SQL = """
SELECT id, cycle,
       CASE WHEN cycle IS NULL THEN NULL
            WHEN cycle <= 0 THEN 0.0
            ELSE 1 - exp(-pow(cycle / 100.0, 2.0)) END AS p_failure_2p
FROM engine_cycles
"""

SCORE_FAILURE_3P_SQL = """
SELECT id, cycle,
       CASE WHEN cycle IS NULL THEN NULL
            WHEN cycle <= 100.0 THEN 0.0
            ELSE 1 - exp(-pow((cycle - 100.0) / 100.0, 2.0)) END AS p_failure_3p
FROM engine_cycles
"""

SCORE_FAILURE_3P_AS_WRITTEN_SQL = """
SELECT id, cycle,
       CASE WHEN cycle IS NULL THEN NULL
            ELSE 1 - exp(-2.0 * (cycle - 100.0) / 100.0) END AS p_failure_3p
FROM engine_cycles
"""

SCORE_DENSITY_3P_SQL = """
SELECT id, cycle,
       CASE WHEN cycle IS NULL THEN NULL
            WHEN cycle <= 100.0 THEN 0.0
            ELSE (2.0 / 100.0) * pow((cycle - 100.0) / 100.0, 1.0)
                 * exp(-pow((cycle - 100.0) / 100.0, 2.0)) END AS pdf_3p
FROM engine_cycles
"""

ESTIMATE_RUL_SQL = """
SELECT id, cycle,
       CAST(trunc(100.0 * gamma(1.5)) AS INTEGER) - cycle AS rul_est_2p,
       CAST(trunc(100.0 + 100.0 * gamma(1.5)) AS INTEGER) - cycle AS rul_est_3p
FROM engine_cycles
"""

RELATIVE_ERROR_SQL = """
SELECT id, cycle, max_cycle,
       CASE WHEN max_cycle IS NULL OR max_cycle = 0 THEN NULL
            ELSE abs(trunc(100.0 * gamma(1.5)) - max_cycle) / max_cycle END AS rel_error_2p,
       CASE WHEN max_cycle IS NULL OR max_cycle = 0 THEN NULL
            ELSE abs(trunc(100.0 + 100.0 * gamma(1.5)) - max_cycle) / max_cycle END AS rel_error_3p
FROM engine_cycles
"""

FIT_WEIBULL_LOG_MOMENTS_SQL = """
WITH t AS (
  SELECT ln(lifetime) AS lt FROM lifetime_samples
  WHERE lifetime IS NOT NULL AND NOT isnan(lifetime) AND lifetime > 0
), m AS (
  SELECT count(*) AS n, avg(lt) AS mean_log,
         CASE WHEN count(*) >= 2 THEN var_samp(lt) END AS var_log
  FROM t
), b AS (
  SELECT n, mean_log, var_log,
         CASE WHEN n >= 2 AND var_log > 0 THEN pi() / (sqrt(var_log) * sqrt(6.0)) END AS beta
  FROM m
)
SELECT n, mean_log, var_log, beta,
       mean_log + 0.5772 / beta AS ln_alpha,
       exp(mean_log + 0.5772 / beta) AS alpha
FROM b
"""

EMPIRICAL_SURVIVAL_SQL = """
WITH t AS (
  SELECT lifetime AS t FROM lifetime_samples
  WHERE lifetime IS NOT NULL AND NOT isnan(lifetime) AND lifetime > 0
), r AS (
  SELECT row_number() OVER (ORDER BY t) AS rank, t, count(*) OVER () AS n FROM t
)
SELECT rank, t, (rank - 0.3) / (n + 0.4) AS f, 1 - (rank - 0.3) / (n + 0.4) AS s
FROM r
"""

LIFETIME_HISTOGRAM_SQL = """
WITH t AS (
  SELECT lifetime AS t FROM lifetime_samples
  WHERE lifetime IS NOT NULL AND NOT isnan(lifetime) AND lifetime > 0
), s AS (
  SELECT min(t) AS lo, max(t) AS hi, count(*) AS n, (max(t) - min(t)) / 10.0 AS w FROM t
), b AS (
  SELECT CASE WHEN s.w > 0 THEN least(CAST(floor((t.t - s.lo) / s.w) AS INTEGER) + 1, 10) ELSE 1 END AS bin
  FROM t, s
), bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11))
SELECT bins.bin,
       s.lo + (bins.bin - 1) * s.w AS lower,
       CASE WHEN bins.bin = 10 THEN s.hi ELSE s.lo + bins.bin * s.w END AS upper,
       count(b.bin) AS count,
       CASE WHEN s.w > 0 THEN count(b.bin) / (s.n * s.w) END AS density
FROM bins CROSS JOIN s LEFT JOIN b ON b.bin = bins.bin
GROUP BY bins.bin, s.lo, s.hi, s.w, s.n
"""

HISTORY_QUALITY_CHECKS_SQL = """
WITH r AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE id IS NULL) AS null_id,
         count(*) FILTER (WHERE cycle IS NULL) AS null_cycle,
         count(*) FILTER (WHERE max_cycle IS NULL) AS null_max_cycle,
         count(*) FILTER (WHERE max_cycle = 0) AS zero_max_cycle,
         count(*) FILTER (WHERE max_cycle > 0 AND cycle > max_cycle) AS past_failure,
         count(*) FILTER (WHERE cycle = max_cycle) AS failure_rows,
         sum(coalesce(CAST(isnan(setting1) AS INT), 0) + coalesce(CAST(isnan(setting2) AS INT), 0) + coalesce(CAST(isnan(setting3) AS INT), 0)
             + coalesce(CAST(isnan(s1) AS INT), 0) + coalesce(CAST(isnan(s2) AS INT), 0) + coalesce(CAST(isnan(s3) AS INT), 0)
             + coalesce(CAST(isnan(s4) AS INT), 0) + coalesce(CAST(isnan(s5) AS INT), 0) + coalesce(CAST(isnan(s6) AS INT), 0)
             + coalesce(CAST(isnan(s7) AS INT), 0) + coalesce(CAST(isnan(s8) AS INT), 0) + coalesce(CAST(isnan(s9) AS INT), 0)
             + coalesce(CAST(isnan(s10) AS INT), 0) + coalesce(CAST(isnan(s11) AS INT), 0) + coalesce(CAST(isnan(s12) AS INT), 0)
             + coalesce(CAST(isnan(s13) AS INT), 0) + coalesce(CAST(isnan(s14) AS INT), 0) + coalesce(CAST(isnan(s15) AS INT), 0)
             + coalesce(CAST(isnan(s16) AS INT), 0) + coalesce(CAST(isnan(s17) AS INT), 0) + coalesce(CAST(isnan(s18) AS INT), 0)
             + coalesce(CAST(isnan(s19) AS INT), 0) + coalesce(CAST(isnan(s20) AS INT), 0) + coalesce(CAST(isnan(s21) AS INT), 0)) AS nan_values
  FROM engine_cycles
), d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM engine_cycles)),
e AS (
  SELECT count(*) AS engines, count(*) FILTER (WHERE NOT has_failure) AS engines_without_failure
  FROM (SELECT id, bool_or(coalesce(cycle = max_cycle, false)) AS has_failure
        FROM engine_cycles WHERE id IS NOT NULL GROUP BY id)
)
SELECT * FROM (
  SELECT 'total' AS "check", total AS rows FROM r UNION ALL
  SELECT 'null_id', null_id FROM r UNION ALL
  SELECT 'null_cycle', null_cycle FROM r UNION ALL
  SELECT 'null_max_cycle', null_max_cycle FROM r UNION ALL
  SELECT 'zero_max_cycle', zero_max_cycle FROM r UNION ALL
  SELECT 'past_failure', past_failure FROM r UNION ALL
  SELECT 'repeated_rows', total - distinct_rows FROM r, d UNION ALL
  SELECT 'nan_values', coalesce(nan_values, 0) FROM r UNION ALL
  SELECT 'failure_rows', failure_rows FROM r UNION ALL
  SELECT 'engines', engines FROM e UNION ALL
  SELECT 'engines_without_failure', engines_without_failure FROM e
)
"""

# Job name -> reference SQL, for the test suite.
ORACLE_SQL = {
    "failure_events": FAILURE_EVENTS_SQL,
    "score_failure_2p": SCORE_FAILURE_2P_SQL,
    "score_failure_3p": SCORE_FAILURE_3P_SQL,
    "score_failure_3p_as_written": SCORE_FAILURE_3P_AS_WRITTEN_SQL,
    "score_density_3p": SCORE_DENSITY_3P_SQL,
    "estimate_rul": ESTIMATE_RUL_SQL,
    "relative_error": RELATIVE_ERROR_SQL,
    "fit_weibull_log_moments": FIT_WEIBULL_LOG_MOMENTS_SQL,
    "empirical_survival": EMPIRICAL_SURVIVAL_SQL,
    "lifetime_histogram": LIFETIME_HISTOGRAM_SQL,
    "history_quality_checks": HISTORY_QUALITY_CHECKS_SQL,
}
