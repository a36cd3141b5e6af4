"""Reference SQL (DuckDB dialect) for the alert-log jobs, used by the tests."""

ALERT_LOG_APPEND_SQL = """
SELECT m.merchant_id, m.date, m.hour, m.minute, m.severity_score, m.alerted_on,
  CAST(TIMESTAMPTZ '2024-05-08 00:00:00+00' AS TIMESTAMPTZ) AS recorded_at
FROM monitor m
WHERE m.is_alert AND NOT EXISTS (
  SELECT 1 FROM alert_events e
  WHERE e.merchant_id IS NOT DISTINCT FROM m.merchant_id AND e.date IS NOT DISTINCT FROM m.date
    AND e.hour IS NOT DISTINCT FROM m.hour AND e.minute IS NOT DISTINCT FROM m.minute)"""

ALERT_LOG_DEDUP_SQL = """
SELECT merchant_id, date, hour, minute,
  arg_min(severity_score, (recorded_at, -severity_score)) AS severity_score,
  arg_min(alerted_on, (recorded_at, -severity_score)) AS alerted_on,
  min(recorded_at) AS recorded_at, max(recorded_at) AS last_recorded_at, count(*) AS runs,
  count(DISTINCT severity_score) > 1 AS severity_changed
FROM alert_events GROUP BY merchant_id, date, hour, minute"""

ALERT_DRIFT_SQL = """WITH logged AS (
  SELECT merchant_id, date, hour, minute,
    arg_max(severity_score, (recorded_at, severity_score)) AS logged_severity,
    arg_max(alerted_on, (recorded_at, severity_score)) AS logged_on
  FROM alert_events GROUP BY merchant_id, date, hour, minute
),
current AS (SELECT merchant_id, date, hour, minute, severity_score, alerted_on FROM monitor WHERE is_alert)
SELECT coalesce(c.merchant_id, l.merchant_id) AS merchant_id,
  CASE WHEN c.date IS NOT NULL OR c.severity_score IS NOT NULL THEN c.date ELSE l.date END AS date,
  CASE WHEN c.severity_score IS NOT NULL THEN c.hour ELSE l.hour END AS hour,
  CASE WHEN c.severity_score IS NOT NULL THEN c.minute ELSE l.minute END AS minute,
  CASE WHEN l.logged_severity IS NULL THEN 'new'
       WHEN c.severity_score IS NULL THEN 'gone'
       WHEN c.severity_score = l.logged_severity AND c.alerted_on = l.logged_on THEN 'same'
       ELSE 'changed' END AS change,
  l.logged_severity, c.severity_score AS current_severity
FROM current c FULL OUTER JOIN logged l
  ON c.merchant_id IS NOT DISTINCT FROM l.merchant_id AND c.date IS NOT DISTINCT FROM l.date
 AND c.hour IS NOT DISTINCT FROM l.hour AND c.minute IS NOT DISTINCT FROM l.minute"""
