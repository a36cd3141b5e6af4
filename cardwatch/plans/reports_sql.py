"""Reference SQL (DuckDB dialect) for the dashboard and summary reports.

Each constant is a complete query over views named like the tables and, where it reports on the monitor, a table monitor
with the monitor's rows.  They are
used by the tests to check the Spark plans row by row.
"""

UTC_MINUTE = """CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS date, hour("timestamp" AT TIME ZONE 'UTC') AS hour,
  minute("timestamp" AT TIME ZONE 'UTC') AS minute"""
_MINUTE_START = ("CAST(CAST(date AS TIMESTAMP) + to_minutes(CAST(hour * 60 + minute AS BIGINT)) "
                 "AS TIMESTAMPTZ)")

MONITOR_ALERTS_ONLY_SQL = """
SELECT merchant_id, date, hour, minute, total_transactions, severity_score, is_alert, alerted_on
FROM monitor WHERE is_alert"""

MONITOR_MIN_SEVERITY_SQL = """
SELECT merchant_id, date, hour, minute, total_transactions, severity_score, is_alert, alerted_on
FROM monitor WHERE severity_score >= 2"""

MONITOR_NEWEST_FIRST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY date DESC NULLS LAST, hour DESC NULLS LAST,
         minute DESC NULLS LAST, merchant_id ASC NULLS FIRST) AS BIGINT) AS rank,
  merchant_id, date, hour, minute, total_transactions, severity_score, is_alert, alerted_on
FROM monitor"""

DASHBOARD_TABLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY date DESC NULLS LAST, hour DESC NULLS LAST,
         minute DESC NULLS LAST, merchant_id ASC NULLS FIRST) AS BIGINT) AS rank,
  merchant_id, date, hour, minute, total_transactions, pct_success, pct_low_value,
  severity_score, alerted_on
FROM monitor WHERE is_alert AND severity_score >= 1"""

VOLUME_TIMELINE_SQL = """
SELECT date, hour, minute, CAST(sum(total_transactions) AS BIGINT) AS total_transactions,
  CAST(sum(total_declined_transactions) AS BIGINT) AS total_declined_transactions,
  count(*) AS merchants, count(*) FILTER (WHERE is_alert) AS alerting_merchants,
  max(severity_score) AS max_severity,
  count(*) FILTER (WHERE is_alert) >= 1 AS spike
FROM monitor GROUP BY date, hour, minute"""

FLAGGED_TRANSACTIONS_SQL = f"""
SELECT b.transaction_id, b."timestamp", b.amount, b.merchant_id, b.card_id, b.source_ip, b.status,
  m.severity_score, m.alerted_on
FROM (SELECT *, {UTC_MINUTE} FROM payment_txns) b JOIN monitor m
  ON b.merchant_id = m.merchant_id AND b.date = m.date AND b.hour = m.hour AND b.minute = m.minute
WHERE m.is_alert"""

MONITOR_FOR_DAYS_SQL = """
SELECT merchant_id, date, hour, minute, total_transactions, pct_success, severity_score,
  is_alert, alerted_on
FROM monitor WHERE date BETWEEN DATE '2024-05-06' AND DATE '2024-05-06'"""

MERCHANT_ALERT_SUMMARY_SQL = f"""
SELECT merchant_id, count(*) AS minutes, CAST(sum(total_transactions) AS BIGINT) AS transactions,
  count(*) FILTER (WHERE is_alert) AS alert_minutes,
  count(*) FILTER (WHERE severity_score >= 1) AS flagged_minutes,
  max(severity_score) AS max_severity,
  min(CASE WHEN is_alert THEN {_MINUTE_START} END) AS first_alert,
  max(CASE WHEN is_alert THEN {_MINUTE_START} END) AS last_alert
FROM monitor GROUP BY merchant_id"""

ALERT_REASON_COUNTS_SQL = """WITH named AS (
  SELECT date, unnest(alerted_on) AS metric, len(alerted_on) = 1 AS sole
  FROM monitor WHERE is_alert AND date IS NOT NULL
)
SELECT date, metric, count(*) AS alerts, count(*) FILTER (WHERE sole) AS sole
FROM named GROUP BY date, metric"""

MERCHANT_DAILY_SUMMARY_SQL = f"""WITH daily AS (
  SELECT merchant_id, date, count(*) AS transactions,
    count(*) FILTER (WHERE status = 'declined') AS declined,
    count(*) FILTER (WHERE amount < 10) AS low_value,
    sum(amount) AS amount_total, count(DISTINCT card_id) AS cards
  FROM (SELECT *, {UTC_MINUTE} FROM payment_txns) GROUP BY merchant_id, date
),
alerting AS (
  SELECT merchant_id, date, count(*) FILTER (WHERE is_alert) AS alert_minutes
  FROM monitor GROUP BY merchant_id, date
)
SELECT d.merchant_id, d.date, d.transactions, d.declined,
  CAST(d.declined AS DOUBLE) / d.transactions AS decline_rate, d.low_value, d.amount_total, d.cards,
  coalesce(a.alert_minutes, 0) AS alert_minutes
FROM daily d LEFT JOIN alerting a
  ON d.merchant_id IS NOT DISTINCT FROM a.merchant_id AND d.date IS NOT DISTINCT FROM a.date"""

TOP_DECLINING_SOURCES_SQL = """
WITH per_ip AS (
  SELECT source_ip, count(*) AS attempts,
    count(*) FILTER (WHERE status = 'declined' AND amount < 10) AS declined_low,
    count(DISTINCT card_id) AS cards, count(DISTINCT merchant_id) AS merchants,
    min("timestamp") AS first_seen, max("timestamp") AS last_seen
  FROM payment_txns WHERE source_ip IS NOT NULL GROUP BY source_ip
)
SELECT CAST(row_number() OVER (ORDER BY declined_low DESC, source_ip ASC) AS BIGINT) AS rank,
  source_ip, attempts, declined_low, cards, merchants, first_seen, last_seen
FROM per_ip ORDER BY declined_low DESC, source_ip ASC LIMIT 50"""

SOURCE_HOURLY_FANOUT_SQL = """
SELECT source_ip, date_trunc('hour', "timestamp") AS hour_start, count(*) AS attempts,
  count(DISTINCT card_id) AS cards, count(DISTINCT merchant_id) AS merchants,
  count(*) FILTER (WHERE status = 'declined') AS declined,
  count(*) FILTER (WHERE amount < 10) AS low_value
FROM payment_txns WHERE source_ip IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY source_ip, date_trunc('hour', "timestamp")"""

SOURCE_MERCHANT_SPREAD_SQL = """
WITH cleaned AS (
  SELECT regexp_replace(source_ip, '^[ \\t]+|[ \\t]+$', '', 'g') AS source_ip,
    CAST(make_timestamp(epoch_us("timestamp")) AS DATE) AS date,
    lower(regexp_replace(nfc_normalize(merchant_id), '^\\s+|\\s+$', '', 'g')) AS merchant,
    upper(card_id) AS card,
    lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'declined' AS is_declined,
    amount
  FROM payment_txns WHERE source_ip IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT source_ip, date, count(*) AS attempts, count(DISTINCT merchant) AS merchants,
  count(DISTINCT card) AS cards, count(*) FILTER (WHERE is_declined) AS declined,
  count(*) FILTER (WHERE amount < 10) AS low_value
FROM cleaned GROUP BY source_ip, date HAVING count(DISTINCT merchant) >= 2"""

CARD_MERCHANT_SPREAD_SQL = """
WITH cleaned AS (
  SELECT upper(card_id) AS card, date_trunc('hour', "timestamp") AS hour_start,
    lower(regexp_replace(nfc_normalize(merchant_id), '^\\s+|\\s+$', '', 'g')) AS merchant,
    lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'declined' AS is_declined,
    amount, "timestamp"
  FROM payment_txns WHERE card_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT card, hour_start, count(*) AS attempts, count(DISTINCT merchant) AS merchants,
  count(*) FILTER (WHERE is_declined) AS declined,
  count(*) FILTER (WHERE amount < 10) AS low_value,
  min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM cleaned GROUP BY card, hour_start HAVING count(DISTINCT merchant) >= 2"""

DUPLICATE_TRANSACTIONS_SQL = """
SELECT transaction_id, count(*) AS copies,
  count(DISTINCT (transaction_id, "timestamp", amount, merchant_id, card_id, source_ip, status)) AS variants,
  min("timestamp") AS first_timestamp
FROM payment_txns WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1"""

SOURCE_CARD_BURST_SESSIONS_SQL = """
WITH marked AS (
  SELECT *, coalesce("timestamp" - lag("timestamp") OVER (PARTITION BY source_ip ORDER BY "timestamp") > INTERVAL 30 SECONDS, true)
    AS begins
  FROM payment_txns WHERE source_ip IS NOT NULL AND "timestamp" IS NOT NULL
), numbered AS (
  SELECT *, sum(begins::int) OVER (PARTITION BY source_ip ORDER BY "timestamp", begins DESC ROWS UNBOUNDED PRECEDING) AS session
  FROM marked
)
SELECT source_ip, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS attempts,
  count(DISTINCT card_id) AS cards, count(DISTINCT merchant_id) AS merchants,
  count(*) FILTER (WHERE status = 'declined') AS declined,
  count(*) FILTER (WHERE status = 'declined') / count(*) AS decline_share,
  count(*) FILTER (WHERE amount < 10) AS low_value
FROM numbered GROUP BY source_ip, session"""
