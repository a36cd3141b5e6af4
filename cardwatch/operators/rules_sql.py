"""Reference SQL (DuckDB dialect) for the per-transaction rules, used by the tests.

The trailing frame is written directly as a RANGE window of 59,999,999
microseconds before the row's own time, which is the frame (t - 60 s, t].
"""

FRAME_CTE = """
framed AS (
  SELECT *,
    CASE WHEN source_ip IS NOT NULL AND "timestamp" IS NOT NULL THEN count(*) OVER w END AS window_count,
    CASE WHEN source_ip IS NOT NULL AND "timestamp" IS NOT NULL
         THEN count(*) FILTER (WHERE amount < 10) OVER w END AS low_count,
    CASE WHEN source_ip IS NOT NULL AND "timestamp" IS NOT NULL
         THEN count(*) FILTER (WHERE status = 'declined') OVER w END AS declined_count,
    CASE WHEN source_ip IS NOT NULL AND "timestamp" IS NOT NULL
         THEN count(DISTINCT card_id) OVER w END AS distinct_cards
  FROM (SELECT *, epoch_us("timestamp") AS t FROM payment_txns)
  WINDOW w AS (PARTITION BY source_ip ORDER BY t RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW)
),
flagged AS (
  SELECT *,
    coalesce(window_count >= 10, false) AS flag_velocity,
    coalesce(low_count >= 5 AND low_count >= 0.8 * window_count, false) AS flag_low_value,
    coalesce(window_count >= 5 AND CAST(declined_count AS DOUBLE) / window_count >= 0.5, false) AS flag_declines,
    coalesce(distinct_cards >= 8, false) AS flag_distinct_cards
  FROM framed
),
verdicts AS (
  SELECT *,
    CASE WHEN flag_velocity OR flag_low_value OR flag_declines OR flag_distinct_cards THEN 1.0 ELSE 0.0 END AS score,
    flag_velocity OR flag_low_value OR flag_declines OR flag_distinct_cards AS is_fraud,
    list_filter([CASE WHEN flag_velocity THEN 'velocity' END,
                 CASE WHEN flag_low_value THEN 'low_value' END,
                 CASE WHEN flag_declines THEN 'declines' END,
                 CASE WHEN flag_distinct_cards THEN 'distinct_cards' END], lambda x: x IS NOT NULL) AS reasons
  FROM flagged
)"""

RULE_VELOCITY_SQL = "WITH " + FRAME_CTE + """
SELECT transaction_id, "timestamp", merchant_id, source_ip, window_count, flag_velocity FROM flagged"""

RULE_LOW_VALUE_SQL = "WITH " + FRAME_CTE + """
SELECT transaction_id, "timestamp", source_ip, window_count, low_count, flag_low_value FROM flagged"""

RULE_DECLINES_SQL = "WITH " + FRAME_CTE + """
SELECT transaction_id, "timestamp", source_ip, window_count, declined_count,
  CAST(declined_count AS DOUBLE) / window_count AS decline_rate, flag_declines FROM flagged"""

RULE_DISTINCT_CARDS_SQL = "WITH " + FRAME_CTE + """
SELECT transaction_id, "timestamp", source_ip, distinct_cards, flag_distinct_cards FROM flagged"""

RULE_VERDICTS_SQL = "WITH " + FRAME_CTE + """
SELECT transaction_id, "timestamp", merchant_id, source_ip, CAST(score AS DOUBLE) AS score, is_fraud, reasons
FROM verdicts"""

EVENT_FEATURES_SQL = "WITH " + FRAME_CTE + """
SELECT f.transaction_id, f."timestamp", f.window_count,
  CAST(f.declined_count AS DOUBLE) / f.window_count AS decline_rate, f.distinct_cards,
  CAST(f.low_count AS DOUBLE) / f.window_count AS low_share, f.amount,
  CAST(hour(make_timestamp(f.t)) AS BIGINT) AS hour_of_day, l.is_attack
FROM framed f LEFT JOIN attack_labels l ON f.transaction_id = l.transaction_id"""

RULE_ACCURACY_SQL = "WITH " + FRAME_CTE + """,
labelled AS (SELECT v.*, l.is_attack FROM verdicts v JOIN attack_labels l ON v.transaction_id = l.transaction_id),
per_rule AS (
  SELECT 'velocity' AS rule, flag_velocity AS f, is_attack AS a FROM labelled
  UNION ALL SELECT 'low_value', flag_low_value, is_attack FROM labelled
  UNION ALL SELECT 'declines', flag_declines, is_attack FROM labelled
  UNION ALL SELECT 'distinct_cards', flag_distinct_cards, is_attack FROM labelled
  UNION ALL SELECT 'any', is_fraud, is_attack FROM labelled
),
counts AS (
  SELECT rule, count(*) FILTER (WHERE f AND a) AS tp, count(*) FILTER (WHERE f AND NOT a) AS fp,
    count(*) FILTER (WHERE NOT f AND a) AS fn, count(*) FILTER (WHERE NOT f AND NOT a) AS tn
  FROM per_rule GROUP BY rule
)
SELECT rule, tp, fp, fn, tn, CAST(tp AS DOUBLE) / nullif(tp + fp, 0) AS precision,
  CAST(tp AS DOUBLE) / nullif(tp + fn, 0) AS recall
FROM counts"""

ATTACK_WINDOWS_SQL = "WITH " + FRAME_CTE + """,
events AS (
  SELECT merchant_id, source_ip, t, card_id, status,
    CASE WHEN t - lag(t) OVER (PARTITION BY merchant_id, source_ip ORDER BY t) <= 30000000 THEN 0 ELSE 1 END AS new_window
  FROM verdicts WHERE is_fraud AND merchant_id IS NOT NULL
),
numbered AS (
  SELECT *, sum(new_window) OVER (PARTITION BY merchant_id, source_ip ORDER BY t
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wid
  FROM events
)
SELECT merchant_id, source_ip, make_timestamp(min(t)) AS window_start, make_timestamp(max(t)) AS window_end,
  count(*) AS events, count(DISTINCT card_id) AS cards, count(*) FILTER (WHERE status = 'declined') AS declines
FROM numbered GROUP BY merchant_id, source_ip, wid"""
