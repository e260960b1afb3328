-- Lines whose arrival lags their request time by more than 300 seconds.
WITH lines AS (SELECT DISTINCT seq, kafka_ts, value FROM access_log),
t AS (
  SELECT seq, kafka_ts,
         try_strptime(string_split(coalesce(value, ''), '#CS#')[9], '%Y-%m-%dT%H:%M:%S%z') AS t
  FROM lines)
SELECT seq, t, kafka_ts, trunc(epoch(kafka_ts) - epoch(t))::BIGINT AS lateness_s
FROM t WHERE t IS NOT NULL AND trunc(epoch(kafka_ts) - epoch(t)) > 300
