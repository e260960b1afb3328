-- Entry with the greatest expiry per key; ties go to the greatest value.
WITH e AS (
  SELECT key, value, CAST(trim(key_exp_time) AS BIGINT) AS expires_ms
  FROM blacklist_archive
  WHERE key IS NOT NULL AND regexp_full_match(trim(key_exp_time), '[+-]?[0-9]+')),
m AS (SELECT key, max(expires_ms) AS mx FROM e GROUP BY key)
SELECT e.key, m.mx AS expires_ms, max(e.value) AS value
FROM e JOIN m ON e.key = m.key AND e.expires_ms = m.mx
GROUP BY e.key, m.mx
