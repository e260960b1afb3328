-- Archive rows with at least one whole second left at 2026-03-05 10:30 UTC+8.
WITH e AS (
  SELECT key, value, CAST(trim(key_exp_time) AS BIGINT) AS expires_ms
  FROM blacklist_archive
  WHERE regexp_full_match(trim(key_exp_time), '[+-]?[0-9]+'))
SELECT key, value, expires_ms, trunc((expires_ms - 1772677800000) / 1000)::BIGINT AS ttl_s
FROM e WHERE trunc((expires_ms - 1772677800000) / 1000) > 0
