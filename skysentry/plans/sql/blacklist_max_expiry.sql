-- Greatest integer expiry per archived key.
SELECT key, max(CAST(trim(key_exp_time) AS BIGINT)) AS expires_ms
FROM blacklist_archive
WHERE key IS NOT NULL AND regexp_full_match(trim(key_exp_time), '[+-]?[0-9]+')
GROUP BY key
