-- Requests per server address: part 9 of every distinct line, '' below 10 parts.
WITH lines AS (SELECT DISTINCT seq, coalesce(value, '') AS v FROM access_log),
parts AS (SELECT string_split(v, '#CS#') AS p FROM lines)
SELECT CASE WHEN len(p) < 10 THEN '' ELSE p[10] END AS server, count(*)::BIGINT AS requests
FROM parts GROUP BY 1
