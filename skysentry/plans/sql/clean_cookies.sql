-- Cookie field (part 10) with NUL and ASCII whitespace removed.
WITH lines AS (SELECT DISTINCT seq, coalesce(value, '') AS v FROM access_log)
SELECT seq, regexp_replace(coalesce(string_split(v, '#CS#')[11], ''), '[\x00 \t\n\x0B\f\r]', '', 'g') AS cookie
FROM lines
