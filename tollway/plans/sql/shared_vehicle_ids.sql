WITH places AS (
  SELECT DISTINCT vid, xway, time, pos FROM position_reports
  WHERE speed IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL),
moves AS (
  SELECT *, lag(time) OVER o AS time0, lag(pos) OVER o AS pos0 FROM places WINDOW o AS (PARTITION BY vid, xway ORDER BY time, pos))
SELECT vid, count(*) AS n_jumps, min(time) AS first_time
FROM moves WHERE abs(pos - pos0) > 220 * (time - time0) GROUP BY vid
