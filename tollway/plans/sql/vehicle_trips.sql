WITH valid AS (
  SELECT *, row_number() OVER o AS n, lag(time) OVER o AS before
  FROM position_reports WHERE speed IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL
  WINDOW o AS (PARTITION BY vid ORDER BY time, xway, seg)),
trips AS (
  SELECT *, sum(CASE WHEN time - before > 300 THEN 1 ELSE 0 END) OVER (PARTITION BY vid ORDER BY n) AS trip FROM valid)
SELECT vid, min(time) AS start_time, arg_min(xway, n) AS start_xway, arg_min(seg, n) AS start_seg,
  max(time) AS end_time, arg_max(xway, n) AS end_xway, arg_max(seg, n) AS end_seg,
  count(*) AS n_reports, CAST(sum(speed) AS BIGINT) // count(*) AS avg_speed
FROM trips GROUP BY vid, trip
