WITH ends AS (
  SELECT DISTINCT vid, time, lane, xway, dir, seg FROM position_reports
  WHERE lane IN (0, 4) AND speed IS NOT NULL AND xway IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL),
pairs AS (
  SELECT *, lag(lane) OVER o AS lane0, lag(xway) OVER o AS xway0, lag(seg) OVER o AS seg0, lag(time) OVER o AS time0
  FROM ends WINDOW o AS (PARTITION BY vid ORDER BY time, lane, xway, dir, seg))
SELECT xway0 AS entry_xway, seg0 AS entry_seg, xway AS exit_xway, seg AS exit_seg, count(*) AS n_journeys,
  CAST(sum(time - time0) AS BIGINT) // count(*) AS avg_seconds
FROM pairs WHERE lane = 4 AND lane0 = 0 GROUP BY ALL
