WITH valid AS (
  SELECT * FROM position_reports WHERE speed IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL),
judged AS (
  SELECT time - time % 3600 AS h, max(time) OVER (ORDER BY recv_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM valid)
SELECT CAST(d AS BIGINT) AS delay_seconds, count(*) FILTER (h + 3600 <= seen - d) AS n_late,
  count(DISTINCT h) FILTER (h + 3600 <= seen - d) AS n_late_hours, count(*) AS n_reports
FROM judged, (SELECT unnest([0, 300, 600, 900, 1800, 3600]) AS d) GROUP BY d
