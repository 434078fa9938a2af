-- Hourly exit-lane report counts over all expressways.
WITH r AS (SELECT *, (time - (((time % 3600) + 3600) % 3600)) AS window_start FROM position_reports WHERE time IS NOT NULL AND vid IS NOT NULL AND speed IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND lane = 4)
SELECT window_start, min(time) AS time, first(xway ORDER BY time, vid, xway) AS xway,
       4 AS lane, count(*) AS n_reports
FROM r GROUP BY window_start
