-- Vehicle-hours on more than one expressway.
WITH r AS (SELECT *, (time - (((time % 3600) + 3600) % 3600)) AS window_start FROM position_reports WHERE time IS NOT NULL AND vid IS NOT NULL AND speed IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL)
SELECT window_start, vid, first(xway ORDER BY time, xway) AS first_xway,
       last(xway ORDER BY time, xway) AS last_xway, count(DISTINCT xway) AS n_xways,
       count(*) AS n_reports
FROM r GROUP BY window_start, vid HAVING count(DISTINCT xway) > 1
