-- Hourly reports and distinct vehicles per expressway.
WITH r AS (SELECT *, (time - (((time % 3600) + 3600) % 3600)) AS window_start FROM position_reports WHERE time IS NOT NULL AND vid IS NOT NULL AND speed IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL)
SELECT window_start, xway, count(*) AS n_reports, count(DISTINCT vid) AS n_vehicles,
       min(time) AS first_time
FROM r GROUP BY window_start, xway
