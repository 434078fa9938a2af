-- Hourly truncated mean speed per vehicle, labelled with its last expressway.
WITH r AS (SELECT *, (time - (((time % 3600) + 3600) % 3600)) AS window_start FROM position_reports WHERE time IS NOT NULL AND vid IS NOT NULL AND speed IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL)
SELECT window_start, vid, last(xway ORDER BY time, xway) AS xway, count(*) AS n_reports,
       CAST(sum(speed) AS BIGINT) // count(*) AS avg_speed
FROM r GROUP BY window_start, vid
