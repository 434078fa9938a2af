-- Fastest vehicle per hour and expressway on segment 42.
WITH r AS (SELECT *, (time - (((time % 3600) + 3600) % 3600)) AS window_start FROM position_reports WHERE time IS NOT NULL AND vid IS NOT NULL AND speed IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND seg = 42),
v AS (SELECT window_start, vid, last(xway ORDER BY time, xway) AS xway,
             CAST(sum(speed) AS BIGINT) // count(*) AS avg_speed
      FROM r GROUP BY window_start, vid)
SELECT window_start, vid, xway, avg_speed FROM v
QUALIFY row_number() OVER (PARTITION BY window_start, xway ORDER BY avg_speed DESC, vid) = 1
