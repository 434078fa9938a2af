-- Speeders (mean > 65) per 1800 s window on eastbound segments 30-45.
WITH r AS (SELECT *, (time - (((time % 1800) + 1800) % 1800)) AS window_start
           FROM position_reports WHERE time IS NOT NULL AND vid IS NOT NULL AND speed IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND dir = 0 AND seg BETWEEN 30 AND 45),
v AS (SELECT window_start, vid, min(time) AS time, first(xway ORDER BY time, xway) AS xway,
             count(*) AS n_reports, CAST(sum(speed) AS BIGINT) // count(*) AS avg_speed
      FROM r GROUP BY window_start, vid)
SELECT * FROM v WHERE avg_speed > 65
