-- Speeding lists for both directions, 1800 s windows, segments 30-45, limit 65.
WITH r AS (SELECT *, (time - (((time % 1800) + 1800) % 1800)) AS window_start
           FROM position_reports WHERE time IS NOT NULL AND vid IS NOT NULL AND speed IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND seg BETWEEN 30 AND 45),
v AS (SELECT dir, window_start, vid, min(time) AS time, first(xway ORDER BY time, xway) AS xway,
             CAST(sum(speed) AS BIGINT) // count(*) AS avg_speed
      FROM r GROUP BY dir, window_start, vid)
SELECT dir, window_start, min(time) AS time, xway, count(*) AS n_vehicles,
       '[ ' || string_agg(CAST(vid AS VARCHAR), ' - ' ORDER BY vid) || ' ]' AS vids
FROM v WHERE avg_speed > 65 GROUP BY dir, window_start, xway
