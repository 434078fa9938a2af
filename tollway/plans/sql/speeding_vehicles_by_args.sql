-- Speeding lists for every runnable speeding argument set.
WITH a AS (SELECT arg_id, speed_limit, window_seconds, start_segment, end_segment FROM job_args
           WHERE lower(regexp_replace(program, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) = 'speeding'
             AND speed_limit IS NOT NULL AND window_seconds IS NOT NULL
             AND start_segment IS NOT NULL AND end_segment IS NOT NULL AND window_seconds > 0),
r AS (SELECT a.arg_id, a.speed_limit,
             p.time - (((p.time % a.window_seconds) + a.window_seconds) % a.window_seconds) AS window_start,
             p.vid, p.time, p.xway, p.speed
      FROM position_reports p JOIN a ON p.seg BETWEEN a.start_segment AND a.end_segment
      WHERE p.time IS NOT NULL AND p.vid IS NOT NULL AND p.speed IS NOT NULL AND p.xway IS NOT NULL
        AND p.lane IS NOT NULL AND p.dir IS NOT NULL AND p.seg IS NOT NULL AND p.dir = 0),
v AS (SELECT arg_id, speed_limit, window_start, vid, min(time) AS time,
             first(xway ORDER BY time, xway) AS xway,
             CAST(sum(speed) AS BIGINT) // count(*) AS avg_speed
      FROM r GROUP BY arg_id, speed_limit, window_start, vid)
SELECT arg_id, window_start, min(time) AS time, xway, count(*) AS n_vehicles,
       '[ ' || string_agg(CAST(vid AS VARCHAR), ' - ' ORDER BY vid) || ' ]' AS vids
FROM v WHERE avg_speed > speed_limit GROUP BY arg_id, window_start, xway
