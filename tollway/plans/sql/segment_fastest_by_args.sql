-- Fastest vehicle per hour and expressway for every runnable segment-speed set.
WITH a AS (SELECT arg_id, segment FROM job_args
           WHERE lower(regexp_replace(program, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) = 'segment_speed'
             AND segment IS NOT NULL),
r AS (SELECT *, (time - (((time % 3600) + 3600) % 3600)) AS window_start FROM position_reports WHERE time IS NOT NULL AND vid IS NOT NULL AND speed IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL),
v AS (SELECT seg, window_start, vid, last(xway ORDER BY time, xway) AS xway,
             CAST(sum(speed) AS BIGINT) // count(*) AS avg_speed
      FROM r WHERE seg IN (SELECT segment FROM a) GROUP BY seg, window_start, vid),
f AS (SELECT * FROM v
      QUALIFY row_number() OVER (PARTITION BY seg, window_start, xway ORDER BY avg_speed DESC, vid) = 1)
SELECT a.arg_id, f.window_start, f.vid, f.xway, f.avg_speed FROM f JOIN a ON f.seg = a.segment
