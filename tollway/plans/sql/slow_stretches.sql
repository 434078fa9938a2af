WITH segments AS (
  SELECT time - time % 300 AS window_start, xway, dir, seg, CAST(sum(speed) AS BIGINT) AS total, count(*) AS n
  FROM position_reports WHERE speed IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL
  GROUP BY ALL HAVING total // n < 40),
runs AS (SELECT *, seg - row_number() OVER (PARTITION BY window_start, xway, dir ORDER BY seg) AS run FROM segments)
SELECT window_start, xway, dir, min(seg) AS start_segment, max(seg) AS end_segment,
  CAST(sum(n) AS BIGINT) AS n_reports, CAST(sum(total) AS BIGINT) // CAST(sum(n) AS BIGINT) AS avg_speed
FROM runs GROUP BY window_start, xway, dir, run
