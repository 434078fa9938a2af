WITH valid AS (
  SELECT DISTINCT time, vid, speed, xway, lane, dir, seg, time - (time % 300 + 300) % 300 AS w FROM position_reports
  WHERE speed IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL),
tolls AS (
  SELECT xway, dir, seg, w + 300 AS w, 2 * (count(DISTINCT vid) - 2) ** 2 AS price FROM valid
  GROUP BY xway, dir, seg, valid.w HAVING count(DISTINCT vid) > 2 AND avg(speed) < 60),
moves AS (
  SELECT *, lag((xway, dir, seg)) OVER (PARTITION BY vid ORDER BY time, xway, dir, seg) AS before FROM valid)
SELECT vid, count(*) AS n_entries, count(price) AS n_tolled, CAST(coalesce(sum(price), 0) AS BIGINT) AS toll
FROM moves LEFT JOIN tolls USING (xway, dir, seg, w)
WHERE before IS NULL OR before <> (xway, dir, seg) GROUP BY vid
