WITH timely AS (
  SELECT * FROM position_reports
  WHERE recv_time - time <= 60 AND speed IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL),
places AS (SELECT DISTINCT vid, time, {'x': xway, 'd': dir, 's': seg, 'p': pos} AS place FROM timely),
ordered AS (
  SELECT *, lag(place) OVER o AS p1, lag(place, 2) OVER o AS p2, lag(place, 3) OVER o AS p3, lag(time, 3) OVER o AS t3
  FROM places WINDOW o AS (PARTITION BY vid ORDER BY time, place)),
stopped AS (
  SELECT vid, place.x AS xway, place.d AS dir, place.s AS seg, place.p AS pos, time // 60 * 60 AS m
  FROM ordered WHERE place = p1 AND place = p2 AND place = p3 AND time - t3 <= 120),
minutes AS (SELECT xway, dir, seg, pos, m FROM stopped GROUP BY ALL HAVING count(DISTINCT vid) >= 2),
runs AS (SELECT *, m - 60 * row_number() OVER (PARTITION BY xway, dir, seg, pos ORDER BY m) AS run FROM minutes),
accidents AS (SELECT *, min(m) OVER (PARTITION BY xway, dir, seg, pos, run) AS accident_start FROM runs)
SELECT t.vid, a.xway, a.dir, a.seg, a.pos, a.accident_start, min(t.time) AS warn_time
FROM accidents a JOIN timely t ON t.xway = a.xway AND t.dir = a.dir AND t.time // 60 * 60 = a.m + 60
  AND CASE WHEN a.dir = 0 THEN a.seg - t.seg ELSE t.seg - a.seg END BETWEEN 1 AND 4
GROUP BY ALL
