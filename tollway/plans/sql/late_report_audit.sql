-- Reports whose hour had closed by the watermark (delay 0) when they arrived.
WITH v AS (SELECT * FROM position_reports WHERE time IS NOT NULL AND vid IS NOT NULL AND speed IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL),
s AS (SELECT recv_time, max(time) AS mt FROM v GROUP BY recv_time),
m AS (SELECT recv_time, max(mt) OVER (ORDER BY recv_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM s)
SELECT v.time, v.vid, v.speed, v.xway, v.lane, v.dir, v.seg, v.pos, v.recv_time,
       (time - (((time % 3600) + 3600) % 3600)) AS window_start, m.seen AS watermark
FROM v JOIN m USING (recv_time)
WHERE m.seen IS NOT NULL AND (time - (((time % 3600) + 3600) % 3600)) + 3600 <= m.seen
