-- Exit-lane counts job over well-formed landed lines (drop mode).
WITH
s AS (SELECT *, string_split(line, ',') AS f FROM report_lines),
c AS (SELECT *, CASE WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'out_of_range' END AS s1,
       CASE WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'out_of_range' END AS s2,
       CASE WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(f[3] AS INTEGER) IS NULL THEN 'out_of_range' END AS s3,
       CASE WHEN NOT regexp_full_match(f[4], '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(f[4] AS INTEGER) IS NULL THEN 'out_of_range' END AS s4,
       CASE WHEN NOT regexp_full_match(f[5], '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(f[5] AS INTEGER) IS NULL THEN 'out_of_range' END AS s5,
       CASE WHEN NOT regexp_full_match(f[6], '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(f[6] AS INTEGER) IS NULL THEN 'out_of_range' END AS s6,
       CASE WHEN NOT regexp_full_match(f[7], '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(f[7] AS INTEGER) IS NULL THEN 'out_of_range' END AS s7,
       CASE WHEN NOT regexp_full_match(f[8], '[+-]?[0-9]+') THEN 'not_an_integer' WHEN TRY_CAST(f[8] AS INTEGER) IS NULL THEN 'out_of_range' END AS s8 FROM s),
k AS (SELECT *,
        CASE WHEN len(f) < 8 THEN 'too_few_fields' ELSE coalesce(s1, s2, s3, s4, s5, s6, s7, s8) END AS reason,
        CASE WHEN len(f) < 8 THEN NULL ELSE
          CASE WHEN s1 IS NOT NULL THEN 1 WHEN s2 IS NOT NULL THEN 2 WHEN s3 IS NOT NULL THEN 3
               WHEN s4 IS NOT NULL THEN 4 WHEN s5 IS NOT NULL THEN 5 WHEN s6 IS NOT NULL THEN 6
               WHEN s7 IS NOT NULL THEN 7 WHEN s8 IS NOT NULL THEN 8 END END AS field_index
      FROM c),
reports AS (SELECT CAST(f[1] AS BIGINT) AS time, CAST(f[2] AS BIGINT) AS vid, CAST(f[3] AS INTEGER) AS speed,
       CAST(f[4] AS INTEGER) AS xway, CAST(f[5] AS INTEGER) AS lane, CAST(f[6] AS INTEGER) AS dir,
       CAST(f[7] AS INTEGER) AS seg, CAST(f[8] AS INTEGER) AS pos FROM k WHERE reason IS NULL)
SELECT min(time) AS time, first(xway ORDER BY time, vid, xway) AS xway, 4 AS lane, count(*) AS n_reports
FROM (SELECT *, (time - (((time % 3600) + 3600) % 3600)) AS window_start FROM reports WHERE lane = 4) GROUP BY window_start
