-- Whether each submitted argument set can run, and why not.
WITH a AS (SELECT *, lower(regexp_replace(program, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS program_name
           FROM job_args),
p AS (SELECT arg_id, program_name,
        CASE
          WHEN program_name IS NULL OR program_name NOT IN ('exit_lanes', 'speeding', 'segment_speed') THEN 'unknown_program'
          WHEN program_name = 'speeding' AND speed_limit IS NULL THEN 'missing_speed_limit'
          WHEN program_name = 'speeding' AND window_seconds IS NULL THEN 'missing_window_seconds'
          WHEN program_name = 'speeding' AND start_segment IS NULL THEN 'missing_start_segment'
          WHEN program_name = 'speeding' AND end_segment IS NULL THEN 'missing_end_segment'
          WHEN program_name = 'segment_speed' AND segment IS NULL THEN 'missing_segment'
          WHEN program_name = 'speeding' AND window_seconds <= 0 THEN 'window_not_positive'
        END AS problem
      FROM a)
SELECT arg_id, program_name, problem IS NULL AS ok, problem FROM p
