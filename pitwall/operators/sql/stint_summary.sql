WITH per_lap AS (
  SELECT meeting_key, session_key, driver_number, lap_number, min(lap_duration) AS lap_duration,
         coalesce(max(CAST(is_pit_out_lap AS INTEGER)), 0) AS pit_out
  FROM laps_data WHERE lap_number IS NOT NULL
  GROUP BY meeting_key, session_key, driver_number, lap_number),
firsts AS (
  SELECT *, min(lap_number) OVER (PARTITION BY meeting_key, session_key, driver_number) AS first_lap FROM per_lap),
numbered AS (
  SELECT *, CAST(1 + sum(CASE WHEN pit_out = 1 AND lap_number > first_lap THEN 1 ELSE 0 END) OVER (
           PARTITION BY meeting_key, session_key, driver_number ORDER BY lap_number
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS stint
  FROM firsts)
SELECT meeting_key, session_key, driver_number, stint, min(lap_number) AS start_lap, max(lap_number) AS end_lap,
       count(*) AS laps, min(lap_duration) AS best_lap, avg(lap_duration) AS mean_lap
FROM numbered GROUP BY meeting_key, session_key, driver_number, stint
