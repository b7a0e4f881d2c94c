WITH lap AS (SELECT session_key, driver_number, lap_number, min(lap_duration) AS t, bool_or(coalesce(is_pit_out_lap, false)) AS out_lap
  FROM laps_data WHERE lap_number IS NOT NULL GROUP BY ALL)
SELECT s.session_key, s.driver_number, s.lap_number, row_number() OVER (PARTITION BY s.session_key, s.driver_number ORDER BY s.lap_number) AS stop_number,
  i.t AS in_lap_duration, s.t AS out_lap_duration
FROM lap s LEFT JOIN lap i ON i.session_key = s.session_key AND i.driver_number = s.driver_number AND i.lap_number = s.lap_number - 1
WHERE s.out_lap AND s.lap_number > 1
