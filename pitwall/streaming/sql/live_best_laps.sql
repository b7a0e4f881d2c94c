SELECT meeting_key, session_key, driver_number, min(lap_duration) AS best_duration,
       count(DISTINCT lap_number) AS laps_completed
FROM laps_data GROUP BY meeting_key, session_key, driver_number
