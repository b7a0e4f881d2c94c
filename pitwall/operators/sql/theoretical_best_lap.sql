SELECT meeting_key, session_key, driver_number, min(lap_duration) AS best_lap,
       min(duration_sector_1) AS best_sector_1, min(duration_sector_2) AS best_sector_2,
       min(duration_sector_3) AS best_sector_3,
       min(duration_sector_1) + min(duration_sector_2) + min(duration_sector_3) AS theoretical_best,
       min(lap_duration) - (min(duration_sector_1) + min(duration_sector_2) + min(duration_sector_3)) AS time_left
FROM laps_data GROUP BY meeting_key, session_key, driver_number
