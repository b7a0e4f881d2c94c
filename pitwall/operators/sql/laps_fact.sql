SELECT * FROM laps_data
