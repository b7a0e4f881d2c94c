SELECT * FROM laps_data WHERE driver_number IN (SELECT driver_number FROM drivers_data)
