SELECT * FROM weather_info
