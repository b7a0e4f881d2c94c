WITH t AS (SELECT *, try_cast("date" AS TIMESTAMPTZ) AS sample_at FROM weather_info)
SELECT session_key, make_timestamp(CAST(floor(epoch_us(sample_at) / 600000000) * 600000000 AS BIGINT)) AS window_start,
       count(*) AS samples, avg(air_temperature) AS avg_air_temperature, max(wind_speed) AS max_wind_speed,
       coalesce(bool_or(rainfall = 1), false) AS any_rain
FROM t WHERE sample_at IS NOT NULL GROUP BY ALL
