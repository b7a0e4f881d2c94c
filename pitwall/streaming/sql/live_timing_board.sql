WITH lap AS (SELECT session_key, driver_number, lap_number, min(lap_duration) AS lap_duration, min(try_cast(date_start AS TIMESTAMPTZ)) AS began
  FROM laps_data WHERE lap_number IS NOT NULL GROUP BY ALL),
latest AS (SELECT *, min(began) OVER (PARTITION BY session_key, lap_number) AS first_at FROM lap),
place AS (SELECT session_key, driver_number, position FROM position_data
  QUALIFY row_number() OVER (PARTITION BY session_key, driver_number ORDER BY date DESC NULLS LAST, position NULLS LAST) = 1),
car AS (SELECT DISTINCT session_key, driver_number FROM laps_data UNION SELECT session_key, driver_number FROM place),
board AS (SELECT c.*, p.position, l.lap_number, l.lap_duration, (epoch_us(l.began) - epoch_us(l.first_at)) / 1e6 AS behind, l.began
  FROM car c LEFT JOIN place p USING (session_key, driver_number) LEFT JOIN latest l USING (session_key, driver_number)
  QUALIFY row_number() OVER (PARTITION BY c.session_key, c.driver_number ORDER BY l.lap_number DESC NULLS LAST) = 1)
SELECT b.session_key, b.driver_number, b.position, b.lap_number, b.lap_duration, b.behind, w.track_temperature, w.rainfall
FROM board b LEFT JOIN LATERAL (SELECT track_temperature, rainfall FROM weather_info w WHERE w.session_key = b.session_key AND try_cast(w.date AS TIMESTAMPTZ) <= b.began
  ORDER BY try_cast(w.date AS TIMESTAMPTZ) DESC, w.date DESC LIMIT 1) w ON true
