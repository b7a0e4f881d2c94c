WITH lap AS (SELECT session_key, driver_number, lap_number, min(try_cast(date_start AS TIMESTAMPTZ)) AS at, bool_or(coalesce(is_pit_out_lap, false)) AS out_lap
  FROM laps_data WHERE lap_number IS NOT NULL GROUP BY ALL),
stop AS (SELECT * FROM lap WHERE out_lap AND lap_number > 1),
pair AS (SELECT s.session_key, s.driver_number, s.lap_number, r.driver_number AS rival_number, min(r.lap_number) AS rival_lap
  FROM stop s JOIN stop r ON r.session_key = s.session_key AND r.driver_number <> s.driver_number AND r.lap_number > s.lap_number GROUP BY ALL)
SELECT p.*, (epoch_us(a.at) - epoch_us(b.at)) / 1e6 AS gap_before, (epoch_us(c.at) - epoch_us(d.at)) / 1e6 AS gap_after, c.at < d.at AS undercut
FROM pair p
JOIN lap a ON a.session_key = p.session_key AND a.driver_number = p.driver_number AND a.lap_number = p.lap_number - 1
JOIN lap b ON b.session_key = p.session_key AND b.driver_number = p.rival_number AND b.lap_number = p.lap_number - 1 AND b.at < a.at
LEFT JOIN lap c ON c.session_key = p.session_key AND c.driver_number = p.driver_number AND c.lap_number = p.rival_lap + 1
LEFT JOIN lap d ON d.session_key = p.session_key AND d.driver_number = p.rival_number AND d.lap_number = p.rival_lap + 1
WHERE p.rival_lap <= p.lap_number + 3
