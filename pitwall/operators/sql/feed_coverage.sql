WITH race AS (SELECT session_key, min(try_cast(date_start AS TIMESTAMPTZ)) AS began, max(try_cast(date_end AS TIMESTAMPTZ)) AS ended FROM session_info
  WHERE session_name = 'Race' AND try_cast(date_start AS TIMESTAMPTZ) >= '2023-01-01 00:00:00+00' AND try_cast(date_end AS TIMESTAMPTZ) <= '2026-07-15 00:00:00+00' GROUP BY ALL),
arrived AS (SELECT session_key, driver_number, 'drivers' AS feed FROM drivers_data UNION ALL SELECT session_key, driver_number, 'positions' FROM position_data
  UNION ALL SELECT session_key, driver_number, 'laps' FROM laps_data UNION ALL SELECT session_key, NULL, 'weather' FROM weather_info),
held AS (SELECT session_key, feed, count(*) AS row_count, count(DISTINCT driver_number) AS cars FROM arrived GROUP BY ALL),
every AS (SELECT session_key, count(DISTINCT driver_number) AS cars FROM arrived GROUP BY ALL),
lap_hole AS (SELECT session_key, sum(greatest(top, 0) - laps) AS holes FROM (SELECT session_key, driver_number, coalesce(max(lap_number), 0) AS top,
  count(DISTINCT lap_number) FILTER (lap_number > 0) AS laps FROM laps_data GROUP BY ALL) GROUP BY ALL),
minute AS (SELECT session_key, began, unnest(range(0, CAST(floor((epoch_us(ended) - epoch_us(began)) / 60e6) AS BIGINT))) AS i FROM race),
sampled AS (SELECT DISTINCT session_key, CAST(floor((epoch_us(try_cast(date AS TIMESTAMPTZ)) - epoch_us(began)) / 60e6) AS BIGINT) AS i FROM weather_info JOIN race USING (session_key)),
minute_hole AS (SELECT session_key, count(*) AS holes FROM (SELECT session_key, i FROM minute EXCEPT SELECT session_key, i FROM sampled) GROUP BY ALL)
SELECT session_key, feed, coalesce(row_count, 0) AS row_count, CASE WHEN feed <> 'weather' THEN coalesce(h.cars, 0) END AS cars,
  CASE WHEN feed <> 'weather' THEN coalesce(e.cars, 0) - coalesce(h.cars, 0) END AS missing_cars,
  CASE feed WHEN 'laps' THEN coalesce(l.holes, 0) WHEN 'weather' THEN coalesce(m.holes, 0) END AS holes
FROM race CROSS JOIN (SELECT unnest(['drivers', 'positions', 'laps', 'weather']) AS feed)
LEFT JOIN held h USING (session_key, feed) LEFT JOIN every e USING (session_key) LEFT JOIN lap_hole l USING (session_key) LEFT JOIN minute_hole m USING (session_key)
