WITH laps AS (SELECT *, TRY_CAST(date_start AS timestamptz) AS started FROM laps_data),
places AS (
  SELECT session_key, driver_number, TRY_CAST("date" AS timestamptz) AS moment, min(position) AS position
  FROM position_data WHERE position IS NOT NULL GROUP BY ALL HAVING moment IS NOT NULL),
samples AS (
  SELECT session_key, TRY_CAST("date" AS timestamptz) AS moment,
         max_by(struct_pack(air := air_temperature, track := track_temperature, rain := rainfall), "date") AS seen
  FROM weather_info GROUP BY ALL HAVING moment IS NOT NULL)
SELECT l.meeting_key, l.session_key, l.driver_number, l.lap_number, l.date_start, l.lap_duration,
       p.position, s.seen.air AS air_temperature, s.seen.track AS track_temperature, s.seen.rain AS rainfall
FROM laps l
ASOF LEFT JOIN places p ON l.session_key = p.session_key AND l.driver_number = p.driver_number AND l.started >= p.moment
ASOF LEFT JOIN samples s ON l.session_key = s.session_key AND l.started >= s.moment
