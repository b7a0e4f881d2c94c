SELECT session_key, driver_number, meeting_key, "date", position FROM (
  SELECT *, row_number() OVER (PARTITION BY session_key, driver_number
                               ORDER BY "date" DESC NULLS LAST, position ASC NULLS LAST) AS pick
  FROM position_data) WHERE pick = 1
