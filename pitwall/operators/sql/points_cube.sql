WITH event AS (SELECT * FROM position_data WHERE meeting_key IS NOT NULL AND position IS NOT NULL
  AND session_key IN (SELECT session_key FROM session_info WHERE session_name = 'Race')),
result AS (SELECT session_key, driver_number, position, coalesce([25, 18, 15, 12, 10, 8, 6, 4, 2, 1][position], 0) AS points FROM event
  QUALIFY row_number() OVER (PARTITION BY meeting_key, position ORDER BY date DESC NULLS LAST, session_key, driver_number) = 1),
listed AS (SELECT session_key, driver_number, min(team_name) AS team_name FROM drivers_data GROUP BY ALL),
venue AS (SELECT DISTINCT session_key, year AS season, circuit_key FROM session_info)
SELECT grouping(season) = 0 AS by_season, grouping(circuit_key) = 0 AS by_circuit, grouping(team_name) = 0 AS by_team, season, circuit_key, team_name,
  count(*) AS results, count(*) FILTER (position = 1) AS wins, CAST(sum(points) AS BIGINT) AS points
FROM result LEFT JOIN venue USING (session_key) LEFT JOIN listed USING (session_key, driver_number)
GROUP BY CUBE (season, circuit_key, team_name)
