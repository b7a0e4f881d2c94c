WITH scored AS (SELECT season, round, regexp_extract("Driver", $$'driverId': '([^']*)'$$, 1) AS driver_id, sum(points) AS points FROM race_results GROUP BY ALL),
total AS (SELECT r.season, r.round, d.driver_id, (SELECT coalesce(sum(points), 0) FROM scored s WHERE s.season = r.season AND s.driver_id = d.driver_id AND s.round <= r.round) AS total,
    (SELECT count(DISTINCT round) FROM season_schedule c WHERE c.season = r.season AND c.round > r.round) AS rounds_left
  FROM (SELECT DISTINCT season, round FROM scored) r JOIN (SELECT DISTINCT season, driver_id FROM scored) d USING (season)),
able AS (SELECT *, max(total) OVER (PARTITION BY season, round) AS leader_points FROM total QUALIFY total + 25 * rounds_left >= leader_points),
found AS (SELECT season, round, rounds_left, leader_points, count(*) AS contenders, CASE WHEN count(*) = 1 THEN min(driver_id) END AS champion FROM able GROUP BY ALL)
SELECT *, champion IS NOT NULL AND round = min(round) FILTER (champion IS NOT NULL) OVER (PARTITION BY season) AS decided FROM found
