SELECT number, position, positionText AS positiontext, points, Driver AS driver,
       Constructor AS constructor, grid, laps, status, "Time" AS "time", FastestLap AS fastestlap, season, round
FROM race_results
