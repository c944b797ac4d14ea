"""SQL (DuckDB dialect) stating what the jobs return.

Each constant computes one job's result directly from the delivered feed
tables, registered as views under their feed names.  The SQL resolves the
delivery-by-delivery merge order with window functions, independently of the
DataFrame code, and the tests compare the two.
"""

# Processed results after all deliveries: per delivery drop NULL race ids and
# keep the lowest result id per race and driver; the last delivery wins per
# (result id, race id).
PROCESSED_RESULTS_CTE = """
results_run AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) AS rn
        FROM results WHERE raceId IS NOT NULL
    ) WHERE rn = 1
),
results_state AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) AS rn
        FROM results_run
    ) WHERE rn = 1
)"""

# calculated_race_results after all deliveries.
CALCULATED_RACE_RESULTS_CTE = """
calc_runs AS (
    SELECT r.file_date, ra.year AS race_year, c.name AS team_name, r.driverId AS driver_id,
           d.name.forename || ' ' || d.name.surname AS driver_name, r.raceId AS race_id,
           r.position AS position, CAST(trunc(r.points) AS INTEGER) AS points,
           11 - r.position AS calculated_points, coalesce(r.position <= 10, false) AS q
    FROM results_run r
    JOIN (SELECT DISTINCT driverId, name, file_date FROM drivers) d
      ON d.driverId = r.driverId AND d.file_date = r.file_date
    JOIN (SELECT DISTINCT constructorId, name, file_date FROM constructors) c
      ON c.constructorId = r.constructorId AND c.file_date = r.file_date
    JOIN (SELECT DISTINCT raceId, year, file_date FROM races) ra
      ON ra.raceId = r.raceId AND ra.file_date = r.file_date
),
calc_marked AS (
    SELECT *, max(CASE WHEN NOT q THEN file_date END) OVER (PARTITION BY driver_id, race_id) AS last_removal
    FROM calc_runs
),
calc_stretch AS (
    SELECT * FROM calc_marked WHERE q AND (last_removal IS NULL OR file_date > last_removal)
),
calculated_race_results AS (
    SELECT arg_min(race_year, file_date) AS race_year, arg_min(team_name, file_date) AS team_name,
           driver_id, arg_min(driver_name, file_date) AS driver_name, race_id,
           arg_max(position, file_date) AS position, arg_max(points, file_date) AS points,
           arg_max(calculated_points, file_date) AS calculated_points, count(*) AS runs
    FROM calc_stretch GROUP BY driver_id, race_id
)"""

# race_results after all deliveries.
RACE_RESULTS_CTE = """
rr_runs AS (
    SELECT ra.year AS race_year, ra.name AS race_name,
           try_strptime(CAST(ra.date AS VARCHAR) || ' ' || ra.time, '%Y-%m-%d %H:%M:%S') AS race_date,
           ci.location AS circuit_location, d.name.forename || ' ' || d.name.surname AS driver_name,
           d.number AS driver_number, d.nationality AS driver_nationality, c.name AS team,
           r.grid, r.fastestLap AS fastest_lap, r.time AS race_time, r.points, r.position,
           r.raceId AS race_id, r.file_date
    FROM results_run r
    JOIN races ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
    JOIN circuits ci ON ci.circuitId = ra.circuitId AND ci.file_date = r.file_date
    JOIN drivers d ON d.driverId = r.driverId AND d.file_date = r.file_date
    JOIN constructors c ON c.constructorId = r.constructorId AND c.file_date = r.file_date
),
rr_unique AS (
    SELECT * EXCLUDE (n) FROM (
        SELECT *, count(*) OVER (PARTITION BY file_date, driver_name, race_id) AS n
        FROM rr_runs WHERE driver_name IS NOT NULL
    ) WHERE n = 1
),
race_results AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY driver_name, race_id ORDER BY file_date DESC) AS rn
        FROM rr_unique
    ) WHERE rn = 1
)"""

DRIVER_STANDINGS_CTE = """
driver_totals AS (
    SELECT race_year, driver_name, driver_nationality, CAST(sum(points) AS DOUBLE) AS total_points,
           count(*) FILTER (WHERE position = 1) AS wins
    FROM race_results GROUP BY race_year, driver_name, driver_nationality
),
driver_standings AS (
    SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST,
                                wins DESC NULLS LAST) AS INTEGER) AS rank
    FROM driver_totals
)"""

CONSTRUCTOR_STANDINGS_CTE = """
team_totals AS (
    SELECT race_year, team, CAST(sum(points) AS DOUBLE) AS total_points,
           count(*) FILTER (WHERE position = 1) AS wins
    FROM race_results GROUP BY race_year, team
),
constructor_standings AS (
    SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST,
                                wins DESC NULLS LAST) AS INTEGER) AS rank
    FROM team_totals
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _dominance(entity: str, min_races: int, period: tuple[int, int] | None = None) -> str:
    where = f"WHERE race_year BETWEEN {period[0]} AND {period[1]}" if period else ""
    return (
        _with(PROCESSED_RESULTS_CTE, CALCULATED_RACE_RESULTS_CTE)
        + f"""
SELECT {entity}, CAST(sum(calculated_points) AS BIGINT) AS total_points, count(*) AS total_races,
       avg(calculated_points) AS avg_points
FROM calculated_race_results {where}
GROUP BY {entity} HAVING count(*) >= {min_races}
ORDER BY total_points DESC"""
    )


def _ranking(entity: str, min_races: int, rank_name: str) -> str:
    return (
        _with(PROCESSED_RESULTS_CTE, CALCULATED_RACE_RESULTS_CTE)
        + f""",
kept AS (
    SELECT {entity}, CAST(sum(calculated_points) AS BIGINT) AS total_points, count(*) AS total_races,
           avg(calculated_points) AS avg_points
    FROM calculated_race_results GROUP BY {entity} HAVING count(*) >= {min_races}
)
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS {rank_name}
FROM kept ORDER BY avg_points DESC"""
    )


def _trend(entity: str, min_races: int, rank_name: str, k: int) -> str:
    return (
        _with(PROCESSED_RESULTS_CTE, CALCULATED_RACE_RESULTS_CTE)
        + f""",
kept AS (
    SELECT {entity}, avg(calculated_points) AS avg_points
    FROM calculated_race_results GROUP BY {entity} HAVING count(*) >= {min_races}
),
ranked AS (SELECT {entity}, rank() OVER (ORDER BY avg_points DESC) AS r FROM kept)
SELECT {entity}, race_year, CAST(sum(calculated_points) AS BIGINT) AS total_points, count(*) AS total_races,
       avg(calculated_points) AS avg_points
FROM calculated_race_results
WHERE {entity} IN (SELECT {entity} FROM ranked WHERE r <= {k})
   OR ({entity} IS NULL AND EXISTS (SELECT 1 FROM ranked WHERE r <= {k} AND {entity} IS NULL))
GROUP BY {entity}, race_year
ORDER BY race_year DESC, avg_points DESC"""
    )


DOMINANT_DRIVERS_SQL = _dominance("driver_name", 50)
DOMINANT_DRIVERS_IN_PERIOD_SQL = _dominance("driver_name", 50, (2011, 2020))
DOMINANT_TEAMS_SQL = _dominance("team_name", 100)
DOMINANT_TEAMS_IN_PERIOD_SQL = _dominance("team_name", 100, (2011, 2020))
DRIVER_RANKING_SQL = _ranking("driver_name", 50, "driver_rank")
TEAM_RANKING_SQL = _ranking("team_name", 100, "team_rank")
TOP_DRIVER_TREND_SQL = _trend("driver_name", 50, "driver_rank", 10)
TOP_TEAM_TREND_SQL = _trend("team_name", 100, "team_rank", 5)

SEASON_CHAMPIONS_SQL = (
    _with(PROCESSED_RESULTS_CTE, RACE_RESULTS_CTE, DRIVER_STANDINGS_CTE)
    + """
SELECT race_year, driver_name, driver_nationality, total_points, wins
FROM driver_standings WHERE rank = 1"""
)

STANDINGS_TWO_SEASONS_SQL = (
    _with(PROCESSED_RESULTS_CTE, RACE_RESULTS_CTE, DRIVER_STANDINGS_CTE)
    + """
SELECT a.driver_name, a.total_points AS total_points_a, a.wins AS wins_a, a.rank AS rank_a,
       b.total_points AS total_points_b, b.wins AS wins_b, b.rank AS rank_b
FROM driver_standings a JOIN driver_standings b ON a.driver_name = b.driver_name
WHERE a.race_year = 2018 AND b.race_year = 2020"""
)

DRIVER_STANDINGS_SQL = (
    _with(PROCESSED_RESULTS_CTE, RACE_RESULTS_CTE, DRIVER_STANDINGS_CTE)
    + "\nSELECT race_year, driver_name, driver_nationality, total_points, wins, rank FROM driver_standings"
)
CONSTRUCTOR_STANDINGS_SQL = (
    _with(PROCESSED_RESULTS_CTE, RACE_RESULTS_CTE, CONSTRUCTOR_STANDINGS_CTE)
    + "\nSELECT race_year, team, total_points, wins, rank FROM constructor_standings"
)
RACE_RESULTS_SQL = (
    _with(PROCESSED_RESULTS_CTE, RACE_RESULTS_CTE)
    + """
SELECT race_year, race_name, race_date, circuit_location, driver_name, driver_number, driver_nationality,
       team, grid, fastest_lap, race_time, points, position, race_id, file_date
FROM race_results"""
)
CALCULATED_RACE_RESULTS_SQL = (
    _with(PROCESSED_RESULTS_CTE, CALCULATED_RACE_RESULTS_CTE)
    + """
SELECT race_year, team_name, driver_id, driver_name, race_id, position, points, calculated_points
FROM calculated_race_results"""
)


# Processed facts and last-delivery dimensions -----------------------------------

LAST_DELIVERY_CTE = """
last_delivery AS (SELECT max(file_date) AS d FROM circuits),
drivers_now AS (
    SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
           name.forename || ' ' || name.surname AS name, dob, nationality
    FROM drivers WHERE file_date = (SELECT d FROM last_delivery)
),
races_now AS (
    SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
           try_strptime(CAST(date AS VARCHAR) || ' ' || time, '%Y-%m-%d %H:%M:%S') AS race_timestamp
    FROM races WHERE file_date = (SELECT d FROM last_delivery)
),
circuits_now AS (
    SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country AS race_country
    FROM circuits WHERE file_date = (SELECT d FROM last_delivery)
),
constructors_now AS (
    SELECT constructorId AS constructor_id, name FROM constructors WHERE file_date = (SELECT d FROM last_delivery)
)"""

LAP_TIMES_STATE_CTE = """
laps_run AS (
    SELECT DISTINCT raceId, driverId, lap, position, time, milliseconds, file_date
    FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
),
laps_state AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) AS rn
        FROM laps_run
    ) WHERE rn = 1
)"""

PIT_STOPS_STATE_CTE = """
stops_run AS (
    SELECT DISTINCT raceId, driverId, stop, lap, time, duration, milliseconds, file_date
    FROM pit_stops WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL
),
stops_state AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) AS rn
        FROM stops_run
    ) WHERE rn = 1
)"""

QUALIFYING_STATE_CTE = """
quali_run AS (
    SELECT DISTINCT qualifyId, raceId, driverId, constructorId, number, position, q1, q2, q3, file_date
    FROM qualifying WHERE raceId IS NOT NULL
),
quali_state AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) AS rn
        FROM quali_run
    ) WHERE rn = 1
)"""

NATIONALITIES_OVER_50_DRIVERS_SQL = _with(LAST_DELIVERY_CTE) + """
SELECT nationality, count(*) AS number_of_drivers FROM drivers_now
GROUP BY nationality HAVING count(*) > 50 ORDER BY nationality NULLS FIRST"""

YOUNGEST_BY_NATIONALITY_SQL = _with(LAST_DELIVERY_CTE) + """
SELECT nationality, name, dob,
       CAST(rank() OVER (PARTITION BY nationality ORDER BY dob DESC NULLS LAST) AS INTEGER) AS age_rank
FROM drivers_now"""

RACES_EARLY_ROUNDS_SQL = _with(LAST_DELIVERY_CTE) + """
SELECT race_id, race_year, round, circuit_id, name, race_timestamp FROM races_now
WHERE race_year = 2019 AND round <= 5"""


def _pairs_sql(how: str) -> str:
    return _with(LAST_DELIVERY_CTE) + f"""
SELECT c.name AS circuit_name, c.location, c.race_country AS country, r.name AS race_name, r.round
FROM (SELECT * FROM circuits_now WHERE circuit_id < 70) c
{how} JOIN (SELECT * FROM races_now WHERE race_year = 2019) r ON c.circuit_id = r.circuit_id"""


CIRCUITS_WITH_RACES_SQL = _pairs_sql("INNER")
CIRCUITS_LEFT_RACES_SQL = _pairs_sql("LEFT")
RACES_RIGHT_CIRCUITS_SQL = _pairs_sql("RIGHT")
CIRCUITS_RACES_FULL_SQL = _pairs_sql("FULL")

CIRCUITS_WITHOUT_RACES_SQL = _with(LAST_DELIVERY_CTE) + """
SELECT circuit_id, circuit_ref, name, location, race_country FROM circuits_now c
WHERE circuit_id < 70
  AND NOT EXISTS (SELECT 1 FROM races_now r WHERE r.race_year = 2019 AND r.circuit_id = c.circuit_id)"""

SEASON_SUMMARY_SQL = _with(PROCESSED_RESULTS_CTE, RACE_RESULTS_CTE) + """
SELECT count(DISTINCT race_name) AS races, CAST(sum(points) AS DOUBLE) AS total_points, count(*) AS result_rows
FROM race_results WHERE race_year = 2020"""

DRIVER_POINTS_AND_RACES_SQL = _with(PROCESSED_RESULTS_CTE, RACE_RESULTS_CTE) + """,
totals AS (
    SELECT race_year, driver_name, CAST(sum(points) AS DOUBLE) AS total_points,
           count(DISTINCT race_name) AS number_of_races
    FROM race_results WHERE race_year IN (2019, 2020) GROUP BY race_year, driver_name
)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST) AS INTEGER) AS rank
FROM totals"""

DUPLICATE_RESULT_KEYS_SQL = _with(PROCESSED_RESULTS_CTE) + """
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS row_count
FROM results_state GROUP BY raceId, driverId HAVING count(*) > 1"""

ROWS_PER_RACE_SQL = _with(PROCESSED_RESULTS_CTE, LAP_TIMES_STATE_CTE) + """,
r AS (SELECT raceId AS race_id, count(*) AS n FROM results_state GROUP BY raceId),
l AS (SELECT raceId AS race_id, count(*) AS n FROM laps_state GROUP BY raceId)
SELECT coalesce(r.race_id, l.race_id) AS race_id, coalesce(r.n, 0) AS results_rows, coalesce(l.n, 0) AS lap_rows
FROM r FULL JOIN l ON r.race_id = l.race_id"""

ORPHAN_RESULTS_SQL = _with(PROCESSED_RESULTS_CTE, LAST_DELIVERY_CTE) + """,
flags AS (
    SELECT resultId AS result_id, raceId AS race_id,
           raceId NOT IN (SELECT race_id FROM races_now WHERE race_id IS NOT NULL) OR raceId IS NULL AS missing_race,
           driverId IS NULL OR driverId NOT IN (SELECT driver_id FROM drivers_now WHERE driver_id IS NOT NULL)
               AS missing_driver,
           constructorId IS NULL
               OR constructorId NOT IN (SELECT constructor_id FROM constructors_now WHERE constructor_id IS NOT NULL)
               AS missing_team
    FROM results_state
)
SELECT * FROM flags WHERE missing_race OR missing_driver OR missing_team"""

LAP_COUNT_CHECK_SQL = _with(PROCESSED_RESULTS_CTE, LAP_TIMES_STATE_CTE) + """,
entries AS (
    SELECT raceId, driverId, arg_min(laps, resultId) AS reported_laps FROM results_state GROUP BY raceId, driverId
),
recorded AS (SELECT raceId, driverId, count(DISTINCT lap) AS n FROM laps_state GROUP BY raceId, driverId)
SELECT e.raceId AS race_id, e.driverId AS driver_id, e.reported_laps, coalesce(r.n, 0) AS recorded_laps
FROM entries e LEFT JOIN recorded r ON e.raceId = r.raceId AND e.driverId = r.driverId
WHERE e.raceId IN (SELECT raceId FROM laps_state)
  AND (e.reported_laps IS NULL OR e.reported_laps <> coalesce(r.n, 0))"""

FASTEST_LAP_PER_RACE_SQL = _with(LAP_TIMES_STATE_CTE) + """,
best AS (SELECT raceId, min(milliseconds) AS ms FROM laps_state GROUP BY raceId)
SELECT l.raceId AS race_id, l.driverId AS driver_id, min(l.lap) AS lap, min(l.milliseconds) AS milliseconds
FROM laps_state l JOIN best b ON l.raceId = b.raceId AND l.milliseconds = b.ms
GROUP BY l.raceId, l.driverId"""

LAPS_LED_PER_SEASON_SQL = _with(LAP_TIMES_STATE_CTE, LAST_DELIVERY_CTE) + """,
led AS (
    SELECT r.race_year, l.driverId AS driver_id, count(*) AS laps_led
    FROM laps_state l JOIN (SELECT DISTINCT race_id, race_year FROM races_now) r ON l.raceId = r.race_id
    WHERE l.position = 1 GROUP BY r.race_year, l.driverId
)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY laps_led DESC) AS INTEGER) AS rank FROM led"""

PIT_STOP_SUMMARY_SQL = _with(PROCESSED_RESULTS_CTE, PIT_STOPS_STATE_CTE) + """,
teams AS (
    SELECT raceId, driverId, arg_min(constructorId, resultId) AS constructor_id
    FROM results_state GROUP BY raceId, driverId
)
SELECT s.raceId AS race_id, t.constructor_id, count(*) AS stops, CAST(sum(s.milliseconds) AS BIGINT) AS total_ms,
       min(s.milliseconds) AS fastest_ms
FROM stops_state s JOIN teams t ON s.raceId = t.raceId AND s.driverId = t.driverId
GROUP BY s.raceId, t.constructor_id"""

GRID_TO_FINISH_GAIN_SQL = _with(PROCESSED_RESULTS_CTE, LAST_DELIVERY_CTE) + """
SELECT r.race_year, s.driverId AS driver_id, count(*) AS starts, avg(s.grid - s.position) AS avg_gain
FROM results_state s JOIN (SELECT DISTINCT race_id, race_year FROM races_now) r ON s.raceId = r.race_id
WHERE s.grid > 0 AND s.position IS NOT NULL
GROUP BY r.race_year, s.driverId"""

POLE_TO_WIN_SQL = _with(PROCESSED_RESULTS_CTE, QUALIFYING_STATE_CTE, LAST_DELIVERY_CTE) + """,
poles AS (
    SELECT raceId, min(driverId) AS driverId FROM quali_state WHERE position = 1
    GROUP BY raceId HAVING count(*) = 1
)
SELECT r.race_year, count(*) AS races,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM results_state w WHERE w.raceId = p.raceId
                                      AND w.driverId = p.driverId AND w.position = 1)) AS converted
FROM poles p JOIN (SELECT DISTINCT race_id, race_year FROM races_now) r ON p.raceId = r.race_id
GROUP BY r.race_year"""

INSERT_NEW_RESULTS_ONLY_SQL = _with(PROCESSED_RESULTS_CTE) + """,
target AS (SELECT * FROM results_run WHERE file_date = (SELECT min(file_date) FROM circuits)),
later AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date) AS rn
        FROM results_run WHERE file_date > (SELECT min(file_date) FROM circuits)
    ) WHERE rn = 1
)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, position, points, file_date FROM target
UNION ALL
SELECT resultId, raceId, driverId, position, points, file_date FROM later l
WHERE NOT EXISTS (SELECT 1 FROM target t WHERE t.resultId = l.resultId AND t.raceId = l.raceId)"""

SCORE_TOP_TEN_RESULTS_SQL = _with(PROCESSED_RESULTS_CTE) + """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, position,
       CASE WHEN position <= 10 THEN CAST(11 - position AS FLOAT) ELSE points END AS points
FROM results_state"""

DELETE_POINTLESS_RESULTS_SQL = _with(PROCESSED_RESULTS_CTE) + """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, position, points
FROM results_state WHERE points IS NULL OR points <> 0"""

PARTITION_PROFILE_SQL = _with(PROCESSED_RESULTS_CTE) + """
SELECT raceId AS race_id, count(*) AS row_count FROM results_state GROUP BY raceId"""

CREATE_TABLE_AS_SELECT_SQL = _with(PROCESSED_RESULTS_CTE, LAST_DELIVERY_CTE) + """
SELECT r.race_year, c.name AS team_name, d.name AS driver_name, s.position, s.points,
       CAST(11 - s.position AS INTEGER) AS calculated_points
FROM results_state s
JOIN drivers_now d ON s.driverId = d.driver_id
JOIN constructors_now c ON s.constructorId = c.constructor_id
JOIN races_now r ON s.raceId = r.race_id
WHERE s.position <= 10"""

RESULTS_STATE_SQL = _with(PROCESSED_RESULTS_CTE) + """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
       position, points, file_date
FROM results_state"""

CONSTRUCTOR_CHAMPIONS_SQL = (
    _with(PROCESSED_RESULTS_CTE, RACE_RESULTS_CTE, CONSTRUCTOR_STANDINGS_CTE)
    + "\nSELECT race_year, team, total_points, wins FROM constructor_standings WHERE rank = 1"
)

QUALIFYING_GAP_TO_POLE_SQL = _with(QUALIFYING_STATE_CTE) + r""",
parsed AS (
    SELECT raceId, driverId, least(
        TRY_CAST(regexp_extract(q1, '^(\d+):(\d{2})\.(\d{3})$', 1) AS INTEGER) * 60000
          + TRY_CAST(regexp_extract(q1, '^(\d+):(\d{2})\.(\d{3})$', 2) AS INTEGER) * 1000
          + TRY_CAST(regexp_extract(q1, '^(\d+):(\d{2})\.(\d{3})$', 3) AS INTEGER),
        TRY_CAST(regexp_extract(q2, '^(\d+):(\d{2})\.(\d{3})$', 1) AS INTEGER) * 60000
          + TRY_CAST(regexp_extract(q2, '^(\d+):(\d{2})\.(\d{3})$', 2) AS INTEGER) * 1000
          + TRY_CAST(regexp_extract(q2, '^(\d+):(\d{2})\.(\d{3})$', 3) AS INTEGER),
        TRY_CAST(regexp_extract(q3, '^(\d+):(\d{2})\.(\d{3})$', 1) AS INTEGER) * 60000
          + TRY_CAST(regexp_extract(q3, '^(\d+):(\d{2})\.(\d{3})$', 2) AS INTEGER) * 1000
          + TRY_CAST(regexp_extract(q3, '^(\d+):(\d{2})\.(\d{3})$', 3) AS INTEGER)) AS best_ms
    FROM quali_state
),
per_driver AS (
    SELECT raceId, driverId, min(best_ms) AS best_ms FROM parsed WHERE best_ms IS NOT NULL
    GROUP BY raceId, driverId
)
SELECT raceId AS race_id, driverId AS driver_id, best_ms,
       best_ms - min(best_ms) OVER (PARTITION BY raceId) AS gap_ms
FROM per_driver"""
