"""The warehouse load stated in plain SQL (DuckDB dialect) over the raw input tables.

These statements restate what ``plans.warehouse`` computes, table by table, so tests can check
the Spark plans against an independent engine. They are reference statements, not the load.
"""

# Common table expressions: cleaned flights, cleaned airports, the silver table and the five
# gold tables, each named after the table it yields.
SILVER_FLIGHTS_CTES = r"""
flight_text AS (
    SELECT NULLIF(flight_date, '') AS flight_date, day_of_week, NULLIF(airline, '') AS airline,
           NULLIF(tail_number, '') AS tail_number, NULLIF(dep_airport, '') AS dep_airport,
           NULLIF(dep_city_name, '') AS dep_city_name, NULLIF(dep_time_label, '') AS dep_time_label,
           dep_delay, dep_delay_tag, NULLIF(dep_delay_type, '') AS dep_delay_type,
           NULLIF(arr_airport, '') AS arr_airport, NULLIF(arr_city_name, '') AS arr_city_name,
           arr_delay, NULLIF(arr_delay_type, '') AS arr_delay_type, flight_duration,
           NULLIF(distance_type, '') AS distance_type, delay_carrier, delay_weather, delay_nas,
           delay_security, delay_last_aircraft, NULLIF(manufacturer, '') AS manufacturer,
           NULLIF(model, '') AS model, aircraft_age
    FROM flight_records
),
flight_complete AS (
    SELECT * FROM flight_text
    WHERE flight_date IS NOT NULL AND day_of_week IS NOT NULL AND airline IS NOT NULL
      AND tail_number IS NOT NULL AND dep_airport IS NOT NULL AND dep_city_name IS NOT NULL
      AND dep_time_label IS NOT NULL AND dep_delay IS NOT NULL AND dep_delay_tag IS NOT NULL
      AND dep_delay_type IS NOT NULL AND arr_airport IS NOT NULL AND arr_city_name IS NOT NULL
      AND arr_delay IS NOT NULL AND arr_delay_type IS NOT NULL AND flight_duration IS NOT NULL
      AND distance_type IS NOT NULL AND delay_carrier IS NOT NULL AND delay_weather IS NOT NULL
      AND delay_nas IS NOT NULL AND delay_security IS NOT NULL AND delay_last_aircraft IS NOT NULL
      AND manufacturer IS NOT NULL AND model IS NOT NULL AND aircraft_age IS NOT NULL
),
flight_distinct AS (
    SELECT DISTINCT
           CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(flight_date AS DATE) END AS flight_date,
           day_of_week, airline, tail_number, dep_airport, dep_city_name, dep_time_label,
           dep_delay, dep_delay_tag, dep_delay_type, arr_airport, arr_city_name, arr_delay,
           arr_delay_type, flight_duration, distance_type, delay_carrier, delay_weather,
           delay_nas, delay_security, delay_last_aircraft, manufacturer, model, aircraft_age
    FROM flight_complete
),
airport_clean AS (
    SELECT DISTINCT iata_code, airport, city, state, country, latitude, longitude
    FROM airport_list
    WHERE iata_code IS NOT NULL AND airport IS NOT NULL AND city IS NOT NULL
      AND state IS NOT NULL AND country IS NOT NULL AND latitude IS NOT NULL
      AND longitude IS NOT NULL
),
silver_flights AS (
    SELECT f.flight_date, CAST(f.day_of_week AS INTEGER) AS day_of_week, f.airline, f.tail_number,
           f.dep_airport, f.dep_city_name, f.dep_time_label, CAST(f.dep_delay AS DOUBLE) AS dep_delay,
           CAST(f.dep_delay_tag AS VARCHAR) AS dep_delay_tag, f.dep_delay_type, f.arr_airport,
           f.arr_city_name, CAST(f.arr_delay AS DOUBLE) AS arr_delay, f.arr_delay_type,
           CAST(f.flight_duration AS INTEGER) AS flight_duration, f.distance_type, f.manufacturer,
           f.model, CAST(f.aircraft_age AS INTEGER) AS aircraft_age,
           d.iata_code AS iata_code_dep, d.airport AS airport_dep, d.city AS city_dep,
           d.state AS state_dep, d.latitude AS latitude_dep, d.longitude AS longitude_dep,
           r.iata_code AS iata_code_arr, r.airport AS airport_arr, r.city AS city_arr,
           r.state AS state_arr, r.latitude AS latitude_arr, r.longitude AS longitude_arr
    FROM flight_distinct f
    LEFT JOIN airport_clean d ON f.dep_airport = d.iata_code
    LEFT JOIN airport_clean r ON f.arr_airport = r.iata_code
)"""

GOLD_CTES = SILVER_FLIGHTS_CTES + r""",
dim_date AS (
    SELECT DISTINCT flight_date AS date, CAST(quarter(flight_date) AS INTEGER) AS quarter,
           CAST(month(flight_date) AS INTEGER) AS month, CAST(weekofyear(flight_date) AS INTEGER) AS week,
           CAST(day(flight_date) AS INTEGER) AS day, strftime(flight_date, '%a') AS day_of_week,
           0 AS is_holiday
    FROM silver_flights WHERE flight_date IS NOT NULL
),
new_airline_names AS (
    SELECT DISTINCT airline AS name FROM silver_flights
    WHERE airline IS NOT NULL AND airline NOT IN (SELECT name FROM airline_registry)
),
dim_airline AS (
    SELECT CAST(airline_id AS BIGINT) AS airline_id, name FROM airline_registry
    UNION ALL
    SELECT CAST((SELECT coalesce(max(airline_id), 0) FROM airline_registry)
                + row_number() OVER (ORDER BY name) AS BIGINT), name
    FROM new_airline_names
),
airport_ends AS (
    SELECT iata_code_dep AS iata_code, airport_dep AS airport, city_dep AS city, state_dep AS state,
           latitude_dep AS latitude, longitude_dep AS longitude FROM silver_flights
    UNION ALL
    SELECT iata_code_arr, airport_arr, city_arr, state_arr, latitude_arr, longitude_arr FROM silver_flights
),
dim_airport AS (
    SELECT airport_id, airport_name, city, state, latitude, longitude FROM (
        SELECT iata_code AS airport_id, airport AS airport_name, city, state, latitude, longitude,
               row_number() OVER (PARTITION BY iata_code
                                  ORDER BY airport, city, state, latitude, longitude) AS rn
        FROM airport_ends WHERE iata_code IS NOT NULL
    ) WHERE rn = 1
),
dim_plane AS (
    SELECT tail_number, manufacturer, model, CAST(aircraft_age AS INTEGER) AS aircraft_age FROM plane_registry
    UNION ALL
    SELECT tail_number, manufacturer, model, aircraft_age FROM (
        SELECT tail_number, manufacturer, model, aircraft_age,
               row_number() OVER (PARTITION BY tail_number
                                  ORDER BY manufacturer, model, aircraft_age) AS rn
        FROM silver_flights
        WHERE tail_number IS NOT NULL AND tail_number NOT IN (SELECT tail_number FROM plane_registry)
    ) WHERE rn = 1
),
fact_unnumbered AS (
    SELECT s.flight_date AS flight_date_id, a.airline_id, s.tail_number,
           s.iata_code_dep AS dep_airport_id, s.iata_code_arr AS arr_airport_id,
           CAST(round_even(s.dep_delay, 0) AS INTEGER) AS dep_delay,
           s.dep_delay_tag = '1' AS dep_delay_tag, s.dep_delay_type,
           CAST(round_even(s.arr_delay, 0) AS INTEGER) AS arr_delay, s.arr_delay_type,
           s.flight_duration, s.distance_type
    FROM silver_flights s LEFT JOIN dim_airline a ON s.airline = a.name
    WHERE s.flight_date IS NOT NULL AND s.tail_number IS NOT NULL
      AND s.iata_code_dep IS NOT NULL AND s.iata_code_arr IS NOT NULL
),
fact_flights AS (
    SELECT CAST(row_number() OVER (ORDER BY flight_date_id NULLS FIRST, airline_id NULLS FIRST,
               tail_number NULLS FIRST, dep_airport_id NULLS FIRST, arr_airport_id NULLS FIRST,
               dep_delay NULLS FIRST, dep_delay_tag NULLS FIRST, dep_delay_type NULLS FIRST,
               arr_delay NULLS FIRST, arr_delay_type NULLS FIRST, flight_duration NULLS FIRST,
               distance_type NULLS FIRST) AS BIGINT) AS fact_id, *
    FROM fact_unnumbered
)"""

SILVER_FLIGHTS_SQL = "WITH " + SILVER_FLIGHTS_CTES + "\nSELECT * FROM silver_flights"

DIM_DATE_SQL = "WITH " + GOLD_CTES + "\nSELECT * FROM dim_date"
DIM_AIRLINE_SQL = "WITH " + GOLD_CTES + "\nSELECT * FROM dim_airline"
DIM_AIRPORT_SQL = "WITH " + GOLD_CTES + "\nSELECT * FROM dim_airport"
DIM_PLANE_SQL = "WITH " + GOLD_CTES + "\nSELECT * FROM dim_plane"
FACT_FLIGHTS_SQL = "WITH " + GOLD_CTES + "\nSELECT * FROM fact_flights"
