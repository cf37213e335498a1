"""Reference SQL building blocks (DuckDB dialect) for checking the jobs.

The jobs themselves are DataFrame plans; these common table expressions
restate the canonical row sets plainly so each job's reference SQL can be
read on its own. Tables are referenced by their source names.
"""

TRIPS_COMPLETE = (
    "trip_id IS NOT NULL AND rideable_type IS NOT NULL AND start_at IS NOT NULL "
    "AND ended_at IS NOT NULL AND start_station_id IS NOT NULL "
    "AND end_station_id IS NOT NULL AND rider_id IS NOT NULL"
)
RIDERS_COMPLETE = (
    "rider_id IS NOT NULL AND first IS NOT NULL AND last IS NOT NULL AND address IS NOT NULL "
    "AND birthday IS NOT NULL AND account_start_date IS NOT NULL AND is_member IS NOT NULL"
)
PAYMENTS_COMPLETE = (
    "payment_id IS NOT NULL AND date IS NOT NULL AND amount IS NOT NULL AND rider_id IS NOT NULL"
)


def not_nan(column: str) -> str:
    """NaN test written through text: DuckDB's Parquet filter pushdown misses NaN."""
    return f"lower(CAST({column} AS VARCHAR)) <> 'nan'"


def is_nan(column: str) -> str:
    return f"coalesce(lower(CAST({column} AS VARCHAR)) = 'nan', false)"


STATIONS_COMPLETE = (
    "station_id IS NOT NULL AND name IS NOT NULL AND latitude IS NOT NULL "
    f"AND longitude IS NOT NULL AND {not_nan('latitude')} AND {not_nan('longitude')}"
)

SILVER_TRIPS = f"silver_trips AS (SELECT DISTINCT * FROM trips WHERE {TRIPS_COMPLETE})"
SILVER_RIDERS = f"silver_riders AS (SELECT DISTINCT * FROM riders WHERE {RIDERS_COMPLETE})"
SILVER_PAYMENTS = f"silver_payments AS (SELECT DISTINCT * FROM payments WHERE {PAYMENTS_COMPLETE})"
SILVER_STATIONS = f"silver_stations AS (SELECT DISTINCT * FROM stations WHERE {STATIONS_COMPLETE})"

CURRENT_TRIPS = f"""current_trips AS (
  SELECT trip_id, rideable_type, start_at, ended_at, start_station_id, end_station_id, rider_id,
         CAST(floor(epoch(ended_at)) - floor(epoch(start_at)) AS BIGINT) AS duration
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trip_id
      ORDER BY ended_at DESC, rideable_type, start_at, start_station_id, end_station_id,
               rider_id) AS rn
    FROM trips WHERE {TRIPS_COMPLETE}) WHERE rn = 1)"""

RIDER_ROWS = f"""rider_rows AS (
  SELECT rider_id, first, last, address, birthday, account_start_date, account_end_date,
         is_member
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY rider_id
      ORDER BY first, last, address, birthday, account_start_date,
               account_end_date NULLS LAST, is_member) AS rn
    FROM riders
    WHERE {RIDERS_COMPLETE}) WHERE rn = 1)"""
