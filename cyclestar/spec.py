"""Table specifications: names, column types, keys, optional columns and limits.

Operators take a :class:`TableSpec` instead of knowing about bike-share data,
so the same cleaning, checking and publishing code serves every table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """A table's declared shape and the rules its rows must keep."""

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType()
FLOAT, DOUBLE, NTZ, TS = T.FloatType(), T.DoubleType(), T.TimestampNTZType(), T.TimestampType()
MONEY = T.DecimalType(10, 2)

# Source entities, columns in landing-file order; the first column is the key.
RIDERS = TableSpec(
    "riders",
    _schema(("rider_id", L), ("first", S), ("last", S), ("address", S), ("birthday", D),
            ("account_start_date", D), ("account_end_date", D), ("is_member", B)),
    key=("rider_id",),
    optional=("account_end_date",),
    max_lengths={"first": 50, "last": 50, "address": 100},
)
PAYMENTS = TableSpec(
    "payments",
    _schema(("payment_id", L), ("date", D), ("amount", MONEY), ("rider_id", L)),
    key=("payment_id",),
)
STATIONS = TableSpec(
    "stations",
    _schema(("station_id", S), ("name", S), ("latitude", FLOAT), ("longitude", FLOAT)),
    key=("station_id",),
    max_lengths={"station_id": 50, "name": 75},
)
TRIPS = TableSpec(
    "trips",
    _schema(("trip_id", S), ("rideable_type", S), ("start_at", NTZ), ("ended_at", NTZ),
            ("start_station_id", S), ("end_station_id", S), ("rider_id", L)),
    key=("trip_id",),
    max_lengths={"trip_id": 50, "rideable_type": 75, "start_station_id": 50,
                 "end_station_id": 50},
)
SOURCES: dict[str, TableSpec] = {s.name: s for s in (RIDERS, PAYMENTS, STATIONS, TRIPS)}

# Names of the constrained relational tables the strict loader publishes.
STRICT_TABLE_NAMES = {"riders": "rider", "payments": "payment", "stations": "station",
                      "trips": "trip"}

def strict_table(source: TableSpec) -> TableSpec:
    """The constrained table of an entity, with types wide enough to keep each accepted value as it is."""
    wider = {MONEY: T.DecimalType(38, 18), FLOAT: DOUBLE}
    columns = [(f.name, wider.get(f.dataType, f.dataType)) for f in source.schema.fields]
    return TableSpec(STRICT_TABLE_NAMES[source.name], _schema(*columns), source.key, source.optional, source.max_lengths)


HOLIDAYS = TableSpec("holidays", _schema(("date", D), ("name", S)), key=("date",))

# Gold star schema as declared. Ids stay 64-bit like their sources; the
# amount stays DECIMAL(10,2) because a 32-bit float cannot hold cents exactly.
FACT_TRIPS = TableSpec(
    "fact_trips",
    _schema(("user_id", L), ("trip_id", S), ("user_age", I), ("duration", FLOAT)),
)
FACT_PAYMENTS = TableSpec(
    "fact_payments",
    _schema(("payment_id", L), ("user_id", L), ("trip_id", S), ("date_key", I),
            ("amount", MONEY)),
)
DIM_USERS = TableSpec(
    "dim_users",
    _schema(("user_id", L), ("first", S), ("last", S), ("bod", D), ("is_member", B)),
    key=("user_id",),
)
DIM_TRIPS = TableSpec(
    "dim_trips",
    _schema(("trip_id", S), ("ridable_type", S), ("started_at", TS), ("ended_at", TS),
            ("start_station_id", S), ("end_station_id", S)),
    key=("trip_id",),
)
DIM_STATIONS = TableSpec(
    "dim_stations",
    _schema(("station_id", S), ("name", S), ("latitude", FLOAT), ("longitude", FLOAT)),
    key=("station_id",),
)
DIM_DATES = TableSpec(
    "dim_dates",
    _schema(("date_key", I), ("date", D), ("year", I), ("quarter", I), ("quarter_name", S),
            ("month", I), ("month_name", S), ("month_short_name", S), ("week_of_year", I),
            ("day", I), ("day_name", S), ("day_short_name", S), ("day_of_week", I),
            ("day_of_year", I), ("is_weekend", B), ("is_holiday", B), ("holiday_name", S),
            ("is_business_day", B), ("fiscal_year", I), ("fiscal_quarter", I),
            ("fiscal_month", I), ("is_current_day", B), ("is_current_month", B),
            ("is_current_year", B)),
    key=("date_key",),
)
GOLD: dict[str, TableSpec] = {s.name: s for s in (
    DIM_DATES, DIM_USERS, DIM_TRIPS, DIM_STATIONS, FACT_PAYMENTS, FACT_TRIPS)}
