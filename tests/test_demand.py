"""The quarterly demand forecast against what really happened, and tables with little in them."""

import numpy as np
import pytest

from cyclestar.plans import demand
from cyclestar.plans.inputs import Inputs


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_beats_recent_levels(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    found = demand.forecast_demand_with_weather_job(spark, data_dir).toPandas().set_index("forecast_date").forecast
    starts = Inputs(spark, data_dir).current_trips().selectExpr("to_date(start_at) AS day").groupBy("day").count().toPandas()
    rides = starts.set_index("day")["count"]
    assert len(found) == 91 and (found >= 0).all() and max(found.index) == max(rides.index)
    actual = rides.reindex(sorted(found.index), fill_value=0)
    first = min(found.index)
    recent = sum(n for day, n in rides.items() if 0 < (first - day).days <= 28) / 28
    limit = 0.75 * np.abs(actual - recent).mean() + 0.5
    assert np.abs(actual - found.sort_index()).mean() <= limit


def test_little_data(spark, sf001):
    src = Inputs(spark, sf001)
    trips = src.current_trips()
    few = trips.where("start_at < '2021-01-20'")
    weather, holidays = src.raw("weather"), src.raw("holidays")
    assert {row.forecast for row in demand.forecast_demand(few, weather, holidays).collect()} == {0.0}
    assert demand.forecast_demand(trips.limit(0), weather, holidays).collect() == []
    assert demand.forecast_demand(trips, weather.limit(0), holidays.limit(0)).count() == 91
