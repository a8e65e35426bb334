"""The demand forecast averages over the weeks that a feed has, not over more."""

from collections import Counter, defaultdict
from datetime import timedelta

from tripforge.plans.network import zone_demand_forecast
from tripforge.plans.silver import clean_trips
from tripforge.sources.feeds import FEEDS


def test_forecast_divides_by_the_weeks_of_history(spark, sf0001):
    feed = FEEDS["fhv"]
    trips = clean_trips(spark, sf0001, "fhv").select(feed.pickup, "ingestion_at").collect()
    days = [pickup.date() for pickup, loaded in trips if pickup is not None and pickup.date() <= loaded.date()]
    target = max(days) + timedelta(days=1)
    history = (target - min(days)).days // 7
    same_weekday = Counter((target - day).days % 7 == 0 for day in days)[True]
    totals = defaultdict(float)
    for row in zone_demand_forecast(spark, sf0001, weeks=1000).where("feed = 'fhv'").collect():
        totals[row["weeks_observed"]] += row["predicted_trips"] * row["weeks_observed"]
    assert set(totals) == {history}
    assert round(totals[history]) == same_weekday
