"""Daily weather without gaps: a missing measure comes from the nearest airport that has it.

Spark groups the weather by day; a group holds at most one row per airport and is filled with a few
array operations. Airports and their positions go along with the function: codes have three letters,
so there are never more than 17,576 of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.plans.weather import WEATHER_SILVER_SQL, clean_weather
from runway.sources import tables as T

FILLED_SCHEMA = "airport_id string, time date, " + ", ".join(f"{m} double" for m in T.WEATHER_MEASURES) + ", filled_count int"


def nearness(latitude: float, longitude: float, latitudes: np.ndarray, longitudes: np.ndarray) -> np.ndarray:
    """Haversine of the angle to each other point; it grows with the great-circle distance."""
    return (np.sin((latitudes - latitude) / 2) ** 2
            + np.cos(latitude) * np.cos(latitudes) * np.sin((longitudes - longitude) / 2) ** 2)


class GapFiller:
    """Fills one day's weather for a fixed list of airports, sorted by code."""

    def __init__(self, airports: list[str], positions: list[tuple[str, float, float]]):
        self.airports = airports
        index = {code: i for i, code in enumerate(airports)}
        # Positions of one airport stand together, so the closest of them is a minimum over a slice.
        placed = sorted({(index[code], lat, lon) for code, lat, lon in positions if code in index})
        self.owners = np.array([i for i, _, _ in placed], dtype=int)
        self.latitudes = np.radians([lat for _, lat, _ in placed])
        self.longitudes = np.radians([lon for _, _, lon in placed])
        self.placed, self.starts = np.unique(self.owners, return_index=True)

    def distances(self, airport: int) -> np.ndarray:
        """How far every airport is from one of them; infinite for itself and for those without a position."""
        out = np.full(len(self.airports), np.inf)
        for at in np.flatnonzero(self.owners == airport):
            far = nearness(self.latitudes[at], self.longitudes[at], self.latitudes, self.longitudes)
            out[self.placed] = np.minimum(out[self.placed], np.minimum.reduceat(far, self.starts))
        out[airport] = np.inf
        return out

    def fill(self, day: pd.DataFrame) -> pd.DataFrame:
        known = day.set_index("airport_id")[T.WEATHER_MEASURES].reindex(self.airports).to_numpy(dtype=float)
        present = ~np.isnan(known)
        values, filled = known.copy(), np.zeros(len(self.airports), dtype=int)
        for airport in np.flatnonzero(~present.all(axis=1)):
            far = self.distances(airport)
            for measure in np.flatnonzero(~present[airport]):
                reach = np.where(present[:, measure], far, np.inf)
                # Of equally near airports, the first in code order is taken.
                nearest = int(reach.argmin())
                if np.isfinite(reach[nearest]):
                    values[airport, measure] = known[nearest, measure]
                    filled[airport] += 1
        out = pd.DataFrame(values, columns=T.WEATHER_MEASURES).astype(object).where(~np.isnan(values), None)
        out.insert(0, "airport_id", self.airports)
        out.insert(1, "time", day["time"].iloc[0])
        return out.assign(filled_count=filled)


def fill_weather_gaps(weather: DataFrame, airports: DataFrame) -> DataFrame:
    """A row for every airport and every day of the weather, each measure filled on its own.

    Values that exist stay; only values measured at an airport are passed on. An airport of unknown
    position keeps its gaps. ``filled_count`` tells how many measures came from elsewhere.
    """
    codes = weather.select(F.col("airport_id").alias("iata_code")).distinct()
    places = airports.select("iata_code", "latitude", "longitude").na.drop("any").distinct()
    listed = codes.join(places, "iata_code", "left").collect()
    filler = GapFiller(sorted({r.iata_code for r in listed}), [tuple(r) for r in listed if r.latitude is not None])
    return clean_weather(weather).groupBy("time").applyInPandas(lambda day: filler.fill(day), FILLED_SCHEMA)


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_weather_gaps(T.weather_daily(spark, data_dir), T.airport_list(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

def weather_gap_sql() -> str:
    """Each measure from the closest airport that has it on the day, by joining all of them."""
    def filled(m: str) -> str:
        return f"""{m}_near AS (
    SELECT g.airport_id, g.time, arg_min(o.{m}, struct_pack(d := n.d, other := n.other)) AS v
    FROM grid g JOIN near n ON n.airport_id = g.airport_id JOIN wx o ON o.airport_id = n.other AND o.time = g.time
    WHERE g.{m} IS NULL AND o.{m} IS NOT NULL GROUP BY g.airport_id, g.time)"""

    measures = T.WEATHER_MEASURES
    return f"""WITH wx AS ({WEATHER_SILVER_SQL}),
grid AS (
    SELECT a.airport_id, t.time, {", ".join(measures)}
    FROM (SELECT DISTINCT airport_id FROM wx) a CROSS JOIN (SELECT DISTINCT time FROM wx) t
    LEFT JOIN wx ON wx.airport_id = a.airport_id AND wx.time = t.time),
place AS (
    SELECT DISTINCT iata_code, radians(latitude) AS lat, radians(longitude) AS lon FROM airport_list
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND iata_code IN (SELECT airport_id FROM wx)),
near AS (
    SELECT a.iata_code AS airport_id, b.iata_code AS other,
           min(power(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * power(sin((b.lon - a.lon) / 2), 2)) AS d
    FROM place a JOIN place b ON a.iata_code <> b.iata_code GROUP BY a.iata_code, b.iata_code),
{", ".join(filled(m) for m in measures)}
SELECT g.airport_id, g.time, {", ".join(f"coalesce(g.{m}, {m}_near.v) AS {m}" for m in measures)},
       CAST({" + ".join(f"(g.{m} IS NULL AND {m}_near.v IS NOT NULL)::INTEGER" for m in measures)} AS INTEGER) AS filled_count
FROM grid g {" ".join(f"LEFT JOIN {m}_near ON {m}_near.airport_id = g.airport_id AND {m}_near.time = g.time" for m in measures)}"""


WEATHER_GAP_FILL_SQL = weather_gap_sql()
