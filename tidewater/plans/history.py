"""History of every monitored city: what was reported, and for how long it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

from tidewater.operators.keyed import pick_per_key
from tidewater.operators.sequences import with_neighbour
from tidewater.plans.cities import CITY_ELEMENTS_CTE, city_observations
from tidewater.session import checkpointed, new_run_dir
from tidewater.sinks.versioned import VersionedTable
from tidewater.sources.tables import Tables

HISTORY_SCHEMA = StructType([
    StructField("country", StringType()),
    StructField("city", StringType()),
    StructField("count", LongType()),
    StructField("parameters", ArrayType(StringType())),
    StructField("valid_from", TimestampType()),
    StructField("valid_to", TimestampType()),
])
_HOUR_MICROS = 3_600_000_000


def city_history(observations: DataFrame) -> DataFrame:
    """Periods in which a city's count and parameters stayed the same.

    A period begins with an observation that differs from the one before it,
    NULL equal to NULL, and lasts until the city's next period begins; the last
    one is open. Of several observations of a city at one instant only the one
    of the greatest request and position counts.
    """
    seen = pick_per_key(observations, ["country", "city", "fetched_at"], ["request_id", "pos"],
                        ["count", "parameters"], latest=True)
    # Kept, as the steps below read it more than once and it comes from parsed bodies.
    seen = checkpointed(seen.select(F.struct("country", "city").alias("place"), "fetched_at",
                                    F.struct("count", "parameters").alias("state")))
    hour = F.floor(F.unix_micros("fetched_at") / _HOUR_MICROS)
    compared = with_neighbour(seen, "place", "fetched_at", hour, F.col("state"), "before")
    starts = compared.where(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before.value"))).drop("before")
    periods = with_neighbour(starts, "place", "fetched_at", hour, F.col("fetched_at"), "after", following=True)
    return periods.select("place.*", "state.*", F.col("fetched_at").alias("valid_from"),
                          F.col("after.value").alias("valid_to"))


CITY_HISTORY_SQL = CITY_ELEMENTS_CTE + """
, seen AS (SELECT * FROM el WHERE city IS NOT NULL AND country IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY country, city, fetched_at ORDER BY request_id DESC, pos DESC) = 1),
compared AS (SELECT *, lag(fetched_at) OVER w AS before, lag(count) OVER w AS count_before,
                    lag(parameters) OVER w AS parameters_before
             FROM seen WINDOW w AS (PARTITION BY country, city ORDER BY fetched_at)),
starts AS (SELECT * FROM compared WHERE before IS NULL OR count IS DISTINCT FROM count_before
           OR parameters IS DISTINCT FROM parameters_before)
SELECT country, city, count, parameters, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY country, city ORDER BY fetched_at) AS valid_to
FROM starts
"""


def run_city_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history of all landed observations and return it."""
    table = VersionedTable(spark, new_run_dir(spark, "city_history"), HISTORY_SCHEMA)
    table.commit(city_history(city_observations(Tables(spark, tables_dir).city_responses)), 0)
    return table.read()
