"""Route prediction requests: filling in athlete defaults and building model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.functions.columns import all_of, array_of, is_true
from chainring.jobs import job
from chainring.models.features import DURATION_FEATURES
from chainring.operators.skew import join_spread
from chainring.plans.athletes.wellness import current_fitness
from chainring.plans.routes.geometry import (
    DIRECTED_ROUTE_KEY,
    describe_prefixes,
    read_routes,
    parse_route_points,
    with_step_geometry,
)
from chainring.session import run_concurrently
from chainring.sources.tables import read_table
from chainring.workspace import checkpoint

DEFAULT_HOUR = 10
DEFAULT_TEMPERATURE = 20

# Inclusive (min, max) bounds for each numeric request field.
SCENARIO_LIMITS = {
    "hour_of_day": (0, 23),
    "avg_temperature": (-20, 50),
    "watts": (0, 1000),
    "kilos": (1, 200),
    "atl": (0, 200),
    "ctl": (0, 200),
}


def build_scenarios(requests: DataFrame, fitness: DataFrame) -> DataFrame:
    """Build one scenario per request, filling nulls with defaults and adding ``watt_kg`` and an ``is_valid`` flag."""
    athlete_defaults = F.col("usual")
    defaults = {
        "reversed": F.lit(False),
        "hour_of_day": F.lit(DEFAULT_HOUR),
        "avg_temperature": F.lit(DEFAULT_TEMPERATURE),
        "watts": athlete_defaults["ftp"],
        "kilos": athlete_defaults["weight_kg"],
        "atl": athlete_defaults["atl"],
        "ctl": athlete_defaults["ctl"],
    }
    unique_requests = requests.dropDuplicates(["request_id"])
    fitness = fitness.select(
        "athlete_id", F.struct("ftp", "weight_kg", "atl", "ctl").alias("usual")
    )
    filled_columns = [
        F.coalesce(name, default).alias(name) for name, default in defaults.items()
    ]
    with_fitness = join_spread(
        unique_requests, fitness, ["athlete_id"], "left", census=requests
    )
    scenarios = with_fitness.select(
        "request_id", "route_id", "athlete_id", *filled_columns
    )
    within_limits = all_of(
        F.col(name).between(low, high) for name, (low, high) in SCENARIO_LIMITS.items()
    )
    return scenarios.withColumns(
        {"watt_kg": F.try_divide("watts", "kilos"), "is_valid": is_true(within_limits)}
    )


def with_scenario(prefixes: DataFrame, **scenario: int) -> DataFrame:
    """Add one scenario's values as literal columns. Raises ``ValueError`` for a value outside ``SCENARIO_LIMITS``."""
    for name, (low, high) in SCENARIO_LIMITS.items():
        if not low <= scenario[name] <= high:
            raise ValueError(
                f"{name} must lie from {low} to {high}, not at {scenario[name]}."
            )
    scenario_rows = prefixes.withColumns(
        {name: F.lit(scenario[name]) for name in SCENARIO_LIMITS}
    )
    return scenario_rows.withColumn("watt_kg", F.try_divide("watts", "kilos"))


def build_nonzero_prefixes(route_files: DataFrame) -> DataFrame:
    """Build route prefixes in both directions, excluding those with zero length."""
    return describe_prefixes(
        with_step_geometry(parse_route_points(route_files), both_ways=True)
    ).filter(F.col("distance_meters") > 0)


def prepare_requests(
    requests: DataFrame, route_files: DataFrame, fitness: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the scenarios and the prefixes of the requested routes, computing each route's geometry only once.

    Both are checkpointed because they are counted and joined several times.
    """
    requested_routes = route_files.join(
        requests.select("route_id").distinct(), "route_id", "left_semi"
    )
    scenarios, prefixes = run_concurrently(
        requests.sparkSession,
        lambda: checkpoint(build_scenarios(requests, fitness)),
        lambda: checkpoint(build_nonzero_prefixes(requested_routes)),
    )
    return scenarios, prefixes


def with_features(df: DataFrame) -> DataFrame:
    """Add the duration model's ``features`` array, assembled from the prefix and scenario columns."""
    with_training_loads = df.withColumns(
        {"atl_start": F.col("atl"), "ctl_start": F.col("ctl")}
    )
    return with_training_loads.withColumn("features", array_of(DURATION_FEATURES))


def with_route_features(scenarios: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join valid scenarios to prefixes on route and direction, and add ``features``."""
    return with_features(
        join_spread(scenarios.filter("is_valid"), prefixes, DIRECTED_ROUTE_KEY)
    )


def load_prepared_requests(
    spark: SparkSession, data_dir: str, gpx_folder: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the route requests from ``data_dir`` and apply ``prepare_requests``."""
    requests = read_table(spark, data_dir, "route_requests")
    return prepare_requests(
        requests,
        read_routes(spark, data_dir, gpx_folder),
        current_fitness(spark, data_dir),
    )


@job
def request_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in each route request with the athlete's defaults and validate its values."""
    return build_scenarios(
        read_table(spark, data_dir, "route_requests"), current_fitness(spark, data_dir)
    )


@job
def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the duration model's input row for each prefix of every requested route."""
    feature_rows = with_route_features(*load_prepared_requests(spark, data_dir))
    return feature_rows.select("request_id", "quart", "athlete_id", "features")
