"""Athletes' threshold settings by sport."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.jobs import job
from chainring.sources.tables import read_table

# Sports to resolve settings for in each profile.
SPORTS = ("Ride", "Run", "Swim", "Other")


def get_settings_by_sport(profiles_df: DataFrame) -> DataFrame:
    """Return one row per athlete and sport with the last setting that matches the sport exactly, or nulls if none."""

    def get_index_if_sport_matches(setting: Column, index: Column) -> Column:
        return F.when(F.array_contains(setting["types"], F.col("sport")), index)

    matched_setting = F.get("sport_settings", "setting_no")
    return (
        profiles_df.withColumn("sport", F.explode(F.lit(list(SPORTS))))
        .withColumn(
            "setting_no",
            F.array_max(F.transform("sport_settings", get_index_if_sport_matches)),
        )
        .select(
            "athlete_id",
            "sport",
            "setting_no",
            matched_setting["ftp"].alias("ftp"),
            matched_setting["lthr"].alias("lthr"),
        )
    )


@job
def sport_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each athlete's settings for riding, running, swimming and other sports."""
    return get_settings_by_sport(read_table(spark, data_dir, "athlete_profiles"))
