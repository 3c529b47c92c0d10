"""Place and population dimensions. Both grow with the number of organizations, so Spark picks the join strategy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_territories(places_df: DataFrame) -> DataFrame:
    """Return the province and region of each organization in the places table."""
    return places_df.select(
        F.col("place_id").alias("organization_id"),
        "province_id",
        "autonomous_region_id",
    )


def get_population(populations_df: DataFrame, year_col: str) -> DataFrame:
    """Return each organization's population by year, omitting years without a value."""
    return populations_df.filter(F.col("population").isNotNull()).select(
        F.col("place_id").alias("organization_id"),
        F.col("census_year").alias(year_col),
        "population",
    )


def get_population_with_fallback(populations_df: DataFrame) -> DataFrame:
    """Return the population for each ``file_year``, falling back to the previous year's if it is missing.

    Budgets are planned before that year's census is published. ``population_year`` is the year used.
    """
    year = F.col("population_year")
    return (
        get_population(populations_df, "population_year")
        .withColumn("file_year", F.explode(F.array(year, F.try_add(year, F.lit(1)))))
        .groupBy("organization_id", "file_year")
        .agg(
            F.max_by("population", year).alias("population"),
            F.max(year).alias("population_year"),
        )
    )
