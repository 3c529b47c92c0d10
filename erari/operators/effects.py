"""Additive models over categorical factors, fitted by aggregation.

The model is a table with one effect per factor and level, and scoring is a join. Unlike a
coefficient vector, it scales to millions of providers or organizations.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.functions.numbers import zero_if_null
from erari.operators.reshape import union_all
from erari.workspace import materialize

# The columns whose combined values define a level; empty for the intercept.
Factor = Sequence[str]


def fit_effects(
    df: DataFrame, factors: Sequence[Factor], effect_agg: Callable[[Column], Column]
) -> DataFrame:
    """Fit factors sequentially, each on the residuals of the previous ones.

    ``effect_agg`` takes the current score and aggregates a level's rows into the effect to add to it.
    """
    scored_df = df.withColumn("score", F.lit(0.0))
    factor_effects = []
    for factor in factors:
        effects = scored_df.groupBy(*factor).agg(
            effect_agg(F.col("score")).alias("effect")
        )
        factor_effects.append(
            materialize(
                effects.select(
                    _factor_name(factor).alias("factor"),
                    _factor_level(factor).alias("level"),
                    "effect",
                )
            )
        )
        scored_df = _add_effect(scored_df, factor_effects[-1], factor)
    return union_all(factor_effects)


def with_score(df: DataFrame, model: DataFrame, factors: Sequence[Factor]) -> DataFrame:
    """Add ``score``, the sum of each row's effects. Unseen levels contribute zero."""
    scored_df = df.withColumn("score", F.lit(0.0))
    for factor in factors:
        scored_df = _add_effect(
            scored_df, model.filter(F.col("factor") == _factor_name(factor)), factor
        )
    return scored_df


def _factor_name(factor: Factor) -> Column:
    return F.lit(",".join(factor) or "intercept")


def _factor_level(factor: Factor) -> Column:
    return F.to_json(F.struct(*factor)) if factor else F.lit("{}")


def _add_effect(scored_df: DataFrame, effects: DataFrame, factor: Factor) -> DataFrame:
    if not factor:
        return scored_df.withColumn(
            "score",
            F.col("score") + zero_if_null(effects.agg(F.max("effect")).scalar()),
        )
    return (
        scored_df.withColumn("level", _factor_level(factor))
        .join(effects.select("level", "effect"), "level", "left")
        .withColumn("score", F.col("score") + zero_if_null("effect"))
        .drop("level", "effect")
    )
