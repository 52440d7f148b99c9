"""Model a numeric target as a global mean adjusted by one effect per categorical factor.

A factor such as the task may have billions of levels, too many for a coefficient vector. Each factor's
effects are therefore stored as a table: fitting is one aggregation per factor, and prediction is a join.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, struct

from sliceworks import folders
from sliceworks.workspace import materialize, safe_overwrite_writer


class Factor(NamedTuple):
    """The columns that define a factor's levels, and the regularization strength for its effects.

    ``prior`` is a pseudo-count that shrinks toward no effect, measured in rows or, for a rate model, in events.
    """

    columns: Sequence[str]
    prior: float


@dataclass(frozen=True)
class EffectsModel:
    """A persisted model. Effects are multiplicative if ``rates`` is true, and additive otherwise."""

    path: str
    rates: bool
    mean: float
    factors: Sequence[Sequence[str]]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EffectsModel:
        """Load the model that :func:`fit_effects` saved at ``path``."""
        metadata_json = folders.read_text_file(spark, f"{path}/model.json")
        if not metadata_json:
            raise FileNotFoundError(f"no model is stored at {path}")
        return cls(**{**json.loads(metadata_json), "path": path})

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an ``estimate`` column. Null is treated as a regular level, and unseen levels have no effect."""
        scored = df.withColumn("estimate", lit(self.mean))
        adjusted_estimate = expr(
            "estimate * effect" if self.rates else "estimate + effect"
        )
        for columns in self.factors:
            scored = scored.withColumn("level", struct(*columns))
            schema = f"{scored.select('level').schema.toDDL()}, effect double"
            effects = df.sparkSession.read.schema(schema).parquet(
                self.effects_path(columns)
            )
            scored = scored.join(effects, "level", "left").withColumn(
                "estimate", coalesce(adjusted_estimate, "estimate")
            )
            scored = scored.drop("level", "effect")
        return scored

    def effects_path(self, columns: Sequence[str]) -> str:
        """Return the path of a factor's table of ``level`` and ``effect``."""
        return f"{self.path}/{'-'.join(columns)}"


def fit_effects(
    df: DataFrame,
    target_col: str,
    factors: Sequence[Factor],
    path: str,
    rates: bool = False,
) -> None:
    """Fit and save a model. Each factor is fitted to the residuals of the previous ones, so list coarse ones first."""
    spark = df.sparkSession
    feature_columns = dict.fromkeys(
        name for factor in factors for name in factor.columns
    )
    training_df = materialize(
        df.select(*feature_columns, col(target_col).cast("double").alias("target"))
    )
    model = EffectsModel(
        path, rates, training_df.agg(avg("target")).first()[0] or 0.0, []
    )
    # Clear the metadata now and write it last, so a partially fitted model cannot be loaded.
    folders.write_text_file(spark, f"{path}/model.json")
    observed = F.sum("target")
    expected = F.sum("estimate")
    for columns, prior in factors:
        effect = (
            (observed + prior) / (expected + prior)
            if rates
            else (observed - expected) / (count("*") + prior)
        )
        by_level = model.predict(training_df).groupBy(struct(*columns).alias("level"))
        effects = by_level.agg(effect.alias("effect"))
        effects_path = model.effects_path(columns)
        safe_overwrite_writer(effects, effects_path).parquet(effects_path)
        model = replace(model, factors=[*model.factors, list(columns)])
    folders.write_text_file(spark, f"{path}/model.json", json.dumps(asdict(model)))
