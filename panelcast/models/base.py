"""What every fitted model offers: scoring, importances and persistence.

A fitted model is a Spark ML ``PipelineModel`` over the prepared panel's
feature columns that adds a ``pred`` column, plus the feature list and an
importance per feature. Linear models whose coefficients come from a solver
outside MLlib are stored as a ``SQLTransformer`` with the linear expression,
so that every model saves and loads with Spark ML's own persistence.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.names import quoted as quote

VECTOR = "features"
PRED = "pred"


def assembler(features: list[str], output: str = VECTOR) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error")


def linear_sql(intercept: float, coefficients: dict[str, float], output: str = PRED) -> SQLTransformer:
    """A transformer adding ``output = intercept + sum(coef * column)``."""
    terms = [f"CAST({float(intercept)!r} AS DOUBLE)"]
    terms += [f"CAST({float(v)!r} AS DOUBLE) * {quote(k)}" for k, v in coefficients.items()]
    return SQLTransformer(statement=f"SELECT *, ({' + '.join(terms)}) AS {quote(output)} FROM __THIS__")


@dataclass
class FittedModel:
    name: str
    features: list[str]
    pipeline: PipelineModel
    importance: dict[str, float] = field(default_factory=dict)
    info: dict = field(default_factory=dict)
    drop_columns: tuple[str, ...] = (VECTOR,)

    def predict(self, df: DataFrame) -> DataFrame:
        """``df`` with ``pred`` added (helper columns removed)."""
        out = self.pipeline.transform(df)
        extra = [c for c in out.columns if c in self.drop_columns and c not in df.columns]
        return out.drop(*extra)

    def importance_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(self.name, k, float(v)) for k, v in self.importance.items()]
        return spark.createDataFrame(rows, "model string, feature string, importance double")

    def save(self, path: str) -> None:
        """Save under ``path`` (replacing an earlier save there)."""
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        meta = {"name": self.name, "features": self.features, "importance": self.importance,
                "info": self.info, "drop_columns": list(self.drop_columns)}
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.mode("overwrite").text(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FittedModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        if meta.get("kind") == "Forest":
            from panelcast.models.forest import Forest

            return Forest.from_meta(meta, path)
        pipeline = PipelineModel.load(f"{path}/pipeline")
        return FittedModel(meta["name"], meta["features"], pipeline, meta["importance"], meta["info"],
                           tuple(meta.get("drop_columns", [VECTOR])))


def predictions(model: FittedModel, test: DataFrame, label: str = "ret_next") -> DataFrame:
    """``(model, id, date, ret_next, pred)`` for the test rows."""
    scored = model.predict(test)
    return scored.select(F.lit(model.name).alias("model"), "id", "date",
                         F.col(label).alias("ret_next"), F.col(PRED).cast("double").alias("pred"))
