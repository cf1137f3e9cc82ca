"""Where a deployment keeps its outputs: one folder with a table per kind."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources import stores as io


@dataclass(frozen=True)
class Stores:
    root: str

    @property
    def metrics(self) -> str:
        return f"{self.root}/metrics"

    @property
    def curves(self) -> str:
        return f"{self.root}/net_value"

    @property
    def drawdowns(self) -> str:
        return f"{self.root}/drawdowns"

    @property
    def importance(self) -> str:
        return f"{self.root}/importance"

    @property
    def predictions(self) -> str:
        return f"{self.root}/predictions"

    @property
    def exports(self) -> str:
        return f"{self.root}/exports"

    def model_path(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def export_path(self, kind: str) -> str:
        return f"{self.exports}/{kind}/{uuid.uuid4().hex[:12]}"

    # Seeding from tables earlier runs delivered ---------------------------

    def seed_curves(self, spark: SparkSession, stored: DataFrame) -> None:
        """Start the curve store from delivered curves when it is empty."""
        if io.read_curves(spark, self.curves).limit(1).count() == 0:
            io.write_curves(io.curves_from_store(stored), self.curves)

    def seed_importance(self, spark: SparkSession, stored: DataFrame) -> None:
        if io.read_importance_store(spark, self.importance).limit(1).count() == 0:
            io.write_importance_store(stored.select("model", "feature", F.col("importance").cast("double")),
                                      self.importance)
