"""Lakehouse storage layout and access to its layers."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillhouse.model.gold import StarSchema
from tillhouse.sources.layers import Layer

# Name of the invoice lines table in both the bronze and silver layers.
LINES = "lines"
LAYERS = (
    "bronze",
    "silver",
    "quarantine",
    "gold",
    "analytics",
    "dashboard",
    "summaries",
    "models",
)


class Lakehouse:
    """Provides access to the `LAYERS` stored under a single root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def layer(self, name: str) -> Layer:
        """Return the named layer at its latest commit."""
        return Layer(self.spark, f"{self.root}/{name}")

    def create_views(self) -> list[str]:
        """Register each table's current snapshot as a temp view, e.g. `gold_fact_sales`, and return the view names."""
        views = []
        for layer_name in LAYERS:
            layer = self.layer(layer_name)
            for table in layer:
                views.append(f"{layer_name}_{table}")
                layer.read(table).createOrReplaceTempView(views[-1])
        return views


def read_star_schema(gold: Layer) -> StarSchema:
    """Read the three gold tables from a single commit, or raise an error listing all missing tables."""
    gold.require(*StarSchema._fields)
    return StarSchema(*(gold.read(name) for name in StarSchema._fields))
