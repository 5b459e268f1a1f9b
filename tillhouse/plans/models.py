"""Publishing of model predictions together with their evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.sources.layers import Overwrite
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)


def publish_predictions(
    lakehouse: Lakehouse,
    name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write predictions to `name` and their metrics row to `name_quality`; log the metrics, return the predictions."""
    layer = lakehouse.layer("models")
    predictions = materialize(predictions)
    layer.commit(
        {
            name: Overwrite(predictions),
            f"{name}_quality": Overwrite(evaluate(predictions)),
        }
    )
    log.info(
        "Quality of %s on the held-out days: %s",
        name,
        layer.read(f"{name}_quality").first().asDict(),
    )
    return layer.read(name)
