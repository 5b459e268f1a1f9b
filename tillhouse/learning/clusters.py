"""Customer groups learned from the RFM metrics, as an alternative to the fixed segment rules."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.sources.scratch import materialize

METRICS = ("recency_days", "frequency", "monetary")
CUSTOMERS_PER_TASK = 1_000_000
MIN_TASKS = 4


def rfm_clusters(metrics: DataFrame, clusters: int = 5, seed: int = 0) -> DataFrame:
    """Group dated customers by k-means on their standardised log metrics; `cluster_id` 1 spends the least."""
    customers = materialize(
        metrics.filter(isnotnull("recency_days")).select("customer_id", *METRICS)
    )
    moments = (struct(avg(log1p(name)), stddev_pop(log1p(name))) for name in METRICS)
    count, *scales = customers.agg(F.count("*"), *moments).first()
    if count == 0:
        return customers.withColumn("cluster_id", lit(1).cast("long"))

    # The last decimals of the moments depend on row order, and must not reach the seeded start.
    point = [
        (
            (log1p(name) - round(mean, 9)) / round(spread, 9)
            if round(spread, 9)
            else lit(0.0)
        )
        for name, (mean, spread) in zip(METRICS, scales)
    ]
    # The start also depends on the partitioning, which is therefore derived from the data and not the cluster.
    tasks = max(MIN_TASKS, math.ceil(count / CUSTOMERS_PER_TASK))
    arranged = customers.repartition(tasks, "customer_id").sortWithinPartitions(
        "customer_id"
    )
    points = arranged.select(array_to_vector(array(*point)).alias("features"))
    model = KMeans(k=clusters, seed=seed, maxIter=50, tol=5e-3).fit(points)

    centres = sorted(
        (centre.round(9).tolist() for centre in model.clusterCenters()),
        key=lambda centre: centre[::-1],
    )
    distances = array(
        *(
            sum((value - mean) ** 2 for value, mean in zip(point, centre))
            for centre in centres
        )
    )
    return customers.withColumn(
        "cluster_id", array_position(distances, array_min(distances))
    )
