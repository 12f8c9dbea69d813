"""Cluster order destinations into geographic delivery zones."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit

from orderloom.models.geography import geocode_zip_prefixes
from orderloom.reports.bridges import orders_with_customer
from orderloom.session import run_concurrently, materialize_with_metrics
from orderloom.warehouse import Source, open_models

_SEEDS = (1, 2, 3)


def delivery_zones(spark: SparkSession, source: Source, zones: int = 8) -> DataFrame:
    """Return the delivery zone and zone centroid for each geocoded zip prefix with orders.

    Runs k-means on the prefixes' coordinates, weighted by order count. Fits one model per seed
    and selects the one with the lowest training cost.
    """
    models = open_models(spark, source)
    order_counts = (
        orders_with_customer(models, "customer_zip_code_prefix")
        .groupBy(col("customer_zip_code_prefix").alias("zip_code_prefix"))
        .agg(count("*").alias("order_count"))
    )
    geocoded = order_counts.join(
        geocode_zip_prefixes(models.table("raw_geolocation")), "zip_code_prefix"
    )
    features = array_to_vector(array("lat", "lng")).alias("features")
    places, metrics = materialize_with_metrics(
        geocoded.select(*order_counts.columns, features), places="count(*)"
    )

    if metrics["places"]:
        fitted_models = run_concurrently(
            spark, partial(_fit_kmeans, places, zones), _SEEDS, len(_SEEDS)
        )
        best_model = min(fitted_models, key=lambda model: model.summary.trainingCost)
        predictions = best_model.transform(places)
        centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    else:
        predictions = places.withColumn("prediction", lit(0))
        centroids = [[0.0, 0.0]]
    centroid = lit(centroids)[col("prediction")]
    return predictions.select(
        *order_counts.columns,
        (col("prediction") + 1).alias("zone"),
        centroid[0].alias("centre_lat"),
        centroid[1].alias("centre_lng"),
    )


def _fit_kmeans(places: DataFrame, zones: int, seed: int) -> KMeansModel:
    kmeans = KMeans(k=zones, weightCol="order_count", seed=seed, maxIter=200, tol=1e-3)
    model = kmeans.fit(places)
    if len(model.clusterCenters()) == zones:
        return model
    # Outliers can dominate sampling in a short k-means|| initialisation, so retry with one step per zone.
    return kmeans.setInitSteps(zones).fit(places)
