"""Clustering of cameras by species mix and confidence profile (Spark ML k-means).

Each camera (normalised id) is described by its event volume, the mean and
spread of its confidence, its alert rate and deleted share, and the share of
its events in each of the most common species and in all others. Features are standardised and
clustered with k-means; the model runs distributed over the per-camera rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapscore.functions.columns import device_norm, prob_or_zero, text_norm
from trapscore.functions.labels import species_norm
from trapscore.operators.alerts import is_alert
from trapscore.operators.records import distinct_records


def device_features(events: DataFrame, top_species: int = 10) -> DataFrame:
    recs = distinct_records(events.filter(F.col("device_id").isNotNull()),
                            ["device_id", "label", "probability", "image_decision"])
    p = prob_or_zero()
    base = (recs.groupBy(device_norm().alias("device"))
                .agg(F.count(F.lit(1)).alias("events"),
                     F.avg(F.when(~F.isnan(p), p)).alias("mean_probability"),
                     F.stddev_samp(F.when(~F.isnan(p), p)).alias("std_probability"),
                     F.avg(is_alert().cast("double")).alias("alert_rate"),
                     F.avg((text_norm("image_decision") == "deleted").cast("double")).alias("deleted_share")))
    raw = recs.groupBy(device_norm().alias("device"), "label").agg(F.count(F.lit(1)).alias("n"))
    species = (raw.withColumn("species", species_norm("label"))
                  .groupBy("device", "species").agg(F.sum("n").alias("n")))
    common = [r["species"] for r in species.filter(F.col("species").isNotNull())
              .groupBy("species").agg(F.sum("n").alias("t"))
              .orderBy(F.desc("t"), "species").limit(top_species).collect()]
    mix = species.groupBy("device").pivot("species", common).agg(F.sum("n"))
    mix = mix.select("device", *[F.coalesce(F.col(f"`{s}`"), F.lit(0)).alias(f"mix_{i}")
                                 for i, s in enumerate(common)])
    counted = sum((F.col(f"mix_{i}") for i in range(len(common))), F.lit(0))
    feats = base.join(mix, "device", "left").na.fill(0.0)
    shares = [(F.col(f"mix_{i}") / F.col("events")).alias(f"mix_{i}") for i in range(len(common))]
    shares.append(((F.col("events") - counted) / F.col("events")).alias("mix_other"))
    return feats.select("device", "events", "mean_probability", "std_probability", "alert_rate",
                        "deleted_share", *shares)


def device_clustering(events: DataFrame, devices: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    feats = device_features(events)
    cols = [c for c in feats.columns if c != "device"]
    feats = feats.withColumn("log_events", F.log1p("events"))
    inputs = ["log_events"] + [c for c in cols if c != "events"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(feats)
    out = model.transform(feats)
    sites = devices.select(device_norm().alias("device"), "site_id")
    return (out.join(sites, "device", "left")
               .select("device", "site_id", "cluster", "events", "mean_probability", "alert_rate",
                       "deleted_share"))
