"""True species and annotator confusion estimated jointly (Dawid-Skene EM).

Votes are each annotator's latest answer per image. Starting from the vote
shares, every iteration is a few joins and aggregations:

* M-step: class priors and, per annotator, the smoothed chance of answering
  species l when the true species is c, weighted by the current posteriors;
* E-step: per image and candidate class (a species someone voted on that
  image), log prior plus the log chances of the votes cast, normalised into
  posteriors.

Posteriors are checkpointed every iteration to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trapscore.operators.annotations import latest_votes

SMOOTHING = 0.01
ITERATIONS = 10


def label_noise_em(annotations: DataFrame, iterations: int = ITERATIONS,
                   smoothing: float = SMOOTHING) -> DataFrame:
    votes = (latest_votes(annotations).filter(F.col("species").isNotNull())
             .select(F.col("UUID").alias("i"), F.col("annotator_id").alias("a"), F.col("species").alias("l")))
    classes = votes.select(F.col("l").alias("c")).distinct()
    k = classes.count()
    per_image = votes.groupBy("i").agg(F.count(F.lit(1)).alias("n"))
    post = (votes.groupBy("i", F.col("l").alias("c")).agg(F.count(F.lit(1)).alias("m"))
                 .join(per_image, "i").select("i", "c", (F.col("m") / F.col("n")).alias("t")))
    # Candidate true classes of an image are the species voted on it; others keep posterior 0.
    image_classes = post.select("i", "c")
    total_items = per_image.count()
    for _ in range(iterations):
        prior = post.groupBy("c").agg(F.sum("t").alias("_pc"))
        prior = prior.select("c", F.log(F.col("_pc") / F.lit(total_items)).alias("log_prior"))
        counts = (votes.join(post, "i").groupBy("a", "c", "l").agg(F.sum("t").alias("cnt")))
        totals = counts.groupBy("a", "c").agg(F.sum("cnt").alias("tot"))
        pairs = votes.join(image_classes, "i")
        theta = (pairs.join(counts, ["a", "c", "l"], "left").join(totals, ["a", "c"], "left")
                      .select("i", "c",
                              F.log((F.coalesce("cnt", F.lit(0.0)) + smoothing)
                                    / (F.coalesce("tot", F.lit(0.0)) + smoothing * k)).alias("lt")))
        score = (theta.groupBy("i", "c").agg(F.sum("lt").alias("s"))
                      .join(prior, "c").withColumn("s", F.col("s") + F.col("log_prior")))
        w = Window.partitionBy("i")
        mx = F.max("s").over(w)
        post = (score.withColumn("_e", F.exp(F.col("s") - mx))
                     .withColumn("t", F.col("_e") / F.sum("_e").over(w))
                     .select("i", "c", "t")).checkpoint()
    best = F.max_by(F.struct("c", "t"), "t")
    return (post.groupBy("i").agg(best.alias("_b"))
                .join(per_image, "i")
                .select(F.col("i").alias("UUID"), F.col("_b.c").alias("species"),
                        F.col("_b.t").alias("posterior"), F.col("n").alias("votes")))
