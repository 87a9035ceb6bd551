"""Human annotations: consensus labels and model accuracy against them.

Each annotator's latest submission per image is their answer; 'unsure' or a
missing label is no vote. The consensus is the species with the most votes,
or nothing when species tie. Model accuracy reports join the event archive to
the per-image consensus and normalise event labels only on the joined rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trapscore.functions.columns import model_norm, prob_or_zero, utc_day
from trapscore.functions.labels import species_norm
from trapscore.operators.records import distinct_records

UNSURE = "unsure"


def latest_votes(annotations: DataFrame) -> DataFrame:
    """(UUID, annotator_id, annotator_role, species) of each annotator's latest answer; species null = no vote."""
    latest = (annotations.groupBy(F.upper("UUID").alias("UUID"), "annotator_id")
                         .agg(F.max_by(F.struct("label", "annotator_role"),
                                       F.struct("annotated_at", "annotation_id")).alias("_l")))
    species = species_norm(F.col("_l.label"))
    return latest.select("UUID", "annotator_id", F.col("_l.annotator_role").alias("annotator_role"),
                         F.when(species != UNSURE, species).alias("species"))


def annotation_consensus(annotations: DataFrame) -> DataFrame:
    votes = latest_votes(annotations).filter(F.col("species").isNotNull())
    per_species = (votes.groupBy("UUID", "species")
                        .agg(F.count(F.lit(1)).alias("n"),
                             F.count_if(F.col("annotator_role") == "expert").alias("experts")))
    img = Window.partitionBy("UUID")
    ranked = (per_species.withColumn("_max", F.max("n").over(img))
                         .withColumn("_at_max", F.sum(F.when(F.col("n") == F.col("_max"), 1).otherwise(0)).over(img)))
    return (ranked.groupBy("UUID")
                  .agg(F.sum("n").alias("votes"), F.sum("experts").alias("expert_votes"),
                       F.max_by(F.when(F.col("_at_max") == 1, F.col("species")), "n").alias("consensus"),
                       F.max("n").alias("_top"))
                  .select("UUID", "votes", "consensus",
                          F.when(F.col("consensus").isNotNull(), F.col("_top") / F.col("votes")).alias("agreement"),
                          "expert_votes"))


def annotator_agreement(annotations: DataFrame) -> DataFrame:
    votes = latest_votes(annotations).filter(F.col("species").isNotNull())
    cons = (annotation_consensus(annotations)
            .filter(F.col("consensus").isNotNull() & (F.col("votes") >= 2))
            .select("UUID", "consensus"))
    role = (annotations.groupBy("annotator_id")
                       .agg(F.max_by("annotator_role", F.struct("annotated_at", "annotation_id"))
                            .alias("annotator_role")))
    per = (votes.join(cons, "UUID")
                .groupBy("annotator_id")
                .agg(F.count(F.lit(1)).alias("images"),
                     F.count_if(F.col("species") == F.col("consensus")).alias("agreed")))
    return (per.join(role, "annotator_id")
               .select("annotator_id", "annotator_role", "images", "agreed",
                       (F.col("agreed") / F.col("images")).alias("agreement")))


def labelled_events(events: DataFrame, annotations: DataFrame) -> DataFrame:
    """Events whose image has a consensus: model, day, probability, truth, predicted, correct."""
    recs = distinct_records(events.filter(F.col("UUID").isNotNull()),
                            ["UUID", "model_id", "record_ts", "label", "probability"])
    cons = (annotation_consensus(annotations).filter(F.col("consensus").isNotNull())
            .select(F.col("UUID").alias("_img"), "consensus"))
    j = recs.join(cons, F.upper(recs["UUID"]) == cons["_img"])
    predicted = species_norm("label")
    return j.select(model_norm().alias("model"), utc_day().alias("day"), "probability",
                    F.col("consensus").alias("truth"), predicted.alias("predicted"),
                    F.coalesce(predicted == F.col("consensus"), F.lit(False)).alias("correct"))


def annotation_coverage(events: DataFrame, annotations: DataFrame) -> DataFrame:
    recs = distinct_records(events, ["UUID", "model_id", "record_ts"])
    cons = (annotation_consensus(annotations).filter(F.col("consensus").isNotNull())
            .select(F.col("UUID").alias("_img"), F.lit(True).alias("_covered")))
    j = recs.join(cons, F.upper(recs["UUID"]) == cons["_img"], "left")
    return (j.groupBy(model_norm().alias("model"), utc_day().alias("day"))
             .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("_covered")).alias("covered"))
             .withColumn("share", F.col("covered") / F.col("events")))


def accuracy_by_model(events: DataFrame, annotations: DataFrame) -> DataFrame:
    le = labelled_events(events, annotations)
    p = prob_or_zero()
    ok = ~F.isnan(p)
    return (le.groupBy("model", "day")
              .agg(F.count(F.lit(1)).alias("labelled"), F.count_if("correct").alias("correct"),
                   F.avg(F.when(F.col("correct") & ok, p)).alias("mean_p_correct"),
                   F.avg(F.when(~F.col("correct") & ok, p)).alias("mean_p_wrong"))
              .withColumn("accuracy", F.col("correct") / F.col("labelled"))
              .select("model", "day", "labelled", "correct", "accuracy", "mean_p_correct", "mean_p_wrong"))


def confusion_matrix(events: DataFrame, annotations: DataFrame) -> DataFrame:
    le = labelled_events(events, annotations)
    return le.groupBy("model", "truth", "predicted").agg(F.count(F.lit(1)).alias("events"))


def calibration_curve(events: DataFrame, annotations: DataFrame, bins: int = 10) -> DataFrame:
    le = labelled_events(events, annotations).filter((F.col("probability") >= 0) & (F.col("probability") <= 1))
    b = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    return (le.groupBy("model", b.alias("bin"))
              .agg(F.count(F.lit(1)).alias("n"), F.avg("probability").alias("mean_probability"),
                   F.count_if("correct").alias("_c"))
              .withColumn("accuracy", F.col("_c") / F.col("n"))
              .withColumn("gap", F.col("mean_probability") - F.col("accuracy"))
              .select("model", "bin", "n", "mean_probability", "accuracy", "gap"))


def alert_threshold_tuning(events: DataFrame, annotations: DataFrame, steps: int = 20) -> DataFrame:
    """Per model, the grid threshold with the best F1 for flagging wrong predictions."""
    from trapscore.operators.alerts import is_alert
    from trapscore.operators.models import threshold_grid
    grid = threshold_grid(steps)
    le = labelled_events(events, annotations)
    wrong = ~F.col("correct")
    aggs = [F.count(F.lit(1)).alias("labelled"), F.count_if(wrong).alias("wrong")]
    for i, t in enumerate(grid):
        a = is_alert(t)
        aggs += [F.count_if(a).alias(f"_a{i}"), F.count_if(a & wrong).alias(f"_t{i}")]
    wide = le.groupBy("model").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"_a{i}").alias("alerts"),
                              F.col(f"_t{i}").alias("true_alerts")) for i, t in enumerate(grid)])
    long = wide.select("model", "labelled", "wrong", F.inline(rows))
    precision = F.when(F.col("alerts") > 0, F.col("true_alerts") / F.col("alerts")).otherwise(0.0)
    recall = F.when(F.col("wrong") > 0, F.col("true_alerts") / F.col("wrong")).otherwise(0.0)
    scored = long.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    scored = scored.withColumn("f1", f1)
    best = F.row_number().over(Window.partitionBy("model").orderBy(F.desc("f1"), "threshold"))
    return (scored.withColumn("_r", best).filter(F.col("_r") == 1)
                  .select("model", "threshold", "precision", "recall", "f1", "labelled", "wrong"))


# DuckDB statements of the annotation reports (tables as views by name).
_VOTES_SQL = """
WITH latest AS (
  SELECT upper(UUID) AS img, annotator_id, max(struct_pack(t := annotated_at, i := annotation_id)) AS _k
  FROM image_annotations GROUP BY 1, 2),
last_rows AS (
  SELECT upper(a.UUID) AS img, a.annotator_id, a.label, a.annotator_role AS role
  FROM image_annotations a
  JOIN latest l ON upper(a.UUID) = l.img AND a.annotator_id = l.annotator_id
   AND a.annotated_at = l._k.t AND a.annotation_id = l._k.i),
votes AS (
  SELECT img, annotator_id, role, regexp_replace(lower(trim(nfc_normalize(label))), ' ', '_', 'g') AS species
  FROM last_rows),
v AS (SELECT * FROM votes WHERE species IS NOT NULL AND species <> 'unsure'),
per AS (SELECT img, species, count(*) AS n, count(*) FILTER (WHERE role = 'expert') AS experts FROM v GROUP BY 1, 2),
tops AS (SELECT img, sum(n) AS votes, sum(experts) AS expert_votes, max(n) AS top FROM per GROUP BY 1),
rk AS (SELECT img, species, n, max(n) OVER (PARTITION BY img) AS top_n FROM per),
win AS (SELECT img, CASE WHEN count(*) = 1 THEN min(species) END AS consensus FROM rk WHERE n = top_n GROUP BY img),
cons AS (SELECT t.img, t.votes, t.expert_votes, t.top, w.consensus FROM tops t JOIN win w ON w.img = t.img)
"""

ANNOTATION_CONSENSUS_SQL = _VOTES_SQL + """
SELECT img AS UUID, votes, consensus, CASE WHEN consensus IS NOT NULL THEN top / votes END AS agreement,
       expert_votes
FROM cons
"""

_LABELLED_SQL = _VOTES_SQL + """
, ev AS (SELECT DISTINCT source_topic, source_partition, source_offset, UUID, model_id, record_ts, label, probability
         FROM score_events WHERE UUID IS NOT NULL),
le AS (SELECT lower(trim(ev.model_id)) AS model, CAST(make_timestamp(epoch_us(ev.record_ts)) AS DATE) AS day,
              ev.probability, c.consensus AS truth,
              regexp_replace(lower(trim(nfc_normalize(ev.label))), ' ', '_', 'g') AS predicted
       FROM ev JOIN cons c ON upper(ev.UUID) = c.img WHERE c.consensus IS NOT NULL),
lc AS (SELECT *, coalesce(predicted = truth, false) AS correct FROM le)
"""

ACCURACY_BY_MODEL_SQL = _LABELLED_SQL + """
SELECT model, day, count(*) AS labelled, count(*) FILTER (WHERE correct) AS correct,
       count(*) FILTER (WHERE correct) / count(*) AS accuracy,
       avg(coalesce(probability, 0.0)) FILTER (WHERE correct AND NOT isnan(coalesce(probability, 0.0))) AS mean_p_correct,
       avg(coalesce(probability, 0.0)) FILTER (WHERE NOT correct AND NOT isnan(coalesce(probability, 0.0))) AS mean_p_wrong
FROM lc GROUP BY 1, 2
"""

CONFUSION_MATRIX_SQL = _LABELLED_SQL + """
SELECT model, truth, predicted, count(*) AS events FROM lc GROUP BY 1, 2, 3
"""

CALIBRATION_CURVE_SQL = _LABELLED_SQL + """
, b AS (SELECT *, CAST(least(floor(probability * 10), 9) AS INTEGER) AS bin FROM lc
        WHERE probability >= 0 AND probability <= 1)
SELECT model, bin, count(*) AS n, avg(probability) AS mean_probability,
       count(*) FILTER (WHERE correct) / count(*) AS accuracy,
       avg(probability) - count(*) FILTER (WHERE correct) / count(*) AS gap
FROM b GROUP BY 1, 2
"""

ANNOTATION_COVERAGE_SQL = _VOTES_SQL + """
, ev AS (SELECT DISTINCT source_topic, source_partition, source_offset, UUID, model_id, record_ts FROM score_events)
SELECT lower(trim(ev.model_id)) AS model, CAST(make_timestamp(epoch_us(ev.record_ts)) AS DATE) AS day,
       count(*) AS events, count(c.img) AS covered, count(c.img) / count(*) AS share
FROM ev LEFT JOIN (SELECT img FROM cons WHERE consensus IS NOT NULL) c ON upper(ev.UUID) = c.img
GROUP BY 1, 2
"""

ANNOTATOR_AGREEMENT_SQL = _VOTES_SQL + """
, good AS (SELECT img, consensus FROM cons WHERE consensus IS NOT NULL AND votes >= 2),
role AS (SELECT annotator_id, arg_max(annotator_role, struct_pack(t := annotated_at, i := annotation_id)) AS annotator_role
         FROM image_annotations GROUP BY 1)
SELECT v.annotator_id, r.annotator_role, count(*) AS images, count(*) FILTER (WHERE v.species = g.consensus) AS agreed,
       count(*) FILTER (WHERE v.species = g.consensus) / count(*) AS agreement
FROM v JOIN good g ON v.img = g.img JOIN role r ON r.annotator_id = v.annotator_id
GROUP BY 1, 2
"""

ALERT_THRESHOLD_TUNING_SQL = _LABELLED_SQL + """
, t AS (SELECT k / 20.0 AS threshold FROM range(1, 20) AS g(k)),
m AS (SELECT model, threshold, count(*) AS labelled, count(*) FILTER (WHERE NOT correct) AS wrong,
             count(*) FILTER (WHERE coalesce(probability, 0.0) < threshold) AS alerts,
             count(*) FILTER (WHERE coalesce(probability, 0.0) < threshold AND NOT correct) AS true_alerts
      FROM lc, t GROUP BY 1, 2),
s AS (SELECT *, CASE WHEN alerts > 0 THEN true_alerts / alerts ELSE 0.0 END AS precision,
             CASE WHEN wrong > 0 THEN true_alerts / wrong ELSE 0.0 END AS recall FROM m),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
      FROM s),
b AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold) AS k FROM f)
SELECT model, threshold, precision, recall, f1, labelled, wrong FROM b WHERE k = 1
"""
