"""Reports over the decoded event archive and the registries.

Each function takes a session and the folder holding the tables and returns
the report as a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trapscore.functions.windows import tumbling_window as _tumbling_window
from trapscore.operators import activity, alerts, annotations, field_reports, lateness, models, registry
from trapscore.operators import sampling, scores, sketches, summaries, topic
from trapscore.operators.records import distinct_records
from trapscore.sources import (
    read_annotations, read_devices, read_experiments, read_score_events, read_score_records,
)


def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_score_events(spark, base)


# Alerts -----------------------------------------------------------------------

def low_confidence(spark: SparkSession, base: str, threshold: float = 0.3) -> DataFrame:
    """Archived records whose probability (missing = 0.0) is strictly below the threshold."""
    return alerts.low_confidence(_events(spark, base), threshold)


def exclude_decision(spark: SparkSession, base: str, threshold: float = 0.3,
                     decision: str = "Deleted") -> DataFrame:
    """Low-confidence records except those whose image decision equals the given one exactly."""
    return alerts.exclude_decision(_events(spark, base), threshold, decision)


def alerts_per_window(spark: SparkSession, base: str) -> DataFrame:
    """Events and alerts per group key and hourly window, with the alert share."""
    return models.alerts_per_window(_events(spark, base))


def alert_rate_by_model_day(spark: SparkSession, base: str) -> DataFrame:
    """Events, alerts, NaN events and alert rate per normalised model and UTC day."""
    return models.alert_rate_by_model_day(_events(spark, base))


def alert_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Cameras with at least five alerts in a ten-minute window, with first and last alert times."""
    return models.alert_bursts(_events(spark, base))


def first_alert_per_experiment(spark: SparkSession, base: str) -> DataFrame:
    """Each experiment's first alert (by record time) and its number of alerts."""
    return models.first_alert_per_experiment(_events(spark, base))


def threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Alert counts and shares per model at each threshold k/20."""
    return models.threshold_sweep(_events(spark, base))


def top_devices_by_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The ten cameras with most alerts on each UTC day."""
    return models.top_devices_by_alerts(_events(spark, base))


# Activity and models ------------------------------------------------------------

def device_activity_daily(spark: SparkSession, base: str) -> DataFrame:
    """Events, distinct images, mean confidence, deleted share and time range per camera and day."""
    return activity.device_activity_daily(_events(spark, base))


def decision_mix_by_device(spark: SparkSession, base: str) -> DataFrame:
    """Each camera's split of records between image decisions."""
    return activity.decision_mix_by_device(_events(spark, base))


def device_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Activity sessions per camera, split by quiet periods of ten minutes or more."""
    return activity.device_sessions(_events(spark, base))


def device_silence_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Stretches of more than six hours in which a camera sent nothing."""
    return activity.device_silence_gaps(_events(spark, base))


def anomaly_devices(spark: SparkSession, base: str) -> DataFrame:
    """Camera-days whose mean confidence is at least three deviations from the camera's other days."""
    return activity.anomaly_devices(_events(spark, base))


def label_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Daily species counts and shares per model, with label spellings unified."""
    return models.label_distribution(_events(spark, base))


def label_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Each normalised species with its events, raw spellings and models."""
    return models.label_vocabulary(_events(spark, base))


def model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Confidence statistics, NaN and out-of-range counts and alert rate per model."""
    return models.model_comparison(_events(spark, base))


def daily_mean_shift(spark: SparkSession, base: str) -> DataFrame:
    """Daily mean confidence per model and its change from the day before."""
    return models.daily_mean_shift(_events(spark, base))


def drift_psi(spark: SparkSession, base: str) -> DataFrame:
    """Daily population stability index of each model's confidence against its first week."""
    return models.drift_psi(_events(spark, base))


# Registries --------------------------------------------------------------------

def unknown_devices(spark: SparkSession, base: str) -> DataFrame:
    """Camera ids absent from the device registry, and records without a camera id."""
    return registry.unknown_devices(_events(spark, base), read_devices(spark, base))


def experiment_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Records whose experiment is unknown, belongs to another camera, or is not running."""
    return registry.experiment_consistency(_events(spark, base), read_experiments(spark, base))


def experiment_report(spark: SparkSession, base: str) -> DataFrame:
    """Per registered experiment: events, cameras, time range, confidence, alerts, off-period events."""
    return registry.experiment_report(_events(spark, base), read_experiments(spark, base))


def retired_device_events(spark: SparkSession, base: str) -> DataFrame:
    """Events from cameras at or after their registry retirement time."""
    return registry.retired_device_events(_events(spark, base), read_devices(spark, base))


def site_hourly_summary(spark: SparkSession, base: str) -> DataFrame:
    """Hourly events, cameras, mean confidence and alerts per field site."""
    return registry.site_hourly_summary(_events(spark, base), read_devices(spark, base))


# Score lists and payload times ------------------------------------------------

def flattened_scores_explode(spark: SparkSession, base: str) -> DataFrame:
    """One row per entry of each record's per-class score list."""
    return scores.flattened_scores_explode(_events(spark, base))


def score_margin(spark: SparkSession, base: str) -> DataFrame:
    """Top label, top and second probability and their margin per record."""
    return scores.score_margin(_events(spark, base))


def label_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Records whose label is not the top entry of their own score list."""
    return scores.label_mismatch(_events(spark, base))


def scoring_latency(spark: SparkSession, base: str) -> DataFrame:
    """Parsed receive and scoring times and the scoring and publishing delays per record."""
    return scores.scoring_latency(_events(spark, base))


def scoring_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate daily 50/90/99th percentiles of receipt-to-publish latency per model."""
    return sketches.scoring_latency_quantiles(_events(spark, base))


# Sketches and samples ------------------------------------------------------------

def approx_distinct_images(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct images per camera and day (HyperLogLog), with exact record counts."""
    return sketches.approx_distinct_images(_events(spark, base))


def probability_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate confidence percentiles per model and day."""
    return sketches.probability_quantiles(_events(spark, base))


def heavy_hitter_labels(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent species per model."""
    return sketches.heavy_hitter_labels(_events(spark, base))


def active_devices_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct active cameras per model and hour (HyperLogLog)."""
    return sketches.active_devices_approx(_events(spark, base))


def sampled_event_audit(spark: SparkSession, base: str) -> DataFrame:
    """A seeded uniform sample of five records per camera and day."""
    return sampling.sampled_event_audit(_events(spark, base))


def device_clustering(spark: SparkSession, base: str) -> DataFrame:
    """k-means clusters of cameras by species mix and confidence profile."""
    from trapscore.operators.clustering import device_clustering as cluster
    return cluster(_events(spark, base), read_devices(spark, base))


# Annotations -----------------------------------------------------------------

def annotation_consensus(spark: SparkSession, base: str) -> DataFrame:
    """Majority species per image from each annotator's latest answer."""
    return annotations.annotation_consensus(read_annotations(spark, base))


def label_noise_em(spark: SparkSession, base: str) -> DataFrame:
    """Dawid-Skene estimate of each image's true species from the annotations."""
    from trapscore.operators.label_noise import label_noise_em as estimate
    return estimate(read_annotations(spark, base))


def annotator_agreement(spark: SparkSession, base: str) -> DataFrame:
    """How often each annotator agrees with the consensus."""
    return annotations.annotator_agreement(read_annotations(spark, base))


def annotation_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of records with a consensus label per model and day."""
    return annotations.annotation_coverage(_events(spark, base), read_annotations(spark, base))


def accuracy_by_model(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy against consensus labels per model and day."""
    return annotations.accuracy_by_model(_events(spark, base), read_annotations(spark, base))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Counts of consensus against predicted species per model."""
    return annotations.confusion_matrix(_events(spark, base), read_annotations(spark, base))


def calibration_curve(spark: SparkSession, base: str) -> DataFrame:
    """Mean confidence against accuracy in ten confidence bins per model."""
    return annotations.calibration_curve(_events(spark, base), read_annotations(spark, base))


def platt_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Fit the per-model calibration and store the coefficients as a table."""
    from trapscore.operators.calibration import platt_calibration as fit
    from trapscore.session import run_folder
    labelled = annotations.labelled_events(_events(spark, base), read_annotations(spark, base))
    folder = run_folder(spark, "platt_calibration")
    fit(labelled).write.mode("overwrite").parquet(f"{folder}/coefficients")
    return spark.read.parquet(f"{folder}/coefficients")


def alert_threshold_tuning(spark: SparkSession, base: str) -> DataFrame:
    """Per model, the grid threshold with the best F1 for flagging wrong predictions."""
    return annotations.alert_threshold_tuning(_events(spark, base), read_annotations(spark, base))


# Field work --------------------------------------------------------------------

def species_detection_rates(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """Independent detections per 100 camera-days for each site and species."""
    return field_reports.species_detection_rates(_events(spark, base), read_devices(spark, base), gap_minutes)


def model_switch_effect(spark: SparkSession, base: str, threshold: float = 0.3) -> DataFrame:
    """Change in confidence and alert rate on cameras that went from one model to another."""
    return field_reports.model_switch_effect(_events(spark, base), read_experiments(spark, base), threshold)


def wrongly_deleted_images(spark: SparkSession, base: str) -> DataFrame:
    """Images marked for deletion in which people saw an animal, with the time they will be gone."""
    return field_reports.wrongly_deleted_images(_events(spark, base), read_annotations(spark, base))


# Summaries of the archive -----------------------------------------------------

def with_group_key(spark: SparkSession, base: str) -> DataFrame:
    """The summary group key of every record."""
    recs = distinct_records(_events(spark, base), ["device_id", "model_id", "image_decision"])
    return summaries.with_group_key(recs).select(
        "source_topic", "source_partition", "source_offset", "group_key")


def tumbling_window(spark: SparkSession, base: str, window_minutes: int = 1) -> DataFrame:
    """The epoch-aligned window of every record."""
    recs = distinct_records(_events(spark, base), ["record_ts"])
    return _tumbling_window(recs, window_minutes).select(
        "source_topic", "source_partition", "source_offset", "record_ts", "window_start", "window_end")


def window_stats(spark: SparkSession, base: str, window_minutes: int = 1) -> DataFrame:
    """Count, sum and mean of probability per group key and window, all records kept."""
    return summaries.window_stats(_events(spark, base), window_minutes)


def last_attributes(spark: SparkSession, base: str, window_minutes: int = 1) -> DataFrame:
    """Experiment, camera and decision of the last-arriving record per key and window."""
    return summaries.last_attributes(_events(spark, base), window_minutes)


def build_summaries(spark: SparkSession, base: str, window_minutes: int = 1) -> DataFrame:
    """Final window summaries of the archive with late records dropped."""
    return summaries.build_summaries(_events(spark, base), window_minutes)


def late_records(spark: SparkSession, base: str, window_minutes: int = 1) -> DataFrame:
    """Records the zero-grace late rule drops, with their window and partition clock."""
    return lateness.late_records(_events(spark, base), window_minutes)


def late_rate_by_partition(spark: SparkSession, base: str, window_minutes: int = 1) -> DataFrame:
    """Late records, their share and the largest lateness per partition and hour."""
    return lateness.late_rate_by_partition(_events(spark, base), window_minutes)


def summary_changelog(spark: SparkSession, base: str, window_minutes: int = 1) -> DataFrame:
    """The running summary after every accepted record."""
    return summaries.summary_changelog(_events(spark, base), window_minutes)


def hourly_rollup(spark: SparkSession, base: str) -> DataFrame:
    """One-minute summaries rolled up to hours per group key."""
    return summaries.hourly_rollup(summaries.build_summaries(_events(spark, base), 1))


def sliding_window_means(spark: SparkSession, base: str) -> DataFrame:
    """Ten-minute hopping-window counts and means per group key, every minute."""
    return summaries.sliding_window_means(_events(spark, base))


def experiment_window_summary(spark: SparkSession, base: str) -> DataFrame:
    """Hourly summaries keyed by experiment as well as group key."""
    return summaries.experiment_window_summary(_events(spark, base))


def summary_diff(spark: SparkSession, base: str, window_minutes: int = 1) -> DataFrame:
    """Windows whose count changes when late records are dropped."""
    return summaries.summary_diff(_events(spark, base), window_minutes)


# Topic dump health -------------------------------------------------------------

def offset_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Offset range, distinct records, copies and missing offsets per topic partition."""
    return topic.offset_coverage(read_score_records(spark, base))


def hot_keys(spark: SparkSession, base: str) -> DataFrame:
    """Record keys holding at least 5% of their partition's records."""
    return topic.hot_keys(read_score_records(spark, base))
