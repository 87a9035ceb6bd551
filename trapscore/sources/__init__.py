"""Readers for the stored topic dump, the event archive and the registries."""

from trapscore.sources.tables import (
    read_annotations, read_devices, read_experiments, read_score_events, read_score_records,
    read_table,
)

__all__ = ["read_annotations", "read_devices", "read_experiments", "read_score_events",
           "read_score_records", "read_table"]
