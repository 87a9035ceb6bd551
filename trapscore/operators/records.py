"""Record identity: a record is one (topic, partition, offset).

Stored dumps may hold the same record twice (overlapping exports). Copies are
identical, so any projection of them is identical too: jobs project the
columns they need first and then keep one row per identity, which keeps the
deduplicating shuffle narrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from trapscore.schemas import IDENTITY


def distinct_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record identity, optionally after projecting ``columns``.

    Copies agree in every column, so a plain ``distinct`` over the projection
    keeps exactly one row per identity. It plans as a hash aggregate keyed by
    all columns (partial before the shuffle), where keeping one row per
    identity with ``first`` over string columns would need a sort aggregate.
    """
    if columns is not None:
        keep = list(dict.fromkeys(IDENTITY + list(columns)))
        df = df.select(*keep)
    return df.distinct()


def distinct_records_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per record, hash-partitioned by ``keys`` (columns derived from the record).

    Copies share every column, so they meet in the same partition; the
    following group-by on ``keys`` then needs no further shuffle. Use for
    high-cardinality keys only: a low-cardinality key would concentrate rows.
    """
    return df.repartition(*keys).distinct()


def project(df: DataFrame, *columns: str | Column) -> DataFrame:
    return df.select(*IDENTITY, *columns)
