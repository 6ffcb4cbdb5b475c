"""Bucketed copies of landed tables for order lookups in micro-batches."""

import hashlib
import uuid

from pyspark.sql import DataFrame

from paytally.sources.buckets import with_bucket
from paytally.sources.scratch import estimate_input_bytes
from paytally.sources.tables import Table


def materialize_bucketed(df: DataFrame, location: str) -> DataFrame:
    """Materialize a bucketed copy of a static DataFrame. Later runs reuse it if the input files are unchanged."""
    files = sorted(df.inputFiles()) or [uuid.uuid4().hex]
    fingerprint = hashlib.sha256(
        repr((files, estimate_input_bytes(df), df.dtypes)).encode()
    ).hexdigest()[:16]
    table = Table(df.sparkSession, f"{location}/{fingerprint}")
    return (table if table.exists() else table.replace(with_bucket(df))).read()
