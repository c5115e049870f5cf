"""Intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from riskloom.session import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as compressed Parquet to a new folder that all executors see, and read it back.

    This cuts the lineage: losing an executor afterwards repeats none of the work.
    """
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
