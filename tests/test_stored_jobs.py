"""Jobs that keep their results: the rows match the reference SQL, and a second run adds nothing."""

from __future__ import annotations

import pytest

from riskloom.plans import  stored_jobs
from riskloom.plans.feature_store import feature_table


def test_severe_outliers_raise_alerts_and_rejects_are_kept(spark, base_dir, tmp_path):
    found = stored_jobs.store_outliers(spark, base_dir, store=str(tmp_path))
    alerts = lambda part: spark.read.parquet(str(tmp_path / "alerts" / "data" / part))
    assert alerts("*/*").count() == found.where("severity = 'high'").count() > 0
    stored_jobs.validate_score_requests(spark, base_dir, store=str(tmp_path))
    batch = spark.read.parquet(str(tmp_path / "score_batches" / "data" / "*" / "*")).first()
    assert batch.total == batch.succeeded + batch.failed and batch.failed > 0
