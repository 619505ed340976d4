"""Tests for running Spark jobs concurrently."""

from functools import partial
from threading import Barrier

from formloom.session import run_concurrently


def test_concurrent_jobs_have_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def set_and_get_label(name):
        sc.setLocalProperty("formloom.label", name)
        barrier.wait()
        return sc.getLocalProperty("formloom.label")

    assert run_concurrently(
        spark, {name: partial(set_and_get_label, name) for name in "ab"}
    ) == {"a": "a", "b": "b"}
