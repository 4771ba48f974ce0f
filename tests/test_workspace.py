"""Tests for running steps concurrently."""

from functools import partial
from threading import Barrier

from tapeloom.workspace import run_concurrently


def test_concurrent_steps_have_isolated_local_properties(spark):
    sc, barrier = spark.sparkContext, Barrier(2)

    def run_step(value):
        sc.setLocalProperty("step", value)
        barrier.wait(timeout=60)
        return sc.getLocalProperty("step")

    assert run_concurrently(partial(run_step, "a"), partial(run_step, "b")) == [
        "a",
        "b",
    ]
