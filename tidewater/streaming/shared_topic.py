"""Several jobs on one broker topic: each micro-batch is read once and dealt by subscription."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tidewater.sources.topic import envelopes


class SharedTopic:
    """``foreachBatch`` function that hands each subscription's envelopes to its job.

    The jobs keep their own account of what they handled, so a micro-batch that is replayed after
    one job has finished changes nothing there.
    """

    def __init__(self, jobs: dict[str, Callable[[DataFrame, int], None]]):
        self.jobs = jobs

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for subscription, job in self.jobs.items():
                job(envelopes(batch, subscription), batch_id)
        finally:
            batch.unpersist()


def start(topic: DataFrame, jobs: dict[str, Callable[[DataFrame, int], None]], checkpoint: str, available_now: bool = True, processing_time: str | None = None):
    """Run ``jobs`` (by subscription) on a stream of topic rows; returns the StreamingQuery."""
    writer = topic.writeStream.foreachBatch(SharedTopic(jobs)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
