"""Persist fitted model parameters and evaluation metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tillbook.jobs.run import Run
from tillbook.models.fitting import ModelResult
from tillbook.models.segments import Segmentation
from tillbook.sinks import layout

logger = logging.getLogger(__name__)


def record_model_metrics(run: Run, model_name: str, result: ModelResult) -> DataFrame:
    """Write and log a model's small set of metrics with their baselines, and return its output rows."""
    journal = run.warehouse.journal(layout.MODEL_QUALITY, model_name)
    for metric in result.quality.collect():
        logger.info("%s: %s is %s (baseline %s) over %s rows", model_name, *metric)
        journal.record(model=model_name, **metric.asDict())
    return result.rows


def record_centroids(run: Run, segmentation: Segmentation) -> DataFrame:
    """Upsert each segment's centroid and size, and return the segmented customers."""
    run.warehouse.revised(layout.SEGMENT_CENTRES).merge(segmentation.centres)
    return segmentation.customers
