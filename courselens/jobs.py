"""Catalogue of the batch and streaming jobs by name, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from courselens.plans import (
    engagement,
    exams,
    fitness,
    houses,
    keywords,
    logs,
    recommendations,
    subscriber_history,
    subscribers,
    subtitles,
    trials,
    view_loader,
    viewers,
)
from courselens.streaming import jobs as streams

_MODULES = (
    engagement, view_loader, exams, logs, keywords, houses, fitness, subscribers, trials, recommendations, viewers, streams,
    subtitles, subscriber_history,
)


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``run_<name>`` job, keyed by ``<name>``."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name[len("run_"):]] = fn
    return found
