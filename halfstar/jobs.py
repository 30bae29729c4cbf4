"""Registry of runnable jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from halfstar.plans import (
    archive,
    estimates,
    evaluation,
    exploration,
    fitting,
    monitoring,
    sampling,
    scoring,
    steps,
    taste,
    tuning,
    updates,
)
from halfstar.streaming import feed, lines, serving

ANALYSIS_MODULES = (
    archive,
    steps,
    exploration,
    estimates,
    sampling,
    fitting,
    tuning,
    scoring,
    evaluation,
    taste,
)
BATCH_MODULES = (*ANALYSIS_MODULES, updates, monitoring)
STREAMING_MODULES = (lines, feed, serving)


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions defined in the module that are annotated to return a DataFrame."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(member).return_annotation is DataFrame
    }


JOBS = {
    name: job
    for module in BATCH_MODULES + STREAMING_MODULES
    for name, job in discover_jobs(module).items()
}
