"""Batch jobs for the validation service.

Every job is a function ``(spark, data_dir, ...) -> DataFrame``. Jobs that write tables also take
an ``output_dir``, write to a :class:`~rowgate.sources.store.Store` there, and return the data read
back from it. If ``output_dir`` is omitted, tables are written to the scratch directory.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_REGISTRY: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI job under its own name."""
    _JOB_REGISTRY[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import every module in this package and return the registered jobs by name."""
    for module in pkgutil.iter_modules(__path__, f"{__name__}."):
        importlib.import_module(module.name)
    return dict(sorted(_JOB_REGISTRY.items()))
