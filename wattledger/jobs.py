"""Job registry for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wattledger.plans import (
    billing,
    charts,
    combine,
    dashboard,
    drop_folder,
    lake,
    landing,
    models,
    portfolio,
    quality,
    reports,
    store,
)
from wattledger.streaming import feed_monitors, priced_hours

Job = Callable[..., DataFrame]

_MODULES = (
    landing,
    combine,
    reports,
    drop_folder,
    store,
    lake,
    charts,
    dashboard,
    quality,
    portfolio,
    billing,
    models,
    priced_hours,
    feed_monitors,
)


def all_jobs() -> dict[str, Job]:
    """Discover the job modules' public functions that take ``spark`` and ``data_dir`` and return a DataFrame."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_params
        and signature.return_annotation == "DataFrame"
        and not function.__name__.startswith("_")
    )
