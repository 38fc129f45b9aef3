"""Registry of all jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from branchlens import streaming
from branchlens.plans import (
    loads,
    models,
    networks,
    oversight,
    quality,
    reports,
    stages,
    surveillance,
    tuning,
)

_PACKAGES = (
    reports,
    stages,
    loads,
    quality,
    tuning,
    surveillance,
    oversight,
    networks,
    models,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in _PACKAGES for name in package.__all__
}
