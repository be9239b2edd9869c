"""Registry of predefined queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from signalbox.plans import (
    alerts,
    audits,
    database,
    delays,
    estimates,
    feeds,
    live,
    network,
    polls,
    questions,
    steps,
    timetable,
)

AREAS = (
    questions,
    steps,
    feeds,
    polls,
    database,
    audits,
    timetable,
    delays,
    alerts,
    live,
    network,
    estimates,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in AREAS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
