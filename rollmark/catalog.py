"""Registry of the named queries that run against a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollmark.plans.analysis import queries as analysis
from rollmark.plans.audit import queries as audit
from rollmark.plans.diagnostics import queries as diagnostics
from rollmark.plans.estimates import queries as estimates
from rollmark.plans.jobs import queries as jobs
from rollmark.plans.lookups import enrollment, listings, results, years
from rollmark.plans.models import queries as models
from rollmark.plans.quality import queries as quality
from rollmark.plans.reports import queries as reports
from rollmark.sources import queries as sources
from rollmark.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    sources,
    models,
    reports,
    quality,
    audit,
    analysis,
    diagnostics,
    estimates,
    jobs,
    streaming,
)
LOOKUP_MODULES = (enrollment, results, listings, years)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query and lookup modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES + LOOKUP_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
