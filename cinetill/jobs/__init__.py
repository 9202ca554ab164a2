"""Job entry points. Each job takes ``(spark, data_dir)`` and returns its report as a DataFrame.

``data_dir`` is a directory of ``<table>.parquet`` files or a store. Jobs that write also take
``out_dir``, the store to publish the next snapshot to. It may be the same as ``data_dir``, and
defaults to a new directory under ``spark.checkpoint.dir``.

Jobs whose output can be expressed in plain SQL have a DuckDB reference query in ``sql/<job>.sql``.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import date
from functools import wraps
from importlib import import_module
from importlib.resources import files
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from pyspark.sql import Column, DataFrame, SparkSession

from cinetill.operators.deletion import Deletion, cascade_delete
from cinetill.plans.joins import anti_join
from cinetill.plans.lineage import temporary_results
from cinetill.plans.sizing import tasks_sized_for
from cinetill.schemas import SCHEMAS
from cinetill.sources.changes import Replace
from cinetill.sources.store import Snapshot, load_tables

# Cutoff date through which the tables are complete; also the default for jobs that take a date.
ACCOUNTING_DATE = date(2021, 12, 1)


def leaves_no_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to persist its report and clean up intermediate tables, even on failure."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with temporary_results(spark) as persist_result:
            return persist_result(job(spark, *args, **kwargs))

    return wrapper


def sized_by_order_lines(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Bound task sizes for a job that shuffles all order lines; clean up intermediate tables."""
    job_with_cleanup = leaves_no_scratch(job)

    @wraps(job)
    def wrapper(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
        with tasks_sized_for(load_tables(spark, data_dir)["orderdetail"]):
            return job_with_cleanup(spark, data_dir, *args, **kwargs)

    return wrapper


def read_pending_events(snapshot: Snapshot, feed: str, ledger: str) -> DataFrame:
    """Read a feed's events, excluding those recorded as applied in the ledger, if one exists."""
    return (
        anti_join(snapshot[feed], snapshot[ledger], "event_id")
        if ledger in snapshot
        else snapshot[feed]
    )


def without_tables(snapshot: Snapshot, *names: str) -> Snapshot:
    """Exclude the named tables from a snapshot and from the next version it publishes."""
    tables, held = (
        {n: t[n] for n in t if n not in names} for t in (snapshot.tables, snapshot.held)
    )
    return replace(snapshot, tables=tables, held=held)


def with_derived_tables(target: Snapshot) -> Snapshot:
    """Give a branch read and write access to other jobs' derived tables in its target store."""
    derived_tables = {
        name: table
        for name, table in target.held.items()
        if name not in SCHEMAS and (table.job != target.job or name not in target)
    }
    return replace(
        without_tables(target, *derived_tables),
        tables={**target.tables, **derived_tables},
    )


def expected_sql(job: str) -> str:
    """Return the reference SQL query that reproduces a job's output with default parameters."""
    return (files(__name__) / "sql" / f"{job}.sql").read_text(encoding="utf-8")


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module.name}") for module in iter_modules(__path__)
    ]
    return {
        name: job
        for module in modules
        for name, job in getmembers(module, isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
