"""The foreign key graph of the tables present in a shop."""

from collections.abc import Iterable, Sequence
from graphlib import TopologicalSorter

from cinetill.schemas import BRIDGE_KEYS, FEED_SCHEMAS, FOREIGN_KEYS, ForeignKey
from cinetill.sources.store import Tables

_DECLARED_FOREIGN_KEYS = (*FOREIGN_KEYS, *BRIDGE_KEYS)


def get_declared_foreign_keys(tables: Tables) -> list[ForeignKey]:
    """Return the raw and normalised schemas' foreign keys whose child and parent tables exist."""
    return [
        key
        for key in _DECLARED_FOREIGN_KEYS
        if key.child in tables and key.parent in tables
    ]


def infer_foreign_keys(tables: Tables) -> list[ForeignKey]:
    """Infer foreign keys for tables created by jobs, such as histories, ledgers and rejects.

    A column references the table whose id column has the same name. Rows with a ``prod_id``, like
    products themselves, are retained when their movie is deleted. Feeds have no foreign keys: they
    are owned by their producers and are never modified.
    """
    parents = {
        key.column: key.parent for key in _DECLARED_FOREIGN_KEYS if key.parent in tables
    }
    declared_tables = {
        *FEED_SCHEMAS,
        *(name for key in _DECLARED_FOREIGN_KEYS for name in (key.child, key.parent)),
    }
    columns_by_table = {
        name: tables[name].columns for name in tables if name not in declared_tables
    }
    return [
        ForeignKey(
            name,
            column,
            parents[column],
            column != "movieid" or "prod_id" not in columns,
        )
        for name, columns in columns_by_table.items()
        for column in columns
        if column in parents
    ]


def sort_tables_topologically(
    keys: Sequence[ForeignKey], extra_tables: Iterable[str] = ()
) -> list[str]:
    """Sort the tables in ``keys`` and ``extra_tables`` so that parents precede their children."""
    graph = TopologicalSorter(dict.fromkeys(extra_tables, ()))
    for key in keys:
        graph.add(key.child, key.parent)
    return list(graph.static_order())
