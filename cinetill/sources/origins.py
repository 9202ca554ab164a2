"""Provenance tracking: record the source version of each stored copy to detect stale copies."""

import re
from dataclasses import replace
from hashlib import sha256
from posixpath import basename
from typing import Any

from cinetill.sources.files import list_file_metadata
from cinetill.sources.store import Snapshot

# The key in a store's ``progress`` that holds the provenance metadata.
PROVENANCE_KEY = "origins"


def get_table_version(store: Snapshot, name: str) -> str:
    """Return a fingerprint of a table's current version without reading its data.

    Store-managed directories are immutable and uniquely named, so their names identify them.
    External directories are fingerprinted by their file metadata.
    """
    table = store.tables[name]
    fingerprints = [
        (
            basename(path)
            if re.search("/[0-9a-f]{32}$", path)
            else list_file_metadata(store.spark, path)
        )
        for path in (*table.folders, *table.patches, *table.moved.values())
    ]
    return sha256(repr(fingerprints).encode()).hexdigest()[:32]


def origin(store: Snapshot, name: str) -> dict[str, Any]:
    """Return a copy's provenance metadata, or an empty dict if the copy is not in the store."""
    return store.progress.get(PROVENANCE_KEY, {}).get(name, {}) if name in store else {}


def is_copy_of_version(store: Snapshot, name: str, source_version: str) -> bool:
    """Return whether the named copy exists and was built from ``source_version``."""
    return origin(store, name).get("version") == source_version


def with_provenance(
    store: Snapshot, name: str, source_version: str, **metadata: Any
) -> Snapshot:
    """Attach provenance metadata to a staged copy, so that both are published together."""
    provenance = {
        **store.progress.get(PROVENANCE_KEY, {}),
        name: {"version": source_version, **metadata},
    }
    return replace(store, progress={**store.progress, PROVENANCE_KEY: provenance})
