"""Document collections, stored as JSON Lines and read back with their declared schema."""

from pyspark.sql import DataFrame

from cinetill.sources.changes import Replace
from cinetill.sources.store import Snapshot


def write_documents(
    store: Snapshot, collection: str, documents: DataFrame
) -> DataFrame:
    """Overwrite a collection and return its documents as read back from the store."""
    return store.publish({collection: Replace(documents, format="json")})[collection]
