"""Document fixtures for the LLM operator tests."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpora import COLLIDING_COLUMNS, SCHEMA


@pytest.fixture
def documents(frame):
    """Build a three-partition documents DataFrame with extra columns to expose name collisions."""

    def build(rows) -> DataFrame:
        extra_cols = {name: F.lit("extra") for name in COLLIDING_COLUMNS}
        return frame(SCHEMA, rows).repartition(3).withColumns(extra_cols)

    return build
