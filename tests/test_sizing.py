"""Jobs that scan all order lines scale the task count, not the task size, with their input."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from cinetill.jobs import all_jobs
from cinetill.plans import sizing
from cinetill.sources.store import load_tables
from tests.support import get_physical_plan, settings

JOBS = all_jobs()
TASKS = 20


@pytest.fixture
def shuffles(spark, sample_shop, monkeypatch):
    """Provide a job runner sized for ``TASKS`` tasks that returns a key's shuffle partition counts."""
    plans = []
    original_write = DataFrameWriter.parquet
    line_count = load_tables(spark, sample_shop)["orderdetail"].count()

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    def get_partition_counts(job: str, key: str) -> set[int]:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            plans.append(get_physical_plan(JOBS[job](spark, sample_shop)))
        return set(
            map(
                int,
                re.findall(rf"hashpartitioning\({key}#\w+, (\d+)\)", "".join(plans)),
            )
        )

    monkeypatch.setattr(sizing, "ROWS_PER_TASK", line_count // TASKS)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return get_partition_counts


def test_sizing_respects_explicit_settings_and_restores_config(spark):
    conf_key = "spark.sql.files.maxPartitionBytes"
    with settings(spark, {conf_key: "1g"}):
        original_conf = spark.conf.getAll
        with pytest.raises(OSError), sizing.tasks_sized_for(spark.range(10**7)):
            assert spark.conf.get(conf_key) == "1g"
            assert (
                spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
                == "8m"
            )
            raise OSError("stopped")
        assert spark.conf.getAll == original_conf


def test_basket_pairing_partitions_scale_with_line_count(shuffles):
    assert shuffles("bought_together", "item") == {TASKS}


def test_demand_aggregation_partitions_scale_with_line_count(shuffles):
    assert shuffles("forecast_product_demand", "prod_id") == {TASKS}


def test_checkout_join_partitions_scale_with_line_count(shuffles):
    assert shuffles("authorize_checkouts", "orderid") == {TASKS}


@pytest.mark.parametrize("job", ["stock_shortfalls", "oversold_products"])
def test_cart_join_partitions_scale_with_line_count(shuffles, job):
    assert shuffles(job, "orderid") == {TASKS}
