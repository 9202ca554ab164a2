"""Tests for referential integrity in the deletion, audit and migration jobs."""

import pytest

from cinetill.jobs import deletion, expected_sql, migration, quality
from cinetill.operators.audits import missing_ids
from cinetill.schemas import FOREIGN_KEYS, STATE_TABLE_SCHEMAS
from cinetill.sources.store import load_tables, open_store
from tests.support import to_multiset, run_sql


def test_delete_city_reports_row_counts_and_rerun_deletes_nothing(
    spark, make_shop, out_dir
):
    cities = ["herman", "herman", "Herman", None]
    shop = make_shop(
        customers=[
            {"customerid": key, "city": city} for key, city in enumerate(cities)
        ],
        shop_orders=[(1, None, 0), (2, None, 0), (3, None, 2), (4, None, None)],
        orderdetail=[(1, 1), (1, 1), (2, 1), (3, 1), (9, 1)],
    )
    assert to_multiset(deletion.delete_city(spark, shop, out_dir)) == to_multiset(
        [("customers", 4, 2, 2), ("shop_orders", 4, 2, 2), ("orderdetail", 5, 3, 2)]
    )
    assert to_multiset(
        load_tables(spark, out_dir)["city_deletion_report"]
    ) == to_multiset([("herman", 2, 2, 3, "before"), ("herman", 0, 0, 0, "after")])
    assert to_multiset(
        deletion.delete_city(spark, out_dir, out_dir), "deleted"
    ) == to_multiset([(0,)] * 3)


@pytest.mark.parametrize(
    ("job", "shrunk"),
    [
        (
            deletion.cascade_delete_customers,
            {"customers", "shop_orders", "orderdetail"},
        ),
        (deletion.cascade_delete_products, {"products", "inventory", "orderdetail"}),
        (
            deletion.cascade_delete_catalogue,
            {"movies", "people", "credits", "movie_attributes"},
        ),
    ],
)
def test_cascade_delete_only_removes_rows_and_creates_no_orphans(
    spark, messy_shop, out_dir, job, shrunk
):
    job(spark, messy_shop, out_dir)
    before = load_tables(spark, messy_shop)
    after = load_tables(spark, out_dir)
    for name in STATE_TABLE_SCHEMAS:
        old = to_multiset(before[name])
        new = to_multiset(after[name])
        assert new < old if name in shrunk else new == old
    enforced_keys = [key for key in FOREIGN_KEYS if key.enforced]
    old, new = (
        to_multiset(missing_ids(tables, enforced_keys).drop("row_count"))
        for tables in (before, after)
    )
    assert new <= old


def test_blocked_products_are_retained_and_recorded_with_reason(
    spark, sample_shop, out_dir
):
    report = deletion.cascade_delete_products(spark, sample_shop, out_dir)
    store = load_tables(spark, out_dir)
    blocked_ids = to_multiset(report.filter("blocked"), "prod_id")
    assert blocked_ids and blocked_ids == to_multiset(
        store["blocked_products"].filter("reason = 'alert'"), "prod_id"
    )
    assert blocked_ids == to_multiset(
        store["products"].filter("description = 'Ex-rental'"), "prod_id"
    )


def test_audit_writes_orphan_rows_for_every_foreign_key(spark, messy_shop, out_dir):
    quality.orphan_rows(spark, messy_shop, out_dir)
    store = load_tables(spark, out_dir)
    for child, column, parent, _ in FOREIGN_KEYS:
        orphans = run_sql(
            messy_shop,
            f"FROM {child} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL",
        )
        assert to_multiset(
            store[f"orphans_{child}_{column}"].drop("reason")
        ) == to_multiset(orphans.fetchall())


def test_interrupted_migration_publishes_nothing_and_resumes_from_failed_step(
    spark, messy_shop, out_dir, monkeypatch
):
    def raise_error(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(migration.pricing, "reprice_lines", raise_error)
        migration.migrate_store(spark, messy_shop, out_dir)
    assert open_store(spark, out_dir).version == 0

    monkeypatch.setattr(migration.pricing, "merge_duplicate_lines", raise_error)
    report = migration.migrate_store(spark, messy_shop, out_dir)
    assert to_multiset(report) == to_multiset(
        run_sql(messy_shop, expected_sql("migrate_store")).fetchall()
    )

    raw = load_tables(spark, messy_shop)
    clean = load_tables(spark, out_dir)
    assert missing_ids(clean, [key for key in FOREIGN_KEYS if key.enforced]).isEmpty()
    assert all(
        out_dir in path
        for name in migration.CLEAN_TABLES
        for path in clean[name].inputFiles()
    )
    assert (
        "city" not in clean["customers"].columns
        and "end_year" in clean["movies"].columns
    )
    key = ["orderid", "prod_id"]
    valid_df, quarantined_df = clean.read("orderdetail", "quarantined_orderdetail")
    assert to_multiset(valid_df, *key) + to_multiset(
        quarantined_df, *key
    ) == to_multiset(raw["orderdetail"].select(key).distinct())
    assert set(to_multiset(quarantined_df, "reason")) == {
        ("unknown_orderid",),
        ("unknown_prod_id",),
    }
