"""Tests for the store's atomic multi-table commits, version history and incremental writes."""

import shutil
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cinetill.sources.changes import Append, Replace, Update, Upsert
from cinetill.sources.store import load_tables, open_store
from tests.support import to_multiset

KEY_VALUE_SCHEMA = "key int, value string"


def test_failed_write_publishes_no_tables(spark, frame, out_dir):
    initial = open_store(spark, out_dir).publish(
        {"a": frame(KEY_VALUE_SCHEMA, [(1, "old")])}
    )
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("int").alias("key")
    )
    with pytest.raises(PySparkException):
        initial.publish({"a": frame(KEY_VALUE_SCHEMA, [(1, "new")]), "b": failing_df})
    latest = open_store(spark, out_dir)
    assert to_multiset(latest["a"]) == to_multiset([(1, "old")]) and "b" not in latest


def test_staged_tables_stay_invisible_until_published(spark, frame, out_dir):
    staged = open_store(spark, out_dir).stage(
        {"a": frame(KEY_VALUE_SCHEMA, [(1, "x")])}
    )
    assert staged["a"].count() == 1 and "a" not in open_store(spark, out_dir)
    staged.publish({})
    assert "a" in open_store(spark, out_dir)


def test_conflicting_write_to_same_version_is_rejected(spark, frame, out_dir):
    store = open_store(spark, out_dir)
    store.publish({"a": frame(KEY_VALUE_SCHEMA, [(1, "first")])})
    with pytest.raises(FileExistsError):
        store.publish({"a": frame(KEY_VALUE_SCHEMA, [(1, "second")])})
    assert to_multiset(open_store(spark, out_dir)["a"]) == to_multiset([(1, "first")])


def test_earlier_versions_stay_readable_in_copied_store(
    spark, frame, out_dir, tmp_path
):
    store = open_store(spark, out_dir).publish(
        {"a": frame(KEY_VALUE_SCHEMA, [(1, "old")])}
    )
    store.publish(
        {"a": Update(frame(KEY_VALUE_SCHEMA, [(1, None), (2, "unknown key")]), "key")}
    )
    copy_dir = str(shutil.copytree(out_dir, tmp_path / "copy"))
    assert to_multiset(open_store(spark, copy_dir, version=1)["a"]) == to_multiset(
        [(1, "old")]
    )
    assert to_multiset(open_store(spark, copy_dir)["a"]) == to_multiset([(1, None)])
    assert all(
        "/copy/" in path for path in open_store(spark, copy_dir)["a"].inputFiles()
    )


def test_branch_copies_changed_tables_and_shares_unchanged_tables(
    spark, make_shop, frame, out_dir
):
    shop = load_tables(
        spark, make_shop(people=[(1, "Ana")], movies=[(7, "Tide (1998)")])
    )
    shop.branch(out_dir).publish({"people": Append(frame("personid bigint", [(2,)]))})
    branch = load_tables(spark, out_dir)
    assert to_multiset(branch["people"]) == to_multiset([(1, "Ana"), (2, None)])
    assert all(out_dir in path for path in branch["people"].inputFiles())
    assert branch["movies"].inputFiles() == shop["movies"].inputFiles()
    assert to_multiset(shop["people"]) == to_multiset([(1, "Ana")])


def test_update_supports_new_columns_and_type_widening(spark, frame, out_dir):
    store = open_store(spark, out_dir).publish(
        {"a": frame("key int, n int", [(1, 1), (2, 2)])}
    )
    updates = frame("key int, n bigint, note string", [(1, 2**40, "big")])
    assert to_multiset(
        store.publish({"a": Update(updates, "key")})["a"]
    ) == to_multiset([(1, 2**40, "big"), (2, 2, None)])


def test_appends_preserve_table_layout_and_trigger_compaction(spark, frame, out_dir):
    df = frame(KEY_VALUE_SCHEMA, [(1, "x")])
    store = open_store(spark, out_dir).publish(
        {"flat": df, "split": Replace(df, "json", ["value"])}
    )
    for expected_folder_count in (2, 1):
        store = store.publish({"flat": Append(df), "split": Append(df)})
        assert len(store.tables["flat"].folders) == expected_folder_count
    assert (
        to_multiset(store["flat"])
        == to_multiset(store["split"])
        == to_multiset([(1, "x")] * 3)
    )
    assert all(
        "/value=x/" in path and ".json" in path for path in store["split"].inputFiles()
    )


def test_patches_and_compaction_match_reference_dict(spark, frame, out_dir):
    rng = Random(1)
    expected = {key: [f"start {key}"] for key in [*range(6), *range(100, 3000)]}
    store = open_store(spark, out_dir).publish(
        {
            "t": frame(
                KEY_VALUE_SCHEMA, [(key, value) for key, (value,) in expected.items()]
            )
        }
    )
    patch_counts = []
    for step in range(11):
        updated_key, deleted_key = rng.sample(range(9), 2)
        if step % 3 == 2:
            change = Update(frame(KEY_VALUE_SCHEMA, [(updated_key, f"u{step}")]), "key")
            expected[updated_key] = [f"u{step}" for _ in expected.get(updated_key, [])]
        else:
            updates = frame(
                KEY_VALUE_SCHEMA,
                [(updated_key, f"a{step}"), (updated_key, None), (deleted_key, "gone")],
            )
            change = Upsert(updates, "key", remove_when=F.col("value") == "gone")
            expected |= {updated_key: [f"a{step}", None], deleted_key: []}
        store = store.publish({"t": change})
        patch_counts.append(len(store.tables["t"].patches))
        assert to_multiset(store["t"]) == to_multiset(
            (k, v) for k, values in expected.items() for v in values
        )
    assert min(patch_counts) == 1 and 1 < max(patch_counts) <= 4
    after_reinsert = store.publish(
        {"t": Append(frame(KEY_VALUE_SCHEMA, [(deleted_key, "back")]))}
    )
    assert to_multiset(after_reinsert["t"]) - to_multiset(store["t"]) == to_multiset(
        [(deleted_key, "back")]
    )


def test_table_is_rewritten_when_patches_reach_base_size(spark, frame, out_dir):
    store = open_store(spark, out_dir).publish(
        {"t": frame(KEY_VALUE_SCHEMA, [(0, "start")])}
    )
    store = store.publish(
        {"t": Upsert(frame(KEY_VALUE_SCHEMA, [(n, "new") for n in range(500)]), "key")}
    )
    assert len(store.tables["t"].patches) == 1
    store = store.publish({"t": Update(frame(KEY_VALUE_SCHEMA, [(1, "last")]), "key")})
    assert not store.tables["t"].patches
    assert to_multiset(store["t"], "value") == {("new",): 499, ("last",): 1}


def test_branch_preserves_existing_target_state(spark, make_shop, frame, out_dir):
    shop = load_tables(spark, make_shop(people=[(1, "Ana")]))
    changes = {"people": Append(frame("personid bigint", [(2,)]))}
    for _ in range(2):
        shop.branch(out_dir, "hire").publish(changes, hired=1)
    branch = shop.branch(out_dir, "buy").publish(
        {"movies": frame("movieid bigint", [(7,)])}
    )
    assert to_multiset(branch["people"], "personid") == to_multiset(
        [(1,), (2,)]
    ) and branch.progress == {"hired": 1}
    with pytest.raises(ValueError, match="other changes to people"):
        shop.branch(out_dir, "buy").publish(changes)
