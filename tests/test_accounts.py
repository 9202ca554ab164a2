"""Tests for the sign-up and account jobs and their output tables."""

from pyspark.sql import functions as F

from cinetill.jobs import accounts
from cinetill.operators.accounts import PROFILE_FIELDS, assign_random_balances
from cinetill.sources.store import load_tables
from tests.support import to_multiset, feed

# The password and card number are synthetic test data.
SIGNUP_FORM = {
    "kind": "signup",
    "username": "newcomer",
    "email": "new@example.com",
    "address1": "1 Elm St",
    "creditcard": "1" * 16,
    "password": "made-up",
    "confirmation": "made-up",
}


def test_invalid_signups_report_first_failed_rule_and_do_not_reserve_username(
    spark, make_shop
):
    cases = [
        ({"username": "abc12", "email": None}, "username"),
        ({"username": "newcomer\n"}, "username"),
        ({"username": "veteran", "email": None}, "taken"),
        ({"email": "a.b@example.com", "address1": ""}, "email"),
        ({"address1": "x" * 51}, "address"),
        ({"creditcard": "1" * 15}, "card"),
        ({"password": None, "confirmation": None}, "password"),
        ({"address1": "🎬" * 50}, None),
        ({"username": "Newcomer"}, None),
        ({"creditcard": None}, "taken"),
    ]
    shop = make_shop(
        account_events=feed(*(form for form, _ in cases), **SIGNUP_FORM),
        customers=[{"customerid": 1, "username": "veteran"}],
    )
    results = accounts.validate_signups(spark, shop).orderBy("event_id").collect()
    assert [row.reason for row in results] == [reason for _, reason in cases]


def test_registration_appends_accounts_and_carts_idempotently(
    spark, make_shop, out_dir
):
    shop = make_shop(
        account_events=feed({}, {}, {"username": "another"}, **SIGNUP_FORM),
        shop_orders=[(40,)],
    )
    registered_df = accounts.register_customers(spark, shop, out_dir)
    assert to_multiset(
        load_tables(spark, out_dir)["rejected_signups"], "event_id", "reason"
    ) == to_multiset([(2, "taken")])
    assert accounts.register_customers(spark, out_dir, out_dir).isEmpty()

    snapshot = load_tables(spark, out_dir)
    assert to_multiset(
        snapshot["customers"], "customerid", "username", "password", "loyalty"
    ) == to_multiset([(1, "newcomer", "made-up", 0), (2, "another", "made-up", 0)])
    assert to_multiset(snapshot["customers"], "customerid", "balance") == to_multiset(
        registered_df, "customerid", "balance"
    )
    assert to_multiset(
        snapshot["shop_orders"], "orderid", "customerid", "tax", "totalamount"
    ) == to_multiset(
        [(40, None, None, None), (41, 1, "15.00", "0.00"), (42, 2, "15.00", "0.00")]
    )


def test_random_balances_are_uniform_and_depend_only_on_key_and_seed(spark):
    customers_df = spark.range(50_500).toDF("customerid")
    counts = dict(
        assign_random_balances(customers_df).groupBy("balance").count().collect()
    )
    assert counts.keys() == set(range(101)) and all(
        400 < n < 600 for n in counts.values()
    )
    subset_df = customers_df.filter("customerid < 50").repartition(7)
    assert to_multiset(assign_random_balances(subset_df)) <= to_multiset(
        assign_random_balances(customers_df)
    )
    assert to_multiset(assign_random_balances(subset_df)) != to_multiset(
        assign_random_balances(subset_df, seed=1)
    )


def test_reshape_keeps_only_id_profile_password_and_promo_columns(
    spark, messy_shop, out_dir
):
    accounts.reshape_customers(spark, messy_shop, out_dir)
    columns = load_tables(spark, out_dir)["customers"].columns
    assert set(columns) == {"customerid", *PROFILE_FIELDS, "password", "promo"}


def test_profile_updates_preserve_other_columns_and_are_idempotent(
    spark, messy_shop, out_dir
):
    first_result = to_multiset(accounts.update_customers(spark, messy_shop, out_dir))
    assert (
        to_multiset(accounts.update_customers(spark, out_dir, out_dir)) == first_result
    )
    before, after = (load_tables(spark, path) for path in (messy_shop, out_dir))
    assert to_multiset(after["customers"].drop(*PROFILE_FIELDS)) == to_multiset(
        before["customers"].drop(*PROFILE_FIELDS)
    )
    incomplete_df = before["account_events"].filter(
        "kind = 'profile' and (balance is null or loyalty is null)"
    )
    assert to_multiset(after["rejected_profile_changes"], "event_id") == to_multiset(
        incomplete_df.distinct(), "event_id"
    )


def test_negative_top_up_does_not_reduce_balance(spark, make_shop, out_dir):
    top_ups = feed({"amount": 50}, {"amount": -30}, {}, kind="top_up", customerid=1)
    shop = make_shop(
        account_events=top_ups * 2, customers=[{"customerid": 1, "balance": 100}]
    )
    accounts.top_up_balances(spark, shop, out_dir)
    assert (
        load_tables(spark, out_dir)["customers"].select(F.sum("balance")).first()[0]
        == 150
    )
