"""Linked accounts, buyers as they were, and products bought together."""

import datetime as dt
import random

import duckdb
import pytest

from strata.operators.components import connected_groups
from strata.plans import people, products

ACCOUNTS = "table_name string, account_id string, email string"


@pytest.fixture(scope="module")
def duck(small_root):
    con = duckdb.connect()
    for name in ("landed_customers", "landed_orders", "user_accounts", "user_orders"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{small_root}/{name}.parquet')")
    return con


def test_groups_of_chains_stars_and_random_links(spark):
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(200)] + [(1000, 1001 + i) for i in range(300)]
    links += [(draw.randrange(2000, 2400), draw.randrange(2000, 2400)) for _ in range(180)] + [(5, 5), (9000, 9000), (None, 3), (1, 0)]
    root = {n: n for link in links if None not in link and link[0] != link[1] for n in link}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        if a in root and b in root:
            root[find(a)] = find(b)
    found: dict = {}
    for row in connected_groups(spark.createDataFrame(links, "a long, b long")).collect():
        found.setdefault(row.root, set()).add(row.node)
    want: dict = {}
    for n in root:
        want.setdefault(find(n), set()).add(n)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, want.values()))
    assert connected_groups(spark.createDataFrame([], "a long, b long")).collect() == []


def test_accounts_are_linked_through_earlier_addresses(spark):
    rows = [("x", "1", "A@b.c"), ("x", "1", "old@b.c"), ("y", "7", " old@B.c "), ("y", "8", "new@b.c"), ("y", "7", "new@b.c"),
            ("x", "2", "@b.c"), ("x", "3", "@b.c"), ("x", "4", None), ("x", None, "a@b.c"), ("x", "5", "a.b@host"), ("y", "5", "a.b@host")]
    found = {(r.table_name, r.account_id): (r.person_id, r.person_accounts)
             for r in people.link_accounts(spark.createDataFrame(rows * 2, ACCOUNTS)).collect()}
    assert found == {("x", "1"): ("x:1", 3), ("y", "7"): ("x:1", 3), ("y", "8"): ("x:1", 3), ("x", "2"): ("x:2", 1), ("x", "3"): ("x:3", 1),
                     ("x", "4"): ("x:4", 1), ("x", "5"): ("x:5", 1), ("y", "5"): ("y:5", 1)}


def test_buyer_at_the_edges_of_versions(spark):
    day = [dt.datetime(2024, 10, d) for d in range(1, 6)]
    history = spark.createDataFrame(
        [("1", day[1], day[2], "a@x.y", "A", "Old"), ("1", day[2], None, "b@x.y", "A", "New")],
        "customer_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, email string, first_name string, last_name string")
    orders = spark.createDataFrame(
        [("a", "1", day[0]), ("b", "1", day[1]), ("c", "1", day[2]), ("d", "1", None), ("e", "2", day[3])],
        "order_id string, customer_id string, created_at timestamp_ntz")
    found = {r.order_id: (r.last_name, r.current_last_name) for r in people.orders_with_customer(orders, history).collect()}
    assert found == {"a": (None, "New"), "b": ("Old", "New"), "c": ("New", "New"), "d": (None, "New"), "e": (None, None)}


def test_pairs_of_products_count_people_once(spark):
    names = "order_id string, user_id string, product_name string, quantity string, amount string, status string"
    bought = {"u1": "ab", "u2": "ab", "u3": "abc", "u4": "c", "u5": "d"}
    rows = [("o", user, f" {p}", "1", "2.50", "pending") for user, ps in bought.items() for p in ps * 2] + [("o", "u4", "a", "1", "0", "x")]
    found = {(r.product_a, r.product_b): (r.buyers_a, r.buyers_b, r.buyers_both, r.lift)
             for r in products.bought_together(spark.createDataFrame(rows, names)).collect()}
    assert found == {("a", "b"): (3, 3, 3, 5 / 3), ("a", "c"): (3, 2, 1, 5 / 6), ("b", "c"): (3, 2, 1, 5 / 6)}
