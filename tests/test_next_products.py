"""Suggested products against a plain count over all orders."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from daybook.plans import customers

SCHEMA = "customer_code string, order_code string, product_code string, quantity long"


def suggest_in_memory(rows: list[tuple], top: int) -> list[tuple]:
    orders, has = defaultdict(set), defaultdict(set)
    for customer, order, product, quantity in rows:
        if (quantity or 0) >= 0 and product is not None:
            has[customer].add(product)
            if order is not None:
                orders[order].add(product)
    found = []
    for customer, products in has.items():
        score: dict[str, int] = defaultdict(int)
        for held in orders.values():
            for product in held:
                score[product] += len((held & products) - {product})
        lacking = [(-n, product) for product, n in score.items() if n and (customer is None or product not in products)]
        found += [(customer, k + 1, product, -n) for k, (n, product) in enumerate(sorted(lacking)[:top])]
    return sorted(found, key=str)


@pytest.mark.parametrize(("block", "group", "top"), [(10_000_000, 20_000_000, 10), (50, 100, 3), (50, 100, 60)])
def test_suggestions(spark, monkeypatch, block, group, top):
    monkeypatch.setattr(customers, "PAIRS_IN_BLOCK", block)
    monkeypatch.setattr(customers, "LINES_IN_GROUP", group)
    rng = random.Random(3)
    products = [f"{letter}-{k}" for letter in ("A", "b", "é", "\U0001F4A1", "Ａ") for k in range(8)] + [None]
    # One customer has a third of all lines; codes may be missing and lines repeat.
    rows = [(rng.choice(["C0", None, *(f"C{k}" for k in range(30))]) if k % 3 else "C0", rng.choice([None, *(f"O{k}" for k in range(120))]),
             rng.choice(products), rng.choice([None, -1, 0, 2, 5])) for k in range(500)]
    rows += rows[:50] + [("alone", "O-alone", "only", 1)]
    found = customers.next_products(spark.createDataFrame(rows, SCHEMA), top)
    assert sorted((tuple(row) for row in found.collect()), key=str) == suggest_in_memory(rows, top)


def test_nothing_bought(spark):
    assert customers.next_products(spark.createDataFrame([("C", "O", "P", -1)], SCHEMA)).isEmpty()


def test_sums_are_made_in_blocks(spark, capsys):
    # A row for each customer, product held and product bought with it would be hundreds of times the lines.
    customers.next_products(spark.createDataFrame([("C", "O", "P", 1), ("C", "O", "Q", 1), ("D", "R", "P", 1)], SCHEMA)).explain()
    plan = capsys.readouterr().out
    assert "FlatMapCoGroupsInArrow" in plan and "Aggregate(keys=[customer_code" in plan
    assert "sum(orders" not in plan
