"""Test the lattice-based filter audit against applying the filters sequentially in each order."""

import random
from collections import Counter
from itertools import permutations
from math import factorial

import pytest
from pyspark.sql import functions as F

from stockflow.llm.filter_audit import Labels, DuplicateFilter, audit_filters
from stockflow.llm.order_lattice import OrderLattice
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, with_conflicting_columns

RATINGS = [(n, n % 3) for n in range(0, 60, 2)] + [(4, 1), (4, 0), (None, 1), (7, None)]


def generate_rows():
    rng = random.Random(0)
    texts = [None, "", "a", "ab", "b!", "abc!", "cc", "a long one", "a long one!"]
    keys = [None, *range(60)]
    rows = [
        (rng.choice(keys), rng.choice(texts), rng.choice(["x", "y", "", None]))
        for _ in range(150)
    ]
    return [*rows, *rows[:20], (0, "only here", "z")]


def run_audit(spark, rows, **options):
    text = F.col("text")
    filters = {
        "S": F.length(text) < 3,
        "M": text.contains("!"),
        "R": DuplicateFilter(),
        "A": text >= "b",
    }
    ratings_df = with_conflicting_columns(
        spark.createDataFrame(RATINGS, "doc_id long, stars int")
    )
    labels = Labels(ratings_df, {"good": F.col("stars") == 1})
    df = with_conflicting_columns(documents(spark, *rows, names="doc_id text lang"))
    return audit_filters(df.repartition(5), filters, "lang", labels, **options)


def reference_filter_audit(rows, orders):
    def get_failed_filters(key, text):
        same_text_keys = [
            other_key
            for other_key, other_text, _ in rows
            if (other_text or "") == (text or "")
        ]
        filter_results = {
            "S": text is not None and len(text) < 3,
            "M": "!" in (text or ""),
            "R": key is not None
            and any(
                other_key is not None and other_key < key
                for other_key in same_text_keys
            ),
            "A": (text or "") >= "b",
        }
        return {name for name, failed in filter_results.items() if failed}

    good_keys = {key for key, stars in RATINGS if stars == 1} - {None}
    steps, shapley = [], Counter()
    for group in {lang or "" for _, _, lang in rows}:
        group_rows = [
            (key, get_failed_filters(key, text))
            for key, text, lang in rows
            if (lang or "") == group
        ]
        for order in orders:
            remaining = group_rows
            for step, name in enumerate(order, 1):
                removed_keys = [key for key, failures in remaining if name in failures]
                remaining = [
                    (key, failures)
                    for key, failures in remaining
                    if name not in failures
                ]
                redundant_count = sum(
                    name in failures for _, failures in group_rows
                ) - len(removed_keys)
                unique_count = sum(failures == {name} for _, failures in group_rows)
                counts = (
                    len(remaining),
                    len(removed_keys),
                    redundant_count,
                    unique_count,
                    sum(key in good_keys for key in removed_keys),
                )
                steps.append((group, "".join(order), step, *counts))
                shapley[group, name] += len(removed_keys)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps]


def test_paths_are_counted_forward_and_backward():
    lattice = OrderLattice("ABCDEFGHIJ")
    assert (lattice.order_count, len(lattice.edges)) == (factorial(10), 10 * 2**9)
    for edge in lattice.edges:
        applied_count = edge.state.bit_count()
        assert (edge.reaching, edge.leaving) == (
            factorial(applied_count),
            factorial(9 - applied_count),
        )


def test_edge_weight_equals_number_of_allowed_orders_using_it():
    lattice = OrderLattice("ABCDE", before=[("A", "C"), ("B", "C"), ("C", "E")])
    allowed_orders = [
        o for o in permutations("ABCDE") if [x for x in o if x != "D"][2:] == ["C", "E"]
    ]
    assert list(lattice.orders()) == allowed_orders
    edge_counts = Counter(
        step for order in allowed_orders for step in lattice.path(order)
    )
    assert {
        (e.state, e.filter): e.reaching * e.leaving for e in lattice.edges
    } == edge_counts


def test_audit_steps_match_sequential_filtering(spark, scattered, salted):
    rows = generate_rows()
    orders = list(permutations("SMRA"))
    assert_same_rows(
        run_audit(spark, rows).steps(), reference_filter_audit(rows, orders)
    )


def test_orders_can_be_constrained_or_listed_explicitly(spark):
    rows = generate_rows()
    audit = run_audit(spark, rows, before=[("S", "R")])
    allowed_orders = [
        order for order in permutations("SMRA") if order.index("S") < order.index("R")
    ]
    expected = reference_filter_audit(rows, allowed_orders)
    assert_same_rows(audit.steps(), expected)
    assert_same_rows(
        audit.steps(["MSAR"]), [row for row in expected if row[1] == "MSAR"]
    )
    with pytest.raises(ValueError, match="cannot run"):
        audit.steps(["RSMA"])


def test_shapley_values_sum_to_removed_row_count(spark):
    conditions = {f"divides_by_{n}": F.col("id") % n == 0 for n in range(2, 11)}
    audit = audit_filters(spark.range(2_520), conditions, F.lit("all"), key="id")
    contributions = {row.filter: row for row in audit.contributions().collect()}
    removed_count = sum(
        any(number % n == 0 for n in range(2, 11)) for number in range(2_520)
    )
    assert sum(row.shapley_value for row in contributions.values()) == pytest.approx(
        removed_count
    )
    assert contributions["divides_by_4"][2:4] == (630, 0)
    with pytest.raises(ValueError, match="name fewer"):
        audit.steps()


def test_empty_input_produces_no_audit_steps(spark):
    assert run_audit(spark, []).steps().isEmpty()


@pytest.mark.parametrize(
    ("names", "before"), [("", []), ("ABCDEFGHIJKLM", []), ("AB", ["AB", "BA"])]
)
def test_rejects_invalid_lattices(names, before):
    with pytest.raises(ValueError, match="filters|No order"):
        OrderLattice(names, before)
