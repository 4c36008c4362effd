"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.as_of import as_of_join
from ledgerloom.operators.graphs import connected_components, personalized_page_rank
from ledgerloom.operators.joins import SALT, salt_hot_keys
from ledgerloom.operators.layout import is_clustered_by
from ledgerloom.operators.near_matches import build_one_edit_edges
from ledgerloom.operators.ordered import with_running_total
from ledgerloom.runtime.frames import create_local_df
from tests import brute_force
from tests.compare import assert_same_rows, collect_sorted_rows

DAYS = [date(2025, 1, 1) + timedelta(offset) for offset in range(12)]


def test_salted_as_of_join_takes_all_columns_from_one_version_and_distributes_hot_keys(
    spark,
):
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "unlisted"]
    events = [
        (event_id, rng.choice(keys), rng.choice([*DAYS, None]))
        for event_id in range(900)
    ]
    versions = [
        (key, day, rng.choice([1, 2, None]))
        for key in ("hot", "a", None)
        for day in [*DAYS[2::3], None]
    ]

    def find_as_of(key, day):
        candidates = [
            (since, value)
            for version_key, since, value in versions
            if key and version_key == key and since
        ]
        return max(
            (version for version in candidates if day and version[0] <= day),
            default=(None, None),
        )

    events_df, lookup_df = salt_hot_keys(
        create_local_df(spark, events, "id int, key string, day date"),
        create_local_df(spark, versions, "key string, since date, value int"),
        "key",
        ["id"],
        rows_per_slice=100,
    )
    joined = as_of_join(
        events_df, lookup_df, ["key", SALT], F.col("day"), "since", ["since", "value"]
    ).collect()
    assert_same_rows(
        [(r.id, r.since, r.value) for r in joined],
        [(n, *find_as_of(key, day)) for n, key, day in events],
    )
    assert max(Counter((row.key, row[SALT]) for row in joined).values()) < 150


def test_is_clustered_by_distinguishes_sorted_from_interleaved_values(spark):
    num_tasks = max(spark.sparkContext.defaultParallelism, 8)
    df = spark.range(0, 100 * num_tasks, numPartitions=num_tasks).selectExpr(
        "id div 50 AS in_order", "id % 50 AS mixed"
    )
    assert is_clustered_by(df, "in_order") and not is_clustered_by(df, "mixed")


def test_running_total_accumulates_across_blocks(spark):
    rng = random.Random(2)
    keys = ["a", "b", None]
    rows = [
        (rng.choice(keys), rng.choice(DAYS[:3]), n, rng.randint(-5, 5))
        for n in range(-50, 150)
    ]
    totals, expected = Counter(), []
    for key, day, number, value in sorted(rows, key=lambda row: row[1:3]):
        totals[key] += value
        expected.append((key, day, number, value, totals[key]))
    df = create_local_df(spark, rows, "key string, day date, number int, value int")
    assert_same_rows(
        with_running_total(
            df, ["key"], ["day", "number"], "value", "total", 7
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("shape", ["chain", "random", "none"])
def test_connected_components(spark, shape):
    rng = random.Random(3)
    nodes = rng.sample(range(1000), 150)
    edges = {
        "chain": list(zip(nodes, nodes[1:])),
        "random": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
        + [(2000, 2000), (7, 8), (8, 7)],
        "none": [],
    }[shape]
    expected = {
        node: min(group)
        for group in brute_force.groups([], edges)
        for node in group
        if node != min(group)
    }
    assert_same_rows(
        connected_components(create_local_df(spark, edges, "a long, b long")).collect(),
        expected.items(),
    )


def test_one_edit_edges_yield_same_components_as_brute_force(spark):
    rng = random.Random(4)
    texts = {"".join(rng.choices("ab😀", k=rng.randint(6, 10))) for _ in range(400)}
    long = "".join(rng.choices("abc", k=3000))
    texts = sorted(
        texts
        | {
            long,
            long[:1500] + long[1501:],
            long[:-1] + "z",
            "z" + long,
            "zz" + long[2:],
            "a",
            "b",
        }
    )
    edges = collect_sorted_rows(
        build_one_edit_edges(
            create_local_df(spark, enumerate(texts), "id long, text string")
        )
    )
    matches = [
        (a, b)
        for a in range(len(texts))
        for b in range(a)
        if brute_force.is_one_edit_apart(texts[a], texts[b])
    ]
    assert len(matches) > 50 and set(edges) <= set(matches)
    assert brute_force.groups([], edges) == brute_force.groups([], matches)


def test_page_rank_matches_brute_force_when_high_degree_node_is_split(spark):
    rng = random.Random(5)
    edges = {(0, leaf) for leaf in range(1, 40)} | {
        (leaf, rng.randrange(40, 50)) for leaf in range(1, 40)
    }
    arcs = [arc for a, b in edges for arc in ((a, b), (b, a))]
    degrees = Counter(source for source, _ in arcs)
    node_rows = [
        (node, 0.5 * (node in (0, 3)), degree) for node, degree in degrees.items()
    ]
    nodes_df = create_local_df(spark, node_rows, "id long, base double, degree long")
    arcs_df = create_local_df(
        spark,
        [(a, degrees[a], b) for a, b in arcs],
        "id long, degree long, target long",
    )
    scores_df = personalized_page_rank(
        nodes_df, arcs_df, steps=3, damping=0.85, arcs_per_slice=5
    )
    assert_same_rows(
        scores_df.collect(), brute_force.page_rank(edges, {0, 3}, steps=3).items()
    )
