import random

import pyarrow as pa
import pytest

from deedbook.operators import components
from tests.support import collect_rows


def brute_force_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return {node: root for node, root in labels.items() if node != root}


def generate_edges():
    rng = random.Random(3)
    ordered = [f"a{i:03}" for i in range(200)]
    shuffled = rng.sample([f"b{i}" for i in range(200)], 200)
    edges = [*zip(ordered, ordered[1:]), *zip(shuffled, shuffled[1:])]
    edges += [("c-hub", f"c{i}") for i in range(100)] + [
        ("dz-hub", f"d{i}") for i in range(100)
    ]
    edges += [(f"e{rng.randrange(150)}", f"e{rng.randrange(150)}") for _ in range(120)]
    return [*edges, ("9", "10"), ("～", "😀"), ("alone", "alone")]


def compute_components(spark, edges):
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges)), ["node", "parent"])
    ).repartition(5)
    return sorted(collect_rows(components.connected_components(edges_df)))


@pytest.mark.parametrize(
    "links", [generate_edges(), [("x", "x")]], ids=["tangle", "no real links"]
)
def test_connected_components_match_brute_force(spark, links):
    assert compute_components(spark, links) == sorted(
        brute_force_components(links).items()
    )


def test_chains_across_partitions_converge_in_few_iterations(
    spark, tiny_tasks, monkeypatch
):
    iterations = []
    large_stars = components._large_stars
    monkeypatch.setattr(
        components,
        "_large_stars",
        lambda *args: iterations.append(1) or large_stars(*args),
    )
    assert compute_components(spark, generate_edges()) == sorted(
        brute_force_components(generate_edges()).items()
    )
    assert 1 < len(iterations) <= 8
