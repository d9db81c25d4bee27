import itertools
import random
from collections import Counter
from unittest import mock

import hypothesis
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardledger.operators import graph
from tests.support import collect_multiset

FEW_EXAMPLES = hypothesis.settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)
NODES = st.integers(-5, 40)


def run_connected_components(spark, pairs):
    edges = [(max(pair), min(pair)) for pair in pairs]
    return collect_multiset(
        graph.connected_components(spark.createDataFrame(edges, "high long, low long"))
    )


def reference_components(pairs):
    components = {node: {node} for pair in pairs for node in pair}
    for src, dst in pairs:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return Counter(
        (node, min(component), len(component)) for node, component in components.items()
    )


def reference_resolve_links(links):
    def traverse(start):
        node, visited = start, set()
        while node in links:
            if node in visited:
                return start, None, None, False
            visited.add(node)
            node = links[node]
        return start, node, len(visited), True

    return Counter(map(traverse, links))


def run_resolve_links(spark, links):
    return collect_multiset(
        graph.resolve_links(
            spark.createDataFrame(links.items(), "node long, target long")
        )
    )


@FEW_EXAMPLES
@hypothesis.given(
    st.lists(st.frozensets(NODES, min_size=2, max_size=2), min_size=25, max_size=40)
)
def test_connected_components_match_reference(spark, pairs):
    assert run_connected_components(spark, pairs) == reference_components(pairs)


def test_long_chains_converge_in_few_iterations(spark):
    shuffled = random.Random(3).sample(range(1000, 1200), 200)
    pairs = [*itertools.pairwise(range(200)), *itertools.pairwise(shuffled)]
    with mock.patch.object(
        graph, "materialize", wraps=graph.materialize
    ) as materialize_spy:
        assert run_connected_components(spark, pairs) == reference_components(pairs)
    assert materialize_spy.call_count <= 12


def test_shared_key_produces_linear_edge_count(spark):
    nodes_df = spark.range(5000).withColumn("key", F.lit("same"))
    assert graph.build_edges_from_shared_keys(nodes_df, "id", ["key"]).count() == 4999


@FEW_EXAMPLES
@hypothesis.given(st.dictionaries(NODES, NODES, min_size=25))
def test_resolve_links_matches_reference(spark, links):
    assert run_resolve_links(spark, links) == reference_resolve_links(links)


def test_resolve_links_distinguishes_long_chains_from_cycles(spark):
    chain = dict(itertools.pairwise(range(130)))
    cycle_with_tail = dict(itertools.pairwise(range(1000, 1300))) | {1299: 1100}
    links = chain | cycle_with_tail
    assert run_resolve_links(spark, links) == reference_resolve_links(links)
