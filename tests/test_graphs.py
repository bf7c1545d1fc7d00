"""Tests that compare the iterative algorithms with exact reference solutions."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, groupby, pairwise
from random import Random

import numpy as np
import pytest

from tests.comparison import connect_duckdb
from tests.rows import make_df, values
from tillhouse.analytics import queries
from tillhouse.operators.graph import connected_components, pagerank
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.markov import with_removal_effects
from tillhouse.session import default_settings
from tillhouse.sql_statements import statement


def exact_pagerank(edges: list[tuple]) -> dict[str, float]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    size = len(nodes)
    index = {node: i for i, node in enumerate(nodes)}
    transition_matrix = np.zeros((size, size))
    for source, target, weight in edges:
        transition_matrix[index[target], index[source]] = weight
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1 / size
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(size) - 0.85 * transition_matrix, np.full(size, 0.15 / size)
            ),
        )
    )


def conversion_probability(
    journeys: list[list], removed_state: str | None = None
) -> float:
    """Return the probability of going from start `()` to conversion `True` avoiding `removed_state`."""
    transition_counts = Counter(
        transition for journey in journeys for transition in pairwise([(), *journey])
    )
    outgoing_counts = Counter(state for state, _ in transition_counts.elements())
    index = {state: i for i, state in enumerate(outgoing_counts)}
    transition_matrix = np.zeros((len(index), len(index)))
    conversion_probs = np.zeros(len(index))
    for (state, next_state), count in transition_counts.items():
        if next_state is True:
            conversion_probs[index[state]] = count / outgoing_counts[state]
        elif next_state not in (False, removed_state):
            transition_matrix[index[state], index[next_state]] = (
                count / outgoing_counts[state]
            )
    return np.linalg.solve(np.eye(len(index)) - transition_matrix, conversion_probs)[
        index[()]
    ]


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    chain = [f"chain{i}" for i in range(200)]
    Random(0).shuffle(chain)
    spokes = [f"spoke{i}" for i in range(100)]
    edges = [
        *pairwise(chain),
        *(("hub", spoke) for spoke in spokes),
        *pairwise("abca"),
        "ab",
        "zz",
    ]
    labels_df = connected_components(
        make_df(spark, "source string, target string", edges)
    )

    components = groupby(values(labels_df, "component", "node"), key=lambda row: row[0])
    assert {frozenset(node for _, node in members) for _, members in components} == {
        frozenset(chain),
        frozenset(["hub", *spokes]),
        frozenset("abc"),
    }


def test_pagerank_matches_exact_solution_with_salted_hubs(spark):
    pages = [f"page{i}" for i in range(8)]
    edges = [("home", page, 1 / 8) for page in pages] + [
        (page, "home", 0.5) for page in pages[:6]
    ]
    edges += [(page, "", 0.5) for page in pages[:6]]
    edges_df = make_df(spark, "source string, target string, share double", edges)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ranks_df = pagerank(edges_df, edges_per_lane=3)
    assert dict(ranks_df.collect()) == pytest.approx(exact_pagerank(edges), rel=1e-3)


@pytest.mark.parametrize("extract", ["small_extract", "odd_extract"])
def test_page_importance_matches_exact_pagerank_within_tolerance(
    request, spark, extract
):
    folder = request.getfixturevalue(extract)
    transitions = connect_duckdb(folder).sql(statement("page_transitions"))
    expected = exact_pagerank(
        transitions.select("from_page, to_page, share").fetchall()
    )
    assert dict(queries.page_importance(spark, folder).collect()) == pytest.approx(
        expected, 1e-3
    )


@pytest.mark.parametrize("extract", ["small_extract", "odd_extract"])
def test_markov_attribution_matches_exact_removal_effects(request, spark, extract):
    folder = request.getfixturevalue(extract)
    sessions = connect_duckdb(folder).sql(
        f"SELECT customer_id, referral_source, converted FROM ({statement('session_summary')}) "
        "WHERE customer_id NOTNULL AND referral_source NOTNULL ORDER BY 1, started_at, session_id"
    )
    journeys = []
    for _, customer_sessions in groupby(
        sessions.fetchall(), key=lambda session: session[0]
    ):
        sources = []
        for _, source, converted in customer_sessions:
            sources.append(source)
            if converted:
                journeys.append([*sources, True])
                sources = []
        journeys += [[*sources, False]] if sources else []

    effects = {
        source: 1
        - conversion_probability(journeys, source) / conversion_probability(journeys)
        for source in {source for journey in journeys for source in journey[:-1]}
    }
    attribution_scale = sum(journey[-1] for journey in journeys) / sum(effects.values())
    actual = queries.markov_channel_attribution(spark, folder).collect()
    assert {row[0]: row[1:] for row in actual} == {
        source: pytest.approx(
            (
                sum(source in journey for journey in journeys),
                effect,
                effect * attribution_scale,
            )
        )
        for source, effect in effects.items()
    }


def test_iterative_removal_effects_match_matrix_solution(spark):
    state_rows = [("a", 9, 3), ("b", 8, 1), ("", 2, 0)]
    states_df = make_df(spark, "state string, visits long, successes long", state_rows)
    transition_rows = [("a", "b", 2), ("b", "a", 1), ("b", "", 2)]
    transitions_df = make_df(
        spark, "state string, next_state string, moves long", transition_rows
    )
    expected = dict(
        values(with_removal_effects(states_df, transitions_df), "state", "lost")
    )
    iterative_df = with_removal_effects(
        states_df, transitions_df, max_states_for_matrix=1
    )
    assert dict(values(iterative_df, "state", "lost")) == pytest.approx(expected)


def test_long_tail_state_elimination_preserves_removal_effects(spark):
    rng = Random(2)
    tail = [f"blog{i}" for i in range(60)]
    journeys = [[*rng.sample("abc", 1), name, rng.choice("abc")] for name in tail * 2]
    journeys += [
        ["a", *tail[:4]],
        [tail[2], tail[9], "b", "b"],
        ["lonely"],
        *map(list, ["ab"] * 9),
    ]
    journeys = [[*states, rng.random() < 0.4] for states in journeys] + [
        ["a", "end", False]
    ]
    transition_counts = Counter(
        transition for journey in journeys for transition in pairwise(journey)
    )
    visits = Counter(state for state, _ in transition_counts.elements())
    state_rows = [
        (state, count, transition_counts[state, True])
        for state, count in visits.items()
    ]
    transition_rows = [
        (*pair, count)
        for pair, count in transition_counts.items()
        if isinstance(pair[1], str)
    ]

    effects_df = with_removal_effects(
        make_df(spark, "state string, visits long, successes long", state_rows),
        make_df(spark, "state string, next_state string, moves long", transition_rows),
        max_states_for_matrix=3,
    )
    expected = {
        state: len(journeys)
        * (conversion_probability(journeys) - conversion_probability(journeys, state))
        for state in visits
    }
    assert dict(values(effects_df, "state", "lost")) == pytest.approx(
        expected, abs=1e-9
    )


def test_removal_effects_cover_all_states_above_matrix_limit(spark):
    """Each of 1,000 blogs is visited once from the home page and leads back to it."""
    blogs = [f"blog{i}" for i in range(1000)]
    state_rows = [("home", 2000, 1000), *((blog, 1, 0) for blog in blogs)]
    transition_rows = [
        row for blog in blogs for row in (("home", blog, 1), (blog, "home", 1))
    ]
    effects_df = with_removal_effects(
        make_df(spark, "state string, visits long, successes long", state_rows),
        make_df(spark, "state string, next_state string, moves long", transition_rows),
    )
    expected = {"home": 1000} | dict.fromkeys(blogs, 1000 / 1001)
    assert dict(values(effects_df, "state", "lost")) == pytest.approx(expected)


@pytest.mark.parametrize(
    "query", [queries.page_importance, queries.markov_channel_attribution]
)
def test_empty_clickstream_returns_no_rows(spark, empty_extract, query):
    assert query(spark, empty_extract).collect() == []


@pytest.mark.parametrize("rare_items", [0, 1000])
def test_frequent_itemsets_match_brute_force_counts(spark, rare_items):
    rng = Random(1)
    baskets = [sorted(rng.sample("abcdefg", rng.randint(1, 5))) for _ in range(60)]
    counts = Counter(
        items
        for basket in baskets
        for size in range(2, 6)
        for items in combinations(basket, size)
    )
    baskets[0] += sorted(f"rare{i}" for i in range(rare_items))

    itemsets_df = find_frequent_itemsets(
        make_df(spark, "items array<string>", [[items] for items in baskets]), 4
    )
    assert {tuple(items): count for items, count in itemsets_df.collect()} == {
        items: count for items, count in counts.items() if count >= 4
    }
