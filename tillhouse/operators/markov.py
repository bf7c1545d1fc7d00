"""Removal effects for a Markov chain estimated from complete journeys.

A fixed number of the most visited states (hubs) form a small dense matrix. The remaining states
are a long tail that walks cross briefly between hubs. Spark expands those tail paths until none
continues with probability above 1e-12, then adds them to the matrix (a Schur complement). Cost
scales with the number of connected tail state pairs, rather than quadratically with all states.

Sparse matrices are DataFrames of `source`, `target` and `weight`. A null target denotes success.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, desc, greatest, lit

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.operators.frames import union_all
from tillhouse.sources.scratch import materialize

# Limits the dense hub matrix to 2 MB.
MAX_STATES_FOR_MATRIX = 500
_NEGLIGIBLE_PROBABILITY = 1e-12

# Index of the success state in the hub matrix. Hub indices follow it.
_SUCCESS_INDEX = 0


def with_removal_effects(
    states: DataFrame,
    transition_counts: DataFrame,
    max_states_for_matrix: int = MAX_STATES_FOR_MATRIX,
) -> DataFrame:
    """Add `lost` to each state: the expected number of successful walks that pass through it.

    `states` has each `state` with its `visits` and the `successes` that directly followed it.
    `transition_counts` has the number of `moves` from `state` to `next_state`. Both should be
    materialised.

    A walk through a state has exactly one last exit from it, and expected visits equal the
    observed visits. So `lost` is the state's visits times its escape probability: the probability
    of reaching success from the state without returning to it.
    """
    top_states = states.orderBy(desc("visits"), "state").take(max_states_for_matrix)
    transitions = materialize(
        union_all(
            [transition_counts, states.select("state", col("successes").alias("moves"))]
        )
        .join(states, "state")
        .select("state", "next_state", col("moves") / col("visits"))
        .toDF("source", "target", "weight")
    )
    escape_probs = _escape_probabilities(transitions, [row.state for row in top_states])
    lost_successes = col("visits") * greatest("escape", lit(0.0))
    return (
        states.join(escape_probs, "state", "left")
        .withColumn("lost", lost_successes)
        .drop("escape")
    )


def _hub_visits(transitions: DataFrame, hubs: list[str]) -> DataFrame:
    """Compute expected visits from each hub to each hub or success, keyed by matrix index."""
    transition_matrix = np.zeros((len(hubs) + 1, len(hubs) + 1))
    entries = transitions.groupBy(
        _hub_index("source", hubs), _hub_index("target", hubs)
    ).sum("weight")
    for source, target, weight in entries.collect():
        transition_matrix[source, target] = weight
    visits = _fundamental_matrix(transition_matrix)
    entries = pa.table(
        [*visits.nonzero(), visits[visits.nonzero()]], ["source", "target", "weight"]
    )
    return transitions.sparkSession.createDataFrame(entries)


def _fundamental_matrix(transition_matrix: np.ndarray) -> np.ndarray:
    """Invert `I - transition_matrix` by pivoting on one intermediate state at a time.

    Avoids `np.linalg.inv`, which deadlocks on larger matrices in NumPy 2.3.5 once the process has
    forked, as it does to start Spark.
    """
    path_weights = transition_matrix.copy()
    for pivot in range(len(path_weights)):
        path_weights += np.outer(path_weights[:, pivot], path_weights[pivot]) / (
            1 - path_weights[pivot, pivot]
        )
    return np.eye(len(path_weights)) + path_weights


def _escape_probabilities(transitions: DataFrame, hubs: list[str]) -> DataFrame:
    """Divide each state's success probability by its expected self-visits, including the start."""
    from_hub = col("source").isin(hubs)
    to_tail = col("target").isNotNull() & ~col("target").isin(hubs)
    tail_transitions = transitions.filter(~from_hub)
    tail_visits = _expected_visits(
        tail_transitions.select("source").distinct(), tail_transitions.filter(to_tail)
    )
    tail_exits = materialize(
        _multiply_matrices(tail_visits, tail_transitions.filter(~to_tail))
    )
    hub_to_tail = transitions.filter(from_hub & to_tail)
    hub_visits = _hub_visits(
        transitions.filter(from_hub & ~to_tail).union(
            _multiply_matrices(hub_to_tail, tail_exits)
        ),
        hubs,
    )

    # Each state's paths to and from the hubs. A hub maps to itself with weight 1 both ways.
    hub_identity = (
        transitions.filter(from_hub)
        .select("source", _hub_index("source", hubs), lit(1.0))
        .distinct()
    )
    outbound = tail_exits.select("source", _hub_index("target", hubs), "weight").union(
        hub_identity
    )
    tail_inbound = _multiply_matrices(hub_to_tail, tail_visits).select(
        "target", _hub_index("source", hubs), "weight"
    )
    inbound = tail_inbound.union(hub_identity).toDF("state", "target", "entering")
    success_targets = transitions.select(
        "source", lit(_SUCCESS_INDEX), lit(1.0)
    ).distinct()
    paths_via_hubs = (
        outbound.toDF("state", "source", "leaving")
        .join(inbound.union(success_targets), "state")
        .join(hub_visits, ["source", "target"])
        .withColumn("weight", col("leaving") * col("weight") * col("entering"))
        .select("state", (col("target") == _SUCCESS_INDEX).alias("succeeds"), "weight")
    )
    paths_within_tail = tail_visits.filter("source = target").select(
        "source", lit(False), "weight"
    )
    is_success = col("succeeds")
    escape_prob = sum_or_zero("weight", where=is_success) / sum_or_zero(
        "weight", where=~is_success
    )
    return (
        paths_via_hubs.union(paths_within_tail)
        .groupBy("state")
        .agg(escape_prob.alias("escape"))
    )


def _expected_visits(start_states: DataFrame, transitions: DataFrame) -> DataFrame:
    """Compute expected visits to each state from each start state, using only `transitions`."""
    frontier = materialize(
        start_states.withColumns({"target": col("source"), "weight": lit(1.0)})
    )
    frontiers = [frontier]
    while not frontier.filter(col("weight") > _NEGLIGIBLE_PROBABILITY).isEmpty():
        frontier = materialize(_multiply_matrices(frontier, transitions))
        frontiers.append(frontier)
    return materialize(_sum_path_weights(union_all(frontiers), col("weight")))


def _multiply_matrices(left: DataFrame, right: DataFrame) -> DataFrame:
    paths = left.toDF("source", "via", "first").join(
        right.toDF("via", "target", "second"), "via"
    )
    return _sum_path_weights(paths, col("first") * col("second"))


def _sum_path_weights(paths: DataFrame, weight: Column) -> DataFrame:
    return paths.groupBy("source", "target").agg(F.sum(weight).alias("weight"))


def _hub_index(state_column: str, hubs: list[str]) -> Column:
    hub_array = lit(hubs).cast("array<string>")
    return coalesce(
        array_position(hub_array, col(state_column)), lit(_SUCCESS_INDEX)
    ).alias(state_column)
