"""Connected components of a graph with 64-bit node IDs, using a local union-find in each task.

Near-duplicates form dense clusters, which a task can collapse in one step. A join-only iteration
would only shrink them by a constant factor.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from tidemart.llm.corpus import ship_package_to_workers
from tidemart.operators.joins import skew_join
from tidemart.session import measured


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to a representative of its ``component``.

    In each iteration, tasks run union-find on their local edges, and every node is merged into the
    proposed root with the lowest random priority. The contracted edges feed the next iteration, and
    the number of iterations is logarithmic. No task holds much more than ``links_per_task`` edges.
    """
    ship_package_to_workers(edges.sparkSession)
    mappings = []
    edges = measured(edges)
    while (num_edges := edges.count()) or not mappings:
        propose_roots = partial(
            _propose_roots, seed=len(mappings), limit=links_per_task
        )
        proposals = edges.coalesce(num_edges // links_per_task + 1).mapInArrow(
            propose_roots, "node LONG, root LONG, priority LONG"
        )
        mappings.append(
            measured(
                proposals.groupBy("node").agg(
                    min_by("root", "priority").alias("component")
                )
            )
        )
        contracted = _relabel(
            _relabel(edges, "a", mappings[-1]), "b", mappings[-1]
        ).filter("a <> b")
        edges = measured(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
    components = mappings.pop()
    while mappings:
        components = measured(_relabel(mappings.pop(), "component", components))
    return components


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each (``left``, ``right``) pair and return the smallest member of every node's set."""
    while not np.array_equal(left := roots[left], right := roots[right]):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _propose_roots(
    batches: Iterator[pa.RecordBatch], seed: int, limit: int
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= limit:
            yield _find_local_roots(pa.Table.from_batches(buffered), seed)
            buffered = []
    if buffered:
        yield _find_local_roots(pa.Table.from_batches(buffered), seed)


def _find_local_roots(edges: pa.Table, seed: int) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    # The xorshift and the odd multiplier are both invertible, so node priorities never collide.
    hashes = endpoints.view(np.uint64)
    for multiplier in (
        np.random.default_rng(seed).integers(1 << 64, size=2, dtype=np.uint64) | 1
    ):
        hashes = (hashes ^ hashes >> 32) * multiplier
    priorities, first_indices, local_ids = np.unique(
        hashes.view(np.int64), return_index=True, return_inverse=True
    )
    roots = union_sets(np.arange(len(first_indices)), *local_ids.reshape(2, -1))
    return pa.record_batch(
        {
            "node": endpoints[first_indices],
            "root": endpoints[first_indices[roots]],
            "priority": priorities[roots],
        }
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = skew_join(df, labels.toDF(column, "label"), [column], "left")
    return joined.withColumn(column, coalesce("label", column)).select(*df.columns)
