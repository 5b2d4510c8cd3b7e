"""Connected components and PageRank as iterative joins, materialized to shared storage to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from tidemart.operators.joins import skew_join
from tidemart.session import materialize, measured

_ITERATIONS_PER_CHECK = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with a representative node of its ``component``.

    Each node is contracted into the member of its neighbourhood with the smallest hash, and this repeats
    on the contracted graph with a new hash. Even a long chain takes only O(log n) iterations
    (Bögeholz, Brand and Todor: In-database connected component analysis, 2020).
    """
    mappings = []
    edges = materialize(edges)
    while not mappings or not edges.isEmpty():
        mapping = materialize(
            edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, near)")
            .groupBy("node")
            .agg(expr(f"min_by(near, xxhash64({len(mappings)}, near)) AS component"))
        )
        mappings.append(mapping)
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping), "b", mapping
        ).filter("a <> b")
        # A checkpoint would keep the size estimate, which is cubed each iteration until planning alone takes hours.
        edges = measured(
            contracted_edges.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )
    components = mappings.pop()
    while mappings:
        components = materialize(
            _relabel_nodes(mappings.pop(), "component", components)
        )
    return components


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_lookup = labels.selectExpr(f"node AS {column}", "component AS _label")
    return (
        skew_join(df, label_lookup, [column], "left")
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from the edges (``source``, ``target``, ``weight``).

    Dangling nodes distribute their score uniformly, like the random jump, so the scores are
    proportional to the solution of mass = 1 + damping * inflow(mass). If an iteration changes no mass
    by more than e, the relative error is at most e for each mass and 2e for each score.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping is at least 0 and below 1, not {damping}")
    out_weights = edges.groupBy("source").agg(expr("sum(weight) AS leaving"))
    transitions = skew_join(edges, out_weights, ["source"]).selectExpr(
        "source AS node",
        "target",
        f"{damping}D * weight / leaving AS share",
        "0D AS jump",
    )
    links = materialize(transitions.union(nodes.selectExpr("node", "node", "0D", "1D")))
    masses = nodes.selectExpr("node", "1D AS mass")
    while True:
        for _ in range(_ITERATIONS_PER_CHECK):
            # The hint lets these iterations reuse a single shuffle of the links.
            masses = (
                links.join(masses.hint("shuffle_hash"), "node")
                .groupBy("target")
                .agg(
                    expr("sum(jump + share * mass) AS mass"),
                    expr("sum(jump * mass) AS before"),
                )
                .withColumnRenamed("target", "node")
            )
        masses = materialize(masses)
        stat_exprs = [
            "count(*)",
            "sum(mass)",
            "sum(mass - before)",
            "max(abs(mass - before))",
        ]
        num_nodes, total_mass, total_delta, max_delta = masses.selectExpr(
            *stat_exprs
        ).collect()[0]
        if not num_nodes or max_delta <= 0.4 * tolerance:
            return masses.select("node", (col("mass") / total_mass).alias("score"))
        # Total mass is the slowest to converge, so rescale it to balance inflow and outflow.
        masses = masses.select(
            "node",
            (1 + (col("mass") - 1) * num_nodes / (num_nodes - total_delta)).alias(
                "mass"
            ),
        )
