"""Connected components by iterative graph contraction.

Each iteration merges every node into the best-ranked node of its neighbourhood, which shrinks a graph by
a constant factor in expectation when ranks are random (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). Even long chains therefore need few iterations, and the neighbours of a
high-degree node are only ever aggregated. A fully contracted component has no edges left and drops out.

Each iteration is materialized as a table, whose size Spark reads from its files. A checkpoint would inherit its
plan's size estimate, the product of three join input sizes. The estimate's digit count would triple with each
iteration, and after a dozen iterations computing it would take longer than processing the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebell.workspace import stored


def _find_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to its representative. The first iteration ranks by id, which collapses star graphs in one step."""
    rank_template = "{}" if iteration == 0 else f"xxhash64({{}}, {iteration})"
    best_endpoint = f"IF({rank_template.format('a')} <= {rank_template.format('b')}, a, b) AS better"
    candidates = edges.selectExpr("explode(array(a, b)) AS node", best_endpoint)
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(better, {rank_template.format('better')}) AS component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = (
        edges.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .where("new_a != new_b")
    )
    return relabelled.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, component` for every node in the edge list `a, b`. A component's id is one of its node ids."""
    edges = stored(edges, "edges")
    mappings = []
    while not edges.isEmpty():
        mappings.append(stored(_find_representatives(edges, len(mappings)), "merges"))
        edges = stored(_contract_edges(edges, mappings[-1]), "edges")
    labels = (
        mappings.pop() if mappings else edges.selectExpr("a AS node", "b AS component")
    )
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "later"), "component", "left")
        labels = joined.selectExpr("node", "coalesce(later, component) AS component")
    return labels
