"""Connected components of a graph too large for a single machine.

Nodes are hash-partitioned, and each partition receives the edges of its own nodes. It contracts
them into two-level stars: a node points to the smallest connected node in its own partition, and
only that node points to the smallest node overall. This limits skew: even a component with a third
of all nodes has just one edge per partition to its root. Iteration stops when no partition changes
an edge (based on Kim, Han and Park, "UniCon", 2022).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from milkshed.llm.words import mix64
from milkshed.sources.scratch import materialize, ensure_materialized
from milkshed.workers import map_batches

EDGES_PER_PARTITION = 500_000
STAR_EDGES_SCHEMA = """node bigint, parent bigint, component bigint, node_part int, parent_part int,
    is_home boolean, moved boolean"""


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the two-column ``edges`` with its ``component``.

    A component is identified by its smallest node, which is itself omitted from the result.
    """
    edges = ensure_materialized(edges.toDF("node", "parent").filter("node != parent"))
    if not (num_edges := edges.count()):
        return edges.toDF("node", "component")
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        num_edges // EDGES_PER_PARTITION,
    )

    def contract_batch(batch, _):
        yield from _contract_partition(batch, num_partitions, home=-1).to_batches()

    def contract_group(key, table):
        return _contract_partition(table, num_partitions, home=key[0].as_py())

    # The first two passes send no edge to its parent's partition, reducing high-degree node skew.
    stars = map_batches(edges, contract_batch, StructType.fromDDL(STAR_EDGES_SCHEMA))
    stars = stars.groupBy("node_part").applyInArrow(contract_group, STAR_EDGES_SCHEMA)
    endpoint_partitions = (
        "explode(array_distinct(array(node_part, parent_part))) AS part"
    )
    while True:
        by_partition = stars.selectExpr(endpoint_partitions, "node", "parent").groupBy(
            "part"
        )
        stars = materialize(
            by_partition.applyInArrow(contract_group, STAR_EDGES_SCHEMA)
        )
        if not stars.filter("moved").count():
            return stars.filter("is_home").select("node", "component")


def _contract_partition(
    edges: pa.Table | pa.RecordBatch, num_partitions: int, home: int
) -> pa.Table:
    endpoints = np.stack([edges["node"].to_numpy(), edges["parent"].to_numpy()]).astype(
        np.int64
    )
    nodes, (low, high) = np.unique(np.sort(endpoints, axis=0), return_inverse=True)
    root = find_local_roots(len(nodes), low, high)
    partition = (mix64(nodes) % np.uint64(num_partitions)).astype(np.int32)
    _, centers, star_ids = np.unique(
        root * num_partitions + partition, return_index=True, return_inverse=True
    )
    indices = np.arange(len(nodes))
    parent = np.where(centers[star_ids] == indices, root, centers[star_ids])
    columns = {
        "node": nodes,
        "parent": nodes[parent],
        "component": nodes[root],
        "node_part": partition,
        "parent_part": partition[parent],
        "is_home": partition == home,
        "moved": np.full(len(nodes), (parent[high] != low).any()),
    }
    return pa.table(columns).filter(root != indices)


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, using vectorised union-find.

    Each round attaches every tree to its smallest neighbour and compresses paths, until no edge
    connects two different trees.
    """
    root = np.arange(num_nodes)
    while not np.array_equal(src_root := root[src], dst_root := root[dst]):
        np.minimum.at(
            root, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root
