"""Connected components for graphs of any size, using distributed union-find.

Each task contracts its local edges into stars. Alternating large-star and small-star rounds then merge the partial
components, and the number of rounds grows only logarithmically with component size (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.hot_keys import salted_join
from tallyhouse.sources.storage import ensure_checkpoint_dir

# Number of edges a task contracts in memory at a time.
LINKS_PER_CHUNK = 500_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root``, the smallest node in its component, for every non-root node that has an edge.

    The two columns of ``input_edges`` hold each edge's endpoints, which may be of any orderable type but not null.
    """
    ensure_checkpoint_dir(input_edges.sparkSession)
    edges = (
        input_edges.select(
            F.greatest(*input_edges.columns).alias("high"),
            F.least(*input_edges.columns).alias("low"),
        )
        .where(F.col("high") != F.col("low"))
        .distinct()
        .checkpoint()
    )
    edges = _contract_within_partitions(
        edges.coalesce(edges.count() // LINKS_PER_CHUNK + 1)
    ).checkpoint()
    while not _is_forest_of_stars(edges):
        edges = _contract_within_partitions(
            _small_star(_large_star(edges).checkpoint())
        ).checkpoint()
    return edges.toDF("node", "root")


def union_find(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run in-memory union-find over edges between integer node ids, returning the non-root nodes and their roots.

    The root of a component is its smallest node.
    """
    root = np.arange(n_nodes)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    nodes = np.flatnonzero(root != np.arange(n_nodes))
    return nodes, root[nodes]


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with stars over the same nodes, which eliminates most distributed rounds."""

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("high", "low") for batch in chunk]
        )
        node_ids = pc.unique(endpoints).sort()
        nodes, roots = union_find(
            len(node_ids), *np.split(pc.index_in(endpoints, node_ids).to_numpy(), 2)
        )
        return pa.record_batch(
            {"high": node_ids.take(nodes), "low": node_ids.take(roots)}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= LINKS_PER_CHUNK:
                yield contract_chunk(chunk)
                chunk = []
        if chunk:
            yield contract_chunk(chunk)

    return edges.mapInArrow(contract_partition, edges.schema)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    joined = salted_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    child = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        salted_join(edges, min_neighbours, ["high"])
        .select(child.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("hangs"), F.count("*").alias("degree")
    )
    return nodes.where((F.col("hangs") == 1) & (F.col("degree") > 1)).isEmpty()
