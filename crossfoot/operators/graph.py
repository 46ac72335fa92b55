"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The number of iterations
is logarithmic in the path length, and the edge count never grows. Each step is an aggregation and
a join, so a node's neighbours are never collected in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.operators.joins import splittable_join
from crossfoot.sources.scratch import materialize

_MAX_BUFFERED_BATCHES = 100


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to its `component`, the minimum node connected to it. Roots are omitted."""
    edges_df = edges_df.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df.toDF("node", "component")


def contract_edges(edges_df: DataFrame) -> DataFrame:
    """Contract edges to per-node rows within each partition to avoid materializing dense clusters.

    `edges_df` has four integer columns: the two endpoints and their weights. A `node` may appear in
    several output rows, whose `neighbour_weight` values sum to the total weight of its neighbours.
    The links from each `node` to its `root` preserve the connectivity of the input graph.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while buffer := [*islice(batches, _MAX_BUFFERED_BATCHES)]:
            src, dst, *weights = map(np.asarray, pa.Table.from_batches(buffer).columns)
            nodes, node_idx = np.unique(np.concatenate([src, dst]), return_inverse=True)
            totals = np.zeros(len(nodes), np.int64)
            np.add.at(totals, node_idx, np.concatenate(weights[::-1]))
            roots = np.arange(len(nodes))
            neighbour_idx = np.roll(node_idx, len(src))
            while (roots[node_idx] != roots[neighbour_idx]).any():
                np.minimum.at(roots, roots[node_idx], roots[neighbour_idx])
                while (roots != roots[roots]).any():
                    roots = roots[roots]
            yield pa.record_batch(
                {"node": nodes, "root": nodes[roots], "neighbour_weight": totals}
            )

    cast_df = edges_df.select(*[F.col(name).cast("long") for name in edges_df.columns])
    return cast_df.mapInArrow(
        contract_partition, "node long, root long, neighbour_weight long"
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = splittable_join(edges_df, min_neighbours_df, ["low"])
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = splittable_join(edges_df, _min_neighbours(edges_df), ["high"])
    return joined_df.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees_df.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()
