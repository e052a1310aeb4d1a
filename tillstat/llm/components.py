"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructField, StructType

from tillstat.session import work_root


def saved(df: DataFrame) -> DataFrame:
    """`df` written to the shared checkpoint folder, from where any executor can read it again."""
    work_root(df.sparkSession)
    return df.checkpoint()


#: Bytes of a table that may be sent to every executor.
MOST_BROADCAST_BYTES = 50 << 20
#: Small tables are read by one task for so many bytes, or so many links.
TASK_BYTES = 16 << 20
TASK_LINKS = 250_000


def _bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(field.name), F.lit(0)) + 8
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return F.coalesce(F.octet_length(F.to_json(F.struct(field.name))), F.lit(0)) + 8
    return F.lit(8)


def measured(table: DataFrame) -> DataFrame:
    """`table`, saved, for a join with a table of texts: marked for broadcast if measured to be small.

    The texts then stay where they are; else the join shuffles them.
    """
    table = saved(table)
    size = table.agg(F.sum(sum(map(_bytes, table.schema), F.lit(0)))).first()[0] or 0
    table = table.coalesce(1 + size // TASK_BYTES)
    return F.broadcast(table) if size <= MOST_BROADCAST_BYTES else table


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")


def _relink(edges: DataFrame, tasks: int) -> DataFrame:
    """Link every neighbour of a node, and the node, to the least of them.

    The least neighbour is a partial aggregate and the join can be split by the
    planner, so a node with very many neighbours does not fall to one task.
    """
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return edges.join(least.coalesce(tasks), "a").coalesce(tasks)


def components(edges: DataFrame) -> DataFrame:
    """Columns (node, component): the least node that a node can reach, where that is not the node itself.

    `edges` has two columns of one orderable type, in any direction and with repeats.
    Nodes without links, and the least node of each component, have no row.  Each step alternates between
    larger and smaller neighbours, which turns every component into a star in a number
    of steps that grows with the logarithm of the graph; each is written to the
    checkpoint folder, so a lost executor costs one step at most.
    """
    a, b = edges.columns
    edges = saved(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct())
    # Links only become fewer; many tasks with few links each would cost more than the links.
    tasks, state = 1 + edges.count() // TASK_LINKS, None
    edges = edges.coalesce(tasks)
    while True:
        large = _relink(_both_ways(edges), tasks).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct().coalesce(tasks)
        linked = _relink(large, tasks)
        edges = saved(linked.select(F.col("b").alias("a"), F.col("low").alias("b")).union(linked.select("a", "low")).where("a != b").distinct().coalesce(tasks))
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
