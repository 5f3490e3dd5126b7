"""The vertices that hold a graph together, as rounds of DataFrame joins.

Without one of them its component falls into pieces. A search from the best
linked vertex of every component gives each vertex a level and a parent. An edge
outside this tree closes a ring: its two ends and all their ancestors up to the
common one stay connected whichever of them is taken out. So the edges outside
the tree are moved up level by level, each step ties a vertex's link to its
parent to the next one on the ring, and links tied together form one block. A
vertex leaves as many pieces as it has blocks, and the sizes of the subtrees
below it tell how large they are.

The number of rounds grows with the longest way from the best linked vertex,
which is short where hubs merge many groups. Each round writes its level as a
folder of one table, so plans stay small and a lost executor costs one round.
Ids other than integers are numbered first, so that rounds move numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.graph import connected_components, edge_ends, has_integer_ends, number_vertices, numbered_edges
from adpulse.session import RunTables, materialize, tune


class _Levels:
    """A table with one folder per level, written one at a time."""

    def __init__(self, tables: RunTables, name: str):
        self.spark, self.path, self.schema = tables.spark, tables.folder(name), None

    def write(self, level: int, rows: DataFrame) -> DataFrame:
        self.schema = rows.schema
        rows.write.parquet(f"{self.path}/level={level}")
        return self.level(level)

    def level(self, level: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/level={level}")

    def all(self) -> DataFrame:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.schema)
        return self.spark.read.schema(f"{columns}, level int").parquet(self.path)


def _search_tree(arcs: DataFrame, labels: DataFrame, tree: _Levels) -> int:
    """Write ``id, parent`` level by level, from each component's best linked vertex; returns the deepest level."""
    links = arcs.groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("links")).join(labels, "id")
    roots = links.groupBy("component").agg(F.max(F.struct("links", "id")).alias("best")).select("best.id")
    last = tree.write(0, roots.select("id", F.lit(None).cast(roots.schema["id"].dataType).alias("parent")))
    seen, depth = last, 0
    while not last.isEmpty():
        found = (last.select(F.col("id").alias("a")).join(arcs, "a")
                 .groupBy(F.col("b").alias("id")).agg(F.min("a").alias("parent")))
        # neighbours of a level lie on it, just above it or just below it
        depth += 1
        new = tree.write(depth, found.join(seen.select("id"), "id", "left_anti"))
        seen, last = last.unionByName(new), new
    return depth - 1


def _same_level(edges: DataFrame, tree: DataFrame) -> DataFrame:
    """Edges outside the tree as ``x, y, level``, both ends on one level.

    Where one end lay a level deeper its parent takes its place, and ``low, high`` ties the two.
    """
    first, second = (tree.select(F.col("id").alias(c), F.col("parent").alias(f"p{c}"), F.col("level").alias(f"l{c}")) for c in "vu")
    outside = (edges.join(first, "v").join(second, "u")
               .where(~F.col("pv").eqNullSafe(F.col("u")) & ~F.col("pu").eqNullSafe(F.col("v"))))
    deeper_v, deeper_u = F.col("lv") > F.col("lu"), F.col("lu") > F.col("lv")
    return outside.select(F.when(deeper_v, F.col("pv")).otherwise(F.col("v")).alias("x"),
                          F.when(deeper_u, F.col("pu")).otherwise(F.col("u")).alias("y"), F.least("lv", "lu").alias("level"),
                          F.when(deeper_v, F.col("v")).when(deeper_u, F.col("u")).alias("low"),
                          F.when(deeper_v, F.col("pv")).when(deeper_u, F.col("pu")).alias("high"))


def _climb(edges: DataFrame, level: DataFrame) -> DataFrame:
    """``x, px, y, py``: each pair of one level once, with both parents."""
    first, second = (level.select(F.col("id").alias(c), F.col("parent").alias(f"p{c}")) for c in "xy")
    pairs = edges.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct()
    return pairs.join(first, "x").join(second, "y").select("x", "px", "y", "py")


def cut_vertices(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Vertices without which their component falls into at least two pieces.

    Returns ``id, component`` (its smallest vertex), ``vertices`` (the component's, ``id`` included), ``pieces``
    and ``largest_piece``. Direction, repeats, self-loops and edges with a NULL end change nothing.
    """
    spark = tune(edges.sparkSession)
    edges = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    if not has_integer_ends(edges):
        with RunTables(spark) as tables:
            base = tables.store(edges, "cut-input")
            numbers = number_vertices(edge_ends(base), tables)
            found = cut_vertices(numbered_edges(base, numbers))
            names = numbers.withColumnRenamed("id", "name")
            for column in ("id", "component"):
                found = found.join(names, found[column] == names["n"]).withColumn(column, F.col("name")).drop("n", "name")
            return materialize(found, "cuts")
    with RunTables(spark) as tables:
        plain = (edges.select(F.greatest("src", "dst").alias("v"), F.least("src", "dst").alias("u"))
                 .where("src <> dst").distinct())
        e = tables.store(plain, "cut-edges")
        labels = connected_components(e, src="v", dst="u")
        arcs = e.select(F.col("v").alias("a"), F.col("u").alias("b"))
        arcs = tables.store(arcs.unionByName(arcs.select(F.col("b").alias("a"), F.col("a").alias("b"))), "cut-arcs")
        tree, rings, subtrees = (_Levels(tables, f"cut-{name}") for name in ("tree", "rings", "subtrees"))
        depth = _search_tree(arcs, labels, tree)
        outside = tables.store(_same_level(e, tree.all()), "cut-outside")

        rising, below = outside.select("x", "y").limit(0), None
        for d in range(depth, 0, -1):
            here = tree.level(d)
            ring = rings.write(d, _climb(rising.unionByName(outside.where(F.col("level") == d).select("x", "y")), here))
            rising = ring.where("px <> py").select(F.col("px").alias("x"), F.col("py").alias("y"))
            sized = here.withColumn("size", F.lit(1).cast("bigint"))
            if below is not None:
                sums = below.groupBy(F.col("parent").alias("id")).agg(F.sum("size").alias("under"))
                sized = here.join(sums, "id", "left").select("id", "parent", (1 + F.coalesce("under", F.lit(0))).cast("bigint").alias("size"))
            below = subtrees.write(d, sized)
        if depth < 1:
            return materialize(labels.selectExpr("id", "component", "0L AS vertices", "0L AS pieces", "0L AS largest_piece").limit(0), "cuts")

        ties = rings.all().select(F.expr("""inline(IF(px = py, array(struct(x AS low, y AS high)),
                                                  array(struct(x AS low, px AS high), struct(y AS low, py AS high))))"""))
        ties = ties.unionByName(outside.where("low IS NOT NULL").select("low", "high"))
        links = subtrees.all()
        blocks = connected_components(ties, links.select("id"), "low", "high").withColumnRenamed("component", "block")
        linked = links.join(blocks, "id")
        sides = (linked.select(F.col("parent").alias("id"), "block", "size", F.lit(False).alias("upward"))
                 .unionByName(linked.select("id", "block", F.lit(0).cast("bigint").alias("size"), F.lit(True).alias("upward")))
                 .groupBy("id", "block").agg(F.sum("size").alias("size"), F.max("upward").alias("upward")))
        down = F.when(~F.col("upward"), F.col("size"))
        found = (sides.groupBy("id").agg(F.count(F.lit(1)).alias("pieces"), F.coalesce(F.sum(down), F.lit(0)).alias("under"),
                                         F.max(down).alias("largest"), F.max("upward").alias("upward"))
                 .where("pieces > 1"))
        sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("vertices"))
        upper = F.when(F.col("upward"), F.col("vertices") - 1 - F.col("under"))
        return materialize(found.join(labels, "id").join(sizes, "component")
                           .select("id", "component", "vertices", "pieces", F.greatest("largest", upper).alias("largest_piece")), "cuts")
