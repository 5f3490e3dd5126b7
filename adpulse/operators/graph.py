"""Connected components of an undirected graph, as iterated DataFrame rounds.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which finish in
a logarithmic number of rounds even on long chains, unlike plain label
propagation.

Each half round takes the smallest neighbour of every vertex and joins it back
to the edges. The smallest neighbours are written as a table of one row per
vertex before the join: both join sides are then plain scans behind a shuffle,
which is the shape adaptive execution can split when a hub vertex owns a
large share of the edges. The tables of a run live in the shared checkpoint
folder, so lineage stays one step long and a lost executor costs at most one
step; all but the labels are removed when the run ends.

Most components are small and become stars early. Each round first sets these
aside, so later rounds carry only the edges of components still being merged.

Vertex ids may be of any orderable type (strings, longs); every component
is labelled with its smallest vertex. Ids other than integers are numbered in
their own order first, and the rounds move numbers instead of long ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from adpulse.session import RunTables, materialize, tune


def _oriented(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Edges as (v, u) with v > u; self-loops and repeats dropped."""
    return (edges.select(F.greatest(F.col(src), F.col(dst)).alias("v"),
                         F.least(F.col(src), F.col(dst)).alias("u"))
            .where(F.col("v") != F.col("u"))
            .distinct())


def smallest_neighbours(edges: DataFrame) -> DataFrame:
    """``n, m``: per larger end ``n``, its smallest neighbour ``m``."""
    return edges.groupBy(F.col("v").alias("n")).agg(F.min("u").alias("m"))


def large_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its closed neighbourhood.

    With edges stored as (v, u), v > u, the larger neighbours of ``u`` are
    exactly the ``v`` of its edges, and the smallest node around ``u`` is its
    entry in ``smallest``, or ``u`` itself.
    """
    joined = edges.join(smallest, edges["u"] == smallest["n"], "left")
    # repeats are left for the small-star step, whose final distinct removes them
    return joined.select(edges["v"].alias("v"), F.coalesce(smallest["m"], edges["u"]).alias("u"))


def small_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    spokes = edges.join(smallest, edges["v"] == smallest["n"]).select(edges["u"].alias("a"), smallest["m"].alias("b"))
    hubs = smallest.select(F.col("n").alias("a"), F.col("m").alias("b"))
    return _oriented(spokes.unionByName(hubs), "a", "b")


def _unsettled(e: DataFrame) -> DataFrame:
    """``x``: vertices with a smaller neighbour that keep their component from being a star around its smallest vertex."""
    # One aggregate per vertex: its smaller neighbours (as a leaf) and whether
    # it is also somebody's smaller neighbour (a centre).
    roles = (e.select(F.col("v").alias("x"), F.col("u").alias("partner"), F.lit(False).alias("centre"))
             .unionByName(e.select(F.col("u").alias("x"), F.lit(None).cast(e.schema["u"].dataType).alias("partner"),
                                   F.lit(True).alias("centre"))))
    per_vertex = roles.groupBy("x").agg(F.min("partner").alias("lo"), F.max("partner").alias("hi"),
                                        F.max(F.col("centre").cast("int")).alias("centre"))
    leaf = F.col("lo").isNotNull()
    return per_vertex.where(leaf & ((F.col("lo") != F.col("hi")) | (F.col("centre") == 1))).select("x")


def _mark_open(e: DataFrame, unsettled: DataFrame) -> DataFrame:
    """``v, u, open``: edges are open unless their whole component is a star."""
    # A centre that is settled, and whose neighbours all are, has no other vertex in its component.
    centres = (e.join(unsettled, e["v"] == unsettled["x"]).select(F.col("u").alias("c"))
               .unionByName(unsettled.select(F.col("x").alias("c"))).distinct())
    return e.join(centres, e["u"] == centres["c"], "left").select("v", "u", F.col("c").isNotNull().alias("open"))


def _star_forest(e: DataFrame, tables: RunTables) -> DataFrame:
    """``v, u``: every vertex but the smallest of its component once, beside that smallest vertex."""
    stars = None
    while True:
        unsettled = tables.store(_unsettled(e), "cc-unsettled")
        if unsettled.isEmpty():
            return e if stars is None else stars.unionByName(e)
        marked = tables.store(_mark_open(e, unsettled), "cc-marked")
        done, e = marked.where(~F.col("open")).select("v", "u"), marked.where("open").select("v", "u")
        stars = done if stars is None else stars.unionByName(done)
        large = tables.store(large_star(e, tables.store(smallest_neighbours(e), "cc-smallest")), "cc-large")
        e = tables.store(small_star(large, tables.store(smallest_neighbours(large), "cc-smallest")), "cc-edges")


def number_vertices(ids: DataFrame, tables: RunTables) -> DataFrame:
    """``id, n`` for every distinct ``id`` but NULL; a smaller id has a smaller number."""
    return tables.store(ids.where(F.col("id").isNotNull()).distinct().orderBy("id")
                        .select("id", F.monotonically_increasing_id().alias("n")), "vertex-numbers")


def numbered_edges(edges: DataFrame, numbers: DataFrame) -> DataFrame:
    """``src, dst`` as numbers; self-loops and edges with a NULL end are left out."""
    first, second = (numbers.select(F.col("id").alias(end), F.col("n").alias(f"{end}_n")) for end in ("src", "dst"))
    return (edges.where("src <> dst").join(first, "src").join(second, "dst")
            .select(F.col("src_n").alias("src"), F.col("dst_n").alias("dst")))


def edge_ends(edges: DataFrame) -> DataFrame:
    """``id``: both ends of every edge, repeats included."""
    loop = F.col("src").eqNullSafe(F.col("dst"))
    return edges.select(F.explode(F.when(loop, F.array("src")).otherwise(F.array("src", "dst"))).alias("id"))


def has_integer_ends(edges: DataFrame) -> bool:
    """True when ``src`` and ``dst`` are integers, which need no numbers."""
    return all(isinstance(edges.schema[end].dataType, IntegralType) for end in ("src", "dst"))


def connected_components(edges: DataFrame, vertices: DataFrame | None = None,
                         src: str = "src", dst: str = "dst", vertex: str = "id") -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``edges`` holds undirected edges in ``src``/``dst``; direction, repeats
    and self-loops change nothing. ``vertices`` (column ``vertex``) adds
    vertices that may have no edge; every edge endpoint is a vertex too.
    Returns ``id, component``.
    """
    spark = tune(edges.sparkSession)
    with RunTables(spark) as tables:
        # Written first: the rounds then plan over two plain columns, however
        # large the expressions that produced the edges were.
        base = tables.store(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")), "cc-input")
        ids = edge_ends(base)
        if vertices is not None:
            ids = ids.unionByName(vertices.select(F.col(vertex).alias("id")))
        if has_integer_ends(base):
            ids = ids.where(F.col("id").isNotNull()).distinct()
            keys = _star_forest(tables.store(_oriented(base, "src", "dst"), "cc-edges"), tables)
            labels = ids.join(keys, ids["id"] == keys["v"], "left").select("id", F.coalesce("u", "id").alias("component"))
        else:
            numbers = number_vertices(ids, tables)
            forest = _star_forest(tables.store(_oriented(numbered_edges(base, numbers), "src", "dst"), "cc-edges"), tables)
            keys = forest.join(numbers.select(F.col("n").alias("u"), F.col("id").alias("key")), "u").select("v", "key")
            labels = (numbers.join(keys, numbers["n"] == keys["v"], "left")
                      .select("id", F.coalesce("key", "id").alias("component")))
        # written once: callers often use the labels twice (members and joins)
        return materialize(labels, "cc-labels")
