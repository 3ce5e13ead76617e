"""Graph algorithms on the friendship graph, written as DataFrame joins and aggregations.

The undirected graph G has the pairs of ``agora.operators.graph.friend_pairs`` as
edges (a friendship listed by either side counts; self-listings are ignored).
Iterative algorithms write each round's state as a table in the checkpoint folder, so
lineage stays short and a lost executor costs at most one round.

Degree orientation is used wherever neighbourhoods meet (triangles): every edge points
from the endpoint with the smaller ``(degree, id)`` to the larger, which bounds each
node's out-degree by O(sqrt(m)) and the total work by O(m^1.5), so hub users do not
produce quadratic intermediate results.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.operators.graph import LISTED_EDGES_CTE, out_degrees
from agora.runtime import materialize

# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results over the raw tables; the tests compare with it.

GRAPH_CTE = f"""
{LISTED_EDGES_CTE},
und AS (SELECT user_a AS src, user_b AS dst FROM pairs UNION ALL SELECT user_b, user_a FROM pairs),
nodes AS (SELECT DISTINCT src AS user_id FROM und),
deg AS (SELECT src AS user_id, count(*) AS degree FROM und GROUP BY src),
tri AS (
  SELECT x.src AS user_id, count(*) AS t2
  FROM und x JOIN und y ON x.src = y.src AND x.dst < y.dst
  JOIN pairs p ON p.user_a = x.dst AND p.user_b = y.dst
  GROUP BY x.src
)
"""

TRIANGLE_COUNTS_SQL = f"""
WITH {GRAPH_CTE}
SELECT n.user_id, CAST(coalesce(t.t2, 0) AS BIGINT) AS triangles
FROM nodes n LEFT JOIN tri t USING (user_id)
"""

CLUSTERING_COEFFICIENTS_SQL = f"""
WITH {GRAPH_CTE}
SELECT d.user_id, d.degree, CAST(coalesce(t.t2, 0) AS BIGINT) AS triangles,
       CASE WHEN d.degree >= 2 THEN 2.0 * coalesce(t.t2, 0) / (d.degree * (d.degree - 1)) END AS coefficient
FROM deg d LEFT JOIN tri t USING (user_id)
"""

CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {GRAPH_CTE},
all_nodes AS (SELECT user_id FROM nodes UNION SELECT user_id FROM edges),
reach(user_id, root) AS (
  SELECT user_id, user_id FROM all_nodes
  UNION
  SELECT u.dst, r.root FROM reach r JOIN und u ON u.src = r.user_id
)
SELECT user_id, min(root) AS component_id FROM reach GROUP BY user_id
"""

FRIEND_HOP_DISTANCES_SQL = f"""
WITH RECURSIVE {GRAPH_CTE},
bfs(user_id, hops) AS (
  SELECT 10::BIGINT, 0
  UNION
  SELECT u.dst, b.hops + 1 FROM bfs b JOIN und u ON u.src = b.user_id WHERE b.hops < 64
)
SELECT user_id, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY user_id
"""


# ---------------------------------------------------------------------------
# Graph shapes


EDGES_PER_PARTITION = 4_000_000  # about 100 MB of (src, dst) rows in memory


def partitioned_edges(edges: DataFrame, key: str, rows_per_partition: int = EDGES_PER_PARTITION) -> DataFrame:
    """``edges`` hash-partitioned by ``key`` and persisted.

    Iterations join the edges with small per-node state every round; with the edges
    already partitioned by the join key, Spark keeps them in place and only the
    per-node state is shuffled (or broadcast).  The partition count follows the edge
    count (``rows_per_partition`` each) and is at least the cluster's parallelism, so
    partitions fit in memory on a large graph, every core has work, and a small graph
    is not spread over many near-empty tasks.  Persisted blocks that are lost are
    recomputed from lineage.  Call ``unpersist()`` when done.
    """
    cores = edges.sparkSession.sparkContext.defaultParallelism
    n = max(cores, -(-edges.count() // rows_per_partition))
    placed = edges.repartition(n, key).persist(StorageLevel.MEMORY_AND_DISK)
    # a join knows how persisted rows are partitioned only once they are there
    placed.count()
    return placed


def undirected_edges(pairs: DataFrame) -> DataFrame:
    """``(src, dst)``: both directions of every friend pair."""
    a = pairs.select(F.col("user_a").alias("src"), F.col("user_b").alias("dst"))
    b = pairs.select(F.col("user_b").alias("src"), F.col("user_a").alias("dst"))
    return a.unionByName(b)


def graph_nodes(pairs: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """``(user_id)``: every id that appears in a friend pair, read from ``degrees`` where
    these are known already."""
    if degrees is not None:
        return degrees.select("user_id")
    return undirected_edges(pairs).select(F.col("src").alias("user_id")).distinct()


def graph_degrees(pairs: DataFrame) -> DataFrame:
    """``(user_id, degree)``: number of neighbours in G."""
    return undirected_edges(pairs).groupBy(F.col("src").alias("user_id")).agg(
        F.count(F.lit(1)).alias("degree")
    )


def oriented_edges(pairs: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """``(u, v, v_degree)``: each edge of G once, from the endpoint with the smaller
    ``(degree, id)`` to the larger.  ``degrees`` are counted unless given."""
    deg = graph_degrees(pairs) if degrees is None else degrees
    da = deg.select(F.col("user_id").alias("user_a"), F.col("degree").alias("deg_a"))
    db = deg.select(F.col("user_id").alias("user_b"), F.col("degree").alias("deg_b"))
    p = pairs.join(da, "user_a").join(db, "user_b")
    a_first = F.struct("deg_a", "user_a") < F.struct("deg_b", "user_b")
    return p.select(
        F.when(a_first, F.col("user_a")).otherwise(F.col("user_b")).alias("u"),
        F.when(a_first, F.col("user_b")).otherwise(F.col("user_a")).alias("v"),
        F.when(a_first, F.col("deg_b")).otherwise(F.col("deg_a")).alias("v_degree"),
    )


# ---------------------------------------------------------------------------
# Triangles and clustering


def triangles(pairs: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """``(u, v, w)``: every triangle of G once.

    Each is found from its lowest-ranked node ``u``: it sends ``v`` those of its out-neighbours
    that rank above ``v``, in one row, and each ``w`` among them that ``v`` points to as well
    closes a triangle.  Out-neighbours are few even for hubs.
    """
    ranked = F.sort_array(F.collect_list(F.struct("v_degree", "v")))
    out = materialize(oriented_edges(pairs, degrees).groupBy("u").agg(ranked["v"].alias("out")), "out-neighbours")
    sent = out.select("u", "out", F.posexplode("out").alias("i", "v")).where(F.col("i") < F.size("out") - 1)
    sent = sent.select("u", "v", F.slice("out", F.col("i") + 2, F.size("out")).alias("above"))
    return sent.join(out.withColumnRenamed("u", "v"), "v").select("u", "v", F.explode(F.array_intersect("above", "out")).alias("w"))


def triangle_counts(pairs: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """``(user_id, triangles)``: triangles of G through each node, zeros included."""
    found = triangles(pairs, degrees)
    per_node = found.select(F.explode(F.array("u", "v", "w")).alias("user_id")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("triangles")
    )
    return graph_nodes(pairs, degrees).join(per_node, "user_id", "left").select(
        "user_id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )


def clustering_coefficients(pairs: DataFrame) -> DataFrame:
    """``(user_id, degree, triangles, coefficient)``; NULL coefficient below degree 2.

    Finding triangles reads pairs and degrees several times, so both are written once.
    """
    pairs = materialize(pairs.select("user_a", "user_b"), "friend-pairs")
    deg = materialize(graph_degrees(pairs), "degrees")
    tri = triangle_counts(pairs, deg)
    d = F.col("degree")
    coefficient = F.when(d >= 2, 2.0 * F.col("triangles") / (d * (d - 1)))
    return deg.join(tri, "user_id").select("user_id", "degree", "triangles", coefficient.alias("coefficient"))


# ---------------------------------------------------------------------------
# Connected components


def _canonical(edges: DataFrame) -> DataFrame:
    """Distinct undirected ``(a, b)`` with ``a < b``; self loops dropped."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every neighbour larger than ``u`` to the smallest id around ``u``."""
    both = _both_ways(edges)
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _canonical(both.join(mins, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect ``u`` and its smaller neighbours to the smallest of them."""
    smaller = _both_ways(edges).where(F.col("v") < F.col("u"))
    mins = smaller.groupBy("u").agg(F.min("v").alias("m"))
    spokes = smaller.join(mins, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    centre = mins.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _canonical(spokes.unionByName(centre))


def connected_components(pairs: DataFrame, extra_nodes: DataFrame | None = None) -> DataFrame:
    """``(user_id, component_id)``: each node labelled by the smallest id of its component.

    Alternates the large-star and small-star steps of Kiveris et al. ("Connected
    Components in MapReduce and Beyond", 2014) until the edge set stops changing; it
    then forms one star per component around its smallest node.  Every step is a
    per-edge map and a min-aggregation joined by node, so a large star's centre is a hot
    key of that join; it needs O(log^2 n) rounds.  ``extra_nodes`` (``user_id``) adds nodes
    without edges, each its own component.
    """
    edges = materialize(_canonical(pairs.select(F.col("user_a").alias("a"), F.col("user_b").alias("b"))))
    while True:
        nxt = materialize(_small_star(_large_star(edges)))
        # Both sets are distinct pairs: equal sizes plus containment means equality.
        same = nxt.count() == edges.count() and nxt.join(edges, ["a", "b"], "left_anti").limit(1).count() == 0
        edges = nxt
        if same:
            break
    labels = _both_ways(edges).groupBy(F.col("u").alias("user_id")).agg(
        F.least(F.min("v"), F.col("user_id")).alias("component_id")
    )
    nodes = graph_nodes(pairs)
    if extra_nodes is not None:
        nodes = nodes.unionByName(extra_nodes.select("user_id")).distinct()
    return nodes.join(labels, "user_id", "left").select(
        "user_id", F.coalesce("component_id", "user_id").alias("component_id")
    )


# ---------------------------------------------------------------------------
# PageRank


def pagerank(
    listed: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-5,
) -> DataFrame:
    """``(user_id, rank)`` over directed listings ``(user_id, friend_id)``.

    Nodes are every lister and every listed id; each distinct listing ``u -> v`` with
    ``v != u`` is an edge.  Rank of dangling nodes (no out-edge) is spread evenly.
    Iterates until the largest relative change of a rank falls below ``tolerance``.
    """
    edges = listed.where(F.col("user_id") != F.col("friend_id")).select(
        F.col("user_id").alias("src"), F.col("friend_id").alias("dst")
    )
    nodes = (
        listed.select(F.col("user_id").alias("id"))
        .unionByName(listed.select(F.col("friend_id").alias("id")))
        .distinct()
    )
    outdeg = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("outdeg"))
    nodes = materialize(nodes.join(outdeg, "id", "left").select("id", F.coalesce("outdeg", F.lit(0)).alias("outdeg")))
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id").alias("user_id"), F.lit(0.0).alias("rank"))
    edges = partitioned_edges(edges, "src")
    ranks = materialize(nodes.select("id", "outdeg", F.lit(1.0 / n).alias("rank")))
    base = (1.0 - damping) / n
    dangling = ranks.agg(F.coalesce(F.sum(F.when(F.col("outdeg") == 0, F.col("rank"))), F.lit(0.0))).first()[0]
    while True:
        contrib = (
            edges.join(
                ranks.where(F.col("outdeg") > 0).select(
                    F.col("id").alias("src"), (F.col("rank") / F.col("outdeg")).alias("share")
                ),
                "src",
            )
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum("share").alias("incoming"))
        )
        spread = base + damping * dangling / n
        new = ranks.select("id", "outdeg", F.col("rank").alias("old")).join(contrib, "id", "left").select(
            "id",
            "outdeg",
            "old",
            (F.lit(spread) + F.lit(damping) * F.coalesce("incoming", F.lit(0.0))).alias("rank"),
        )
        new = materialize(new)
        # One pass over the new ranks gives the convergence measure and the next
        # round's dangling mass.
        change, dangling = new.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")),
            F.coalesce(F.sum(F.when(F.col("outdeg") == 0, F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks = new.drop("old")
        if change is not None and change < tolerance:
            break
    edges.unpersist()
    return ranks.select(F.col("id").alias("user_id"), "rank")


# ---------------------------------------------------------------------------
# Label propagation


def label_propagation(pairs: DataFrame, rounds: int = 5) -> DataFrame:
    """``(user_id, label)`` after ``rounds`` synchronous rounds: each node takes the
    label most common among its neighbours, the smallest on a tie."""
    und = partitioned_edges(materialize(undirected_edges(pairs)), "src")
    labels = graph_nodes(pairs).select("user_id", F.col("user_id").alias("label"))
    for _ in range(rounds):
        votes = (
            und.join(labels.select(F.col("user_id").alias("src"), "label").hint("shuffle_hash"), "src")
            .groupBy(F.col("dst").alias("user_id"), "label")
            .agg(F.count(F.lit(1)).alias("votes"))
        )
        best = votes.groupBy("user_id").agg(F.max(F.struct("votes", (-F.col("label")).alias("neg"))).alias("b"))
        labels = materialize(best.select("user_id", (-F.col("b.neg")).alias("label")))
    und.unpersist()
    return labels


# ---------------------------------------------------------------------------
# k-core


def core_numbers(pairs: DataFrame) -> DataFrame:
    """``(user_id, core)``: the largest k whose k-core contains the node.

    Distributed h-index iteration (Montresor, De Pellegrini and Miorandi, 2013): each
    estimate starts at the degree and becomes the largest h such that h neighbours
    have estimates of at least h, never rising; it stops when no estimate changes.
    Each round joins the edges once and aggregates them twice.  The estimates are dealt to
    the edges' partitions and not broadcast, which would pass them through the driver.
    """
    und = partitioned_edges(materialize(undirected_edges(pairs)), "src")
    est = materialize(graph_degrees(pairs).select("user_id", F.col("degree").alias("core")))
    while True:
        around = und.join(est.select(F.col("user_id").alias("src"), F.col("core").alias("c")).hint("shuffle_hash"), "src")
        per_value = around.groupBy(F.col("dst").alias("user_id"), "c").agg(F.count(F.lit(1)).alias("k"))
        w = Window.partitionBy("user_id").orderBy(F.desc("c")).rowsBetween(Window.unboundedPreceding, 0)
        index = (
            per_value.withColumn("at_least", F.sum("k").over(w))
            .groupBy("user_id")
            .agg(F.max(F.least("c", "at_least")).cast("bigint").alias("h"))
        )
        own = est.select("user_id", F.col("core").alias("own")).hint("shuffle_hash")
        h = index.join(own, "user_id").select("user_id", "own", F.least("h", "own").alias("core"))
        new = materialize(h.select("user_id", "core", (F.col("core") != F.col("own")).alias("changed")))
        est = new.select("user_id", "core")
        if new.where("changed").limit(1).count() == 0:
            break
    und.unpersist()
    return est


# ---------------------------------------------------------------------------
# Distances and reach


def hop_distances(pairs: DataFrame, source: int, max_hops: int | None = None) -> DataFrame:
    """``(user_id, hops)``: breadth-first distances from ``source`` in G.

    Each round expands only the newest frontier and drops ids already reached, so
    every edge is crossed at most twice overall.  Each frontier is written once as its
    own table and the reached set is their union, so a round writes only what it
    newly reached.  A source outside G gives the single row ``(source, 0)``.
    """
    und = partitioned_edges(materialize(undirected_edges(pairs)), "src")
    spark = pairs.sparkSession
    frontier = materialize(spark.range(1).select(F.lit(source).cast("bigint").alias("user_id"), F.lit(0).alias("hops")))
    levels = [frontier]
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        visited = reduce(DataFrame.unionByName, levels).select("user_id")
        reached = (
            und.join(frontier.select(F.col("user_id").alias("src")), "src")
            .select(F.col("dst").alias("user_id"))
            .distinct()
            .join(visited, "user_id", "left_anti")
            .select("user_id", F.lit(hop).alias("hops"))
        )
        frontier = materialize(reached, "bfs-level")
        if frontier.limit(1).count() == 0:
            break
        levels.append(frontier)
    und.unpersist()
    return reduce(DataFrame.unionByName, levels)


FEW_FRIENDS, MANY_FRIENDS = 10, 256
CODES = 1 << 16


def approx_two_hop_reach(pairs: DataFrame, lg_k: int = 12) -> DataFrame:
    """``(user_id, reach)``: estimated number of distinct nodes within two hops, the node
    itself excluded.

    A node is sent the closed neighbourhoods of its neighbours.  Mostly these are sets of
    two-byte hashes of ids, whose distinct values are counted and corrected for those that
    fell together.  Nodes with more than ``MANY_FRIENDS`` neighbours, or next to such a node,
    are sent HyperLogLog sketches instead, which have a fixed size however large a hub is; so
    are nodes of fewer than ``FEW_FRIENDS``, where one lost value could count for too much.
    """
    pairs = materialize(pairs.select("user_a", "user_b"), "friend-pairs")
    und = undirected_edges(pairs)
    degrees = materialize(und.groupBy("src").agg(F.count(F.lit(1)).alias("degree")), "degrees")
    hubs = degrees.where(F.col("degree") > MANY_FRIENDS).select("src")
    few = degrees.where(F.col("degree") < FEW_FRIENDS).select("src")
    sketched = materialize(hubs.unionByName(few).toDF("dst").unionByName(und.join(hubs, "src").select("dst")).distinct(), "sketched")
    closed = und.unionByName(degrees.select("src", F.col("src").alias("dst")))

    code = (F.pmod(F.xxhash64("dst"), F.lit(CODES)) - CODES // 2).cast("smallint")
    codes = closed.groupBy("src").agg(F.collect_set(code).alias("codes"))
    sent = und.join(sketched, "dst", "left_anti").join(codes, "src").select("dst", "codes")
    # no two rows of a node can be merged before they are sent
    seen = sent.repartition("dst").groupBy("dst").agg(F.size(F.array_distinct(F.flatten(F.collect_list("codes")))).alias("seen"))
    counted = F.round(-CODES * F.log1p(-F.least("seen", F.lit(CODES - 1)) / CODES))

    sketches = closed.groupBy("src").agg(F.hll_sketch_agg("dst", lg_k).alias("sketch"))
    merged = und.join(sketched, "dst", "left_semi").join(sketches, "src").groupBy("dst").agg(F.hll_union_agg("sketch").alias("sketch"))
    return seen.select(F.col("dst").alias("user_id"), (counted - 1).cast("bigint").alias("reach")).unionByName(
        merged.select(F.col("dst").alias("user_id"), (F.hll_sketch_estimate("sketch") - 1).cast("bigint").alias("reach"))
    )


# ---------------------------------------------------------------------------
# Similar users


def _minhash_signature(listed: DataFrame, hashes: int) -> list[Column]:
    return [F.min(F.xxhash64(F.col("friend_id"), F.lit(i))).alias(f"h{i}") for i in range(hashes)]


def similar_users(
    listed: DataFrame,
    min_friends: int = 5,
    threshold: float = 0.5,
    bands: int = 25,
    rows_per_band: int = 4,
) -> DataFrame:
    """``(user_a, user_b, similarity)``: pairs of users whose friend sets have Jaccard
    similarity of at least ``threshold``.

    Candidates come from MinHash banding (``bands`` x ``rows_per_band`` hash
    functions, computed as column aggregates in one pass): two users are compared
    when all hashes of some band agree.  With the defaults, a pair at similarity 0.6 is
    a candidate with probability 0.97.  Every candidate's similarity is then computed
    exactly from the listings (expanding the user with fewer friends and checking the
    other with a semi-join), so no reported pair is below ``threshold``.
    """
    deg = out_degrees(listed).where(F.col("degree") >= min_friends)
    eligible = listed.join(deg.select("user_id"), "user_id", "left_semi")
    hashes = bands * rows_per_band
    sig = eligible.groupBy("user_id").agg(*_minhash_signature(eligible, hashes))
    band_keys = F.array(
        *[
            F.struct(
                F.lit(b).alias("band"),
                F.xxhash64(*[F.col(f"h{b * rows_per_band + r}") for r in range(rows_per_band)]).alias("key"),
            )
            for b in range(bands)
        ]
    )
    buckets = materialize(sig.select("user_id", F.explode(band_keys).alias("bk")).select("user_id", "bk.band", "bk.key"))
    cand = (
        buckets.alias("x")
        .join(buckets.alias("y"), ["band", "key"])
        .where(F.col("x.user_id") < F.col("y.user_id"))
        .select(F.col("x.user_id").alias("user_a"), F.col("y.user_id").alias("user_b"))
        .distinct()
    )
    da = deg.select(F.col("user_id").alias("user_a"), F.col("degree").alias("deg_a"))
    db = deg.select(F.col("user_id").alias("user_b"), F.col("degree").alias("deg_b"))
    cand = cand.join(da, "user_a").join(db, "user_b")
    a_smaller = F.struct("deg_a", "user_a") < F.struct("deg_b", "user_b")
    oriented = cand.select(
        "user_a", "user_b", "deg_a", "deg_b",
        F.when(a_smaller, F.col("user_a")).otherwise(F.col("user_b")).alias("expand_id"),
        F.when(a_smaller, F.col("user_b")).otherwise(F.col("user_a")).alias("check_id"),
    )
    shared = (
        oriented.join(eligible.select(F.col("user_id").alias("expand_id"), "friend_id"), "expand_id")
        .join(eligible.select(F.col("user_id").alias("check_id"), "friend_id"), ["check_id", "friend_id"], "left_semi")
        .groupBy("user_a", "user_b", "deg_a", "deg_b")
        .agg(F.count(F.lit(1)).alias("inter"))
    )
    jaccard = F.col("inter") / (F.col("deg_a") + F.col("deg_b") - F.col("inter"))
    return shared.select("user_a", "user_b", jaccard.alias("similarity")).where(F.col("similarity") >= threshold)
