"""How tightly friends hold together, how central users are, and who is close to whom.

All functions take ``pairs``, each friendship once as ``(user_a, user_b)``, and work in
rounds.  A round joins the edges with a small state per node or edge and writes the new
state as a table, so plans stay short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from agora.operators.graph_algorithms import EDGES_PER_PARTITION, connected_components, graph_nodes, partitioned_edges, triangles, undirected_edges
from agora.runtime import materialize, scratch_path

#: Searches that go through a component at once, a multiple of 64.
STARTS = 512
RESTART = 0.15
#: Rounds after which lists that stay in place are written.
ROUNDS_IN_PLACE = 10


def truss_numbers(pairs: DataFrame) -> DataFrame:
    """``(user_a, user_b, truss)``: the largest k whose k-truss holds the friendship.

    Edges in too few triangles are taken away, for one k after the other.  Every edge keeps the
    third corners of its triangles that are left.  These lists stay in place, and a round sends
    a row only to the two other edges of each triangle that has just lost one.
    """
    key = ["user_a", "user_b"]
    edge = lambda x, y, corner: F.struct(F.least(x, y).alias("user_a"), F.greatest(x, y).alias("user_b"), F.col(corner).alias("corner"))
    sides = triangles(pairs).select(F.inline(F.array(edge("u", "v", "w"), edge("u", "w", "v"), edge("v", "w", "u"))))
    held = materialize(sides.groupBy(*key).agg(F.collect_list("corner").alias("corners")), "triangle-sides")
    parts = max(pairs.sparkSession.sparkContext.defaultParallelism, -(-held.count() // EDGES_PER_PARTITION))
    placed = lambda edges: edges.repartition(parts, *key).persist(StorageLevel.MEMORY_AND_DISK)
    # an edge that is listed here has a triangle at least
    held, before, k, step = placed(held), None, 3, 0
    path, steps = scratch_path(pairs.sparkSession, "trusses"), []
    taken = "user_a bigint, user_b bigint, corners array<bigint>, truss bigint"
    while True:
        # one pass puts the lists in place, takes the weak edges away and finds the shortest list
        seen, size, at = Observation(), F.size("corners"), f"{path}/pass={step}"
        weak = held.observe(seen, F.min(size).alias("fewest")).where(size <= k - 2)
        weak.select(*key, "corners", F.lit(k).cast("bigint").alias("truss")).write.parquet(at)
        if before is not None:
            before.unpersist()
        before, step, fewest = None, step + 1, seen.get["fewest"]
        if fewest is None:
            break
        if fewest > k - 2:
            k = fewest + 2
            continue
        steps.append(at)
        gone = pairs.sparkSession.read.schema(taken).parquet(at).withColumn("c", F.explode("corners"))
        told = gone.select(F.inline(F.array(edge("user_a", "c", "user_b"), edge("user_b", "c", "user_a"))))
        lost = told.repartition(parts, *key).groupBy(*key).agg(F.collect_list("corner").alias("lost")).hint("shuffle_hash")
        left = held.where(size > k - 2).join(lost, key, "left")
        left = left.select(*key, F.when(F.col("lost").isNull(), F.col("corners")).otherwise(F.array_except("corners", "lost")).alias("corners"))
        # plans grow from round to round, so the lists are written now and then
        before, held = held, placed(materialize(left, "triangle-sides")) if len(steps) % ROUNDS_IN_PLACE == 0 else left.persist(StorageLevel.MEMORY_AND_DISK)
    held.unpersist()
    found = pairs.sparkSession.read.schema(taken).parquet(*steps) if steps else held.withColumn("truss", F.lit(2))
    return pairs.select(*key).join(found.select(*key, "truss"), key, "left").select(*key, F.coalesce("truss", F.lit(2)).cast("bigint").alias("truss"))


def harmonic_centrality(pairs: DataFrame, precision: float = 0.03) -> DataFrame:
    """``(user_id, centrality)``: the sum of 1 / hops to all other users, estimated.

    Searches start at some users of each component at once, drawn by a hash of their ids.  A
    user keeps one bit for each search that has come by, so a round sends a few numbers along
    each edge.  Friends count exactly; the mean of 1 / hops to the other starts stands for all
    users further away.  A component of up to ``STARTS`` users is searched from all of them,
    which is exact.  Elsewhere more starts are drawn until no user's standard error is above
    the share ``precision`` of their centrality, or until everyone was a start.
    """
    edges = partitioned_edges(materialize(undirected_edges(pairs), "edges"), "src")
    groups = materialize(connected_components(pairs), "components")
    sizes = groups.groupBy("component_id").agg(F.count(F.lit(1)).alias("size"))
    degrees = edges.groupBy(F.col("src").alias("user_id")).agg(F.count(F.lit(1)).alias("degree"))
    turn = F.pmod(F.xxhash64("user_id", F.lit("start")), F.lit(1 << 40)) / (1 << 40)
    # on average three quarters of the bits are used, so that a draw hardly ever exceeds them
    draw = F.when(F.col("size") <= STARTS, F.lit(0)).otherwise(F.floor(turn * F.col("size") / (0.75 * STARTS)))
    users = groups.join(sizes, "component_id").join(degrees, "user_id").withColumn("far", F.col("size") - 1 - F.col("degree"))
    users = materialize(users.select("user_id", "component_id", "degree", "far", draw.alias("draw"), turn.alias("turn")), "users")
    draws = (users.agg(F.max("draw")).first()[0] or 0) + 1

    words = range(STARTS // 64)
    sums = ["met", "near", "squares"]
    tally = users.select("user_id", *[F.lit(0.0).alias(c) for c in sums])
    for k in range(draws):
        place = F.row_number().over(Window.partitionBy("component_id").orderBy("turn", "user_id")) - 1
        starts = users.where(F.col("draw") == k).withColumn("place", place).where(F.col("place") < STARTS)
        bit = F.expr("shiftleft(1L, place % 64)")
        starts = starts.select("user_id", *[F.when(F.floor(F.col("place") / 64) == w, bit).otherwise(F.lit(0)).alias(f"new_{w}") for w in words])
        first = tally.join(starts, "user_id", "left")
        bits = [F.coalesce(f"new_{w}", F.lit(0)).alias(f"{kind}_{w}") for kind in ("seen", "new") for w in words]
        state = materialize(first.select("user_id", *sums, *bits), "searches")
        hops = 0
        while True:
            moving = state.where(" or ".join(f"new_{w} != 0" for w in words))
            if moving.isEmpty():
                break
            hops += 1
            sent = moving.select(F.col("user_id").alias("src"), *[f"new_{w}" for w in words]).hint("shuffle_hash")
            come = edges.join(sent, "src").groupBy(F.col("dst").alias("user_id")).agg(*[F.bit_or(f"new_{w}").alias(f"come_{w}") for w in words])
            new = [F.coalesce(f"come_{w}", F.lit(0)).bitwiseAND(F.bitwise_not(f"seen_{w}")).alias(f"new_{w}") for w in words]
            after = state.select("user_id", *sums, *[f"seen_{w}" for w in words]).join(come, "user_id", "left").select("user_id", *sums, *[f"seen_{w}" for w in words], *new)
            # friends are counted exactly, so the searches count from two hops on
            found = sum((F.bit_count(f"new_{w}") for w in words), F.lit(0)) * int(hops > 1)
            grown = [(F.col(c) + found / hops**power).alias(c) for power, c in enumerate(sums)]
            seen = [F.col(f"seen_{w}").bitwiseOR(F.col(f"new_{w}")).alias(f"seen_{w}") for w in words]
            state = materialize(after.select("user_id", *grown, *seen, *[f"new_{w}" for w in words]), "searches")
        tally = state.select("user_id", *sums)
        mean = F.col("near") / F.col("met")
        spread = F.greatest(F.col("squares") / F.col("met") - mean * mean, F.lit(0.0))
        unseen = F.greatest(1 - F.col("met") / F.col("far"), F.lit(0.0))
        # where no start is further away than a friend, all that is known is a mean of at most 1 / 2
        known = F.col("met") > 0
        further = F.when(F.col("far") == 0, 0.0).otherwise(F.col("far") * F.when(known, mean).otherwise(0.5))
        error = F.when(F.col("far") == 0, 0.0).otherwise(F.col("far") * F.when(known, F.sqrt(spread / F.col("met") * unseen)).otherwise(0.5))
        result = users.join(tally, "user_id").select("user_id", (F.col("degree") + further).alias("centrality"), error.alias("error"))
        if result.where(F.col("error") > precision * F.col("centrality")).isEmpty():
            break
    edges.unpersist()
    return result.select("user_id", "centrality")


def suggest_by_walks(pairs: DataFrame, users: list[int], k: int = 10, restart: float = RESTART, left_out: float = 0.01) -> DataFrame:
    """``(user_id, position, candidate_id)``: the ``k`` users, not friends yet, whom random
    walks from each of ``users`` visit most.

    A walk returns to its user with probability ``restart`` at each step, else moves to any
    neighbour.  All walks of a user go together, as shares of them at each node, so nothing
    is drawn at random.  Steps are followed until walks that go on without a return are less
    than the share ``left_out`` of all, or until they are spread so evenly that further steps
    would move less than that; where they are then stands for the steps left out.  More steps
    follow where a user has too few candidates yet.  The state holds one row for each node with
    two numbers for each of ``users``, which is meant to be a short list.
    """
    found = [r.user_id for r in graph_nodes(pairs).where(F.col("user_id").isin(users)).orderBy("user_id").collect()]
    if not found:
        return pairs.sparkSession.createDataFrame([], "user_id bigint, position int, candidate_id bigint")
    each = range(len(found))
    both = undirected_edges(pairs)
    degrees = both.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    edges = partitioned_edges(materialize(both.join(degrees, "src"), "edges"), "src")
    friends = edges.where(F.col("src").isin(found)).select(F.col("src").alias("user_id"), F.col("dst").alias("node"))
    at_start = [F.when(F.col("node") == user, 1.0).otherwise(0.0) for user in found]
    begin = pairs.sparkSession.createDataFrame([(user,) for user in found], "node bigint")
    state = materialize(begin.select("node", *[at_start[i].alias(f"{kind}_{i}") for kind in ("share", "visits") for i in each]), "walks")
    out, before = 1.0, 0
    while True:
        sent = state.select(F.col("node").alias("src"), *[f"share_{i}" for i in each]).hint("shuffle_hash")
        steps = [(F.sum(F.col(f"share_{i}") / F.col("degree")) * (1 - restart)).alias(f"moved_{i}") for i in each]
        moved = edges.join(sent, "src").groupBy(F.col("dst").alias("node")).agg(*steps)
        held = lambda name: F.coalesce(name, F.lit(0.0))
        state = materialize(
            state.join(moved, "node", "full").select(
                "node",
                *[held(f"moved_{i}").alias(f"share_{i}") for i in each],
                *[(held(f"visits_{i}") + held(f"moved_{i}")).alias(f"visits_{i}") for i in each],
                *[F.abs(held(f"moved_{i}") - (1 - restart) * held(f"share_{i}")).alias(f"drift_{i}") for i in each],
            ),
            "walks",
        )
        out *= 1 - restart
        drift = max(state.agg(*[F.sum(f"drift_{i}") for i in each]).first())
        if min(out, drift / restart) < left_out:
            # all later steps together, if the walks stay spread as they are
            rest = (1 - restart) / restart
            visits = F.array(*[F.struct(F.lit(user).cast("bigint").alias("user_id"), (F.col(f"visits_{i}") + rest * F.col(f"share_{i}")).alias("share")) for i, user in enumerate(found)])
            reached = state.select("node", F.inline(visits)).where("share > 0 and user_id != node")
            candidates = reached.join(friends, ["user_id", "node"], "left_anti")
            counts = {r.user_id: r.n for r in candidates.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect()}
            total = reached.count()
            if total == before or all(counts.get(user, 0) >= k for user in found):
                break
            before = total
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("share"), "node"))
    best = candidates.withColumn("position", place).where(F.col("position") <= k).select("user_id", "position", F.col("node").alias("candidate_id"))
    best = materialize(best, "suggestions")
    edges.unpersist()
    return best


def widest_reach(pairs: DataFrame, k: int = 10) -> DataFrame:
    """``(position, user_id, newly_reached, reached)``: ``k`` users who together reach many.

    A user reaches themself and all friends.  Each pick is the user who reaches most users
    not reached before, the smallest id of equals; there are fewer picks once everyone is
    reached.  After a pick only the friends of newly reached users are counted down, so each
    friendship is counted once in all, however many picks there are.
    """
    spark = pairs.sparkSession
    nodes = graph_nodes(pairs)
    reaches = undirected_edges(pairs).unionByName(nodes.select(F.col("user_id").alias("src"), F.col("user_id").alias("dst")))
    edges = partitioned_edges(materialize(reaches, "edges"), "dst")
    gains = materialize(edges.groupBy(F.col("src").alias("user_id")).agg(F.count(F.lit(1)).alias("gain"), F.lit(False).alias("reached")), "gains")
    picks, total = [], 0
    while True:
        best = gains.where("gain > 0").orderBy(F.desc("gain"), "user_id").first()
        if best is None:
            break
        total += best.gain
        picks.append((len(picks) + 1, best.user_id, best.gain, total))
        if len(picks) == k:
            break
        circle = edges.where(F.col("src") == best.user_id).select(F.col("dst").alias("user_id"))
        new = materialize(circle.join(gains.where("not reached"), "user_id", "left_semi"), "newly-reached")
        lost = edges.join(new.select(F.col("user_id").alias("dst")), "dst").groupBy(F.col("src").alias("user_id")).agg(F.count(F.lit(1)).alias("lost"))
        left = gains.join(lost, "user_id", "left").join(new.withColumn("new", F.lit(True)), "user_id", "left")
        reached = F.col("reached") | F.col("new").isNotNull()
        gains = materialize(left.select("user_id", (F.col("gain") - F.coalesce("lost", F.lit(0))).alias("gain"), reached.alias("reached")), "gains")
    edges.unpersist()
    return spark.createDataFrame(picks, "position int, user_id bigint, newly_reached bigint, reached bigint")
