"""Groups of reviewers and businesses with suspiciously many reviews among themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.operators.graph_algorithms import partitioned_edges
from agora.runtime import materialize

#: Members whose loads differ by less than this share count as equally loaded.
LEVEL_WIDTH = 0.02


def densest_group(reviews: DataFrame, precision: float = 0.9) -> DataFrame:
    """``(kind, id, links)``: the members of a group that is suspiciously dense.

    A reviewer and a business are linked by any number of reviews.  A link weighs
    1 / ln(5 + reviewers of the business), so popularity alone is not suspicious.  A
    group's density is the weight of the links inside it for each member; no group is
    denser than the one returned divided by ``precision``.  ``links`` counts a member's
    links inside the group.  Without reviews the result is empty.

    Every link shares its weight between its two ends.  However it is shared, no group can
    be denser than the largest load of any member, which bounds what is still to be found.
    Each round shifts weight away from loaded members and then looks at the groups of all
    members above a load; the search ends when the best of them comes near the bound.  A
    round passes the links once and sums them up by member.  Links hold numbers in place of
    ids and stay where their reviewer is, so that a round moves little.
    """
    linked = reviews.select(F.col("user_id").alias("reviewer"), F.col("business_id").alias("business")).distinct()
    linked = materialize(linked, "review-links")
    number = F.monotonically_increasing_id()
    popularity = linked.groupBy("business").agg((1 / F.log(F.count(F.lit(1)) + F.lit(5.0))).alias("weight"))
    businesses = materialize(popularity.select("business", "weight", number.alias("number")), "businesses")
    reviewers = materialize(linked.select("reviewer").distinct().select("reviewer", number.alias("number")), "reviewers")
    numbered = linked.join(businesses, "business").select("reviewer", F.col("number").alias("business"), "weight")
    numbered = numbered.join(reviewers, "reviewer").select(F.col("number").alias("reviewer"), "business", "weight")
    links = materialize(numbered, "review-links")
    placed_links = partitioned_edges(links, "reviewer")

    def member(kind: str, part, *more):
        return F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("id"), part.alias("load"), *more)

    def settled(loads: DataFrame) -> DataFrame:
        """Loaded members get a lower pull on their links' weight."""
        load = F.greatest("load", F.lit(1e-300))
        return loads.select("kind", "id", (F.col("pull") - F.log(load)).alias("pull"), F.floor(F.log(load) / LEVEL_WIDTH).alias("level"))

    ends = links.select(F.explode(F.array(*[member(kind, F.col("weight")) for kind in ("reviewer", "business")])).alias("m"))
    members = materialize(settled(ends.groupBy("m.kind", "m.id").agg(F.sum("m.load").alias("load"), F.lit(0.0).alias("pull"))), "members")
    best, bound = (0.0, None, members), float("inf")
    while True:
        placed = placed_links
        for kind in ("reviewer", "business"):
            side = members.where(F.col("kind") == kind)
            placed = placed.join(side.select(F.col("id").alias(kind), F.col("pull").alias(f"{kind}_pull"), F.col("level").alias(f"{kind}_level")), kind)
        share = 1 / (1 + F.exp(F.col("business_pull") - F.col("reviewer_pull")))
        inside = F.least("reviewer_level", "business_level")
        parts = F.array(
            member("reviewer", F.col("weight") * share, F.col("reviewer_pull").alias("pull"), F.col("reviewer_level").alias("level")),
            member("business", F.col("weight") * (1 - share), F.col("business_pull").alias("pull"), F.col("business_level").alias("level")),
            F.struct(F.lit("level").alias("kind"), F.lit(-1).cast("long").alias("id"), F.col("weight").alias("load"), F.lit(0.0).alias("pull"), inside.alias("level")),
        )
        loads = placed.select(F.explode(parts).alias("m")).groupBy("m.kind", "m.id", "m.level", "m.pull").agg(F.sum("m.load").alias("load"))
        loads = materialize(loads, "loads")

        is_member = F.col("kind") != "level"
        levels = loads.groupBy("level").agg(
            F.sum(F.when(~is_member, F.col("load")).otherwise(0.0)).alias("weight"),
            F.count_if(is_member).alias("members"),
            F.max(F.when(is_member, F.col("load"))).alias("largest"),
        )
        # one row per level: some thousands at most, whatever the number of reviews
        above = Window.orderBy(F.desc("level"))
        density = F.sum("weight").over(above) / F.sum("members").over(above)
        top, level, largest = levels.select(density.alias("density"), "level", "largest").agg(F.max("density"), F.max_by("level", "density"), F.max("largest")).first()
        if top is None:
            break
        best, bound = max(best, (top, level, members), key=lambda found: found[0]), min(bound, largest)
        if best[0] >= precision * bound:
            break
        members = materialize(settled(loads.where(is_member)), "members")

    placed_links.unpersist()
    _, level, members = best
    group = members.where(F.col("level") >= F.lit(level))
    for kind in ("reviewer", "business"):
        links = links.join(group.where(F.col("kind") == kind).select(F.col("id").alias(kind)), kind, "left_semi")
    ends = links.select(F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("id")) for kind in ("reviewer", "business")])).alias("m"))
    counted = ends.groupBy("m.kind", F.col("m.id").alias("number")).agg(F.count(F.lit(1)).alias("links"))
    names = [t.select(F.lit(kind).alias("kind"), "number", F.col(kind).alias("id")) for kind, t in (("reviewer", reviewers), ("business", businesses))]
    return counted.join(names[0].unionByName(names[1]), ["kind", "number"]).select("kind", "id", "links")
