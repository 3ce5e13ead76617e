"""Whole jobs run from the command line.

Usage: ``python -m agora.plans.jobs <job> <paths...> [options]``; ``--help`` lists the
jobs.  Inputs are the Parquet feed tables or, with ``--input-format text``, the raw
text files they come from (``user<TAB>f1,f2,...`` adjacency lines, comma-separated
profile lines, ``::``-separated business, review and rating lines).  Every batch job
writes text lines into a new output folder and fails rather than overwrite one.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agora.functions.format import bracket_list
from agora.functions.sentiment import lexicon_map
from agora.operators import graph as g
from agora.operators import post_search
from agora.operators import profiles as pr
from agora.operators import recommend as rc
from agora.operators import reviews as rv
from agora.operators import text_index as ti
from agora.operators.erasure import erase_users
from agora.operators.review_log import ratings_before_review
from agora.operators.text_search import search_text_files
from agora.runtime import materialize
from agora.sources import (
    listed_edges,
    load_businesses,
    load_profiles,
    load_ratings,
    load_reviews,
    write_lines,
    write_ordered_lines,
)
from agora.sources.readers import (
    read_businesses,
    read_friend_lists,
    read_profile_lines,
    read_ratings,
    read_reviews,
)
from agora.streaming import jobs as streams
from agora.streaming.review_ingest import ingest_review_files
from agora.streaming.sources import read_table_stream, read_topic

FILE_FORMATS = ("json", "parquet", "orc", "csv", "text")


# ---------------------------------------------------------------------------
# Inputs


def _is_text(args) -> bool:
    return args.input_format == "text"


# ---------------------------------------------------------------------------
# Line formats


def pair_key(df_a: str = "user_a", df_b: str = "user_b") -> Column:
    return F.concat_ws(",", F.col(df_a).cast("string"), F.col(df_b).cast("string"))


def tab_line(key: Column, value: Column) -> Column:
    return F.concat(key, F.lit("\t"), value)


def detail_entries(mutual: Column) -> Column:
    """``[name:dob, ...]``; a friend without a profile shows as ``null:null``."""
    entries = F.transform(
        mutual,
        lambda m: F.concat(F.coalesce(m["first_name"], F.lit("null")), F.lit(":"), F.coalesce(m["dob"], F.lit("null"))),
    )
    return bracket_list(entries)


# ---------------------------------------------------------------------------
# Jobs


def run_mutual_friends(spark, args) -> None:
    edges = listed_edges(read_friend_lists(spark, args.input, _is_text(args)))
    lists = g.mutual_friend_lists(edges)
    write_lines(lists, tab_line(pair_key(), bracket_list(F.col("mutual"))), args.output)


def run_mutual_friend_counts(spark, args) -> None:
    edges = listed_edges(read_friend_lists(spark, args.input, _is_text(args)))
    counts = g.mutual_friend_counts(edges, ordered=False)
    line = tab_line(pair_key(), F.col("mutual_count").cast("string"))
    write_ordered_lines(counts, line, [F.col("mutual_count"), F.col("user_a"), F.col("user_b")], args.output)


def run_top_mutual_pairs(spark, args) -> None:
    edges = listed_edges(read_friend_lists(spark, args.input, _is_text(args)))
    write_lines(g.top_mutual_pairs(edges), tab_line(pair_key(), F.col("mutual_count").cast("string")), args.output)


def run_people_you_may_know(spark, args) -> None:
    edges = materialize(listed_edges(read_friend_lists(spark, args.input, _is_text(args))), "listed-edges")
    line = F.concat_ws("\t", "user_id", "candidate_id", "shared_friends")
    write_lines(g.people_you_may_know(edges), line, args.output)


def run_search_text(spark, args) -> None:
    found = search_text_files(spark, args.input, args.needle)
    write_lines(found, F.concat_ws("\t", "file", "line_no", "line"), args.output)


def run_index_posts(spark, args) -> None:
    post_search.write_post_index(spark.read.parquet(args.input), args.index)


def run_search_posts(spark, args) -> None:
    found = post_search.search_posts(spark, args.index, args.phrases, args.k)
    line = F.concat_ws("\t", "phrase", "position", "post_id", "score")
    write_ordered_lines(found.coalesce(1), line, [F.col("phrase"), F.col("position")], args.output)


def run_ratings_before_review(spark, args) -> None:
    ratings_before_review(spark.read.parquet(args.input)).write.mode("errorifexists").parquet(args.output)


def run_erase_users(spark, args) -> None:
    friends, lines, requests = (spark.read.parquet(path) for path in (args.adjacency, args.profiles, args.requests))
    erase_users(friends, lines, requests, f"{args.output}/friend_lists", f"{args.output}/user_lines")


def run_ingest_reviews(spark, args) -> None:
    queries = ingest_review_files(
        spark, args.input, f"{args.output}/reviews", f"{args.output}/quarantine", args.checkpoint, _trigger(args)
    )
    _await_all(queries)


def run_mutual_friend_details(spark, args) -> None:
    edges = listed_edges(read_friend_lists(spark, args.adjacency, _is_text(args)))
    profiles = load_profiles(read_profile_lines(spark, args.profiles, _is_text(args)))
    details = pr.mutual_friend_details(edges, profiles)
    write_lines(details, tab_line(pair_key(), detail_entries(F.col("mutual"))), args.output)


def run_max_friend_age(spark, args) -> None:
    edges = listed_edges(read_friend_lists(spark, args.adjacency, _is_text(args)))
    ages = pr.profile_ages(load_profiles(read_profile_lines(spark, args.profiles, _is_text(args))))
    result = pr.max_friend_age(edges, ages)
    line = tab_line(F.col("user_id").cast("string"), F.coalesce(F.col("max_age").cast("string"), F.lit("")))
    write_lines(result, line, args.output)


def run_inverted_index(spark, args) -> None:
    lines = read_profile_lines(spark, args.input, _is_text(args))
    index = ti.inverted_index(ti.line_tokens(ti.number_lines(lines)))
    write_lines(index, tab_line(F.col("token"), bracket_list(F.col("line_nos"))), args.output)


def run_reviewers_at_place(spark, args) -> None:
    businesses = load_businesses(read_businesses(spark, args.businesses, _is_text(args)))
    reviews = load_reviews(read_reviews(spark, args.reviews, _is_text(args)))
    result = rv.reviewers_at_place(businesses, reviews, args.needle)
    write_lines(result, tab_line(F.col("user_id"), F.col("stars").cast("string")), args.output)


def run_top_rated_businesses(spark, args) -> None:
    businesses = load_businesses(read_businesses(spark, args.businesses, _is_text(args)))
    reviews = load_reviews(read_reviews(spark, args.reviews, _is_text(args)))
    report = rv.top_businesses_report(rv.top_rated_businesses(businesses, reviews, args.k))
    write_ordered_lines(report.coalesce(1), "line", [F.col("position")], args.output)


def run_category_counts(spark, args) -> None:
    businesses = load_businesses(read_businesses(spark, args.businesses, _is_text(args)))
    counts = rv.category_counts(businesses, ordered=False)
    line = tab_line(F.col("category"), F.col("n").cast("string"))
    write_ordered_lines(counts, line, [F.desc("n"), F.asc("category")], args.output)


def run_top_categories(spark, args) -> None:
    businesses = load_businesses(read_businesses(spark, args.businesses, _is_text(args)))
    top = rv.top_categories(businesses, args.k)
    line = tab_line(F.col("category"), F.col("n").cast("string"))
    write_ordered_lines(top.coalesce(1), line, [F.col("position")], args.output)


def run_als_rank_search(spark, args) -> None:
    ratings = load_ratings(read_ratings(spark, args.input, _is_text(args)))
    split = rc.split_ratings(ratings, args.seed)
    result = rc.als_rank_search(split.where("part = 'train'"), split.where("part = 'test'"), tuple(args.ranks))
    line = F.format_string("%d\t%s\t%d\t%s", "rank", F.col("rmse").cast("string"), "n", F.col("is_best").cast("string"))
    write_ordered_lines(result.coalesce(1), line, [F.col("rank")], args.output)


def run_publish_posts(spark, args) -> None:
    posts = read_table_stream(spark, args.data_dir, "posts")
    options = {"kafka.bootstrap.servers": args.brokers} if args.sink_format == "kafka" else {}
    firsts, feeding = streams.follow_first_arrivals(posts, f"{args.checkpoint}/first-arrivals", _trigger(args))
    publishing = streams.publish_tracked_posts(
        firsts, f"{args.checkpoint}/topic", args.term, args.topic, args.sink_format, args.output, _trigger(args), **options
    )
    _await_all([feeding, publishing])


def run_sentiment_documents(spark, args) -> None:
    if args.source_format == "kafka":
        messages = read_topic(spark, args.topic, "kafka", **{"kafka.bootstrap.servers": args.brokers})
    else:
        messages = read_topic(spark, args.topic, args.source_format, path=args.brokers)
    lexicon = lexicon_map(spark.read.parquet(args.lexicon))
    query = streams.sentiment_documents(
        messages, lexicon, args.checkpoint, args.sink_format, args.output, args.index, _trigger(args)
    )
    query.awaitTermination()


def _await_all(queries: list[StreamingQuery]) -> None:
    """Wait until every query has ended; if one fails, stop the others and raise its error."""
    try:
        while any(query.isActive for query in queries):
            for query in queries:
                query.awaitTermination(1)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _trigger(args) -> dict:
    return {"availableNow": True} if args.once else {"processingTime": f"{args.interval} seconds"}


# ---------------------------------------------------------------------------
# Command line


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m agora.plans.jobs", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)

    def job(name, fn, *paths, **extra):
        p = sub.add_parser(name)
        for path in paths:
            p.add_argument(path)
        p.add_argument("--input-format", choices=["parquet", "text"], default="parquet")
        for flag, kw in extra.items():
            p.add_argument(f"--{flag.replace('_', '-')}", **kw)
        p.set_defaults(run=fn)
        return p

    job("mutual-friends", run_mutual_friends, "input", "output")
    job("mutual-friend-counts", run_mutual_friend_counts, "input", "output")
    job("top-mutual-pairs", run_top_mutual_pairs, "input", "output")
    job("people-you-may-know", run_people_you_may_know, "input", "output")
    job("search-text", run_search_text, "input", "needle", "output")
    job("index-posts", run_index_posts, "input", "index")
    job("search-posts", run_search_posts, "index", "output", phrases={"nargs": "+", "required": True}, k={"type": int, "default": 10})
    job("ratings-before-review", run_ratings_before_review, "input", "output")
    job("erase-users", run_erase_users, "adjacency", "profiles", "requests", "output")
    job("mutual-friend-details", run_mutual_friend_details, "adjacency", "profiles", "output")
    job("max-friend-age", run_max_friend_age, "adjacency", "profiles", "output")
    job("inverted-index", run_inverted_index, "input", "output")
    job("reviewers-at-place", run_reviewers_at_place, "businesses", "reviews", "output", needle={"default": "Stanford"})
    job("top-rated-businesses", run_top_rated_businesses, "businesses", "reviews", "output", k={"type": int, "default": 10})
    job("category-counts", run_category_counts, "businesses", "output")
    job("top-categories", run_top_categories, "businesses", "output", k={"type": int, "default": 10})
    job(
        "als-rank-search",
        run_als_rank_search,
        "input",
        "output",
        seed={"type": int, "default": 0},
        ranks={"type": int, "nargs": "+", "default": list(rc.RANKS)},
    )
    stream_opts = {
        "checkpoint": {"required": True},
        "once": {"action": "store_true"},
        "interval": {"type": int, "default": 20},
    }
    job("ingest-reviews", run_ingest_reviews, "input", "output", **stream_opts)
    job(
        "publish-posts",
        run_publish_posts,
        "data_dir",
        "term",
        topic={"default": "tweets"},
        sink_format={"default": "kafka"},
        brokers={"default": None},
        output={"default": None},
        **stream_opts,
    )
    job(
        "sentiment-documents",
        run_sentiment_documents,
        "brokers",
        "topic",
        lexicon={"required": True},
        source_format={"default": "kafka"},
        sink_format={"default": "json"},
        output={"default": None},
        index={"default": "hash_tags_sentiment_analysis"},
        **stream_opts,
    )
    return parser


def main(argv: list[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "sink_format", None) in FILE_FORMATS and not args.output:
        parser.error(f"--output is required with --sink-format {args.sink_format}")
    spark = SparkSession.builder.appName(f"agora-{args.job}").getOrCreate()
    args.run(spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
