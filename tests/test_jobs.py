"""Command-line jobs: raw text in, formatted text lines out."""

import glob
import os

import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from agora.operators.posts import TRACKED_TERM
from agora.plans.jobs import main
from agora.sources import read_table
from agora.sources.readers import read_ratings
from agora.streaming.review_ingest import read_reviews_by_month

# Made-up input files for the test, in the raw text formats the jobs accept.
ADJACENCY = "1\t2,3,4,10\n2\t1,3,4\n3\t1,2\n4\t1,2\n10\t1,2,10\n5\t\n6\t99\ngarbage\n"
PROFILES = (
    "1,Ann,a,b,c,d,e,f,g,1/15/1990\n2,Bo,a,b,c,d,e,f,g,2/29/1980\n3,Cy,a,b,c,d,e,f,g,6/1/1995\n"
    "4,Cy,a,b,c,d,e,f,g,6/1/1995\n10,short,row\n"
)
BUSINESSES = (
    "b1::1 Elm St Stanford, CA::List(Food, Diner (New))\nb1::1 Elm St Stanford, CA::List(Food, Diner (New))\n"
    "b2::2 Oak St stanford, CA::List(Food, Books, Mags)\nb3::3 Ash St Stanford, CA::List()\nb4::4 Fir St Austin, TX::List(Bars)\n"
)
REVIEWS = "r1::u1::b1::5.0\nr2::u1::b1::5.0\nr3::u2::b1::2.0\nr4::u1::b3::5.0\nr5::u3::b2::5.0\nr6::u3::b9::5.0\nr7::u4::b1::x\n"


def _file(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def _lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part) as fh:
            out.extend(fh.read().splitlines())
    return out


def test_mutual_friend_jobs(spark, scratch):
    adj = _file(scratch, "adj.txt", ADJACENCY)
    main(["mutual-friends", adj, f"{scratch}/lists", "--input-format", "text"])
    assert sorted(_lines(f"{scratch}/lists")) == sorted(
        ["1,2\t[3, 4]", "1,3\t[2]", "1,4\t[2]", "2,3\t[1]", "2,4\t[1]", "1,10\t[2, 10]", "2,10\t[]", "6,99\t[]"]
    )
    with pytest.raises(Exception):
        main(["mutual-friends", adj, f"{scratch}/lists", "--input-format", "text"])
    main(["mutual-friend-counts", adj, f"{scratch}/counts", "--input-format", "text"])
    assert _lines(f"{scratch}/counts") == ["2,10\t0", "6,99\t0", "1,3\t1", "1,4\t1", "2,3\t1", "2,4\t1", "1,2\t2", "1,10\t2"]
    main(["top-mutual-pairs", adj, f"{scratch}/top", "--input-format", "text"])
    assert sorted(_lines(f"{scratch}/top")) == ["1,10\t2", "1,2\t2"]


def test_profile_jobs(spark, scratch):
    adj, prof = _file(scratch, "adj.txt", ADJACENCY), _file(scratch, "profiles.txt", PROFILES)
    main(["mutual-friend-details", adj, prof, f"{scratch}/details", "--input-format", "text"])
    details = dict(line.split("\t") for line in _lines(f"{scratch}/details"))
    assert details["1,2"] == "[Cy:6/1/1995, Cy:6/1/1995]"
    assert details["1,10"] == "[Bo:2/29/1980, null:null]"
    assert details["2,10"] == "[]"
    main(["max-friend-age", adj, prof, f"{scratch}/ages", "--input-format", "text"])
    ages = dict(line.split("\t") for line in _lines(f"{scratch}/ages"))
    assert set(ages) == {"1", "2", "3", "4", "10", "6"} and ages["6"] == ""
    main(["inverted-index", prof, f"{scratch}/index", "--input-format", "text"])
    index = dict(line.split("\t") for line in _lines(f"{scratch}/index"))
    assert index["Cy"] == "[3, 4]" and index["a"] == "[1, 2, 3, 4]"


def test_review_jobs(spark, scratch):
    biz, rev = _file(scratch, "business.txt", BUSINESSES), _file(scratch, "review.txt", REVIEWS)
    main(["reviewers-at-place", biz, rev, f"{scratch}/place", "--input-format", "text"])
    assert sorted(_lines(f"{scratch}/place")) == ["u1\t5.0", "u2\t2.0"]
    main(["top-rated-businesses", biz, rev, f"{scratch}/top", "--input-format", "text", "--k", "2"])
    assert _lines(f"{scratch}/top") == [
        "b3\t 3 Ash St Stanford, CA\t\t List()\t\t\t 5.0",
        "b2\t 2 Oak St stanford, CA\t\t List(Food, Books, Mags)\t\t\t 5.0",
    ]
    main(["category-counts", biz, f"{scratch}/cats", "--input-format", "text"])
    assert _lines(f"{scratch}/cats") == ["Food\t2", "Bars\t1", "Books\t1", "Diner (New)\t1", "Mags\t1"]
    main(["top-categories", biz, f"{scratch}/topcats", "--input-format", "text", "--k", "2"])
    assert _lines(f"{scratch}/topcats") == ["Food\t2", "Mags\t1"]


def test_text_rating_reader(spark, scratch):
    # Made-up rating lines: a good line, a short one, a non-numeric rating and a line
    # without its time field.
    path = _file(scratch, "ratings.dat", "1::10::4::1600000000\n2::20\n3::30::x::1\n4::40::5\n")
    rows = sorted((r.user_id, r.item_id, r.rating, r.rated_at.year) for r in read_ratings(spark, path, text=True).collect())
    assert rows == [(1, 10, 4.0, 2020), (4, 40, 5.0, 1970)]


def test_people_you_may_know_job(spark, scratch):
    adj = _file(scratch, "adj.txt", ADJACENCY)
    main(["people-you-may-know", adj, f"{scratch}/known", "--input-format", "text"])
    # 3 and 4 both list 1 and 2, as does 10; none of them lists another
    assert sorted(_lines(f"{scratch}/known")) == ["10\t3\t2", "10\t4\t2", "3\t10\t2", "3\t4\t2", "4\t10\t2", "4\t3\t2"]


def test_search_text_job(spark, scratch):
    os.mkdir(f"{scratch}/texts")
    _file(f"{scratch}/texts", "profiles.txt", PROFILES)
    main(["search-text", f"{scratch}/texts", ",Cy,", f"{scratch}/found"])
    assert [line.split("\t")[:2] for line in sorted(_lines(f"{scratch}/found"))] == [["profiles.txt", "3"], ["profiles.txt", "4"]]


def test_ingest_job_takes_up_files_that_arrive_later(spark, sf001, scratch):
    log = read_table(spark, sf001, "review_log")
    run = ["ingest-reviews", f"{scratch}/feed", f"{scratch}/out", "--checkpoint", f"{scratch}/checkpoint", "--once"]
    complete = log.dropna()
    odd_entries = F.pmod("entry_no", F.lit(2)) == 1
    for lot in (log.where(odd_entries), log.where(~odd_entries), complete.where(odd_entries)):
        lot.repartition(3).write.mode("append").parquet(f"{scratch}/feed")
        main(run)
        main(run)
    columns = ["review_id", "user_id", "business_id", "stars", "reviewed_at"]
    table = read_reviews_by_month(spark, f"{scratch}/out/reviews")
    assert rows_of(table.select(*columns)) == rows_of(complete.select(*columns).distinct())
    assert table.where(F.date_format("reviewed_at", "yyyy-MM-01") != F.col("month").cast("string")).count() == 0
    assert os.path.isdir(f"{scratch}/out/reviews/month=2020-01-01")
    rejected = spark.read.parquet(f"{scratch}/out/quarantine")
    assert rows_of(rejected) == rows_of(log.exceptAll(complete))


def test_post_stream_jobs(spark, sf001, scratch):
    publish = ["publish-posts", sf001, TRACKED_TERM, "--sink-format", "parquet", "--checkpoint", f"{scratch}/c1", "--once"]
    with pytest.raises(SystemExit):
        main(publish)
    main([*publish, "--output", f"{scratch}/topic"])
    label = ["sentiment-documents", f"{scratch}/topic", "tweets", "--source-format", "parquet", "--once"]
    label += ["--lexicon", f"{sf001}/lexicon.parquet", "--checkpoint", f"{scratch}/c2"]
    with pytest.raises(SystemExit):
        main(label)
    main([*label, "--output", f"{scratch}/documents"])
    documents = spark.read.json(f"{scratch}/documents")
    assert documents.count() == spark.read.parquet(f"{scratch}/topic").count() > 0
    assert {r.sentiment for r in documents.select("sentiment").distinct().collect()} <= {"positive", "negative", "neutral"}


def test_rank_search_job(spark, scratch):
    # Made-up ratings: users like the items of their own parity.
    rated = "".join(f"{u}::{i}::{5 if (u + i) % 2 else 1}::1600000000\n" for u in range(1, 25) for i in range(1, 20))
    main(["als-rank-search", _file(scratch, "ratings.dat", rated), f"{scratch}/ranks", "--input-format", "text", "--ranks", "2", "3"])
    rows = [line.split("\t") for line in _lines(f"{scratch}/ranks")]
    assert [r[0] for r in rows] == ["2", "3"] and sorted(r[3] for r in rows) == ["false", "true"]


def test_index_and_search_posts_jobs(spark, sf001, scratch):
    main(["index-posts", f"{sf001}/posts.parquet", f"{scratch}/index"])
    main(["search-posts", f"{scratch}/index", f"{scratch}/found", "--phrases", "the news", "corona update", "--k", "3"])
    rows = [line.split("\t") for line in _lines(f"{scratch}/found")]
    assert [r[:2] for r in rows] == [[p, str(k)] for p in ("corona update", "the news") for k in (1, 2, 3)]


def test_ratings_before_review_job(spark, sf001, scratch):
    log = f"{sf001}/review_log.parquet"
    main(["ratings-before-review", log, f"{scratch}/rated"])
    rated = spark.read.parquet(f"{scratch}/rated")
    assert rated.count() == spark.read.parquet(log).drop("entry_no").dropna().distinct().count()
    assert rated.where("(earlier_ratings = 0) != (earlier_avg is null)").isEmpty()
