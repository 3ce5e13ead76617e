"""Profile parsing, birth dates, ages and friend profiles."""

import datetime as dt

import pytest
from conftest import assert_matches_sql, rows_of

from agora.functions.dates import completed_years, parse_mdy_date
from agora.operators import profiles as pr
from agora.sources import listed_edges, load_profiles, read_table
from agora.sources.parse import rejected_profile_lines
from pyspark.sql import functions as F

# Made-up profile lines for the test, covering a repeated user, a short line, a bad
# id and a line whose birth date field is empty.
PROFILE_LINES = [
    (1, "1,Ann,a,b,c,d,e,f,g,1/15/1990"),
    (2, "2,Bo,a,b,c,d,e,f,g,2/29/1980"),
    (3, "3,Cy,a,b,c,d,e,f,g,6/1/1995"),
    (4, "4,Cy,a,b,c,d,e,f,g,6/1/1995"),
    (5, "10,short,row"),
    (6, "x7,Bad,a,b,c,d,e,f,g,1/1/1990"),
    (7, " 1 ,Ann2, a ,b,c,d,e,f,g,1/15/1991"),
    (8, "9,Nine,a,b,c,d,e,f,g,"),
    (9, ""),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(PROFILE_LINES, "line_no bigint, line string")


def test_latest_candidate_wins_and_fields_stay_as_written(lines):
    got = {r.user_id: r for r in load_profiles(lines).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1].first_name == "Ann2" and got[1].last_name == " a "


def test_rejected_lines_account_for_every_line(lines):
    got = {r.line_no: r.reason for r in rejected_profile_lines(lines).collect()}
    assert got == {1: "superseded", 5: "field_count", 6: "bad_id", 8: "field_count", 9: "field_count"}
    assert len(got) + load_profiles(lines).count() == len(PROFILE_LINES)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2/29/2000", dt.date(2000, 2, 29)),
        ("02/3/1988", dt.date(1988, 2, 3)),
        ("2/30/1988", None),
        ("2/29/1990", None),
        ("1987-04-12", None),
        ("13/1/1970", None),
        (" 1/1/1970", None),
        ("1/1/70", None),
        ("", None),
    ],
)
def test_strict_birth_dates(spark, text, expected):
    row = spark.createDataFrame([(text,)], "d string").select(parse_mdy_date("d").alias("x")).first()
    assert row.x == expected


@pytest.mark.parametrize(
    "birth,as_of,age",
    [
        ("2000-02-29", "2021-02-28", 20),
        ("2000-02-29", "2021-03-01", 21),
        ("1990-06-30", "2024-06-30", 34),
        ("1990-07-01", "2024-06-30", 33),
        ("2025-01-01", "2024-06-30", None),
    ],
)
def test_completed_years(spark, birth, as_of, age):
    df = spark.createDataFrame([(birth,)], "b string").select(F.col("b").cast("date").alias("b"))
    assert df.select(completed_years("b", dt.date.fromisoformat(as_of)).alias("a")).first().a == age


def test_friend_ages(spark, lines):
    edges = listed_edges(spark.createDataFrame([(1, "2,3,4,10"), (6, "99")], "user_id bigint, friend_ids string"))
    ages = pr.profile_ages(load_profiles(lines), dt.date(2021, 2, 28))
    got = {r.user_id: r.max_age for r in pr.max_friend_age(edges, ages).collect()}
    assert got == {1: 40, 6: None}
    stats = {r.user_id: tuple(r)[1:] for r in pr.friend_age_stats(edges, ages).collect()}
    assert stats[6] == (0, None, None, None)
    assert stats[1][0] == 3


def test_mutual_details_keep_namesakes_apart(spark, lines):
    edges = listed_edges(
        spark.createDataFrame([(1, "2,3,4,10"), (2, "1,3,4"), (10, "1,2,10")], "user_id bigint, friend_ids string")
    )
    got = {(r.user_a, r.user_b): [tuple(m) for m in r.mutual] for r in pr.mutual_friend_details(edges, load_profiles(lines)).collect()}
    assert got[(1, 2)] == [(3, "Cy", "6/1/1995"), (4, "Cy", "6/1/1995")]
    assert got[(1, 10)] == [(2, "Bo", "2/29/1980"), (10, None, None)]
    assert got[(2, 10)] == []


SQL_CASES = {
    "load_profiles": (lambda e, pl: load_profiles(pl), pr.LOAD_PROFILES_SQL),
    "rejected": (lambda e, pl: rejected_profile_lines(pl), pr.REJECTED_PROFILE_LINES_SQL),
    "ages": (lambda e, pl: pr.profile_ages(load_profiles(pl)), pr.PROFILE_AGES_SQL),
    "age_distribution": (lambda e, pl: pr.age_distribution(pr.profile_ages(load_profiles(pl))), pr.AGE_DISTRIBUTION_SQL),
    "friend_profiles": (lambda e, pl: pr.friend_profiles(e, load_profiles(pl)), pr.FRIEND_PROFILES_SQL),
    "mutual_details": (lambda e, pl: pr.mutual_friend_details(e, load_profiles(pl)), pr.MUTUAL_FRIEND_DETAILS_SQL),
    "max_friend_age": (lambda e, pl: pr.max_friend_age(e, pr.profile_ages(load_profiles(pl))), pr.MAX_FRIEND_AGE_SQL),
    "age_gaps": (lambda e, pl: pr.friend_age_gap_distribution(e, pr.profile_ages(load_profiles(pl))), pr.FRIEND_AGE_GAP_DISTRIBUTION_SQL),
    "friend_age_stats": (lambda e, pl: pr.friend_age_stats(e, pr.profile_ages(load_profiles(pl))), pr.FRIEND_AGE_STATS_SQL),
}


@pytest.mark.parametrize("case", sorted(SQL_CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, case, which):
    data_dir = request.getfixturevalue(which)
    edges = listed_edges(read_table(spark, data_dir, "friend_lists"))
    build, sql = SQL_CASES[case]
    assert_matches_sql(build(edges, read_table(spark, data_dir, "profile_lines")), sql, data_dir)


def test_age_distribution_accounts_for_every_profile(spark, sf001, odd):
    for data_dir in (sf001, odd):
        profiles = load_profiles(read_table(spark, data_dir, "profile_lines"))
        total = pr.age_distribution(pr.profile_ages(profiles)).agg(F.sum("users")).first()[0]
        assert total == profiles.count()


def test_history_opens_a_version_per_change(spark):
    # Made-up lines of one user: a repeat, a changed city, and a return to the old one.
    tail = ",CA,1,US,ann,1/2/1990"
    lines = [(3, "7,Ann,Lee,s,Rome" + tail), (5, " 7,Ann,Lee,s,Rome" + tail), (8, "7,Ann,Lee,s,Oslo" + tail), (9, "7,Ann,Lee,s,Rome" + tail), (10, "7,short")]
    history = pr.profile_history(spark.createDataFrame(lines, "line_no bigint, line string"))
    assert rows_of(history.select("version", "from_line", "to_line", "city")) == [(1, 3, 8, "Rome"), (2, 8, 9, "Oslo"), (3, 9, None, "Rome")]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(pr.profile_history(read_table(spark, data_dir, "profile_lines")), pr.PROFILE_HISTORY_SQL, data_dir)
