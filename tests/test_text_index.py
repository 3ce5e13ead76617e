"""Line numbering, tokens and the inverted index."""

import pytest
from conftest import assert_matches_sql

from agora.operators import text_index as ti
from agora.sources import read_table
from agora.sources.text_io import read_lines, write_lines


@pytest.fixture()
def ten_lines(spark):
    rows = [(10, "a,b,a"), (20, "b,,c,")] + [(30 + i, "x") for i in range(7)] + [(99, "b")]
    return spark.createDataFrame(rows, "line_no bigint, line string")


def test_inverted_index_small_file(ten_lines):
    index = {r.token: r.line_nos for r in ti.inverted_index(ti.line_tokens(ti.number_lines(ten_lines))).collect()}
    assert index == {"a": [1, 1], "b": [1, 2, 10], "c": [2], "": [2, 2], "x": [3, 4, 5, 6, 7, 8, 9]}


def test_numbering_ignores_partitioning(spark):
    df = spark.range(5000).selectExpr("id * 7 + 3 AS line_no", "cast(id AS string) AS line")
    for parts in (1, 3, 13):
        got = ti.number_lines(df.repartition(parts)).orderBy("line_no").collect()
        assert [r.line_no for r in got] == list(range(1, 5001))
        assert [r.source_line_no for r in got] == [i * 7 + 3 for i in range(5000)]


def test_token_counts(ten_lines):
    counts = {r.token: (r.occurrences, r.lines) for r in ti.token_counts(ti.line_tokens(ti.number_lines(ten_lines))).collect()}
    assert counts["a"] == (2, 1) and counts[""] == (2, 1) and counts["x"] == (7, 7)


def test_text_round_trip(spark, scratch):
    path = f"{scratch}/lines"
    rows = spark.createDataFrame([(i, f"line {i}") for i in range(200)], "n int, text string")
    write_lines(rows.orderBy("n").coalesce(3), "text", path)
    with pytest.raises(Exception):
        write_lines(rows, "text", path)
    numbered = ti.number_rows(read_lines(spark, path), ["file", "block_start", "seq"], "line_no")
    got = sorted(r.line for r in numbered.collect())
    assert got == sorted(f"line {i}" for i in range(200))
    assert sorted(r.line_no for r in numbered.collect()) == list(range(1, 201))


SQL_CASES = {
    "number_lines": (lambda pl: ti.number_lines(pl), ti.NUMBER_LINES_SQL),
    "line_tokens": (lambda pl: ti.line_tokens(ti.number_lines(pl)), ti.LINE_TOKENS_SQL),
    "inverted_index": (lambda pl: ti.inverted_index(ti.line_tokens(ti.number_lines(pl))), ti.PROFILE_INVERTED_INDEX_SQL),
    "token_counts": (lambda pl: ti.token_counts(ti.line_tokens(ti.number_lines(pl))), ti.PROFILE_TOKEN_COUNTS_SQL),
}


@pytest.mark.parametrize("case", sorted(SQL_CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, case, which):
    data_dir = request.getfixturevalue(which)
    build, sql = SQL_CASES[case]
    assert_matches_sql(build(read_table(spark, data_dir, "profile_lines")), sql, data_dir)


def test_token_occurrences_account_for_every_field(spark, odd):
    tokens = ti.line_tokens(ti.number_lines(read_table(spark, odd, "profile_lines")))
    counts = ti.token_counts(tokens)
    assert counts.agg({"occurrences": "sum"}).first()[0] == tokens.count()
    index = ti.inverted_index(tokens)
    assert index.selectExpr("sum(size(line_nos))").first()[0] == tokens.count()
