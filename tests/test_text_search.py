"""Line search: numbers follow the file, however it is split for reading."""

import pytest
from conftest import rows_of

from agora.operators.text_search import search_text_files


@pytest.mark.parametrize("piece", ["128m", "64b"])
def test_lines_keep_their_place_in_the_file(spark, scratch, piece):
    # Made-up lines with every kind of line end, empty lines and an odd file name.
    texts = {
        "a.txt": "".join(f"row {i}{' hit hit' if i % 7 == 0 else ''}\n" for i in range(200)),
        "b c+d.txt": "hit\r\n\r\nno\rhit é\n\nHIT\nlast hit",
    }
    want = []
    for name, text in texts.items():
        with open(f"{scratch}/{name}", "w", newline="", encoding="utf-8") as out:
            out.write(text)
        lines = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
        want += [(name, n, line) for n, line in enumerate(lines, 1) if "hit" in line]
    spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        found = search_text_files(spark, scratch, "hit")
        assert rows_of(found) == sorted(want, key=repr)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
