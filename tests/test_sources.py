"""File round trips: CSV with a header, headerless CSV, text lines and XML page dumps, whole and in pieces."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from hopgraph.sources.csv_files import read_csv_strings, write_csv
from hopgraph.sources.text_lines import read_lines, write_lines
from hopgraph.sources.xml_dump import read_page_dump, read_page_dump_split, write_page_dump

# Made-up handles with the awkward shapes real edge files carry.
AWKWARD = [
    ("a", "b"),
    (" lead", "trail "),
    ("com,ma", 'quo"te'),
    ("", "empty"),
    (None, "null name"),
    ("x", None),
    ("Ünïcödé", "NFD é"),
    ("long" * 80, "01"),
    ("a", "b"),
]


def test_csv_round_trip_keeps_every_value(spark, scratch):
    df = spark.createDataFrame(AWKWARD, "name STRING, friend STRING")
    write_csv(df, scratch, header=True)
    back = read_csv_strings(spark, scratch)
    assert back.columns == ["name", "friend"]
    assert dict(back.dtypes) == {"name": "string", "friend": "string"}
    assert Counter(map(tuple, back.collect())) == Counter(AWKWARD)


def test_csv_overwrite_replaces_folder(spark, scratch):
    write_csv(spark.createDataFrame([("old", 9)], "name STRING, distance INT"), scratch)
    write_csv(spark.createDataFrame([("new", 1)], "name STRING, distance INT"), scratch)
    back = read_csv_strings(spark, scratch, header=False, schema="name STRING, distance INT")
    assert [tuple(r) for r in back.collect()] == [("new", 1)]


def test_text_lines_keep_empty_lines_and_carriage_returns(spark, scratch):
    # Made-up score lines.
    lines = ["ann,lee,105", "", "  spaced , x ,3  ", 'q,"x,y",3', "cr,end,1\r", "ann,lee,105"]
    write_lines(spark.createDataFrame([(v,) for v in lines], "value STRING"), scratch)
    assert Counter(r["value"] for r in read_lines(spark, scratch).collect()) == Counter(lines)


def _pages(spark):
    rows = [
        ("A", "See [[B]] and [[C|sea]]."),
        ("B", "  padded\nlines & <angle> brackets  "),
        ("C", None),
        ("D", ""),
        ("Ünïcödé", "[[Velmont Portal]]"),
    ]
    df = spark.createDataFrame(rows, "title STRING, body STRING")
    return df.select("title", F.struct(F.struct(F.col("body").alias("_VALUE")).alias("text")).alias("revision"))


def test_xml_round_trip_and_split_read(spark, scratch):
    write_page_dump(_pages(spark).coalesce(1), scratch)
    whole = read_page_dump(spark, scratch).select("title", F.col("revision.text._VALUE").alias("text"))
    expected = {
        ("A", "See [[B]] and [[C|sea]]."),
        ("B", "  padded\nlines & <angle> brackets  "),
        ("C", None),
        ("D", None),
        ("Ünïcödé", "[[Velmont Portal]]"),
    }
    assert set(map(tuple, whole.collect())) == expected
    pieces = read_page_dump_split(spark, scratch).select("title", F.col("revision.text._VALUE").alias("text"))
    assert Counter(map(tuple, pieces.collect())) == Counter(map(tuple, whole.collect()))


def test_split_read_cuts_one_file_into_many_pieces(spark, scratch):
    rows = [(f"T{i}", f"text {i} [[T{i + 1}]] " + "w" * 300) for i in range(3000)]
    df = spark.createDataFrame(rows, "title STRING, body STRING").select(
        "title", F.struct(F.struct(F.col("body").alias("_VALUE")).alias("text")).alias("revision")
    )
    write_page_dump(df.coalesce(1), scratch)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        pieces = read_page_dump_split(spark, scratch)
        assert pieces.rdd.getNumPartitions() > 4
        got = Counter((r["title"], r["revision"]["text"]["_VALUE"]) for r in pieces.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == Counter(rows)


def test_hop_job_reads_edge_csv_and_replaces_output(spark, scratch):
    from hopgraph.plans.hop_jobs import hop_distances_csv

    edges_dir, out_dir = f"{scratch}/edges", f"{scratch}/out"
    # Made-up edge file: header, a quoted comma, a padded handle and a row without a friend.
    lines = ["name,friend", "a,b", 'b,"c,1"', '"c,1", d ', "a,", " d ,e"]
    write_lines(spark.createDataFrame([(v,) for v in lines], "value STRING").coalesce(1), edges_dir)
    write_csv(spark.createDataFrame([("stale", 9)], "name STRING, distance INT"), out_dir)
    got = hop_distances_csv(spark, edges_dir, "a", out_dir, max_hops=3)
    assert sorted(map(tuple, got.collect())) == sorted([("a", 0), ("b", 1), ("c,1", 2), (" d ", 3)])
    raw = [r["value"] for r in read_lines(spark, out_dir).collect()]
    assert sorted(raw) == sorted(["a,0", "b,1", '"c,1",2', " d ,3"])


@pytest.mark.parametrize("read", [read_page_dump, read_page_dump_split])
def test_a_malformed_page_fails_the_read(spark, tmp_path, read):
    # A made-up dump whose second page has a wrong end tag.
    page = "<page><title>{}</title><revision><text>x</text></revision></page>"
    bad = "<page><title>B</titel><revision><text>x</text></revision></page>"
    (tmp_path / "dump.xml").write_text(f"<mediawiki>{page.format('A')}{bad}{page.format('C')}</mediawiki>")
    with pytest.raises(Exception, match="(?i)malformed"):
        read(spark, str(tmp_path / "dump.xml")).collect()


def test_csv_keeps_carriage_returns(spark, scratch):
    write_csv(spark.createDataFrame([("a\rb", "c\r")], "name STRING, friend STRING"), scratch, header=True)
    assert [tuple(r) for r in read_csv_strings(spark, scratch).collect()] == [("a\rb", "c\r")]
