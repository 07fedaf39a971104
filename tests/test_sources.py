"""Tab-separated line parsing and text files."""

import pytest

from graphloom.sources import lines, tables


def parsed(spark, raw):
    df = spark.createDataFrame([(x,) for x in raw], "line string")
    return [tuple(r) for r in lines.parse_page_lines(df).collect()], [r["line"] for r in lines.bad_lines(df).collect()]


def test_split_at_first_tab_only(spark):
    good, bad = parsed(spark, ["1\ta\tb", '2\t"x"', "3\t", "4", "", "5\t  padded \r", "6 7"])
    assert good == [("1", "a\tb"), ("2", '"x"'), ("3", ""), ("5", "  padded \r")]
    assert bad == ["4", "", "6 7"]


def test_unicode_titles_kept_byte_for_byte(spark):
    decomposed = "Cafe\u0301"  # "e" followed by a combining acute accent
    good, _ = parsed(spark, [f"9\t{decomposed}", "8\tΣίσυφος", "7\t東京"])
    assert dict(good) == {"9": decomposed, "8": "Σίσυφος", "7": "東京"}


def test_text_files_round_trip(spark, tmp_path):
    path = tmp_path / "pages.txt"
    path.write_bytes("1\tAlpha\r\n2\tBeta\tgamma\n3\n".encode("utf-8"))
    df = lines.read_page_file(spark, str(path))
    assert sorted(tuple(r) for r in df.collect()) == [("1", "Alpha\r"), ("2", "Beta\tgamma")]
    links = tmp_path / "links.txt"
    links.write_text("1\t2\n1\t2\n")
    assert lines.read_link_file(spark, str(links)).count() == 2


@pytest.mark.parametrize("raw,src,dst", [("a\tb", "a", "b"), ("a\t\t", "a", "\t"), ("\tb", "", "b")])
def test_link_split(spark, raw, src, dst):
    df = spark.createDataFrame([(raw,)], "line string")
    assert [tuple(r) for r in lines.parse_link_lines(df).collect()] == [(src, dst)]


def test_a_table_without_a_declared_column_is_refused(spark, tmp_path):
    spark.createDataFrame([(1,)], "id long").write.parquet(f"{tmp_path}/places.parquet")
    with pytest.raises(ValueError, match="label, value"):
        tables.places(spark, str(tmp_path))
