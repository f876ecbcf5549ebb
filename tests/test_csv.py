"""CSV loaders on small made-up files with quoting edge cases."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from marketlens.sources import records
from marketlens.sources.csv import load_csv_by_name, load_csv_typed

# Made-up category rows: quoted comma, doubled quote, newline inside a field,
# a trailing backslash, an unquoted empty (NULL) and a quoted empty ('').
TYPED = ('product_category_name,product_category_name_english\n'
         '"a,b","say ""hi"""\n'
         '"two\nlines",x\\\n'
         'nul,\n'
         'empty,""\n'
         '  spaced  ,\ttab\n')


def _write(tmp_path, name, text, bom=False):
    folder = tmp_path / name
    folder.mkdir()
    (folder / "part.csv").write_bytes((("﻿" if bom else "") + text).encode("utf-8"))
    return str(folder)


def test_typed_load_keeps_text_and_null_versus_empty(spark, tmp_path):
    path = _write(tmp_path, "cats", TYPED)
    rows = sorted(tuple(r) for r in load_csv_typed(spark, "product_categories", path).collect())
    assert rows == sorted([("a,b", 'say "hi"'), ("two\nlines", "x\\"), ("nul", None),
                           ("empty", ""), ("  spaced  ", "\ttab")])


def test_typed_load_fails_on_a_bad_value(spark, tmp_path):
    text = ("order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
            "o1,1,p1,s1,2020-01-01 10:00:00,12.50,1.00\n"
            "o1,2,p1,s1,2020-01-01 10:00:00,abc,1.00\n")
    path = _write(tmp_path, "items", text)
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_csv_typed(spark, "order_items", path)


def test_by_name_load_ignores_bom_and_column_order(spark, tmp_path):
    text = ("seller_state,seller_city,seller_zip_code_prefix,seller_id\n"
            "SP,,01037,s1\n"
            '"",campinas,13000,s2\n')
    path = _write(tmp_path, "sellers", text, bom=True)
    rows = sorted(tuple(r) for r in load_csv_by_name(spark, "sellers", path).collect())
    assert rows == [("s1", 1037, None, "SP"), ("s2", 13000, "campinas", None)]


# Made-up reviews: a line inside a quoted field may look like a whole record, hold
# doubled quotes or be empty, and an unquoted field may hold a quote.
TITLES = ['"x,y\nr9,o9,5,a,b,,\n"', '"say ""hi"",\n"', '5" pipe', '""', '', '"\n\n"', 'plain', '"""\n"""']


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("load", [load_csv_typed, load_csv_by_name])
def test_a_large_file_with_line_breaks_in_fields_is_read_in_parts(spark, tmp_path, monkeypatch, load, line_end):
    text = "".join(f"r{i},o{i},{i % 5 + 1},{TITLES[i % 8]},{TITLES[i // 8 % 8]},2021-05-03 10:00:00,\n" for i in range(320))
    header = "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp\n"
    path = _write(tmp_path, "reviews, all", (header + text).replace("\n", line_end), bom=True)
    whole = load(spark, "order_reviews", path)
    monkeypatch.setattr(records, "PART_BYTES", 500)
    parts = load(spark, "order_reviews", path)
    assert whole.rdd.getNumPartitions() == 1 and parts.rdd.getNumPartitions() > 20
    assert parts.count() == 320 and parts.schema == whole.schema
    assert sorted(map(str, parts.collect())) == sorted(map(str, whole.collect()))


def test_a_bad_value_in_a_file_read_in_parts_fails_the_load(spark, tmp_path, monkeypatch):
    rows = "".join(f"s{i},{i if i != 150 else 'abc'},campinas,SP\n" for i in range(200))
    path = _write(tmp_path, "sellers", "seller_id,seller_zip_code_prefix,seller_city,seller_state\n" + rows)
    monkeypatch.setattr(records, "PART_BYTES", 500)
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_csv_typed(spark, "sellers", path)


@pytest.mark.parametrize("text", ["a,b\rc,d\r", 'a,b\nc,"' + "long\n" * 200 + '"\ne,f\n'])
def test_files_that_cannot_be_split_are_read_whole(spark, tmp_path, monkeypatch, text):
    """Lines that end in a carriage return alone, and a field longer than a part."""
    path = _write(tmp_path, "cats", text)
    expected = sorted(load_csv_typed(spark, "product_categories", path).collect())
    monkeypatch.setattr(records, "PART_BYTES", 100)
    assert records.split_records(spark, path, 100) is None
    assert sorted(load_csv_typed(spark, "product_categories", path).collect()) == expected != []
