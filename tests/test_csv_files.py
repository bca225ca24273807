"""CSV files written by Python's csv module come back unchanged."""

import csv

import pytest

from relevo.sources.csv_files import SOURCES, read_csv, read_sources

# Titles, phrases and values are made up for these tests.
TEXTS = ['6" pipe, 1/2"', " two  spaces ", "a\\", 'b\\"c', "# no comment", "line\nbreak", "line\r\nbreak", "'", '"', '""', "\t", "é", "x,y,\n\"z\"\n", "NAN", "n/a"]


def write(path, header, records, encoding="utf-8"):
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator="\n").writerows([header, *records])
    return str(path)


def test_texts_come_back_unchanged(spark, tmp_path):
    schema, encoding = SOURCES["train"]
    records = [[i, 7, text, text, 1.5] for i, text in enumerate(TEXTS)]
    found = read_csv(spark, write(tmp_path / "train.csv", schema.names, records, encoding), schema, encoding)
    assert [list(r) for r in found.orderBy("id").collect()] == records


def test_missing_values_and_columns(spark, tmp_path):
    kinds = {"attributes": [["", "", ""], [5, "N/A", "nan"], [5, "N/A", "nan"], [6, "NA ", "Color"]], "descriptions": [[5, "NULL"]]}
    paths = {kind: write(tmp_path / f"{kind}.csv", SOURCES[kind][0].names, rows) for kind, rows in kinds.items()}
    found = read_sources(spark, paths)
    assert found.columns == ["source", "id", "product_uid", "product_title", "search_term", "relevance", "product_description", "name", "value"]
    rows = found.select("source", "product_uid", "name", "value", "product_description").collect()
    expected = [("attributes", None, None, None), ("attributes", 5, None, None), ("attributes", 5, None, None), ("attributes", 6, "NA ", "Color")]
    assert sorted([tuple(r)[:4] for r in rows if r.source == "attributes"], key=str) == sorted(expected, key=str)
    assert [tuple(r) for r in rows if r.source == "descriptions"] == [("descriptions", 5, None, None, None)]
    other = read_sources(spark, paths, null_words=("Color",)).where("source = 'attributes'").select("name", "value").collect()
    assert sorted(map(tuple, other), key=str) == [("N/A", "nan"), ("N/A", "nan"), ("NA ", None), (None, None)]


@pytest.mark.parametrize("record", [[1, 2, 3, 4, 5], [1], ["x", "name", "value"], [1.5, "name", "value"]])
def test_records_that_do_not_fit_stop_the_job(spark, tmp_path, record):
    schema = SOURCES["attributes"][0]
    path = write(tmp_path / "bad.csv", schema.names, [[1, "name", "value"], record])
    with pytest.raises(Exception, match="(?i)malformed|csv"):
        read_csv(spark, path, schema).collect()
    if len(record) != 3:
        with pytest.raises(Exception, match="(?i)malformed|csv"):
            read_csv(spark, path, schema).select("value").collect()
