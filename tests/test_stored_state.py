"""Stored tables and streams when inputs come in parts, in any order, from
several folders or with new rows."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from relevo.functions import text as tx
from relevo.plans.catalog_jobs import enrich_pairs
from relevo.plans.judgment_jobs import upsert_relevance_labels
from relevo.streaming import judgments, scoring
from relevo.streaming.judgments import stream_judgment_means
from relevo.streaming.scoring import stream_score_new_pairs


def copied(source, target, skip=()):
    os.makedirs(target)
    for name in os.listdir(source):
        if name not in skip and os.path.isfile(f"{source}/{name}"):
            shutil.copyfile(f"{source}/{name}", f"{target}/{name}")
    return str(target)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_judgments_in_parts_and_in_any_order_give_the_same_means(spark, sf0001, tmp_path):
    table = "rater_judgments.parquet"
    whole = rows(stream_judgment_means(spark, sf0001))
    events = spark.read.parquet(f"{sf0001}/{table}")
    parts = copied(sf0001, tmp_path / "parts", {table})
    ordered = pq.read_table(f"{sf0001}/{table}").sort_by([("received_at", "descending")])
    third = len(ordered) // 3 + 1
    for k in range(3):  # newest first; each part repeats some events of the one before
        begin = max(0, k * third - 20)
        pq.write_table(ordered.slice(begin, (k + 1) * third - begin), f"{parts}/rater_judgments_{k}.parquet")
        os.utime(f"{parts}/rater_judgments_{k}.parquet", (1_700_000_000 + k,) * 2)
    assert rows(stream_judgment_means(spark, parts)) == whole
    folder = copied(sf0001, tmp_path / "folder", {table})
    events.repartition(3).write.parquet(f"{folder}/{table}")
    assert rows(stream_judgment_means(spark, folder)) == whole


def test_pairs_stored_as_a_folder_are_scored(spark, sf0001, tmp_path):
    folder = copied(sf0001, tmp_path / "pairs", {"unjudged_pairs.parquet"})
    pairs = spark.read.parquet(f"{sf0001}/unjudged_pairs.parquet")
    pairs.repartition(3).write.parquet(f"{folder}/unjudged_pairs.parquet")
    assert {r.id for r in stream_score_new_pairs(spark, folder).collect()} == {r.id for r in pairs.collect()}


def test_small_files_share_a_batch_and_each_may_have_its_own(spark, sf0001, tmp_path, monkeypatch):
    pairs = spark.read.parquet(f"{sf0001}/unjudged_pairs.parquet")
    for name, size, batches in (("shared", scoring.BATCH_BYTES, 1), ("own", 1, 3)):
        folder = copied(sf0001, tmp_path / name, {"unjudged_pairs.parquet"})
        pairs.union(pairs.limit(50)).repartition(3).write.parquet(f"{folder}/unjudged_pairs.parquet")  # some pairs come again
        monkeypatch.setattr(scoring, "BATCH_BYTES", size)
        found = stream_score_new_pairs(spark, folder)
        assert sorted(r.id for r in found.collect()) == sorted(r.id for r in pairs.collect())
        assert len({os.path.dirname(f) for f in found.inputFiles()}) == batches


def test_fresh_grades_are_merged_whatever_the_batches(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(judgments, "BATCH_BYTES", 1)
    table, whole = "rater_judgments.parquet", rows(upsert_relevance_labels(spark, sf0001))
    folder = copied(sf0001, tmp_path / "grades", {table})
    events = spark.read.parquet(f"{sf0001}/{table}")
    events.union(events.limit(50)).repartition(3).write.parquet(f"{folder}/{table}")
    merged = upsert_relevance_labels(spark, folder)
    assert rows(merged) == whole
    assert rows(upsert_relevance_labels(spark, folder)) == whole


def test_results_over_two_folders_stay_readable(spark, sf0001, tmp_path):
    first = enrich_pairs(spark, sf0001)
    before = first.count()
    second = enrich_pairs(spark, copied(sf0001, tmp_path / "second"))
    again = enrich_pairs(spark, sf0001)
    assert first.count() == second.count() == again.count() == before


@pytest.mark.parametrize("text, expected", [("12 inø", "12 inø"), ("12 in", "12in. "), ("2 inserts", "2 inserts"), ("5 ftß", "5 ftß")])
def test_units_end_at_any_letter(spark, text, expected):
    out = spark.createDataFrame([(text,)], "t string").select(tx.normalize_units(F.col("t")).alias("u")).first().u
    assert out == expected
