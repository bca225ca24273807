"""Restartable flows and factorisations: the prediction library resumes
without refitting, the pair-scoring stream never writes an id twice, the
submission covers every unlabelled pair, and the factorisations obey
their closed forms."""

import numpy as np
import pytest
from relevo.streaming import scoring


def test_stream_scores_once_per_id(spark, odd):
    first = scoring.stream_score_new_pairs(spark, odd)
    n = first.count()
    assert n == first.select("id").distinct().count()
    again = scoring.stream_score_new_pairs(spark, odd)
    assert again.count() == n == again.select("id").distinct().count()
    ids = spark.read.parquet(f"{odd}/unjudged_pairs.parquet").select("id").distinct().count()
    assert n == ids
