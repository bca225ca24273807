"""Lookup tables give the same text whether they fit the plan or are joined."""

import pytest

from relevo.operators import joins
from relevo.plans import text_jobs


@pytest.mark.parametrize("job", [text_jobs.map_words, text_jobs.lemmatize])
def test_large_lookup_tables_are_joined(spark, odd, monkeypatch, job):
    small = sorted(map(repr, job(spark, odd).collect()))
    monkeypatch.setattr(joins, "SMALL_ROWS", 0)
    assert sorted(map(repr, job(spark, odd).collect())) == small
