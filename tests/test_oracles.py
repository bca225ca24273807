"""Each query against the same result stated in SQL and run by DuckDB."""

import pytest

from relevo.plans import catalog_jobs as cj
from relevo.plans import search_reports as sr
from relevo.plans import text_jobs as tj
from tests.oracle import assert_same

CASES = [
    (cj.load_search_pairs, cj.LOAD_SEARCH_PAIRS_SQL),
    (cj.enrich_pairs, cj.ENRICH_PAIRS_SQL),
    (cj.extract_brands, cj.EXTRACT_BRANDS_SQL),
    (cj.product_catalog_snapshot, cj.PRODUCT_CATALOG_SNAPSHOT_SQL),
    (cj.catalog_attribute_coverage, cj.CATALOG_ATTRIBUTE_COVERAGE_SQL),
    (sr.top_search_terms, sr.TOP_SEARCH_TERMS_SQL),
    (sr.query_relevance_profile, sr.QUERY_RELEVANCE_PROFILE_SQL),
    (sr.product_relevance_summary, sr.PRODUCT_RELEVANCE_SUMMARY_SQL),
    (sr.unseen_query_report, sr.UNSEEN_QUERY_REPORT_SQL),
    (sr.spelling_fix_hits, sr.SPELLING_FIX_HITS_SQL),
    (tj.correct_phrases, tj.CORRECT_PHRASES_SQL),
    (tj.normalize_text, tj.NORMALIZE_TEXT_SQL),
    (tj.number_words, tj.NUMBER_WORDS_SQL),
    (tj.read_word_map, tj.READ_WORD_MAP_SQL),
    (tj.map_words, tj.MAP_WORDS_SQL),
    (tj.remove_stopwords, tj.REMOVE_STOPWORDS_SQL),
    (tj.ngrams, tj.NGRAMS_SQL),
    (tj.skipgrams, tj.SKIPGRAMS_SQL),
    (tj.term_combinations, tj.TERM_COMBINATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, job, sql, folder, request):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)


from relevo.plans import feature_jobs as fj

FEATURE_CASES = [
    (fj.token_stats, fj.TOKEN_STATS_SQL),
    (fj.digit_stats, fj.DIGIT_STATS_SQL),
    (fj.overlap, fj.OVERLAP_SQL),
    (fj.query_overlap_ratios, fj.QUERY_OVERLAP_RATIOS_SQL),
    (fj.position_stats, fj.POSITION_STATS_SQL),
    (fj.set_similarity, fj.SET_SIMILARITY_SQL),
    (fj.phrase_count, fj.PHRASE_COUNT_SQL),
    (fj.basic_pair_features, fj.BASIC_PAIR_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", FEATURE_CASES, ids=[c[0].__name__ for c in FEATURE_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_features_match_sql(spark, job, sql, folder, request):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)


from relevo.plans import judgment_jobs as jj
from relevo.streaming import judgments as sj

JUDGMENT_CASES = [
    (jj.rater_agreement, jj.RATER_AGREEMENT_SQL),
    (jj.rater_bias, jj.RATER_BIAS_SQL),
    (jj.late_arrival_report, jj.LATE_ARRIVAL_REPORT_SQL),
    (jj.relabel_drift, jj.RELABEL_DRIFT_SQL),
    (jj.upsert_relevance_labels, jj.UPSERT_RELEVANCE_LABELS_SQL),
    (sj.stream_judgment_means, jj.STREAM_JUDGMENT_MEANS_SQL),
    (sj.judgments_hourly_windows, jj.JUDGMENTS_HOURLY_WINDOWS_SQL),
]


@pytest.mark.parametrize("job,sql", JUDGMENT_CASES, ids=[c[0].__name__ for c in JUDGMENT_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_judgments_match_sql(spark, job, sql, folder, request):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)
    # A second run resumes from stored state and must give the same rows.
    assert_same(job(spark, root), root, sql)
