"""Trending words on six hand-sized posts."""

from __future__ import annotations

from tests.fixtures import SIX_POSTS, write_tables
from tidewords.plans import filters, trending


def test_counts_top_five_and_floor(spark, scratch):
    d = write_tables(spark, scratch, SIX_POSTS, requests=[(1, "love"), (2, "Love"), (3, "love"),
                                                          (4, None), (5, "hat!")])
    counts = {r.term: r["count"] for r in trending.exact_term_counts(spark, d).collect()}
    assert counts == {"love": 5, "hate": 2, "rain": 2, "spark": 2, "hat!": 1, "live": 1}
    top = [(r.rank, r.term, r.estimate) for r in trending.trending_terms(spark, d).collect()]
    assert [t for _, t, _ in sorted(top)] == ["love", "hate", "rain", "spark", "hat!"]
    assert all(e >= counts[t] for _, t, e in top)
    floor = trending.top_k_floor(spark, d).collect()
    assert [r.term for r in floor] == ["hat!"]
    exact = {r.request_id: r["count"] for r in trending.exact_count_lookup(spark, d).collect()}
    assert exact == {1: 5, 2: 0, 3: 5, 5: 1}
    est = {r.request_id: r.estimate for r in trending.count_lookup(spark, d).collect()}
    assert est[1] == est[3] >= 5 and set(est) == {1, 2, 3, 5}


def test_kept_words_positions_count_stop_words(spark, scratch):
    d = write_tables(spark, scratch, SIX_POSTS)
    rows = {(r.post_id, r.pos, r.term) for r in trending.kept_words(spark, d).collect()}
    assert (2, 0, "love") in rows and (2, 1, "love") in rows and (2, 3, "rain") in rows
    assert not any(t in ("i", "the", "and", "in", "a") for _, _, t in rows)


def test_bloom_stop_removal_is_a_subset_of_exact(spark, scratch):
    d = write_tables(spark, scratch, SIX_POSTS)
    exact = {r.term: r["count"] for r in trending.exact_term_counts(spark, d).collect()}
    approx = {r.term: r["count"] for r in filters.drop_stop_words_bloom(spark, d).collect()}
    assert set(approx) <= set(exact) and all(exact[t] == c for t, c in approx.items())


def test_sketch_merge_by_day_equals_one_sketch(spark, sf0001):
    merged = sorted(trending.cms_merge(spark, sf0001).collect())
    whole = sorted(trending.cms_build(spark, sf0001).collect())
    assert merged == whole
