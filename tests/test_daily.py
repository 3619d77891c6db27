"""Daily word use, threads and saved searches on a few made-up posts."""

from __future__ import annotations

import datetime as dt

from tests.fixtures import post_row, write_tables
from tidewords.plans import daily, threads


def _post(pid, text, day, **kw):
    return post_row(pid, text, created_at=dt.datetime(2026, 3, day, 12), **kw)


def test_words_that_rise_and_their_history(spark, scratch):
    d = write_tables(spark, scratch, [
        _post(1, None, 1), _post(2, "tea the tea", 2), _post(3, "Tea milk", 3),
        _post(4, "milk milk", 3), _post(5, "tea", 5)],
        requests=[(1, "tea"), (2, "Tea"), (3, None), (4, "tea")])
    rows = sorted(tuple(r) for r in daily.rising_terms(spark, d).collect())
    day = [dt.date(2026, 3, n) for n in range(6)[1:]]
    assert rows == [(day[1], 1, "tea", 2, 0), (day[2], 1, "milk", 3, 0), (day[4], 1, "tea", 1, 0)]
    told = {(r.request_id, r.day): r.estimate for r in daily.word_history_lookup(spark, d).collect()}
    assert set(told) == {(i, day[n]) for i in (1, 2, 4) for n in (0, 1, 2, 4)}
    assert [told[1, day[n]] for n in (0, 1, 4)] == [0, 2, 1] and told[1, day[2]] >= 1
    assert all(told[1, x] == told[4, x] for x in (day[0], day[1], day[2], day[4]))


def test_threads_equal_union_find(spark, scratch):
    # Two replies to the missing post 5, a chain, a loop, a self-link and a repeated row.
    links = {10: 5, 11: 5, 20: 12, 21: 20, 22: 21, 30: 31, 31: 30, 40: 40, 41: -1, 42: None, 43: 0}
    rows = [_post(a, "x", 2, in_reply_to_status_id=b) for a, b in links.items()]
    rows += [rows[0], _post(50, "x", 2, in_reply_to_status_id=10,
                            retweeted_status={"id": 22, "user": {"id": 1}})]
    d = write_tables(spark, scratch, rows)
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in [*links.items(), (50, 10), (50, 22)]:
        a, b = find(a), find(b if b and b > 0 else a)
        root[max(a, b)] = min(a, b)
    present = [*links, 50]
    want = {(p, find(p), sum(find(q) == find(p) for q in present)) for p in present}
    got = [tuple(r) for r in threads.post_threads(spark, d).collect()]
    assert len(got) == len(present) and set(got) == want
