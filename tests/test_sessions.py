"""Sessions cut in hour buckets and merged equal sessions cut over each user's whole history."""

import collections
import datetime as dt

from tagloom.plans import sessions
from tagloom.plans.base import Workspace


def brute_force(rows, gap):
    by_user = collections.defaultdict(list)
    for r in rows:
        by_user[r.user_id].append(r.ts)
    out = []
    for user, times in by_user.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > gap:
                out.append((user, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((user, start, prev, n))
    return sorted(out)


def test_sessions_match_brute_force(spark, data_root):
    log = Workspace(spark, f"{data_root}/sf0.001").log_dedup()
    rows = log.filter("user_id IS NOT NULL AND ts IS NOT NULL").select("user_id", "ts").collect()
    got = sorted(tuple(r) for r in sessions.sessions(log, 30).collect())
    assert got == brute_force(rows, dt.timedelta(minutes=30))


def test_sessions_span_bucket_edges(spark):
    # Made-up actions of one user: 10:50, 11:10 and 11:35 form one session across an hour edge; 12:30 is new.
    base = dt.datetime(2024, 5, 1, 10, 50)
    times = [base, base + dt.timedelta(minutes=20), base + dt.timedelta(minutes=45), base + dt.timedelta(minutes=100)]
    log = spark.createDataFrame([(i, 1, t) for i, t in enumerate(times)], "log_id long, user_id long, ts timestamp_ntz")
    got = sorted(tuple(r) for r in sessions.sessions(log, 30).collect())
    assert got == [(1, times[0], times[2], 3), (1, times[3], times[3], 1)]
