"""Jobs whose results are maps, sketches or fixed points, checked against
plain-Python computations over the same tables."""

import math
import os
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from travelfeat.operators import graph as G
from travelfeat.plans import jobs

RUN = "2026-03-01"


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["search_contexts", "user_profiles", "bookings", "sector_trends"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def scope_users(folder):
    return duck(folder, f"SELECT DISTINCT * FROM user_profiles WHERE date_part = DATE '{RUN}' AND lob = 'df'")


PROFILE_COLS = None


def profile_rows(folder):
    con = duckdb.connect()
    path = os.path.join(folder, "user_profiles.parquet")
    cur = con.execute(f"SELECT DISTINCT * FROM read_parquet('{path}') WHERE date_part = DATE '{RUN}' AND lob = 'df'")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def multiset(rows):
    return Counter(rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_session_city_counts(spark, folder):
    want = []
    for r in profile_rows(folder):
        outer = r["recent_session_cities"]
        if outer is None:
            want.append((r["uuid"], r["profile_type"], None, None))
            continue
        cities = [c for s in outer if s is not None for c in s if c not in (None, "")]
        want.append((r["uuid"], r["profile_type"], tuple(sorted(Counter(cities).items())), len(cities)))
    got = [(r.uuid, r.profile_type, None if r.city_counts is None else tuple(sorted(r.city_counts.items())),
            r.total_cities) for r in jobs.session_city_counts(spark, folder).collect()]
    assert multiset(got) == multiset(want)


def test_lob_booking_count_map(spark, folder):
    want = []
    for r in profile_rows(folder):
        pairs = r["lob_booking_counts"]
        if pairs is None:
            want.append((r["uuid"], r["profile_type"], None))
            continue
        m = {}
        for p in pairs:
            if p is None or len(p) == 0 or p[0] is None:
                continue
            text = p[1] if len(p) > 1 else None
            try:
                m[p[0]] = int(text.strip()) if text is not None and text.strip().lstrip("+-").isdigit() else None
            except ValueError:
                m[p[0]] = None
        want.append((r["uuid"], r["profile_type"], tuple(sorted(m.items()))))
    got = [(r.uuid, r.profile_type, None if r.booking_counts is None else tuple(sorted(r.booking_counts.items())))
           for r in jobs.lob_booking_count_map(spark, folder).collect()]
    assert multiset(got) == multiset(want)


def lob_pass1(name):
    if name is None:
        return None
    t = name.lower()
    rules = [("cab", "cabs", "in")]
    if "cab" in t:
        return "cabs"
    exact = {"dom hld": "dhld", "intl hld": "ihld", "intl htl": "ih", "intl flt": "if", "dom htl": "dh", "dom flt": "df"}
    if t in exact:
        return exact[t]
    if "acme" in t:
        return "acme"
    if t == "rail":
        return "rails"
    if "bus" in t:
        return "bus"
    del rules
    return t


def test_booking_history_features(spark, folder):
    rows = duck(folder, f"""
        SELECT DISTINCT ON (booking_id) booking_id, uuid, lob_name, CAST(booked_at AS DATE) AS d, amount
        FROM bookings WHERE upper(trim(status)) = 'CONFIRMED'
          AND CAST(booked_at AS DATE) >= DATE '2025-09-01' AND CAST(booked_at AS DATE) < DATE '{RUN}'""")
    per = defaultdict(list)
    for _, uuid, lob, d, amount in rows:
        per[uuid].append((lob_pass1(lob), d, amount))
    import datetime as dt
    run = dt.date(2026, 3, 1)
    want = []
    for uuid, items in per.items():
        counts = Counter(lob for lob, _, _ in items if lob is not None)
        amounts = [a for _, _, a in items if a is not None]
        want.append((uuid, tuple(sorted(counts.items())), len(items), (run - max(d for _, d, _ in items)).days,
                     round(sum(amounts), 6) if amounts else None))
    got = [(r.uuid, tuple(sorted(r.lob_counts.items())), r.n_bookings, r.days_since_last,
            None if r.total_amount is None else round(r.total_amount, 6))
           for r in jobs.booking_history_features(spark, folder).collect()]
    assert multiset(got) == multiset(want)


def transition_table(folder):
    rows = duck(folder, "SELECT DISTINCT uuid, profile_type, lower(lob_name) FROM search_contexts WHERE lob_name IS NOT NULL")
    sets = defaultdict(set)
    for u, p, lob in rows:
        sets[(u, p)].add(lob)
    n = Counter()
    for lobs in sets.values():
        for a in lobs:
            for b in lobs:
                if a != b:
                    n[(a, b)] += 1
    tot = Counter()
    for (a, _), c in n.items():
        tot[a] += c
    return {k: c / tot[k[0]] for k, c in n.items()}


def test_cross_lob_probs(spark, folder):
    trans = transition_table(folder)
    by_a = defaultdict(dict)
    for (a, b), p in trans.items():
        by_a[a][b] = p
    want = []
    for r in profile_rows(folder):
        arr = r["last_searched_lobs"]
        s = sorted({x for x in (arr or []) if x is not None and x != r["lob"] and x in by_a})
        if arr is None or not s:
            want.append((r["uuid"], r["profile_type"], None))
            continue
        acc = defaultdict(float)
        for a in s:
            for b, p in by_a[a].items():
                acc[b] += p
        want.append((r["uuid"], r["profile_type"], tuple(sorted((b, round(v / len(s), 9)) for b, v in acc.items()))))
    got = [(r.uuid, r.profile_type, None if r.cross_lob_probs is None else
            tuple(sorted((b, round(v, 9)) for b, v in r.cross_lob_probs.items())))
           for r in jobs.cross_lob_probs(spark, folder).collect()]
    assert multiset(got) == multiset(want)
    for _, _, m in got:
        if m is not None:
            assert abs(sum(v for _, v in m) - 1) < 1e-6


def prior_table(folder):
    rows = duck(folder, "SELECT DISTINCT ON (last_location, lob, date_part) lob, date_part, sector_to_lob_probs FROM sector_trends")
    groups = defaultdict(list)
    for lob, d, m in rows:
        if m is not None:
            groups[(lob, d)].append(m)
    out = {}
    for key, maps in groups.items():
        targets = {t for m in maps for t in m}
        out[key] = {t: sum((m.get(t) or 0.0) for m in maps) / len(maps) for t in targets}
    return out


def test_lob_prior(spark, folder):
    want = prior_table(folder)
    got = {(r.lob, r.date_part): r.prior for r in jobs.lob_prior(spark, folder).collect()}
    assert set(got) == set(want)
    for k, m in want.items():
        assert set(got[k]) == set(m)
        for t, v in m.items():
            assert abs(got[k][t] - v) < 1e-9


def test_user_trend_probs(spark, folder):
    prior = prior_table(folder)
    trends = {}
    for loc, lob, d, m in duck(folder, "SELECT DISTINCT ON (last_location, lob, date_part) last_location, lob, date_part, sector_to_lob_probs FROM sector_trends"):
        trends[(loc, lob, d)] = m
    want = []
    for r in profile_rows(folder):
        loc = r["home_location"] or r["last_activity_city_id"] or r["last_src_city"]
        m = trends.get((loc, r["lob"], r["date_part"])) if loc is not None else None
        if m is None:
            m = prior.get((r["lob"], r["date_part"]))
        want.append((r["uuid"], r["profile_type"], loc,
                     None if m is None else tuple(sorted((k, round(v, 9)) for k, v in m.items()))))
    got = [(r.uuid, r.profile_type, r.last_location, None if r.sector_to_lob_probs is None else
            tuple(sorted((k, round(v, 9)) for k, v in r.sector_to_lob_probs.items())))
           for r in jobs.user_trend_probs(spark, folder).collect()]
    assert multiset(got) == multiset(want)


def trend_build(folder):
    import datetime as dt
    rows = duck(folder, "SELECT uuid, profile_type, date_part, lower(lob_name), string_split(minimal_sc, '::')[1] FROM search_contexts")
    rows = [r for r in rows if r[3] not in (None, "") and r[4] not in (None, "")]
    active = {(u, p, loc, lob, d) for u, p, d, lob, loc in rows}
    day_lobs = defaultdict(set)
    for u, p, d, lob, _ in rows:
        day_lobs[(u, p, d)].add(lob)
    n = Counter()
    for u, p, loc, lob, d in active:
        targets = set()
        for k in range(7):
            targets |= day_lobs.get((u, p, d + dt.timedelta(days=k)), set())
        for t in targets:
            n[(loc, lob, d, t)] += 1
    tot = Counter()
    for (loc, lob, d, _), c in n.items():
        tot[(loc, lob, d)] += c
    out = defaultdict(dict)
    for (loc, lob, d, t), c in n.items():
        out[(loc, lob, d)][t] = c / tot[(loc, lob, d)]
    return out


def test_sector_trend_build(spark, folder):
    want = {k: tuple(sorted((t, round(v, 9)) for t, v in m.items())) for k, m in trend_build(folder).items()}
    got = {(r.last_location, r.lob, r.date_part): tuple(sorted((t, round(v, 9)) for t, v in r.sector_to_lob_probs.items()))
           for r in jobs.sector_trend_build(spark, folder).collect()}
    assert got == want


def stationary(nodes, edges, damping=0.85):
    idx = {v: i for i, v in enumerate(sorted(nodes))}
    n = len(idx)
    out_w = defaultdict(float)
    for (s, _), w in edges.items():
        out_w[s] += w
    m = np.zeros((n, n))
    for (s, d), w in edges.items():
        m[idx[d], idx[s]] += w / out_w[s]
    dangling = np.array([1.0 if out_w.get(v, 0) == 0 else 0.0 for v in sorted(nodes)])
    a = damping * (m + np.outer(np.ones(n), dangling) / n) + (1 - damping) / n * np.ones((n, n))
    vals, vecs = np.linalg.eig(a)
    v = np.real(vecs[:, np.argmax(np.real(vals))])
    v = v / v.sum()
    return {k: v[i] for k, i in idx.items()}


def test_lob_markov_stationary(spark, folder):
    trans = transition_table(folder)
    nodes = {a for a, _ in trans} | {b for _, b in trans}
    want = stationary(nodes, trans)
    got = {r.lob: r.share for r in jobs.lob_markov_stationary(spark, folder).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-6 * v


def city_edges(folder):
    rows = duck(folder, """SELECT DISTINCT string_split(minimal_sc, '::')[1], string_split(minimal_sc, '::')[2], uuid
                           FROM search_contexts WHERE minimal_sc LIKE '%::%'""")
    w = Counter()
    for s, d, _ in rows:
        if s != d and s != "" and d != "" and s is not None and d is not None:
            w[(s, d)] += 1
    return w


def test_city_sector_rank(spark, folder):
    edges = city_edges(folder)
    nodes = {s for s, _ in edges} | {d for _, d in edges}
    want = stationary(nodes, edges)
    got = {r.city: r.rank for r in jobs.city_sector_rank(spark, folder).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-6 * v


def test_rank_with_dangling_nodes(spark):
    # A made-up graph with a dangling node and a node without in-edges.
    edges = {("a", "b"): 2.0, ("b", "c"): 1.0, ("c", "a"): 1.0, ("c", "b"): 3.0, ("d", "a"): 1.0, ("b", "e"): 0.5}
    df = spark.createDataFrame([(s, d, w) for (s, d), w in edges.items()], "src string, dst string, w double")
    got = {r.node: r.rank for r in G.stationary_rank(df).collect()}
    want = stationary({"a", "b", "c", "d", "e"}, edges)
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-6 * v


def test_distinct_searchers_within_five_percent(spark, folder):
    exact = {(d, lob): n for d, lob, n in duck(folder, "SELECT date_part, lower(lob_name), count(DISTINCT uuid) FROM search_contexts GROUP BY 1, 2")}
    got = {(r.date_part, r.lob): r.approx_users for r in jobs.distinct_searchers_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] >= 1 and abs(got[k] - n) <= 0.05 * n


def rank_ok(values, value, q):
    """Rank of value within q*n +/- 0.01*n; where no rank fits that window
    (tiny groups), the nearest rank to q*n is accepted."""
    values = sorted(values)
    n = len(values)
    lo = sum(1 for v in values if v < value) + 1
    hi = sum(1 for v in values if v <= value)
    window = (q * n - 0.01 * n, q * n + 0.01 * n)
    if math.floor(window[1]) >= math.ceil(window[0]):
        return hi >= window[0] and lo <= window[1]
    nearest = min(max(1, int(q * n + 0.5)), n)
    return lo <= nearest <= hi


def test_hit_count_quantiles_rank_error(spark, folder):
    rows = duck(folder, "SELECT lower(lob_name), hit_counts FROM (SELECT DISTINCT * FROM search_contexts) WHERE hit_counts IS NOT NULL")
    groups = defaultdict(list)
    for lob, h in rows:
        groups[lob].append(h)
    got = jobs.hit_count_quantiles_approx(spark, folder).collect()
    assert {r.lob for r in got} == set(groups)
    for r in got:
        vals = groups[r.lob]
        assert r.n_rows == len(vals)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in vals and rank_ok(vals, v, q)


def test_booking_lead_quantiles_rank_error(spark, folder):
    rows = duck(folder, """SELECT CAST(date_trunc('month', CAST(booked_at AS DATE)) AS DATE), lob_name,
                                  date_diff('day', CAST(booked_at AS DATE), travel_date)
                           FROM (SELECT DISTINCT ON (booking_id) * FROM bookings)
                           WHERE upper(trim(status)) = 'CONFIRMED' AND travel_date IS NOT NULL""")
    groups = defaultdict(list)
    for m, lob, lead in rows:
        groups[(m, lob_pass1(lob))].append(lead)
    got = jobs.booking_lead_quantiles_approx(spark, folder).collect()
    assert {(r.month, r.lob) for r in got} == set(groups)
    for r in got:
        vals = groups[(r.month, r.lob)]
        assert r.n_rows == len(vals)
        for q, v in [(0.5, r.p50), (0.9, r.p90)]:
            assert v in vals and rank_ok(vals, v, q)
