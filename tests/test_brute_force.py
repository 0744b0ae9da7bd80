"""Queries checked against plain-Python brute force, exact round trips or stated bounds."""

import hashlib
import math
import os
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators import graph
from orderlens.plans import items as item_plans


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.fixture(scope="module")
def catalogue(spark, sf001):
    return jobs.normalize_items(spark, sf001).collect()


def brute_distances(catalogue):
    names = defaultdict(set)
    for r in catalogue:
        if r.menu_category is not None and r.menu_name is not None:
            names[r.menu_category].add(r.menu_name)
    out = {}
    for cat, ns in names.items():
        ns = sorted(ns)
        for i, a in enumerate(ns):
            for b in ns[i + 1:]:
                longest = max(len(a), len(b))
                e = levenshtein(a, b)
                if longest and e * 100 <= 20 * longest:
                    out[(cat, a, b)] = e
    return out


def test_item_name_distances_equal_brute_force(spark, sf001, catalogue):
    got = {(r.menu_category, r.name_a, r.name_b): r.edits for r in jobs.item_name_distances(spark, sf001).collect()}
    assert got == brute_distances(catalogue)


def test_name_distance_uses_code_points(spark):
    items = spark.createDataFrame(
        # Invented names: one accented letter is one edit.
        [(1, "FOOD", "crème brûlée tart"), (2, "FOOD", "creme brulee tart"), (3, "FOOD", "x")],
        "menu_id long, menu_category string, menu_name string",
    )
    rows = item_plans.item_name_distances(items).collect()
    assert [(r.name_a, r.name_b, r.edits) for r in rows] == [("creme brulee tart", "crème brûlée tart", 3)]


def test_group_similar_items_equal_union_find(spark, sf001, catalogue):
    edges = brute_distances(catalogue)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for cat, a, b in edges:
        ra, rb = find((cat, a)), find((cat, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(set)
    for r in catalogue:
        if r.menu_category is not None and r.menu_name is not None:
            members[find((r.menu_category, r.menu_name))].add(r.menu_name)
    got = {r.menu_id: (r.family_name, r.family_size) for r in jobs.group_similar_items(spark, sf001).collect()}
    for r in catalogue:
        if r.menu_category is None or r.menu_name is None:
            continue
        fam = members[find((r.menu_category, r.menu_name))]
        want = (min(fam) if len(fam) >= 5 else None, len(fam))
        assert got[r.menu_id] == want


def test_components_equal_union_find_in_few_rounds(spark, monkeypatch):
    """A chain, a hub, random edges with loops and repeats, and lone nodes."""
    rng = random.Random(2)
    chain = list(range(1000))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(2000, i) for i in range(2001, 2400)]
    edges += [(rng.randrange(3000, 3600), rng.randrange(3000, 3600)) for _ in range(330)] * 2
    nodes = [*range(1000), *range(2000, 2400), *range(3000, 3600)]
    labels = {i: f"{rng.random():.6f}" for i in nodes}
    parent = {i: i for i in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        parent[root(a)] = root(b)
    least = {}
    for i in nodes:
        least[root(i)] = min(least.get(root(i), "9"), labels[i])
    rounds = []
    contract = graph._contract
    monkeypatch.setattr(graph, "_contract", lambda stars: rounds.append(1) or contract(stars))
    found = graph.min_label_components(
        spark.createDataFrame(list(labels.items()), "id long, label string"),
        spark.createDataFrame(edges, "src long, dst long"),
    )
    assert {r.id: r.label for r in found.collect()} == {i: least[root(i)] for i in nodes}
    assert len(rounds) <= 20


def test_similar_users_by_brand_equal_brute_force(spark, sf001):
    """Order and ties are compared on exact fractions of whole bill counts."""
    bills = defaultdict(dict)
    for r in jobs.brand_affinity(spark, sf001).collect():
        bills[r.user_id][r.brand] = r.bills
    squared = {u: sum(n * n for n in own.values()) for u, own in bills.items()}
    asked = {r.user_id for r in spark.read.parquet(os.path.join(sf001, "rec_requests.parquet")).collect() if r.user_id}
    got = defaultdict(list)
    for r in jobs.similar_users_by_brand(spark, sf001).collect():
        got[r.user_id].append((r.rank, r.other_user, r.similarity))
    assert set(got) <= asked & set(bills)
    for u in sorted(asked & set(bills))[:60]:
        dots = {o: sum(own.get(b, 0) * n for b, n in bills[u].items()) for o, own in bills.items() if o != u}
        want = sorted((-Fraction(d * d, squared[o]), o) for o, d in dots.items() if d)[:10]
        have = sorted(got[u])
        assert [o for _, o, _ in have] == [o for _, o in want]
        assert all(math.isclose(s * s * squared[u], -w) for (_, _, s), (w, _) in zip(have, want))


def test_kmeans_is_a_fixed_point(spark, sf001):
    prof = jobs.taste_profiles(spark, sf001)
    cols = [c for c in prof.columns if c.startswith("freq_")]
    points = {r.user_id: np.array([r[c] or 0.0 for c in cols]) for r in prof.collect()}
    labels = {r.user_id: r.cluster for r in jobs.customer_segments_kmeans(spark, sf001).collect()}
    assert set(labels) == set(points)
    assert set(labels.values()) == set(range(6))
    centers = {k: np.mean([points[u] for u in labels if labels[u] == k], axis=0) for k in range(6)}
    for u, p in points.items():
        own = ((p - centers[labels[u]]) ** 2).sum()
        best = min(((p - c) ** 2).sum() for c in centers.values())
        assert own <= best * (1 + 1e-6) + 1e-12


def test_approx_members_within_five_percent(spark, sf001):
    approx = {(r.trx_year, r.trx_month, r.brand): r.approx_members for r in jobs.approx_members_by_brand_month(spark, sf001).collect()}
    t = jobs.load(spark, sf001)[1]
    exact_df = (
        t.lines.join(t.items.filter(F.col("brand").isNotNull()).select("menu_id", "brand"), "menu_id")
        .join(t.sales.select("sales_id", "trx_year", "trx_month"), "sales_id")
        .groupBy("trx_year", "trx_month", "brand")
        .agg(F.countDistinct("user_id").alias("n"))
    )
    exact = {(r.trx_year, r.trx_month, r.brand): r.n for r in exact_df.collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_bill_size_quantiles_within_rank_error(spark, sf001):
    t = jobs.load(spark, sf001)[1]
    sizes = defaultdict(list)
    rows = t.lines.groupBy("sales_id").count().join(t.sales.select("sales_id", "city"), "sales_id").collect()
    for r in rows:
        sizes[r.city].append(r["count"])
    for r in jobs.approx_bill_size_quantiles(spark, sf001).collect():
        s = sorted(sizes[r.city])
        n = len(s)
        assert r.n_bills == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(s) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_top_items_by_city_bounds(spark, sf001):
    t = jobs.load(spark, sf001)[1]
    rows = t.lines.join(t.sales.select("sales_id", "city"), "sales_id").groupBy("city", "menu_id").count().collect()
    per_city = Counter()
    counts = {}
    for r in rows:
        per_city[r.city] += r["count"]
        counts[(r.city, r.menu_id)] = r["count"]
    got = {(r.city, r.menu_id): r.approx_lines for r in jobs.approx_top_items_by_city(spark, sf001).collect()}
    for k, c in counts.items():
        share = c / per_city[k[0]]
        if share >= 0.01:
            assert k in got
        if share < 0.005:
            assert k not in got
    for k, v in got.items():
        assert abs(v - counts[k]) <= 0.001 * per_city[k[0]]


def test_answers_follow_top_n(spark, sf001):
    from orderlens.plans.recommend import recommend_top_n

    src, t = jobs.load(spark, sf001)
    top = defaultdict(list)
    for r in recommend_top_n(src.saved_scores, t.items, 100).collect():
        top[r.user_id].append(r)
    answers = jobs.answer_rec_requests(spark, sf001).collect()
    requests = {r.request_id: r for r in spark.read.parquet(os.path.join(sf001, "rec_requests.parquet")).collect()}
    assert len(answers) == len(requests)
    for a in answers:
        req = requests[a.request_id]
        if a.status == "bad_request":
            assert a.items == []
            continue
        n = 10 if req.n in (None, "") else int(req.n.strip())
        want = sorted((r.rank, r.menu_id) for r in top.get(req.user_id, []) if r.rank <= n)
        assert [(i.rank, i.menu_id) for i in a.items] == want
        assert (a.status, a.message) == (("ok", None) if want else ("no_data", "Insufficient data to make prediction."))


def test_rating_split_hash(spark, sf001):
    rows = jobs.rating_split(spark, sf001).collect()
    for r in rows[:500]:
        h = int(hashlib.md5(f"{r.user_id}|{r.menu_id}".encode()).hexdigest()[:8], 16)
        assert r.split == ("test" if h % 5 == 0 else "train")
    share = sum(r.split == "test" for r in rows) / len(rows)
    assert 0.15 < share < 0.25


def test_item_features_layout(spark, sf001):
    feats = jobs.item_features(spark, sf001).collect()
    lengths = {len(r.features) for r in feats}
    assert len(lengths) == 1
    for r in feats:
        assert all(x in (0.0, 1.0) for x in r.features[2:])


def test_export_round_trip(spark, sf001):
    counts = {r.table_name: r.row_count for r in jobs.export_normalized_tables(spark, sf001).collect()}
    assert counts == {
        "users": jobs.normalize_users(spark, sf001).count(),
        "items": jobs.normalize_items(spark, sf001).count(),
        "sales": jobs.normalize_sales(spark, sf001).count(),
        "lines": jobs.normalize_lines(spark, sf001).count(),
    }
    again = {r.table_name: r.row_count for r in jobs.export_normalized_tables(spark, sf001).collect()}
    assert again == counts


def test_ingest_accounts_for_every_line(spark, sf001):
    accepted = jobs.ingest_order_lines(spark, sf001)
    rejected = jobs.rejected_lines(spark, sf001)
    raw = spark.read.parquet(os.path.join(sf001, "order_lines.parquet"))
    assert accepted.count() + rejected.count() == raw.count()
    assert accepted.exceptAll(raw.filter("user_id IS NOT NULL AND menu_id IS NOT NULL AND sales_id IS NOT NULL")).count() == 0


@pytest.mark.parametrize("bucket_hours", [1, 24, 24 * 365])
def test_event_gaps_do_not_depend_on_bucket_width(spark, bucket_hours):
    from datetime import datetime, timezone

    from orderlens.operators.gaps import event_gaps

    def at(day, hour, minute=0):
        return datetime(2022, 1, day, hour, minute, tzinfo=timezone.utc)

    # Ties at one instant broken by the bill number, a gap over empty days, a bill on each
    # side of midnight, and an entity with a single event.
    rows = [
        ("a", 3, at(1, 10)), ("a", 1, at(1, 10)), ("a", 2, at(1, 23, 59)), ("a", 4, at(2, 0, 1)),
        ("a", 5, at(9, 12)), ("b", 7, at(5, 8)), ("c", 8, at(3, 1)), ("c", 9, at(3, 1, 30)),
    ]
    events = spark.createDataFrame(rows, "key string, bill bigint, ts timestamp")
    got = {
        (r.key, r.bill): r.gap_us
        for r in event_gaps(events, "key", "ts", "bill", bucket_hours * 3_600_000_000).collect()
    }
    expected = {}
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[1]))
        for prev, cur in zip([None] + mine, mine):
            expected[(key, cur[1])] = (
                None if prev is None else int((cur[2] - prev[2]).total_seconds() * 1_000_000)
            )
    assert got == expected


def test_one_item_per_family_equals_walk_down_the_scores(spark, sf001, catalogue):
    """Go down each member's scores and take an item unless its family is taken."""
    linked = {}

    def root(node):
        while linked.setdefault(node, node) != node:
            node = linked[node]
        return node

    for r in jobs.item_name_distances(spark, sf001).collect():
        linked[root((r.menu_category, r.name_a))] = root((r.menu_category, r.name_b))
    known = {r.menu_id: r for r in jobs.normalize_items(spark, sf001).collect()}
    scores = {}
    for r in spark.read.parquet(f"{sf001}/saved_scores.parquet").where("rating > 0 AND NOT isnan(rating)").collect():
        if r.menu_id in known:
            scores.setdefault(r.user_id, []).append((-r.rating, r.menu_id))
    want = set()
    for user, rated in scores.items():
        taken = set()
        for rating, menu_id in sorted(rated):
            family = root((known[menu_id].menu_category, known[menu_id].menu_name))
            if family not in taken and len(taken) < 10:
                taken.add(family)
                want.add((user, len(taken), menu_id, -rating))
    got = jobs.item_family_recommendations(spark, sf001).select("user_id", "rank", "menu_id", "rating").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
