"""Graph operators on the bipartite table against plain Python on the pair graph."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from reelstar.operators import graph
from reelstar.operators.graph import connected_components, hop_distances, link_components, memberships
from reelstar.operators.similarity import candidate_pairs, shingles, similar_pairs, summary
from reelstar.plans import network


def pair_graph(memb: list[tuple[str, str]]) -> dict[str, dict[str, int]]:
    groups = collections.defaultdict(set)
    nodes = set()
    for n, g in memb:
        groups[g].add(n)
        nodes.add(n)
    w = {n: collections.Counter() for n in nodes}
    for members in groups.values():
        for a in members:
            for b in members:
                if a != b:
                    w[a][b] += 1
    return w


def brute_components(w):
    comp = {}
    for start in sorted(w):
        if start in comp:
            continue
        seen, todo = {start}, [start]
        while todo:
            u = todo.pop()
            for v in w[u]:
                if v not in seen:
                    seen.add(v)
                    todo.append(v)
        label = min(seen)
        for v in seen:
            comp[v] = (label, len(seen))
    return comp


def brute_distances(w, source):
    if source not in w:
        return {}
    dist, todo = {source: 0}, collections.deque([source])
    while todo:
        u = todo.popleft()
        for v in w[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                todo.append(v)
    return dist


def brute_pagerank(w, d=0.85, rounds=500):
    nodes = sorted(w)
    n = len(nodes)
    rank = {v: 1.0 / n for v in nodes}
    total = {v: sum(w[v].values()) for v in nodes}
    for _ in range(rounds):
        dangling = sum(rank[v] for v in nodes if total[v] == 0)
        new = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for u in nodes:
            for v, x in w[u].items():
                new[v] += d * rank[u] * x / total[u]
        rank = new
    return rank


# A made-up membership table: two components, a hub, a lone member and a repeated row.
MEMBERS = [("a", "m1"), ("b", "m1"), ("c", "m1"), ("c", "m2"), ("d", "m2"), ("d", "m2"), ("e", "m3"),
           ("f", "m4"), ("g", "m4"), ("hub", "m4"), ("hub", "m5"), ("h", "m5"), ("i", "m6"), ("hub", "m6")]


@pytest.fixture()
def made_up(spark):
    return memberships(spark.createDataFrame(MEMBERS, "node string, group string"), "node", "group")


def test_components(spark, made_up):
    want = brute_components(pair_graph(MEMBERS))
    got = {r.node: (r.component, r.component_size) for r in connected_components(made_up).collect()}
    assert got == want


def test_components_of_a_long_chain_and_an_empty_table(spark):
    chain = spark.range(3000).selectExpr("id as node", "explode(array(id, id + 1)) as `group`")
    assert {tuple(r)[1:] for r in connected_components(chain).collect()} == {(0, 3000)}
    assert connected_components(chain.where("node < 0")).count() == 0


def test_linked_numbers_reach_the_smallest(spark):
    chain = spark.range(300).selectExpr("id as a", "id + 1 as b")
    assert {r.root for r in link_components(chain).collect()} == {0}
    assert link_components(chain.where("a < 0")).count() == 0


def test_distances(spark, made_up):
    w = pair_graph(MEMBERS)
    assert {r.node: r.distance for r in hop_distances(made_up, "f").collect()} == brute_distances(w, "f")
    assert hop_distances(made_up, "nobody").count() == 0


def test_pagerank_on_tables(spark, tables):
    folder = tables("sf0.001")
    role = spark.read.parquet(f"{folder}/role_mapping.parquet")
    director = spark.read.parquet(f"{folder}/director_mapping.parquet")
    memb = [(r.name_id, r.movie_id) for r in role.select("name_id", "movie_id").union(
        director.select("name_id", "movie_id")).collect()]
    want = brute_pagerank(pair_graph(memb), rounds=200)
    got = {r.name_id: r.rank for r in network.person_pagerank(role, director).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in want:
        assert abs(got[v] - want[v]) <= 1e-3 * want[v]


def test_pagerank_needs_few_rounds(spark, monkeypatch):
    rows = [(f"n{i * k % 97}", f"g{i}") for i in range(1, 90) for k in (1, 5, 11)]  # made-up memberships
    rows += [("hub", f"g{i}") for i in range(1, 90, 3)] + [("alone", "a"), ("also alone", "b")]
    cuts, cut = [], graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df: cuts.append(1) or cut(df))
    edges = memberships(spark.createDataFrame(rows, "node string, group string"), "node", "group")
    got = {r.node: r.rank for r in graph.pagerank(edges).collect()}
    assert got == pytest.approx(brute_pagerank(pair_graph(rows)), rel=1e-4)
    assert len(cuts) <= 18


def test_pagerank_without_links_or_where_all_are_equal(spark):
    ranks = lambda rows: {r.node: r.rank for r in graph.pagerank(spark.createDataFrame(rows, "node string, group string")).collect()}
    assert ranks([]) == {}
    assert ranks([("a", "m"), ("b", "n")]) == pytest.approx({"a": 0.5, "b": 0.5})
    assert ranks([("a", "m"), ("b", "m")]) == pytest.approx({"a": 0.5, "b": 0.5})


def test_credit_graph_on_tables(spark, tables):
    folder = tables("sf0.001")
    role = spark.read.parquet(f"{folder}/role_mapping.parquet")
    director = spark.read.parquet(f"{folder}/director_mapping.parquet")
    memb = [(r.name_id, r.movie_id) for r in role.select("name_id", "movie_id").union(
        director.select("name_id", "movie_id")).collect()]
    w = pair_graph(memb)
    comp = brute_components(w)
    got = {r.name_id: (r.component, r.component_size) for r in network.collaboration_components(role, director).collect()}
    assert got == comp
    dist = brute_distances(w, network.PLACEHOLDER)
    got_d = {r.name_id: r.distance for r in network.degrees_from_person(role, director).collect()}
    assert got_d == dist


def jaccard(a, b):
    sa = {a[i:i + 3] for i in range(len(a) - 2)}
    sb = {b[i:i + 3] for i in range(len(b) - 2)}
    return len(sa & sb) / len(sa | sb)


def test_similar_pairs_find_near_copies(spark):
    # made-up titles: near copies, unrelated titles and a title too short for any 3-gram
    titles = ["the long night", "the long nights", "the long knight", "a short day", "a short days",
              "completely different", "xy", "summer of love", "summer of love 2"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = {(r.a, r.b): r.similarity for r in similar_pairs(df, "t", "t", threshold=0.7).collect()}
    want = {}
    for i, a in enumerate(titles):
        for b in titles[i + 1:]:
            if len(a) >= 3 and len(b) >= 3 and jaccard(a, b) >= 0.7:
                want[tuple(sorted((a, b)))] = jaccard(a, b)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-12


def test_texts_with_a_common_word_are_no_candidates(spark):
    # made-up titles: one long word in all of them, and one pair of near copies
    titles = [f"extraordinarily {a}{b}{a}" for a in ("ka", "ze", "mi", "or", "lu") for b in ("bo", "na", "ti", "qu", "fe")]
    titles += ["the extraordinarily long way home", "the extraordinarily long way homes"]
    texts = spark.createDataFrame([(t,) for t in titles], "id string").select("id", shingles(F.col("id")).alias("grams"))
    texts = texts.select("*", F.size("grams").alias("n"), summary(F.col("grams")).alias("bits"))
    found = {tuple(r) for r in candidate_pairs(texts, 0.8, 20, 5).collect()}
    near = {(a, b) for a in titles for b in titles if a < b and jaccard(a, b) >= 0.8}
    assert near <= found and len(found) < 10
