"""The shared-listener graph against a direct count, and its ranks against a dense solution."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from starmart.operators import graph
from starmart.operators.records import song_plays
from starmart.plans import artist_graph
from starmart.sources.tables import RawTables


def links_by_hand(listeners: dict, at_least: int) -> set:
    pairs = itertools.combinations(sorted(listeners), 2)
    return {(a, b) for a, b in pairs if len(listeners[a] & listeners[b]) >= at_least}


@pytest.fixture(scope="module")
def by_hand(spark, sf_odd):
    listeners = {}
    for r in song_plays(RawTables(spark, sf_odd).listen_log).where("artist is not null and user_id is not null").collect():
        listeners.setdefault(r.artist.encode(), set()).add(r.user_id)
    return links_by_hand(listeners, 3)


def test_components_match_a_direct_search(spark, sf_odd, by_hand):
    least = {a: a for link in by_hand for a in link}
    changed = True
    while changed:
        changed = False
        for a, b in by_hand:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    found = artist_graph.artist_co_listen_components(spark, sf_odd).collect()
    assert {r.artist.encode(): r.component.encode() for r in found} == least and len(found) == len(least) > 100


def test_ranks_match_a_dense_solution(spark, sf_odd, by_hand):
    names = sorted({a for link in by_hand for a in link})
    place, n = {a: i for i, a in enumerate(names)}, len(names)
    linked = np.zeros((n, n))
    for a, b in by_hand:
        linked[place[a], place[b]] = linked[place[b], place[a]] = 1
    wanted = np.linalg.solve(np.eye(n) - 0.85 * linked / linked.sum(axis=0), np.full(n, 0.15 / n))
    found = artist_graph.artist_pagerank(spark, sf_odd).collect()
    assert len(found) == n and sum(r.rank for r in found) == pytest.approx(1)
    for r in found:
        assert r.rank == pytest.approx(wanted[place[r.artist.encode()]], rel=1e-7)


def test_links_across_blocks_and_of_no_one(spark, monkeypatch):
    monkeypatch.setattr(graph, "BLOCK_NODES", 7)
    # Member 0 is in all nodes, the others in a few each.
    listeners = {a: {0} | {m for m in range(1, 30) if (a * m) % 5 == m % 3} for a in range(40)}
    pairs = spark.createDataFrame([(a, m) for a, own in listeners.items() for m in own], "node long, member long")
    found = {tuple(r) for r in graph.sharing_nodes(pairs, 4).collect()}
    assert found == links_by_hand(listeners, 4) and found
    none = graph.sharing_nodes(pairs.where("false"), 1)
    assert none.count() == graph.connected_components(none).count() == graph.page_ranks(none).count() == 0


def test_ranks_of_separate_groups_take_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(graph, "stored", lambda df, purpose, keep=graph.stored: rounds.append(purpose) or keep(df, purpose))
    star, chain = [(0, b) for b in range(1, 9)], [(a, a + 1) for a in range(9, 20)]
    found = {r.node: r.rank for r in graph.page_ranks(spark.createDataFrame(star + chain, "a long, b long")).collect()}
    linked = np.zeros((21, 21))
    for a, b in star + chain:
        linked[a, b] = linked[b, a] = 1
    wanted = np.linalg.solve(np.eye(21) - 0.85 * linked / linked.sum(axis=0), np.full(21, 0.15 / 21))
    assert [found[a] for a in range(21)] == pytest.approx(list(wanted), rel=1e-8)
    assert rounds.count("ranks") < 30
