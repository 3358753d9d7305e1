"""Identity events and move lineages (events made up for the tests)."""

from __future__ import annotations

import random

from fiscalspark.operators import identity

EVENT_SCHEMA = ("type string, year int, code int, old_label string, new_label string, "
                "description string, note string, "
                "sources array<struct<code:int,label:string>>, "
                "targets array<struct<code:int,canonical_id:string,label:string>>")


def _events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_entity_event_rows(spark):
    ev = _events(spark, [
        ("rename", 2020, 124, "Old", None, None, "n", None, None),
        ("move", 2023, None, None, None, None, "Transfer",
         [(101, "A"), (102, None)], [(960, None, "New"), (961, "PGM:961-B", None)]),
        ("split", 2022, 100, None, None, "Split it", None, None, None),
        ("merge", 2024, 127, None, None, "ignored", None, None, None),
    ])
    rows = sorted(tuple(r) for r in identity.entity_events(ev).collect())
    assert rows == sorted([
        (2020, "rename", "PGM:124", None, "Old → None"),
        (2023, "move", "101 (A), 102 ()", "PGM:960", "Transfer"),
        (2023, "move", "101 (A), 102 ()", "PGM:961-B", "Transfer"),
        (2022, "split", None, None, "Split it"),
    ])


def _brute_force(moves):
    parent = {}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for srcs, tgts in moves:
        codes = [c for c in srcs + tgts if c is not None]
        for c in codes:
            parent.setdefault(c, c)
        both_sides = any(c is not None for c in srcs) and any(c is not None for c in tgts)
        for a in codes[1:] if both_sides else []:
            ra, rb = find(codes[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    events = {}
    for i, (srcs, tgts) in enumerate(moves):
        codes = [c for c in srcs + tgts if c is not None]
        if codes:
            events.setdefault(find(codes[0]), set()).add(i)
    return {c: (min(g), len(g), len(events[find(c)])) for g in groups.values() for c in g}


def test_lineage_matches_union_find(spark):
    rng = random.Random(7)
    moves = []
    for _ in range(25):
        srcs = [rng.randrange(100, 140) for _ in range(rng.randrange(1, 3))]
        tgts = [rng.randrange(100, 140) for _ in range(rng.randrange(1, 3))]
        moves.append((srcs, tgts))
    rows = [("move", 2020 + i, None, None, None, f"event {i}", None,
             [(c, None) for c in s], [(c, None, None) for c in t])
            for i, (s, t) in enumerate(moves)]
    # An unrelated type and a target without a code do not join lineages.
    rows.append(("rename", 2021, 150, "a", "b", None, None, None, None))
    rows.append(("move", 2030, None, None, None, "no code", None, [(199, None)], [(None, "X", None)]))
    moves.append(([199], [None]))
    got = {r.code: (r.lineage_id, r.members, r.events)
           for r in identity.programme_lineage(_events(spark, rows)).collect()}
    assert got == _brute_force(moves)


def test_sources_without_a_target_stay_apart(spark):
    rows = [("move", 2030, None, None, None, "no target code", None, [(1, None), (2, None)], [(None, "X", None)])]
    got = sorted((r.code, r.lineage_id, r.members) for r in identity.programme_lineage(_events(spark, rows)).collect())
    assert got == [(1, 1, 1), (2, 2, 1)]
