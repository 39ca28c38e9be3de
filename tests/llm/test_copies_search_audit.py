"""Near copies, ranked search and the source audit against brute-force versions and SQL, on small made-up rows."""

from __future__ import annotations

import random
from importlib.resources import files

import duckdb
import numpy as np
import pytest

from ingot.llm import divergence, lexical_search, minhash

SCHEMA = "doc_id long, text string, lang string, source string, term string, digest long, size long, node long, score long"


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("bdkl") + rng.choice("aei") for _ in range(rng.randint(1, 3))) for _ in range(n)]


def table(spark, rows):
    """Rows of id, text, language and source, with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "clash", 7, 7, 7, 7) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    """Null, empty, short, long and repeated texts, and one text in many near copies."""
    found = [(1, None, None, None), (2, "", "en", None), (3, " \n\t ", "en", "web"), (4, "Only two", "en", "web"), (5, "only TWO", "en", "web"),
             (6, " ".join(words(30_000, 1)), "en", "web"), (7, "É, ß 42! a-b", "de", "")]
    base, rng = words(200, 2), random.Random(3)
    for i in range(10, 110):
        own = list(base)
        for at in rng.sample(range(200), rng.randint(0, 12)):
            own[at] = f"x{i}y{at}"
        found.append((i, " ".join(own), rng.choice(["en", "de"]), rng.choice(["web", "Web", "books", None])))
    found += [(i, " ".join(words(80, i)), "de", "books") for i in range(200, 230)]
    return found + [found[-1]]


def expected_groups(rows):
    def shingles(text):
        own = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        return {tuple(own[i:i + 3]) for i in range(max(1, len(own) - 2))} if own else set()

    sets = [(i, shingles(t)) for i, t, *_ in rows]
    root = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for i, x in sets:
            for j, y in sets:
                if root[i] < root[j] and x and 100 * len(x & y) >= 85 * len(x | y):
                    root[j], changed = root[i], True
    return sorted((i, len(s), root[i], root[i] == i) for i, s in sets)


def test_near_copies_match_all_pairs(spark, rows):
    found = sorted(map(tuple, minhash.near_duplicates(table(spark, rows)).collect()))
    assert found == expected_groups(rows)
    assert 1 < len({r[2] for r in found if 10 <= r[0] < 110}) < 100
    assert minhash.near_duplicates(table(spark, rows).limit(0)).count() == 0


def test_signatures_that_differ_in_nine_values_meet(spark):
    rng = np.random.default_rng(4)
    values = rng.integers(0, 2 ** 16, (2, 20), np.uint16)
    pairs = []
    for _ in range(50):
        other = values[0].copy()
        at = rng.choice(20, 9, replace=False)
        other[at] = values[1][at]
        pairs.append(other)
    signatures = [v.view(np.int64).tolist() for v in (values[0], *pairs)]
    filed = (spark.createDataFrame([(i, *s) for i, s in enumerate(signatures)], "n long, " + ", ".join(f"chunk{i} long" for i in range(5)))
             .select("n", minhash.buckets().alias("bucket")).collect())
    first = {r["bucket"] for r in filed if r["n"] == 0}
    assert len(first) == 20 and {r["n"] for r in filed if r["bucket"] in first} == set(range(51))


def by_sql(name, **tables):
    connection = duckdb.connect()
    for table_name, frame in tables.items():
        connection.register(table_name, frame)
    return sorted(connection.execute(files("ingot.llm").joinpath(f"{name}.sql").read_text()).fetchall())


def test_source_audit_matches_sql_even_if_terms_share_digests(spark, rows):
    documents = table(spark, rows)
    expected = by_sql("source_divergence", documents=documents.toPandas())
    assert {r[2] for r in expected} == {"pair", "term"}
    for bits in (64, 6):
        assert sorted(map(tuple, divergence.source_divergence(documents, digest_bits=bits).collect())) == expected
    assert divergence.source_divergence(documents.limit(0)).count() == 0
    few = divergence.source_divergence(documents, least_documents=1000).collect()
    assert few and {(r["part"], r["value"]) for r in few} == {("pair", 0)}


def test_search_matches_sql(spark, rows):
    documents = table(spark, [r for r in rows if r[0] < 229])
    asked = [(i, " ".join(words(12, i) + words(3, 2) + ["the"])) for i in range(200, 212)]
    asked += [(1, None), (2, "?!"), (3, "É é 42 b B b"), (3, "É é 42 b B b"), (3, "only"), (None, "only")]
    queries = spark.createDataFrame([(*a, 7) for a in asked], "item_id long, text string, doc_id long")
    expected = by_sql("lexical_search", documents=documents.toPandas(), benchmark=queries.toPandas())
    assert len(expected) > 200
    assert sorted(map(tuple, lexical_search.search(documents, queries).collect())) == expected
    assert sorted(map(tuple, lexical_search.search(documents, queries, block_queries=5).collect())) == expected
    assert lexical_search.search(documents, queries.limit(0)).count() == 0
    assert lexical_search.search(documents.limit(0), queries).count() == 0


def test_skipping_by_bounds_changes_no_ranking():
    rng = np.random.default_rng(5)
    for trial in range(200):
        rows = [np.flatnonzero(rng.random(60) < rng.random()) for _ in range(7)]
        found = [rng.integers(1, 100, len(r)) for r in rows]
        dense = np.zeros((7, 60), np.int64)
        for x, r, f in zip(dense, rows, found):
            x[r] = f
        pairs = [(0, 1), (2, 3), (4, 5)]
        joint = np.array([max([0, *(dense[a] + dense[b])[(dense[a] > 0) & (dense[b] > 0)]]) for a, b in pairs])
        postings = lexical_search.Postings(rows, found, dense.max(axis=1), joint)
        query = lexical_search.Query(0, np.arange(7), rng.integers(1, 4, 7), np.arange(3))
        scores = query.times @ dense
        least = int(rng.integers(0, scores.max() + 2))
        best = sorted(scores[(scores >= max(least, 1))].tolist())[-5:]
        at, own = lexical_search.rank_segment(query, postings, 60, least, 5)
        assert sorted(own.tolist())[-5:] == best and (scores[at] == own).all()
