"""Vector codes against a plain version in Python's whole numbers. All vectors are made up."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from panelcast.llm.vector_codes import Codebook, compress_vectors

SCHEMA = "vec_id long, codes string, label int, embedding array<float>"


def made_vectors(width=16):
    rnd = random.Random(3)
    value = lambda: float(np.float32(rnd.gauss(0, 0.3)))
    rows = [(i, "x", rnd.choice([None, 1, 1, 2]), [value() for _ in range(width)]) for i in range(300)]
    rows += [(300 + i, None, 1, rows[40][3]) for i in range(60)]
    rows += [(400, "x", 1, None), (401, "x", 1, []), (402, "x", 1, [math.nan] * width), (403, "x", 1, [math.inf] * width),
             (404, "x", 1, [None] + [0.0] * (width - 1)), (405, "x", 1, [0.0] * width), (406, "x", 1, [1.0] * 3),
             (407, "x", 1, [3.0e38] * width)]
    return rows


def plain_codes(vectors, parts, entries, rounds, limit):
    ids = sorted(vectors)
    whole = {i: [max(-limit, min(limit, math.floor(4096 * x))) for x in vectors[i]] for i in ids}
    n = len(whole[ids[0]]) // parts
    part = lambda i, p: whole[i][p * n: (p + 1) * n]
    books = [[part(i, p) for i in ids[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, i: min((far(part(i, p), e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            groups = defaultdict(list)
            for i in ids:
                groups[nearest(p, i)[1]].append(part(i, p))
            books[p] = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else e for k, e in enumerate(books[p])]
    found = {i: [nearest(p, i) for p in range(parts)] for i in ids}
    return {i: ([k for _, k in f], sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("entries", [1, 16, 70])
def test_codes_equal_a_plain_version(spark, entries):
    rows = made_vectors()
    valid = {r[0]: r[3] for r in rows if r[3] and len(r[3]) == 16 and None not in r[3] and all(map(math.isfinite, r[3]))}
    want, books = plain_codes(valid, 4, entries, 3, math.isqrt(2**62 // 16) // 2)
    coded, got = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), parts=4, entries=entries, rounds=3)
    assert coded.columns == ["vec_id", "label", "codes", "error"]
    assert [b.tolist() for b in got] == books
    assert {r.vec_id: (r.codes, r.error) for r in coded.collect()} == want


def test_where_the_search_starts_changes_nothing():
    rng = np.random.default_rng(1)
    book = Codebook(rng.integers(-50, 50, (40, 5)))
    parts = rng.integers(-60, 60, (500, 5))
    want = np.square(parts[:, None] - book.entries[None]).sum(axis=2)
    for radius in (0, 3, 40, 1000):
        code, distance = book.nearest(parts, radius)
        assert (code == want.argmin(axis=1)).all() and (distance == want.min(axis=1)).all()


def test_no_vectors(spark):
    coded, books = compress_vectors(spark.createDataFrame([(1, "x", 1, None)], SCHEMA))
    assert coded.collect() == [] and books == []
