"""Periodic runs against a search of all periods. All texts are made up for the tests."""

import hashlib
import random

import pytest

from panelcast.llm.periodic_runs import periodic_runs, run_digests


def plain_runs(words, least=6, repeats=4):
    """Every maximal stretch for every period, the smallest period first."""
    runs = []
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if length >= max(least, repeats * q):
                within = [r for r in runs if r[0] <= i and i + length <= r[0] + r[1] and q % r[2] == 0]
                if not within:
                    runs.append((i, length, q))
            i = j + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {j for s, n, q in runs for j in range(s + q, s + n)}
    return " ".join(w for j, w in enumerate(words) if j not in gone)


def made_texts():
    rnd = random.Random(8)
    texts = [None, "", " \t\r\n", "a", "a a a a a", "a a a a a a", "  " * 9, "x " * 30_000, "A a " * 6]
    for _ in range(250):
        words = [rnd.choice("abc") for _ in range(rnd.randint(0, 40))]
        for _ in range(rnd.randint(0, 3)):
            unit = [rnd.choice("abc") for _ in range(rnd.randint(1, 9))]
            at, n = rnd.randint(0, len(words)), rnd.randint(len(unit), 7 * len(unit))
            words[at:at] = (unit * 8)[:n]
        texts.append("  ".join(words) + rnd.choice(["", "\n", "\x0b"]))
    return texts + texts[-5:]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", None) for i, t in enumerate(made_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, runs string, `a.b` string").repartition(3)


def test_runs_equal_a_search_of_all_periods(docs):
    texts = dict(enumerate(made_texts()))
    rows = periodic_runs(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        words = (texts[r.doc_id] or "").encode().split()
        words = [w.decode() for w in words]
        want = [(0, 30_000, 1)] if len(words) == 30_000 else plain_runs(words)
        assert [tuple(x) for x in r.runs] == want, texts[r.doc_id]
        assert r.collapsed == collapsed(words, want)


def test_digests(docs):
    for r in run_digests(docs).collect():
        words = [w.decode() for w in (made_texts()[r.doc_id] or "").encode().split()]
        if len(words) > 1000:
            continue
        runs = plain_runs(words)
        best = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None, None, None))
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert r.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(collapsed(words, runs).encode()).hexdigest()


def test_no_documents(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_too_few_repeats_are_refused(docs):
    with pytest.raises(ValueError):
        periodic_runs(docs, min_repeats=3)
