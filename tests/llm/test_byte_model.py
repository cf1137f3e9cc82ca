"""The byte model against a plain recursive context tree. All texts are made up for the tests."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from panelcast.llm.byte_model import score_texts

DEPTH = 2


def made_texts():
    rnd = random.Random(5)
    part = lambda: rnd.choice(["ab", "Ba", "c ", " d\n", "é", "aab"])
    return [None, "", " ", "zz Zz", "ab " * 3000] + ["".join(part() for _ in range(rnd.randint(1, 60))) for _ in range(60)]


def log_kt(a, b):
    return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)


class Tree:
    """Counts per context and leading bits; contexts are the bytes before, the nearest last."""

    def __init__(self, texts):
        self.counts, self.longer = defaultdict(lambda: [0, 0]), defaultdict(set)
        for text in texts:
            for context, symbol in self.steps(text):
                for d in range(DEPTH + 1):
                    node = context[DEPTH - d:]
                    if d:
                        self.longer[node[1:]].add(node)
                    for bits, bit in self.bits(symbol):
                        self.counts[node, bits][bit] += 1
        self.memo = {}

    @staticmethod
    def steps(text):
        data = b"\xff" * DEPTH + (text or "").encode().lower() + b"\xff"
        return [(data[i - DEPTH: i], data[i]) for i in range(DEPTH, len(data))]

    @staticmethod
    def bits(symbol):
        word = f"{symbol:08b}"
        return [(word[:j], int(word[j])) for j in range(8)]

    def explained(self, node, bits):
        if (node, bits) not in self.memo:
            own = log_kt(*self.counts.get((node, bits), (0, 0)))
            if len(node) < DEPTH:
                below = sum(self.explained(x, bits) for x in self.longer[node])
                own = math.log((math.exp(own - max(own, below)) + math.exp(below - max(own, below))) / 2) + max(own, below)
            self.memo[node, bits] = own
        return self.memo[node, bits]

    def chance(self, context, bits, depth=0):
        node = context[DEPTH - depth:]
        a, b = self.counts.get((node, bits), (0, 0))
        estimate = (b + 0.5) / (a + b + 1)
        longer = context[DEPTH - depth - 1:]
        if depth == DEPTH or (longer, bits) not in self.counts:
            return estimate
        below = sum(self.explained(x, bits) for x in self.longer[node])
        gap = below - log_kt(a, b)
        share = 0.0 if gap > 700 else 1 / (1 + math.exp(gap))
        return share * estimate + (1 - share) * self.chance(context, bits, depth + 1)

    def score(self, text):
        each = [(self.chance(c, bits), bit) for c, s in self.steps(text) for bits, bit in self.bits(s)]
        return sum(math.log10(p if bit else 1 - p) for p, bit in each)


@pytest.mark.parametrize("learn", [True, False])
def test_scores_equal_a_plain_tree(spark, learn):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, score string")
    held = (F.col("doc_id") % 5 == 2) | F.lit(not learn)
    rows = {r.doc_id: r for r in score_texts(docs.repartition(4), held, depth=DEPTH, pack_bytes=3000).collect()}
    train = [t for i, t in enumerate(texts) if learn and i % 5 != 2]
    tree = Tree(train)
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    count = Counter(w for t in train for w in tokens(t))
    n = sum(count.values())
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r, words = rows[i], tokens(text)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in count for w in words), n)
        assert r.held_out == (not learn or i % 5 == 2)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (n + len(count) + 1)) for w in words), rel=1e-6)
        assert r.score == pytest.approx(tree.score(text), rel=1e-6)


def test_no_documents(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).collect() == []
