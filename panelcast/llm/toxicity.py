"""Toxicity scores from the nearest labelled examples.

Terms that occur more often in toxic examples than chance allows, by the
log-likelihood ratio and given the number of terms tried, span a TF-IDF space;
document frequencies are counted over the whole corpus. A document is compared
by exact cosine with every labelled example. An inverted index holds each term's
examples in blocks together with the block's largest weight, which bounds the
cosine of all its examples, so blocks that cannot reach the nearest ones found
so far are skipped. The nearest examples vote with their squared cosine; a small
weight stands for what a document without any of the terms would score.

The examples are a sample of at most about ``max_examples`` labelled documents,
so the index has a fixed bound and travels with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.store import saved
from panelcast.llm.words import BARE, Words, slices

_BLOCK = 256
_PRIOR_WEIGHT = 1.0


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word hash and count of each text's distinct words."""
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    order = np.lexsort((words.hashes, text))
    text, value = text[order], words.hashes[order]
    first = np.flatnonzero(np.diff(text, prepend=-1).astype(bool) | np.concatenate([[True], value[1:] != value[:-1]])[: len(value)])
    return text[first], value[first], np.diff(first, append=len(value))


def _term_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            text, value, count = _distinct(Words(part.column("text"), BARE))
            ends = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            lists = (pa.ListArray.from_arrays(pa.array(ends), pa.array(v)) for v in (value.view(np.int64), count.astype(np.int32)))
            yield pa.record_batch([part.column("doc_id"), part.column("toxic"), *lists], ["doc_id", "toxic", "terms", "counts"])


def _found(terms: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`_distinct`, for positions in the sorted ``terms`` only."""
    at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    hit = np.flatnonzero(terms[at] == words.hashes)
    text = np.searchsorted(words.bounds, hit, side="right") - 1
    pair, count = np.unique(text * len(terms) + at[hit], return_counts=True)
    return pair // len(terms), pair % len(terms), count


def _document_frequencies(terms: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(_found(terms, Words(part.column("text"), BARE))[1], minlength=len(terms))
        yield pa.record_batch({"term": pa.array(np.arange(len(terms))), "n": pa.array(total)})

    return run


def _known_terms(terms: np.ndarray):
    """Each example's terms as positions in ``terms``, others left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, counts = [], []
            for term, count in zip(batch.column("terms"), batch.column("counts")):
                term = term.values.to_numpy(zero_copy_only=False).view(np.uint64)
                place = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
                hit = terms[place] == term
                at.append(place[hit])
                counts.append(count.values.to_numpy(zero_copy_only=False)[hit])
            lists = [pa.array(at, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int32()))]
            yield pa.record_batch([batch.column("doc_id"), batch.column("toxic"), *lists], ["doc_id", "toxic", "at", "counts"])

    return run


class ExampleIndex:
    """Exact cosine search over labelled examples, with block maxima."""

    def __init__(self, idf: np.ndarray, examples: list[tuple[int, int, list[int], list[int]]], nearest: int) -> None:
        """``examples``: id, label, term numbers and their counts."""
        self.idf, self.nearest = idf, nearest
        examples = sorted(examples, key=lambda e: (min(e[2], default=len(idf)), e[0]))
        blank = [label for _, label, terms, _ in examples if not terms]
        examples = [e for e in examples if e[2]]
        self.prior = (sum(blank) + 0.5) / (len(blank) + 10)
        self.ids = np.array([e[0] for e in examples], np.int64)
        self.labels = np.array([e[1] for e in examples], float)
        blocks = -(-len(examples) // _BLOCK)
        rows = [(t, i, w) for i, e in enumerate(examples) for t, w in zip(e[2], self.weights(np.array(e[2]), np.array(e[3])))]
        rows.sort()
        term, self.owner = (np.array([r[k] for r in rows], np.int64) for k in (0, 1))
        self.weight = np.array([r[2] for r in rows], float)
        self.cuts = np.searchsorted(term * (blocks + 1) + self.owner // _BLOCK, np.arange(len(idf) * (blocks + 1) + 1))
        self.most = np.zeros((len(idf), blocks))
        np.maximum.at(self.most, (term, self.owner // _BLOCK), self.weight)

    def weights(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF weights of unit length."""
        w = (1 + np.log(counts)) * self.idf[terms]
        return w / np.sqrt(w @ w)

    def search(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and positions of the nearest examples, best first."""
        query = self.weights(terms, counts)
        bound = query @ self.most[terms]
        best, place = np.empty(0), np.empty(0, np.int64)
        for b in np.argsort(-bound, kind="stable"):
            if bound[b] <= 0 or len(best) == self.nearest and bound[b] <= best[-1]:
                break
            cosine = np.zeros(_BLOCK)
            for t, q in zip(terms, query):
                lo, hi = self.cuts[t * (self.most.shape[1] + 1) + b: t * (self.most.shape[1] + 1) + b + 2]
                cosine[self.owner[lo:hi] - b * _BLOCK] += q * self.weight[lo:hi]
            hit = np.flatnonzero(cosine)
            best, place = np.concatenate([best, cosine[hit]]), np.concatenate([place, hit + b * _BLOCK])
            top = np.lexsort((place, -best))[: self.nearest]
            best, place = best[top], place[top]
        return best, place

    def vote(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[int]]:
        cosine, place = self.search(terms, counts)
        power = cosine**2
        score = (power @ self.labels[place] + _PRIOR_WEIGHT * self.prior) / (power.sum() + _PRIOR_WEIGHT)
        return float(score), self.ids[place[:3]].tolist()


class ToxicityModel:
    def __init__(self, terms: np.ndarray, index: ExampleIndex) -> None:
        self.terms, self.index = terms, index

    def score(self, text: Column) -> Column:
        """``struct<score double, evidence array<long>>``: the score from 0 to
        1 and the ids of the three nearest labelled examples."""
        terms, index = self.terms, self.index

        @F.arrow_udf("struct<score: double, evidence: array<long>>")
        def scored(column: pa.Array) -> pa.Array:
            scores, evidence = [], []
            for part in slices(pa.record_batch([column], ["text"]), "text"):
                result = [(index.prior, [])] * part.num_rows
                if len(terms):
                    owner, term, count = _found(terms, Words(part.column("text"), BARE))
                    starts = np.flatnonzero(np.diff(owner, prepend=-1))
                    for a, b in zip(starts, [*starts[1:], len(owner)]):
                        result[owner[a]] = index.vote(term[a:b], count[a:b])
                scores += [r[0] for r in result]
                evidence += [r[1] for r in result]
            return pa.StructArray.from_arrays(
                [pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))], ["score", "evidence"]
            )

        return scored(text)


def held_out(doc_id: Column) -> Column:
    """The fifth of all ids whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, nearest: int = 25) -> ToxicityModel:
    """Learn from ``labels(doc_id, toxic)`` of ``docs(doc_id, text)``.

    Ids in the held-out fifth and null labels are left out. Beyond
    ``max_examples`` labels a fixed pseudo-random sample is used. Texts with
    the same terms count once when terms are chosen. Without usable labels the
    model scores every text low.
    """
    labels = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_examples / max(1, labels.count()))
    sample = labels.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) < round(share * 1_000_000))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id")
    examples = saved(
        texts.select("doc_id", "toxic", "text").mapInArrow(_term_lists, "doc_id long, toxic int, terms array<long>, counts array<int>"),
        "toxicity-examples",
    )
    different = examples.withColumn("all", F.xxhash64("terms")).groupBy("all").agg(F.min(F.struct("doc_id", "toxic", "terms")).alias("first"))
    different = saved(different.select("first.*"), "toxicity-texts")
    n, toxic = different.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    terms = np.empty(0, np.uint64)
    if 0 < toxic < n:
        a, m, p = F.col("toxic").cast("double"), F.col("docs").cast("double"), toxic / n
        part = lambda x, share: F.when(x > 0, x * F.log(x / (m * share))).otherwise(0.0)
        counted = saved(
            different.select("toxic", F.explode("terms").alias("term"))
            .groupBy("term")
            .agg(F.count("*").alias("docs"), F.sum("toxic").alias("toxic"))
            .where(F.col("docs") >= 3),
            "toxicity-terms",
        )
        chance = 2 * float(np.log(max(2, counted.count())))
        chosen = (
            counted.where(a > m * p)
            .withColumn("surplus", 2 * (part(a, p) + part(m - a, 1 - p)))
            .where(F.col("surplus") > chance)
        )
        terms = np.sort(np.array([r.term for r in chosen.select("term").collect()], np.int64).view(np.uint64))
    idf, rows = np.ones(len(terms)), []
    if len(terms):
        counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_document_frequencies(terms), "term long, n long")
        found = {r.term: r.n for r in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}
        idf = 1 + np.log((1 + docs.count()) / (1 + np.array([found.get(i, 0) for i in range(len(terms))])))
        known = examples.mapInArrow(_known_terms(terms), "doc_id long, toxic int, at array<long>, counts array<int>")
        rows = [tuple(r) for r in known.collect()]
    return ToxicityModel(terms, ExampleIndex(idf, rows, nearest))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text of ``docs``: ``doc_id``, ``held_out``, ``score``,
    ``predicted`` (1 from a score of 0.5) and ``evidence``.

    Null and empty texts get the score of a text without telling terms. Rows
    are scored one by one, so repeated ids and other columns do no harm.
    """
    scored = fit_toxicity(docs, labels).score(F.col("text").cast("string"))
    rows = docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), scored.alias("s"))
    return rows.select("doc_id", "held_out", "s.score", (F.col("s.score") >= 0.5).cast("int").alias("predicted"), "s.evidence")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    read = lambda table: spark.read.parquet(f"{data_dir}/{table}.parquet")
    return score_toxicity(read("documents"), read("labels"))
