"""Corpus operators against plain versions of what they compute.

All texts, urls and chats here are made up for the tests.
"""

import collections
import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm import chat_format
from panelcast.llm.components import connected_components
from panelcast.llm.exact_duplicates import exact_duplicates
from panelcast.llm.mixing import mixed_sources
from panelcast.llm.near_duplicates import near_duplicates
from panelcast.llm.packing import pack_documents
from panelcast.llm.repeated_passages import remove_passages, repeated_passages
from panelcast.llm.token_shards import Encoder, read_slots, training_slots, write_token_shards
from panelcast.llm.toxicity import ExampleIndex, score_toxicity
from panelcast.llm.url_filter import filter_urls, trigrams
from panelcast.session import ensure_checkpoint_dir

SCHEMA = "doc_id long, text string, source string, node string, size string"


def _texts():
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choice("abcdeÄß") for _ in range(rnd.randint(1, 6)))
    base = [[word() for _ in range(rnd.choice([3, 30, 60]))] for _ in range(12)]
    texts = [None, "", " \t\n", "one", "ONE", "one two three", "x " * 30_000]
    for words in base:
        texts += [" ".join(words)] * 3
        for _ in range(6):
            copy = list(words)
            for _ in range(rnd.randint(1, 4)):
                copy[rnd.randrange(len(copy))] = word()
            texts.append("  ".join(copy).upper() if rnd.random() < 0.2 else " ".join(copy))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b", "b", "b", "c"][i % 6], "x", None) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _components(sets, percent):
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                group[max(x, y)] = min(x, y)
    return {i: root(i) for i in sets}


def test_near_duplicates_match_all_pairs(docs, none):
    sets = {}
    for r in docs.collect():
        w = (r.text or "").encode().lower().split()
        sets[r.doc_id] = {tuple(w[i: i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    want = {i: (len(sets[i]), c, c == i) for i, c in _components(sets, 80).items()}
    assert {r[0]: tuple(r)[1:] for r in near_duplicates(docs, width=4).collect()} == want
    assert near_duplicates(none).count() == 0


def test_near_duplicates_leave_no_sketches_on_disk(spark, docs):
    folder = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.iterdir()) if folder.exists() else set()
    near_duplicates(docs, width=4).collect()
    left = [spark.read.parquet(str(p)).columns for p in set(folder.iterdir()) - before]
    assert left and not any("sketch" in columns for columns in left)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (5, 5), (None, 3)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(41)} | {(99, 99), (100, 99)}


@pytest.mark.parametrize("hot_copies", [2, 200])
def test_exact_duplicates(docs, none, hot_copies):
    groups = collections.defaultdict(list)
    for r in docs.collect():
        groups[r.text or ""].append(r.doc_id)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_duplicates(docs, keep="largest", hot_copies=hot_copies).collect()} == want
    assert exact_duplicates(none).count() == 0


def test_mix_meets_targets_and_repeats_no_word_too_often(docs, none):
    sizes, sources, schedule = mixed_sources(docs)
    taken = {r[0]: r[1] for r in schedule.groupBy("source_no").agg(F.sum("words")).collect()}
    rows = sources.collect()
    assert sum(r.target for r in rows) == pytest.approx(1.5 * sum(r.source_size for r in rows))
    assert all(abs(taken.get(r.source_no, 0) - r.target) <= 0.5 and r.target <= 2 * r.source_size for r in rows)
    words = {r.doc_id: r.size for r in sizes.collect()}
    per_pass = schedule.groupBy("doc_id", "pass_no").agg(F.sum("words").alias("n")).collect()
    assert all(r.n <= words[r.doc_id] and r.pass_no < 2 for r in per_pass)
    slots = schedule.groupBy("slot").agg(F.sum("words").alias("n"), F.countDistinct("source_no").alias("s")).collect()
    assert all(r.n <= 2048 and r.s == 1 for r in slots)
    assert mixed_sources(none)[2].count() == 0


def test_tokens_round_trip(docs, none, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        coding = Encoder(file.read()).coding
    places = write_token_shards(docs, str(tmp_path), path, length=64, per_shard=10)
    rows = places.collect()
    stored = list(read_slots(str(tmp_path), 0, max(r.slot for r in rows) + 1, 64, 10))
    found = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.first_token)):
        found[r.doc_id] += stored[r.slot][r.position: r.position + r.n_tokens].tolist()
    assert found == {r.doc_id: coding.encode_ordinary(r.text or "") + [50256] for r in docs.collect()}
    again = write_token_shards(docs.repartition(7, "text"), str(tmp_path / "again"), path, length=64, per_shard=10)
    assert sorted(again.collect(), key=str) == sorted(rows, key=str)
    assert write_token_shards(none, str(tmp_path / "none"), path).count() == 0


@pytest.mark.parametrize("count", [1, 2, 5, 1000])
def test_training_slots_are_a_permutation(count):
    assert sorted(training_slots(np.arange(count), count, 9)) == list(range(count))


def test_toxicity_on_held_out_documents(spark, root):
    read = lambda t: spark.read.parquet(f"{root}/sf0.1/{t}.parquet")
    scores = score_toxicity(read("documents"), read("labels")).where("held_out").join(read("labels"), "doc_id")
    right = {r[0]: r[1] for r in scores.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).collect()}
    assert right[0] > 0.97 and right[1] > 0.85


def test_skipped_blocks_hold_no_nearer_example():
    rng = np.random.default_rng(5)
    idf = rng.uniform(1, 5, 40)
    draw = lambda: np.sort(rng.choice(40, rng.integers(1, 8), replace=False))
    examples = [(i, i % 2, t.tolist(), rng.integers(1, 9, len(t)).tolist()) for i, t in enumerate(draw() for _ in range(1500))]
    index = ExampleIndex(idf, examples, 25)
    full = np.zeros((1500, 40))
    for i, _, terms, counts in examples:
        full[i, terms] = index.weights(np.array(terms), np.array(counts))
    for terms in (draw() for _ in range(100)):
        counts = rng.integers(1, 9, len(terms))
        cosine, place = index.search(terms, counts)
        true = full[:, terms] @ index.weights(terms, counts)
        assert np.allclose(cosine, np.sort(true[true > 0])[::-1][:25])
        assert np.allclose(cosine, true[index.ids[place]])


def test_source_mix_keeps_documents_without_an_id(spark):
    rows = [(None if i % 4 == 0 else i, f"text number {i}", "ab"[i % 2]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert mixed.where("doc_id is null").select("text").distinct().count() == 10


def test_toxicity_without_labels(spark, docs, none):
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert score_toxicity(docs, labels).where("predicted = 0 and score between 0 and 1").count() == docs.count()
    assert score_toxicity(none, labels).count() == 0


def test_url_rules(spark):
    urls = {
        "http://A.com/x": ("a.com", "/x", "com/", "allow"),
        "https://b.example.com/en/1?q=/": ("b.example.com", "/en/1", "example.com/en/", "block"),
        "https://m.www.example.com/en/": ("m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://x.net/fr/#a": ("x.net", "/fr/", "net/fr/", "block"),
        "http://telecom/x": ("telecom", "/x", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for r, want in zip(filter_urls(rows).orderBy("page_id").collect(), urls.values()):
        assert (r.host, r.path, r.rule) == want[:3] and r.verdict in ("allow", "block")
        assert want[3] in (None, r.verdict)
    assert filter_urls(rows.limit(0)).count() == 0


def test_repeated_passages_are_cut_at_their_place(spark, none):
    passage = " ".join(f"Wörd{i} and more of it." for i in range(12))
    texts = {1: f"Start here. {passage} End.", 2: f"Other täxt!\n{passage}\nLast line.", 3: "Start here. Own words.", 4: None}
    rows = spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], SCHEMA)
    found = repeated_passages(rows).collect()
    assert [(r.doc_id, r.first_doc_ids, r.words) for r in found] == [(2, [1], 60)]
    assert texts[2][found[0].start: found[0].end] == passage
    kept = {r.doc_id: r.text for r in remove_passages(rows.withColumn("removed", F.lit(1)), repeated_passages(rows)).collect()}
    assert kept == texts | {2: "Other täxt!\n\nLast line."}
    assert repeated_passages(none).count() == 0


def test_repeated_passages_equal_all_windows(spark):
    """Against a search through all windows of ten words in order, with few different words and many ties."""
    rnd = random.Random(11)
    parts = [[f"w{rnd.randrange(400)}{rnd.choice(['', ',', '!'])}" for _ in range(25)] + ["-"] for _ in range(6)]
    texts = {}
    for i in range(40):
        words = []
        for _ in range(rnd.randint(0, 4)):
            part = rnd.choice(parts)
            a = rnd.randrange(20)
            words += [f"own{rnd.randrange(10**9)}" for _ in range(rnd.randint(1, 9))] + part[a: a + rnd.randint(3, 26)]
        texts[i] = words
    seen, want = {}, set()
    for i, words in texts.items():
        for at in range(len(words) - 9):
            key = tuple(w.rstrip(",!-") for w in words[at: at + 10])
            first = seen.setdefault(key, (i, at))
            if first[0] != i or at >= first[1] + 10:
                want |= {(i, at + k) for k in range(10)}
    rows = spark.createDataFrame([(i, "\n".join(t)) for i, t in texts.items()], "doc_id long, text string")
    got = set()
    for r in repeated_passages(rows, min_words=10).collect():
        before = len("\n".join(texts[r.doc_id])[: r.start].split())
        got |= {(r.doc_id, before + k) for k in range(r.words)}
    assert got == want and len(want) > 100


def test_url_trigrams_equal_slices(spark):
    urls = ["", "ab", "abc", "a\nbc😀d", "x" * 90_000]
    frame = spark.createDataFrame([(u,) for u in urls], "url string").select("url", trigrams(F.col("url")).alias("grams"))
    assert all(r.grams == [r.url[i: i + 3] for i in range(len(r.url) - 2)] for r in frame.collect())


def test_copies_are_dropped_by_text_not_by_id(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, "a b"), (2, "a b"), (2, "only here"), (3, long), (4, long + " more"), (4, "stays too"), (5, "x"), (5, "x"), (None, "no id"), (None, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert sorted(map(tuple, exact.collect()), key=str) == sorted(
        [(1, "a b"), (2, "only here"), (3, long), (4, long + " more"), (4, "stays too"), (5, "x"), (None, "no id")], key=str)
    near = [r.text for r in corpus_pipeline.drop_near_copies(spark, exact, "").collect()]
    assert len(near) == 6 and (long in near) != (long + " more" in near)


def test_repeated_passages_need_no_whole_sentence(spark):
    rnd = random.Random(8)
    words = lambda n: [f"w{rnd.randrange(10**9)}" for _ in range(n)]
    long, short, twice = words(70), words(49), words(60)
    texts = {
        1: words(20) + long + words(9) + short + words(5),
        2: words(3) + long[5:60] + words(40),
        3: words(8) + short + words(8),
        4: twice + words(7) + twice,
        5: ["x"] * 400,
    }
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = {r.doc_id: (" ".join(texts[r.doc_id])[r.start: r.end].split(), r.words, r.first_doc_ids) for r in repeated_passages(rows).collect()}
    assert found == {2: (long[5:60], 55, [1]), 4: (twice, 60, [4]), 5: (["x"] * 350, 350, [5])}


def test_chat_round_trip(spark):
    turns = [("user", r"\### a: </turn> \\"), ("assistant", "<\\"), ("a:b", ""), ("assistant", "</turn>\n###")]
    text, spans, rewrites = chat_format.locate_turns(turns)
    assert chat_format.read_turns(text) == turns and not rewrites
    assert [chat_format.unescape(text[s.text_start: s.text_end]) for s in spans] == [t for _, t in turns]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(turns)] + [(2, None, None, None), (2, None, None, None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.training_text_digests(frame).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[2].n_turns, got[2].loss_chars) == (4, 13, 2, 0)
    assert chat_format.training_text_digests(frame.limit(0)).count() == 0


def test_template_that_rewrites_history_is_detected():
    forgetful = lambda turns: "".join(f"[{t if i == len(turns) - 1 else '-'}]" for i, (_, t) in enumerate(turns))
    text, spans, rewrites = chat_format.locate_turns([("a", "x"), ("b", "y")], forgetful)
    assert text == "[-][y]" and rewrites and [s.role for s in spans] == ["b"]


def test_packing_places_every_word_once_without_conflicts(docs, none):
    rows = pack_documents(docs, capacity=100).collect()
    placed = collections.defaultdict(int)
    bins = collections.defaultdict(list)
    for r in rows:
        placed[r.doc_id] += r.words
        if r.bin_id is not None:
            bins[r.bin_id].append(r)
    assert placed == {r.doc_id: len((r.text or "").split()) for r in docs.collect()}
    for b in bins.values():
        b.sort(key=lambda r: r.position)
        assert all(x.position + x.words == y.position for x, y in zip(b, b[1:])) and b[-1].position + b[-1].words <= 100
        named = [r.source for r in b if r.source]
        assert len(named) == len(set(named))
    assert pack_documents(none).count() == 0


def test_packing_keeps_near_copies_apart(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words[:i] + ["changed"] + words[i + 1:]) for i in range(0, 60, 10)]
    rows = spark.createDataFrame([(i if i else None, t, f"s{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    bins = [r.bin_id for r in pack_documents(rows, near_copies=True).collect()]
    assert len(bins) == len(set(bins)) == len(texts)
