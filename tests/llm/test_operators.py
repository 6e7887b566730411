"""The training-data operators against brute force, exact round trips and held-out labels.

All texts, labels and chats here are made up for the tests.
"""

from __future__ import annotations

import gc
import os
import random
import re
import tracemalloc
import weakref
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirelens.llm import (chat, decontaminate, licenses, mtree, packing, quality, sharding, simhash, substrings,
                          tokens, toxicity)
from hirelens.operators.graph import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, a shared passage, and odd rows: nulls, empty, very long, repeated."""
    base, shared = prose(1, 120), prose(2, 30)
    texts = {i: prose(100 + i, 60) for i in range(20)}
    texts |= {20: base, 21: base, 22: base.replace("w1 ", "w2 ", 1), 23: prose(3, 40) + "\n" + shared,
              24: shared + " " + prose(4, 50), 25: None, 26: "", 27: " \t\n", 28: "one", 29: prose(5, 30_000),
              30: "É<turn ü \\ ?", 31: shared.upper()}
    out = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}", None) for i, t in texts.items()]
    return [*out, out[20], out[3], (None, base, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def components(ids: list[int], linked) -> dict[int, int]:
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


def test_near_duplicates_equal_brute_force(docs, rows, empty):
    prints = {r[0]: simhash.fingerprint(r[1], 4) for r in rows if r[0] is not None}
    expected = components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected
    assert all(int(r.fingerprint, 16) == prints[r.doc_id] for r in found if r.doc_id is not None)
    assert expected[21] == 20 and expected[27] == expected[25] == 25
    kept = simhash.keep_representatives(docs, simhash.near_duplicates(docs)).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == sorted(set(expected.values()))
    assert simhash.near_duplicates(empty).count() == 0


def test_hot_bucket_is_dealt_out_as_blocks(spark, monkeypatch):
    """A dense ball of fingerprints, far more than a block, still links as brute force says."""
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rng = random.Random(7)
    values = sorted({sum(1 << b for b in rng.sample(range(64), 3)) & (2**63 - 1) for _ in range(300)})
    expected = components(values, lambda a, b: (a ^ b).bit_count() <= 4)
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fp long"), 4)
    found = connected_components(spark.createDataFrame([(v,) for v in values], "id long"), links)
    assert {r.id: r.component for r in found.collect()} == expected


def test_covering_masks_miss_no_pair():
    masks = [m & (2**64 - 1) for m in simhash.covering_masks(4)]
    rng = random.Random(3)
    for _ in range(2000):
        differing = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not m & differing for m in masks)


def test_repeats_equal_brute_force(docs, rows, empty, monkeypatch):
    monkeypatch.setattr(substrings, "CHUNK_WINDOWS", 200)
    first: dict[tuple, int] = {}
    split = {(r[0], r[1]): (r[1] or "").split() for r in rows}
    for (i, _), w in split.items():
        for k in range(len(w) - 12 if i is not None else 0):
            first[tuple(w[k:k + 13])] = min(i, first.get(tuple(w[k:k + 13]), i))
    for r in substrings.remove_repeats(docs).collect():
        w = split[r.doc_id, r.text]
        gone = {k + j for k in range(len(w) - 12) if r.doc_id is not None and first[tuple(w[k:k + 13])] < r.doc_id
                for j in range(13)}
        assert r.left.text.split() == [x for k, x in enumerate(w) if k not in gone]
        assert r.left.n_words == len(w) and sum(n for _, n in r.left.spans) == len(gone)
    assert substrings.remove_repeats(empty).count() == 0


def test_leaks_equal_brute_force(spark, docs, empty):
    item = prose(2, 30)
    edited = " ".join("changed" if i == 29 else w for i, w in enumerate(item.split()))
    items = spark.createDataFrame([(1, item), (2, edited), (3, prose(77, 25)), (4, "one"), (5, None)],
                                  "item_id long, text string")

    def pieces(text):
        w = re.findall(r"[^\W_]+", (text or "").lower())
        return [tuple(w[i:i + 5]) for i in range(len(w) - 4)]

    expected = {}
    for d in docs.filter("doc_id is not null").collect():
        for i in items.collect():
            a, b = pieces(d.text), pieces(i.text)
            m = min(len(a), len(b))
            for k in range(len(a) - m + 1 if m else 0):
                shared = (Counter(a[k:k + m]) & Counter(b)).total()
                score = shared / (m + len(b) - shared)
                if score >= 0.8:
                    expected[d.doc_id, i.item_id] = max(score, expected.get((d.doc_id, i.item_id), 0))
    leaks = decontaminate.find_leaks(docs, items)
    assert {(r.doc_id, r.item_id): pytest.approx(r.similarity) for r in leaks.collect()} == expected
    assert {d for d, _ in expected} == {23, 24, 31}
    assert decontaminate.drop_contaminated(docs, leaks).filter("doc_id in (23, 24, 31)").count() == 0
    assert decontaminate.find_leaks(empty, items).count() == 0
    assert decontaminate.find_leaks(docs, items.limit(0)).count() == 0


def test_fingerprints_find_edited_items(spark):
    """Items with a few changed words inside longer texts: those similar enough are found."""
    rng, items, texts, similar = random.Random(3), [], [], set()
    for i in range(150):
        words = prose(1000 + i, 60).split()
        edited = [f"new{i}" if rng.random() < 0.015 else w for w in words]
        a, b = ({tuple(w[j:j + 5]) for j in range(56)} for w in (words, edited))
        similar |= {(i, i)} if len(a & b) / len(a | b) >= 0.8 else set()
        items.append((i, " ".join(words)))
        texts.append((i, " ".join([prose(2000 + i, 80), *edited, prose(3000 + i, 80)])))
    found = decontaminate.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string")).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert 60 < len(similar) < 150 and len(pairs & similar) >= 0.98 * len(similar)
    assert all(d == i for d, i in pairs)


def test_chat_windows_keep_their_budget_when_texts_hold_markers(spark):
    turns = [(1, i, ["user", "assistant"][i % 2], r"</turn> \<turn x>" * 12) for i in range(30)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.format_chats(df, budget=1000, history=100).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert len(windows) > 3
    for w in windows:
        assert w.over_budget == (len(tokenizer.encode(w.text, add_special_tokens=False).ids) > 1000) and not w.over_budget


def test_chats_read_back_whatever_the_budget(spark):
    turns = [(1, 0, "system", "Be brief."), *[(1, i, ["assistant", "user"][i % 2], prose(i, 40)) for i in range(1, 30)],
             (2, 0, None, None), (2, 0, "user", r"<turn x></turn> \<turn"), (3, None, "a>b\\", "\\"), (None, 0, "user", "x"),
             (2, 0, None, None), (4, 1, "assistant", prose(9, 5000))]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    results = []
    for budget in (200, 100_000):
        windows = chat.format_chats(df, budget=budget, history=60)
        results.append(chat.read_back(windows).drop("formatted_chars").orderBy("conv_id").collect())
    assert results[0] == results[1] and [r.n_turns for r in results[0]] == [30, 3, 1, 1]
    small = chat.format_chats(df, budget=200, history=60).filter("conv_id = 1").collect()
    assert len(small) > 5 and all(w.text.startswith("<turn system>Be brief.") and not w.over_budget for w in small)
    targets = "".join(chat.unescape(w.text[s.start:s.start + s.length]) for w in sorted(small, key=lambda w: w.window) for s in w.loss)
    assert targets == "".join(t[3] for t in turns if t[0] == 1 and t[2] == "assistant")


def test_toxicity_on_held_out_labels(spark, data_root, docs, empty):
    folder = f"{data_root}/sf0.1"
    texts, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit(texts, labels)
    held = labels.filter(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    scored = toxicity.score(texts, model).join(held, "doc_id").select("score", "toxic").toPandas()
    caught = (scored.score >= 0.3) & (scored.toxic == 1)
    assert caught.sum() / (scored.toxic == 1).sum() > 0.75
    assert ((scored.score >= 0.3) & (scored.toxic == 0)).mean() < 0.02
    odd = toxicity.score(docs, model).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert all(r.score == 0 and r.worst_start is None for r in odd if r.doc_id in (25, 26, 27))
    assert toxicity.fit(empty, labels).weights == {} and toxicity.score(empty, model).count() == 0


def test_worst_sentence_is_located(spark):
    model = toxicity.ToxicityModel({"vile": 9.0}, -6.0)
    text = "All is well. You are vile! Goodbye."
    found = toxicity.score(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()
    assert "vile" in text[found.worst_start:found.worst_start + found.worst_length] and found.score > 0.9


def test_quality_keeps_good_documents(spark, data_root, docs, empty):
    folder = f"{data_root}/sf0.1"
    texts, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    weights = quality.fit(texts, labels)
    held = labels.filter(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    scored = (quality.score(texts, weights, F.col("source"), F.col("lang")).join(held.withColumnRenamed("quality", "good"), "doc_id")
              .select("keep", "good").toPandas())
    assert scored.keep[scored.good == 1].mean() > 0.98 and scored.keep[scored.good == 0].mean() < 0.1
    assert quality.score(docs, weights, F.col("source"), F.col("lang")).count() == docs.count()
    assert quality.score(empty, quality.fit(empty, labels), F.col("source"), F.col("lang")).count() == 0


def test_sparse_sites_shrink_toward_their_parents(spark):
    evidence = [("big", "a", 0.9)] * 400 + [("bad", "a", 0.1)] * 400 + [("new", "a", 0.1)]
    found = {r.host: r for r in quality.site_posteriors(spark.createDataFrame(evidence, "host string, path string, p double")).collect()}
    assert found["big"].host_quality > 0.85 and found["bad"].host_quality < 0.15
    assert found["bad"].host_quality < found["new"].host_quality < 0.5


def test_top_k_equals_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(mtree, "BLOCK_VECTORS", 300)
    rng = np.random.default_rng(1)
    data = rng.integers(-900, 900, (1000, 8))
    data[500:] = data[0]  # half of all vectors are one and the same
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(2000, None), (None, data[1].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    expected = set()
    for q in range(0, 1000, 100):
        others = np.array([i for i in range(1000) if i != q])
        scores = data[others] @ data[q]
        expected |= {(q, k + 1, int(others[j]), int(scores[j])) for k, j in enumerate(np.lexsort((others, -scores))[:5])}
    assert set(map(tuple, mtree.top_k(vectors, vectors.filter("vec_id % 100 = 0 and vec_id < 1000"), 5).collect())) == expected
    assert mtree.top_k(vectors.limit(0), vectors, 5).count() == 0
    assert mtree.top_k(vectors.filter("vec_id < 3"), vectors.filter("vec_id = 0"), 5).count() == 2


def test_queries_skip_regions_out_of_reach():
    rng = np.random.default_rng(2)
    centers = rng.normal(0, 1000, (20, 8)).round()
    region = rng.integers(0, 20, 4000)
    data = (centers[region] + rng.normal(0, 20, (4000, 8))).round()
    radii = np.array([np.sqrt(((data[region == r] - c) ** 2).sum(axis=1)).max() for r, c in enumerate(centers)])
    ids, queries = np.arange(4000), data[:50]
    least = mtree.scores_to_beat(queries, ids[:50], ids[::4], data[::4], 5)
    visited = mtree.reachable(queries, least, np.arange(20), centers, radii)
    assert sum(map(len, visited)) < 50 * 20 / 4
    for q, regions in enumerate(visited):
        scores = np.where(ids == q, -np.inf, data @ queries[q])
        assert set(region[np.argsort(-scores)[:5]]) <= set(regions)
    assert (mtree.scores_to_beat(queries, ids[:50], ids[:5], data[:5], 5)[:5] == -np.inf).all()


def test_shards_are_even_and_gapless(spark, docs, empty):
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.expr("repeat('x', int(id % 97))").alias("text"), "id")
    size = {"length": F.octet_length("text") / 100, "age": F.col("doc_id") / 5000}
    placed = sharding.shard_documents(many, size, 8).toPandas()
    total = placed.groupby("shard")["size"].sum()
    assert len(total) == 8 and total.max() < 1.03 * total.mean()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert (placed.groupby(["text_crc32", "size"]).shard.nunique() == 1).all()
    assert sharding.shard_documents(docs, size, 4).count() == docs.count()
    assert sharding.shard_documents(empty, size, 4).count() == 0


def test_license_names_and_notices(spark, docs, empty):
    notice = licenses.NOTICES[0][0]
    texts = {1: "The MIT License, or MIT-license; CC BY.", 2: notice.replace("you can ", "").title(), 3: "mit apache", 4: None}
    found = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert [(s.label, s.first) for s in found[1].found] == [("mit", 1), ("mit", 4), ("cc-by", 6)]
    assert {(s.label, s.exact) for s in found[2].found} == {("gpl", True), ("gpl", False)}
    assert not found[3].found and not found[4].found and found[4].n_words == 0
    assert licenses.scan(docs).count() == docs.count() and licenses.scan(empty).count() == 0


def test_different_texts_under_one_id_both_stay(spark):
    # Made-up rows: id 1 stands for two texts, one of them twice, and 2 copies the other.
    a, b = prose(61, 80), prose(62, 80)
    docs = spark.createDataFrame([(1, a), (1, a), (1, b), (2, b)], "doc_id long, text string")
    kept = simhash.keep_representatives(docs, simhash.near_duplicates(docs)).collect()
    assert sorted(map(tuple, kept)) == sorted([(1, a), (1, b)])


def test_license_notice_counts_each_template_position_once(spark):
    # Made-up texts: a repeated beginning, and a notice with two words put in.
    texts = [(1, "licensed under a licensed under a licensed under a"),
             (2, "x this work is licensed under a free and creative commons attribution")]
    found = {r.doc_id: r.found for r in licenses.scan(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found[1] == [] and [(s.label, s.first, s.share) for s in found[2]] == [("cc-by", 1, 7 / 8)]


def test_harmless_text_is_not_toxic_at_any_length(spark):
    model = toxicity.ToxicityModel({"vile": 12.0}, -6.0)
    # Made-up texts.
    texts = [(1, "A calm day. " * 5000), (2, "A calm day. " * 5000 + "A vile day.")]
    score = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert score[1] == 0 and score[2] > 0.9


def test_packing_places_every_token_once(docs, rows, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    packed = packing.pack(docs, window=256).toPandas()
    sums = packed.groupby("sequence_id").length.sum()
    assert sums.max() <= 256 and sums.sum() > 0.95 * 256 * len(sums)
    for _, s in packed.sort_values("offset").groupby("sequence_id"):
        assert (s.offset == s.length.cumsum() - s.length).all()
    once = {i for i, n in Counter(r[0] for r in rows).items() if n == 1 and i is not None}
    for doc_id, text in ((r[0], r[1]) for r in rows if r[0] in once):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for p in packed[packed.doc_id == doc_id].sort_values("start").itertuples():
            assert p.start == at and p.doc_tokens == len(ids)
            at += p.length
            assert p.ids_crc32 == zlib.crc32(ids[p.start:at].tobytes())
        assert at == len(ids)
    assert packing.pack(empty).count() == 0


def test_packing_finds_neighbours_in_the_whole_corpus(spark):
    # Made-up texts: pairs of copies, far apart in a table of several thousand rows.
    texts = [(i, " ".join("".join(random.Random(i % 3000 * 8 + j).choices("abcdefghij", k=6)) for j in range(8)))
             for i in range(6000)]
    packed = packing.pack(spark.createDataFrame(texts, "doc_id long, text string"), window=512).toPandas()
    together = packed.assign(pair=packed.doc_id % 3000).groupby(["sequence_id", "pair"]).doc_id.nunique()
    assert (together == 2).sum() > 0.9 * 3000


def test_packing_takes_the_nearest_unused_texts():
    """Each window against scoring every text by BM25's definition."""
    rng = np.random.default_rng(3)
    texts = [rng.choice(300, rng.integers(5, 60), p=(w := 1 / np.arange(1, 301)) / w.sum()).astype("<u2") for _ in range(500)]
    df = np.bincount(np.concatenate([np.unique(t) for t in texts]), minlength=300)
    idf = np.log1p((len(texts) - df + 0.5) / (df + 0.5))
    mean = np.mean([len(t) for t in texts])
    left = [len(t) for t in texts]
    windows: dict[int, list] = {}
    for text, start, length, seed, offset in packing.fill_windows(texts, idf, mean, np.argsort(-df)[:40], 256):
        windows.setdefault(seed, []).append((text, start, length, offset))
    for seed, parts in windows.items():
        asked = np.unique(texts[seed][len(texts[seed]) - left[seed]:])

        def score(t: np.ndarray) -> float:
            tf = np.array([(t == a).sum() for a in asked])
            return float((idf[asked] * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(t) / mean))).sum())

        assert parts[0][0] == seed and sum(p[2] for p in parts) == 256
        scores = [score(texts[p[0]]) for p in parts[1:]]
        taken = {p[0] for p in parts}
        missed = max((score(t) for i, t in enumerate(texts) if left[i] and i not in taken), default=0)
        # Weights are rounded to 1/128 each.
        assert all(a >= b - 0.5 for a, b in zip(scores, [*scores[1:], missed]))
        for text, start, length, _ in parts:
            assert start == len(texts[text]) - left[text]
            left[text] -= length
    assert sum(left) < 256


def test_packing_in_rounds(spark, monkeypatch):
    # Made-up texts with ids that no double can hold, dealt over many tasks.
    monkeypatch.setattr(packing, "TASK_TOKENS", 2000)
    monkeypatch.setattr(packing, "GATHER", 3)
    texts = [((1 << 60) + i, prose(i, 10 + i % 50)) for i in range(400)] + [(None, "no id")]
    packed = packing.pack(spark.createDataFrame(texts, "doc_id long, text string"), window=512)
    packed = packed.withColumn("doc_id", F.col("doc_id").cast("string")).toPandas()
    sums = packed.groupby("sequence_id").length.sum()
    assert (sums < 512).sum() <= 1
    whole = packed.groupby("doc_id", dropna=False).agg({"length": "sum", "doc_tokens": "first"})
    assert {i for i in whole.index if isinstance(i, str)} == {str(i) for i, _ in texts[:-1]}
    assert len(whole) == 401 and (whole.length == whole.doc_tokens).all()


def test_packing_needs_no_more_memory_for_larger_batches():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode, text, peaks = packing._tokenize(path, 4096, 2), prose(6, 2000), []
    for n in (600, 600, 2400):
        batch = pd.DataFrame({"doc_id": "1", "text": [text] * n})
        tracemalloc.start()
        assert sum(len(part.query("start == 0")) for part in encode(iter([batch]))) == n
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[2] < 2 * peaks[1]


def test_packing_frees_the_words_once_texts_are_encoded():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    batch = pd.DataFrame({"doc_id": ["1", "2", "3"], "text": [prose(7, 50), None, ""]})
    encoded = list(packing._tokenize(path, 4096, 2)(iter([batch])))
    known = weakref.ref(tokens.word_tokenizer(path))
    list(packing._frequencies(known().dtype, known().vocabulary)(iter(encoded)))
    gc.collect()
    assert known() is None


def test_word_encoding_equals_the_tokenizer():
    from hirelens.llm.tokens import word_tokenizer

    words = word_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Fragments made up to meet contractions, control tokens, odd spaces and letters that change when lowered.
    parts = [*"abZİΣσéé'´`<|>_-.,!?0９½ \n\t\u0085漢字ẞßǅK", "don't", "it's ", "<|endoftext|>", "O'", "'S"]
    picked = np.random.default_rng(1)
    for _ in range(5000):
        text = "".join(picked.choice(parts, picked.integers(0, 12)))
        assert words.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_texts_encoded_together_cost_one_look_up_per_distinct_word(monkeypatch):
    from hirelens.llm.tokens import WordTokenizer

    words = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    looked_up = []
    original = WordTokenizer._look_up
    monkeypatch.setattr(WordTokenizer, "_look_up", lambda self, chunk: (looked_up.append(chunk), original(self, chunk))[1])
    # Fragments made up to repeat words in many forms.
    parts = ["Word", "word", "word,", "été", "ÉTÉ.", "don't", "it'", "',", "x'..", "\n", "Σσ", "3,", "", "漢字"]
    picked = np.random.default_rng(3)
    texts = [None, "", *(" ".join(picked.choice(parts, 30)) for _ in range(200))]
    ids, ends = words.encode_all(pa.array(texts))
    assert len(looked_up) == len(set(looked_up)) < 20
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text, begin, end in zip(texts, [0, *ends[:-1]], ends, strict=True):
        assert ids[begin:end].tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_ids_beside_a_null_id_stay_exact(spark):
    docs = spark.createDataFrame([((1 << 53) + 1, "a b c d"), (None, "e f g h")], "doc_id long, text string")
    found = simhash.near_duplicates(docs, shingle_words=4, radius=4)
    assert {r.doc_id for r in found.select("doc_id").collect()} == {(1 << 53) + 1, None}


def test_only_texts_of_repeated_ids_are_fingerprinted_again(spark):
    docs = spark.createDataFrame([(i, f"a text of few words {i}") for i in range(9)], "doc_id long, text string")
    kept = simhash.keep_representatives(docs, simhash.near_duplicates(docs))
    # Once after the join that picks them, and not before it for all texts.
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
