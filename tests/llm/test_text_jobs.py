"""The training-text operators against brute force, round trips and held-out labels.

All texts, labels and vectors are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from courtside.llm import decontamination, language, licenses, packing, quality, scoring, search, simhash, token_files, toxicity
from courtside.llm.tokens import WordTokenizer, read_tokenizer

DOCS = "doc_id LONG, text STRING, lang STRING, start INT, score STRING"


def sentences(seed: int, n: int, letters: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) + rng.choice(["", "", ".", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def texts():
    """Usual and odd texts: null, empty, blank, signs alone, very long, repeated, other scripts."""
    own = [sentences(k, 60) for k in range(12)]
    return [*own, own[0], own[0], own[1] + " zz", None, None, "", " \n\t", "%%% ...", sentences(99, 30_000), "It's ΑΣ. İx ﬁn 12,5 日本語。<|endoftext|>."]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns carry names that operators use themselves; an id is missing, one repeats."""
    ids = [*range(len(texts) - 2), None, 3]
    return spark.createDataFrame([(i, t, "en", 7, "x") for i, t in zip(ids, texts)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def plain_ids(tokenizer, text, end):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_str(tokenizer).encode(text or "", add_special_tokens=False).ids, end]


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_word_by_word_encoding_equals_plain_encoding(tokenizer, texts):
    ids, lengths = WordTokenizer(tokenizer).encode(pa.array(["skipped", *texts]).slice(1), 1)
    parts = np.split(ids, np.cumsum(lengths)[:-1])
    assert [p.tolist() for p in parts] == [plain_ids(tokenizer, t, 1) for t in texts]


def test_token_files_round_trip_in_id_order(spark, docs, empty, tokenizer, scratch):
    shards = token_files.write_token_files(docs, f"{scratch}/a", tokenizer, 1)
    rows = token_files.read_token_files(spark, shards).orderBy("start").collect()
    want = {(r.doc_id, crc(ids), len(ids)) for r in docs.collect() for ids in [plain_ids(tokenizer, r.text, 1)]}
    assert {(r.doc_id, r.ids_crc32, r.n_tokens) for r in rows} == want and len(rows) == docs.count()
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in rows), key=lambda i: -1 if i is None else i)
    assert token_files.read_token_files(spark, token_files.write_token_files(empty, f"{scratch}/b", tokenizer, 1)).isEmpty()


def test_damaged_frames_are_noticed(tmp_path):
    with open(tmp_path / "f", "wb") as sink:
        writer = token_files.TokenFileWriter(sink, frame_ids=4)
        writer.add(np.arange(10))
        writer.close(pa.table({"doc_id": [5, 6], "n_tokens": [3, 7]}))
    data = bytearray((tmp_path / "f").read_bytes())
    with open(tmp_path / "f", "rb") as source:
        assert token_files.TokenFile(source).ids(1).tolist() == [*range(3, 10)]
    data[12] ^= 255
    (tmp_path / "f").write_bytes(data)
    with open(tmp_path / "f", "rb") as source, pytest.raises(Exception):
        token_files.TokenFile(source).ids(0)


def test_packing_covers_every_id_once(docs, empty, tokenizer):
    rows = packing.pack(docs, tokenizer, 2, 256).collect()
    by_sequence, total = {}, 0
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
        total += r.length
    assert max(by_sequence.values()) <= 256
    assert total == sum(len(plain_ids(tokenizer, r.text, 2)) for r in docs.collect())
    padding = sum(256 - n for n in by_sequence.values() if n & (n - 1))
    assert padding < 0.05 * total
    assert packing.pack(empty, tokenizer, 2).isEmpty()


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(5)
    for _ in range(30):
        ends = np.concatenate([[0], np.cumsum(rng.integers(1, 9, 14))])
        extra = rng.integers(0, 5, 15)
        best = [0, *[10**9] * 14]
        for j in range(1, 15):
            best[j] = min(best[i] + 16 - (ends[j] - ends[i]) + extra[j] for i in range(j) if ends[j] - ends[i] <= 16)
        cuts = [0, *packing.choose_cuts(ends, extra, 16)]
        assert sum(16 - (ends[b] - ends[a]) + extra[b] for a, b in zip(cuts, cuts[1:])) == best[-1]


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate({k: k + 32 for k in range(65, 91)}))
    if not words:
        return 0
    grams = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, most):
    label = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= most and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    return label


def test_near_duplicates_equal_all_pairs(docs, empty):
    rows = docs.collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    label = components(prints, 4)
    least = {g: min((r.doc_id for r, h in zip(rows, label) if h == g and r.doc_id is not None), default=None) for g in label}
    want = sorted((str(r.doc_id), f"{p:016x}", str(least[g])) for r, p, g in zip(rows, prints, label))
    assert sorted(tuple(map(str, r)) for r in simhash.component_ids(docs).collect()) == want
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(label))
    assert simhash.component_ids(empty).isEmpty() and simhash.one_per_group(empty).isEmpty()


@pytest.mark.parametrize("crowd", [1, 150])
def test_no_link_within_four_bits_is_missed(spark, crowd, monkeypatch):
    """Crowds of close fingerprints take the paths for large and for busy groups."""
    monkeypatch.setattr(simhash, "HOMES_PER_TASK", 40)
    rng = random.Random(crowd)
    prints = set()
    for _ in range(300 // crowd):
        base = rng.getrandbits(64)
        for _ in range(crowd):
            prints |= {base, base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))}
    prints = sorted(prints)
    signed = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "bits LONG")
    at = {int(np.uint64(p).view(np.int64)): k for k, p in enumerate(prints)}
    links = [(at[r.a], at[r.b]) for r in simhash.close_links(signed, 4).collect()]
    assert all((prints[a] ^ prints[b]).bit_count() <= 4 for a, b in links)
    label = list(range(len(prints)))
    for a, b in links:
        label = [label[a] if x == label[b] else x for x in label]
    want = components(prints, 4)
    assert len(set(zip(label, want))) == len(set(label)) == len(set(want))


def test_pairs_at_home_with_a_busy_anchor_are_linked(spark, monkeypatch):
    """All share 30 bits and so one anchor; each has one close partner and no other neighbour."""
    monkeypatch.setattr(simhash, "HOMES_PER_TASK", 20)
    rng = random.Random(8)
    pairs = set()
    for _ in range(100):
        a = rng.getrandbits(34) << 30 | 0x2AF31C05
        b = a ^ sum(1 << k for k in (*rng.sample(range(30, 40), 2), rng.randrange(40, 50), rng.randrange(50, 60)))
        pairs.add(tuple(sorted(int(np.uint64(x).view(np.int64)) for x in (a, b))))
    prints = spark.createDataFrame([(x,) for pair in pairs for x in pair], "bits LONG")
    assert {tuple(sorted(link)) for link in simhash.close_links(prints, 4).collect()} == pairs


def test_contamination_equals_brute_force(spark, docs, empty):
    source = [r.text for r in docs.where("doc_id < 3").collect()]
    items = [(1, source[0][20:200]), (2, " ".join(source[1].split()[5:8])), (2, "x y"), (3, None), (4, ""), (None, source[2][:150])]
    items = spark.createDataFrame(items, "item_id LONG, text STRING")
    find = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")

    def words(text):
        return find.findall((text or "").translate({k: k + 32 for k in range(65, 91)}))

    want = []
    for doc in docs.collect():
        own, hit, found = words(doc.text), set(), set()
        for item in items.collect():
            w = words(item.text)
            for s in range(max(1, len(w) - 12) if w else 0):
                window = w[s : s + 13]
                for k in range(len(own) - len(window) + 1):
                    if own[k : k + len(window)] == window:
                        hit |= set(range(k, k + len(window)))
                        found |= {str(item.item_id)} - {"None"}
        want.append((str(doc.doc_id), len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)))
    rows = decontamination.contamination(docs, items).drop("text_key").collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows) == sorted(want)
    assert decontamination.without_contaminated(docs, items).count() == sum(not w[-1] for w in want)
    assert decontamination.contamination(empty, items).isEmpty()
    assert not decontamination.contamination(docs, items.limit(0)).where("contaminated").count()


def test_highest_products_equal_sorting(spark):
    rng = np.random.default_rng(1)
    vectors = [(k, [float(x) for x in rng.integers(-3, 4, 6) / 8]) for k in range(200)]
    odd = [(200, None), (210, [None] * 6), (220, [float("nan")] * 6), (230, [1.0, 2.0]), (None, [1.0] * 6)]
    table = spark.createDataFrame(vectors + odd, "vec_id LONG, embedding ARRAY<FLOAT>").repartition(3)
    m = np.floor(256 * np.array([v for _, v in vectors]))
    want = set()
    for q in range(0, 200, 10):
        scores = m @ m[q]
        best = [k for k in np.lexsort((np.arange(200), -scores)) if k != q][:5]
        want |= {(q, rank, int(k), int(scores[k])) for rank, k in enumerate(best, 1)}
    ids = F.col("vec_id") % 10 == 0
    assert set(map(tuple, search.highest_products(table, ids, 5).collect())) == want
    few = search.highest_products(table.where("vec_id < 3"), ids, 5)
    assert few.count() == 2
    assert search.highest_products(table.limit(0), ids, 5).isEmpty()


def test_languages_are_told_apart(spark, docs, empty):
    kinds = {"aa": "abcdefgh", "bb": "aeklmnop"}
    rows = [(k, sentences(k, 40, kinds[lang]), lang) for k in range(80) for lang in kinds]
    model = language.learn_languages(spark.createDataFrame(rows[:100], "doc_id LONG, text STRING, lang STRING"))
    test = spark.createDataFrame(rows[100:], "doc_id LONG, text STRING, truth STRING")
    found = language.identify(test, model).collect()
    assert [r.lang_pred for r in found] == [r[2] for r in rows[100:]] and all(0 <= r.score <= 1 for r in found)
    for row in language.identify(docs, model).collect():
        assert row.lang_pred in {"aa", "bb", "und"}
    unknown = language.identify(docs.where("text is null or text rlike '^[^a-z]*$'"), model)
    assert {r.lang_pred for r in unknown.collect()} == {"und"}
    half = " ".join([sentences(1, 200, "bcdfgh"), sentences(2, 200, "klmnop")])
    assert (language.mixtures(pa.array([half]), model) > 0.3).all()
    nothing = language.learn_languages(empty)
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}
    assert language.identify(empty, model).isEmpty()


def one_letter_model(words: str, fits: list[list[float]]) -> language.LanguageModel:
    """A model in which each of ``words`` has the given log-probability in each language.
    Words stand two spaces apart, as a gram of three letters reaches over one."""
    shares = np.full((1 << language.BITS, len(fits[0])), -9.0, dtype=np.float32)
    shares[language._word_grams(pa.array(["  ".join(words)]))[0]] = fits
    return language.LanguageModel(tuple(f"l{k}" for k in range(len(fits[0]))), shares)


def test_a_third_language_is_found_behind_two_that_are_alike():
    model = one_letter_model("ab", [[0, 0, -5], [-5, -5, 0]])
    shares = language.mixtures(pa.array(["  ".join("aaaaaaabbb" * 40)]), model)
    assert shares[0, 2] == pytest.approx(0.3, abs=0.05)


def test_texts_in_many_languages_are_kept(spark):
    model = one_letter_model("abcde", (9 * np.eye(5) - 9).tolist())
    table = spark.createDataFrame([(1, "  ".join("abcde" * 40)), (2, "12 %"), (3, None)], "doc_id LONG, text STRING")
    assert {r.doc_id for r in language.identify(table, model).where("lang_pred != 'und'").collect()} == {1}
    assert [r.doc_id for r in language.with_known_language(table, model).collect()] == [1]


def test_classifiers_learn_from_labels(spark, docs, empty):
    rng = random.Random(4)
    rows, labels = [], []
    for k in range(400):
        words = sentences(k, rng.randint(20, 200)).split()
        toxic, good = k % 5 == 0, k % 3 > 0
        if toxic:
            words[rng.randrange(len(words))] = words[0] = "vilefoul"
        rows.append((k, " ".join(words if good else [w + "%%" for w in words])))
        labels.append((k, int(toxic), int(good)))
    table = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    marks = spark.createDataFrame(labels + [(None, 1, 1), (1, None, None)], "doc_id LONG, toxic INT, quality INT")
    for learn, score, column, least in (
        (toxicity.learn_toxicity, toxicity.score_toxicity, 1, 0.3),
        (quality.learn_quality, quality.score_quality, 2, 0.7),
    ):
        model = learn(table, marks.where("doc_id < 300"))
        right = [(r.score >= least) == labels[r.doc_id][column] for r in score(table.where("doc_id >= 300"), model).collect()]
        assert np.mean(right) > 0.9
        assert all(0 <= r.score <= 1 for r in score(docs, model).collect()) and score(empty, model).isEmpty()
        assert score(docs, learn(docs, marks.limit(0))).count() == docs.count()


def test_backoff_scores_by_hand(spark, docs, empty):
    table = spark.createDataFrame([(1, "a b"), (2, "a b"), (3, "a c"), (4, None)], "doc_id LONG, text STRING")
    got = {r.doc_id: (r.n_words, r.mean_log_score) for r in scoring.backoff_scores(table).collect()}
    start = np.log(2 / 3)  # two other texts begin with a
    assert got[1] == got[2] == (2, pytest.approx((start + np.log(1 / 3)) / 2))
    assert got[3] == (2, pytest.approx((start + np.log(0.4 * 1 / 6)) / 2)) and got[4] == (0, None)
    assert scoring.backoff_scores(docs).count() == docs.count() and scoring.backoff_scores(empty).isEmpty()


def backoff_by_hand(texts):
    """Mean logarithm per word of each text, counted word by word."""
    pairs = [list(zip(["", *t.split()], t.split())) for t in texts]
    every = Counter(p for own in pairs for p in own)
    alone = Counter(w for own in pairs for _, w in own)
    total = alone.total()
    alone[""] = sum(map(bool, pairs))
    want = {}
    for k, own in enumerate(pairs):
        mine = Counter(own)
        others = [every[p] - mine[p] for p in own]
        logs = [np.log(n / alone[c] if n else 0.4 * alone[w] / total) for n, (c, w) in zip(others, own)]
        want[k] = pytest.approx(np.mean(logs)) if own else None
    return want


def test_scores_of_many_parts_and_buckets(spark):
    rng = random.Random(9)
    vocabulary = [f"w{k}" for k in range(3000)]
    texts = [" ".join(vocabulary[int(3000 * rng.random() ** 4)] for _ in range(rng.randint(0, 120))) for _ in range(500)]
    texts += ["same words in every copy"] * 300
    rows = [(f"d{k}", t, 1) for k, t in enumerate(texts)]
    table = spark.createDataFrame(rows + rows[-1:], "doc_id STRING, text STRING, part INT").coalesce(2)
    want = backoff_by_hand([*texts, texts[-1]])
    for frequent, part, bucket in ((50, 3000, 2000), (0, 1, 10_000), (4000, 500, 1000)):
        found = scoring.backoff_scores(table, frequent, part, bucket).collect()
        assert len(found) == len(rows) + 1
        assert {int(r.doc_id[1:]): r.mean_log_score for r in found} == {k: want[k] for k in range(len(rows))}


def test_every_word_keeps_its_own_count(spark):
    texts = ["a b a c", "a b d e", "f g a b", "h h i", "d e i b", "h i a"]
    want = backoff_by_hand(texts)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    for frequent in (0, 1, 3, 100):
        assert {r.doc_id: r.mean_log_score for r in scoring.backoff_scores(table, frequent).collect()} == want


def test_licences_come_from_the_file_or_the_nearest_folder(spark):
    mit, gpl = licenses.TEMPLATES["MIT"], licenses.TEMPLATES["GPL-3.0"]
    files = [
        ("LICENSE", mit), ("a.py", "x = 1"), ("lib/b.py", None), ("lib/deep/COPYING", gpl), ("lib/deep/er/c.py", ""),
        ("lib/d.py", f"words before\n{gpl}\nwords after"), (None, mit), ("a.py", "x = 1"),
    ]
    got = {r.path: (r.license, r.source) for r in licenses.scan_licenses(spark.createDataFrame(files, "path STRING, text STRING")).collect()}
    assert got["a.py"] == got["lib/b.py"] == ("MIT", "LICENSE")
    assert got["lib/deep/er/c.py"] == ("GPL-3.0", "lib/deep/COPYING") and got["lib/d.py"] == ("GPL-3.0", "lib/d.py")
    assert got[None] == (None, None)


def test_licences_are_known_by_titles_headers_and_reservations(spark):
    files = {
        "a": ("some words\nAll rights reserved.", "proprietary"),
        "b": ("MIT License\n\nCopyright (c) 2020 A. Nobody", "MIT"),
        "c": ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
              "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n#\nx = 1", "GPL-3.0"),
        "d": ("All rights reserved.\n// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.", "BSD-3-Clause"),
        "e": ("The rights of others\nare reserved for another day of work", None),
    }
    table = spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path STRING, text STRING")
    assert {r.path: r.license for r in licenses.scan_licenses(table).collect()} == {path: name for path, (_, name) in files.items()}


def test_every_stage_keeps_rows_whole(spark, docs, empty, scratch):
    spark.createDataFrame([(1, sentences(5, 30))], "item_id LONG, text STRING").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(1, 0)], "doc_id LONG, toxic INT").write.parquet(f"{scratch}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns, name
        assert kept.exceptAll(docs).isEmpty() and kept.count() > 0, name
        assert stage(spark, empty, scratch).isEmpty(), name
