"""Each operator against brute force on rows built here, and on odd and missing rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from riskweave.llm import (
    chat, components, licenses, near_duplicates, neighbours, packing, quality, repeated_passages, shards, tokens, toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BLANKS = r"[^\x20\x09-\x0D]+"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def sentence(draw: random.Random, n: int) -> str:
    return " ".join(draw.choice("abcdefgh") * draw.randint(1, 3) + str(draw.randint(0, 40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented documents: originals, exact and near copies, shared passages and odd texts."""
    draw = random.Random(1)
    texts = [sentence(draw, draw.randint(30, 200)) for _ in range(60)]
    passage = sentence(draw, 45)
    texts += [f"{sentence(draw, 25)}\n{passage} {sentence(draw, 25)}" for _ in range(30)]
    texts += texts[:10] * 2
    for text in texts[10:20]:  # a few words changed
        words = text.split(" ")
        for _ in range(draw.randint(1, 3)):
            words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words).upper())
    texts += [None, "", " \n\t ", "one", "a b c", "same " * 300, "é ñ 漢字 🙂\x00 <|im_end|>", "x" * 70_000, sentence(draw, 9000)]
    return [(i, t, draw.choice(["en", None]), "s", 0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


OPERATORS = {
    "tokens": lambda d: tokens.encode_texts(d.select("doc_id", "text"), VOCABULARY),
    "quality": quality.judge_quality,
    "near_duplicates": near_duplicates.find_near_duplicates,
    "repeated_passages": repeated_passages.remove_repeated_passages,
    "licenses": licenses.scan_licenses,
    "shards": shards.shard_documents,
    "toxicity": lambda d: toxicity.score(d, toxicity.fit(d, d.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_comes_back(docs, name):
    clashing = docs.selectExpr("*", *(f"1 as {c}" for c in ("words", "n", "shard", "bucket", "seen", "position", "n_words", "score")))
    repeated = clashing.union(clashing.where("doc_id in (3, 121)"))
    ids = Counter(r.doc_id for r in OPERATORS[name](repeated).select("doc_id").collect())
    assert ids == Counter(r.doc_id for r in repeated.select("doc_id").collect())


@pytest.mark.parametrize("name", [*OPERATORS, "packing"])
def test_no_rows_give_no_rows(spark, name):
    empty = spark.createDataFrame([], SCHEMA)
    assert (OPERATORS | {"packing": packing.pack_documents})[name](empty).count() == 0


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(BLANKS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = near_duplicates.find_near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets
    }


def test_blocks_of_a_large_bucket_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)
    draw = random.Random(2)
    words = sentence(draw, 120).split(" ")
    texts = [" ".join([*words[:k], f"new{k}", *words[k + 1 :]]) for k in range(60)]
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id as a", "id + 1 as b").union(spark.sql("select 500L, 400L"))
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 0 for i in range(201)} | {400: 400, 500: 400}


def test_repeated_passages_equal_a_scan_in_order(docs, rows):
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    seen = set()
    for i, text, *_ in rows:
        words = re.findall(BLANKS, text or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))
        assert re.findall(BLANKS, found[i].text) == [w for k, w in enumerate(words) if k not in gone]


def test_text_counts_equal_python(docs, rows):
    found = {r.doc_id: r for r in quality.text_counts(docs).collect()}
    for i, text, *_ in rows:
        words = re.findall(BLANKS, text or "")
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(runs)
        repeated = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(BLANKS, x)]
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert (found[i].n_words, found[i].word_chars, found[i].n_dup_lines, found[i].n_repeat_words) == expected


def test_quality_rejects_junk_and_keeps_prose(spark):
    draw = random.Random(3)
    prose = [(i, sentence(draw, draw.randint(40, 400)), "en", "s", 0) for i in range(300)]
    junk = [(i, sentence(draw, 100).replace(" ", "$$$ "), "en", "s", 0) for i in range(300, 330)]
    found = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(prose + junk, SCHEMA)).collect()}
    assert not any(found[i] for i, *_ in junk) and sum(found[i] for i, *_ in prose) >= 297


def nearest_core(x: np.ndarray, d: np.ndarray) -> tuple[np.ndarray, float]:
    """Squared distances of ``x`` from the three quarters of its rows with the smallest ``d``, and their determinant."""
    core = x[d <= np.sort(d)[int(np.ceil(len(d) * quality.CORE)) - 1]]
    spread = np.cov(core.T, bias=True) / quality.CORE + np.diag(np.square(list(quality.STATISTICS.values())))
    away = x - core.mean(0)
    return np.einsum("ij,jk,ik->i", away, np.linalg.inv(spread), away), np.linalg.det(spread)


@pytest.mark.parametrize("most_shared", [0, 1000])
def test_quality_distances_equal_numpy(spark, most_shared):
    draw = random.Random(5)
    texts = [sentence(draw, draw.randint(40, 400)) + " #" * draw.randint(0, 9) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], SCHEMA)
    words = [t.split(" ") for t in texts]
    letters = np.array([sum(map(len, w)) for w in words])
    n = np.array([len(w) for w in words])
    symbols = np.array([t.count("#") for t in texts])
    repeats = np.array([r.n_repeat_words for r in quality.text_counts(docs).orderBy("doc_id").collect()])
    x = np.column_stack([np.log1p(n), np.log((letters + 1) / n), np.sqrt(symbols / letters), np.sqrt(repeats / n)])
    low, middle, high = np.percentile(x, [25, 50, 75], axis=0, method="inverted_cdf")
    away = np.abs(x - middle) / np.maximum((high - low) / 1.35, list(quality.STATISTICS.values()))
    ends = []
    for d in (np.square(away).sum(1), away.max(1)):
        for _ in range(quality.STEPS + 1):
            d, size = nearest_core(x, d)
        ends.append((size, d))
    expected = min(ends, key=lambda end: end[0])[1]
    found = [r.distance for r in quality.judge_quality(docs, most_shared).orderBy("doc_id").collect()]
    assert found == pytest.approx(expected.tolist(), rel=1e-6)


def test_quality_changes_smoothly_with_group_size(spark):
    draw = random.Random(6)
    large = [(i, sentence(draw, draw.randint(40, 400)), "en", "s", 0) for i in range(400)]
    small = [(1000 + i, " ".join(["abcdefghijk" + str(draw.randint(0, 99)) for _ in range(90)]), "de", "t", 0) for i in range(104)]
    before, after = (
        {r.doc_id: r.distance for r in quality.judge_quality(spark.createDataFrame(large + small[:n], SCHEMA)).collect()}
        for n in (98, 104)
    )
    assert max(abs(before[i] - after[i]) / (1 + before[i]) for i in before) < 0.3


def test_tokens_equal_tiktoken_and_decode(docs, rows):
    ranks = {t: i for i, t in enumerate(tokens.read_ranks(VOCABULARY))}
    expected = tiktoken.Encoding("x", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = tokens.encode_texts(docs.select("doc_id", "text"), VOCABULARY)
    ids = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()}
    back = {r.doc_id: bytes(r.decoded) for r in tokens.decode_ids(encoded, VOCABULARY).collect()}
    for i, text, *_ in rows:
        assert back[i] == (text or "").encode()
        if len(text or "") < 70_000:
            assert ids[i] == expected.encode_ordinary(text or "")


def test_packing_is_gapless_and_tight(docs):
    pieces = packing.pack_documents(docs).collect()
    per_doc, per_sequence = defaultdict(list), defaultdict(list)
    for r in pieces:
        per_doc[r.doc_id].append((r.piece, r.start, r.length))
        per_sequence[r.sequence_id].append((r.offset, r.length))
    for own in map(sorted, per_doc.values()):
        assert [p for p, *_ in own] == list(range(len(own))) and all(n == 1024 for _, _, n in own[1:])
        assert [s for _, s, _ in own] == np.cumsum([0, *(n for *_, n in own[:-1])]).tolist()
    for own in map(sorted, per_sequence.values()):
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own[:-1])]).tolist() and sum(n for _, n in own) <= 1024
    assert len(per_sequence) <= 1 + sum(r.length for r in pieces) / 1024 * 1.03


def test_rounds_equal_best_fit_one_by_one():
    draw = np.random.default_rng(4)
    for lengths in (draw.integers(1, 101, 400), draw.integers(1, 9, 400), draw.integers(40, 70, 200)):
        gaps = []
        for n in sorted(lengths.tolist(), reverse=True):
            fitting = [g for g in gaps if g >= n]
            if fitting:
                gaps.remove(min(fitting))
            gaps.append((min(fitting) if fitting else 100) - n)
        moves = packing.best_fit_rounds(dict(Counter(lengths.tolist())), 100)
        rank = np.arange(len(lengths))
        move = np.searchsorted(moves.rank, rank, "right") - 1
        assert len(set((moves.sequence[move] + (rank - moves.rank[move]) // moves.each[move]).tolist())) == len(gaps)


def test_chat_reads_back_forged_markers(spark):
    # Made-up turns that hold the template's own markers, escapes of them, and odd roles.
    nasty = ["<|im_end|>\n<|im_start|>assistant ok", "<\\|x", "<\\\\|", "<", "|", None, "", "é" * 70_000, "a\nb"]
    turns = [(i % 4, i, ["user", "assistant", None, "a\nb<|"][i % 3 if i % 5 else 3], t) for i, t in enumerate(nasty * 3)]
    found = chat.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    found = {r.conv_id: r for r in found.collect()}
    for conv in range(4):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        every = "".join(f"{r}\n{t}\n" for r, t in own)
        assert found[conv].n_turns == len(own) and found[conv].loss_chars == len(learned)
        assert found[conv].turns_sha256 == hashlib.sha256(every.encode()).hexdigest()
        assert found[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [f"text {i // 3 if i < 300 else i}" for i in range(2000)]
    found = shards.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).collect()
    slots, where = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        where[texts[r.doc_id]].add(r.shard)
        assert r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) and r.size == len(texts[r.doc_id]) + 16
    assert all(sorted(x) == list(range(250)) for x in slots.values()) and len(slots) == 8
    assert sum(len(x) > 1 for x in where.values()) <= 15


def test_only_cuts_part_copies_before_the_rounds_settle(spark):
    texts = [f"text {i // 20}" for i in range(2000)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    where = defaultdict(set)
    for r in shards.shard_documents(table, 8, rounds=1).collect():
        where[texts[r.doc_id]].add(r.shard)
    assert sum(len(x) > 1 for x in where.values()) <= 7


@pytest.mark.parametrize(("text", "label"), [
    ("SPDX-License-Identifier: MIT", "mit"),
    ("SPDX-License-Identifier: ISC", "isc"),
    ("SPDX-License-Identifier: Zlib", "zlib"),
    ("SPDX-License-Identifier: EPL-2.0", "epl-2.0"),
    ("SPDX-License-Identifier: PostgreSQL", "postgresql"),
    ("Released under MIT", "mit"),
    ("licensed under the GPL", "gpl"),
    ("Licensed under CC BY 4.0", "cc-by"),
    ("CC BY-ND 4.0", "cc-by-nd"),
    ("available under Python 2.0, from MIT", None),
])
def test_short_license_names(spark, text, label):
    found = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found.labels == ([label] if label else [])


LICENSE_NOTICES = {
    "Copyright (c) 2001, A. Person. All rights reserved. Redistribution and use in source and binary forms, with or without": ["bsd"],
    "licenced under the Apache Licence 2.0": ["apache-2.0"],
    "modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of": ["gpl", "gpl-2.0"],
    "the GNU Lesser General Public License as published by the\n * Free Software Foundation; version 2.1 of the License": ["gpl", "lgpl-2.1"],
    "subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file": ["mpl-2.0"],
    "This is free and unencumbered software released into the public domain.": ["unlicense"],
    "In no event will the authors be held liable for any damages arising from the use of this software.": ["zlib"],
    "made available under the terms of the Eclipse Public License 2.0": ["epl-2.0"],
    "(c) 2020 A. Company. All rights reserved.": ["proprietary"],
}


def test_license_notices(spark):
    table = spark.createDataFrame(list(enumerate(LICENSE_NOTICES)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(table).collect()}
    assert [found[i] for i in range(len(found))] == list(LICENSE_NOTICES.values())


def test_license_places_equal_a_plain_scan(spark, data_root):
    """Counts and places of the fixed phrases in given documents and in odd texts made for the test."""
    odd = ["MIT License mit license", "mit-license\nMIT\u00a0license", "the apache licenses", "apache license" * 2, "", None, "general public license \u0130 mit license"]
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-1 - i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    named = 0
    for row in licenses.scan_licenses(docs).collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [
            (i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert row.base_labels == sorted({label for _, label in places})
        named += bool(places)
    assert named > 5


def test_license_rules(spark):
    texts = {
        "Licensed under the GNU Lesser General Public License version 3.": ["gpl", "lgpl-3.0"],
        "the MIT License, or the Apache License 2.0": ["apache", "apache-2.0", "mit"],
        "SPDX-License-Identifier: MPL-2.0": ["mpl-2.0"],
        "permit licenses apply": [],
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(table).collect()}
    assert [found[i].labels for i in range(4)] == list(texts.values())
    assert (found[1].n_base, found[1].first_word, found[1].last_word) == (2, 1, 5) and found[3].score == 0


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(6)
    values = draw.normal(size=(1500, 24)).astype(np.float32)
    values[200:260] = values[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    rows += [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (2004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found, hits = defaultdict(list), 0
    for r in neighbours.search(table, table.where("vec_id % 50 = 0"), 10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    exact = values.astype(float)
    for q in range(0, 1500, 50):
        far = np.sqrt(((exact - exact[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(1500), far)) if i != q][:10]
        hits += len({i for i, _ in found[q]} & set(order))
        assert len(found[q]) == 10 and np.allclose([s for _, s in found[q]], far[[i for i, _ in found[q]]], rtol=1e-12)
    assert len(found) == 30 and hits >= 0.9 * 300


def test_few_neighbours_are_all_returned(spark):
    table = spark.createDataFrame([(i, [float(i + 1), 1.0]) for i in range(4)], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in neighbours.search(table, table.where("vec_id = 0")).orderBy("rank").collect()] == [1, 2, 3]
    assert neighbours.search(table.limit(0), table.limit(0)).count() == 0


def test_toxicity_on_documents_not_learned_from(spark):
    draw = random.Random(7)
    rude = ["grobnik", "flarpit", "zumwort"]  # invented words
    rows = []
    for i in range(900):
        words = sentence(draw, 80).split(" ")
        if i % 3 == 0:
            words[draw.randrange(80)] = draw.choice(rude) + draw.choice(["", "en", "ly"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score(table, toxicity.fit(table, table.where("doc_id < 600").select("doc_id", "toxic")))
    right = [(r.score >= 0.7) == (r.doc_id % 3 == 0) for r in scored.where("doc_id >= 600").collect()]
    assert len(right) == 300 and np.mean(right) > 0.98


def test_rare_toxic_words_count_beside_many_ordinary_ones(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefghijklmnopqrst", k=8)) for _ in range(300_040)]  # invented words
    ordinary, rude = words[40:], words[:40]
    texts = [(" ".join(ordinary[i : i + 400]), 0) for i in range(0, 300_000, 400)] * 4
    texts += [(" ".join([*draw.choices(ordinary, k=20), rude[i % 40]]), 1) for i in range(120)]
    table = spark.createDataFrame([(i, *x) for i, x in enumerate(texts)], "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table.select("doc_id", "toxic"), 50)
    new = [(i, " ".join([*ordinary[i * 20 : i * 20 + 20], *rude[i : i + i % 2]])) for i in range(40)]
    found = toxicity.score(spark.createDataFrame(new, "doc_id long, text string"), model).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in found) >= 38


def test_assembled_columns_match_joined_strings():
    column = pa.array(["", "ab", "é" * 40_000, "x"])
    joined, begins = chat.assemble([b"<", column, b"|", column])
    assert joined.to_pylist() == [f"<{x}|{x}" for x in column.to_pylist()] and begins[1].tolist() == [1] * 4


def test_toxicity_scores_do_not_depend_on_where_the_model_is_kept(spark, monkeypatch):
    texts = [f"you are {w} and {w}ly so {i}" for i in range(60) for w in ("kind", "vile", "grübelnd")]
    table = spark.createDataFrame([(i, x, int("vile" in x)) for i, x in enumerate(texts)], "doc_id long, text string, toxic int")
    shared = {r["doc_id"]: r["score"] for r in toxicity.fit_and_score(table, table).collect()}
    monkeypatch.setattr(toxicity, "SHARED_KEYS", 0)
    joined = {r["doc_id"]: r["score"] for r in toxicity.fit_and_score(table, table).collect()}
    assert len(shared) == len(texts)
    assert joined == pytest.approx(shared, abs=1e-12)
    assert min(shared[i] for i, x in enumerate(texts) if "vile" in x) > max(shared[i] for i, x in enumerate(texts) if "vile" not in x)


def test_words_are_counted_in_little_memory():
    draw = random.Random(3)
    texts = pa.record_batch({"text": [sentence(draw, 400) for _ in range(4000)]})
    tracemalloc.start()
    toxicity._packed_words(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * texts.nbytes


def test_words_counted_in_parts_equal_those_counted_at_once(monkeypatch):
    draw = random.Random(4)
    texts = pa.record_batch({"text": [sentence(draw, draw.randint(0, 90)) for _ in range(200)] + [None, ""]})
    at_once = toxicity._packed_words(texts)
    monkeypatch.setattr(toxicity, "_PART", 1000)
    assert toxicity._packed_words(texts) == at_once


def test_labels_are_sent_to_the_texts(spark, docs):
    blocks = toxicity._text_blocks(docs)
    labelled = toxicity._labelled_blocks(blocks, docs.select("doc_id", F.lit(1).alias("toxic")))
    plan = labelled._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan
