"""Chunk-reusing encoding, token alignment and spelling variants against the plain way of doing each."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from riskweave.llm import alignment, chunk_tokens, spellings
from riskweave.llm.packing import read_byte_vocabulary
from riskweave.llm.tokens import vocabulary_path

CLASHING = "doc_id long, text string, ids string, groups string, word string"


def _docs(spark, texts: list[str | None]):
    """Rows with columns named as those that the operators add; the first row twice, and one without an id."""
    rows = [(i, x, "a", "b", "c") for i, x in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[0], "a", "b", "c")] if rows else [], CLASHING)


def _odd_texts() -> list[str]:
    """Made up for the test: texts that are hard to cut."""
    draw = random.Random(3)
    letters = "aA bé'e'r'reé́̀ \n\r.<|>1²ÀİΣσς漢字 \x1c\x85\xa0가ﬁ▁ Ｗ"
    names = ["<|endoftext|>", "<|", "endoftext", "|>", " ", "'", "re", "é", "<|EndOfText|>"]
    passage = "".join(draw.choices("abcdefg '", k=4000))
    return (
        ["".join(draw.choices(letters, k=n)) for n in [3, 30, 1500] * 40]
        + ["".join(draw.choices(names, k=300)) for _ in range(20)]
        + ["x" * 30_000, "漢字かな" * 3000, "don't " * 3000, "".join(draw.choices("abcdefgh", k=20_000))]
        + [passage + str(i) + passage for i in range(5)] + ["", " ", "a ", " a"]
    )


def test_chunk_tokens_equal_those_of_whole_texts(spark):
    path = vocabulary_path("word_bpe_49k.json")
    texts = [None, *_odd_texts()]
    library = Tokenizer.from_file(path)
    plain = [library.encode(x or "", add_special_tokens=False).ids for x in texts]
    encoded = chunk_tokens.encode_texts(_docs(spark, texts), path)
    rows = encoded.collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert np.frombuffer(row["ids"], "<u4").tolist() == plain[row["doc_id"] or 0]
    for row in chunk_tokens.decode_ids(encoded, path).collect():
        assert row["decoded"] == library.decode(plain[row["doc_id"] or 0], skip_special_tokens=False)


def test_chunks_are_encoded_once():
    with open(vocabulary_path("word_bpe_49k.json"), encoding="utf-8") as lines:
        encoder = chunk_tokens.ChunkEncoder(lines.read())
    draw = random.Random(5)
    shared = " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(4000))
    encoder.encode([shared])
    before = len(encoder.chunks)
    encoder.encode([f"another start {i} {shared}" for i in range(10)])
    assert before > 20
    assert len(encoder.chunks) - before <= 20  # a new first chunk for each


def _aligned(text: str | None, library: Tokenizer, pieces, names: dict[int, bytes], spelled: list) -> tuple | None:
    """``groups, links, n_a, n_b`` of one text, from the tokenizers' own results."""
    if not text:
        return None
    a, b = library.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)
    whole = f" {text}".encode()
    if b"".join(names[i] for i in a) != whole or b"".join(spelled[i] or b"" for i in b) != whole:
        return None
    groups, links, rest_a, rest_b = [], [], list(a), list(b)
    while rest_a:
        mine, other = [rest_a.pop(0)], [rest_b.pop(0)]
        n_a, n_b = len(names[mine[0]]), len(spelled[other[0]])
        while n_a != n_b:
            if n_a < n_b:
                mine.append(rest_a.pop(0))
                n_a += len(names[mine[-1]])
            else:
                other.append(rest_b.pop(0))
                n_b += len(spelled[other[-1]])
        groups.append(",".join(map(str, mine)) + "|" + ",".join(map(str, other)))
        links.append((mine[-1], other[-1]))
    return ";".join(groups), links, len(a), len(b)


def test_alignment_equals_plain_walk(spark):
    json_path, model_path = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")
    with open(model_path, "rb") as model:
        tokenizers = alignment.Tokenizers(read_byte_vocabulary(json_path), model.read())
    texts = [x for x in [None, *_odd_texts()] if len(x or "") < 5000]
    library = Tokenizer.from_file(json_path)
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.b)
    names, spelled = {i: x for x, i in tokenizers.a.items()}, alignment.read_pieces(tokenizers.b)
    plain = [_aligned(x, library, pieces, names, spelled) for x in texts]
    docs = _docs(spark, texts)
    counts: dict[tuple, int] = {}
    for x in [*plain, plain[0], plain[0]]:
        for link in x[1] if x else []:
            counts[link] = counts.get(link, 0) + 1
    most: dict[int, int] = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    rows = alignment.align_texts(docs, tokenizers).collect()
    assert len(rows) == len(texts) + 2
    assert any(plain) and None in plain[1:]
    for row in rows:
        groups, links, n_a, n_b = plain[row["doc_id"] or 0] or ("", [], 0, 0)
        assert (row["groups"], row["n_links"], row["n_a"], row["n_b"]) == (groups, len(links), n_a, n_b)
        assert row["count_sum"] == sum(counts[x] for x in links)
        assert row["n_best"] == sum(counts[x] == most[x[1]] for x in links)


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**60, 50_000))
    found = alignment.PerfectHash(keys).number(keys)
    assert np.array_equal(np.sort(found), np.arange(len(keys)))


def _one_letter_off(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [x for x in counts if _one_letter_off(w, x)] for w in counts}
    best = {w: min(x, key=lambda v: (-counts[v], v)) for w, x in near.items() if x}
    form = {w: x for w, x in best.items() if counts[x] >= 5 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {w: (w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("block", [100_000, 25])  # the second cuts the words of one ending into parts
def test_variants_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spellings, "_BLOCK", block)
    draw = random.Random(11)
    words = {"".join(draw.choices("abé", k=draw.choice([6, 7, 8, 9]))) for _ in range(400)} | {"a" * n for n in range(6, 40)}
    counts = {w: draw.choice([5, 6, 25, 30, 125, 625, 4000]) for w in sorted(words)}
    rows = spellings.variant_groups(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r["word"]: tuple(r) for r in rows} == _variants(counts)
    assert len(rows) == len(counts)


def test_word_counts(spark):
    texts = ["Straße STRASSE straße, straße", None, "", "ÉCOLE École écoles écoles-écoles×écoles", "abcdef" * 5000, "Straßen1Straße"]
    docs = _docs(spark, [*texts, *["straßen"] * 4])
    found = {r["word"]: r["n"] for r in spellings.count_words(docs).collect()}
    assert found == {"straße": 10, "straßen": 5}
    assert spellings.count_words(docs.limit(0)).collect() == []


def test_empty_tables(spark):
    none = _docs(spark, [])
    assert chunk_tokens.encode_texts(none, vocabulary_path("word_bpe_49k.json")).collect() == []
    assert spellings.spelling_variants(none).collect() == []
    with open(vocabulary_path("piece_bpe_32k.model"), "rb") as model:
        tokenizers = alignment.Tokenizers(read_byte_vocabulary(vocabulary_path("byte_bpe_50k.json")), model.read())
    assert alignment.align_texts(none, tokenizers).collect() == []


def test_letter_runs_stop_at_text_ends():
    runs = spellings.letter_runs(pa.array(["ab", "cd", None, "é", "ö d"]))
    assert [runs.data[a:b].tobytes().decode() for a, b in zip(runs.start, runs.end, strict=True)] == ["ab", "cd", "é", "ö", "d"]
