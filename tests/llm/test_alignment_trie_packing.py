"""Token alignment, the conversation trie and packing, each against a plain version on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from paddock.llm import alignment, hashing, packing, queries, trie

TOKENIZERS = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "a", "The cat sat.", "The cat sat.", "The cat sat on the mat!", "naïve café 漢字 👍🏽 x", "a" * 700 + "b" * 333, "=-" * 400,
         "tabs\tand\n\n  breaks ", "<|endoftext|> and <s> are text", "don't  DON'T 12,345.67", "​﻿odd\x00marks\x1cé", "ﬁne ½ ＡＢ", "word " * 3000]


def _documents(spark, folder, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, row string").write.parquet(f"{folder}/documents.parquet")
    return folder


def _plain_alignment(texts):
    """Groups by walking along both lists of tokens."""
    first = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    letters = {letter: byte for byte, letter in enumerate(hashing.byte_letters())}
    groups = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        found = []
        if text and b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            i = j = end_a = end_b = 0
            while i < len(a):
                group = ([], [])
                while not group[0] or end_a != end_b:
                    if end_a <= end_b:
                        group[0].append(a[i])
                        end_a, i = end_a + len(bytes_a[i]), i + 1
                    else:
                        group[1].append(b[j])
                        end_b, j = end_b + len(bytes_b[j]), j + 1
                found.append(group)
        groups.append(found)
    documents = Counter(pair for g in groups for pair in {(x, y) for a, b in g for x in a for y in b})
    highest = defaultdict(int)
    for (x, _), n in documents.items():
        highest[x] = max(highest[x], n)
    rows = []
    for g in groups:
        links = [(x, y) for a, b in g for x in a for y in b]
        shown = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        rows.append((sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(links), sum(documents[p] == highest[p[0]] for p in links),
                     sum(documents[p] for p in links), hashlib.sha256(shown.encode()).hexdigest() if g else ""))
    return rows


@pytest.mark.parametrize("broadcast_rows", [500_000, 20])
def test_alignment_equals_a_walk_along_both_lists(spark, scratch, monkeypatch, broadcast_rows):
    monkeypatch.setattr(alignment._frequent, "__defaults__", (broadcast_rows,))
    found = sorted(map(tuple, queries.token_alignment(spark, _documents(spark, scratch, TEXTS)).collect()))
    assert found == [(i, *row) for i, row in enumerate(_plain_alignment(TEXTS))]
    assert sum(row[1] > 0 for row in found) > 8


def test_packing_keeps_every_token_once_and_pads_nothing(spark, scratch):
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    tokenizer.encode_special_tokens = True
    found = defaultdict(list)
    rows = queries.packed_sequences(spark, _documents(spark, scratch, TEXTS)).collect()
    for row in sorted(rows, key=lambda r: r["start"]):
        found[row["doc_id"]].append(row)
    assert len({r["sequence_id"] for r in rows}) == len(rows) and set(found) == set(range(len(TEXTS)))
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END], "<u4")
        at = 0
        for row in found[i]:
            length = row["length"]
            assert row["start"] == at and row["doc_tokens"] == len(ids) and row["offset"] == 0
            assert length & (length - 1) == 0 and length <= packing.LONGEST
            assert row["ids_crc32"] == zlib.crc32(ids[at : at + length].tobytes())
            at += length
        assert at == len(ids)


def test_words_have_the_ids_of_whole_texts():
    with open(f"{TOKENIZERS}/word_bpe_49k.json", "rb") as file:
        model = file.read()
    words, tokenizer = packing.WordIds(model), Tokenizer.from_buffer(model)
    tokenizer.encode_special_tokens = True
    marks = ["'s", "'", "S", "é", "́", "1", "²", "!", "_", "<|endoftext|>", "İ", "Σ", "漢", "👍", "\x00", "\x1c", "\x7f", "Ab", " ", "\n", "\t", "\x0b", "\x85", "　"]
    chosen = random.Random(3)
    for _ in range(20_000):
        text = "".join(chosen.choices(marks, k=chosen.randint(0, 8)))
        assert words.of(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


def _plain_trie(conversations):
    """Every prefix of every conversation, counted by itself."""
    members, ends = defaultdict(set), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].add(conv)
        ends[turns].append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = {n for n in below if len(n) == len(node) + 1}
        leaves = [n for n in below if not any(m[: len(n)] == n and len(m) == len(n) + 1 for m in below)]
        saving = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves), saving,
                  hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard", [1_000_000, 25, 3])
def test_trie_equals_counting_every_prefix(spark, shard):
    # made-up turns; many conversations are the same, one third begins alike, one is long, two have no turn
    chosen = random.Random(5)
    roles, words = ["user", ""], ["", "hi", "hello there", "ok é"]
    talks = {c: tuple((chosen.choice(roles), chosen.choice(words)) for _ in range(chosen.randint(0, 4))) for c in range(60)}
    talks |= {c: (("user", "hi"), ("", "ok é"), ("user", "bye"))[: 1 + c % 3] for c in range(100, 140)} | {7: (("user", "more"),) * 50, 8: (), -3: ()}
    rows = [(c, i or None, role or None, text or None, "extra") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    chosen.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, path string")
    found = trie.nodes(turns, spark.createDataFrame([(c,) for c in talks], "conv_id bigint"), shard)
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == _plain_trie(talks) and len(rows) == len(set(rows))


def test_no_rows_give_no_rows(spark, scratch):
    folder = _documents(spark, scratch, [])
    assert queries.token_alignment(spark, folder).count() == queries.packed_sequences(spark, folder).count() == 0
    assert trie.nodes(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")).count() == 0
