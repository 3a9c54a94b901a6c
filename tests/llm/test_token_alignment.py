"""Aligned tokens against tokenizing whole texts and counting pairs one by one."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from climaspark.llm import token_alignment
from climaspark.llm.perfect_hash import PerfectHash
from climaspark.llm.queries import ALIGNED_TOKENIZERS, tokenizer_path

PATHS = [tokenizer_path(file=f) for f in ALIGNED_TOKENIZERS]
# Pieces that tokenizers treat in special ways, put together at random.
PIECES = [
    "a", "the", "ing", "ndon", "Straße", "é", "é", "½", "42", "'s", "'", "!", "..", "###", " ", " ", " ", "  ", "   ", "\n", "\n\n",
    "\t", "\r", "\x1c", "\x85", "　", "\xa0", "​", "中文", "日本", "😀", "👩‍🚀", "▁", "<|endoftext|>", "<0x41>", "</s>", "\0", "x" * 90,
]
DOCS = "doc_id bigint, text string, pair int, groups string"


def plain_groups(text):
    """Both tokenizers on the whole text, by the bytes at which tokens end."""
    first, second = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    alphabet = token_alignment.byte_alphabet()

    def groups(text):
        if not text:
            return []
        a = [(i, bytes(alphabet[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
            return []
        ends = [np.cumsum([len(t) for _, t in side]) for side in (a, b)]
        cuts = [0, *sorted(set(ends[0]) & set(ends[1]))]
        return [tuple([i for (i, _), end in zip(side, e) if start < end <= stop] for side, e in zip((a, b), ends)) for start, stop in zip(cuts, cuts[1:])]

    return groups(text)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    found = ["".join(rnd.choice(PIECES) for _ in range(rnd.randint(1, 14))) for _ in range(150)]
    return [*found, *found[:20], None, "", " ", "\n", "a ", "the river  and\nthe stone. " * 40]


@pytest.fixture(scope="module")
def want(texts):
    groups = [plain_groups(t) for t in texts]
    linked = [Counter((a, b) for first, second in g for a in first for b in second) for g in groups]
    documents = Counter(pair for pairs in linked for pair in pairs)
    highest = Counter()
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    return [
        (
            number, ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g),
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(pairs.values()),
            sum(n for p, n in pairs.items() if documents[p] == highest[p[0]]), sum(n * documents[p] for p, n in pairs.items()),
        )
        for number, (g, pairs) in enumerate(zip(groups, linked))
    ]


@pytest.mark.parametrize("max_pairs", [1 << 22, 100])
def test_whole_texts(spark, texts, want, max_pairs):
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], DOCS).repartition(3)
    found = token_alignment.align(docs, *PATHS, max_pairs=max_pairs)
    columns = ["doc_id", "groups", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    assert sorted(map(tuple, found.select(columns).collect())) == want


def test_long_texts_come_in_parts(texts, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHARACTERS_AT_ONCE", 20)
    monkeypatch.setattr(token_alignment, "KNOWN_PARTS", 50)
    known = token_alignment.KnownParts(token_alignment.aligner(*PATHS), token_alignment.pairs_by_part)
    found = [[] for _ in texts]
    for row, parts in known.of(texts):
        found[row] += parts
    for text, parts in zip(texts, found):
        groups = plain_groups(text)
        assert (None in parts) == bool(text and not groups)
        if groups:
            want = {a * token_alignment.SECOND + b for first, second in groups for a in first for b in second}
            assert {pair for pairs in parts for pair in pairs} == want


def test_no_documents(spark):
    assert token_alignment.align(spark.createDataFrame([], DOCS), *PATHS).count() == 0


def test_perfect_hash():
    rnd = np.random.default_rng(4)
    for size in (0, 1, 2, 63, 20_000):
        keys = np.unique(rnd.integers(0, 1 << 50, size))
        assert sorted(PerfectHash(keys)(keys)) == list(range(len(keys)))
    others = PerfectHash(keys)(rnd.integers(1 << 51, 1 << 52, 1000))
    assert ((others >= -1) & (others < len(keys))).all()
