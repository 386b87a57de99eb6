"""Tokenizer operators against the libraries that define their results."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from spendscope.llm import byte_pairs, token_alignment
from spendscope.llm.sparse_rows import SparseRows

DOCS = "doc_id long, text string, ids string, block int, n_a string"
# Bits that tokenizers treat in special ways, among them some broken on purpose.
BITS = [
    *("a", "aa", "aaaaaaa", "don't", "'s", "the", " of", " word", "1", "12", "²", "!", "...", "é", "ß", "日本語", "😀", "́"),
    *(" ", " ", "  ", "\n", "\t", "\r\n", "\xa0", "\x85", "\x1c", "　", "​"),
    *("<|endoftext|>", "<|end", "<s>", "</s>", "<0x0A>"),
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    pick = random.Random(5)
    made = ["".join(pick.choice(BITS) for _ in range(pick.randint(1, 50))) for _ in range(400)]
    odd = [None, "", " ", "  ", "\n", "▁ stands for a space", "x" * 50_000, "many words " * 20_000, "null \x00 byte"]
    return list(enumerate([*odd, *made, *made[:50]]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns beyond the text clash with names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in texts], DOCS).repartition(5)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(byte_pairs.default_vocabulary())


def test_encoding_and_decoding_match_the_library(docs, texts, library):
    library.encode_special_tokens = False
    expected = {}
    for i, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected[i] = (len(ids), sha256(",".join(map(str, ids))), sha256(decoded))
        assert decoded == (text or "")
    assert {r[0]: tuple(r[1:]) for r in byte_pairs.round_trip(docs).collect()} == expected


def test_ids_that_cut_a_character_decode_like_the_library(spark, library):
    whole = library.encode("日本 語😀", add_special_tokens=False).ids
    parts = [whole[i:j] for i in range(len(whole)) for j in range(i, len(whole))]
    rows = spark.createDataFrame([*enumerate(parts), (-1, None)], "doc_id long, ids array<int>")
    found = {r["doc_id"]: r["text"] for r in byte_pairs.decode_documents(rows).collect()}
    assert found == {i: library.decode(ids, skip_special_tokens=False) for i, ids in enumerate(parts)} | {-1: ""}


def aligned_by_hand(texts, library):
    """Walks along both token rows of each text and cuts where both end."""
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=token_alignment.default_pieces())
    alphabet = byte_pairs.byte_alphabet()
    token = {i: bytes(alphabet[c] for c in t) for t, i in library.get_vocab(False).items()}

    def piece(i: int) -> bytes:
        text = pieces.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if pieces.is_byte(i) else text.replace("▁", " ").encode()

    aligned, documents = {}, Counter()
    for i, text in texts:
        a = library.encode(f" {text or ''}", add_special_tokens=False).ids
        b = pieces.encode(text or "")
        a_bytes, b_bytes = [token[x] for x in a], [piece(x) for x in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            aligned[i] = None
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in a_bytes]).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
        groups, done_a, done_b = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            next_a, next_b = ends_a.index(end, done_a) + 1, ends_b.index(end, done_b) + 1
            groups.append((a[done_a:next_a], b[done_b:next_b]))
            done_a, done_b = next_a, next_b
        links = Counter((x, y) for xs, ys in groups for x in xs for y in ys)
        documents.update(links.keys())
        aligned[i] = (len(a), len(b), groups, links)
    return aligned, documents


def test_alignment_matches_a_walk_along_both_token_rows(docs, texts, library):
    aligned, documents = aligned_by_hand(texts, library)
    highest = Counter()
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    expected, written_groups = {}, {}
    for i, found in aligned.items():
        expected[i], written_groups[i] = (0, 0, 0, 0, 0, 0, ""), ""
        if found:
            n_a, n_b, groups, links = found
            best = sum(n for pair, n in links.items() if documents[pair] == highest[pair[0]])
            total = sum(n * documents[pair] for pair, n in links.items())
            text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
            expected[i], written_groups[i] = (n_a, n_b, len(groups), sum(links.values()), best, total, sha256(text)), text
    assert {r[0]: tuple(r[1:]) for r in token_alignment.align_tokens(docs).collect()} == expected
    assert dict(map(tuple, token_alignment.token_groups(docs).collect())) == written_groups
    assert {i for i, found in aligned.items() if not found} >= {0, 1, 5}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert byte_pairs.round_trip(none).count() == token_alignment.align_tokens(none).count() == 0


def test_texts_without_any_token_pair(spark):
    rows = token_alignment.align_tokens(spark.createDataFrame([(1, None), (None, ""), (1, None)], "doc_id long, text string"))
    assert sorted(map(tuple, rows.collect()), key=str) == [(1, 0, 0, 0, 0, 0, 0, "")] * 2 + [(None, 0, 0, 0, 0, 0, 0, "")]


def test_sparse_products_match_dense_ones():
    pick = np.random.default_rng(1)
    for height, inner, width in ((1, 1, 1), (7, 5, 9), (20, 30, 10), (4, 0, 3)):
        a, b = pick.integers(0, 3, (height, inner)), pick.integers(0, 3, (inner, width))
        left, right = (SparseRows.of(*np.nonzero(m), m[np.nonzero(m)], *m.shape) for m in (a, b))
        product = left.times(right)
        dense = np.zeros((height, width), dtype=np.int64)
        dense[product.rows(), product.columns] = product.values
        assert (dense == a @ b).all()
        assert (left.times_vector(np.arange(inner)) == a @ np.arange(inner)).all()
        assert (right.transposed().transposed().columns == right.columns).all()
