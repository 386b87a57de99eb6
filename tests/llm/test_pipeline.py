"""All stages of the corpus pipeline over a small made-up corpus with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string"
SPELLING = {"en": "the of and to in that is was for it with as his on be at by had".split(), "de": "der die und in den von zu das mit sich des auf für ist im dem".split()}


def prose(seed: int, lang: str, n: int = 120) -> str:
    pick = np.random.default_rng(seed)
    return " ".join(f"{a}{b}" for a, b in zip(pick.choice(SPELLING[lang], n), pick.choice(SPELLING[lang], n), strict=True))


def run(spark, tmp_path, labelled: bool) -> set[int]:
    rows = [(i, prose(i, lang := ("en", "de")[i % 2]), lang if labelled else None, f"s{i % 3}") for i in range(60)]
    near = rows[0][1].split()
    near[60] = "changed"
    rows += [(100, rows[0][1], "en", "s0"), (101, rows[1][1] + " \n", None, None), (102, " ".join(near), "en", "s1")]
    rows += [(200, None, "en", "s0"), (201, "", None, "s1"), (202, "12 34 !", "de", "s2"), (2, rows[2][1], "en", "s2")]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), "clashes") for r in rows], DOCS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    sequences = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(s["n_tokens"] == sum(s["piece_tokens"]) <= s["capacity"] for s in sequences)
    kept = [i for s in sequences for i in s["doc_ids"]]
    assert len(kept) == len(set(kept))
    return set(kept)


@pytest.mark.parametrize("labelled", [True, False])
def test_clean_documents_pass_and_copies_go(spark, tmp_path, labelled):
    kept = run(spark, tmp_path, labelled)
    assert kept <= {*range(60), 100, 101, 102}
    assert len(kept & {0, 100, 102}) <= 1 and len(kept & {1, 101}) <= 1
    assert len(kept) > 20
