"""Token alignment against a token-by-token walk, on texts made up for the test."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import token_alignment

TEXTS = ["Hello  world, this is\na test", None, "", " ", "word \n  two\t three", "naïve café – 漢字 😀 done", "a▁b keeps no bytes",
         "<|endoftext|> </s> <0x41> plain", "aaaa" * 3000, "the same words the same words", "the same words the same words",
         "x\x1c y  z", "'tis isn't 'S 12345 --- end "]


def walk(aligner, text):
    """Tokens, links and groups of a text, one token after the other."""
    if not text:
        return None
    a = aligner.a.encode(" " + text, add_special_tokens=False).ids
    b = aligner.b.encode(text)
    whole = (" " + text).encode()
    if b"".join(aligner.a_bytes[k] for k in a) != whole or b"".join(aligner.b_bytes[k] for k in b) != whole:
        return None
    links, groups, i, j, end_a, end_b = [], [([], [])], 0, 0, len(aligner.a_bytes[a[0]]), len(aligner.b_bytes[b[0]])
    while i < len(a):
        links.append((a[i], b[j]))
        step_a, step_b = end_a <= end_b, end_b <= end_a
        if step_a:
            groups[-1][0].append(str(a[i]))
            i += 1
            end_a += len(aligner.a_bytes[a[i]]) if i < len(a) else 0
        if step_b:
            groups[-1][1].append(str(b[j]))
            j += 1
            end_b += len(aligner.b_bytes[b[j]]) if j < len(b) else 0
        if step_a and step_b:
            groups.append(([], []))
    return len(a), len(b), links, ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups[:-1])


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT, 20, 0])
def test_sums_and_groups(spark, files, frequent):
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        aligner = token_alignment.Aligner(a.read(), b.read())
    walked = [walk(aligner, text) for text in TEXTS]
    held = Counter(link for found in walked if found for link in set(found[2]))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    want = {k: (0, 0, 0, 0, 0, 0, "") if not found else (
        found[0], found[1], found[3].count(";") + 1, len(found[2]), sum(held[x] == most[x[0]] for x in found[2]),
        sum(held[x] for x in found[2]), found[3]) for k, found in enumerate(walked)}
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(TEXTS)], "doc_id long, text string, n_a string")
    got = token_alignment.align_documents(docs, *files, frequent=frequent)
    assert got.columns == ["doc_id", *token_alignment.SUMS, "groups"]
    assert {row[0]: tuple(row[1:]) for row in got.collect()} == want
    assert sum(row[0] > 0 for row in want.values()) == 10


def test_texts_are_encoded_once(spark, files):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(text):
        read.add(1)
        return text

    docs = spark.createDataFrame([(k, text) for k, text in enumerate(TEXTS)], "doc_id long, text string")
    assert len(token_alignment.align_documents(docs.withColumn("text", seen("text")), *files).collect()) == len(TEXTS)
    assert read.value == len(TEXTS)


def test_no_documents(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_documents(docs, *files).count() == 0


@pytest.mark.parametrize("steps", [1, 2, 3, 7, 1000])
def test_pieces_of_a_merge_fit_together(steps):
    rng = np.random.default_rng(3)
    for _ in range(50):
        total = int(rng.integers(1, 60))
        a, b = (np.append(np.flatnonzero(rng.random(total - 1) < share) + 1, total) for share in rng.random(2))
        link_a, link_b, cut_a, cut_b = token_alignment.merge_ends(a, b, steps)
        owner = lambda ends: np.searchsorted(ends, np.arange(total), side="right")
        assert sorted(zip(link_a.tolist(), link_b.tolist())) == sorted(set(zip(owner(a).tolist(), owner(b).tolist())))
        common = np.intersect1d(a, b)
        assert a[cut_a - 1].tolist() == common.tolist() == b[cut_b - 1].tolist()
