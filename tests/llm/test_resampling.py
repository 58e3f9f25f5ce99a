"""Importance resampling against a direct calculation. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from airlens.llm.resampling import features_of, ranked_by_regular_samples, resample

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SCHEMA = "doc_id long, text string, rank string, score string, _range int"


def buckets(text: str | None) -> tuple[int, list[int]]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def direct(docs: list[tuple], target: list[str | None]) -> dict:
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(buckets(text)[1])
    for text in target:
        t.update(buckets(text)[1])
    s_all, t_all = s.total(), t.total()

    def gain(b: int) -> int:
        return math.floor(1000 * math.log((t[b] + 1) * (s_all + 10_000) / ((s[b] + 1) * (t_all + 10_000))))

    rows = []
    for doc, text in docs:
        n_words, found = buckets(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc, n_words, len(found), weight, score))
    long_enough = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(long_enough[: 25 * len(long_enough) // 100])}
    return {r[0]: (r[2], r[3], r[4], ranks.get(r[0])) for r in rows}


@pytest.mark.parametrize("piece", [1, 7, 1000])
def test_pieces_give_the_features_of_the_whole_text(piece):
    text = "One two-three  FOUR\n" * 40 + "long" * 50 + " é end"
    found = list(features_of(text, piece))
    n_words, want = buckets(text)
    assert sum(n for n, _ in found) == n_words
    assert Counter(b for _, part in found for b in part.tolist()) == Counter(want)


def test_scores_and_ranks_match_a_direct_calculation(spark):
    draw = random.Random(2)
    words = ["Éclair", "don't", "x-ray", "A1", "日本", "the", "THE", "of", "kraut", "\x7f", "9_9"]
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(0, 60)))) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "word " * 5000), (1003, "ß" * 300), (1004, docs[0][1])]
    target = ["the kraut of 日本 " * 9, None, "", "x-ray"]
    got = resample(
        spark.createDataFrame([(*d, "clash", "clash", 1) for d in docs], SCHEMA),
        spark.createDataFrame([(i, t, 0) for i, t in enumerate(target)], "item_id long, text string, bucket int"),
    )
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == direct(docs, target)


@pytest.mark.parametrize("rows", [0, 1, 5, 3000])
def test_ranks_are_exact_with_ties_nulls_and_one_frequent_score(spark, rows):
    draw = random.Random(rows)
    data = [(draw.choice([5, 5, 5, draw.randint(-50, 50)]), draw.choice([i, i, i, None]), i) for i in range(rows)]
    got = ranked_by_regular_samples(
        spark.createDataFrame(data, "score long, doc_id long, other int"), run_rows=300, least_runs=3
    ).collect()
    assert sorted(r["rank"] for r in got) == list(range(1, rows + 1))
    want = sorted((-s, k is None, k or 0) for s, k, _ in data)
    assert [(-r.score, r.doc_id is None, r.doc_id or 0) for r in sorted(got, key=lambda r: r["rank"])] == want
