"""The corpus operators against brute force, exact round trips and odd rows.

All texts, credentials and pages here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airlens.llm import (
    byte_bpe,
    fingerprints,
    html_text,
    near_duplicates,
    neighbours,
    packing,
    repeats,
    secrets,
    sharding,
    toxicity,
)
from airlens.llm.common import tokenizer_file

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "te", "vo", "ze") for b in ("n", "rt", "sh", "lk", "", "nd", "p")]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, spans string, label int"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


def corpus() -> dict[int, str | None]:
    base, passage = prose(1, 300), prose(2, 40)
    near = base.split()
    near[150] = "changed"
    return {
        1: base, 2: base, 3: " ".join(near), 4: None, 5: "", 6: " \n\t ", 7: "one two", 8: "one two",
        9: prose(3, 60) + " " + passage + "\n" + prose(4, 60), 10: passage + " " + prose(5, 20),
        11: "same " * 60, 12: "same " * 30 + "end", 13: prose(6, 30_000), 14: "é́   日本語, don't 1234!!  ",
        15: prose(7, 12), 16: prose(7, 13), 17: prose(7, 13),
    }


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with nulls in every column and names that operators also use for results."""
    rows = [(k, t, None, None, None if t is None else len(t), "x", None) for k, t in corpus().items()]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_merge_replay_encodes_like_tiktoken_and_decodes(docs, empty):
    path = tokenizer_file(byte_bpe.RANKS_FILE)
    with open(path, "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect():
        text = corpus()[row["doc_id"]] or ""
        assert row["ids"] == own.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    assert byte_bpe.encode_texts(empty, path).count() == 0


def test_long_words_encode_like_tiktoken_in_time():
    with open(tokenizer_file(byte_bpe.RANKS_FILE), "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    long = ["a" * 80_000, "ab" * 40_000, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=80_000))]
    texts = long + ["".join(rng.choices(letters, k=rng.randrange(300))) for letters in ("ab", "aeinst", "-=*", "éaß ") * 200]
    encoder, start = byte_bpe.BlockEncoder(ranks), time.monotonic()
    coded = encoder.encode(texts)
    assert time.monotonic() - start < 10
    assert [np.frombuffer(c, "<u4").tolist() for c in coded] == [own.encode_ordinary(t) for t in texts]


def test_packing_places_all_pieces_without_gaps(docs, empty):
    tokenizer = Tokenizer.from_file(tokenizer_file(packing.TOKENIZER))
    rows = packing.pack_documents(docs, capacity=256).toPandas()
    for key, text in corpus().items():
        own = rows[rows.doc_id == key].sort_values("piece")
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert [i for part in own.ids for i in part] == ids
        assert own.length.sum() == len(ids) and (own.length.iloc[:-1] == 256).all()
        assert (own.start == own.length.cumsum() - own.length).all()
    rows = rows.sort_values(["sequence_id", "offset"])
    filled = rows.groupby("sequence_id").length
    assert (filled.sum() <= 256).all()
    assert (rows.offset == filled.cumsum() - rows.length).all()
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 256) + 1
    assert packing.pack_documents(empty).count() == 0


def test_repeated_and_unnamed_rows_keep_their_own_ids(spark):
    rows = [(1, "one two"), (1, "one two"), (1, "three"), (None, "four five six"), (None, None)]
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), capacity=4).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file(packing.TOKENIZER))
    want = []
    for key, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        want += [(str(key), ids[at : at + 4]) for at in range(0, len(ids), 4)]
    assert sorted((str(r["doc_id"]), r["ids"]) for r in packed) == sorted(want)
    assert len({(r["sequence_id"], r["offset"]) for r in packed}) == len(want)


def test_lower_bound_never_exceeds_the_best_packing():
    draw = np.random.default_rng(3)
    for _ in range(50):
        lengths = draw.integers(1, 101, 40)
        bins, _ = packing.best_fit_decreasing(lengths, 100)
        assert -(-lengths.sum() // 100) <= packing.bins_needed(lengths, 100) <= bins.max() + 1
    assert packing.bins_needed(np.array([60, 60, 60]), 100) == 3


def test_repeats_match_a_scan_of_all_windows(docs, empty):
    first: dict[tuple, int] = {}
    got = {r["doc_id"]: r["text"] for r in repeats.drop_repeats(docs).collect()}
    assert got.keys() == corpus().keys()
    for key, text in corpus().items():
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i : i + 13]), key) < key:
                gone[i : i + 13] = [True] * 13
        if any(gone):
            assert got[key].encode().split() == [w for w, g in zip(words, gone) if not g]
        else:
            assert got[key] == text
    assert repeats.drop_repeats(empty).count() == 0


@pytest.mark.parametrize("block_texts", [3, 1000])
def test_large_buckets_lose_no_link(spark, monkeypatch, block_texts):
    """Edited copies of one text, on either side of the bound, against all pairs compared in full."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block_texts)
    draw = np.random.default_rng(5)
    base, texts = [f"w{i}" for i in range(120)], []
    for i in range(60):
        words = list(base)
        for at in draw.choice(120, i % 9, replace=False):
            words[at] = f"edit{i}x{at}"
        texts.append(" ".join(words))
    bags = [Counter(zip(*(t.split()[i:] for i in range(5)))) for t in texts]
    first = list(range(60))
    for a in range(60):
        for b in range(a):
            if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
                old, new = sorted((first[a], first[b]), reverse=True)
                first = [new if f == old else f for f in first]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = near_duplicates.near_duplicate_classes(docs).collect()
    assert {r["doc_id"]: r["class_id"] for r in classes} == dict(enumerate(first))
    assert 1 < len(set(first)) < 60


def test_near_duplicate_classes(docs, empty):
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert classes[2] == classes[3] == classes[1] == 1
    assert classes[5] == classes[4] == 4 and classes[8] == 7
    assert classes[17] == classes[16] == 15  # eight of nine shingles in common
    assert classes[9] == 9 and classes[10] == 10 and classes[13] == 13
    kept = near_duplicates.drop_near_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(classes.values()))
    assert near_duplicates.drop_near_duplicates(empty).count() == 0


def test_bag_min_hash_estimates_weighted_jaccard():
    draw, misses = np.random.default_rng(5), []
    for _ in range(200):
        items = draw.integers(0, 2**62, 40).astype(np.uint64)
        one, two = draw.integers(1, 9, (2, 40)).astype(float)
        both = near_duplicates.bag_min_hash(np.tile(items, 2), np.r_[one, two], np.repeat([0, 1], 40), 100)
        misses.append((both[0] == both[1]).mean() - np.minimum(one, two).sum() / np.maximum(one, two).sum())
    assert abs(np.mean(misses)) < 0.015


def test_bucket_names_do_not_depend_on_what_is_signed_together():
    draw = np.random.default_rng(6)
    bags = [(draw.integers(0, 2**62, n).astype(np.uint64), draw.integers(1, 5, n)) for n in (1, 3, 700, 40, 2)]
    alone = np.concatenate([near_duplicates.bucket_names([bag]) for bag in bags])
    assert (near_duplicates.bucket_names(bags) == alone).all()


def test_fingerprints_estimate_generalised_jaccard(docs):
    prints = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprint_texts(docs).collect()}
    assert prints[1] == prints[2] and prints[4] == prints[5] and len(prints) == len(corpus())
    printer, misses = fingerprints.Fingerprinter(), []
    for seed in range(200):
        a, b = prose(seed, 80), prose(seed, 40) + " " + prose(-seed - 1, 40)
        a, b = (" ".join(f"{w}{seed}" for w in t.split()) for t in (a, b))  # words no other pair has
        one, two = Counter(a.split()), Counter(b.split())
        true = sum((one & two).values()) / sum((one | two).values())
        misses.append(fingerprints.likeness(printer.codes_of(a), printer.codes_of(b)) - true)
    assert abs(np.mean(misses)) < 0.02


def test_every_text_meets_the_next_one(docs):
    rows = fingerprints.beside_next(docs).collect()
    ranges: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r["range"], r["carried"], r["doc_id"])):
        ranges.setdefault(r["range"], []).append(r["doc_id"])
    following = {a: b for ids in ranges.values() for a, b in zip(ids, ids[1:])}
    ids = sorted(corpus())
    assert following == dict(zip(ids, ids[1:] + ids[:1]))


def test_shards_are_even_and_gapless(docs, spark):
    text = F.coalesce("text", F.lit(""))
    many = docs.crossJoin(spark.range(40)).select(
        (F.col("doc_id") * 100 + F.col("id")).alias("doc_id"), F.xxhash64(text).alias("key"), (F.length(text) + 1).alias("size")
    )
    rows = sharding.shard_by_bytes(many, 4, range_records=50).toPandas()
    assert len(rows) == 40 * len(corpus()) and rows.shard.nunique() == 4
    sizes = rows.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 2 * rows["size"].max() + 0.02 * sizes.mean()
    for _, own in rows.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))


def test_shards_hold_whole_documents(docs, empty, tmp_path):
    twice = docs.unionByName(docs.where("doc_id < 9")).withColumn("slot", F.lit("old"))
    rows = sharding.shard_documents(twice, 3, str(tmp_path / "shards")).collect()
    want = [*corpus().items(), *((k, t) for k, t in corpus().items() if k < 9)]
    assert sorted((r["doc_id"], str(r["text"])) for r in rows) == sorted((k, str(t)) for k, t in want)
    for shard in {r["shard"] for r in rows}:
        own = docs.sparkSession.read.parquet(str(tmp_path / "shards" / f"shard={shard}")).collect()
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert {(r["doc_id"], r["text"]) for r in own} == {(r["doc_id"], r["text"]) for r in rows if r["shard"] == shard}
    assert sharding.shard_documents(empty).count() == 0


def test_secrets_are_found_and_redacted(spark, empty):
    key, digest = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    texts = {
        1: f"id {key} and Password = 'hunter22'", 2: f"é {digest} token: abc", 3: None, 4: "thisisaverylongplainwordwithoutdigits",
        5: "use aB3dE5gH7jK9mN1pQ4sT6vW8 here", 6: "123e4567-e89b-12d3-a456-426614174000",
    }
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"] : s["end"]]) for s in r["spans"]] for r in secrets.find_secrets(frame).collect()}
    assert found[1] == [("access", key), ("assign", "Password = 'hunter22")]
    assert found[2] == [("hex", digest)]
    assert found[5] == [("entropy", "aB3dE5gH7jK9mN1pQ4sT6vW8")]
    assert found[3] == found[4] == found[6] == []
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(frame).collect()}
    assert clean[2] == "é [SECRET] token: abc" and clean[3] is None and clean[4] == texts[4]
    assert secrets.find_secrets(empty).count() == 0


def test_keys_beside_allowed_text_are_found():
    """The keys are made up for the test."""
    name, key = "123e4567-e89b-12d3-a456-426614174000", "aB3dE5gH7jK9mN1pQ4sT6vW8"
    found = lambda text, allow=None: [text[s:e] for _, s, e in secrets.scan_text(text, allow)]
    assert found(f"https://host.example/{name}/{key}") == [f"/{key}"]
    assert found(f"id={name}_{key}") == [f"_{key}"]
    assert found(f"{key}/{name}") == [f"{key}/"]
    assert found(f"build-7/{name}") == []
    sample = re.compile("sample-[A-Za-z0-9]{24}")
    assert found(f"sample-{key}/{key[::-1]}", sample) == [f"/{key[::-1]}"]
    assert found(f"sample-{key}", sample) == []


@pytest.mark.parametrize(
    "text",
    [
        "https://example.org/2023/05/how-to-grow-tomatoes-quickly-in-pots",
        "/home/user/projects/report-2023/final_version_02/summary-table-3.csv",
        "covid-19-vaccination-campaign-schedule",
        "ISBN-978-3-16-148410-0",
    ],
)
def test_ordinary_names_are_no_secrets(text):
    """The keys beside the names are made up for the test."""
    assert secrets.scan_text(text) == []
    for key in ("aB3dE5gH7jK9mN1pQ4sT6vW8", "wJ4lrXUtnF/K7MDqNG/bPxRf1CYz8Lp"):
        assert [f"{text}/{key}"[s:e] for _, s, e in secrets.scan_text(f"{text}/{key}")] == [f"/{key}"]


def test_entropy_runs_equal_the_entropy_of_every_window():
    rng = random.Random(3)
    for _ in range(50):
        text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=rng.randrange(60)))
        covered = set()
        for i in range(len(text) - secrets.WINDOW + 1):
            counts = Counter(text[i : i + secrets.WINDOW]).values()
            if -sum(n / secrets.WINDOW * np.log2(n / secrets.WINDOW) for n in counts) >= 3.77:
                covered.update(range(i, i + secrets.WINDOW))
        assert {i for s, e in secrets.high_entropy_runs(text, 3.77) for i in range(s, e)} == covered


def test_main_text_leaves_the_frame_of_a_page_out(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><header><h1>Site</h1></header>"
        "<nav><ul><li><a href='/'>Home</a></li></ul></nav><div class='cookie-notice'>We use cookies.</div>"
        "<div id='main'><h1>Title &amp; more</h1><p>First  <b>bold</b> sentence,<br>and more of it, at length.<p>Short."
        "<div class='ad'>Buy this, now!</div><p>Last paragraph, which is long enough, ends here.</p></div>"
        "<aside>Other news</aside><div class='comments'><p>A reader, writing a lot of text, says so.</p></div>"
        "<footer>&copy; nobody</footer></body></html>"
    )
    want = "Title & more\n\nFirst bold sentence, and more of it, at length.\n\nShort.\n\nLast paragraph, which is long enough, ends here."
    assert html_text.main_text(page) == want
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>cut off <b"), (None, "u", "plain")]
    got = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r["n_chars"] for r in got][:3] == [len(want), 0, 0] and got[4]["text"] == "plain"


ARTICLE = "<h1>Title</h1><p>A first sentence, long enough to count as text.</p><p>A second one, which also goes on, ends here.</p>"
ARTICLE_TEXT = "Title\n\nA first sentence, long enough to count as text.\n\nA second one, which also goes on, ends here."


@pytest.mark.parametrize(
    "wrapper", ["form", "div class='has-sidebar'", "div class='with-banner'", "div id='ad-free'", "span class='no-menu'"]
)
def test_wrappers_do_not_take_the_article_away(wrapper):
    extra = "<div class='comments'><p>" + "A reader, writing a lot, says so. " * 5 + "</p></div><form>Search, now!</form>"
    page = f"<body><div>Stray line</div><{wrapper}><div>{ARTICLE}</div>{extra}</{wrapper.split()[0]}></body>"
    text = html_text.main_text(page)
    assert ARTICLE_TEXT in text and "A reader" not in text and "Search" not in text


@pytest.mark.parametrize(
    ("name", "stays"),
    [(n, True) for n in ("notice-period", "market-share", "search-results-explained", "social-history")]
    + [(n, False) for n in ("ad", "ad-slot-300", "comment-list", "responses", "related-posts", "cookie-banner")],
)
def test_whole_names_mark_blocks(name, stays):
    around = "<p>A paragraph of the article, which is long. It goes on, and on.</p>"
    page = f'<article><h1>Title</h1>{around}<div class="{name}"><p>A block, named.</p></div>{around}</article>'
    assert ("A block, named." in html_text.main_text(page)) == stays


@pytest.mark.parametrize("page", ["<div>a word, " * 16_000, "<section>" * 16_000 + "</div>" * 16_000 + "word", "<p><b>a" * 16_000])
def test_deep_pages_are_read_in_time(page):
    start = time.monotonic()
    assert html_text.main_text(page)
    assert time.monotonic() - start < 10


def test_article_in_several_elements_is_whole():
    long, short = "<p>" + "A long part, with much to say. " * 20 + "</p>", "<p>The other part, which is shorter, ends here.</p>"
    for page in (
        f"<body><div><h1>Title</h1><div>{long}{short}</div></div></body>",
        f"<body><section><h1>Title</h1>{long}</section><section>{short}<ul><li>item</li></ul></section></body>",
        f"<body><article><h1>Title</h1>{long}</article><article>{short}</article></body>",
    ):
        text = html_text.main_text(page)
        assert text.startswith("Title\n\nA long part") and "The other part, which is shorter, ends here." in text
        assert ("item" in text) == ("item" in page)
    assert html_text.main_text("<div class='comments'>One text.</div><div class='related'>Two texts.</div>") == "One text.\n\nTwo texts."


def test_neighbours_reach_brute_force_recall(spark):
    draw = np.random.default_rng(9)
    own = np.r_[draw.standard_normal((1500, 24)), np.tile(draw.standard_normal(24), (30, 1))].round(3)
    rows = [(i, v.tolist(), None) for i, v in enumerate(own)]
    rows += [(5000, None, 1), (5020, [0.0] * 24, 1), (5040, [float("nan")] * 24, 1), (5060, [None] * 24, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    got = neighbours.nearest_by_inner_product(frame, F.col("vec_id") % 20 == 0, 10).toPandas()
    hits = total = 0
    for key, found in got.sort_values("rank").groupby("query_id"):
        scores = (own * own[key]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(len(own)), -scores)) if i != key][:10]
        hits, total = hits + len(set(order) & set(found.vec_id)), total + 10
    assert got.query_id.nunique() == 77 and hits / total >= 0.95
    few = neighbours.nearest_by_inner_product(frame.where("vec_id < 3 or vec_id >= 5000"), F.col("vec_id") == 0, 10)
    assert few.count() == 2
    assert neighbours.nearest_by_inner_product(frame.where("false"), F.lit(True)).count() == 0


def test_repeated_rows_are_one_neighbour(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 7)  # several blocks of queries and vectors in each cell
    own = np.random.default_rng(4).standard_normal((200, 8)).round(3)
    rows = [(i, own[i].tolist()) for i in [*range(200), 0, 0, 20, 33, 33]] + [(None, own[0].tolist())]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_by_inner_product(frame, F.col("vec_id") % 5 == 0).toPandas()
    assert len(got) == 40 * 20 and not got.duplicated(["query_id", "vec_id"]).any()
    assert got.vec_id.notna().all() and (got.groupby("query_id")["rank"].max() == 20).all()


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    toxic = scored.toxic == 1
    ranks = scored.score.rank()
    area = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area > 0.95 and scored.predicted[~toxic].mean() < 0.02


def test_label_model_recovers_planted_voters():
    """Twelve made-up voters of known accuracy, three copies of one, and labels of which a tenth is wrong."""
    rng = np.random.default_rng(7)
    hidden = rng.random(20_000) < 0.2
    in_class, outside = np.linspace(0.4, 0.9, 12), np.linspace(0.02, 0.2, 12)
    votes = rng.random((len(hidden), 12)) < np.where(hidden[:, None], in_class, outside)
    votes = np.hstack([votes, votes[:, :1], votes[:, :1]]).astype(float)
    labels = hidden ^ (rng.random(len(hidden)) < 0.1)
    model = toxicity.fit_label_model(votes, labels)
    assert np.abs(model.in_class[:12] - in_class).max() < 0.03
    assert np.abs(model.outside[:12] - outside).max() < 0.03
    assert ((model.posterior > 0.5) != hidden).mean() < 0.02 < (labels != hidden).mean()


def test_toxicity_without_labels(docs, empty, spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, none)
    assert toxicity.score_toxicity(docs, model).where("score < 0.5").count() == len(corpus())
    assert toxicity.drop_toxic(empty, model).columns == empty.columns
