"""Fill-in-middle, shared conversation openings, text likelihoods and secrets in long texts.

All texts, chat turns and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import conversation_trie, fill_in_middle, secret_scan, text_likelihood
from tidemark.session import checkpoint_root

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [None, "", " ", "\n\n", "one", " one  two\n", "a<P>b", "<S", "x" * 5_000, "é 日本 \U0001f600 ü y", "many words " * 40_000]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, a null id, and columns named like results."""
    checkpoint_root(spark)
    chance = random.Random(4)
    texts = TEXTS + [" ".join(chance.choices(["Rain", "sun,", "wind", "snow\t", "fog"], k=chance.randint(1, 60))) for _ in range(150)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(20, texts[20], "x", 1), (None, "no id here", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, score int").repartition(3)


def test_fill_in_middle_equals_a_walk_over_the_units(docs):
    out = fill_in_middle.fill_in_middle(docs)
    rows = out.withColumn("restored", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == docs.count() and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = r.text or ""
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        digest = hashlib.sha256(f"42:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        one, other, chosen, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
        assert r.n == len(units) and r.restored == text
        if not text or re.search("<[PSM]>", text) or chosen % 100 >= 50:
            assert (r.form, r.output, r.prefix_chars, r.middle_chars) == ("plain", text, None, None)
            continue
        a, b = sorted((one % (len(units) + 1), other % (len(units) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
        expected = f"<S>{suffix}<P>{prefix}<M>{middle}" if order % 100 < 80 else f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert (r.output, r.prefix_chars, r.middle_chars) == (expected, len(prefix), len(middle))
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def trie_of(talks):
    """All nodes of conversations given as lists of turns, from comparing every opening."""
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(list)
    for talk in sorted(talks):
        for depth in range(len(talks[talk]) + 1):
            members[tuple(talks[talk][:depth])].append(talk)
        ends[tuple(talks[talk])].append(talk)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    parents = Counter(node[:-1] for node in members if node)
    return {
        (own[0], len(node)): (
            members[node[:-1]][0] if node else None, len(own), parents[node], sum(not parents[n] for n in below[node]),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below[node] if n),
            hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
        )
        for node, own in members.items()
    }


@pytest.mark.parametrize("segment", [10_000, 3])
def test_trie_equals_all_openings(spark, monkeypatch, segment):
    """Copies, talks that are the opening of others, one long talk and talks without turns; also with tiny segments."""
    monkeypatch.setattr(conversation_trie, "SEGMENT", segment)
    chance, talks = random.Random(9), {}
    for talk in range(70):
        base = talks[chance.randrange(talk)] if talk and chance.random() < 0.7 else []
        kept = base[: chance.randint(0, len(base))]
        talks[talk] = kept + [(chance.choice(["user", ""]), chance.choice(["hi", "é", "", "so"])) for _ in range(chance.randint(0, 3))]
    talks[80] = [("user", str(i)) for i in range(60)]
    rows = [(talk, 10 * i, role or None, text or None, "x") for talk, turns in talks.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody", "x")], "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(talk,) for talk in talks], "conv_id long")
    found = conversation_trie.conversation_trie(turns.repartition(4), ids).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == trie_of(talks)
    assert len(found) == len(trie_of(talks))


def test_trie_of_nothing(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie.conversation_trie(turns).count() == 0


@pytest.mark.parametrize("common", [500_000, 10])
def test_base_scores_equal_counting(spark, docs, monkeypatch, common):
    """Also with hardly any word at hand, so that nearly all counts come from the join."""
    monkeypatch.setattr(text_likelihood, "MOST_COMMON", common)
    held_out = F.col("doc_id") % 5 == 0
    rows = text_likelihood.likelihoods(docs, held_out, PIECES).collect()
    words = defaultdict(list)
    for r in docs.collect():
        words[r.doc_id].append([*(r.text or "").encode().lower().split(), None])
    counts = Counter(w for i, texts in words.items() for text in texts for w in text if i is None or i % 5)
    total = sum(counts.values())
    assert len(rows) == docs.count()
    for r in rows:
        own = words[r.doc_id][0]
        score = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert r.base_score == pytest.approx(score, rel=1e-9)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.score < 0 and r.held_out == (r.doc_id is not None and r.doc_id % 5 == 0)
    assert text_likelihood.likelihoods(docs.limit(0), held_out, PIECES).count() == 0


def test_known_words_are_likelier_than_their_letters_in_disorder(spark):
    texts = ["the rain fell on the house", "eht niar lelf no hte shoue"] + ["the rain fell on the old house again"] * 50
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in text_likelihood.likelihoods(table, F.col("doc_id") < 2, PIECES).collect()}
    assert scores[0] > scores[1] + 5


def test_lattice_sums_over_all_ways_to_cut_a_word():
    pieces = ["▁", "▁a", "a", "b", "ab", "▁ab", *(f"<0x{b:02X}>" for b in range(256))]
    logs = np.log([0.01 * (i + 1) for i in range(6)] + [0.001] * 256)
    lattice = text_likelihood.Lattice(pieces, logs)
    p = {piece: math.exp(log) for piece, log in zip(pieces, logs)}
    both = p["▁"] * p["a"] * p["b"] + p["▁a"] * p["b"] + p["▁"] * p["ab"] + p["▁ab"]
    found = lattice.score(["ab", "b", "é", "ab" * 300])
    assert found[:3].tolist() == pytest.approx([math.log(both), math.log(p["▁"] * p["b"]), math.log(p["▁"] * 1e-6)])
    assert -math.inf < found[3] < found[0]


FORMS = [
    ("assign", re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]


def test_formed_secrets_equal_a_plain_search(spark):
    chance = random.Random(6)
    parts = ["password", "Token", "API_KEY", "apikey", '"', "'", " ", ":", "=", "AKIA", "ABCDEFGH1234", "0af9" * 5, "é", "\n", "secret", "a.b-c"]
    texts = ["".join(chance.choices(parts, k=40)) for _ in range(400)]
    table = spark.createDataFrame(list(enumerate([*texts, None, ""])), "doc_id long, text string")
    formed = F.filter("_secret_spans", lambda s: s["kind"] != "entropy")
    found = dict(secret_scan.with_secrets(table).select("doc_id", secret_scan.listed(formed)).collect())
    for i, text in enumerate([*texts, "", ""]):
        spans = [(m.start(), rank, m.end(), kind) for rank, (kind, form, group, n) in enumerate(FORMS) for m in form.finditer(text) if len(m[group]) >= n]
        assert found[i] == ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))


def test_long_strings_neither_crash_nor_take_long(spark):
    chance = random.Random(7)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    texts = ["a." * 500_000, "x@" + "ab.c1." * 160_000 + "de", "a-1-" * 250_000, "/usr/" + "a1/" * 300_000, "".join(chance.choices(letters, k=300_000))]
    table = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    left = {r.doc_id: r.n_chars for r in secret_scan.redact(table).select("doc_id", "n_chars").collect()}
    assert left[4] == len("[secret]") and left[0] == 1_000_000
