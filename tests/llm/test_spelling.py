"""Spelling variants against all pairs of a small vocabulary."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from lapsewise.llm import spelling


def one_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def vocabulary(seed: int, size: int, letters: str, longest: int) -> Counter:
    rng = random.Random(seed)
    return Counter({"".join(rng.choices(letters, k=rng.randint(5, longest))): rng.randint(1, 40) for _ in range(size)})


def expected(counts: Counter) -> dict:
    words = {w: n for w, n in counts.items() if n >= 3}
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


def grouped(spark, counts: Counter):
    table = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, times int")
    rows = spelling.group_variants(table.select("word", F.explode(F.sequence(F.lit(1), "times")))).collect()
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_variants_equal_all_pairs(spark):
    counts = vocabulary(1, 700, "abé", 8)
    got, want = grouped(spark, counts), expected(counts)
    assert got == want
    assert any(root != form for form, root, *_ in want.values() if form)


def test_hot_beginnings_and_endings_fill_several_blocks(spark):
    counts = Counter({f"un{w}er": n for w, n in vocabulary(2, 300, "abc", 6).items()})
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    pairs = {(r.word, r.near) for r in spelling.near_words(words, block_rows=50).collect()}
    assert pairs == {(a, b) for a in counts for b in counts if one_apart(a, b)}


def test_index_finds_every_single_error():
    words = ["grande", "grands", "grade", "grannde", "ärande", "grand", "rgande", "aaaaa", "aaaaaa"]
    ranks = spelling.SuffixRanks(words)
    back = spelling.SuffixRanks([w[::-1] for w in words])
    asked = [*words, "gran§de"]
    found = set(zip(*ranks.one_error(asked))) | set(zip(*back.one_error([w[::-1] for w in asked])))
    assert found == {(i, j) for i, a in enumerate(asked) for j, b in enumerate(words) if one_apart(a, b)}


def test_runs_of_letters(spark):
    texts = [("Ünder-WAY naïve2x ÉTİ ",), (None,), ("",)]
    table = spark.createDataFrame(texts, "text string").select(spelling.letter_runs(F.col("text")).alias("runs"))
    assert [r.runs for r in table.collect()] == [["Ünder", "way", "naïve", "x", "Ét"], [], []]
    assert spelling.group_variants(table.select(F.explode("runs").alias("word")).where("false")).collect() == []
