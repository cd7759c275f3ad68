"""Corpus operators against brute-force versions and round trips on small rows made up for the tests."""

from __future__ import annotations

import io
import itertools
import random
import re
import zlib

import pytest
import tiktoken
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lapsewise.llm import (
    bpe, chat_trees, components, decontamination, jobs, pii, quality_rules, recompression_dedup, sharding, simhash,
    suffix_dedup, warc,
)

WORDS = "the of and river stone walked over quietly while nobody in town remembered its name or colour".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Null, empty, short, long, copied and partly copied texts."""
    a, b = prose(1, 300), prose(2, 200)
    return {
        1: a, 2: a, 3: b[:500] + " " + a[700:1300], 4: None, 5: "", 6: " \n\t ", 7: "x", 8: a.replace("river", "RIVER"),
        9: "ab" * 400, 10: "ab" * 300, 11: b, 12: prose(3, 5000), 13: "é🙂 ü\r\n" * 60, 14: "é🙂 ü\r\n" * 50, 15: "w " * 90,
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, i * 2, "s") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, spans int, `n.words` string").repartition(4)


def _without_repeats(texts, units_of, length):
    seen, kept = set(), {}
    for i in sorted(texts):
        units = units_of(texts[i] or "")
        windows = [tuple(units[k : k + length]) for k in range(len(units) - length + 1)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(length)}
        kept[i] = [u for k, u in enumerate(units) if k not in gone]
        seen.update(windows)
    return kept


def test_repeated_strings_match_brute_force(docs, texts):
    got = {r.doc_id: bytes(r.kept) for r in suffix_dedup.cut_repeated_strings(docs).collect()}
    assert got == {i: bytes(k) for i, k in _without_repeats(texts, lambda t: t.encode(), 50).items()}


def test_repeated_passages_match_brute_force(docs, texts):
    got = {r.doc_id: bytes(r.kept).decode() for r in recompression_dedup.cut_repeated_passages(docs).collect()}
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    assert got == {i: " ".join(k) for i, k in _without_repeats(texts, split, 13).items()}


def test_texts_that_share_an_id_are_cut_apart(spark):
    words = [f"w{i}" for i in range(40)]
    a, b, c = " ".join(words[:20]), " ".join(words[20:]), "short"
    rows = spark.createDataFrame([(1, a), (1, b), (1, a), (2, f"{c} {b}"), (None, a), (3, c)], "doc_id int, text string")
    got = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in recompression_dedup.cut_repeated_passages(rows).collect())
    assert got == sorted([(1, a), (1, b), (1, ""), (2, c), (0, a), (3, c)])
    sizes = [(r.doc_id or 0, r.n_removed > 0) for r in suffix_dedup.cut_repeated_strings(rows).collect()]
    assert sorted(sizes) == [(0, False), (1, False), (1, False), (1, True), (2, True), (3, False)]


def test_longest_previous_factor_matches_brute_force():
    import numpy as np

    rng = np.random.default_rng(4)
    for _ in range(50):
        docs, shared = rng.integers(0, 5, 30), rng.integers(0, 9, 30)
        got = suffix_dedup.longest_previous(docs, shared)
        for i in range(30):
            before = [min(shared[j + 1 : i + 1]) for j in range(i) if docs[j] < docs[i]]
            after = [min(shared[i + 1 : j + 1]) for j in range(i + 1, 30) if docs[j] < docs[i]]
            assert got[i] == max([0, *before, *after])


def test_fingerprints_and_groups(docs, texts):
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    for i, t in texts.items():
        words = re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode().split()
        hashes = [xxh64_intdigest(b" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[i].fingerprint % (1 << 64) == bits
    assert got[2].component_id == got[8].component_id == 1
    assert got[6].component_id == 4
    left = {r.doc_id for r in simhash.one_per_group(docs.union(docs)).collect()}
    assert {1, 4} <= left and not {2, 5, 6, 8} & left
    assert simhash.one_per_group(docs.union(docs)).count() == len(left)


def test_unrelated_texts_that_share_an_id_both_stay(spark):
    a, b, c = prose(21, 80), prose(22, 80), prose(23, 80)
    rows = [(1, a), (2, b), (2, c), (2, c), (3, c), (4, a), (4, prose(24, 80))]
    left = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, left.collect())) == sorted([(1, a), (2, b), (2, c), (4, prose(24, 80))])


def test_close_pairs_find_every_pair(spark):
    rng = random.Random(9)
    seeds = [rng.getrandbits(63) for _ in range(20)]
    values = {s ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for s in seeds for _ in range(6)} | set(seeds)
    frame = spark.createDataFrame([(v,) for v in values], "v long")
    got = {(r.a, r.b) for r in simhash.close_pairs(frame, "v", 2).collect()}
    assert got == {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2}


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(50, 51), (51, 52), (52, 50), (60, 60), (None, 3)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 41)}, **{i: 50 for i in (50, 51, 52)}}


def test_token_ids_equal_the_reference_encoder(docs, texts):
    ranks = bpe.read_ranks(jobs.ranks_path())
    whole = tiktoken.Encoding("whole", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    # Chunks far shorter than the texts, and overlaps shorter than some pre-tokens.
    found = bpe.decode(bpe.encode(docs, ranks, chunk=70, overlap=12), ranks).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        assert bytes(row.token_ids) == b"".join(i.to_bytes(4, "little") for i in whole.encode_ordinary(text))
        assert bytes(row.decoded).decode() == text


def test_passages_with_replaced_words_are_found(spark):
    item = prose(7, 30).split()
    changed = [w if k % 6 else "other" for k, w in enumerate(item)]
    far = [w if k % 2 else "other" for k, w in enumerate(item)]
    rows = [(1, prose(8, 80)), (2, "A, " + ", ".join(changed).upper()), (3, " ".join(far)), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(0, " ".join(item)), (1, None), (2, "the of")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_overlaps(docs, bench).collect()] == [(2, 0)]
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()} == {1, 3, 4, 5}


def test_every_pair_of_replaced_words_leaves_a_seed():
    for gone in ((a, b) for a in range(13) for b in range(a)):
        assert any(
            all(start + k not in gone for k, c in enumerate(mask) if c == "1")
            for mask in decontamination.MASKS for start in range(13 - len(mask) + 1)
        )


def test_every_allowed_replacement_in_a_short_item_is_found(spark):
    items, docs, expected = [], [], set()
    for n in range(1, 13):
        item = [f"w{n}x{k}" for k in range(n)]
        items.append((n, " ".join(item)))
        for count in range(n // 5 + 2):
            for gone in itertools.combinations(range(n), count):
                if count <= n // 5:
                    expected.add((len(docs), n, n - count, n))
                docs.append((len(docs), " ".join(["before", *("other" if k in gone else w for k, w in enumerate(item)), "after"])))
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_overlaps(*tables).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert decontamination.drop_contaminated(*tables).count() == len(docs) - len({e[0] for e in expected})


def test_overlaps_match_a_search_of_every_window(spark):
    rng = random.Random(12)
    few = lambda n: [rng.choice("abcdef") + str(rng.randrange(3)) for _ in range(n)]
    items = [few(n) for n in (3, 6, 9, 12, 13, 20, 40, 40)]
    docs = [few(rng.randrange(60)) for _ in range(200)]
    for doc in docs[::2]:
        item = rng.choice(items)
        piece = [w if rng.random() < 0.85 else "other" for w in item[rng.randrange(3):]]
        doc[len(doc) // 2:len(doc) // 2] = piece
    docs += [docs[0], []]

    def best(doc: list[str], item: list[str]) -> int:
        size = min(len(item), 13)
        doc = [""] * size + doc + [""] * size  # an item may reach beyond the text
        return max((sum(a == b for a, b in zip(doc[i:i + size], item[j:j + size]))
                    for i in range(len(doc) - size + 1) for j in range(len(item) - size + 1)), default=0)

    expected = set()
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            size, most = min(len(item), 13), best(doc, item)
            if most >= (0.8 * size if len(item) >= 5 else size):
                expected.add((d % 201, i, most, size))
    # The ids of the last rows repeat those of others with other texts.
    rows = [(d % 201, " ".join(doc)) for d, doc in enumerate(docs)]
    tables = (spark.createDataFrame(rows, "doc_id long, text string"),
              spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string"))
    assert len(expected) > 50
    assert {tuple(r) for r in decontamination.find_overlaps(*tables).collect()} == expected


def test_items_of_few_words_match_as_whole_phrases(spark):
    docs = spark.createDataFrame([(1, "So: Blue whale, sings."), (2, "blue sings whale"), (3, "又说：今天天气很好。"), (4, "whale")], "doc_id long, text string")
    bench = spark.createDataFrame([(0, "blue whale sings"), (1, "今天天气很好"), (2, "?!")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_overlaps(docs, bench).collect()} == {(1, 0), (3, 1)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()} == {2, 4}


def test_personal_data_spans_and_redaction(spark):
    # Made-up addresses, numbers and keys.
    text = "ask jo.doe@mail.example.org or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.255 not 10.0.0.256"
    assert [text[s:e] for _, s, e in pii.certain_spans(text)] == [
        "jo.doe@mail.example.org", "+1 (555) 010-9999", "4111 1111 1111 1111", "10.0.0.255",
    ]
    rng = random.Random(3)
    key = lambda: "AKIA" + "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZ234567") for _ in range(16))
    rows = [(i, f"{prose(i, 20)} {key()} on 2021-03-{i % 28 + 1:02d} v1.{i}.{i % 7}.12 {i + 10**9}") for i in range(300)]
    docs = spark.createDataFrame([*rows, (-1, None)], "doc_id long, text string")
    chooser = pii.train_chooser(docs)
    cleaned = {r.doc_id: r.text for r in pii.redact(docs, chooser).collect()}
    assert cleaned[-1] is None
    assert sum("[SECRET]" in (t or "") for t in cleaned.values()) >= 290
    assert sum("2021-03-" in (t or "") for t in cleaned.values()) >= 290


def test_secrets_given_to_marker_words_are_redacted(spark):
    # Made-up addresses, numbers and secrets.
    rng = random.Random(5)
    secret = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    card = lambda i: f"{4 * 10**15 + i * 7919}"
    forms = ('token = "{}"', "TOKEN = '{}'", '"api_key": "{}"', "password: {}")

    def frame(ids: range):
        rows = [(i, f"{prose(i, 20)} a{i}@mail.example.org {card(i)} {forms[i % 4].format(secret())} on 2021-03-{i % 28 + 1:02d}")
                for i in ids]
        return spark.createDataFrame(rows, "doc_id long, text string")

    held_out = frame(range(1000, 1100))
    for chooser in (pii.train_chooser(frame(range(300))), pii.train_chooser(frame(range(0)))):
        cleaned = [r.text for r in pii.redact(held_out, chooser).collect()]
        assert not [t for t in cleaned if re.search("[0-9a-f]{40}", t)]
        assert all("[SECRET]" in t and "2021-03-" in t for t in cleaned)


def test_every_document_is_trained_on(spark, monkeypatch):
    texts = [f"release v1.{i}.{i % 7}.12 of 2021-03-{i % 28 + 1:02d}" for i in range(25_000)]
    stored, store = [], pii.written
    monkeypatch.setattr(pii, "written", lambda df, label: stored.append(store(df, label)) or stored[-1])
    pii.train_chooser(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert stored[0].count() == sum(len(list(pii.known_proposals(t))) for t in texts)


def test_unclear_numbers_are_not_called_harmless():
    # Made-up numbers.
    nature = lambda text: pii.known_nature(text, 0, len(text))
    assert [nature(t) for t in ("2021-03-04", "v1.20.3.12", "4111111111111112")] == [0, 0, 0]
    assert [nature(t) for t in ("555-010-9999", "1234567890")] == [None, None]
    # Parts of a certain phone number say nothing about numbers of their own.
    assert [(s, e) for s, e, _ in pii.known_proposals("+1 (555) 010-9999")] == [(0, 17)]


def test_rules_separate_labelled_texts(spark):
    rows = [(i, prose(i, 60) if i % 3 else " ".join(f"{w}###" for w in prose(i, 60).split())) for i in range(240)]
    docs = spark.createDataFrame([*rows, (-1, None), (-2, "")], "doc_id long, text string").withColumn("measures", F.lit(1))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 240, 2)] + [(1, None)], "doc_id long, quality int")
    kept = quality_rules.keep_good_texts(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {-1, -2, *(i for i in range(240) if i % 3)}
    assert quality_rules.keep_good_texts(docs, labels.where("quality = 1")).count() == 242


def test_archives_read_back_from_any_split(spark):
    pages = [(1, "http://a/ü?q=1 2", "same"), (2, None, "same"), (3, "b", None), (4, "c", ""), (5, "d", prose(5, 4000))]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifest = warc.write_archives(frame)
    for split in (64, 1 << 20):
        rows = {int(r.record_id): r for r in warc.read_archives(spark, manifest, split).collect()}
        assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
            1: ("revisit", "2"), 2: ("response", None), 3: ("revisit", "4"), 4: ("response", None), 5: ("response", None),
        }
        assert bytes(rows[5].payload).decode() == pages[4][2] and rows[1].payload_bytes == 4


def test_pages_without_an_id_are_stored_in_full(spark):
    pages = spark.createDataFrame([(None, None, "<p>same"), (None, "u", "<p>same"), (7, "u", "<p>same"), (8, "u", None)], "page_id long, url string, html string")
    rows = warc.read_archives(spark, warc.write_archives(pages)).collect()
    assert sorted((r.record_id or "", r.record_type, bytes(r.payload)) for r in rows) == [
        ("", "response", b"<p>same"), ("", "response", b"<p>same"), ("7", "response", b"<p>same"), ("8", "response", b"")
    ]


def test_bytes_that_look_like_a_record_are_skipped():
    fake = warc.MAGIC + b"junk"
    packer = zlib.compressobj(0, zlib.DEFLATED, 31)
    stored = packer.compress(b"WARC/1.1\r\nWARC-Type: response\r\n\r\n" + fake * 3) + packer.flush()
    data = stored + warc.record(2, "u", b"x")
    file = io.BufferedReader(io.BytesIO(data))
    assert [at for at, _ in warc.records_between(file, len(data), 0, len(data))] == [0, len(stored)]
    assert [at for at, _ in warc.records_between(file, len(data), 1, len(data))] == [len(stored)]


def test_shards_are_even_and_rebalancing_moves_little(spark):
    sizes = {s: 1000 + s % 13 for s in range(sharding.SLOTS)}
    first = sharding.balanced_map(sizes, 10)
    grown = sharding.rebalanced_map(first, sizes, 11)
    held = [sum(sizes[s] for s, shard in grown.items() if shard == k) for k in range(11)]
    assert max(held) - min(held) <= 1100
    assert sum(first[s] != grown[s] for s in first) < sharding.SLOTS / 10
    assert all(grown[s] == 10 for s in first if first[s] != grown[s])


def test_best_branch_of_a_reply_tree(spark):
    rows = [
        (1, 1, None, "user", "hi <b> \\l", 0.0), (1, 2, 1, "assistant", "</turn>\n", 0.2), (1, 3, 1, "assistant", "yes", 0.9),
        (1, 4, 3, "user", None, 0.1), (1, 5, 4, "assistant", "\\\\g>", 0.9), (2, 1, 1, None, "alone", None), (2, 7, 99, "user", "lost", None),
    ]
    frame = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    chats = chat_trees.format_trees(frame, best=5).withColumns({
        "said": chat_trees.read_turns(F.col("formatted")),
        "learned": chat_trees.read_learned(F.col("formatted"), F.col("loss_spans")),
    })
    got = {(r.tree, r.rank): ([tuple(t) for t in r.said], r.learned) for r in chats.collect()}
    assert got == {
        (1, 1): ([("user", "hi <b> \\l"), ("assistant", "yes"), ("user", ""), ("assistant", "\\\\g>")], "yes\\\\g>"),
        (1, 2): ([("user", "hi <b> \\l"), ("assistant", "</turn>\n")], "</turn>\n"),
        (2, 1): ([("", "alone")], ""), (2, 2): ([("user", "lost")], ""),
    }
    ring = spark.createDataFrame([(1, 1, 2, "user", "a", 0.0), (1, 2, 1, "user", "b", 0.0)], frame.schema)
    with pytest.raises(ValueError, match="ring"):
        chat_trees.format_trees(ring).collect()


def test_empty_tables_give_empty_results(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int")
    ranks = {bytes([i]): i for i in range(256)}
    bench = spark.createDataFrame([], "item_id long, text string")
    for result in (
        suffix_dedup.cut_repeated_strings(none), recompression_dedup.cut_repeated_passages(none), simhash.one_per_group(none),
        bpe.encode(none, ranks), decontamination.find_overlaps(none, bench), pii.redact(none, pii.train_chooser(none)),
        quality_rules.keep_good_texts(none, labels),
    ):
        assert result.count() == 0
