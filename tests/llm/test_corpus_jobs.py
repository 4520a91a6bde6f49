"""Each corpus job against a brute-force version over small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from blotter.llm import exact_duplicates, licences, mixing, near_duplicates, packing, quality, repeated_bytes, sharding, vector_search
from blotter.llm.shared_passages import drop_shared_passages
from blotter.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, shard string, slot int, `row` string, `key` int"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    pick = random.Random(5)
    words = ["alpha", "beta", "gamma", "delta", "a", "b", "ünder", "The", "x1"]
    line = lambda n: " ".join(pick.choice(words) for _ in range(n))
    shared = line(40)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "a " * 60), (5, "a " * 35 + "end"), (6, shared), (7, shared.replace(" ", "  \n")), (8, "one")]
    rows += [(10 + i, f"{line(12)} {shared[i:150 + i]} {line(9)}") for i in range(12)]
    rows += [(40 + i, line(200)) for i in range(4)] + [(60, line(9_000)), (61, shared), (61, shared), (62, "one")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else "en", f"s{i % 3}", "old", 1, "r", 2) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_equal_texts(docs, no_docs, texts):
    groups = defaultdict(list)
    for i, t in texts:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = Counter((i, min(ids), len(ids)) for ids in groups.values() for i in ids)
    got = exact_duplicates.mark_equal_texts(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    assert sorted(r.doc_id for r in got if r.kept) == sorted(min(ids) for ids in groups.values())
    kept = exact_duplicates.drop_equal_texts(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_duplicates.mark_equal_texts(no_docs).count() == 0


def test_shards_are_exact_and_hold_every_row_once(docs, no_docs, texts):
    got = sharding.shuffle_into_shards(docs, 5, seed=3).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in texts)
    sizes = Counter(r["shard"] for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in got if r["shard"] == shard) == list(range(n))
    assert sharding.shuffle_into_shards(no_docs, 5).count() == 0


def test_drawn_counts_follow_the_hypergeometric_distribution(spark):
    drawn = sharding._drawn(F.lit(30), F.lit(100), F.lit(40), F.rand(1))
    got = np.array([r.x for r in spark.range(3_000).select(drawn.alias("x")).collect()])
    assert abs(got.mean() - 12) < 0.25 and abs(got.var() - 40 * 0.3 * 0.7 * 60 / 99) < 0.6


def test_packed_pieces_give_back_every_document(docs, no_docs, texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = docs.where("doc_id <> 61").unionByName(docs.limit(1).select(
        F.lit(99).cast("long").alias("doc_id"), F.lit("tab\t\tand  <|endoftext|>\n\n done").alias("text"), *docs.columns[2:]))
    got = packing.pack_documents(odd).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append((r.start, r.length, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in [x for x in texts if x[0] != 61] + [(99, "tab\t\tand  <|endoftext|>\n\n done")]:
        ids = [x for _, _, part in sorted(pieces[i]) for x in part]
        assert ids == plain.encode(t or "", add_special_tokens=False).ids + [0]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    assert packing.pack_documents(no_docs).count() == 0


def test_differencing_balances_windows():
    pick = random.Random(1)
    sizes = [pick.randint(20, 250) for _ in range(200)]
    groups = packing.balance(sizes, 1024)
    assert sorted(i for g in groups for i in g) == list(range(200))
    assert max(sum(sizes[i] for i in g) for g in groups) <= 1024
    assert len(groups) <= -(-sum(sizes) // 1024) + 2


def test_quality_on_held_out_labels(spark, tables_dir):
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    got = quality.quality_scores(spark, tables_dir).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in got]) > 0.95


def test_quality_of_odd_texts(docs, no_docs, spark, texts):
    labels = spark.createDataFrame([(6, 1), (6, 1), (7, 0), (7, 1), (8, None), (40, 1), (4, 0), (None, 1)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    scores = [r.score for r in quality.score_documents(docs, model).collect()]
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)
    assert quality.keep_good(docs, model, 0.0).count() == len(texts)
    assert quality.score_documents(no_docs, quality.train(no_docs, labels)).count() == 0


@pytest.mark.parametrize("width", [12, 100])
def test_repeated_bytes(docs, no_docs, texts, width):
    once = sorted(x for x in texts if x[0] != 61)
    seen, want = set(), {}
    for i, t in once:
        raw = (t or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - width + 1):
            part = raw[at:at + width]
            if part in seen:
                gone[at:at + width] = True
            seen.add(part)
        want[i] = (len(raw), int(gone.sum()), int((np.diff(np.append(0, gone.astype(int))) == 1).sum()), bytes(np.frombuffer(raw, np.uint8)[~gone]))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_bytes.drop_repeated_bytes(docs.where("doc_id <> 61"), width).collect()}
    assert got == want
    assert repeated_bytes.drop_repeated_bytes(no_docs, width).count() == 0


def test_repeated_bytes_of_crowded_anchors(docs, monkeypatch):
    plain = {tuple(r) for r in repeated_bytes.drop_repeated_bytes(docs, 30).collect()}
    monkeypatch.setattr(repeated_bytes, "CROWDED", 1)
    assert {tuple(r) for r in repeated_bytes.drop_repeated_bytes(docs, 30).collect()} == plain


def test_repeats_over_many_ranges(spark, monkeypatch):
    rng = random.Random(5)
    common = [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(60)]
    rows = []
    for i in range(120):  # one passage that nearly all texts share, each with other words around it or one changed in it
        words = [*(str(rng.random()) for _ in range(rng.randint(0, 4))), *common, str(i)]
        words[rng.randrange(len(words))] = str(rng.random())
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(repeated_bytes, "CROWDED", 1)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "13"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        by_words = {r.doc_id: r.kept for r in drop_shared_passages(docs, 8).collect()}
        by_bytes = {r.doc_id: bytes(r.kept) for r in repeated_bytes.drop_repeated_bytes(docs, 20).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    for units, width, got, within in (([(i, t.split()) for i, t in rows], 8, by_words, False), ([(i, t.encode()) for i, t in rows], 20, by_bytes, True)):
        seen: set = set()
        for i, text in units:
            parts = [tuple(text[at:at + width]) for at in range(len(text) - width + 1)]
            gone: set[int] = set()
            for at, part in enumerate(parts):
                if part in seen:
                    gone.update(range(at, at + width))
                if within:
                    seen.add(part)
            seen.update(parts)
            left = [u for at, u in enumerate(text) if at not in gone]
            assert got[i] == (bytes(left) if within else " ".join(left))


@pytest.mark.parametrize("width", [10, 50])
def test_shared_passages(docs, no_docs, texts, width):
    once = sorted(x for x in texts if x[0] != 61)
    seen, want = set(), {}
    for i, t in once:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        gone, own = [False] * len(words), set()
        for at in range(len(words) - width + 1):
            part = tuple(words[at:at + width])
            own.add(part)
            if part in seen:
                gone[at:at + width] = [True] * width
        seen |= own
        want[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in drop_shared_passages(docs.where("doc_id <> 61"), width).collect()}
    assert got == want
    assert drop_shared_passages(no_docs, width).count() == 0


def test_mixture_meets_budgets(spark):
    rows = spark.createDataFrame([(i, 10, "a" if i < 50 else "b", None if i % 50 < 10 else "x") for i in range(100)] + [(100, 0, "b", "x")],
                                 "doc_id long, tokens long, domain string, lang string")
    weights = {"domain": {"a": 3.0, "b": 1.0}}
    leaves = rows.groupBy("domain", "lang").agg(F.sum("tokens").cast("double").alias("tokens"))
    budgets = {(r["domain"], r.lang): r.budget for r in mixing.leaf_budgets(leaves, ["domain", "lang"], weights, 0.6, 1).collect()}
    # Of 600 tokens, a should give 450; its small leaf has only 100 of its half, so its sibling gives the rest.
    assert budgets == pytest.approx({("a", None): 100, ("a", "x"): 350, ("b", None): 75, ("b", "x"): 75})
    got = mixing.mix(rows, ["domain", "lang"], weights, 0.6, 1).collect()
    used = Counter()
    for r in got:
        used[r["domain"], r.lang] += r.tokens
    assert all(budgets[k] <= n < budgets[k] + 10 for k, n in used.items())
    twice = mixing.mix(rows, ["domain", "lang"], weights, 3.0, 2).where("tokens > 0")
    assert Counter(r.doc_id for r in twice.collect()) == {i: 2 for i in range(100)}
    assert mixing.mix(rows.limit(0), ["domain", "lang"]).count() == 0


def test_mixture_keeps_columns(docs):
    assert mixing.mix_documents(docs, token_share=1.0).columns == docs.columns


def test_mixture_keeps_rows_with_unclear_ids(unclear_ids):
    repeated = unclear_ids.unionByName(unclear_ids.where("doc_id = 9"))
    assert Counter(mixing.mix_documents(repeated, token_share=1.0).collect()) == Counter(repeated.collect())
    # One source of short texts gives half of its words, and goes over that by less than one text.
    words = sum(len(r.text.split()) for r in mixing.mix_documents(unclear_ids, token_share=0.5).collect())
    assert 1501 <= words < 1501 + 301


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    pick = np.random.default_rng(2)
    data = [(i, [float(x) for x in pick.integers(-3, 4, 4) / 2]) for i in range(400)] + [(400, None), (401, [1.0, None, 0.0, 0.0]), (402, [float("nan")] * 4)]
    data += data[:60] + [(k, [9.0] * 4) for k in range(0, 400, 40)]  # repeated rows, and ids with a second, larger vector
    vectors = vector_search.whole_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>"))
    got = vector_search.top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), 7).collect()
    ids, v = np.arange(400), np.floor(np.array([x for _, x in data[:400]]) * 64).astype(int)
    want = set()
    for q in range(0, 400, 20):
        scores = v @ v[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:7]
        want |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in got} == want
    assert vector_search.top_inner_products(vectors.limit(0), vectors.limit(0)).count() == 0


def _simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components(docs, no_docs, texts):
    prints = [(i, _simhash(t)) for i, t in texts]
    component = {i: i for i, _ in prints}
    for _ in prints:
        for i, a in prints:
            component[i] = min(component[j] for j, b in prints if (a ^ b).bit_count() <= 4)
    got = near_duplicates.simhash_components(docs).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{p:016x}", component[i]) for i, p in prints}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(component.values()))
    assert near_duplicates.simhash_components(no_docs).count() == 0


@pytest.fixture(scope="module")
def unclear_ids(spark):
    """Different texts without an id or with the same one, and near copies of two of them."""
    pick = random.Random(8)
    texts = [" ".join(f"w{pick.randrange(10_000)}" for _ in range(300)) for _ in range(8)]
    rows = [(None if n < 4 else 7, t) for n, t in enumerate(texts)] + [(9, f"{texts[0]} end"), (None, f"{texts[5]} end")]
    return spark.createDataFrame([(i, t, "en", "s", "old", 1, "r", 2) for i, t in rows], SCHEMA).repartition(3)


def test_near_copies_go_by_text_where_ids_are_unclear(unclear_ids):
    rows = [(r.doc_id, r.text) for r in unclear_ids.collect()]
    copied = [t.removesuffix(" end") for _, t in rows if t.endswith(" end")]
    assert all((_simhash(t) ^ _simhash(f"{t} end")).bit_count() <= 4 for t in copied)
    want = [(i, t) for i, t in rows if (i, t.endswith(" end")) != (None, True) and not (i is None and t in copied)]
    got = [(r.doc_id, r.text) for r in near_duplicates.drop_near_duplicates(unclear_ids).collect()]
    assert len(want) == 8 and Counter(got) == Counter(want)


@pytest.mark.parametrize("parts", [(2,), (3,), (4,), (5,), near_duplicates.PARTS])
def test_pairs_within_distance_are_all_found(spark, parts):
    pick = random.Random(4)
    prints = {pick.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        prints |= {p ^ sum(1 << b for b in pick.sample(range(64), n)) for n in (1, 3, 4, 5)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    got = near_duplicates.similar_pairs(spark.createDataFrame([(p,) for p in signed], "fp long"), parts=parts).collect()
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 4}
    assert {tuple(r) for r in got} == want


def _dice(a: str, b: str) -> float:
    pairs = [set(zip(w, w[1:])) for w in (re.findall(r"[^\W_]+", x.lower()) for x in (a, b))]
    return 2 * len(pairs[0] & pairs[1]) / max(1, len(pairs[0]) + len(pairs[1]))


def test_licence_notices(spark, no_docs):
    lines = ["Released under the MIT License.", "released under MIT License", "RELEASED under the  MIT-License!", "Licensed under CC BY-NC 4.0.",
             "under cc by 4.0", "MIT", "", "Nothing of the kind is said in this line.", "Licensed under the Apache License, Version 2.0"]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, None), (3, "")], "doc_id long, text string")
    got = {(r.place, r.licence): r.similarity for r in licences.find_licences(docs).collect() if r.kind == "line"}
    want = {}
    for place, line in enumerate(lines, 1):
        best = max(((_dice(line, text), -n, name) for n, (name, text) in enumerate(licences.TEMPLATES)))
        if best[0] >= licences.SIMILARITY:
            want[place, best[2]] = best[0]
    assert got == pytest.approx(want) and len(want) >= 5
    assert licences.find_licences(no_docs).count() == 0


def _passages(text: str) -> set[tuple[str, str]]:
    """Every part of ``text`` that is compared with licences, with its kind."""
    lines, blocks = text.split("\n"), re.split(r"\n[\W_]*\n", text)
    cut = lambda parts: [s for p in parts if len(c := re.split(r"(?<=[.!?])\s+", p)) > 1 for s in c]
    several = lambda parts: [p for p in parts if "\n" in p.strip(" ")]
    kinds = {"line": lines, "paragraph": several(blocks), "sentence": cut(lines) + several(cut(blocks)), "document": [text] if len(blocks) > 1 else []}
    return {(kind, p) for kind, parts in kinds.items() for p in parts}


def test_passages_of_every_kind_equal_brute_force(spark):
    pick, texts = random.Random(6), []
    words = [re.findall(r"\S+", text) for _, text in licences.TEMPLATES]
    for _ in range(120):
        parts = []
        for _ in range(pick.randint(1, 4)):  # licence texts with words lost or changed, between made-up sentences
            own = [w if pick.random() < 0.96 else "said" for w in pick.choice(words) if pick.random() < 0.97]
            parts += [" ".join(own), pick.choice(["It was late.", "Sa va.", "-- ", ""])]
        texts.append("".join(p + pick.choice([" ", "\n", "\n\n", ". ", "\n * \n"]) for p in parts))
    want = {(k, kind, p) for k, t in enumerate(texts) for kind, p in _passages(t) if max(_dice(p, x) for _, x in licences.TEMPLATES) >= 0.8 - 1e-12}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.kind, r.passage) for r in licences.find_licences(docs).collect()}
    assert got == want and {kind for _, kind, _ in got} == {"line", "paragraph", "sentence", "document"}


def test_licences_just_similar_enough(spark):
    lines = ["CC BY-NC 4.0", "CC BY-SA 4.0", "Foo Bar released under the MIT License."]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {(r.passage, r.licence, r.similarity) for r in licences.find_licences(docs).collect() if r.kind == "line"}
    assert got == {(line, name, 0.8) for line, name in zip(lines, ["CC-BY-NC-4.0", "CC-BY-SA-4.0", "MIT"])}


def test_licences_within_longer_texts(spark):
    whole = next(text for name, text in licences.TEMPLATES if name == "MIT" and "\n\n" in text)
    header = "/*\n * Copyright 2020 Foo Bar\n *\n" + "\n".join(f" * {line}" for line in whole.split("\n")) + "\n */\n\nint main() { return 0; }"
    texts = [" ".join(whole.split()), whole, header, "It was late. Released under the MIT License. They went home.",
             "It was late. Released under\nthe MIT License. They went home."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.kind, r.licence) for r in licences.find_licences(docs).collect()}
    assert got >= {(0, "line", "MIT"), (1, "document", "MIT"), (2, "paragraph", "MIT"), (2, "document", "MIT"), (3, "sentence", "MIT"),
                   (4, "sentence", "MIT")}


def test_pipeline_stages_keep_columns(spark, small_tables_dir):
    import corpus_pipeline
    from blotter.llm.common import stage

    docs = read_table(spark, small_tables_dir, "documents")
    columns, rows = docs.columns, docs.count()
    for name, function in corpus_pipeline.STAGES[:-1]:
        docs = stage(function(spark, docs, small_tables_dir), "pipeline-test")
        assert docs.columns == columns and 0 < docs.count() <= rows
        rows = docs.count()
    assert corpus_pipeline.run(spark, small_tables_dir).select("doc_id").distinct().count() == rows
