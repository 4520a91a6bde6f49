"""Vector links, phrases and repeated runs against brute force. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blotter.llm import linked_vectors, phrases, repeated_runs

VECTORS = "vec_id long, label int, embedding array<float>, links int, part string"
TEXTS = "doc_id long, text string, lang string, n long, runs int, phrase string"


def close_groups(rows: list[tuple[int, int | None, list | None]], min_cosine: float) -> list[tuple]:
    """(vec_id, n_links, component_id, kept) by comparing all pairs."""
    ok = [v is not None and label is not None and None not in v and bool(np.isfinite(v).all()) and any(v) for _, label, v in rows]
    unit = [np.array(v, float) / np.linalg.norm(v) if good else None for (_, _, v), good in zip(rows, ok)]
    linked = defaultdict(list)
    for i in range(len(rows)):
        for j in range(len(rows)):
            if i != j and ok[i] and ok[j] and rows[i][1] == rows[j][1] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= min_cosine:
                linked[i].append(j)
    out = []
    for i, (vec_id, _, _) in enumerate(rows):
        seen, waiting = {i}, [i]
        while waiting:
            new = set(linked[waiting.pop()]) - seen
            seen |= new
            waiting += new
        lowest = min(rows[k][0] for k in seen)
        out.append((vec_id, len(linked[i]), lowest, vec_id == lowest))
    return sorted(out)


@pytest.fixture(scope="module")
def vectors() -> list[tuple[int, int | None, list | None]]:
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    rows = [(k, int(rng.integers(0, 2)), (centres[rng.integers(0, 6)] + rng.normal(size=8) * rng.choice([0.01, 0.06, 0.2])).astype(np.float32).tolist())
            for k in range(240)]
    rows += [(300 + k, 1, (centres[0] + rng.normal(size=8) * 0.01).astype(np.float32).tolist()) for k in range(120)]  # near copies
    rows += [(500 + k, 0, [1.0] * 8) for k in range(30)] + [(540, 0, [3.0] * 8), (7, 0, [1.0] * 8), (7, 0, [1.0] * 8)]
    odd = [None, [], [0.0] * 8, [None, 1.0], [float("nan")] * 8, [float("inf")] * 8, [1.0, 1.0]]
    return rows + [(600 + k, 0, v) for k, v in enumerate(odd)] + [(700, None, [1.0] * 8), (701, None, [1.0] * 8), (702, 0, [1.0, 1.0])]


@pytest.mark.parametrize("cell_rows", [4096, 40])
def test_vector_links_equal_all_pairs(spark, vectors, cell_rows):
    rows = spark.createDataFrame([(i, label, v, 1, "p") for i, label, v in vectors], VECTORS).repartition(3)
    got = linked_vectors.link_vectors(rows, 0.98, cell_rows).collect()
    assert sorted(tuple(r) for r in got) == close_groups(vectors, 0.98)


def test_no_vectors(spark):
    assert linked_vectors.link_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def all_phrases(rows: list[tuple[str | None, str | None]], min_count: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(rb"[.,;:!?\x0a-\x0d]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", piece)
            for k in (1, 2, 3):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(k))))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: c for p, c in f.items() if len(p) > 1 and c >= min_count}
        covered = {s for p, c in candidates.items() if len(p) == 3 for s in (p[:2], p[1:]) if 2 * c >= candidates[s]}
        scored = []
        for p in candidates.keys() - covered:
            a = f[p]
            score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, b" ".join(p), left, right))
        out += [(lang, k + 1, p.decode(), -a, left, right, n, -score) for k, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("part_suffixes", [1 << 20, 60])
def test_phrases_equal_plain_counts(spark, part_suffixes):
    pick = random.Random(2)
    words = ["New", "york", "the", "of", "ÉTÉ", "a", "b-c", "'s", " x"]
    rows = [(pick.choice([" ", "\t", "  "]).join(pick.choice(words) + pick.choice(["", "", "", ".", ",", "\n"]) for _ in range(pick.randint(1, 60))),
             pick.choice(["en", "fr", None, "und"])) for _ in range(150)]
    rows += [("New York city of light " * 40, "en")] + [("the one", "en")] * 25 + [(None, "en"), ("", None), (" .,\n", "de"), ("word " * 5_000, "fr")]
    docs = spark.createDataFrame([(1, t, lang, 0, 0, "p") for t, lang in rows], TEXTS).repartition(3)
    got = phrases.collocations(docs, min_count=5, top=40, part_suffixes=part_suffixes)
    assert sorted(tuple(r) for r in got.collect()) == all_phrases(rows, 5, 40)


def test_words_with_one_name_are_seen(spark, monkeypatch):
    monkeypatch.setattr(phrases, "names_of", lambda words, seed: np.array([len(w) for w in words.to_pylist()], np.int64))
    docs = spark.createDataFrame([("en", "one two three")], "lang string, text string")
    got = {r.name: r.clash for r in phrases.word_counts(docs, 0).collect()}
    assert got == {3: True, 5: False}


def test_no_texts_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], TEXTS)).count() == 0


def plain_runs(words: list, min_words: int, min_periods: int) -> list[tuple[int, int, int]]:
    """Every longest stretch with its smallest period, by trying all periods."""
    found = {}
    for q in range(1, len(words) // min_periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            part = words[i:i + length]
            if j > i and length >= max(min_words, min_periods * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                found[i, length, q] = 1
            i = j + 1
    return sorted(found)


def looping_texts() -> list[str | None]:
    pick = random.Random(9)
    texts = []
    for _ in range(250):
        words = []
        for _ in range(pick.randint(0, 6)):
            unit = [pick.choice("abcdefgh"[:pick.randint(1, 8)]) for _ in range(pick.randint(1, 12))]
            words += (unit * 40)[:pick.randint(1, 60)]
        texts.append(pick.choice([" ", "\n ", "\t"]).join(words) + pick.choice(["", " "]))
    return texts + [None, "", " \n", "x " * 3_000, "né é " * 30, "one two"]


@pytest.mark.parametrize("limits", [(24, 3), (6, 2), (10, 4)])
def test_runs_equal_trying_all_periods(limits):
    texts = looping_texts()[:250]
    assert repeated_runs.runs_of(pa.array(texts), *limits) == [plain_runs(t.split(), *limits) for t in texts]


def test_collapsed_texts_and_digests(spark):
    texts = looping_texts()
    docs = spark.createDataFrame([(None if k == 3 else k // 2, t, "en", 0, 0, "p") for k, t in enumerate(texts)], TEXTS).repartition(4)
    want = Counter()
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words, 24, 3)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        kept = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        want[(None if k == 3 else k // 2, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
              hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())] += 1
    assert Counter(tuple(r) for r in repeated_runs.run_digests(docs).collect()) == want
    assert repeated_runs.collapse_runs(docs.where(F.lit(False))).count() == 0
