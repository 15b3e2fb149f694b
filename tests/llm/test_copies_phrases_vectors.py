"""Exact copies, collocations and whitened vectors against plain Python. All rows are made up."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.helpers import assert_matches_sql
from wellpanel.llm.exact_copies import EXACT_GROUPS_SQL, with_exact_groups
from wellpanel.llm.hash_filters import hash_filter
from wellpanel.llm.phrases import collocations
from wellpanel.llm.queries import exact_groups_job
from wellpanel.llm.whitening import with_whitening

DOCS = "doc_id long, text string, lang string, kept string, Count long, row string"


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = random.Random(5)
    words = [*"a b c A B the The of".split(), "é", "É", "x\xa0y", "n't", "\x00"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "\t", "  ", ", ", "\n", ". "]) for _ in range(n))
    made = [(i, text(rng.randint(0, 60)), rng.choice(["en", "de", None]), "x", 1, "y") for i in range(150)]
    copies = [(500 + i, rng.choice(["one copy", " one copy", "one\ncopy ", "o n e copy"]), "en", None, None, None) for i in range(200)]
    odd = [(None, None, None, None, None, None), (900, None, "en", "", 0, ""), (901, "", "en", "", 0, ""), (902, " \t\r\n", "en", "", 0, ""), (903, "a b " * 50_000, "en", "", 0, "")]
    return [*made, *copies, *made[:7], *odd, odd[0]]


@pytest.mark.parametrize("bits", [1 << 18, 1 << 24])
def test_of_equal_texts_the_longest_stays(spark, docs, bits):
    found = with_exact_groups(spark.createDataFrame(docs, DOCS), max_filter_bits=bits).collect()
    assert len(found) == len(docs) and found[0].__fields__ == ["doc_id", "text", "lang", "Count", "row", "keep_id", "group_size", "kept", "text_sha256"]
    groups = defaultdict(list)
    for r in found:
        bare = re.sub(r"[\x20\x09-\x0D]", "", r.text or "")
        assert r.text_sha256 == hashlib.sha256(bare.encode()).hexdigest()
        groups[bare].append(r)
    for rows in groups.values():
        best = min(rows, key=lambda r: (-len(r.text or ""), r.doc_id is None, r.doc_id or 0))
        assert {(r.keep_id, r.group_size) for r in rows} == {(best.doc_id, len(rows))}
        (kept,) = [r for r in rows if r.kept]
        assert (kept.doc_id, len(kept.text or "")) == (best.doc_id, len(best.text or ""))


def test_exact_groups_equal_sql(spark, data_root):
    assert_matches_sql(exact_groups_job(spark, f"{data_root}/sf0.001").select("doc_id", "keep_id", "group_size", "kept", "text_sha256"), f"{data_root}/sf0.001", EXACT_GROUPS_SQL)


def test_a_filter_holds_what_occurs_often_enough(spark):
    rng = random.Random(4)
    numbers, others = ([rng.getrandbits(64) - (1 << 63) for _ in range(20_000)] for _ in range(2))
    rows = spark.createDataFrame([(n,) for n in [*numbers, *numbers[:500]]], "n long")
    twice, once = hash_filter(rows, 20_500, times=2), hash_filter(rows, 20_500)
    assert twice.holds(np.array(numbers[:500])).all() and once.holds(np.array(numbers)).all()
    assert twice.holds(np.array(numbers[500:])).mean() < 0.03
    assert once.holds(np.array(others)).mean() < 0.03


def plain_collocations(rows, longest, least, top, covered=50):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        candidates, ranked = [p for p in f if len(p) > 1 and f[p] >= least], []
        inner = defaultdict(int)
        for p in candidates:
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inner[p[i : i + size]] = max(inner[p[i : i + size]], f[p])
        for p in candidates:
            if 100 * inner[p] < covered * f[p]:
                score, k = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize(("longest", "least", "sample"), [(3, 10, 0.1), (3, 2, 0.02), (4, 3, 0.5), (2, 5, 1.0)])
def test_collocations_equal_a_plain_count(spark, docs, longest, least, sample):
    found = collocations(spark.createDataFrame(docs, DOCS).repartition(7), longest=longest, min_count=least, top=40, sample=sample)
    assert sorted(map(tuple, found.collect())) == plain_collocations(docs, longest, least, 40)


def test_whitening_equals_plain_numpy(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 6)) * [9, 7, 5, 3, 2, 1]
    vectors = [*base.tolist(), *[base[0].tolist()] * 60, *base[:5].tolist()]
    broken = [None, [], [1.0] * 5, [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] * 6, [None] * 6, [1e300] * 6]
    rows = [(i, v, "w", 0.0) for i, v in enumerate(vectors + broken)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, Whitened string, copies double")
    for weigh_copies in (True, False):
        found, fit = with_whitening(df, components=4, weigh_copies=weigh_copies)
        assert found.columns == ["vec_id", "embedding", "copies", "whitened", "deviation"]
        got = {r.vec_id: r for r in found.collect()}
        assert sorted(got) == list(range(len(vectors)))
        x = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
        fitted = x if weigh_copies else np.unique(x, axis=0)
        n, total = len(fitted), fitted.sum(axis=0)
        values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
        assert fit.n == n and fit.identity_error < 1e-9 and np.allclose(fit.explained, values[::-1][:4] / values.sum())
        want = ((x - total / n) @ axes / np.sqrt(values))[:, ::-1][:, :4]
        have = np.array([got[i].whitened for i in range(len(vectors))])
        assert np.allclose(have * np.sign(have[0]), want * np.sign(want[0]), atol=1e-9)
        assert [int(got[i].deviation) for i in range(len(vectors))] == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, total)) for v in x]


def test_tables_without_sound_rows(spark):
    vectors = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "vec_id long, embedding array<float>")
    same, fit = with_whitening(vectors)
    assert [(r.whitened, int(r.deviation)) for r in same.collect()] == [([], 0)] * 2 and fit == (2, [], 0.0)
    assert with_whitening(vectors.where("vec_id > 2"))[0].count() == 0
    empty = spark.createDataFrame([], DOCS)
    assert with_exact_groups(empty).count() == 0
    assert collocations(empty).count() == 0 and collocations(spark.createDataFrame([(1, None, None, None, None, None)], DOCS)).count() == 0
    assert math.isfinite(fit.identity_error)
