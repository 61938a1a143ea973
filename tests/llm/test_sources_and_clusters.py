"""Source mixes, source audits and clusters against brute-force versions.

All texts here are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidewater.llm import clustering, divergence, mixing
from tidewater.llm.running import running_total

DOCS = "doc_id long, text string, lang string, source string, row string, number string, size string"


def made(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], DOCS)


def made_rows(seed, n, langs=("en", "de", None), sources=("a", "b", "ß", "🙂", "Z", None)):
    rng = random.Random(seed)
    words = ["the", "The", "É", "é", "it's", "x1y", "of", "rare"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = []
    for i in range(n):
        source = "hot" if i % 3 == 0 else rng.choice(sources)
        text = rng.choice([None, "", " \t"]) if i % 17 == 0 else " ".join(rng.choices(words, k=rng.randint(1, 40)))
        rows.append((i, text, rng.choice(langs), source))
    return [*rows, rows[4], (None, "no id the", "en", "a"), (n, "the " * 5000, "en", "a")]


def test_running_total_follows_the_order(spark):
    rng = random.Random(1)
    rows = [(rng.randint(0, 5), i, rng.randint(0, 9)) for i in range(500)]
    got = {(r.a, r.i): r.before for r in running_total(
        spark.createDataFrame(rows, "a long, i long, v long"), ["a", "i"], "v", "before").collect()}
    before = 0
    for a, i, v in sorted(rows):
        assert got[a, i] == before
        before += v


# ---------------------------------------------------------------- mixing

def slow_targets(sizes):
    """Shares by weight 1, 2, 3, ..., none above three times its size, by code point with None last."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    targets, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if 3 * sizes[s] <= level * weight[s]}
        if not full:
            return targets | {s: level * weight[s] for s in free}
        targets |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        free -= full
    return targets


def n_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


@pytest.mark.parametrize("block_words", [7, 8192])
def test_mix_meets_its_targets(spark, block_words):
    rows = made_rows(2, 400)
    mix = mixing.mix_sources(made(spark, rows), block_words=block_words)
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += n_words(text)
    targets = slow_targets(sizes)
    documents = {r.row: r for r in mix.documents.collect()}
    known = lambda doc_id: -1 if doc_id is None else doc_id
    assert sorted((known(r.doc_id), r.source or "", r.size) for r in documents.values()) == sorted(
        (known(i), s or "", n_words(t)) for i, t, _, s in rows)
    assert all(r.source_size == sizes[r.source] and math.isclose(r.target, targets[r.source]) for r in documents.values())
    taken, by_source = Counter(), Counter()
    for p in mix.pieces.collect():
        assert 0 <= p.first_word and p.n_words > 0 and p.first_word + p.n_words <= documents[p.row].size
        taken[p.row] += p.n_words
        by_source[documents[p.row].source] += p.n_words
    assert all(n <= 3 * documents[row].size for row, n in taken.items())
    assert all(abs(by_source[s] - targets[s]) <= 0.5 for s in sizes)


def test_every_stretch_of_the_schedule_is_mixed(spark):
    rows = [(i, "some words of a text " * 4, "en", "abc"[i % 3]) for i in range(900)]
    mix = mixing.mix_sources(made(spark, rows), block_words=20)
    source = {r.row: r.source for r in mix.documents.collect()}
    order = [source[p.row] for p in sorted(mix.pieces.collect(), key=lambda p: (p.slot, p.row))]
    for start in range(0, len(order) - 200, 200):
        part = Counter(order[start:start + 200])
        assert all(abs(part[s] / 200 - share) < 0.08 for s, share in zip("abc", (1 / 6, 2 / 6, 3 / 6)))


def test_mix_is_the_same_again(spark):
    docs = made(spark, made_rows(3, 120))
    once, again = (sorted(map(tuple, mixing.mix_sources(d, block_words=50).pieces.select(
        "slot", "doc_id", "first_word", "n_words").fillna(-1).collect())) for d in (docs, docs.repartition(5)))
    assert once == again


def test_mix_without_words(spark):
    docs = made(spark, [(1, None, "en", "a"), (2, "", "en", None)])
    mix = mixing.mix_sources(docs)
    assert mix.pieces.count() == 0 and {r.target for r in mix.documents.collect()} == {0.0}
    empty = mixing.mix_sources(docs.where("doc_id > 5"))
    assert empty.pieces.count() == 0 and empty.documents.count() == 0


# ---------------------------------------------------------------- divergence

def slow_audit(rows, min_docs, top):
    terms = lambda text: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        counts[lang or "", source or ""].update(terms(text))
        docs[lang or ""].update(set(terms(text)))
    kept = {lang: sorted(t for t, n in own.items() if n >= min_docs) for lang, own in docs.items()}

    def shares(count, lang):
        total = sum(count[t] for t in kept[lang])
        return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept[lang])) for t in kept[lang]}

    found = set()
    for (lang, source), count in counts.items():
        own = shares(count, lang)
        whole = shares(sum((c for (l, _), c in counts.items() if l == lang), Counter()), lang)
        pairs = [(-sum(abs(own[t] - p) for t, p in shares(c, lang).items()), s.encode())
                 for (l, s), c in counts.items() if l == lang and s != source]
        over = [(whole[t] - own[t], t.encode()) for t in kept[lang] if count[t] and own[t] > whole[t]]
        for part, values in (("pair", sorted(pairs)), ("term", sorted(over)[:top])):
            found |= {(lang, source, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(values, 1)}
    return found


@pytest.mark.parametrize("block_sources, block_terms", [(256, 4096), (8, 8)])
def test_audit_matches_brute_force(spark, block_sources, block_terms):
    rows = made_rows(4, 500, sources=[None, "", *(f"s{i}" for i in range(20))])
    rows += [(1000, None, "fr", "a"), (1001, "seul", "fr", "b"), (1002, None, None, "only here")]
    got = divergence.source_divergence(made(spark, rows), min_docs=30, top_terms=4, block_sources=block_sources,
                                           block_terms=block_terms).select(
        "lang", "source", "part", "item", "value", "rank").collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == slow_audit(rows, 30, 4)


def test_quadtree_prices_empty_quadrants_exactly():
    rng = np.random.default_rng(5)
    for size, width in ((1, 1), (3, 50), (9, 7), (20, 300), (64, 64)):
        empty = rng.integers(1, 1000, size)
        shares = np.repeat(empty[:, None], width, 1)
        row, column = np.nonzero(rng.random((size, width)) < rng.choice([0.0, 0.01, 0.3]))
        shares[row, column] = value = rng.integers(1, 1000, len(row))
        got = divergence.CountQuadtree(empty, width, row, column, value).differences()
        want = np.abs(shares[:, None] - shares[None]).sum(-1)
        assert (got[np.triu_indices(size)] == want[np.triu_indices(size)]).all()


def test_audit_of_no_documents(spark):
    assert divergence.source_divergence(made(spark, []), min_docs=1).count() == 0


def test_long_texts_are_counted_piece_by_piece(monkeypatch):
    monkeypatch.setattr(divergence, "_PIECE_BYTES", 10)
    text = "Some LONGER text-with é many words"
    assert [t.decode() for terms in divergence._terms(text.encode()) for t in terms] == [
        "some", "longer", "text", "with", "é", "many", "words"]


# ---------------------------------------------------------------- clustering

def slow_clusters(vectors, clusters, rounds):
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:clusters]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((apart(v, c), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        own = defaultdict(list)
        for v in vectors.values():
            own[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(own[k]) for x in zip(*own[k])] if own[k] else c for k, c in enumerate(centroids)]
    return {i: (k, d) for i, v in vectors.items() for d, k in [nearest(v)]}, centroids


def test_clusters_match_brute_force(spark):
    rng = random.Random(6)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.uniform(-1, 1)]) for _ in range(6)]) for i in range(300)]
    odd = [(900, None), (901, [1.0] * 5), (902, [None] + [1.0] * 5), (903, [float("nan")] * 6), (None, [0.5] * 6)]
    docs = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found, centroids = clustering.cluster_vectors(docs, clusters=5, rounds=4, dimensions=6)
    want, slow = slow_clusters({i: [math.floor(1024 * x) for x in v] for i, v in rows}, 5, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == want
    assert centroids.tolist() == slow


def test_index_skips_centroids_and_keeps_ties():
    rng = np.random.default_rng(7)
    centroids = rng.integers(-500, 500, (200, 16)) + rng.integers(-4000, 4000, (200, 1))
    centroids[150] = centroids[20]
    vectors = np.concatenate([centroids[rng.integers(0, 200, 500)] + rng.integers(-90, 90, (500, 16)), centroids])
    index = clustering.CentroidIndex(centroids)
    owner, distance = index.nearest(vectors)
    apart = ((vectors[:, None] - centroids) ** 2).sum(-1)
    assert (owner == apart.argmin(1)).all() and (distance == apart.min(1)).all()
    assert index.compared < 0.1 * apart.size
    with pytest.raises(OverflowError):
        index.nearest(np.full((1, 16), 1 << 24))


def test_few_or_no_vectors(spark, small_dir):
    rows = spark.createDataFrame([(5, [1.0, 2.0]), (5, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found, centroids = clustering.cluster_vectors(rows, dimensions=2)
    assert [tuple(r) for r in found.collect()] == [(5, 0, 0), (5, 0, 0)] and len(centroids) == 2
    found, centroids = clustering.cluster_vectors(rows.where("vec_id = 0"), dimensions=2)
    assert found.count() == 0 and len(centroids) == 0
    got = clustering.run_clustering(spark, small_dir).collect()
    assert {r.inertia for r in got} == {sum(r.distance for r in got)}
