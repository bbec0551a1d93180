"""Source mixes, spelling variants and source comparison, against plain Python over rows made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from medallion.llm import divergence, mixing, spelling

SCHEMA = "doc_id long, text string, lang string, source string, size string, _order string"


def documents(spark, rows):
    """(text, lang, source) with ids and with columns that operators also use inside."""
    return spark.createDataFrame([(i, *r, "x", "y") for i, r in enumerate(rows)], SCHEMA)


def made_up_words(n, seed, letters="abcdé"):
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, 7))) for _ in range(n)]


# --- mixing -------------------------------------------------------------------------------------

def mixed_rows():
    rng = random.Random(3)
    rows = [(" ".join(made_up_words(rng.randint(0, 60), i)), "en", rng.choice(["a", "a", "a", "b", "é", None])) for i in range(120)]
    return rows + [(None, None, "a"), ("", "en", "only empty"), (" \t\n", None, None), ("w " * 3000, "en", "long"), rows[5], rows[5]]


def test_sources_reach_their_targets_and_no_document_counts_more_than_twice(spark):
    rows = mixed_rows()
    weights = {"a": 5, "b": 2, "long": 1, "only empty": 5, "é": 2, None: 1}
    mix = mixing.mix_sources(documents(spark, rows), weights, block=16, shard_blocks=64)
    docs = {r.row: r for r in mix.documents.collect()}
    assert len(docs) == len(rows)
    sizes = Counter()
    for r in docs.values():
        text = rows[r.doc_id][0] or ""
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", text))
        sizes[r.source] += r.size
    taken, of_source, used = Counter(), Counter(), Counter()
    for p in mix.pieces.collect():
        taken[p.row] += p.words
        of_source[p.source] += p.words
        used.update((p.row, at) for at in range(p.start, p.start + p.words))
        assert 0 <= p.start and p.start + p.words <= docs[p.row].size
    for r in docs.values():
        assert r.source_size == sizes[r.source] and taken[r.row] <= 2 * r.size
        assert of_source[r.source] == int(r.target)
    # A word comes again only after all others of its source have been used.
    for source, size in sizes.items():
        times = [used[r.row, at] for r in docs.values() if r.source == source for at in range(r.size)]
        assert not times or max(times) - min(times) <= 1
    targets = {r.source: r.target for r in docs.values()}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    again = mixing.mix_sources(documents(spark, rows).repartition(7), weights, block=16, shard_blocks=64)
    key = lambda m: sorted((p.shard, p.place, p.doc_id, p.start, p.words) for p in m.pieces.collect())
    assert key(mix) == key(again)


def test_targets_share_the_excess_by_weight():
    assert mixing.source_targets({"a": 10, "b": 100, "c": 100}, {"a": 5, "b": 2, "c": 1}, 210) == \
        {"a": 20.0, "b": pytest.approx(190 * 2 / 3), "c": pytest.approx(190 / 3)}
    assert mixing.source_targets({"a": 1, "b": 0}, {"a": 1, "b": 9}, 1.5) == {"a": 1.5, "b": 0.0}
    assert mixing.source_targets({}, {}, 0) == {}


def test_permutations_visit_every_block_once():
    for n in (1, 2, 3, 5, 64, 1000):
        for key in (0, 1, 77):
            found = mixing.permuted(np.arange(n), np.full(n, n), np.full(n, key))
            assert sorted(found) == list(range(n))
    assert list(mixing.permuted(np.arange(50), np.full(50, 50), np.full(50, 1))) != list(range(50))


def test_mixed_texts_hold_the_words_of_their_pieces(spark):
    frame = documents(spark, [("one two three", "en", "a"), ("four\tfive", "en", "a"), ("six", "en", "b")])
    mix = mixing.mix_sources(frame, {"a": 1, "b": 1}, share=2, block=2)
    texts = mixing.mixed_texts(frame, mix).collect()
    assert Counter(w for r in texts for w in r.text.split()) == Counter("one two three four five six".split() * 2)
    assert all(len(r.text.split()) <= 2 for r in texts)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    mix = mixing.mix_sources(none, {})
    assert mix.documents.count() == mix.pieces.count() == 0
    assert divergence.audit_sources(none).count() == 0
    assert spelling.group_variants(spelling.count_words(none)).count() == 0


# --- spelling -----------------------------------------------------------------------------------

def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("cell_words", [20_000, 40])
def test_variants_match_all_pairs(spark, cell_words, monkeypatch):
    monkeypatch.setattr(spelling, "LEAF", 4)
    rng = random.Random(1)
    counts = {w: rng.choice([3, 4, 6, 8, 50]) for w in made_up_words(1500, 2, "aabcdeé") + ["ÿÿÿÿÿ", "жжжжж", "жжжж", "b" * 400, "b" * 401, "a", "ab"]}
    frame = spark.createDataFrame(list(counts.items()), "word string, n long")
    near = defaultdict(set)
    for a in counts:
        near[a] = {b for b in counts if abs(len(a) - len(b)) < 2 and a != b and one_edit(a, b)}
    found = defaultdict(list)
    for r in spelling.near_words(frame, cell_words).collect():
        assert r.near_n == counts[r.near]
        found[r.word].append(r.near)
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in near.items() if v}

    forms = {}
    for w in counts:
        best = min(near[w], key=lambda b: (-counts[b], b), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = {r.word: r for r in spelling.group_variants(frame).collect()}
    assert len(rows) == len(counts)
    for w, r in rows.items():
        root = w
        while forms[root]:
            root = forms[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (forms[w], root, counts[w], len(near[w]), counts.get(forms[w]))


def test_words_are_whole_runs_of_latin_letters(spark):
    texts = ["Hello HELLO hello, world's", None, "", "Épée épée 1abcde2 straße×", "x" * 30_000]
    frame = documents(spark, [(t, None, None) for t in texts])
    want = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= 4)
    assert {r.word: r.n for r in spelling.count_words(frame, least_length=4).collect()} == want


def test_odd_word_tables(spark):
    frame = spark.createDataFrame([("", 3), (None, 5), ("word", 1), ("word", 2), ("words", 9)], "word string, n long")
    rows = {r.word: (r.form, r.n) for r in spelling.group_variants(frame).collect()}
    assert rows == {"word": ("words", 3), "words": (None, 9)}


# --- divergence ---------------------------------------------------------------------------------

def audited(rows, least, top):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang, source].update(found)
        docs[lang].update(set(found))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least]
        of_lang = sum((counts[g] for g in groups if g[0] == lang), Counter())

        def share(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        own, whole = share(counts[lang, source]), share(of_lang)
        f = lambda p, q: (p - q) ** 2 // (p + q)
        pairs = []
        for other in groups:
            if other[0] == lang and other[1] != source:
                theirs = share(counts[other])
                pairs.append((-sum(f(own[t], theirs[t]) for t in kept), other[1].encode()))
        terms = [(-f(own[t], whole[t]), t.encode()) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("batch", [16 << 20, 300])
def test_divergence_matches_plain_counting(spark, monkeypatch, batch):
    monkeypatch.setattr(divergence, "BATCH", batch)
    rng = random.Random(4)
    # Terms of all sizes around the eight and sixteen bytes of one and two words, and far longer ones.
    words = [("aé字"[i % 3] * (1 + i % 21) + "Bc")[:rng.randint(1, 23)] for i in range(60)] + ["z" * 900, "Z" * 901, "字" * 300, "𝄞"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 40))), rng.choice(["en", "en", "de", None]), rng.choice("abc") if i % 9 else None)
            for i in range(150)]
    rows += [(None, "en", "none"), ("", "xx", "alone"), ("few", "yy", "a"), ("few", "yy", "b"), ("A-b_c1d", "en", "a"), rows[0], rows[0]]
    found = divergence.audit_sources(documents(spark, rows), least_documents=5, top_terms=4).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == audited(rows, 5, 4)


def test_shares_are_exact_for_large_totals():
    count, total, kept = 7 * 10**14 + 3, 8 * 10**14 + 1, 10**6
    assert divergence.shares(np.array([count]), total, kept)[0] == 1 + 10**9 * (count + 2) // (total + 2 * kept)
