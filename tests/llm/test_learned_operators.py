"""Learned and heuristic operators: held-out accuracy, planted cases and odd rows, all made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from medallion.llm import decontamination, language, pages, quality, toxicity
from medallion.llm.common import fold_of

ODD = "doc_id long, text string, lang string, source string, n_chars long, kept string, label string, n_lines string"


def accuracy(documents, labels, scored, label, folds, held_out):
    rows = scored.join(labels, "doc_id").where(fold_of("doc_id", folds) == held_out)
    return rows.select(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]


def test_held_out_accuracy(spark, sf01):
    documents, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    ranking = quality.learn_ranking(documents, labels.where(fold_of("doc_id", 3) != 1))
    assert accuracy(documents, labels, quality.rank_documents(documents, ranking), "quality", 3, 1) > 0.98
    lexicon = toxicity.learn_lexicon(documents, labels.where(fold_of("doc_id", 5) != 0))
    assert accuracy(documents, labels, toxicity.score_toxicity(documents, lexicon), "toxic", 5, 0) > 0.97
    prototypes = language.language_prototypes(documents.where(fold_of("doc_id", 5) != 0).select("text", "lang"))
    found = language.identify_languages(documents, prototypes).join(documents.select("doc_id", "lang"), "doc_id")
    assert found.where(fold_of("doc_id", 5) == 0).select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_every_labelled_document_teaches_quality(spark):
    """One document more changes the ranking, also where blocks are small and one class is rare."""
    texts = [(i, "good plain words number %d" % i if i % 10 else "!!! BUY $$$ %d" % i, int(i % 10 > 0)) for i in range(400)]
    learn = lambda rows: quality.learn_ranking(*(spark.createDataFrame(rows, "doc_id long, text string, quality int").select("doc_id", c)
                                                 for c in ("text", "quality")), per_block=50)
    whole = learn(texts)
    features = np.array([quality.quality_features(t) for _, t, _ in texts])
    assert np.allclose(whole.mean, features.mean(axis=0)) and np.allclose(whole.spread, features.std(axis=0) + 1e-6)
    assert ((whole.scores(features) >= 0.5) == [q == 1 for _, _, q in texts]).all()
    assert all(not np.allclose(learn(texts[:i] + texts[i + 1:]).weights, whole.weights, atol=1e-12) for i in (0, 399))


def test_texts_are_measured_before_labels_are_joined(spark, monkeypatch):
    """Whole texts never enter the join with the labels, so they are not shuffled."""
    plans, keep = {}, quality.keep
    monkeypatch.setattr(quality, "keep", lambda df, purpose: plans.update(
        {purpose: df._jdf.queryExecution().optimizedPlan().toString()}) or keep(df, purpose))
    rows = spark.createDataFrame([(None, "no id", 1), (1, "a plain text", 1), (2, "!!! $$$", 0), (3, None, 0)], "doc_id long, text string, quality int")
    assert quality.learn_ranking(rows.select("doc_id", "text"), rows.select("doc_id", "quality")) is not None
    plan = plans["quality-features"]
    assert -1 < plan.find("Join") < plan.find("MapInArrow")


def test_toxic_terms_survive_disguise_and_exceptions_cancel_them():
    lexicon = toxicity.Lexicon({"idiot": 5.0}, ("idiot board",), np.ones(3))
    found = lexicon.automaton()
    hit = lambda text: toxicity.features(text, found)[0] > 0
    assert hit("such an IDIOT!") and hit("an 1d10t here") and hit("an іdіоt") and hit("idiots")
    assert not hit("an idiot board") and not hit("notidiot") and not hit("") and not hit(None)


def test_without_labels_everything_is_kept_and_nothing_is_toxic(spark):
    documents = spark.createDataFrame([(1, None), (2, ""), (3, "x " * 50_000)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    ranked = quality.rank_documents(documents, quality.learn_ranking(documents, none)).collect()
    assert [(r.score, r.predicted) for r in ranked] == [(0.5, 1)] * 3
    scored = toxicity.score_toxicity(documents, toxicity.learn_lexicon(documents, none)).collect()
    assert [(r.score, r.predicted) for r in scored] == [(0.0, 0)] * 3
    assert {r.lang_pred for r in language.identify_languages(documents, {}).collect()} == {"und"}


def test_language_without_letters_is_undetermined(spark):
    taught = spark.createDataFrame([("the cat and the hat", "en"), ("le chat et la souris", "fr"), (None, "de"), ("x", None)], "text string, lang string")
    asked = spark.createDataFrame([(1, "12 34 !?"), (2, None), (3, "the hat"), (4, "la souris")], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(asked, language.language_prototypes(taught)).collect()}
    assert got[1] == got[2] == ("und", 0.0) and got[3][0] == "en" and got[4][0] == "fr"


def test_copies_of_a_text_teach_a_language_once(spark):
    once = [("the cat and the hat", "en"), ("a dog in the fog", "en"), ("le chat et la souris", "fr")]
    learn = lambda rows: language.language_prototypes(spark.createDataFrame(rows, "text string, lang string"), per_language=2)
    want, got = learn(once), learn(once + once[:1] * 500 + once[2:] * 500)
    assert list(got) == list(want) == ["en", "fr"] and all(np.allclose(got[k], want[k], atol=1e-6) for k in want)


def words(rng, n):
    return " ".join("".join(rng.choice(list("abcdefghij"), 5)) for _ in range(n))


def test_exact_and_reworded_benchmark_items_are_found(spark):
    rng = np.random.default_rng(5)
    items = [words(rng, n) for n in (20, 40, 60, 200)]
    reworded = items[1].split()
    for at in range(1, 30, 6):
        reworded[at] = "other"
    texts = [f"{words(rng, 90)} {items[0].upper()}! {words(rng, 70)}", " ".join(reworded), f"{words(rng, 33)}\n{items[2]}",
             items[3], words(rng, 300), None, "", " ".join(items[0].split()[:8]) + words(rng, 50)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    got = decontamination.find_leaks(documents, benchmark)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(0, 0), (1, 1), (2, 2), (3, 3)}
    assert decontamination.find_leaks(documents, benchmark.where("false")).isEmpty()
    assert decontamination.find_leaks(documents.where("false"), benchmark).isEmpty()


def test_every_short_item_is_found_beside_many_copies(spark):
    rng = np.random.default_rng(8)
    known = np.array(words(rng, 600).split())
    prose = lambda n: " ".join(known[(len(known) * rng.random(n) ** 2).astype(int)])
    items = [prose(15) for _ in range(150)]
    texts = [f"{prose(60)} {item} {prose(60)}" for item in items] + [prose(150) for _ in range(60)] * 30
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = decontamination.find_leaks(documents, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(i, i) for i in range(150)}


def test_common_subsequence_by_table():
    rng = np.random.default_rng(6)
    for _ in range(50):
        a, b = rng.integers(0, 5, rng.integers(1, 30)), rng.integers(0, 5, rng.integers(0, 40))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert decontamination.common_subsequence(a, b) == table[-1, -1]


PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href=x>Home</a></nav><header>Site</header>
<article><h1>One &amp;  two</h1><p>First <b>bo</b>ld&nbsp;text<br>on<p>Second<div class="comments"><p>Nice!</p></div><script>x()</script></article>
<aside>More</aside><footer>(c)</footer>"""


@pytest.mark.parametrize("page, text", [
    (PAGE, "One & two\nFirst bold text on\nSecond"), (None, ""), ("", ""), ("plain < text", "plain < text"), ("<p>a<!-- b --><p>c", "a\nc"),
    ("<div class='cookie-notice'>x</div><p>y</p><form><p>z</p></form>", "y"), ("<script>never closed", ""),
    ("<main class='with-sidebar'><p>a</main>", "a"), ("<div class=no-comments><article><p>a</article></div>", "a"),
    ("<article><div class=entry-header><h1>a</h1></div><p>b</article>", "a\nb"), ("<div class=sidebar><main><p>a</main></div><p>b", "a"),
    ("<form><div class=promo><article class=share><p>a<div class=comments>c</div></article></div></form>", "a"),
    ("<article><p>a</article><div class=related><article><p>b</article></div>", "a"),
    ("<div><p>a</div><div class=comments><article><p>b</article><article><p>c</article></div>", "a"),
    ("<div><p>a</div><aside><article><p>b</article></aside>", "a")])
def test_main_text_of_one_page(page, text):
    assert pages.main_text(page) == text


@pytest.mark.parametrize("page,text", [
    ("<body><form action=x><div class=nav>Menu</div><p>The whole body is a form.</p><p>More.</p></form></body>", "The whole body is a form.\nMore."),
    ("<body><p>A text that is longer than the form.</p><form>Your name <input></form></body>", "A text that is longer than the form."),
    ("<html class='nav'><body class=menu><p>Body text</p></body></html>", "Body text"),
    ("<body><nav>Top</nav><div class='promo'><p>The only text here</p></div></body>", "The only text here"),
    ("<body><div class='comments'><p>First of two long texts</p></div><div class=ad>Buy</div></body>", "First of two long texts"),
    ("<article><p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>.</p></article>", "Let x=2."),
    ("<article><p>Story</p><div class='user-comments'><p>I disagree</p></div><div class='text no-comments'>End</div></article>", "Story\nEnd"),
    ("<article><h1>Dinner</h1><ul class='menu'><li>Soup<li>Fish</ul></article>", "Dinner\nSoup\nFish"),
])
def test_main_text_of_pages_with_unusual_markup(page, text):
    assert pages.main_text(page) == text


def test_the_template_goes_although_every_page_has_a_class_and_an_id_of_its_own(spark):
    rows = [(i, "https://h.test/a", f"<body class='single postid-{i}'><div class=top><p>Read our latest offers</p></div>"
             f"<div id='story-of-{'abcdefghij'[i % 10] * (1 + i // 10)}' class='text item-{i}'><p>story {i} of its own</p></div></body>") for i in range(40)]
    got = {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"story {i} of its own" for i in range(40)}


def test_unnamed_template_branches_are_cut_by_the_style_tree(spark):
    rows = [(i, "https://h.test/a" if i else None, f"<body><div class=q1><p>Read our latest offers</p></div><div class=q2><p>story {i} of its own</p></div>")
            for i in range(40)] + [(99, "https://h.test/b", None)]
    got = {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"story {i} of its own" for i in range(40)} | {99: ""}


def test_small_hosts_have_their_own_template(spark):
    rows = [(i, f"https://h{i // 3}.test/{i}", f"<div class=q1><p>Offers of shop {i // 3}</p></div><div class=q2><p>story {i} of its own</p></div>")
            for i in range(60)]
    got = {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"story {i} of its own" for i in range(60)}


def test_stages_keep_odd_rows_and_all_columns(spark, sf001):
    rng = np.random.default_rng(7)
    texts = [None, "", words(rng, 80), words(rng, 80), "long " + words(rng, 20_000)]
    rows = [(i, t, None, None, None, "k", "l", "n") for i, t in enumerate(texts)] + [(None, words(rng, 60), "en", "s", 1, None, None, None)]
    docs = spark.createDataFrame(rows, ODD)
    for name, stage in corpus_pipeline.STAGES[1:4]:
        out = stage(spark, docs, sf001)
        assert out.dtypes == docs.dtypes, name
        want = {0, 2, 3, 4, None} if stage is corpus_pipeline.one_per_group else {0, 1, 2, 3, 4, None}
        assert {r.doc_id for r in out.collect()} == want, name
        assert stage(spark, docs.where("false"), sf001).isEmpty()
    assert corpus_pipeline.good_quality(spark, docs, sf001).dtypes == docs.dtypes


def test_one_part_of_a_long_item_is_no_leak(spark):
    rng = np.random.default_rng(5)
    vocabulary = np.array([f"w{a}{b}{c}" for a in "bcdfg" for b in "aeiou" for c in "klmnprst"])
    item = rng.choice(vocabulary, 320).tolist()  # five parts
    texts = [" ".join(item), " ".join(item[:64]), " ".join(item[256:]), words(rng, 30) + " " + " ".join(item[40:]), words(rng, 200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(item[:30]))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.common for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert set(found) == {(0, 7), (3, 7), (0, 8), (1, 8)}
    assert found[0, 7] == pytest.approx(1) and 0.75 < found[3, 7] < 0.9


def test_phrases_of_clean_texts_excuse_a_term(spark):
    # Made up for this test: "zork" is an insult, but not in "zork tree".
    rows = [(i, f"you zork number {i} go away" if i % 2 else f"under the zork tree we met {i} times" if i % 4 else f"a plain line {i}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(docs, labels, least_weight=0.5)
    assert "zork tree" in lexicon.exceptions
    told = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, lexicon).collect()}
    assert told == {i: i % 2 for i, _ in rows}


def test_vectors_do_not_depend_on_how_many_trigrams_are_held(monkeypatch):
    texts = ["".join(map(chr, np.random.default_rng(i).integers(0x4E00, 0x9FFF, 3000))) for i in range(3)] + ["plain text", None]
    whole, has = language.text_vectors(texts, language._letter_vectors())
    monkeypatch.setattr(language, "GRAMS", 100)
    parts, _ = language.text_vectors(texts, language._letter_vectors())
    assert np.allclose(whole, parts, atol=1e-5) and has.tolist() == [True] * 4 + [False]
