"""Mixing, decontamination and page texts."""

import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caselens.llm import decontamination, html_text, mixing


@pytest.fixture(scope="module")
def words():
    r = random.Random(4)
    return lambda n: " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 6))) for _ in range(n))


def test_leaks_are_found_and_clean_documents_left(spark, words):
    items = [words(n) for n in (8, 15, 23, 40, 57, 57)]
    edited = items[4].split()
    edited[2] = "changed"
    texts = {
        0: items[0].upper(), 1: f"{words(30)} {items[1]}, {words(9)}", 2: items[2] + "!\n" + items[3].title(),
        3: f"{words(50)} {' '.join(edited)} {words(50)}", 4: words(300), 5: items[3][:60], 6: None, 7: "", 8: "a b",
        9: words(1001) + " " + items[5], 10: items[1] + " " + items[1]}
    docs = spark.createDataFrame([*texts.items(), (None, items[1])], "doc_id long, text string").withColumns(
        {"at": F.lit(1), "n_words": F.lit(2), "similarity": F.lit("x")})
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, "too short"), (None, items[0])],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 2), (2, 3), (3, 4), (9, 5), (10, 1)}
    assert (found[1, 1].first_word, found[1, 1].n_words, found[1, 1].similarity) == (30, 15, 1.0)
    assert found[9, 5].first_word == 1001 and found[10, 1].first_word == 0 and 0.8 <= found[3, 4].similarity < 1
    kept = decontamination.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {4, 5, 6, 7, 8, None}
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0
    assert decontamination.without_leaks(docs, benchmark.limit(0)).count() == docs.count()


def test_altered_items_are_found_as_by_comparing_every_window(spark, words):
    """Words changed, dropped, added or moved at many places of invented items."""
    r = random.Random(8)
    items = [words(n).split() for n in (8, 9, 13, 14, 17, 22, 31, 40, 58, 59)]
    items.append(items[6][:9] * 3)
    texts = []
    for i in range(440):
        text = list(items[i % len(items)])
        for _ in range(r.randint(0, 2)):
            at = r.randrange(len(text))
            text[at:at + r.randint(0, 1)] = r.choice(([], ["changed"], ["put", "in"]))
        turn = r.choice((0, 0, 0, len(text) // 2))
        around = r.choice((0, 3, 30))
        texts.append([*words(r.randint(0, around)).split(), *text[turn:], *text[:turn], *words(r.randint(0, around)).split()])

    shingles = lambda w: Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
    expected = {}
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            for at in range(max(len(text) - len(item), 0) + 1):
                a, b = shingles(text[at:at + len(item)]), shingles(item)
                alike = (a & b).total() / (a | b).total()
                if alike >= 0.8 and alike > expected.get((i, j), (0,))[0]:
                    expected[i, j] = alike, at
    frame = lambda rows, key: spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], f"{key} long, text string")
    leaks = decontamination.find_leaks(frame(texts, "doc_id"), frame(items, "item_id")).collect()
    assert {(x.doc_id, x.item_id): (x.similarity, x.first_word) for x in leaks} == expected
    assert sum(x.similarity < 1 for x in leaks) > 50 and max(x.differing_bits for x in leaks) > 7


def test_an_item_within_a_longer_item_is_found_on_its_own(spark, words):
    """Invented question that the benchmark holds alone and after its passage."""
    passage, question = words(35).split(), words(25).split()
    benchmark = spark.createDataFrame([(0, " ".join(passage + question)), (1, " ".join(question))], "item_id long, text string")
    docs = spark.createDataFrame([(n, " ".join((passage + question)[-n:])) for n in range(25, 52)], "doc_id long, text string")
    leaks = decontamination.find_leaks(docs, benchmark).collect()
    assert {x.doc_id: (x.item_id, x.first_word, x.similarity) for x in leaks} == {n: (1, n - 25, 1.0) for n in range(25, 52)}


def test_short_items_and_scripts_without_spaces(spark, words):
    """Invented questions of one to seven words, and Chinese, Japanese and Thai ones."""
    items = ["Photosynthesis?", "who wrote hamlet", "what is the capital of peru", "how many legs has a spider, then",
             "水在标准大气压下的沸点是多少摄氏度", "日本で一番高い山の名前は何ですか。", "เมืองหลวงของประเทศไทยคือเมืองใด"]
    texts = [f"{words(n)} {item.upper()} {words(6)}" for n, item in enumerate(items[:4])]
    texts += [f"请回答：{items[4]}？谢谢", f"問題「{items[5]}」と聞いた", f"ถาม{items[6]}ครับ", "who wrote of hamlet", "水在哪里", words(50)]
    frame = lambda rows, key: spark.createDataFrame([*enumerate(rows)], f"{key} long, text string")
    leaks = decontamination.find_leaks(frame(texts, "doc_id"), frame(items, "item_id")).collect()
    assert {(x.doc_id, x.item_id, x.similarity) for x in leaks} == {(n, n, 1.0) for n in range(7)}
    assert {x.doc_id: x.first_word for x in leaks} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 2, 6: 3}


@pytest.fixture(scope="module")
def labelled(spark, words):
    """Invented documents of which every fifth holds a word that marks a made-up domain."""
    rows = []
    for i in range(600):
        kind = ("good", "good", "good", "poor", "toxic")[i % 5]
        text = words(40) + {"good": "", "poor": " *** ### !!! $$$" * 20, "toxic": " nastyword"}[kind]
        rows.append((i, text, kind, "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string, rate string")
    labels = docs.filter("doc_id % 2 = 0").select("doc_id", (F.col("kind") != "poor").cast("int").alias("quality"),
                                                  (F.col("kind") == "toxic").cast("int").alias("toxic"))
    return docs, labels


def test_mixing_meets_targets(labelled):
    docs, labels = labelled
    weights = {"good": 0.97, "poor": 0.02, "toxic": 0.01}
    rates = mixing.mixing_rates(docs, labels, weights).join(docs.select("doc_id", "kind"), "doc_id")
    best = F.expr("CASE greatest(p_good, p_poor, p_toxic) WHEN p_good THEN 'good' WHEN p_poor THEN 'poor' ELSE 'toxic' END")
    assert rates.filter("doc_id % 2 = 1").filter(best == F.col("kind")).count() >= 294
    sums = rates.agg(*(F.sum(F.expr(f"rate * n_tokens * p_{d}")).alias(d) for d in mixing.DOMAINS)).first().asDict()
    for name, weight in weights.items():
        assert sums[name] / sum(sums.values()) == pytest.approx(weight, rel=0.01)
    assert rates.filter("rate < 0").count() == 0


def test_mixing_keeps_good_texts_of_any_language(spark):
    """Short and long texts of two languages: most lack the words that mark the other one."""
    r = random.Random(5)
    tongues = [["".join(r.choice(letters) for _ in range(r.randint(2, 7))) for _ in range(300)]
               for letters in ("abcdefgh", "opqrstuv")]

    def text(i):
        said = r.choices(tongues[i % 8 == 0], k=r.choice((12, 60, 400)))
        if i % 10 == 1:
            said = [w + r.choice(("&&&", "***", "###")) for w in said]
        if i % 10 == 2:
            said.insert(r.randrange(len(said)), r.choice(("insultone", "insulttwo")))
        return " ".join(said)

    docs = spark.createDataFrame([(i, text(i)) for i in range(1500)], "doc_id long, text string")
    labels = docs.filter("doc_id % 3 > 0").selectExpr(
        "doc_id", "int(doc_id % 10 != 1) AS quality", "int(doc_id % 10 = 2) AS toxic")
    copies = {r.doc_id: r.copies for r in mixing.mixing_rates(docs, labels).filter("doc_id % 3 = 0").collect()}
    good = [n for i, n in copies.items() if i % 10 not in (1, 2)]
    assert sum(n > 0 for n in good) >= 0.99 * len(good)
    assert sum(n > 0 for i, n in copies.items() if i % 10 == 2) <= 2


def test_mixing_repeats_a_scarce_domain_few_times_and_keeps_the_rest(spark):
    rows = [(i, 100, 0.0, 1.0, 0.0) if i == 0 else (i, 100, 1.0, 0.0, 0.0) if i % 10 else (i, 100, 0.0, 0.0, 1.0)
            for i in range(2000)]
    members = spark.createDataFrame(rows, "doc_id long, n_tokens long, p_good double, p_poor double, p_toxic double")
    rate = mixing.fit_rates(members, {"good": 0.98, "poor": 0.02, "toxic": 0.0})
    rates = {r.doc_id: r.rate for r in members.select("doc_id", rate.alias("rate")).collect()}
    assert rates[0] == pytest.approx(mixing.REPEATS)
    assert all(rates[i] == pytest.approx(1.0 if i % 10 else 0.0) for i in range(1, 2000))


def test_mixing_odd_rows(spark, labelled):
    docs, labels = labelled
    odd = docs.union(spark.createDataFrame([(None, None, None, None), (None, "a", "b", "c"), (5, "again", None, None)],
                                           docs.schema))
    flawed = labels.union(spark.createDataFrame([(None, 1, 0), (3, None, None), (10**9, 1, 0)], labels.schema))
    assert mixing.mixing_rates(odd, flawed).count() == 603
    mixed = mixing.mixed(odd, flawed)
    assert mixed.columns == docs.columns
    assert mixed.filter("kind = 'good'").count() >= 350
    assert mixing.mixing_rates(docs, labels.limit(0)).count() == 600
    assert mixing.mixed(docs.limit(0), labels).count() == 0


def test_mixing_takes_every_document_once_if_no_domain_is_learned(labelled):
    docs, labels = labelled
    for nothing in (labels.limit(0), labels.withColumn("doc_id", F.col("doc_id") + 10**6)):
        rates = mixing.mixing_rates(docs, nothing)
        assert rates.filter("rate = 1 AND copies = 1").count() == rates.count() == 600
    assert mixing.mixed(docs, labels.limit(0)).count() == 600


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use</div>
%s<aside>Also read</aside><form><p>Sign up, now, please, do</p></form>
<div id="comments"><p>First comment, with, many, commas, and a long text that says little at all</p></div>
<footer>&copy; Site</footer></body></html>"""


def test_article_is_kept_and_what_surrounds_it_left_out():
    article = """<article><header><h1>Big &amp; bold</h1></header><p><b>One,
      two.<br>three&nbsp;<p>Short.<ul><li>a<li>b</ul><div class="ad">Buy</div></article>"""
    assert html_text.main_text(PAGE % article) == "Big & bold\n\nOne, two. three\n\nShort.\n\na\n\nb"


def test_best_container_and_its_siblings_without_an_article_tag():
    body = ("<div><div><a href='/x'>One link</a> <a href='/y'>another link</a></div><h1>Title</h1>"
            "<div><p>A long paragraph, with commas, about something.</p><p>And more, of it.</p></div>"
            "<div><p>A second part, as long, with commas, about something.</p></div></div>")
    assert html_text.main_text(PAGE % body).split("\n\n") == [
        "Title", "A long paragraph, with commas, about something.", "And more, of it.",
        "A second part, as long, with commas, about something."]


def test_short_sections_beside_a_long_one_are_kept():
    long, short = "Ten words, " * 10 + "and many more without a comma " * 30, "A short section that belongs to the article all the same."
    links = "<div><p><a href='/x'>Another article</a></p><p><a href='/y'>And one more</a></p></div>"
    for section in ("<div><p>%s</p></div>", "<section><div><p>%s</p></div></section>"):
        body = f"<div>{section % short}{section % long}{links}{section % short}</div>"
        assert html_text.main_text(PAGE % body).split("\n\n") == [short, long.strip(), short]


@pytest.mark.parametrize("mark", ["has-sidebar", "content no-sidebar", "comments-open", "sidebar", "menu-open widget"])
def test_layout_classes_around_an_article_keep_it(mark):
    text = "<p>A long paragraph, with commas, about something, and more, of it.</p>" * 3
    ad = "<div class='ad-slot'>Buy</div><ul class='menu'><li>Home</ul>"
    for article in (text, f"<article>{text}</article>"):
        found = html_text.main_text(PAGE % f"<div class='{mark}'>{ad}<div>{article}</div></div>")
        assert found.split("\n\n") == ["A long paragraph, with commas, about something, and more, of it."] * 3


def test_a_long_advert_does_not_replace_a_short_article():
    advert = "<div class='ad'>Buy this, and that, and more, and all of it, today.</div>"
    assert html_text.main_text(f"{advert}<article><h1>Short news</h1></article>") == "Short news"


def test_long_comments_do_not_replace_a_short_article():
    """Made-up comments, each an article element of its own."""
    comments = "<article class='comment'><p>I, for one, think, well, that it is, all in all, so.</p></article>" * 9
    page = f"<div><p>Short news, of today.</p></div><div id='comments' class='comments-area'>{comments}</div>"
    assert html_text.main_text(page) == "Short news, of today."


SENTENCE = "A paragraph of the article, long enough to count, with commas."


@pytest.mark.parametrize("page,kept", [
    ("<main><h1>Title</h1><article><p>{0}</p></article><p>Closing part</p></main>", ["Title", SENTENCE, "Closing part"]),
    ("<div><article><p>{0}</p></article><article><p>Second, of two.</p></article></div>", [SENTENCE, "Second, of two."]),
    ("<article><p>{0}</p><p class='share-price'>Up 2%</p><p class='related'>See above</p>"
     "<div class='social-policy'><p>On housing</p></div></article>", [SENTENCE, "Up 2%", "See above", "On housing"]),
    ("<div class='content'><h1>Title</h1><p>{0}</p><p>{0}</p><h2>Sources</h2><ul><li><a href='/a'>Report</a></li>"
     "<li><a href='/b'>Law</a></li></ul></div>", ["Title", SENTENCE, SENTENCE, "Sources", "Report", "Law"]),
    ("<div class='site-header'>Site</div><div class='main-nav'><p>Home</p></div><div><p>{0}</p><p>{0}</p></div>"
     "<div class='left-sidebar'><p>Weather</p></div><div class='page-footer'>Imprint</div><div id='header'>Top</div>"
     "<div class='site-footer'>Us</div>", [SENTENCE] * 2),
    ("<article><div class='widget'><p>{0}</p><p>{0}</p></div><p>End</p></article>", [SENTENCE, SENTENCE, "End"]),
])
def test_nothing_of_an_article_is_lost(page, kept):
    assert html_text.main_text(PAGE % page.format(SENTENCE)).split("\n\n") == kept


def test_deeply_nested_pages_take_little_time():
    start = time.perf_counter()
    text = html_text.main_text("<main>" + "".join(f"<div><p>Part {i}, of many.</p>" for i in range(8000)) + "</div>" * 8000)
    assert text.count("\n\n") == 7999 and time.perf_counter() - start < 5


def test_pages_with_nothing_to_extract(spark):
    odd = [(1, "u", None), (2, None, ""), (None, "u", "plain words"), (4, "u", "<p>cut &am"), (5, "u", PAGE % ""),
           (6, "u", "<div>" * 3000 + "deep" + "</div>" * 3000), (1, "u", "<p>1 &lt; 2")]
    frame = spark.createDataFrame([(*r, 0) for r in odd], "page_id long, url string, html string, n_chars int")
    found = html_text.extract_pages(frame).collect()
    assert [r.text for r in found] == ["", "", "plain words", "cut &am", "", "deep", "1 < 2"]
    assert [r.n_chars for r in found] == [0, 0, 11, 7, 0, 4, 5]
    assert html_text.extract_pages(frame.limit(0)).count() == 0


def test_a_prompt_that_all_items_share_leads_nowhere(spark, words):
    """Invented questions after one instruction, which many texts hold too."""
    prompt = words(17)
    items = spark.createDataFrame([(i, f"{prompt} {words(20)}") for i in range(60)], "item_id long, text string")
    texts = [f"{words(9)} {prompt} {words(30)}" for _ in range(80)] + [r.text for r in items.limit(2).collect()]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    every = decontamination.benchmark_items(items)
    marks = decontamination.item_marks(every, 0.8)
    passages = decontamination.marked_passages(docs, [r.h for r in marks.collect()], 40)
    assert len({r.doc_id for r in passages.collect()}) < 10    # some go on with the same word by chance
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()} == {(80, 0), (81, 1)}
