"""Language, quality, url and page-text operators on small rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from roomsense.llm import language_id, page_text, quality, url_filter

WORDS = {"en": "the cat and this that with from there where should".split(),
         "de": "der und nicht über schön eine zwischen größe wird auch".split()}
DOCS = "doc_id long, text string, lang string"


def sentences(lang: str, count: int, seed: int) -> list[str]:
    """Made-up sentences of one language's words."""
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(WORDS[lang], 30)) for _ in range(count)]


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = {name: value.astype(float) for name, value in language_id.new_network(3, 4, rng).items()}
    steps, weights, languages = rng.integers(0, 256, (7, 5)), np.full((7, 5), 1 / 35), np.array([0, 1, 2, 1, 0])
    grads = language_id.gradients(net, steps, weights, languages)

    def loss():
        found = language_id.position_probabilities(net, steps)
        return -(np.log(found[:, languages, np.arange(5)]) * weights).sum()

    for name, grad in grads.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        value = net[name][at]
        net[name][at] = value + 0.01
        above = loss()
        net[name][at] = value - 0.01
        below = loss()
        net[name][at] = value
        assert (above - below) / 0.02 == pytest.approx(grad[at], rel=0.02, abs=1e-5)


def test_language_of_held_out_texts(spark):
    known = [(k, text, lang) for lang in WORDS for k, text in enumerate(sentences(lang, 40, 1))]
    net, languages = language_id.fit_language_model(spark.createDataFrame(known, DOCS), rounds=80)
    assert languages == ["de", "en"]
    asked = [(k, text, lang) for lang in WORDS for k, text in enumerate(sentences(lang, 20, 2))]
    asked += [(90, None, None), (91, "", "en"), (92, "12 !? 34", "en"), (93, "the " * 50_000, "en"), (93, "the", "en")]
    found = language_id.predict_language(spark.createDataFrame(asked, DOCS), net, languages).collect()
    assert len(found) == len(asked)
    for row in found:
        if row.doc_id in (90, 91, 92):
            assert (row.lang_pred, row.score) == ("und", 0.0)
        else:
            assert row.lang_pred == row.lang and 0.5 < row.score <= 1


def test_copies_of_a_text_do_not_fill_the_training_sample(spark):
    # A hash of the text alone would draw all copies of it or none.
    copied = [(k, f"copy {k % 5}", "en") for k in range(4000)]
    others = [(k, text, "de") for k, text in enumerate(sentences("de", 10, 5))]
    texts, langs = language_id.training_sample(spark.createDataFrame(copied + others, DOCS), 200)
    assert langs.count("de") == 10 and 140 < langs.count("en") <= 190
    assert len({text for text, lang in zip(texts, langs) if lang == "en"}) == 5


def test_language_without_rows_or_labels(spark):
    empty = spark.createDataFrame([], DOCS)
    assert language_id.fit_language_model(empty) == ({}, [])
    one = spark.createDataFrame([(1, "words", None)], DOCS)
    assert language_id.predict_language(one, {}, []).first().lang_pred == "und"
    assert language_id.keep_clear_language(empty, {}, []).count() == 0


def test_quality_votes(spark):
    good, bad = sentences("en", 60, 3), [" ".join([word] * 20) + " ###" for word in WORDS["en"] * 6]
    rows = [(k, text) for k, text in enumerate(good + bad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 60)) for k, _ in rows if k % 3], "doc_id long, quality int")
    model = quality.fit_quality_model(*quality.labelled_sample(docs, labels, 1000))
    # A column that is named like a result is replaced by it.
    scored = quality.score_quality(docs.selectExpr("*", "'x' AS score"), model).collect()
    assert all((row.score >= 0.3) == (row.doc_id < 60) for row in scored)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "ab"), (3, "ab")], "doc_id long, text string")
    prior = model.labels.mean()
    assert [row.score for row in quality.score_quality(odd, model).collect()] == pytest.approx([prior] * 4)
    assert quality.fit_quality_model(quality.FeatureRows([]), np.array([])).scores(quality.text_features(
        np.frombuffer(b"abcdef", np.uint8), np.array([0, 6]))) == [0.5]


def test_labelled_sample_has_a_bounded_size(spark):
    texts = [*sentences("en", 3, 6), "long " * 100_000, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, k) for k in range(len(texts))], "doc_id long, quality int")
    features, values = quality.labelled_sample(docs, labels, 10)
    assert len(features) == len(texts)
    for row, value in zip(np.concatenate(list(features.blocks(2))), values):
        data = np.frombuffer(texts[int(value)].encode(), np.uint8)
        assert (row == quality.text_features(data, np.array([0, len(data)]))[0]).all()


def test_cosines_are_exact():
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(WORDS["en"], 12)).encode() for _ in range(40)]
    labels = rng.integers(0, 2, 40)
    features = [quality.text_features(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0] for text in texts]
    model = quality.fit_quality_model(quality.FeatureRows(list(map(quality.packed, features))), labels)
    shares = quality.text_features(np.frombuffer(texts[3], np.uint8), np.array([0, len(texts[3])]))
    own = (shares @ model.projection)[0]
    cosines = np.array([own @ other / np.linalg.norm(own) for other in model.labelled])
    nearest = np.argsort(-cosines)[:model.neighbours]
    weights = cosines[nearest].astype(float) ** quality.SHARPNESS
    assert model.scores(shares)[0] == pytest.approx((weights * labels[nearest]).sum() / weights.sum(), rel=1e-4)


PAGES = "page_id long, url string, html string"


def test_url_rules(spark):
    urls = ["https://A.Com/x", "http://m.example.com/en/1?q=/de/", "http://www.example.com/en/1#a", "http://b.net/es/",
            "http://b.net/fr/x", "http://b.net/es", "http://c.org", "mailto:x", None, "http://notexample.com/en/1"]
    rows = spark.createDataFrame([(k, url, None) for k, url in enumerate(urls)], PAGES)
    found = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in url_filter.judge_urls(rows).collect()}
    assert found == {
        0: ("a.com", "/x", "com/", "allow"), 1: ("m.example.com", "/en/1", "example.com/en/", "block"),
        2: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 3: ("b.net", "/es/", "net/es/", "block"),
        4: ("b.net", "/fr/x", "net/fr/", "block"), 5: ("b.net", "/es", None, "block"), 6: ("c.org", "", None, "allow"),
        7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("notexample.com", "/en/1", "com/", "allow")}
    assert url_filter.judge_urls(spark.createDataFrame([], PAGES)).count() == 0


def test_trust_follows_links_and_distrust_goes_back(spark):
    link = '<a href="https://{}/x">'.format
    rows = [(1, "http://good.com/", link("Friend.org")), (2, "http://friend.org/", link("far.org")),
            (3, "http://far.org/", ""), (4, "http://bad.net/es/", ""), (5, "http://farm.org/", link("bad.net") * 3),
            (6, "http://farm.org/2", "<a href='/own'>")]
    found = {row.page_id: row for row in url_filter.judge_urls(spark.createDataFrame(rows, PAGES)).collect()}
    damping = url_filter.DAMPING
    assert found[2].trust == pytest.approx((1 - damping) * damping)
    assert found[3].trust == pytest.approx((1 - damping) * damping ** 2)
    assert found[5].distrust == found[6].distrust == pytest.approx((1 - damping) * damping)
    assert [found[k].verdict for k in range(1, 7)] == ["allow", "allow", "allow", "block", "block", "block"]


@pytest.mark.parametrize("size", [2, 60])
def test_all_hosts_around_a_blocked_one_are_blocked(spark, size):
    link = '<a href="https://{}/x">'.format
    farm = [(k, f"http://farm{k}.org/", link("bad.net") + link(f"farm{(k + 1) % size}.org")) for k in range(size)]
    fans = [(100 + k, f"http://fan{k}.org/", link("good.com")) for k in range(size)]
    rows = [*farm, *fans, (200, "http://bad.net/es/", ""), (201, "http://good.com/", ""),
            (202, "http://mixed.org/", link("bad.net") + link("good.com") * 3)]
    found = {row.page_id: row.verdict for row in url_filter.judge_urls(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == ({k: "block" for k in range(size)} | {100 + k: "allow" for k in range(size)}
                     | {200: "block", 201: "allow", 202: "allow"})


def test_distrust_fades_along_a_neutral_chain(spark):
    link = '<a href="https://{}/x">'.format
    elsewhere = "".join(link(f"other{n}.org") for n in range(50))
    rows = [(k, f"http://host{k}.org/", elsewhere + link(f"host{k + 1}.org" if k < 7 else "bad.net")) for k in range(8)]
    rows.append((8, "http://bad.net/es/", ""))
    found = {row.page_id: row.verdict for row in url_filter.judge_urls(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {k: "allow" for k in range(8)} | {8: "block"}


def test_scores_equal_a_dense_iteration(spark):
    rng = np.random.default_rng(6)
    hosts = [f"h{n}.{'com' if n < 4 else 'org'}" for n in range(12)] + ["bad.net", "worse.net"]
    links = rng.integers(0, 4, (14, 14)) * (rng.random((14, 14)) < 0.3)
    np.fill_diagonal(links, 0)
    rows = [(n, f"http://{host}/es/", "".join(f"<a href='//{hosts[to]}/'>" * links[n, to] for to in range(14)))
            for n, host in enumerate(hosts)]
    share = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
    seeds = {"trust": np.array([host.endswith(".com") for host in hosts], float),
             "distrust": np.array([host.endswith(".net") for host in hosts], float)}
    found = {row.page_id: row for row in url_filter.judge_urls(spark.createDataFrame(rows, PAGES)).collect()}
    for kind, passing in (("trust", share.T), ("distrust", share)):
        start = scores = (1 - url_filter.DAMPING) * seeds[kind]
        for _ in range(url_filter.ROUNDS):
            scores = start + url_filter.DAMPING * passing @ scores
        assert [found[n][kind] for n in range(14)] == pytest.approx(scores.tolist())


PAGE = """<!DOCTYPE html><html><head><title>Head words here</title><script>var t="</p>";</script></head><body>
<header><h2>Site name</h2></header><nav><ul><li><a href="/a">Menu one two three</a></li></ul></nav>
<div class="cookie-notice">We use cookies and many other things on this page, read on</div>
<article><h1>A &amp; B</h1><p>First <b>bold</b>ly said.<br><p>Second&nbsp;part
  goes   on.</p><div class="ad">Buy this now</div><p>End.</article>
<section id="comments"><p>I liked this article very much indeed and more</p></section>
<aside>Other stories you may like to read today</aside><footer>&copy; Someone</footer></body></html>"""


def test_page_text(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p></p>"), (5, "u", PAGE), (6, "u", "plain words")]
    found = {row.page_id: row for row in page_text.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    expected = "A & B First boldly said. Second part goes on. End."
    assert found[1].text == found[5].text == expected and found[1].n_chars == len(expected)
    assert [found[k].text for k in (2, 3, 4, 6)] == ["", "", "", "plain words"]


BODY = "<h2>The title</h2>" + "<p>Made-up words of an article that go on for a while.</p>" * 4 \
    + "<ul><li>a list of words in the article itself</li><li>and some more of these words here</li></ul><p>The end."
BODY_TEXT = "The title" + " Made-up words of an article that go on for a while." * 4 \
    + " a list of words in the article itself and some more of these words here The end."


@pytest.mark.parametrize("name", ["wrapper no-sidebar", "has-sidebar", "ad-free"])
@pytest.mark.parametrize("heading", ["h1", "h2"])
def test_an_article_survives_the_class_of_its_wrapper(spark, name, heading):
    comments = '<div class="comments"><article class="comment">I liked this very much</article></div>'
    page = f'<body><div class="{name}"><div class="sidebar">Other things</div>{BODY}</div><footer>F</footer></body>'
    if heading == "h1":
        page = page.replace("h2", "h1").replace("The end.", "The end." + comments)
    found = page_text.extract_main_text(spark.createDataFrame([(1, "u", PAGE), (2, "u", page)], PAGES)).collect()
    assert found[1].text == BODY_TEXT


def test_the_scan_leaves_unnamed_menus_out(spark):
    menu = "<div><ul>" + "".join(f'<li><a href="/{n}">Link {n}</a></li>' for n in range(9)) + "</ul></div>"
    labelled = [(n, "u", f"<body>{menu}<article>{BODY}</article>{menu}</body>") for n in range(30)]
    rows = [*labelled, (99, "u", f"<body>{menu}<div>{BODY}</div>{menu}</body>")]
    found = page_text.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()
    assert {row.text for row in found} == {BODY_TEXT}


def test_best_region_is_the_maximum():
    rng = np.random.default_rng(2)
    costs = {"p": 0.5, "li": 3.0}
    for _ in range(200):
        parts = [(str(rng.choice(["p", "li"])), "w " * int(rng.integers(0, 4))) for _ in range(8)]

        def total(first, last):
            words = sum(len(text.split()) for _, text in parts[first:last + 1])
            return words - sum(costs[name] for name, _ in parts[first:last + 1])

        first, last = page_text.best_region(parts, costs)
        best = max(total(a, b) for a in range(8) for b in range(a, 8))
        assert total(first, last) == pytest.approx(best) if best > 0 else (first, last) == (0, 7)
