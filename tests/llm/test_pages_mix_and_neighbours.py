"""Main text of invented pages, balanced mixes, and neighbours against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from registrar.llm import html_text, mixing, neighbours

PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>{open}<h1>A&amp;B &lt;news&gt;</h1>
<p>First  line<b> bold</b>&nbsp;text
goes on here.</p><div class="ad">Buy now</div><form><p>Your name</p></form><p>Last.</p>{close}
<section id="comments"><p>I disagree with all of this</p></section><aside>More</aside><footer>&copy; us</footer></body></html>"""
TEXT = "A&B <news>\nFirst line bold text goes on here.\nLast."


def test_main_text(spark):
    pages = [PAGE.format(open="<article>", close="</article>"), PAGE.format(open="<div>", close="</div>"), None, "", "<p", "plain words", "<nav>x"]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "i int, html string")
    costs = html_text.learn_costs(df)
    found = [r[0] for r in df.orderBy("i").select(html_text.main_text_column(F.col("html"), costs)).collect()]
    assert found == [TEXT, TEXT, "", "", "<p", "plain words", ""]


def test_targets_reshare_what_a_source_cannot_take():
    assert mixing.targets([100, 100, 100], [5, 2, 1], 3) == pytest.approx([187.5, 75, 37.5])
    assert mixing.targets([10, 100, 0, 190], [5, 2, 1, 1], 3) == pytest.approx([30, 180, 0, 90])


def test_mix_comes_near_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "PART", 100)
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), int(rng.paretovariate(1.5) * 10), "x") for i in range(3000)] + [(9999, "c", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words int, size string")
    found = mixing.mix(docs, F.col("words")).collect()
    assert len(found) == len(rows) and max(r["copies"] for r in found) <= 3
    for source in ("a", "b", None):
        own = [r for r in found if r["row"]["source"] == source]
        assert sum(r["copies"] * r["size"] for r in own) == pytest.approx(own[0]["target"], rel=0.02)
        expected = len(own) * own[0]["target"] / own[0]["source_size"]
        assert sum(r["copies"] for r in own) == pytest.approx(expected, abs=4)
    again = mixing.mix(docs.repartition(5), F.col("words")).collect()
    assert {r["row"]["doc_id"]: r["copies"] for r in again} == {r["row"]["doc_id"]: r["copies"] for r in found}


def test_nearest_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 300)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1000, 16)).astype(np.float32)
    vectors[500:560] = vectors[7]  # ties: the smaller ids are wanted
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(df, df.where("vec_id % 20 = 0"), count=20).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    exact, hits = vectors.astype(float) @ vectors.astype(float).T, 0
    assert set(found) == set(range(0, 1000, 20))
    for query, ranks in found.items():
        wanted = sorted((i for i in range(1000) if i != query), key=lambda i: (-exact[query, i], i))[:20]
        assert list(sorted(ranks)) == list(range(1, 21))
        assert all(score == pytest.approx(exact[query, i]) for i, score in ranks.values())
        hits += len({i for i, _ in ranks.values()} & set(wanted))
    assert hits > 0.95 * 20 * len(found)
    assert [i for i, _ in (found[500][k] for k in range(1, 21))] == [7, *range(501, 520)]


def test_quotes_in_tags_only_count_after_an_equals_sign():
    costs = {"p": 0.1, "article": 0.1}
    assert html_text.main_text("<article><p title=don't>It's here</p><p>more words follow now</p></article>", costs) == "It's here\nmore words follow now"
    assert html_text.main_text("<p title='a > b'>one two</p><p>three " + "<a " * 50_000, costs) == "one two\nthree" + " <a" * 50_000
