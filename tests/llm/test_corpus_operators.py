"""Corpus operators against brute force on small rows made for the test, odd ones included."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from event_tiers.llm import (
    benchmark_leaks,
    bwt,
    byte_pairs,
    byte_shards,
    components,
    language,
    main_text,
    near_vectors,
    quality,
    shingle_join,
    url_rules,
)
from event_tiers.llm.storage import stored

DOCS = "doc_id long, text string, size int, shard string, path string"


def documents(spark, texts):
    """Texts numbered from 0, with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "x", None) for i, t in enumerate(texts)], DOCS)


def prose(seed, n, words=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(words)}" for _ in range(n))


ODD = [None, "", " \n\t ", "one", "One two", "é" * 900, "ab " * 3000]


def test_components_reach_the_smallest_node(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 103), (103, 101), (200, 200)]
    found = {r["node"]: r["component"] for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 103: 100}


def test_url_rules(spark):
    rules = [("allow", "com", "/"), ("block", "a.com", "/x/"), ("allow", "b.a.com", "/x/"), ("block", "net", "/x/")]
    urls = [None, "", "a.com/x/", "http://a.com", "http://A.com/x/1?q", "s://b.a.com/x/", "s://z.b.a.com/y#f", "s://aa.com/x/", "s://q.net/x/", "s://net/x", "s://com./x/"] * 2
    pages = spark.createDataFrame([(i, u, "c", "d") for i, u in enumerate(urls)], "page_id long, url string, host string, verdict string")
    for row in url_rules.judge_urls(pages, url_rules.rule_table(spark, rules)).collect():
        fits = [(len(h + p), h + p, v) for v, h, p in rules if (row.host == h or row.host.endswith("." + h)) and row.path.startswith(p)]
        assert (row.rule, row.verdict) == max(fits, default=(0, None, "allow"))[1:]
    assert {r.verdict for r in url_rules.judge_urls(pages, url_rules.rule_table(spark, [])).collect()} == {"allow"}
    assert url_rules.judge_urls(pages.limit(0), url_rules.rule_table(spark, rules)).count() == 0


def test_shards_have_near_equal_bytes(spark):
    texts = ODD + ["copy " * 50] * 300 + [prose(i, 5 + i % 60) for i in range(300)]
    rows = byte_shards.shard_by_bytes(documents(spark, texts), 7).toPandas()
    totals = rows.groupby("shard")["size"].sum()
    assert len(rows) == len(texts) and len(totals) == 7
    assert totals.max() - totals.min() <= 2 * rows["size"].max()
    assert all(sorted(x) == list(range(len(x))) for _, x in rows.groupby("shard")["slot"])
    assert byte_shards.shard_by_bytes(documents(spark, texts).limit(0), 7).count() == 0


def test_main_text_leaves_out_everything_around_the_article():
    html = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies on this page.</div><main><article><h1>A &amp; B</h1><p>First   paragraph,
    long enough to <b>count</b> as text.<p>Second one, <a href=x>linked</a> &eacute;, also of some length.</article>
    <section id=comments><p>I am a reader and I write a long comment on all of this here.</p></section></main>
    <aside>More</aside><script>var a = "</p>";</script><form>Name</form><footer>&copy; Site</footer></body></html>"""
    want = "A & B\nFirst paragraph, long enough to count as text.\nSecond one, linked é, also of some length."
    assert main_text.main_text(html) == want
    assert main_text.main_text(html[: html.index("</article>")]) == want
    assert [main_text.main_text(x) for x in (None, "", "<div>", "<a", "plain")] == ["", "", "", "", "plain"]


# Story and readers' remarks are made up for the tests.
STORY = "".join(f"<p>Paragraph {i} of a story that is long enough to count as the text of this page.</p>" for i in range(6))
LINES = "\n".join(f"Paragraph {i} of a story that is long enough to count as the text of this page." for i in range(6))
REMARKS = "".join(f"<article class=comment><p>Reader {i} writes a remark on all of this, and it is rather long.</p></article>" for i in range(9))


@pytest.mark.parametrize("page", [
    f"<form id=aspnetForm><nav><a href=/>Home</a></nav><div>{STORY}</div><footer>Site</footer></form>",
    f"<div class='has-sidebar'><div>{STORY}</div><div class=sidebar><p>More of this site</p></div></div>",
    f"<div class='post comments-open'><article>{STORY}</article><section id=comments>{REMARKS}</section></div>",
    f"<form><div class='page has-sidebar'><main>{STORY}</main></div></form><div><p>{'Some other words. ' * 60}</p></div>",
    f"<div class=widget><div>{STORY}</div></div>",
])
def test_main_text_inside_a_wrapper_named_like_an_aside(page):
    assert LINES in main_text.main_text(f"<html><body>{page}</body></html>")
    assert "Reader" not in main_text.main_text(page) and "this site" not in main_text.main_text(page)


def test_main_text_leaves_out_longer_comments_and_teasers():
    teaser = "<div class=sidebar><article><p>A teaser for another story on this site.</p></article></div>"
    for page in (f"<div>{STORY}</div><div id=comments>{REMARKS}</div>{teaser}", f"<article>{STORY}</article><div id=comments>{REMARKS}</div>{teaser}"):
        assert main_text.main_text(f"<html><body>{page}</body></html>") == LINES


def test_byte_pairs_equal_the_reference_encoder(spark):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ODD + [prose(1, 50), "I'll <|endoftext|>  42!", "x" * 3000, "日本語 текст"]
    rows = byte_pairs.decode(byte_pairs.encode(documents(spark, texts), ranks), ranks).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == known.encode_ordinary(text)
        assert row.data == text.encode()
    assert len(rows) == len(texts)


def test_language_by_nearest_centroid(spark):
    words = {"aa": ["the", "and", "with", "house"], "bb": ["der", "und", "mit", "haus"]}
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choices(words[lang], k=30)), lang) for i in range(80) for lang in words]
    rows = [(i, t, lang) for i, (_, t, lang) in enumerate(rows)] + [(900, None, "aa"), (901, "the", None)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = ["the house and the house", "der und haus mit", None, "", "12 !"]
    found = language.identify(documents(spark, tests), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["aa", "bb", "und", "und", "und"]
    assert [r.rejected for r in found] == [False, False, True, True, True]
    none = language.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in language.identify(documents(spark, tests), none).collect()} == {"und"}


def test_blank_labelled_texts_do_not_loosen_a_language(spark):
    words = {"aa": ["the", "and", "with", "house"], "bb": ["der", "und", "mit", "haus"]}
    draw = random.Random(3)
    rows = [(" ".join(draw.choices(words[lang], k=30)), lang) for _ in range(80) for lang in words]
    schema = "doc_id long, text string, lang string"
    clean = language.fit(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], schema))
    rows += [(t, lang) for t in ("", " \n", "12 !", "\u2192 \u2014") * 3 for lang in (*words, "cc")]
    model = language.fit(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], schema))
    assert model.languages == clean.languages and (model.limits > 0).all()
    assert np.allclose(np.linalg.norm(model.centroids, axis=1), 1, atol=1e-3)
    found = language.identify(documents(spark, ["the house and the house", "\u044d\u0442\u043e \u0442\u0435\u043a\u0441\u0442 the"]), model)
    assert [r.rejected for r in found.orderBy("doc_id").collect()] == [False, True]


def test_quality_rules_separate_held_out_texts(spark):
    texts = [prose(i, 80) if i % 2 else prose(i, 80).upper() + "!!" for i in range(200)] + ODD
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(203, None)], "doc_id long, quality int")
    from pyspark.sql import functions as F

    found = quality.score_documents(documents(spark, texts), labels, learn=F.col("doc_id") % 5 != 0).toPandas().set_index("doc_id")
    assert len(found) == len(texts) and found.score.between(0, 1).all()
    assert all(found.predicted[i] == i % 2 for i in range(0, 200, 5))
    assert quality.fit(spark.createDataFrame([], "stats array<double>, label int")).rules == []


def shingle_set(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
    words = [w.lower() for w in words]
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def grouped(nodes, linked):
    own = {n: n for n in nodes}
    for _ in nodes:
        new = {n: min([own[n], *(own[m] for m in linked[n])]) for n in nodes}
        if new == own:
            break
        own = new
    return own


def test_shingle_join_finds_exactly_the_similar_texts(spark):
    texts = list(ODD) + ["one", "ONE  two"]
    for i in range(12):
        words = prose(i, 20 + 25 * i, 5000).split()
        for cut in range(8):
            changed = list(words)
            for j in range(cut):
                changed[(j * 37) % len(words)] = f"new{j}"
            texts.append(" ".join(changed))
    sets = [shingle_set(t) for t in texts]
    linked = [[j for j, b in enumerate(sets) if a and b and i != j and 100 * len(a & b) >= 90 * len(a | b)] for i, a in enumerate(sets)]
    want = grouped(range(len(texts)), linked)
    rows = shingle_join.similar_texts(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), want[i]) for i, s in enumerate(sets)}
    assert shingle_join.similar_texts(documents(spark, texts).limit(0)).count() == 0


def test_a_large_group_of_near_copies_is_not_compared_pair_by_pair(spark, monkeypatch):
    draw = random.Random(6)
    base, texts = prose(1, 200, 5000).split(), []
    for i in range(300):
        changed = list(base)
        for at in draw.sample(range(200), 1 if i % 5 == 0 else 3):  # most texts are similar to one in five only
            changed[at] = f"new{i}"
        texts.append(" ".join(changed))
    links = []

    def kept(df, name):
        out = stored(df, name)
        if name == "shingle-links":
            links.append(out.count())
        return out

    monkeypatch.setattr(shingle_join, "stored", kept)
    found = shingle_join.similar_texts(documents(spark, texts), size=5, percent=80).collect()
    sets = [{tuple(t.split()[i : i + 5]) for i in range(196)} for t in texts]
    linked = [[j for j, b in enumerate(sets) if i != j and 100 * len(a & b) >= 80 * len(a | b)] for i, a in enumerate(sets)]
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(grouped(range(len(texts)), linked).values()))
    assert sum(links) < sum(map(len, linked)) / 10, (links, sum(map(len, linked)))


@pytest.mark.parametrize("percent", [80, 90])
@pytest.mark.parametrize("texts", [1, 10**5, 10**10, 10**16])
def test_similar_sets_share_a_key_however_many_texts_there_are(percent, texts):
    draw = np.random.default_rng(percent)
    segments = shingle_join.Segments(percent, texts)
    for _ in range(300):
        either = int(draw.integers(1, 40) ** 2)
        hashes = np.unique(draw.integers(0, 2**64, either, np.uint64))
        differ = len(hashes) * (100 - percent) // 100  # the most that similar sets can have
        of = draw.permutation(len(hashes))[:differ]
        cut = int(draw.integers(0, differ + 1))
        one, other = np.delete(hashes, of[:cut]), np.delete(hashes, of[cut:])
        assert np.intersect1d(segments.keys(one), segments.keys(other)).size
    if percent == 80:  # many texts make keys that fewer of them share worth their cost
        assert any(tolerant for _, tolerant in segments.plans.values()) == (texts > 10**5)


@pytest.mark.parametrize("most", [1, 7, 1000])
def test_buckets_of_any_size_stay_connected(most):
    draw = np.random.default_rng(4)
    rows = pd.DataFrame({"key": draw.integers(0, 30, 200) ** 2 // 50, "set_id": draw.integers(-40, 40, 200)})
    rows = pd.concat([rows, pd.DataFrame({"key": [90, 90, 91], "set_id": [5, 5, 6]})])  # keys of one set
    batches = [rows.iloc[i : i + 9] for i in range(0, len(rows), 9)]
    found = pd.concat(shingle_join._shared_buckets(iter([rows[:0], *batches]), most))
    for key, own in rows.groupby("key")["set_id"]:
        sets, part = set(own), found[found.key == key]
        assert set(part.set_id) == (sets if len(sets) > 1 else set())
        assert (part.leader <= part.set_id).all()
        # Every set but the smallest hangs under a smaller one.
        assert set(part[part.leader < part.set_id].set_id) == sets - {min(sets)}
    assert sum(map(len, shingle_join._shared_buckets(iter([]), most))) == 0


def test_merged_transforms_find_all_repeated_strings():
    draw = random.Random(5)
    base = bytes(draw.choices(b"ab", k=1200))
    texts = [base[a : a + draw.randrange(390, 600)] for a in draw.choices(range(700), k=15)] + [b"ab" * 300, b"", b"x"]
    seen = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    want = [[i for i in range(len(t) - 399) if seen[t[i : i + 400]] > 1] for t in texts]
    assert [x.tolist() for x in bwt.repeated_starts(texts, 400, shard_bytes=2000)] == want


def test_pipeline_removes_a_repeated_passage_of_fifty_short_words(spark):
    import corpus_pipeline

    passage = prose(99, 52, 90)
    texts = [prose(i, 90, 5000) + " " + passage + " " + prose(i + 50, 90, 5000) for i in range(3)]
    assert len(passage) < 400
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    rows = corpus_pipeline.without_repeated_passages(spark, docs, "").collect()
    assert {r.doc_id: r.text for r in rows} == {i: t.replace(passage + " ", "") for i, t in enumerate(texts)}
    assert all(r.n_chars == len(r.text) for r in rows)


def test_vector_links(spark):
    draw = np.random.default_rng(2)
    points = [p + 0.25 * draw.normal(size=16) for p in draw.normal(size=(30, 16)) for _ in range(12)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, 1.0], [float("inf"), 1.0]]
    rows = [p.astype(np.float32).tolist() for p in points] + [points[0].astype(np.float32).tolist()] * 5 + odd
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    found = near_vectors.link_vectors(frame).toPandas().set_index("vec_id").sort_index()
    units = np.array(rows[: -len(odd)])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    want = near.sum(axis=1)
    got = found.n_links[: len(units)].to_numpy()
    assert (got <= want).all() and got.sum() >= 0.98 * want.sum()
    alone = found[len(units) :]
    assert (alone.n_links == 0).all() and alone.kept.all()
    assert near_vectors.link_vectors(frame.limit(0)).count() == 0


def test_vector_links_inside_a_large_dense_group(spark):
    draw = np.random.default_rng(3)
    center = draw.normal(size=64)
    dense = center / np.linalg.norm(center) + 0.034 * draw.normal(size=(3000, 64))  # pair cosine about 0.93
    points = np.vstack((dense, draw.normal(size=(6000, 64))))
    frame = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(points)), "embedding": points.tolist()}))
    found = near_vectors.link_vectors(frame).toPandas().set_index("vec_id").sort_index()
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    want = (units @ units.T >= 0.9).sum(axis=1) - 1
    assert (found.n_links <= want).all() and found.n_links.sum() >= 0.98 * want.sum(), found.n_links.sum() / want.sum()


def test_benchmark_items_are_found_in_documents(spark):
    items = [prose(i, 30 + i, 5000) for i in range(6)]
    changed = items[5].split()
    changed[0] = "other"
    texts = ODD + [prose(70, 90), prose(71, 60) + " " + items[0].upper() + ", " + prose(72, 9), items[1], prose(73, 50) + " " + " ".join(changed), " ".join(items[2].split()[:12])]
    known = spark.createDataFrame([*enumerate(items), (7, None), (8, "too short"), (0, items[0])], "item_id long, text string")
    found = benchmark_leaks.find_leaks(documents(spark, texts), known).collect()
    first = len(ODD)
    assert {(r.doc_id, r.item_id) for r in found} == {(first + 1, 0), (first + 2, 1), (first + 3, 5)}
    assert benchmark_leaks.find_leaks(documents(spark, texts), known.limit(0)).count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark):
    import corpus_pipeline

    schema = "doc_id long, text string, lang string, source string, n_chars long, cut string"
    clean = [prose(i, 60, 5000) for i in range(20)]
    rows = [(i, t, "en", "s", len(t or ""), "x") for i, t in enumerate(clean + [clean[0], None, ""])]
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "cut"]
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == set(range(20))
    assert all(hashlib.sha256(kept[i].text.encode()).digest() == hashlib.sha256(t.encode()).digest() for i, t in enumerate(clean))


def test_workers_get_few_texts_at_once(spark):
    """However many rows a task has, a worker holds no more than a thousand whole texts."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    sizes = lambda batches: (pd.DataFrame({"n": [len(batch)]}) for batch in batches)
    try:
        for given, most in (("10000", 1000), ("0", 1000), ("300", 300)):
            spark.conf.set(name, given)
            found = stored(spark.range(2500).coalesce(1).mapInPandas(sizes, "n long"), "batch-sizes").collect()
            assert max(r["n"] for r in found) == most and sum(r["n"] for r in found) == 2500
    finally:
        spark.conf.set(name, before)
