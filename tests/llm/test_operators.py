"""Text preparation operators against brute force, the tokenizer libraries and held-out labels.

All texts here are made up for the tests.
"""

import itertools
import math
import os
import random
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorium.llm import (
    decontamination,
    graph,
    hamming_search,
    hilbert_shards,
    html_extraction,
    jaccard_join,
    language_model,
    packing,
    quality,
    token_counts,
    toxicity,
)
from sensorium.llm.text import word_hashes

DOCS = "doc_id long, text string, lang string, source string, component_id string"
WORDS = ["river", "stone", "lamp", "wind", "north", "paper", "glass", "field", "cloud", "bread", "iron", "song", "Été", "42,"]


def docs_of(spark, texts):
    """Documents with an extra column whose name clashes with an output column."""
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, f"src{i % 3}", "x") for i, t in enumerate(texts)], DOCS)


def prose(seed, n):
    return " ".join(random.Random(seed).choices([a + b for a in WORDS for b in WORDS], k=n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 80).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (3, 20, 60)]
    far = " ".join(base[:40]) + " " + prose(2, 40)
    return [None, "", " \n ", "one two", "One  two", " ".join(base), " ".join(base), *near, far, prose(3, 3000), "ends with space "]


def sets_of(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(texts):
    sets, label = [sets_of(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return [(i, len(s), x) for i, (s, x) in enumerate(zip(sets, label))]


@pytest.mark.parametrize("region_shingles", [1 << 21, 150])
def test_near_duplicates_equal_brute_force(spark, texts, region_shingles):
    found = jaccard_join.near_duplicates(docs_of(spark, texts), region_shingles=region_shingles)
    assert sorted(map(tuple, found.collect())) == brute_components(texts)


def test_regions_connect_like_all_pairs():
    rng = np.random.default_rng(5)
    centres = [rng.choice(10_000, 100, replace=False) for _ in range(4)]
    sets = []
    for k in range(120):
        own = centres[k % 4].copy()
        own[rng.choice(100, rng.integers(0, 16), replace=False)] = rng.integers(10_000, 20_000)
        sets.append(np.unique(own).astype(np.uint64))
    want = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        common = len(np.intersect1d(sets[a], sets[b]))
        if common * 5 >= 4 * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((want[a], want[b]))
            want = [low if x == high else x for x in want]
    assert jaccard_join.connect(sets, np.arange(len(sets)), np.arange(0)).tolist() == want


def test_parts_of_a_region_keep_every_link():
    for seed in range(20):
        rng = np.random.default_rng(seed)
        cores = [rng.integers(0, 1 << 40, rng.integers(5, 120)) for _ in range(3)]
        sets = []
        for k in range(60):
            core = cores[rng.integers(3)]
            own = rng.integers(0, 60 if k % 2 else 1 << 40, rng.integers(1, 25))
            sets.append(np.unique(np.concatenate((core[rng.random(len(core)) < rng.choice([1, 0.97, 0.9])], own)).astype(np.uint64)))
        want = np.arange(60)
        for a, b in itertools.combinations(range(60), 2):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 5 * both >= 4 * (len(sets[a]) + len(sets[b]) - both):
                want[want == max(want[a], want[b])] = min(want[a], want[b])
        assert jaccard_join.connect(sets, np.arange(60), np.arange(0)).tolist() == want.tolist()


def test_texts_from_one_template_are_not_compared_pair_by_pair(spark):
    template, n = prose(7, 160), 3000
    texts = [f"{template} {prose(100 + k, 40)}" for k in range(n)]
    texts[17] = texts[4] + " end"
    sets = [np.unique(np.array([hash(s) for s in sets_of(t)], np.int64).view(np.uint64)) for t in texts]
    start = time.monotonic()
    root = jaccard_join.connect(sets, np.arange(n), np.arange(0))
    assert time.monotonic() - start < 20
    assert np.flatnonzero(root != np.arange(n)).tolist() == [17] and root[17] == 4
    found = jaccard_join.near_duplicates(docs_of(spark, texts), region_shingles=1 << 14)
    assert found.where("doc_id <> component_id").select("doc_id", "component_id").collect() == [(17, 4)]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 110)] + [(7, 7)]
    found = dict(map(tuple, graph.components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 110)}


def test_main_text_leaves_out_the_frame(spark):
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a>Home {0}</a></nav>"
            "<div class='cookie-notice'>We use {0}</div><article><h1>Title {0}</h1><p>First&nbsp;&amp; <b>bold\n {0}</b><p>Second</p>"
            "<div class=\"comments\">Nice {0}</div></article><aside>More {0}</aside><footer>Foot</footer></body></html>")
    rows = [(k, "https://a.example/x", page.format(k)) for k in range(4)] + [(4, None, None), (5, "no url", "plain <b>text</b>"), (6, "https://b.example/", "")]
    found = {r.page_id: r.text for r in html_extraction.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Title {k}\n\nFirst & bold {k}\n\nSecond" for k in range(4)} | {4: "", 5: "plain text", 6: ""}


def test_template_finds_the_content_without_an_article(spark):
    page = "<body><div class=top>Shop of things</div><div class=text><p>{}</p></div><div class=end>Call us today</div></body>"
    rows = [(k, "https://c.example/", page.format(prose(k, 40))) for k in range(6)]
    found = {r.page_id: r.text for r in html_extraction.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: prose(k, 40) for k in range(6)}


@pytest.mark.parametrize("page", [
    "<body><div class='layout with-sidebar'><nav>Menu</nav><article><h1>Title</h1><p>{0}</p></article><div class=sidebar>More</div></div></body>",
    "<body><form id='aspnetForm'><div class=menu>Menu</div><div class=text><h1>Title</h1><p>{0}</p></div></form></body>",
    "<body><article><header class='entry-header'><h1>Title</h1></header><p>{0}</p><form>Your mail</form></article></body>"])
def test_wrappers_and_article_headers_are_content(spark, page):
    rows = [(k, "https://d.example/", page.format(prose(k, 40))) for k in range(4)]
    found = {r.page_id: r.text for r in html_extraction.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Title\n\n{prose(k, 40)}" for k in range(4)}


def extracted(spark, pages, host="https://e.example/"):
    rows = [(k, host, page) for k, page in enumerate(pages)]
    return [r.text for r in html_extraction.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


@pytest.mark.parametrize("page, want", [
    # Comments that outweigh the story, on pages without an article.
    ("<body><div class=story><p>{0}</p></div><div class='comments'><div>Ann</div><p>{1} {1} {1}</p></div></body>", "{0}"),
    # Names of parts of the article.
    ("<body><article><div class='article-header'><h1>T {2}</h1></div><p>{0}</p><section id='related-work'>{1}</section></article></body>", "T {2}\n\n{0}\n\n{1}"),
    # The host's own text under a name that says nothing, and an id that differs on every page.
    ("<body><article id=post-{2} class='x post-{2}'><p>{0}</p><div class=c7>Buy our lamps today</div><p>{1}</p></article></body>", "{0}\n\n{1}"),
    ("<body><p title=it's>{0}</p><p alt='a>b' x=\"c>d\">{1}</p></body>", "{0}\n\n{1}"),
    ("<body><article><p>{0}</p><svg><p>{1}</p></article></body><foo", "{0}\n\n{1}"),
])
def test_main_text_of_awkward_pages(spark, page, want):
    parts = [(prose(k, 40), prose(50 + k, 20), k) for k in range(5)]
    assert extracted(spark, [page.format(*part) for part in parts]) == [want.format(*part) for part in parts]


def test_copies_of_an_article_are_no_template(spark):
    page = "<body><article><h1>Title</h1><p>{0}</p></article><div>Copy {1}</div></body>"
    assert extracted(spark, [page.format(prose(1, 50), k) for k in range(6)]) == ["Title\n\n" + prose(1, 50)] * 6


@pytest.mark.parametrize("part, times", [
    ("<div class=comment>word</div>", 40_000), ("<div>word", 40_000), ("<a href='", 100_000), ("</div>", 100_000), ("<svg>word", 40_000), ("<a <b ", 100_000),
    ("<!--", 100_000), ("&am", 100_000), ("<a x=\"1\" ", 100_000)])
def test_large_pages_take_linear_time(part, times):
    start = time.monotonic()
    html_extraction.extract(part * times)
    html_extraction.tokens(part * times + ">")
    assert time.monotonic() - start < 15


def test_maximal_segments_match_their_definition():
    for seed in range(40):
        rng = np.random.default_rng(seed)
        scores = np.where(rng.random(30) < 0.4, rng.integers(1, 9), -1.0)
        hits = np.flatnonzero(scores > 0)
        found = [(a, b) for a, b, _ in toxicity.maximal_segments(hits, scores[hits], cost=1.0)]

        def best(low, high):
            """The definition: the best run, then the same on either side of it."""
            runs = [(scores[a : b + 1].sum(), a - b, -a, a, b) for a in range(low, high) for b in range(a, high)]
            top = max(runs, default=(0,))
            return [] if top[0] <= 0 else best(low, top[3]) + [top[3:]] + best(top[4] + 1, high)

        total = lambda parts: [scores[a : b + 1].sum() for a, b in parts]
        assert total(found) == total(best(0, 30))


@pytest.mark.parametrize("score, label, held", [(toxicity.toxicity, "toxic", 0), (quality.quality, "quality", 1)])
def test_classifiers_on_held_out_labels(spark, sf01, score, label, held):
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", "s", 0)], docs.schema)
    rows = score(docs.union(odd), labels).join(labels, "doc_id", "left").collect()
    assert len(rows) == docs.count() + 2 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    tested = [r for r in rows if r.held_out and r[label] is not None]
    assert sum(r.predicted == r[label] for r in tested) >= 0.9 * len(tested)


def test_classifiers_without_labels(spark, texts):
    docs = docs_of(spark, texts)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.toxicity(docs, none).where("predicted = 0").count() == len(texts)
    assert quality.quality(docs, none).where("predicted = 1").count() == len(texts)


ODD_WORDS = ["<|ENDOFTEXT|>", "<|endoftext|>", "<|startoftext|>.", "W\u030a", "W\u030a,", "ΣΑΣ.", "İstanbul", "ﬁ.", "it's.", "DON'T,", "x²,", "ÀÉ.", "a\u00a0B", "日本.",
             "e\u0301,", "µ.", "1234.", "A1b2,", "...", ",", "_a.", "\u1e9e", "ª,", "K\u0307", "AB,###", "x<|endoftext|>", "N'T!", "a|b|", "É_&&", "don't"]


def test_packing_is_a_gapless_round_trip(spark, texts):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    rng = random.Random(8)
    letters = [chr(c) for c in (*range(33, 127), *range(0xC0, 0x250), *range(0x300, 0x320), 0x85, 0x2028, 0x3A3, 0x1F600)]
    unicode = [" ".join("".join(rng.choices(letters, k=rng.randrange(1, 6))) for _ in range(60)) for _ in range(30)]
    texts = [*texts, "It's THE end... a,b <|endoftext|> ÀÉ, x²."] + [prose(k, 30 + k) for k in range(40)] + [" ".join(ODD_WORDS), *ODD_WORDS, *unicode]
    rows = packing.packed(docs_of(spark, texts).repartition(9), path, capacity=256).collect()
    ids = [[*x.ids, 0] for x in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for doc, want in enumerate(ids):
        parts = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == doc)
        assert parts == [(k, at, min(256, len(want) - at), zlib.crc32(np.array(want[at : at + 256], "<u4").tobytes()))
                         for k, at in enumerate(range(0, len(want), 256))], texts[doc]
    by_sequence = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 256
    assert len(by_sequence) <= 1.1 * sum(map(len, ids)) / 256 + 1


def test_late_merges_take_few_bins(spark, monkeypatch):
    """Texts of more than half a sequence, which can't share one, and a few short ones that fill them up."""
    texts = [prose(k, 70) for k in range(300)] + ["river stone"] * 40
    sizes = []
    merged = packing._merged
    monkeypatch.setattr(packing, "_merged", lambda bins, capacity: sizes.append(bins.count()) or merged(bins, capacity))
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    rows = packing.packed(docs_of(spark, texts).repartition(70), path, capacity=200).collect()
    assert len(sizes) == 3 and sizes[0] > 200 and sizes[1] <= 9 * 10 and sizes[2] <= 2 * 3
    assert len({r.sequence_id for r in rows}) == 300


def test_hilbert_curve_visits_neighbours(spark):
    cells = spark.range(512).select(*[(F.shiftright("id", 3 * k) % 8).cast("int").alias(f"x{k}") for k in range(3)])
    path = [r for r in cells.select("*", hilbert_shards.hilbert_index([F.col(f"x{k}") for k in range(3)], 3).alias("at")).orderBy("at").collect()]
    assert [r["at"] for r in path] == list(range(512))
    assert all(sum(abs(a[k] - b[k]) for k in range(3)) == 1 for a, b in zip(path, path[1:]))


def test_shards_are_even_and_gapless(spark, texts):
    rows = hilbert_shards.hilbert_shards(docs_of(spark, texts), shards=4).collect()
    slots = [sorted(r.slot for r in rows if r.shard == k) for k in range(4)]
    assert all(own == list(range(len(own))) for own in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert {r.doc_id: r["size"] for r in rows} == {i: len((t or "").encode()) + 16 for i, t in enumerate(texts)}


def test_token_counts_by_overlapping_chunks():
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    for text in (prose(1, 2000), "a" * 3000, "  x  y " * 300, "é ü" * 500, "\n\n a \n b" * 300, " " * 3000, "日本語" * 400):
        assert token_counts.count_tokens(model, text, 300, 20) == len(model.encode(text)), text[:20]


def test_hashing_a_long_text_takes_little_memory():
    texts = pa.array(["some words " * 400_000])
    tracemalloc.start()
    words, _ = word_hashes(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(words) == 800_000 and len(np.unique(words)) == 2
    assert peak < 80 << 20


def test_sums_of_many_runs_never_hold_all_picked_rows():
    rng = np.random.default_rng(1)
    rows, picked = rng.integers(0, 9, (500, 64)).astype(np.float32), rng.integers(0, 500, 100_000)
    first = np.flatnonzero(np.append(True, rng.random(99_999) < 0.1))
    tracemalloc.start()
    sums = decontamination._run_sums(rows, picked, first)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (sums == np.add.reduceat(rows[picked], first, axis=0)).all()
    assert peak < rows[picked].nbytes / 2


def test_leaks_and_paraphrases_are_found(spark):
    item = [prose(100 + k, 40) for k in range(6)]
    less = item[1].split()
    less[5:11] = ["reworded"] * 5
    docs = [prose(1, 300) + " " + item[0] + " " + prose(2, 300), prose(3, 90) + " " + " ".join(less), prose(4, 400), None, "", item[2].upper()]
    benchmark = spark.createDataFrame([*enumerate(item), (6, None), (7, "")], "item_id long, text string")
    found = decontamination.benchmark_leaks(docs_of(spark, docs), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (5, 2)}
    assert decontamination.benchmark_leaks(docs_of(spark, docs), benchmark.limit(0)).isEmpty()


def test_leaks_that_many_documents_hold(spark):
    name = lambda seed, n: " ".join(f"w{random.Random(seed * 1000 + k).randrange(4000)}" for k in range(n))
    item = [name(k, 30) for k in range(60)]
    docs = [f"{name(1000 + k, 60)} {item[0] if k % 3 == 0 else ''} {item[1 + k % 59][:60]} {name(3000 + k, 60)}" for k in range(600)]
    benchmark = spark.createDataFrame([*enumerate(item)], "item_id long, text string")
    found = decontamination.benchmark_leaks(docs_of(spark, docs), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, 0) for k in range(0, 600, 3)}


def test_leaks_of_items_longer_than_a_passage(spark):
    name = lambda seed, n: " ".join(f"w{random.Random(seed * 1000 + k).randrange(4000)}" for k in range(n))
    item = [name(k, 400 if k < 2 else 30) for k in range(20)]
    docs = [f"{name(100, 333)} {item[0]} {name(101, 200)}", name(102, 900), " ".join(item[1].split()[:200]), item[1]]
    benchmark = spark.createDataFrame([*enumerate(item)], "item_id long, text string")
    found = decontamination.benchmark_leaks(docs_of(spark, docs), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.share) for r in found} == {(0, 0, 1.0), (3, 1, 1.0)}


def test_spelling_sums_over_all_segmentations():
    pieces = ["▁a", "▁ab", "▁", "b", "c", "bc", "<0x61>", "<0x62>", "<0x63>", "<unk>", "▁A", "B", "bC", "<0x43>"]
    speller = language_model.Speller(pieces, np.arange(1.0, 15.0))
    first = {b"a": 1.1, b"ab": 2.1, b"": 3.1}
    rest = {b"b": 4.1 + 8.1, b"c": 5.1 + 9.1, b"bc": 6.1, b"a": 7.1}
    words = sum(first.values())
    onward = sum(rest.values()) + words

    def tail(word):
        return words / onward if not word else sum(n / onward * tail(word[len(p):]) for p, n in rest.items() if word.startswith(p))

    for word in (b"a", b"abc", b"cab", b"abcabc"):
        want = sum(n / words * tail(word[len(p):]) for p, n in first.items() if word.startswith(p))
        assert math.isclose(speller.log_probability([word, b"b"])[0], math.log(want), rel_tol=1e-9)


def test_long_words_are_spelled_in_linear_time():
    rng = random.Random(4)
    pieces = ["▁", "▁ab", "<0x61>", "<0x62>", "<0x63>", "abc", "a" * 45, "bc", "cab"]
    speller = language_model.Speller(pieces, np.arange(1.0, 10.0))
    for size in (65, 100, 180):
        word = ("".join(rng.choices("abc", k=size)) + "a" * 50).encode()
        ways = [speller.first_shares[b""]] + [0.0] * len(word)  # of ending at each byte, with exact sums
        for end in range(1, len(word) + 1):
            ways[end] = speller.first_shares.get(word[:end], 0.0) + math.fsum(
                ways[end - len(p)] * share for p, share in speller.rest_shares.items() if p and word[:end].endswith(p) and len(p) <= end)
        assert math.isclose(speller.log_probability([word])[0], math.log(ways[-1]) + speller.stop, rel_tol=1e-9)
    short = b"abcab" * 12  # the same either way
    assert math.isclose(speller.log_probability([short])[0], speller._long_word(short), rel_tol=1e-9)
    start = time.monotonic()
    assert math.isfinite(speller.log_probability([b"abca" * 250_000])[0])
    assert time.monotonic() - start < 30


def test_base_scores_equal_their_formula(spark, texts):
    texts = [*texts, "data:image/png;base64," + "Qk0x" * 5000, *[prose(k, 20) for k in range(30)]]
    rows = {r.doc_id: r for r in language_model.text_probabilities(docs_of(spark, texts), f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model").collect()}
    held = lambda i: zlib.crc32(str(i).encode()) % 10 == 0
    words = [[*(t or "").encode().lower().split(), b""] for t in texts]
    counts = Counter(w for i, own in enumerate(words) if not held(i) for w in own)
    total = counts.total()
    for i, own in enumerate(words):
        want = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(i), len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, want, rel_tol=1e-9)


def test_text_probabilities_of_odd_texts(spark, texts):
    rows = language_model.text_probabilities(docs_of(spark, texts), f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model").collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len((t or "").encode().split()) + 1 for i, t in enumerate(texts)}
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows)


def test_repeated_words_draw_on_the_text_itself(spark):
    """Both for words in the table of frequent ones and for those looked up by the join."""
    texts = ["", "river", "river river river", "brook", "brook brook brook"] + ["river stone lamp"] * 40
    docs = docs_of(spark, texts)
    scores = {r.doc_id: 10**r.score for r in language_model.text_probabilities(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model").collect()}
    weight, end = language_model.CONCENTRATION, scores[0]
    for once, thrice in ((1, 2), (3, 4)):
        p = scores[once] * (weight + 1) / weight / end
        want = p * (1 + weight * p) * (2 + weight * p) * weight * end / ((weight + 1) * (weight + 2) * (weight + 3))
        assert math.isclose(scores[thrice], want, rel_tol=1e-6)


def test_log_gamma():
    x = np.array([1e-9, 0.3, 1.0, 7.5, 1000.0, 3e7])
    assert np.allclose(language_model.log_gamma(x), [math.lgamma(v) for v in x], rtol=1e-9, atol=1e-9)


def test_nearest_codes_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    codes = [bytes(row) for row in rng.integers(0, 256, (300, 4), dtype=np.uint8)] + [b"same"] * 40
    rows = spark.createDataFrame([*((i, bytearray(c)) for i, c in enumerate(codes)), (None, bytearray(b"null")), (999, None)], "id long, code binary")
    found = hamming_search.nearest_codes(rows, rows.where("id % 20 = 0"), k=5, block_codes=100).collect()
    far = lambda a, b: (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()
    for query in range(0, len(codes), 20):
        want = sorted((far(codes[query], c), i) for i, c in enumerate(codes) if i != query)[:5]
        assert [(r.distance, r.id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == want


def test_sign_codes(spark):
    code = spark.createDataFrame([([1.0, -1.0, 0.5] + [0.0] * 13 + [2.0],), ([],), (None,)], "v array<double>").select(hamming_search.sign_codes(F.col("v")).alias("c"))
    assert [r.c and bytes(r.c).hex() for r in code.collect()] == ["a0008000", None, None]


def test_empty_tables(spark, texts):
    docs, folder = docs_of(spark, texts).limit(0), os.environ["TOKENIZER_DIR"]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = f"{folder}/piece_bpe_32k.model"
    for found in (jaccard_join.near_duplicates(docs), packing.packed(docs, f"{folder}/word_bpe_49k.json"), hilbert_shards.hilbert_shards(docs),
                  token_counts.token_counts(docs, model), language_model.text_probabilities(docs, model), quality.quality(docs, labels),
                  toxicity.toxicity(docs, labels)):
        assert found.isEmpty()
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_extraction.main_texts(pages).isEmpty()
    codes = spark.createDataFrame([], "id long, code binary")
    assert hamming_search.nearest_codes(codes, codes).isEmpty()
