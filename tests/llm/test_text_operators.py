"""Text operators on small made-up rows, against brute force, round trips or the library that
defines the result. Rows include null, empty, repeated and odd texts, and columns whose names
clash with those the operators add."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm import (
    bpe, decontamination, language_model, near_duplicates, page_text, quality, sharding,
    token_files, url_filter, vector_search,
)
from skyledger.llm.key_index import KeyIndex

DOCS = "doc_id long, text string, n_chars long, hit string, row string"


def documents(spark, texts):
    """Made-up documents with two columns that clash with results."""
    rows = [(i, t, None if i % 5 == 0 else len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(draw, words, vocabulary=400):
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


ODD = [None, "", " ", "\n\t", "one", "ΟΔΟΣ café x", "a<|endoftext|> b", "it's  1234 !!\n\n",
       "word " * 3000]


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(1)
    base = prose(draw, 60).split()
    texts = ODD + ["one", "ONE"] + [prose(draw, 30) for _ in range(20)]
    for _ in range(150):  # a group that is too large to be compared pair by pair
        copy = list(base)
        for _ in range(draw.randrange(4)):
            copy[draw.randrange(len(copy))] = f"new{draw.randrange(99)}"
        texts.append(" ".join(copy))
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(words[i:i + 3]) for i in range(max(len(words) - 2, 1))} if words else set())
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                if a and group[i] != group[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    found = near_duplicates.near_duplicate_groups(documents(spark, texts), 3, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_one_row_of_each_group_stays(spark):
    text = "one two three four five six seven"
    rows = [(3, text, "a"), (3, text, "b"), (None, text, "c"), (5, text, "d"), (None, "else", "e"),
            (None, "else", "f"), (6, None, "g"), (7, "", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string")
    kept = near_duplicates.first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == \
        [(0, "else"), (3, text), (6, ""), (7, "")]


def test_contamination_equals_brute_force(spark):
    draw = random.Random(2)
    items = [(1, prose(draw, 25)), (2, "Tiny item"), (3, None), (4, prose(draw, 10)), (4, "tiny ITEM")]
    texts = ODD + [prose(draw, 40) + " " + items[0][1][9:80] + " . " + prose(draw, 9),
                   "a tiny, item", items[3][1].upper(), prose(draw, 50)] * 2
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    want, longest = {}, {}
    for i, t in enumerate(texts):
        words, hit, names = cut(t), set(), set()
        for name, item in items:
            own = cut(item)
            for k in range(max(len(own) - 9, 1) if own else 0):
                window = own[k:k + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names.add(str(name))
        want[i] = (len(words), len(hit), sorted(names))
        spans = set()  # runs of words that some item holds and that can't be extended
        for name, item in items:
            own = cut(item)
            for a in range(len(words)):
                for b in range(len(own)):
                    n = 0
                    while a + n < len(words) and b + n < len(own) and words[a + n] == own[b + n]:
                        n += 1
                    if n >= min(10, len(own)) and not (a and b and words[a - 1] == own[b - 1]):
                        spans.add((a, n))
        longest[i] = {s for s in spans if not any(
            s != t and t[0] <= s[0] and s[0] + s[1] <= t[0] + t[1] and t[1] >= 10 and s[1] >= 10 for t in spans)}
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (1, 10_000):  # in several passes, and in one
        found = decontamination.benchmark_hits(docs, benchmark, block_chars=block).collect()
        assert {r[0]: tuple(r[1:4]) for r in found} == want
        for r in found:
            assert {(m["first_word"], m["n_words"]) for m in r["matches"]} == longest[r["doc_id"]]
            assert {m["item"] for m in r["matches"]} <= set(r["items"])
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, w in want.items() if not w[1]}
    assert decontamination.remove_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def odd_texts(seed, count):
    draw = random.Random(seed)
    pool = list("ab'sS1 \n\t ,.éΣİ") + ["\xa0", "　", "\x1c", "́", "日", "<|endoftext|>", " the"]
    return ODD + ["".join(draw.choices(pool, k=draw.randrange(40))) for _ in range(count)]


def test_pair_encoding_equals_the_library(spark):
    texts = odd_texts(3, 300)
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    found = bpe.encode_and_decode(documents(spark, texts)).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = known.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == known.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark, scratch_dir):
    texts = odd_texts(4, 300)
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    shards = token_files.write_token_files(documents(spark, texts), scratch_dir, shards=3)
    found = sorted(map(tuple, token_files.read_token_files(scratch_dir, shards).collect()))
    start = 0
    for i, text in enumerate(texts):
        ids = known.encode(text or "", add_special_tokens=False).ids + [2]
        assert found[i] == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    shard = token_files.TokenShard.open(scratch_dir, 0)
    assert shard.tokens(4).tolist() == known.encode("one").ids + [2]
    assert shard.tokens(10 ** 9) is None


def test_key_index_is_minimal_and_refuses_strangers():
    keys = np.random.default_rng(5).permutation(200_000)[:50_000].astype(np.uint64)
    index = KeyIndex.build(keys)
    assert sorted(index.look_up(keys)) == list(range(len(keys)))
    assert (index.look_up(np.arange(10 ** 6, 10 ** 6 + 5000, dtype=np.uint64)) == -1).all()
    assert len(KeyIndex.build(keys[:0]).look_up(keys)) == len(keys)


def test_quality_model_finds_held_out_junk(spark):
    draw = random.Random(6)
    texts = [prose(draw, 40) if i % 3 else "!! ".join(prose(draw, 30).upper().split())
             for i in range(400)] + ODD
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(401, None)],
                                   "doc_id long, quality int")
    docs = documents(spark, texts)
    model = quality.train_quality_model(docs, labels)
    scored = quality.with_quality(docs, model)
    rows = scored.withColumn("held_out", quality.is_held_out()).collect()
    assert len(rows) == len(texts) and all(0 <= r["score"] <= 1 for r in rows)
    tested = [r for r in rows if r["held_out"] and r["doc_id"] < 400]
    right = sum((r["score"] >= quality.THRESHOLD) == (r["doc_id"] % 3 > 0) for r in tested)
    assert len(tested) > 50 and right >= 0.95 * len(tested)
    kept = quality.accepted_documents(docs, labels)
    assert kept.columns == docs.columns and 0 < kept.count() < len(texts)


def test_shards_are_even_and_without_gaps(spark):
    draw = random.Random(7)
    texts = ODD[:-1] + [prose(draw, draw.randrange(80)) for _ in range(900)] + ["same text"] * 600
    rows = sharding.assign_shards(documents(spark, texts), 6).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(6)]
    assert max(sizes) - min(sizes) < 0.05 * max(sizes)
    for s in range(6):
        slots = sorted(r["slot"] for r in rows if r["shard"] == s)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(documents(spark, texts).limit(0)).count() == 0


def test_many_shards_are_even(spark):
    draw = random.Random(17)
    docs = documents(spark, [prose(draw, draw.randrange(5, 40), 5000) for _ in range(6000)])
    sizes = Counter()
    for r in sharding.assign_shards(docs, 75).collect():
        sizes[r["shard"]] += r["size"]
    assert sorted(sizes) == list(range(75))
    assert max(sizes.values()) < 1.1 * sizes.total() / 75


def test_equal_texts_share_a_shard(spark, scratch_dir):
    draw = random.Random(13)
    texts = [prose(draw, draw.randrange(1, 60)) for _ in range(200)] * 5 + ["same text"] * 900
    rows = [(i, t, draw.choice("abc"), draw.choice("xyz")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    shards = {}
    for r in sharding.assign_shards(docs, 8).collect():
        shards.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert sum(len(s) > 1 for s in shards.values()) <= 7
    sharding.write_shards(docs, scratch_dir + "/shards", 8)
    written = spark.read.parquet(scratch_dir + "/shards")
    assert written.select(docs.columns).exceptAll(docs).count() == 0 and written.count() == len(texts)


def test_shards_follow_language_and_source(spark):
    draw = random.Random(11)
    rows = [(i, prose(draw, 40), "en" if i % 2 else "de", "web" if i % 4 < 2 else "books")
            for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    held = {}
    for row in sharding.assign_shards(docs, 4).collect():
        held.setdefault(row["shard"], Counter())[rows[row["doc_id"]][2:]] += 1
    assert len(held) == 4
    assert all(max(c.values()) > 0.9 * c.total() for c in held.values())


def test_url_rules_equal_brute_force(spark):
    rules = [("block", "net/"), ("allow", "a.net/en/"), ("block", "a.net/en/x"), ("allow", "org/")]
    urls = ["http://a.net/en/1", "https://B.A.NET/en/x?q", "http://a.net", "http://net/", "x", None, "",
            "http://" + "a." * 5000 + "net/en/", "http://c.org/#top", "http://c.org?x/", "http://xnet/", "http://a.net/en/1"]
    want = []
    for url in urls:
        after = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match("[^/?#]*", after)[0]
        path, host = re.match("[^?#]*", after[len(host):])[0], host.lower()
        fits = [(len(r), r, v) for v, r in rules for h, p in [r.split("/", 1)]
                if ("." + host).endswith("." + h) and path.startswith("/" + p)]
        want.append((7, url, host, path, *(max(fits)[1:] if fits else (None, "allow"))))
    pages = spark.createDataFrame([(7, u) for u in urls], "page_id long, url string")
    listed = spark.createDataFrame(rules, "verdict string, rule string")
    assert sorted(map(str, map(tuple, url_filter.judge_urls(pages, listed).collect()))) == \
        sorted(map(str, want))
    assert url_filter.judge_urls(pages, listed.limit(0)).filter("verdict = 'allow'").count() == len(urls)


@pytest.mark.parametrize("at_once", [3, 1000])
def test_vector_search_equals_brute_force(spark, at_once):
    draw = random.Random(8)
    rows = [(i, [draw.randrange(-9, 9) for _ in range(6)]) for i in range(900)]
    table = spark.createDataFrame(rows + [(2000, None), (2100, [1, None]), (None, [9] * 6)],
                                  "vec_id long, vector array<long>")
    asked = table.filter(F.col("vec_id") % 100 == 0)
    found = vector_search.top_products(table, asked, 5, 100 * at_once, at_once).collect()
    want = []
    for i, q in rows[::100]:
        best = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in rows if j != i)[:5]
        want += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(want)
    for rows, queries in ((table.limit(0), asked), (table, asked.limit(0))):
        assert vector_search.top_products(rows, queries).count() == 0


@pytest.mark.parametrize("at_once", [1, 1000])
def test_repeated_queries_each_have_a_full_list(spark, at_once):
    table = spark.createDataFrame([(i, [i, 1]) for i in range(50)], "vec_id long, vector array<long>")
    asked = table.filter("vec_id = 7")
    found = vector_search.top_products(table, asked.unionAll(asked), 20, queries_at_once=at_once)
    want = [(7, rank + 1, 49 - rank, 7 * (49 - rank) + 1) for rank in range(20)]
    assert sorted(map(tuple, found.collect())) == sorted(want * 2)


def test_page_text_leaves_the_site_template_out(spark):
    page = ("<html><head><title>T</title></head><body><nav><a>Menu</a></nav><article><h1>Title {0}</h1>"
            "<p><b>First &amp;\n {0}<br>more<p>Licence</p><div class='x1'>Join our list</div>"
            "<div class='comments'><p>Nice</p></div></article><script>'</p>'</script>"
            "<footer>F</footer></body></html>")
    pages = [(i, f"http://h.org/{i}", page.format(i)) for i in range(20)]
    pages += [(20, None, None), (21, "http://h.org/b", ""), (22, "http://one.org/", "<p>a<p>b &lt; c")]
    found = {r["page_id"]: r for r in page_text.main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3]["text"] == "Title 3\nFirst & 3 more\nLicence"
    assert [found[i]["text"] for i in (20, 21, 22)] == ["", "", "a\nb < c"]
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())


def test_page_text_leaves_out_a_box_of_few_pages_of_a_large_site(spark):
    """Made-up pages: a box is on 8 of 200, and one page is there under 9 addresses."""
    box = "<div class='x1'>Visit our fair</div>"
    pages = [(i, f"http://h.org/{i}", f"<article><p>Text {i} of its own</p>{box if i < 8 else ''}"
                                      "</article>") for i in range(200)]
    pages += [(i, f"http://h.org/{i}", "<article><div>One</div><div>Two</div><div>Six</div></article>")
              for i in range(200, 209)]
    found = {r["page_id"]: r["text"] for r in page_text.main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Text {i} of its own" if i < 200 else "One\nTwo\nSix" for i in range(209)}


def test_language_models_prefer_the_target(spark):
    draw = random.Random(9)
    texts = [prose(draw, 50, 30) if i % 2 else prose(draw, 50, 3000) for i in range(200)] + ODD
    target = spark.createDataFrame([(i,) for i in range(1, 100, 2)] * 2, "doc_id long")
    rows = {r["doc_id"]: r for r in language_model.cross_entropy_difference(
        documents(spark, texts), target).collect()}
    assert len(rows) == len(texts) and rows[200]["difference"] is None
    assert max(rows[i]["difference"] for i in range(101, 200, 2)) < \
        min(rows[i]["difference"] for i in range(100, 200, 2))


def test_language_model_losses_equal_brute_force(spark):
    draw = random.Random(10)
    texts = ODD + ["ONE", "word two word"] + [prose(draw, draw.randrange(30), 12) for _ in range(60)]
    target = set(range(0, len(texts), 3))
    cut = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
           for t in texts]
    want = {}
    for i, own in enumerate(cut):
        others = [w for j, w in enumerate(cut) if j != i]
        models = []
        for chosen in ([w for j, w in enumerate(cut) if j != i and j in target], others):
            models.append((Counter(x for w in chosen for x in w),
                           Counter(p for w in chosen for p in zip(w, w[1:]))))
        every = models[1][0]
        losses = []
        for words, pairs in models:
            bits = []
            for before, word in zip([None, *own], own):
                share = 0.8 * words[word] / max(words.total(), 1) \
                    + 0.2 * max(every[word], 1) / every.total()
                bits.append(-math.log2((pairs[before, word] + 50 * share)
                                       / ((words[before] if before else 0) + 50)))
            losses.append(sum(bits) / len(bits) if bits else None)
        want[i] = (len(own), *losses)
    listed = spark.createDataFrame([(i,) for i in target] * 2 + [(None,)], "doc_id long")
    docs = documents(spark, texts)
    for chunk_bytes in (2000, 10 ** 9):  # many chunks, and one
        rows = language_model.cross_entropy_difference(docs, listed, chunk_bytes).collect()
        assert len(rows) == len(texts)
        for row in rows:
            assert tuple(row)[1:4] == pytest.approx(want[row["doc_id"]])
    assert language_model.cross_entropy_difference(docs.limit(0), listed).count() == 0
    assert language_model.cross_entropy_difference(docs, listed.limit(0)).count() == len(texts)


def test_language_model_chunks_are_spread_over_tasks(spark):
    draw = random.Random(12)
    docs = documents(spark, [prose(draw, 40) for _ in range(100)])
    scored = language_model.cross_entropy_difference(docs, docs.select("doc_id"), 500)
    assert scored.select(F.spark_partition_id()).distinct().count() > 8


@pytest.mark.parametrize("low, high", [(0, 5), (0, 2**63 - 1), (2**40, 2**40 + 2**20), (7, 8)])
def test_numbers_of_values_follow_their_order(low, high):
    values = np.random.default_rng(13).integers(low, high, 5000).astype(np.uint64)
    # Neighbours that differ in the lowest bits only.
    values = np.concatenate([values, values + np.uint64(1), values])
    keys, place = language_model._numbered(values)
    assert np.array_equal(keys, np.unique(values)) and np.array_equal(keys[place], values)


@pytest.mark.parametrize("source, text", [
    ("<p>a<p class='ad'>Buy<p>b", "a\nb"), ("<p class=ad>Buy<div>b</div>", "b"),
    ("<blockquote class='comment'><p>Nice</p><div>!</div></blockquote>b", "b"),
    ("<ul><li id='comment-1'>Nice<ul><li>x</ul>y<li>b</ul>", "b"),
    ("<table><tr class=ad><td>Buy<td>now<tr><td>b</table>", "b"),
    ("<p>a <span role='banner'>Buy <span>now</span>!</span>b", "a b"),
    ("<h2 class='advert'>Buy</h2><h2 id='related-work'><a>Related work</a></h2>", "Related work"),
    ("<pre><span class='hljs-comment'># b</span></pre>", "# b"),
    ("<p><a href='/?id=ad'>a</a> <span class='ad'>b</p><p>c</p>", "a b\nc"),
    ("<table><tr class='header'><th>a</table>", "a")])
def test_small_elements_are_left_out_by_name(source, text):
    """Made-up pages with adverts and comments in the middle of the text."""
    assert page_text.Page(f"<article>{source}</article>").text() == text


@pytest.mark.parametrize("source", [
    "<article class='post no-sidebar'>{}</article>", "<main class='content has-sidebar'>{}</main>",
    "<article class='post comments-open'>{}</article>", "<section id='related-work'>{}</section>",
    "<article><section id='discussion'>{}</section></article>", "<div class='sidebar'>{}</div>",
    "<article class='comments'>{}</article>", "<div class='notice'><main>{}</main></div>",
    "<main><article>{}</article><div class='comment-list'><article class='comment-body'>Nice"
    "</article></div></main>", "<main>{}<div class='site-footer'>F</div></main>",
    "<article><h2 id='comments'>On comments</h2>{}</article>"])
def test_names_never_remove_the_article(source):
    """Made-up pages whose articles have names that hold the name of something unwanted."""
    body = "<p>The text of an article</p>" * 3
    text = page_text.Page(f"<body>{source.format(body)}</body>").text()
    assert text.removeprefix("On comments\n") == "\n".join(["The text of an article"] * 3)


def test_a_template_may_be_most_of_a_short_page(spark):
    """Made-up pages that only the comparison with others of their site cleans."""
    box = "<div class='x1'>" + "Visit our fair " * 9 + "</div>"
    pages = [(i, f"http://h.org/{i}", f"<article><p>Text {i}</p>{box}</article>") for i in range(9)]
    found = page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in found.collect()} == {i: f"Text {i}" for i in range(9)}


def twins(length):
    """Two different words with the same hash, if that is a polynomial modulo a power of 2."""
    word = "a"
    while len(word) < length:
        word += word.translate(str.maketrans("ab", "ba"))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_long_words_have_their_own_tokens_and_hits(spark):
    """Made-up long words, letter sequences among them, against the library."""
    one, other = twins(1024)
    draw = random.Random(12)
    texts = [one, other, one + " " + other, "".join(draw.choice("acgt") for _ in range(30_000)),
             "".join(draw.choice("aab") for _ in range(700)) + " end"]
    rows = documents(spark, texts)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    tokenizer.no_truncation()
    for row in bpe.encode_and_decode(rows).collect():
        assert row["ids"] == tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids
    item = spark.createDataFrame([("i", one)], "item_id string, text string")
    hits = decontamination.benchmark_hits(rows, item).collect()
    assert {r["doc_id"]: r["n_hit"] for r in hits} == {0: 1, 1: 0, 2: 1, 3: 0, 4: 0}


@pytest.mark.parametrize("source, text", [
    ("<div><p>" * 20_000 + "</nav></b>" * 20_000 + "b", "b"),
    ("<p>kept</p><div cla", "kept"), ("<p>a</p><script x", "a"), ("<p>a</p><!-- x", "a"),
    ("<div>x " * 20_000, "\n".join("x" * 20_000)), ("<p>a</p>" + "<a 'x " * 100_000, "a"),
    ("</div>" * 50_000 + "b", "b")])
def test_broken_pages_are_read_once(source, text):
    """Made-up pages on which reading any tag twice would take minutes."""
    page = page_text.Page(source)
    assert page.text() == text
    if len(page.elements) < 10:
        assert page.text(frozenset(page.subtrees().values())) == text
