"""The corpus operators against brute-force versions, round trips and held-out text, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import time
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventlens.llm import (byte_bpe, exact_dedup, html_text, jaccard_join, lm_scoring, mixing, pseudonyms, quality,
                           sharding, suffix_dedup, text_blocks)
from eventlens.llm.text_blocks import word_bounds

SCHEMA = "doc_id long, text string, source string, _id string, hash string, node int"


def documents(spark, texts, source="s"):
    """Rows with extra columns whose names clash with those that the operators use inside."""
    rows = [(k, t, source, "x", "y", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def made_up_words(rng, n, size=400):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


ODD = [None, "", " \n\t ", "one", "One two three", "é漢😀 ok", "a b c d e", "A b C d e"]


def test_exact_copies_and_collisions(spark):
    docs = documents(spark, ["a", "b", "a", None, "", "c", "b", "a"])
    weak = lambda text: F.unhex(F.lit("00"))  # all texts collide
    for digest in (exact_dedup.content_hash, weak):
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.label_exact_copies(
            docs, keep="largest", digest=digest).collect()}
        assert got == {0: (7, 3, False), 2: (7, 3, False), 7: (7, 3, True), 1: (6, 2, False), 6: (6, 2, True),
                       3: (4, 2, False), 4: (4, 2, True), 5: (5, 1, True)}
        assert {r.doc_id for r in exact_dedup.drop_exact_copies(docs, digest=digest).collect()} == {0, 1, 3, 5}
    repeated = docs.unionByName(docs)
    assert exact_dedup.drop_exact_copies(repeated).count() == 4
    assert exact_dedup.label_exact_copies(docs.limit(0)).count() == 0


def brute_components(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set())
    part = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = [low if p == high else p for p in part]
    return {k: (len(s), p) for k, (s, p) in enumerate(zip(sets, part))}


def test_near_duplicates(spark):
    rng = random.Random(1)
    passage, base = made_up_words(rng, 60), made_up_words(rng, 150, 10_000)
    texts = [*ODD, *(passage + " " + made_up_words(rng, rng.randrange(5, 60)) for _ in range(50))]
    for _ in range(60):  # copies with a few words changed, around the threshold
        words = base.split()
        for _ in range(rng.randrange(8)):
            words[rng.randrange(len(words))] = f"z{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicate_components(
        documents(spark, texts)).collect()}
    assert got == brute_components(texts)
    assert jaccard_join.near_duplicate_components(documents(spark, ["a"]).limit(0)).count() == 0


@pytest.mark.parametrize("hot", [suffix_dedup.HOT, 2, 0])
def test_repeated_passages(spark, hot):
    rng = random.Random(2)
    noise = lambda n: "".join(rng.choices("abcdefgh é\n", k=n))
    passage, short = noise(500), noise(370)
    texts = [*ODD, noise(900) + passage + noise(300), passage, noise(100) + passage[20:480] + noise(700), short, short + "x",
             "ab" * 900, "x" * 1500, passage * 2]
    data, counts = [(t or "").encode() for t in texts], {}
    for d in data:
        for k in range(len(d) - 399):
            counts[d[k:k + 400]] = counts.get(d[k:k + 400], 0) + 1
    want = {}
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for k in range(len(d) - 399):
            if counts[d[k:k + 400]] > 1:
                gone[k:k + 400] = b"\1" * 400
        kept = bytes(x for x, g in zip(d, gone) if not g)
        want[i] = (len(d), sum(gone), len(re.findall(rb"\x01+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in suffix_dedup.removal_digests(
        documents(spark, texts), hot=hot).collect()}
    assert got == want


def test_long_run_of_one_character_needs_little_memory():
    body = b"x" * 200_000
    key = suffix_dedup.window_keys(np.frombuffer(body, np.uint8))[0][:1]
    tracemalloc.start()
    found, = suffix_dedup.repeated_windows([body], key)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(found, np.arange(len(body) - suffix_dedup.LENGTH + 1)) and peak < 200e6


def test_suffixes_are_sorted_in_few_comparisons(monkeypatch):
    # Made-up texts: a word repeated up to 200 times between random letters, so that hundreds of suffixes share a long start.
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choices("abcdefgh", k=n))
    bodies = [(noise(200) + "is " * rng.randrange(50, 200) + noise(200)).encode() for _ in range(200)]
    key = suffix_dedup.window_keys(np.frombuffer(b"is " * 200, np.uint8))[0][0]
    compared, raw = [], text_blocks.StretchHasher.raw
    monkeypatch.setattr(text_blocks.StretchHasher, "raw", lambda self, a, b: compared.append(len(a)) or raw(self, a, b))
    found = suffix_dedup.repeated_windows(bodies, np.full(len(bodies), key))
    counts = Counter(body[k:k + 400] for body in bodies for k in range(len(body) - 399))
    assert [x.tolist() for x in found] == [[k for k in range(len(body) - 399) if counts[body[k:k + 400]] > 1] for body in bodies]
    assert sum(compared) < 300 * sum(body.count(b"is ") for body in bodies)


def test_a_gram_that_occurs_twice_in_a_run_is_noticed():
    rng = random.Random(6)
    texts = ["".join(rng.choices("ab", k=rng.randrange(300, 1500))) for _ in range(30)] + ["", "x" * 900, "ab" * 700, "é" * 600]
    batch = pa.RecordBatch.from_pydict({"hash": [bytes([i]) for i in range(len(texts))], "text": texts})
    want = []
    for i, text in enumerate(texts):
        data = text.encode()
        grams = suffix_dedup.window_keys(np.frombuffer(data, np.uint8))[2].tolist()
        keys = [min(grams[k:k + 385]) for k in range(len(data) - 399)]
        new = [k for k in range(len(keys)) if not k or keys[k] != keys[k - 1]]
        for a, b in zip(new, [*new[1:], len(keys)]):
            want.append((bytes([i]), np.uint64(keys[a]).astype(np.int64), a, b - 1, grams[a:b + 384].count(keys[a]) > 1))
    assert [tuple(row.values()) for found in suffix_dedup._runs(iter([batch])) for row in found.to_pylist()] == want


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_encoding_equals_the_public_library(spark, name):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="ascii") as file:
        ranks = byte_bpe.parse_ranks(file)
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    parts = ["a", "th", "é", "漢", "😀", "\n", "  ", "\t", "12", "!!", "\x1c", "\x85", "​", "'s", "'ll", "'", "ing", " The"]
    texts = [t or "" for t in ODD] + ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(500)] + ["ab" * 4000]
    rows = byte_bpe.encode_texts(documents(spark, texts), path)
    got = {r.doc_id: r.ids for r in rows.collect()}
    assert got == {k: public.encode_ordinary(t) for k, t in enumerate(texts)}
    back = byte_bpe.decode_ids(rows.drop("text"), path, chunk=3)
    assert {r.doc_id: r.text for r in back.collect()} == dict(enumerate(texts))


def test_page_texts(spark):
    shell = ('<html><head><title>t</title></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy</div>{}'
             '<div id="comments"><p>{}</p></div><footer>&copy; x</footer></body></html>')
    pages = [("http://a.example/1", shell.format("<article><h1>T &amp; u</h1><p>One  <b>two</b>\nthree<br><p>four</article>",
                                                 "said " * 200)),
             ("http://a.example/2", shell.format("<article><p>short</article>", "x")), (None, None), ("", "plain &lt; text"),
             ("http://b.example/", "<p>cut <b")]
    got = [r.text for r in html_text.extract_texts(spark.createDataFrame(pages, "url string, html string")).orderBy(
        F.length("url"), "url", "text").collect()]
    assert sorted(got) == sorted(["T & u\nOne two three\nfour", "short", "", "plain < text", "cut"])


def page_text(page):
    return html_text.text_at(page, html_text.best_path(page))


def test_page_text_around_the_densest_container():
    body, menu = "word " * 200, "<div><a href='/'>Home</a> <a href='/x'>Other</a></div>"
    parts = f"<h1>Title</h1><p>Lead</p><div class='a'>First</div><div class='b'><p>{body}</p></div>"
    whole = f"Title\nLead\nFirst\n{body.strip()}"
    assert page_text(f"<body>{menu}<article>{parts}</article></body>") == whole
    assert page_text(f"<body>{menu}<main><div>{parts}</div></main></body>") == whole
    assert page_text(f"<body>{menu}<div id='c'>{parts}</div></body>") == whole


def test_page_text_inside_marked_elements():
    body = "word " * 50
    text, ad = body.strip(), "<div class='ad'>Buy</div>"
    for start, end in (("<div id='content' class='with-sidebar'>", "</div>"), ("<div class='no-sidebar'>", "</div>"),
                       ("<form action='/'>", "</form>"), ("<div class='sidebar-page'>", "</div>")):
        assert page_text(f"<body>{start}<article><p>{body}</p></article>{ad}{end}</body>") == text
        assert page_text(f"<body>{start}<div><p>{body}</p></div>{ad}{end}</body>") == text
    section = "<section class='related-work'><p>Others</p></section><div class='related'>More</div>"
    assert page_text(f"<article><p>{body}</p>{section}</article>") == f"{text}\nOthers"


def test_page_text_keeps_all_of_the_article():
    assert page_text("<p title=Bob's>Hello there, it's fine") == "Hello there, it's fine"
    assert page_text("<article><p>Take <math><mi>x</mi><mo>=</mo><mn>1</mn></math> here</p></article>") == "Take x=1 here"
    topics = "<section class='share-prices'><p>Shares rose</p></section><section class='comment-on-law'>Law</section>"
    layout = "<div class='fb-comments'>a</div><div class='comment-list'>b</div><div class='share-on-twitter'>c</div>"
    assert page_text(f"<article>{topics}{layout}</article>") == "Shares rose\nLaw"
    assert page_text("<article><script>if (a<b) c='</script><p>After</p></article>") == "After"


@pytest.mark.parametrize("piece", ["<div>", "<div>text</p>", "<b>text</i>"])
def test_page_text_of_deeply_nested_pages(piece):
    began = time.process_time()
    assert page_text(piece * 20_000 + "end").endswith("end")
    assert time.process_time() - began < 5


@pytest.mark.parametrize("length, least", [(3000, 45), (400, 48)])
def test_language_model_prefers_text_in_order(spark, length, least):
    """Held-out texts of a made-up language, in which each word has few followers, against their words shuffled.

    Little text is enough if every word of it is learnt from.
    """
    rng = random.Random(4)

    def text(n):
        word, out = rng.randrange(40), []
        for _ in range(n):
            word = (word * 7 + rng.randrange(2)) % 40
            out.append(f"w{word}")
        return out

    model = lm_scoring.train(documents(spark, [" ".join(text(length)) for _ in range(120)]).repartition(2))
    held = [text(60) for _ in range(50)]
    score = lambda texts: {r.doc_id: r.log_likelihood for r in lm_scoring.score(documents(spark, texts), model).collect()}
    right, wrong = score([" ".join(t) for t in held]), score([" ".join(rng.sample(t, len(t))) for t in held])
    assert sum(right[k] > wrong[k] for k in right) >= least
    assert score([None, "", " "]) == {0: 0.0, 1: 0.0, 2: 0.0}


def test_language_model_learns_a_large_vocabulary(spark):
    """Held-out texts of a made-up language of 8000 words: only the group of a word, not the word, limits the next one."""
    rng = random.Random(4)

    def text(n):
        group, out = rng.randrange(20), []
        for _ in range(n):
            group = (group * 7 + rng.randrange(2)) % 20
            out.append(f"w{20 * rng.randrange(400) + group}")
        return out

    model = lm_scoring.train(documents(spark, [" ".join(text(3000)) for _ in range(200)]).repartition(2))
    held = [text(60) for _ in range(100)]
    score = lambda texts: {r.doc_id: r.log_likelihood for r in lm_scoring.score(documents(spark, texts), model).collect()}
    right, wrong = score([" ".join(t) for t in held]), score([" ".join(rng.sample(t, len(t))) for t in held])
    assert sum(right[k] > wrong[k] for k in right) >= 90


def test_words_are_hashed_in_small_parts():
    """A large block needs little memory beyond its words, and each word gets the bucket that it has alone."""
    rng = random.Random(6)
    data = np.frombuffer(" ".join(f"{rng.randrange(10**30)}" for _ in range(60_000)).encode(), np.uint8)
    starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
    lm_scoring._buckets(data, starts, ends)  # the worker keeps some tables
    tracemalloc.start()
    buckets = lm_scoring._buckets(data, starts, ends)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * len(data)
    for k in range(0, len(starts), 4999):
        assert buckets[k] == lm_scoring._buckets(data[starts[k]:ends[k]], np.array([0]), ends[k:k + 1] - starts[k])[0]


@pytest.mark.parametrize("size", [1, 100, 300])
def test_probabilities_of_all_words_add_up(size):
    """Also after steps on any number of words."""
    rng = np.random.default_rng(7)
    network = lm_scoring.WindowNetwork(lm_scoring.log_shares(rng.integers(0, 1000, lm_scoring.BUCKETS).astype(float)))
    around, word = rng.integers(0, lm_scoring.BUCKETS, (2 * lm_scoring.REACH, size)), rng.integers(0, lm_scoring.BUCKETS, size)
    before = network.log_probability(around, word)
    for _ in range(5):
        network.learn(around, word)
    assert (network.log_probability(around, word) > before).all()
    every = np.arange(lm_scoring.BUCKETS)
    total = np.exp(network.log_probability(np.repeat(around[:, :1], len(every), axis=1), every).astype(float)).sum()
    assert abs(total - 1) < 1e-4


def test_shards(spark):
    names = [f"s{k}" for k in range(20)]
    table = sharding.lookup_table(names, 2003)
    sizes = [table.count(k) for k in range(20)]
    assert max(sizes) - min(sizes) <= 1
    fewer = sharding.lookup_table(names[:-1], 2003)
    assert sum(a != b for a, b in zip(table, fewer) if a != 19) < 0.25 * 2003
    placed = sharding.place_on_shards(documents(spark, ODD), names, size=2003)
    assert placed.count() == len(ODD)


def test_mixture(spark):
    docs = documents(spark, ["a b c"] * 300, "big").unionByName(documents(spark, ["a b c"] * 20, "small")).unionByName(
        documents(spark, ["x", None], None))
    mixed = mixing.mix_sources(docs, target_entropy=0.9, max_passes=5, block_docs=16).groupBy("source").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("doc_id").alias("docs"), F.max("pass").alias("passes")).collect()
    got = {r.source: (r.n, r.docs, r.passes) for r in mixed}
    assert got["big"] == (300, 300, 1) and got["small"][1] == 20 and 20 < got["small"][0] <= 101 and got[None][1] == 2
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_quality(spark):
    rng = random.Random(5)
    good = [made_up_words(rng, 200) for _ in range(60)]
    bad = [" ".join(f"{w}%%" for w in made_up_words(rng, 200).split()) for _ in range(12)]
    loop = "a b c d e f g h i " * 12
    docs = documents(spark, [*good, *bad, loop, "too short", None])
    ratios = quality.log_ratios(docs, docs.filter("doc_id < 40").select("doc_id"))
    got = {r.doc_id: r for r in quality.judge_documents(docs, ratios).collect()}
    assert all(got[k].kept for k in range(60)) and not any(got[k].kept for k in range(60, 75))
    assert (got[72].n_words, got[72].n_repeat_words, got[72].base_failed) == (108, 108, True)
    assert got[60].n_symbols == 400 and got[74].n_words == 0
    assert {r.doc_id for r in quality.keep_good_documents(docs, ratios).collect()} == set(range(60))


def test_good_documents_are_found_without_sorting(spark):
    """Rows with missing or repeated ids stay as often as they came."""
    text = made_up_words(random.Random(5), 200)
    docs = documents(spark, [text, text, "too short", None]).withColumn("doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id")))
    docs = docs.unionByName(docs)
    kept = quality.keep_good_documents(docs, quality.log_ratios(docs, docs.select("doc_id")))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan and "SortAggregate" not in plan
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "1", "None", "None"]


def test_pseudonyms(spark):
    """All personal data here is made up; the card numbers are public test numbers."""
    text = ("bob.7@mail.example, 4111111111111111, 4111-1111-1111-1111, not 4111111111111112, +1 (521) 555-2373, 10.20.30.40,"
            " 999.1.1.1, 2024-02-29, 2023-02-30, 29.02.2024")
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(documents(spark, [text, text, None, "", "no 12"]), "key").collect()}
    new = rows[0].text
    assert new == rows[1].text and rows[0].n_replaced == 7 and len(new.split(", ")) == len(text.split(", "))
    parts = new.split(", ")
    assert parts[1] == parts[2].replace("-", "") != "4111111111111111"
    assert "not 4111111111111112" in parts and "2023-02-30" in new and "999.1.1.1" in new and "555-2373" not in new
    assert (rows[2].text, rows[3].text, rows[4].text) == (None, "", "no 12")
    codes = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("c"))
    assert codes.select(pseudonyms.permute_string(F.col("c"), pseudonyms.DIGITS, "k")).distinct().count() == 1000


def test_pseudonyms_link_phone_numbers_and_hide_the_key(spark):
    """Numbers invented for the test."""
    numbers = ["+33612345678", "+33 6 12 34 56 78", "+33-612-345-678", "+1 800 555 0199", "+18005550199"]
    new = pseudonyms.pseudonymise(documents(spark, numbers), "hidden-secret")
    digits = ["".join(c for c in r.text if c.isdigit()) for r in new.orderBy("doc_id").collect()]
    assert digits[0] == digits[1] == digits[2] != "33612345678" and digits[0].startswith("33")
    assert digits[3] == digits[4] != "18005550199"
    assert "hidden-secret" not in new._jdf.queryExecution().toString()


def test_pseudonyms_of_further_formats(spark):
    """All numbers are made up or public examples."""
    texts = ["12/31/2024", "+33 6 12 34 56 78", "1-800-555-0199", "020 7946 0958", "+49 30 12 34 56 78", "123-45-6789",
             "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "GB83 WEST 1234 5698 7654 32"]
    new = {r.doc_id: r.text for r in pseudonyms.pseudonymise(documents(spark, [f"see {t} now" for t in texts]), "key").collect()}
    for k, old in enumerate(texts[:-1]):
        assert new[k] != f"see {old} now" and re.sub("[0-9]", "0", new[k]) == re.sub("[0-9]", "0", f"see {old} now")
    assert new[8] == f"see {texts[8]} now"  # wrong check digits
    assert new[4][-9:-4] != "56 78" and int(new[0][7:9]) > 12
    for k in (6, 7):
        plain = new[k][4:-4].replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def twin_words(order):
    """Two different words of 2 ** order letters that every polynomial modulo 2 ** 64 hashes alike."""
    a, b = "a", "b"
    for _ in range(order):
        a, b = a + b, b + a
    return a, b


def test_encoder_tells_words_of_one_hash_apart(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, encoding="ascii") as file:
        ranks = byte_bpe.parse_ranks(file)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [" ".join(twin_words(10)), "plain words", " ".join(reversed(twin_words(11)))]
    ids, bounds = byte_bpe.BatchEncoder(ranks).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [library.encode_ordinary(text) for text in texts]
    rng = random.Random(2)
    small = byte_bpe.BatchEncoder(ranks, limit=2000)  # tables that start anew all the time
    small.transducer.limit = 300
    for _ in range(40):
        texts = ["".join(rng.choice("abtheiné 漢\n'12") for _ in range(rng.randrange(200))) for _ in range(5)]
        ids, bounds = small.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [library.encode_ordinary(text) for text in texts]
    assert small.transducer._rounds or small.transducer._settled
