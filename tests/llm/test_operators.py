"""Each operator against a plain version of itself, on small made-up rows and on empty tables."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from aptfeed.llm import common_lines, components, decontaminate, main_text, mixing, near_duplicates, repeated_passages, secrets, similar_vectors
from aptfeed.llm.components import connected_components
from aptfeed.llm.mph import PerfectHash
from aptfeed.llm.storage import stored
from aptfeed.llm.token_files import read_documents, write_token_files
from aptfeed.llm.tokens import WordEncoder
from aptfeed.llm.toxicity import fit_toxicity, with_toxicity
from tests.llm.rows import documents, empty, sentence

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def by_key(df, *columns):
    return {r[0]: tuple(r)[1:] if len(r) > 2 else r[1] for r in df.select(*columns).collect()}


def test_perfect_hash_is_minimal_and_knows_its_keys():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 5000))
    found, more = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes(x=np.arange(3)))
    assert sorted(found.slots(keys)) == list(range(len(keys))) and list(more["x"]) == [0, 1, 2]
    assert (found.slots(keys + 1)[~np.isin(keys + 1, keys)] == -1).all()


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")
def test_words_before_marks_are_kept_once():
    encoder = WordEncoder(TOKENIZER)
    ids = encoder.encode("word word, word.")
    assert ids == encoder.stored(Tokenizer.from_file(TOKENIZER).encode("word word, word.", add_special_tokens=False).ids)
    assert set(encoder) == {"word", " word", ",", "."}


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")
def test_token_files_round_trip(spark, scratch):
    docs = documents(spark).union(spark.sql("SELECT CAST(NULL AS BIGINT), 'no key', 's', 'en', 1L"))
    write_token_files(docs, f"{scratch}/t", TOKENIZER)
    whole, at = Tokenizer.from_file(TOKENIZER), 0
    got = {r.key: r for r in read_documents(docs.select("doc_id"), f"{scratch}/t").collect()}
    for r in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id)):
        want = [*whole.encode(r.text or "", add_special_tokens=False).ids, 2]
        assert (got[r.doc_id].start, got[r.doc_id].ids) == (at, want)
        at += len(want)
    missing = spark.createDataFrame([(10**9,)], "k long")
    assert read_documents(missing, f"{scratch}/t").count() == 0
    write_token_files(empty(spark), f"{scratch}/e", TOKENIZER)
    assert read_documents(docs.select("doc_id"), f"{scratch}/e").count() == 0


def test_mix_comes_near_its_targets(spark):
    docs = documents(spark)
    taken = mixing.words_taken(*mixing.mix(docs)).collect()
    assert sorted(r.key for r in taken) == list(range(docs.count()))
    assert all(r.taken <= 2 * r["size"] for r in taken)
    by_source = Counter()
    for r in taken:
        by_source[r.source_size, r.target] += r.taken
    assert all(abs(n - target) <= 2 * mixing.BLOCK_WORDS for (_, target), n in by_source.items())
    assert sorted(taken) == sorted(mixing.words_taken(*mixing.mix(docs)).collect())
    mixed = Counter()
    for r in mixing.mixed_documents(docs).collect():
        mixed[r.doc_id] += len(r.text.split())
    assert mixed == Counter({r.key: r.taken for r in taken if r.taken})
    assert mixing.words_taken(*mixing.mix(empty(spark))).count() == 0


def test_small_sources_come_near_their_targets(spark):
    sizes = {f"site{i}": 1 + i % 40 for i in range(2000)} | {"large": 50_000}
    rows = [(i, " ".join(["w"] * n), s) for i, (s, n) in enumerate(sizes.items())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "doc_id AS _of", "'x' AS _parts")
    taken = mixing.words_taken(*mixing.mix(docs)).collect()
    assert all(abs(r.taken - r.target) <= 1 + 0.1 * r.target and r.taken <= 2 * r["size"] for r in taken)
    mixed = mixing.mixed_documents(docs).collect()
    assert sum(len(r.text.split()) for r in mixed) == sum(r.taken for r in taken)
    assert all(r._of == r.doc_id and r._parts == "x" for r in mixed)


def test_benchmark_passages(spark, monkeypatch):
    items = [(1, sentence(2, 40)), (2, "Two, words"), (3, None), (None, sentence(1, 12)), (4, "absent words here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = by_key(decontaminate.benchmark_hits(documents(spark), benchmark), "doc_id", "benchmark_hits")
    assert got[0].n_words == 0 and got[9].n_hit == 2 and got[9].items == ["2"]
    assert got[6].n_hit == 40 and got[8].n_hit == 80 and got[6].items == ["1"] and got[3].n_hit == 12 and got[3].items == []
    text = documents(spark).where("doc_id = 6").first().text
    assert [text[s.start : s.end] for s in got[6].spans] == [sentence(2, 40)]
    monkeypatch.setattr(decontaminate, "PART_CHARS", 10)  # a part for each item
    assert by_key(decontaminate.benchmark_hits(documents(spark), benchmark), "doc_id", "benchmark_hits") == got


def test_near_duplicates(spark):
    got = by_key(near_duplicates.near_duplicate_groups(documents(spark)), "id", "n_shingles", "component_id")
    assert {k: v[1] for k, v in got.items() if v[1] != k} == {4: 3, 5: 3, 7: 6, 8: 6}
    assert got[0] == (0, 0) and got[9] == (1, 9)
    assert near_duplicates.without_near_duplicates(documents(spark)).count() == documents(spark).count() - 4
    assert near_duplicates.near_duplicate_groups(empty(spark)).count() == 0


def test_near_duplicates_among_pages_of_a_template(spark):
    # Pages of 425 template words and 75 of their own; every tenth takes some of these from the page before.
    own = [[f"w{i}x{k}" for k in range(75)] for i in range(400)]
    for i in range(9, 400, 10):
        own[i][:20] = own[i - 1][:20]
    # Pages of common parts alone, each in a dozen pages or more.
    parts = [[f"p{i}x{k}" for k in range(40)] for i in range(12)]
    mixed = [sum((p for i, p in enumerate(parts) if i not in (a, b)), []) for a in range(12) for b in range(a)]
    texts = [" ".join([f"t{k}" for k in range(425)] + o) for o in own] + [" ".join(m) for m in mixed]
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if group[a] != group[b] and len(sets[a] & sets[b]) >= 0.75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_key(near_duplicates.near_duplicate_groups(table), "id", "component_id")
    assert len(set(group)) > 300 and got == dict(enumerate(group))


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 51), (51, 50), (60, 60), (None, 1)]
    got = by_key(connected_components(spark.createDataFrame(links, "a long, b long")), "id", "component_id")
    assert got == {**{i: 1 for i in range(1, 41)}, 50: 50, 51: 50}


def test_components_that_are_known_take_no_steps(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "stored", lambda df, label: written.append(label) or stored(df, label))
    links = spark.createDataFrame([(i, i % 10) for i in range(10, 60)], "a long, b long")
    got = by_key(connected_components(links), "id", "component_id")
    assert got == {i: i % 10 for i in range(60)} and len(written) == 1


def test_similar_vectors(spark):
    v = np.random.default_rng(1).standard_normal((6, 16)).tolist()
    close = [x + 0.01 for x in v[0]]
    rows = [(0, v[0], 1), (1, close, 1), (2, v[0], 1), (3, v[0], 2), (4, v[0], None), (5, None, 1), (6, [0.0] * 16, 1)]
    rows += [(7, [float("nan")] * 16, 1), (8, [None] * 16, 1), (9, v[1], 1), (10, v[0][:8], 1), (11, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = by_key(similar_vectors.similar_vectors(table), "id", "n_links", "component_id")
    assert got == {**{i: (0, i) for i in range(12)}, 0: (2, 0), 1: (2, 0), 2: (2, 0)}


def test_common_lines(spark):
    rows = [(i, f"own {i}\n shared \n\nfew {i // 3}", None if i == 5 else f"s{i}") for i in range(9)] + [(9, None, "s1")]
    got = by_key(common_lines.without_common_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")), "doc_id", "text", "n_removed")
    assert got == {**{i: (f"own {i}\n\nfew {i // 3}", 1) for i in range(9)}, 9: (None, 0)}


def test_repeated_passages(spark):
    docs = documents(spark).where("doc_id <> 11")
    data = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    count = Counter(t[i : i + 400] for t in data.values() for i in range(len(t) - 399))
    for key, cut in by_key(repeated_passages.without_repeats(docs), "doc_id", "repeats").items():
        t, gone = data[key], set()
        for i in range(len(t) - 399):
            if count[t[i : i + 400]] > 1:
                gone.update(range(i, i + 400))
        assert bytes(cut.kept if cut else t) == bytes(b for i, b in enumerate(t) if i not in gone)
    assert repeated_passages.without_repeats(empty(spark)).count() == 0


def test_passages_just_under_and_over_the_limit(spark):
    rows = []
    for i, length in enumerate((399, 400, 401)):
        passage = sentence(50 + i, 200)[:length]
        rows += [(2 * i, f"{sentence(60 + i, 90)}#{passage}#x"), (2 * i + 1, f"y{passage}!{sentence(70 + i, 90)}")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = by_key(repeated_passages.without_repeats(table), "doc_id", "repeats")
    assert {k: sum(s.end - s.start for s in v.spans) if v else 0 for k, v in got.items()} == {0: 0, 1: 0, 2: 400, 3: 400, 4: 401, 5: 401}


def test_secrets(spark):
    # All credentials are made up for this test.
    key = hashlib.sha256(b"x").hexdigest()
    texts = [f"é Secret: 'abc' token=abcdef {key} AKIA{'Q1' * 9}", "k9Zq3LmX7pRt2VbN8wYc5HdJ", "example1234567890abcdefgh", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_key(secrets.with_secrets(df).withColumn("s", secrets.listed(secrets.F.col("secrets"))), "doc_id", "s")
    assert got == {0: "assign:16:28,hex:29:93,access:94:116", 1: "entropy:0:24", 2: "", 3: ""}


def test_random_strings_with_signs_digits_or_letters_only(spark):
    # All credentials are made up for this test.
    keys = ["k9Zq3LmX7p//t2VbN8wYc5HdJ", "k9Zq3sampleRt2VbN8wYc5HdJ", "83920571648302957146", "kWZqsLmXbpRtfVbNgwYcjHdJ"]
    plain = ["//cdn/a8f3k2m9x7q1z5w0b4", "internationalisation", "some/long-path/to_a_file", "11111111112222222222", "-" * 30]
    df = spark.createDataFrame(list(enumerate(keys + plain)), "doc_id long, text string")
    got = by_key(secrets.with_secrets(df).withColumn("s", secrets.listed(secrets.F.col("secrets"))), "doc_id", "s")
    assert list(got.values()) == [f"entropy:0:{len(k)}" for k in keys] + [""] * len(plain)


def test_page_text(spark):
    page = "<html><body><nav>Menu</nav><article><h1>A &amp; B</h1><p>one <b>two</b>\n three<div class='comments'><p>me</div><p>four</article><footer>f</footer>"
    plain = "<body><div class=top>Our site</div><div class=text><p>Own {}</p></div>"
    rows = [(0, "http://a/1", page), (1, None, None)] + [(i, f"http://b/{i}", plain.format(i)) for i in range(2, 7)]
    got = by_key(main_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id", "main_text")
    assert got == {0: "A & B\none two three\nfour", 1: "", **{i: f"Own {i}" for i in range(2, 7)}}


def test_page_text_without_template_blocks(spark):
    marked = "<article><p>Own {0}</p><p>Subscribe now</p><p>{1}</p></article>"
    plain = "<body><p>Our site</p><p>Welcome</p><p>Own {0}</p>"
    rows = [(i, f"http://a/{i}", marked.format(i, "Seen thrice" if i < 3 else f"More {i}")) for i in range(10)]
    rows += [(i, f"http://b/{i}", plain.format(i)) for i in range(10, 15)] + [(i, f"http://c/{i}", marked.format(0, "Copy")) for i in range(15, 20)]
    got = by_key(main_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id", "main_text")
    assert got == {
        **{i: f"Own {i}\n" + ("Seen thrice" if i < 3 else f"More {i}") for i in range(10)},
        **{i: f"Own {i}" for i in range(10, 15)},
        **{i: "Own 0\nSubscribe now\nCopy" for i in range(15, 20)},
    }


def test_page_text_of_near_copies(spark):
    page = "<body><div class=ad>Buy {0}</div><article><p>First part</p><p>Second part</p><p>{1}</p><p>Notice</p></article>"
    # Host a has near copies only; on host b other pages show what the template writes.
    rows = [(i, f"http://a/{i}", page.format(i, "Third part" if i else "Changed part")) for i in range(3)]
    rows += [(i, f"http://b/{i}", page.format(i, "Third part")) for i in range(10, 22)]
    other = "<body><article><p>Own {0}</p><p>More {0}</p><p>Last {0}</p><p>Notice</p></article>"
    rows += [(i, f"http://b/{i}", other.format(i)) for i in range(22, 30)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "page_id AS _host")
    got = by_key(main_text.with_main_text(table), "page_id", "main_text", "_host")
    copy = "First part\nSecond part\n{}"
    assert got == {
        **{i: (copy.format("Third part" if i else "Changed part") + "\nNotice", i) for i in range(3)},
        **{i: (copy.format("Third part"), i) for i in range(10, 22)},
        **{i: (f"Own {i}\nMore {i}\nLast {i}", i) for i in range(22, 30)},
    }


def test_page_text_in_wrappers_named_like_asides():
    article = "<article class='post no-comments'><p>Own</p><article class=comment><p>me</p></article></article>"
    for page in (f"<body class=has-sidebar>{article}", f"<body><form><nav>Menu</nav>{article}</form>", f"<div class=with-sidebar><main>{article}</main></div>"):
        assert main_text.main_text(page) == "Own"
    assert main_text.main_text("<body><form><nav>Menu</nav><div><p>Own</p></div></form>") == "Own"
    assert main_text.main_text(f"<div class=related><article>Other</article></div>{article}") == "Own"


def test_toxicity_reads_whole_words():
    # The insults and labels are made up for this test.
    texts = [sentence(i, 30) + (" worthless" if i % 4 == 0 else "") for i in range(400)]
    model = fit_toxicity(texts, np.array([i % 4 == 0 for i in range(400)]))
    tried = ["w-o-r-t-h-l-e-s-s", "abc/worthless", "..........worthless", "abcdefabcdworthless", "abcdefabcdefgh"]
    assert (model.score(tried) >= 0.5).tolist() == [True] * 4 + [False]


def test_toxicity_finds_inserted_signs(spark):
    # The insults and labels are made up for this test.
    texts = [sentence(i, 30) + (" wretch" if i % 4 == 0 else "") for i in range(400)]
    model = fit_toxicity([None, "", *texts], np.array([False, False] + [i % 4 == 0 for i in range(400)]))
    tried = spark.createDataFrame([(0, "abc wretch"), (1, "w.r.e.t.c.h"), (2, "w r e t c h"), (3, "wrettch"), (4, sentence(999, 40)), (5, None), (6, "")], "i int, text string")
    got = by_key(with_toxicity(tried, model), "i", "toxicity")
    assert [got[i] >= 0.5 for i in range(7)] == [True] * 4 + [False] * 3
