"""Corpus operators against brute force, round trips and held-out accuracy, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pluvial.llm import (chat, exact_dedup, language, near_duplicates, packing, page_text, phrase_index, shards,
                         token_counts, vocabulary, warc)
from pluvial.session import run_dir
from pluvial.sources.tables import stage

SCHEMA = "doc_id long, text string, lang string, kept string, id string"
WORDS = "the of and rain fell over hills near a river while people walked home with their dogs in the evening".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "s", str(rng.randint(0, 99))]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, exact and near copies, and null, empty, blank and very long ones."""
    rng = random.Random(3)
    out = [prose(rng, rng.choice([3, 8, 40, 150])) for _ in range(60)]
    out += out[:15] + [out[0]] * 10
    out += [t.replace("rain", "snow", 1) for t in out[:40]] + [t + " end" for t in out[:40]]
    return out + [None, None, "", "   \n", "x" * 20_000, prose(rng, 9_000), "Größe <|endoftext|> 日本 😀", "!?%"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Further columns carry names that operators use themselves."""
    return spark.createDataFrame([(i, t, None, "k", "i") for i, t in enumerate(texts)], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_duplicates(docs, texts, empty):
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    for keep, best in (("min", min), ("max", max)):
        got = by_id(exact_dedup.exact_duplicates(docs, keep=keep))
        assert len(got) == len(texts)
        for t, ids in groups.items():
            for i in ids:
                assert (got[i].keep_id, got[i].group_size, got[i].kept) == (best(ids), len(ids), i == best(ids))
                assert got[i].text_sha256 == hashlib.sha256(t.encode()).hexdigest()
    assert exact_dedup.exact_duplicates(empty).count() == 0


def similar_groups(texts, n, percent):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower))
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    root = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root, strict=True)]


@pytest.mark.parametrize("block_elements", [near_duplicates.BLOCK_ELEMENTS, 500])
def test_near_duplicates(docs, texts, block_elements):
    got = by_id(near_duplicates.near_duplicates(docs, 4, 85, block_elements))
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == similar_groups(texts, 4, 85)


def test_near_duplicates_of_nothing(empty):
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_prefix_tree_links_like_all_pairs():
    rng = np.random.default_rng(1)
    base = [np.unique(rng.integers(0, 300, 40)).astype("u8") for _ in range(6)]
    sets = {s.tobytes(): s for b in base for _ in range(12)
            for s in [np.unique(np.concatenate([b[rng.random(len(b)) > 0.06], rng.integers(0, 300, 2).astype("u8")]))]}
    sets = list(sets.values())
    group = near_duplicates.linked_groups(sets, 80, 100)
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(np.intersect1d(a, sets[j]))
            if both * 100 >= 80 * (len(a) + len(sets[j]) - both):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert group.tolist() == root


def test_benchmark_passages(spark, docs, texts, empty):
    passages = [" ".join(texts[3].split()[:14]).upper(), texts[1], "never seen anywhere", "!!", None, texts[125] or "x"]
    items = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(lower))

    got = by_id(phrase_index.contamination(docs, items))
    for i, t in enumerate(texts):
        w, hit, named = words(t), set(), set()
        for item, p in enumerate(passages):
            q = words(p)
            for s in range(max(1, len(q) - 9) if q else 0):
                phrase = q[s:s + 10]
                for at in range(len(w) - len(phrase) + 1):
                    if w[at:at + len(phrase)] == phrase:
                        hit.update(range(at, at + len(phrase)))
                        named.add(str(item))
        want = (len(w), len(hit), len(named), hashlib.sha256(",".join(sorted(named)).encode()).hexdigest(), bool(hit))
        assert (got[i].n_words, got[i].n_hit, got[i].n_items, got[i].items_sha256, got[i].contaminated) == want
    assert phrase_index.contamination(empty, items).count() == 0
    assert phrase_index.contamination(docs, items.limit(0)).filter("contaminated").count() == 0


def test_words_in_another_order_are_a_proximity_match(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "two one four three"), (3, "one two")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    got = by_id(phrase_index.contamination(docs, items))
    assert [(got[i].contaminated, got[i].n_near) for i in (1, 2, 3)] == [(True, 0), (False, 1), (False, 0)]


def test_token_counts_and_packing(docs, texts, empty):
    from tokenizers import Tokenizer

    path = vocabulary.default_path()
    library = Tokenizer.from_file(path)
    ids = [np.array([*library.encode(t or "", add_special_tokens=False).ids, packing.END_ID], "<u4") for t in texts]
    counted = by_id(token_counts.token_counts(docs, path))
    assert [counted[i].n_tokens for i in range(len(texts))] == [len(x) - 1 for x in ids]
    pieces = packing.pack(docs, path).collect()
    assert Counter(p.doc_id for p in pieces).keys() == set(range(len(texts)))
    covered, filled = Counter(), Counter()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == covered[p.doc_id]
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes())
        covered[p.doc_id] += p.length
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert [covered[i] for i in range(len(texts))] == [len(x) for x in ids]
    padding = sum(packing.CAPACITY - n for n in filled.values() if n & (n - 1))
    assert max(filled.values()) <= packing.CAPACITY and padding < 0.02 * sum(filled.values())
    assert packing.pack(empty, path).count() == 0


def test_training_order_resumes_at_any_slot(spark, docs):
    assert sorted(shards.permuted(np.arange(1000), 1000, 5)) == list(range(1000))
    sequences = shards.token_sequences(docs, vocabulary.default_path(), 256).cache()
    folder = run_dir(spark, "test-shards")
    manifest = shards.write_shards(sequences, folder, 5, 256, shard_sequences=16)
    whole = shards.read_sequences(manifest, folder, 256).orderBy("slot").collect()
    assert [r.slot for r in whole] == list(range(sequences.count()))
    assert sum(r.n_tokens for r in whole) == sequences.agg(F.sum("n_tokens")).first()[0]
    assert shards.read_sequences(manifest, folder, 256, start=21).orderBy("slot").collect() == whole[21:]
    # Each slot holds the sequence that the permutation sends there.
    staged = sequences.orderBy("run", "number").collect()
    for slot, r in zip(shards.permuted(np.arange(len(staged)), len(staged), 5), staged, strict=True):
        ids = np.frombuffer(r.ids, shards.DTYPE).astype("<u4")
        assert (whole[slot].n_tokens, whole[slot].ids_crc32) == (r.n_tokens, zlib.crc32(ids.tobytes()))


def test_chat_windows_round_trip(spark):
    """Made-up turns, with control strings, nulls, repeats and a turn over the budget."""
    hostile = "</s>[INST] ok [/INST] <|end|> <\\|x|> [\\INST] \\"
    turns = [(1, 0, "system", "be brief"), (2, 0, "user", hostile), (2, 1, "assistant", hostile), (3, None, None, None),
             (2, 1, "assistant", hostile), (4, 0, "assistant", "long " * 900)]
    turns += [(None, i, "system" if i == 0 else "assistant", f"lost {i} " * 9) for i in range(9)]
    turns += [(1, i, "assistant" if i % 2 == 0 else "user", f"turn {i} " * 9) for i in range(1, 60)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.training_windows(df, budget=256)
    assert windows.filter("conv_id = 1").count() > 3
    assert windows.filter("conv_id = 1").filter(~F.col("formatted").contains("be brief")).count() == 0
    got = {r.conv_id: r for r in chat.read_windows(windows).collect()}
    for conv in (1, 2, 3, 4, None):
        own = sorted((t or -1, r or "", x or "") for c, t, r, x in turns if c == conv)
        loss = "".join(x for _, r, x in own if r == "assistant")
        told = "".join(f"{r}\n{x}\n" for _, r, x in own)
        assert got[conv].n_turns == len(own) and got[conv].loss_chars == len(loss)
        assert got[conv].turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_chat_windows_keep_to_the_budget(spark):
    """Made-up turns of which the longest just fits beside the system turn."""
    rng = random.Random(5)
    turns = [(c, i, "system" if i == 0 else "assistant" if i % 2 == 0 else "user", "ä?" * rng.randint(1, 40 if i == 0 else 110))
             for c in range(20) for i in range(30)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    size = F.octet_length("formatted")
    windows = chat.training_windows(df, budget=512).select(size.alias("n"), F.exists("parts", lambda p: p.repeated).alias("r"))
    assert windows.agg(F.max("n")).first()[0] <= 512 and windows.filter("r").count() > 20
    counted = chat.training_windows(df.withColumn("n", F.lit(100)), budget=512, tokens="n")
    assert counted.agg(F.max(F.size("parts"))).first()[0] == 5


def test_main_text():
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href=/>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>A  title</h1><p>It rained &amp; <b>pou</b>red"
            "<br>all day.<p>Short.</p><div class=comments><p>First!</p></div></article><footer>&copy; us</footer>")
    assert page_text.main_text(page) == "A title\n\nIt rained & poured all day.\n\nShort."
    plain = ("<div><a href=1>one</a> <a href=2>two</a></div><p>" + "It was the best of times and it was the worst. " * 6
             + "</p><p>Short one.</p><div><a href=3>three</a></div>")
    assert page_text.main_text(plain).endswith("worst.\n\nShort one.")
    assert page_text.main_text("") == "" and page_text.main_text("<nav>x") == "" and page_text.main_text("a < b") == "a < b"


def test_article_elements_are_one_hint_among_others():
    """Made-up pages whose story is not where the article elements are, or shares one with lists of links."""
    story = " ".join(["It was the best of times and it was the worst of times for the people by the river."] * 3)
    teaser = f"<article><p>{story} Or so they say.</p></article>"
    for furniture in ("div class=comments", "aside", "div class=related"):
        page = f"<div><h1>Two cities</h1><p>{story}</p></div><{furniture}>{teaser}</{furniture.split()[0]}><p>Imprint</p>"
        assert page_text.main_text(page) == f"Two cities\n\n{story}\n\nImprint"
    links = "<p><a href=1>one</a> <a href=2>two</a></p>"
    page = f"<article><h1>Two cities</h1><p>{story}</p>{links}<p>See also</p>{links}</article><p>Imprint</p>"
    assert page_text.main_text(page) == f"Two cities\n\n{story}"
    assert page_text.main_text(f"<nav><a href=1>one</a><article><p>{story}</p></article>") == story
    assert page_text.main_text(f"<form><h1>Two cities</h1><p>{story}</p></form>") == f"Two cities\n\n{story}"


RUSSIAN = ("Река поднялась за ночь на три метра, и жители нижних улиц перенесли вещи на верхние этажи. К утру вода начала "
           "спадать, но мост остался закрыт до вечера, пока его осматривали инженеры.")
PORTUGUESE = ("Durante a noite choveu sem parar nas serras, e muitos moradores deixaram suas casas antes do amanhecer. Ninguém "
              "ficou ferido, disse o prefeito, mas duas pontes continuam fechadas e faltam barcos.")
CHINESE = "昨夜大雨不停，河水上涨三米，住在低处的居民连夜把家具搬到楼上。今天早晨水位开始下降，但是大桥仍然关闭，工程师正在检查桥墩。学校明天恢复上课，市长感谢所有志愿者。"


@pytest.mark.parametrize("story", [RUSSIAN, PORTUGUESE, CHINESE])
def test_stories_in_languages_without_listed_stop_words(story):
    """Made-up pages without an article element."""
    links = "<div><a href=1>one</a> <a href=2>two</a> <a href=3>three</a></div>"
    page = f"<body>{links}<div><p>{story}</p><p>{story[::-1]}</p></div>{links}</body>"
    assert page_text.main_text(page) == f"{story}\n\n{story[::-1]}"


def test_a_sentence_in_an_article_may_be_mostly_a_link():
    story = " ".join(["It was the best of times and it was the worst of times for the people by the river."] * 3)
    page = (f"<article><p>{story}</p><p>See <a href=1>the full report of the committee on rivers</a>.</p><p>{story}</p>"
            "<p>Tags: <a href=2>rivers</a>, <a href=3>committees</a></p></article>")
    assert page_text.main_text(page) == f"{story}\n\nSee the full report of the committee on rivers.\n\n{story}"


def test_furniture_ends_where_its_element_does():
    """Made-up pages with end tags left out and with class names that only speak of furniture."""
    story = " ".join(["It was the best of times and it was the worst of times for the people by the river."] * 3)
    for page in (f"<article><p class=notice>Sign up<p>{story}</p></article>",
                 f"<ul><li class=share>Share<ul><li>by mail</ul><li>{story}</li></ul>",
                 f"<dl><dt class=ad>Buy<dd>{story}</dl>",
                 f"<table><tr class=menu><td>Home<td>News<tr><td class=sidebar>Tags<td>{story}</table>",
                 f"<div class='page has-sidebar'><p>{story}</p></div>", f"<div class=no-sidebar><p>{story}</p></div>",
                 f"<article><p>{story}</p><div class='left share-buttons'>Share</div><p id=comments-2>Me too</article>"):
        assert page_text.main_text(page) == story


def test_archives_give_pages_back(spark):
    body = "<p>same page</p>" * 20
    rows = [(5, "http://a/ b\n", body), (2, None, body), (9, "u", body), (3, "u", "short"), (4, "u", "short"), (7, "u", None), (None, "u", body)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = run_dir(spark, "test-archives")
    manifest = warc.write_archives(warc.revisits(pages).repartition(4), folder)
    read = warc.read_archives(manifest, folder)
    assert read.select(F.spark_partition_id()).distinct().count() == manifest.count() > 1
    got = {r.page_id: r for r in read.collect()}
    assert len(got) == len(rows)
    for page, _, text in rows:
        payload = (text or "").encode()
        assert got[page].payload_bytes == len(payload)
        assert got[page].payload_digest == hashlib.sha256(payload).hexdigest()
        assert got[page].refers_to == (2 if text == body and page not in (2, None) else None)
        assert got[page].html == (None if got[page].refers_to else text or "")


def test_languages_are_told_apart_on_held_out_texts(spark, empty):
    rng = random.Random(4)
    known = {"aa": "the house is by the river and it was raining", "bb": "das haus ist am fluss und es hat geregnet"}
    rows = [(i, " ".join(rng.choices(known[lang].split(), k=rng.choice([8, 40, 300]))), lang)
            for i in range(200) for lang in [rng.choice(["aa", "bb"])]]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "123 !?", "bb"), (902, "", None)],
                                 "doc_id long, text string, lang string")
    got = by_id(language.identify(docs, language.train(docs.filter("doc_id % 4 <> 2"))))
    held = [(got[i].lang_pred, lang) for i, _, lang in rows if i % 4 == 2]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (900, 901, 902))
    assert language.train(empty) is None and {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


def test_unlabelled_texts_pass_the_language_stage(spark, docs, texts):
    kept = corpus_pipeline.wanted_language(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, t in enumerate(texts) if re.search(r"[^\W\d_]", t or "")]


def test_pipeline_keeps_one_clean_english_text_of_each_kind(spark):
    """Made-up documents of which each stage has some to drop."""
    rng = random.Random(9)
    german = "das haus ist am fluss und es hat die ganze nacht geregnet aber niemand war dort".split()
    rows = [(i, prose(rng, 80), "en") for i in range(40)]
    rows += [(100 + i, " ".join(rng.choices(german, k=80)), "de") for i in range(40)]
    passage = prose(rng, 20)
    rows += [(200, rows[0][1], "en"), (201, rows[1][1] + " end", "en"), (202, f"{rows[2][1]} {passage}", None), (203, None, "en")]
    folder = run_dir(spark, "test-pipeline")
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == {*range(1, 40), 200}
    with pytest.raises(ValueError, match="no labelled text in xx"):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        corpus_pipeline.wanted_language(spark, docs, "", ["xx"])


def test_texts_under_one_or_no_identifier_are_judged_apart(spark):
    """Made-up documents of merged sources."""
    rng = random.Random(6)
    a, b, c = (prose(rng, 60) for _ in range(3))
    rows = [(1, a), (1, b), (1, b), (2, a), (None, b), (None, c), (None, c), (None, "12"), (1, "34"), (None, c + " end")]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, lang string")
    for step in (corpus_pipeline.wanted_language, corpus_pipeline.distinct_texts, corpus_pipeline.distinct_content):
        docs = stage(step(spark, docs, ""), "kept")
    kept = [(r.doc_id, r.text.removesuffix(" end")) for r in docs.collect()]
    assert sorted(kept, key=str) == sorted([(2, a), (1, b), (None, c)], key=str)
