"""Collocations, licences and token alignment against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from pluvial.llm import collocations, licence_scan, token_alignment, vocabulary
from pluvial.llm.licence_texts import NOTICES

SCHEMA = "doc_id long, text string, lang string, phrase string, row string, n string"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = "Der river Rhine\tflows  past ÄÖ cc by nc MIT License, general public license. <|endoftext|> x! 日本".split(" ")
    out = [(i, " ".join(rng.choices(words, k=rng.choice([1, 6, 60]))), rng.choice(["de", "en", None, "und"]))
           for i in range(150)]
    odd = [None, "", " \n", "x" * 5000, "a ▁ b", "é   \x1c\0 ﬁ", "none of  it", "none of  it"]
    return out + [(None if i % 3 == 0 else 200 + i, t, "en") for i, t in enumerate(odd)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Further columns carry names that the operators use themselves."""
    return spark.createDataFrame([(*r, "p", "r", "n") for r in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def expected_collocations(rows, least, top):
    counts, totals, out = {}, Counter(), []
    for _, text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(w)
            own.update(tuple(w[i:i + n]) for n in range(1, 5) for i in range(len(w) - n + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + n] for p, a in found.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if 100 * a >= 80 * f[p[i:i + n]]}
        ranked = []
        for p in found.keys() - inside:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("chunk", [collocations.CHUNK, 50])
def test_collocations(docs, rows, monkeypatch, chunk):
    monkeypatch.setattr(collocations, "CHUNK", chunk)
    got = collocations.collocations(docs, least=5, top=40).collect()
    assert sorted(map(tuple, got)) == expected_collocations(rows, 5, 40)
    assert len(got) > 50


def test_collocations_of_nothing(empty):
    assert collocations.collocations(empty).count() == 0


def test_matching_statistics_equal_all_runs():
    rng = random.Random(2)
    for _ in range(60):
        texts = {str(i): " ".join(rng.choices("abcd", k=rng.randint(1, 12))) for i in range(4)}
        phrases = {" ".join(rng.choices("abcd", k=rng.randint(2, 3))): "p" for _ in range(3)}
        automaton = licence_scan.LicenceAutomaton(phrases, texts)
        split = [t.encode().split() for t in (*texts.values(), *phrases)]
        runs = {tuple(w[i:j]) for w in split for i in range(len(w)) for j in range(i, len(w) + 1)}
        doc = [rng.choice("abcde").encode() for _ in range(40)]
        want = [max(n for n in range(end + 1) if tuple(doc[end - n:end]) in runs) for end in range(1, 41)]
        got = {at: n for at, _, n in automaton.statistics(iter([doc[:7], doc[7:]])) if n}
        assert got == {end: n for end, n in enumerate(want, 1) if n > 1}
        named = [(p, i) for p in phrases for w in [p.encode().split()] for i in range(40) if doc[i:i + len(w)] == w]
        assert sorted(named) == sorted((s.phrase, s.first) for s in automaton.spans(iter([doc])) if s.phrase)


def test_notices_are_found_whole_interrupted_and_in_part():
    automaton = licence_scan.LicenceAutomaton()

    def found(text):
        return {s.licence: (s.first, round(s.share, 1)) for s in automaton.spans(licence_scan.words_of(text)) if not s.phrase}

    for name, text in NOTICES.items():
        words = text.split()
        half = len(words) // 2
        assert found(f"so {text} end") == {name: (1, 1.0)}
        assert found(" ".join(["# so", *words[:half], "* 1999 A. Writer\n*", *words[half:]]))[name] == (1, 1.0)
        assert found(" ".join(words[:len(words) // 4])) == {}


def test_licences_of_documents(docs, rows, empty):
    got = {r.doc_id: r for r in licence_scan.licence_spans(docs).collect()}
    for doc, text, _ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
        if doc is not None:
            assert got[doc].n_words == len(words)
            for phrase in ("mit license", "general public license", "cc by nc"):
                own = phrase.split()
                want = [i for i in range(len(words)) if words[i:i + len(own)] == own]
                assert sorted(s.first for s in got[doc].spans if s.phrase == phrase) == want
    assert licence_scan.licence_spans(empty).count() == 0


def expected_alignment(rows, path_a, path_b):
    import sentencepiece
    from tokenizers import Tokenizer

    from pluvial.llm.vocabulary import byte_letters

    a = Tokenizer.from_file(path_a)
    a.encode_special_tokens = True
    b, letters = sentencepiece.SentencePieceProcessor(model_file=path_b), byte_letters()
    documents = []
    for _, text, _ in rows:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        of_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        pieces = [b.id_to_piece(i) for i in ids_b]
        of_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces]
        groups = []
        if text and b"".join(of_a) == b"".join(of_b) == f" {text}".encode():
            i = j = 0
            while i < len(ids_a):
                first, size_a, size_b = (i, j), len(of_a[i]), len(of_b[j])
                i, j = i + 1, j + 1
                while size_a != size_b:
                    if size_a < size_b:
                        size_a, i = size_a + len(of_a[i]), i + 1
                    else:
                        size_b, j = size_b + len(of_b[j]), j + 1
                groups.append((ids_a[first[0]:i], ids_b[first[1]:j]))
        documents.append(groups)
    links = [[(x, y) for g, h in groups for x in g for y in h] for groups in documents]
    count = Counter(pair for own in links for pair in set(own))
    most = Counter()
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    for (doc, _, _), groups, own in zip(rows, documents, links, strict=True):
        told = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        yield (doc, sum(len(g) for g, _ in groups), sum(len(h) for _, h in groups), len(groups), len(own),
               sum(count[p] == most[p[0]] for p in own), sum(count[p] for p in own),
               hashlib.sha256(told.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT_PAIRS, 20])
def test_token_alignment(docs, rows, empty, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    paths = vocabulary.default_path(), vocabulary.default_path("piece_bpe_32k.model")
    got = [tuple(r) for r in token_alignment.alignment(docs, *paths).collect()]
    assert sorted(got, key=str) == sorted(expected_alignment(rows, *paths), key=str)
    assert token_alignment.alignment(empty, *paths).count() == 0


def test_common_ends_equal_the_intersection():
    rng = random.Random(1)
    for _ in range(500):
        a, b = (sorted(rng.sample(range(1, 60), rng.randint(1, n))) for n in (20, 59))
        in_a, in_b = token_alignment.common_ends(a, b)
        assert [a[i] for i in in_a] == [b[i] for i in in_b] == sorted(set(a) & set(b))
