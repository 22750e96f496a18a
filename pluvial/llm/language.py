"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over the bytes of fixed-length windows; the
strongest response of each filter feeds a softmax over the languages.  The
network is trained in numpy on a bounded sample of labelled texts and applied
to every window of every text.  As its input is bytes, each filter folds into
tables over byte pairs, so applying it needs only look-ups and sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvial.llm.batches import batches_of, rows_of
from pluvial.sources.tables import read_table

WINDOW = 256
WIDTHS, FILTERS, DEPTH = (2, 3, 4), 16, 8
#: Labelled documents taken per language, and windows of each; the rest are not needed to fit so small a network.
SAMPLE_DOCS, SAMPLE_WINDOWS = 800, 4
#: Languages learned, the most frequent first.
LANGUAGES = 1000
STEPS, BATCH, RATE = 800, 64, 0.004
UNDETERMINED = "und"


class ByteNetwork:
    """Byte embedding, filters of several widths, max pooling and a softmax."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.p = {"embed": rng.normal(0, 0.5, (256, DEPTH)).astype("f4"),
                  "out": rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype("f4"),
                  "bias": np.zeros(len(languages), "f4")}
        for w in WIDTHS:
            self.p[f"filter{w}"] = rng.normal(0, (w * DEPTH) ** -0.5, (w * DEPTH, FILTERS)).astype("f4")
            self.p[f"shift{w}"] = np.zeros(FILTERS, "f4")

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = 8) -> None:
        """Adam on the cross-entropy of windows (bytes, 0 where a text has ended)."""
        rng, p = np.random.default_rng(seed), self.p
        mean, var = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(windows), BATCH)
            x = windows[rows].copy()
            x[np.arange(WINDOW) >= rng.integers(24, WINDOW + 1, BATCH)[:, None]] = 0  # short texts occur too
            e = p["embed"][x]
            pooled, seen = [], {}
            for w in WIDTHS:
                spans = np.concatenate([e[:, j:WINDOW - w + 1 + j] for j in range(w)], axis=2)
                r = spans @ p[f"filter{w}"] + p[f"shift{w}"]
                best = r.argmax(1)
                seen[w] = (spans, best)
                pooled.append(np.take_along_axis(r, best[:, None], 1)[:, 0])
            raw = np.concatenate(pooled, 1)
            h = np.maximum(raw, 0)
            z = h @ p["out"] + p["bias"]
            q = np.exp(z - z.max(1, keepdims=True))
            q /= q.sum(1, keepdims=True)
            q[np.arange(BATCH), labels[rows]] -= 1
            q /= BATCH
            g = {"out": h.T @ q, "bias": q.sum(0), "embed": np.zeros_like(p["embed"])}
            back = (q @ p["out"].T) * (raw > 0)
            for i, w in enumerate(WIDTHS):
                spans, best = seen[w]
                d = back[:, i * FILTERS:(i + 1) * FILTERS]
                chosen = spans[np.arange(BATCH)[:, None], best]  # batch, filter, width * depth
                g[f"filter{w}"] = np.einsum("bfk,bf->kf", chosen, d)
                g[f"shift{w}"] = d.sum(0)
                into = np.einsum("bf,kf->bfk", d, p[f"filter{w}"]).reshape(BATCH, FILTERS, w, DEPTH)
                at = x[np.arange(BATCH)[:, None, None], best[:, :, None] + np.arange(w)]
                np.add.at(g["embed"], at, into)
            for k, d in g.items():
                mean[k] += 0.1 * (d - mean[k])
                var[k] += 0.001 * (d * d - var[k])
                p[k] -= RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(var[k] / (1 - 0.999**step)) + 1e-8)

    def tables(self) -> list[list[np.ndarray]]:
        """Each width's filters as responses to its byte pairs (and a last single byte)."""
        out = []
        for w in WIDTHS:
            parts = np.split(self.p[f"filter{w}"], w)
            single = [self.p["embed"] @ f for f in parts]
            single[0] = single[0] + self.p[f"shift{w}"]
            pairs = [(single[j][:, None] + single[j + 1][None]).reshape(65536, FILTERS) for j in range(0, w - 1, 2)]
            out.append(pairs + ([single[-1]] if w % 2 else []))
        return out

    def predict(self, windows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """Probabilities of the languages for each window."""
        pairs = windows[:, :-1].astype(np.int32) << 8 | windows[:, 1:]
        pooled = []
        for w, parts in zip(WIDTHS, tables, strict=True):
            n = WINDOW - w + 1
            r = parts[0].take(pairs[:, :n], axis=0)
            for j, t in enumerate(parts[1:], 1):
                r += t.take((pairs if len(t) > 256 else windows)[:, 2 * j:2 * j + n], axis=0)
            while n > 1:  # the strongest response, by halves: much faster here than max over the axis
                half = n // 2
                top = np.maximum(r[:, :half], r[:, half:2 * half])
                if n % 2:
                    np.maximum(top[:, 0], r[:, n - 1], out=top[:, 0])
                r, n = top, half
            pooled.append(r[:, 0])
        z = np.maximum(np.concatenate(pooled, 1), 0) @ self.p["out"] + self.p["bias"]
        q = np.exp(z - z.max(1, keepdims=True))
        return q / q.sum(1, keepdims=True)


def as_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts' bytes as rows of ``WINDOW``, padded with 0, and each text's first row."""
    rows = [-(-len(t) // WINDOW) for t in texts]
    joined = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, rows, strict=True))
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), np.concatenate([[0], np.cumsum(rows)[:-1]]).astype(int)


def train(labelled: DataFrame) -> ByteNetwork | None:
    """Fit a network on a sample of rows with doc_id, text and lang; None without usable rows.

    The sample takes the documents of smallest hash in each language and windows
    spread evenly over each whole text.
    """
    known = labelled.filter(F.col("lang").isNotNull())
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES)
    # Few more documents than are wanted leave their task, however many a language has.
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    usable = (known.select("doc_id", "lang", "text").join(F.broadcast(sizes), "lang").withColumn("drawn", drawn)
              .filter((F.col("drawn") * F.col("count") < 4 * SAMPLE_DOCS) & F.col("text").rlike(r"\p{L}")))
    order = Window.partitionBy("lang").orderBy("drawn", "doc_id")
    step = F.greatest(F.length("text") - WINDOW, F.lit(0)) / (SAMPLE_WINDOWS - 1)
    starts = F.array_distinct(F.transform(F.sequence(F.lit(0), F.lit(SAMPLE_WINDOWS - 1)),
                                          lambda i: F.floor(step * i).cast("int") + 1))
    parts = F.transform(starts, lambda s: F.substring("text", s, F.lit(WINDOW)))
    sample = (usable.select("doc_id", "lang", "drawn", parts.alias("parts")).withColumn("nth", F.row_number().over(order))
              .filter(F.col("nth") <= SAMPLE_DOCS).select("lang", "parts").toPandas())
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    parts = [(t.encode("utf-8")[:WINDOW], languages.index(lang))
             for lang, texts in zip(sample["lang"], sample["parts"], strict=True) for t in texts]
    # Even numbers of windows per language, so that rare languages are not passed over.
    labels = np.array([y for _, y in parts])
    per = np.bincount(labels).max()
    rng = np.random.default_rng(9)
    rows = np.concatenate([rng.choice(np.flatnonzero(labels == y), per) for y in range(len(languages))])
    network = ByteNetwork(languages)
    network.fit(as_windows([t for t, _ in parts])[0][rows], labels[rows])
    return network


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Per document: doc_id, lang_pred, score.

    Probabilities are averaged over all windows of the whole text, by bytes.  A
    text that is null or has no letters, or any text where nothing could be
    learned, is ``und`` with score 0.  Only doc_id and text are read.
    """
    def score(texts: list[bytes], tables) -> Iterator[tuple[str, float]]:
        windows, first = as_windows(texts)
        weight = np.minimum(WINDOW, (windows != 0).sum(1, keepdims=True)) + 1e-9
        q = np.concatenate([network.predict(windows[i:i + 64], tables) for i in range(0, len(windows), 64)])
        mean = np.add.reduceat(q * weight, first) / np.add.reduceat(weight, first)
        for row in mean:
            yield network.languages[row.argmax()], min(1.0, float(row.max()))

    def predict(batches) -> Iterator[tuple]:
        tables = network.tables() if network else None
        held, size = [], 0

        def results() -> Iterator[tuple]:
            found = score([t for _, t in held if t], tables) if any(t for _, t in held) else iter(())
            for doc, text in held:
                yield (doc, *(next(found) if text else (UNDETERMINED, 0.0)))

        for doc, text, letters in rows_of(batches):
            held.append((doc, text.encode("utf-8") if letters and network else b""))
            size += len(held[-1][1]) + 64
            if size > 1 << 20:
                yield from results()
                held, size = [], 0
        yield from results()

    text = F.coalesce("text", F.lit(""))
    schema = [("doc_id", "int64"), ("lang_pred", "string"), ("score", "float64")]
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                        text.rlike(r"\p{L}").alias("letters"))
            .mapInArrow(lambda batches: batches_of(predict(batches), schema),
                        "doc_id long, lang_pred string, score double"))


def held_out(doc_id: str) -> Column:
    """One document in four, by its identifier's checksum, is never trained on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    return (identify(docs, train(docs.filter(~held_out("doc_id"))))
            .select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score"))
