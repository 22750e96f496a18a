"""Licences in texts, found by matching statistics of a suffix automaton.

One automaton holds every run of words of all licence texts.  A document's
words stream through it once; at every word it knows the longest run that ends
there and stands in a licence text too.  Long runs are then chained, in the
order of the licence's own words, into the spans that a notice covers, even
where names, years or comment signs interrupt it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvial.llm.batches import batches_of, rows_of
from pluvial.llm.licence_texts import NOTICES, PHRASES
from pluvial.sources.tables import read_table

#: Words that a run must share with a notice to count, words that may stand between two runs of one
#: span, and the share of a notice's words that a span must cover.
LEAST_RUN, GAP, COVER = 4, 30, 0.5
#: Bytes of a text turned into words at once.
CHUNK = 1 << 20
#: Phrases whose places the stored scan reports.
NAMED = ("mit license", "apache license", "general public license")

#: Everything but digits, letters and non-ASCII bytes becomes a space, and A-Z lower case.
_PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: str) -> Iterator[list[bytes]]:
    """The lower-cased words of a text, a chunk at a time."""
    plain, at = text.encode().translate(_PLAIN), 0
    while at < len(plain):
        end = plain.find(b" ", at + CHUNK)
        end = len(plain) if end < 0 else end
        yield plain[at:end].split()
        at = end


@dataclass
class Span:
    """Words ``first`` to ``last`` of a document that hold a licence's phrase, or a share of its notice."""

    licence: str
    phrase: str | None
    first: int
    last: int
    share: float


class LicenceAutomaton:
    """Suffix automaton of all phrases and notices; a state stands for runs of words that end at the same places."""

    def __init__(self, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES):
        self.step: list[dict[bytes, int]] = [{}]
        self.shorter, self.length = [-1], [0]
        self.places: list[dict[str, int]] = [{}]  # by notice: the word after one place of the state's runs
        self.phrases, self.sizes = phrases, {}
        for name, text in notices.items():
            words = [w for part in words_of(text) for w in part]
            self.sizes[name] = len(words)
            self._add(words, name)
        ends = {self._add(phrase.encode().split()): phrase for phrase in phrases}
        order = sorted(range(1, len(self.step)), key=self.length.__getitem__)
        for state in reversed(order):  # where a run stands, its shorter ends stand too
            for name, end in self.places[state].items():
                self.places[self.shorter[state]].setdefault(name, end)
        #: By state: the phrases that end where its runs end, with their number of words.
        self.ending: list[tuple] = [()] * len(self.step)
        for state in order:
            own = ((ends[state], len(ends[state].split())),) if state in ends else ()
            self.ending[state] = own + self.ending[self.shorter[state]]

    def _state(self, length: int, shorter: int, step: dict) -> int:
        self.step.append(step)
        self.length.append(length)
        self.shorter.append(shorter)
        self.places.append({})
        return len(self.step) - 1

    def _add(self, words: list[bytes], name: str | None = None) -> int:
        """Add a text; returns the state of the whole text."""
        state = 0
        for end, word in enumerate(words, 1):
            state = self._longer(state, word)
            if name:
                self.places[state].setdefault(name, end)
        return state

    def _longer(self, state: int, word: bytes) -> int:
        """The state of a text read up to ``state`` and one more word."""
        if word in self.step[state]:
            return self._exact(state, word)
        new, at = self._state(self.length[state] + 1, 0, {}), state
        while at >= 0 and word not in self.step[at]:
            self.step[at][word] = new
            at = self.shorter[at]
        if at >= 0:
            self.shorter[new] = self._exact(at, word)
        return new

    def _exact(self, state: int, word: bytes) -> int:
        """The state for the longest run of ``state`` and ``word``, parted from longer runs if need be."""
        found = self.step[state][word]
        if self.length[found] == self.length[state] + 1:
            return found
        part = self._state(self.length[state] + 1, self.shorter[found], dict(self.step[found]))
        self.places[part] = dict(self.places[found])
        self.shorter[found] = part
        while state >= 0 and self.step[state].get(word) == found:
            self.step[state][word] = part
            state = self.shorter[state]
        return part

    def statistics(self, chunks: Iterator[list[bytes]]) -> Iterator[tuple[int, int, int]]:
        """For each word that some licence text has: words read, state and length of the longest run that ends there.

        After a run of more than one word comes a row with length 0.
        """
        step, shorter, lengths, root = self.step, self.shorter, self.length, self.step[0]
        state = length = at = 0
        for words in chunks:
            for at, word in enumerate(words, at + 1):
                if word not in root:
                    if length > 1:
                        yield at, 0, 0
                    state = length = 0
                    continue
                while word not in step[state]:
                    state = shorter[state]
                    length = lengths[state]
                state = step[state][word]
                length += 1
                if length > 1:
                    yield at, state, length
        if length > 1:
            yield at + 1, 0, 0

    def spans(self, chunks: Iterator[list[bytes]]) -> list[Span]:
        """All places of phrases, and the spans that notices cover."""
        out: list[Span] = []
        chains: dict[str, list[int]] = {}  # by notice: first and last word here, last word there, words covered

        def close(name: str) -> None:
            first, last, _, covered = chains.pop(name)
            if covered >= COVER * self.sizes[name]:
                out.append(Span(name, None, first, last - 1, covered / self.sizes[name]))

        end = state = length = 0
        for at, now, longest in self.statistics(chunks):
            if length >= LEAST_RUN and longest != length + 1:  # the run that ended before this word was as long as can be
                for name, there in self.places[state].items():
                    chain = chains.get(name)
                    if chain and (end - length - chain[1] > GAP or there <= chain[2]):
                        close(name)
                        chain = None
                    if chain is None:
                        chain = chains[name] = [end - length, end, there - length, 0]
                    chain[3] += there - max(there - length, chain[2])
                    chain[1], chain[2] = end, there
            end, state, length = at, now, longest
            for phrase, size in self.ending[now]:
                if size <= longest:
                    out.append(Span(self.phrases[phrase], phrase, at - size, at - 1, 1.0))
        for name in list(chains):
            close(name)
        return out


def licence_spans(docs: DataFrame, automaton: LicenceAutomaton | None = None) -> DataFrame:
    """Per document: doc_id, n_words, spans (licence, phrase, first, last, share).

    ``first`` and ``last`` are word numbers from 0.  Phrases are named and
    covered whole; notices have no phrase.  A null or empty text has no words and
    no spans; repeated rows repeat theirs, null identifiers stay, other columns
    are ignored.
    """
    import pyarrow as pa

    automaton = automaton or LicenceAutomaton()

    def rows(batches) -> Iterator[tuple]:
        for doc, text in rows_of(batches):
            count = 0

            def counted(text=text) -> Iterator[list[bytes]]:
                nonlocal count
                for words in words_of(text or ""):
                    count += len(words)
                    yield words

            spans = [vars(s) for s in automaton.spans(counted())]
            yield doc, count, spans

    span = pa.struct([("licence", pa.string()), ("phrase", pa.string()), ("first", pa.int64()), ("last", pa.int64()),
                      ("share", pa.float64())])
    schema = [("doc_id", pa.int64()), ("n_words", pa.int64()), ("spans", pa.list_(span))]
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(lambda batches: batches_of(rows(batches), schema),
                        "doc_id long, n_words long, spans array<struct<licence string, phrase string, first long, "
                        "last long, share double>>"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document, with the places of the three most common names."""
    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["licence"]))), ",")

    named = F.filter("spans", lambda s: s["phrase"].isin(*NAMED))
    starts = F.transform("named", lambda s: s["first"])
    return (licence_spans(read_table(spark, data_dir, "documents")).withColumn("named", named)
            .select("doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
                    F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                    labels(F.col("named")).alias("base_labels"), labels(F.col("spans")).alias("labels"),
                    F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score")))
