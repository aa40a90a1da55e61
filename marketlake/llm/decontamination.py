"""Benchmark decontamination with a suffix automaton over the words of all test items.

The automaton accepts every run of words of every item. Documents stream through it word
by word; the longest match that ends at each word tells whether a window of an item
(``window`` consecutive words, or a whole shorter item) ends there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lower-cases A-Z and turns every other ASCII character but letters and digits into a blank.
NORMALISED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                   for c in range(256))
# The same for expressions over texts in their own letter case.
NO_WORD = r"[\x00-/:-@\[-`{-\x7F]"
WORD = r"[^\x00-/:-@\[-`{-\x7F]"
WINDOW = 10
# Words of test items in one automaton (about 100 MB in each Python worker).
BLOCK_WORDS = 200_000
MAX_COVERAGE = 0.5

HITS = pa.struct([("n_words", pa.int64()), ("longest", pa.int64()),
                  ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                  ("items", pa.list_(pa.string()))])
HITS_TYPE = "struct<n_words:bigint,longest:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(NORMALISED).split()


@dataclass
class ItemAutomaton:
    """A generalised suffix automaton whose states also know the item windows they end."""

    window: int = WINDOW
    moves: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    lengths: list[int] = field(default_factory=lambda: [0])
    items: dict[int, dict[int, list[str]]] = field(default_factory=dict)  # by state and window size
    nearest: list[int] = field(default_factory=list)

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            last = self._extend(last, word)

    def _state(self, length: int, link: int, moves: dict[bytes, int]) -> int:
        self.lengths.append(length)
        self.links.append(link)
        self.moves.append(moves)
        return len(self.moves) - 1

    def _split(self, state: int, target: int, word: bytes) -> int:
        """The state for the run of ``state`` plus ``word``, cut off from a longer target."""
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        copy = self._state(self.lengths[state] + 1, self.links[target], dict(self.moves[target]))
        self.links[target] = copy
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = copy
            state = self.links[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.moves[last]:
            return self._split(last, self.moves[last][word], word)
        new = self._state(self.lengths[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new
            state = self.links[state]
        if state >= 0:
            self.links[new] = self._split(state, self.moves[state][word], word)
        return new

    def mark(self, item: str | None, words: list[bytes]) -> None:
        """Note at the state of each of the item's windows that the item holds it.

        A window of an item without an id is noted too, only with no id.
        """
        size = min(self.window, len(words))
        for end, (state, length) in enumerate(self.follow(words), 1):
            if size and end >= size:
                while self.lengths[self.links[state]] >= size:
                    state = self.links[state]
                known = self.items.setdefault(state, {}).setdefault(size, [])
                if item is not None and item not in known[-1:]:
                    known.append(item)

    def finish(self) -> None:
        """For each state, the nearest one with windows among itself and its suffixes."""
        self.nearest = [-1] * len(self.moves)
        for state in sorted(range(len(self.moves)), key=self.lengths.__getitem__):
            self.nearest[state] = state if state in self.items else self.nearest[self.links[state]] if state else -1

    def follow(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """After each word: the state and length of the longest match that ends there."""
        moves, links, lengths = self.moves, self.links, self.lengths
        state = length = 0
        for word in words:
            step = moves[state].get(word)
            if step is None:
                while step is None and state:
                    state = links[state]
                    step = moves[state].get(word)
                length = lengths[state]
                if step is None:
                    yield 0, 0
                    continue
            state = step
            length += 1
            yield state, length

    def hits(self, words: list[bytes]) -> tuple[int, list[list[int]], set[str]]:
        """Longest match, merged spans of words inside item windows, and their items."""
        nearest, links = self.nearest, self.links
        longest, spans, found, seen = 0, [], set(), set()
        for end, (state, length) in enumerate(self.follow(words), 1):
            if length > longest:
                longest = length
            state = nearest[state]
            size = 0
            while state > 0:
                for known, items in self.items[state].items():
                    if known <= length:
                        size = max(size, known)
                        if (state, known) not in seen:
                            seen.add((state, known))
                            found.update(items)
                state = nearest[links[state]]
            if size:
                start = end - size
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, end])
        return longest, spans, found


def build_automaton(items: list[tuple[str | None, list[bytes]]], window: int = WINDOW) -> ItemAutomaton:
    automaton = ItemAutomaton(window)
    for _, words in items:
        automaton.add(words)
    for item, words in items:
        automaton.mark(item, words)
    automaton.finish()
    return automaton


def item_blocks(benchmark: DataFrame, item_id: str, text: str, window: int,
                block_words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """Test items in blocks of bounded size; a longer item is cut into pieces that overlap
    by all but one word of a window, so that no window is lost."""
    block, size = [], 0
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text).cast("binary")).toLocalIterator()
    for item, content in rows:
        words = words_of(content)
        for start in range(0, max(1, len(words) - window + 1), block_words):
            piece = words[start:start + block_words + window - 1]
            if not piece:
                continue
            if block and size + len(piece) > block_words:
                yield block
                block, size = [], 0
            block.append((item, piece))
            size += len(piece)
    yield block


def merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return out


def hit_finder(automaton: Broadcast) -> Callable[[Column, Column], Column]:
    """A function of the text and of the hits found with earlier automata."""

    @F.arrow_udf(HITS_TYPE)
    def find(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = []
        for content, old in zip(texts, earlier):
            words = words_of(content.as_py())
            longest, spans, items = automaton.value.hits(words)
            if old := old.as_py():
                longest = max(longest, old["longest"])
                spans = merged(spans + [[s["start"], s["end"]] for s in old["spans"]])
                items |= set(old["items"])
            rows.append({"n_words": len(words), "longest": longest, "items": sorted(items),
                         "spans": [{"start": start, "end": end} for start, end in spans]})
        return pa.array(rows, HITS)

    return find


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add the struct ``hits``: words, longest match, spans of hit words and hit item ids.

    A word is hit if it lies in an occurrence of a window of a test item: ``window``
    consecutive words, or the whole item if that is shorter. Spans count words from 0, end
    exclusive. Items without words, NULL texts and an empty benchmark hit nothing; repeated
    items count once. An item whose id is NULL hits like any other, but is not among the ids. An input column named ``hits`` is replaced. The automaton of at most
    ``block_words`` item words is broadcast; a larger benchmark takes several passes over the
    documents, whose hits are merged.
    """
    context = docs.sparkSession.sparkContext
    before = None
    for block in item_blocks(benchmark, item_id, item_text, window, block_words):
        # Not deterministic to the optimizer: a filter on the hits would search each text again.
        find = hit_finder(context.broadcast(build_automaton(block, window))).asNondeterministic()
        if before is not None:
            docs = docs.checkpoint()
        before = F.col("hits") if before is not None else F.lit(None).cast(HITS_TYPE)
        docs = docs.withColumn("hits", find(F.col(text).cast("binary"), before))
    return docs


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the characters from the first to the last word of each span."""
    before, words = (F.regexp_extract_all(text, F.lit(rf"\G({NO_WORD}*+)({WORD}++)"), F.lit(group)) for group in (1, 2))

    def kept(part: Column, k: Column) -> Column:
        hit = F.exists(spans, lambda span: (span["start"] <= k) & (k < span["end"]))
        within = F.exists(spans, lambda span: (span["start"] < k) & (k < span["end"]))
        return F.concat(F.when(within, "").otherwise(part["before"]), F.when(hit, "").otherwise(part["word"]))

    parts = F.arrays_zip(before.alias("before"), words.alias("word"))
    return F.concat(F.array_join(F.transform(parts, kept), ""), F.regexp_extract(text, rf"(?:^|(?<={WORD})){NO_WORD}*+\z", 0))


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                  max_coverage: float = MAX_COVERAGE, **options) -> DataFrame:
    """Documents without benchmark passages, in the columns they came with.

    Hit spans are cut out of the text. A document is dropped if hit words make up more than
    ``max_coverage`` of it. Documents without hits, NULL texts and empty texts stay as they
    are. ``options`` are those of :func:`benchmark_hits`.
    """
    found = benchmark_hits(docs.select(F.struct("*").alias("row"), F.col(text).alias("text")), benchmark, **options)
    hit = F.aggregate("hits.spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    clean = (F.when(F.size("hits.spans") > 0, without_spans(F.col("text"), F.col("hits.spans")))
             .otherwise(F.col("text")))
    return (found.where(hit <= max_coverage * F.col("hits.n_words"))
            .select(F.col("row").withField(text, clean).alias("row")).select("row.*"))
