"""Exact token counts from a compiled finite-state transducer.

A byte-pair vocabulary is compiled into a deterministic transducer that reads
a word symbol by symbol and carries, on each transition, the number of tokens
emitted.  It rests on two properties of byte-pair encoding: the encoding of a
prefix has one last token, and a token may follow another exactly when the
two, joined and encoded again, come out as the same two.  A state therefore
needs only the positions from which a longer token may still grow, each with
its last token and its count relative to the first; there are finitely many,
and they are built when first reached.

White space returns the transducer to its start state.  The map of a chunk of
text, from the state before it to the state after it, is then given by three
parts: the symbols before its first white space, the tokens in between, and the
symbols after its last.  Such maps compose associatively, so chunks of a long
text are counted independently and combined pairwise, as in a parallel prefix
scan.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from strata.llm.tokenizer import MEMO_WORDS, PLAIN_WORD, letter_symbols, pieces, read_tokenizer, split_words

#: Characters of a chunk; longer texts are counted chunk by chunk.
CHUNK_CHARS = 1 << 16
#: Transitions kept before they are compiled anew.
MAX_TRANSITIONS = 2_000_000


class TokenTransducer:
    """Counts the tokens of one pre-split word, given as byte-level symbols."""

    def __init__(self, model: dict):
        self.suffix = model.get("end_of_word_suffix") or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.rank = {pair: i for i, pair in enumerate(merges)}
        #: How a token is made: the rank of its merge and its two parts.
        self.made = {left + right: (i, left, right) for i, (left, right) in reversed(list(enumerate(merges)))}
        self.vocab = set(model["vocab"])
        bare = (t.removesuffix(self.suffix) if self.suffix else t for t in self.vocab)
        self.prefixes = {t[:i] for t in bare for i in range(len(t) + 1)}
        self.reset()

    def reset(self) -> None:
        # A state: the longest suffix read that can still grow into a token, and for
        # each position from its start on (last token before it, tokens so far).
        self.states = [("", ((None, 0),))]
        self.number = {self.states[0]: 0}
        self.next: dict[tuple[int, str], tuple[int, int]] = {}

    def may_follow(self, left: str | None, right: str) -> bool:
        """Whether the two side by side stay as they are when encoded together.

        Goes back in time from the finished tokens: as long as no merge across
        the seam came before the merges that took its two neighbours away, the
        tokens formed independently."""
        if left is None:
            return True
        rank, made, never = self.rank, self.made, len(self.rank)
        left_gone = right_gone = never
        while True:
            seam = rank.get((left, right), never)
            if seam < left_gone and seam <= right_gone and seam < never:
                return False
            a, b = made.get(left), made.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and a[0] > b[0]):
                left_gone, left = a[0], a[2]
            else:
                right_gone, right = b[0], b[1]

    def last_token(self, state: int, symbol: str) -> tuple[str, int]:
        """Last token and count, relative to the state's first position, after ``symbol``."""
        grown, positions = self.states[state]
        for at, (before, count) in enumerate(positions):
            token = grown[at:] + symbol
            if token in self.vocab and self.may_follow(before, token):
                return token, count + 1
        raise ValueError(f"the vocabulary has no token for {symbol!r}")

    def step(self, state: int, symbol: str) -> tuple[int, int]:
        """The state after ``symbol`` and the tokens this transition emits."""
        grown, positions = self.states[state]
        reached = [*positions, self.last_token(state, symbol)]
        text, drop = grown + symbol, 0
        while text[drop:] not in self.prefixes:
            drop += 1
        base = reached[drop][1]
        target = (text[drop:], tuple((token, count - base) for token, count in reached[drop:]))
        if target not in self.number:
            self.number[target] = len(self.states)
            self.states.append(target)
        return self.number[target], base

    def count(self, word: str) -> int:
        """Tokens of a word."""
        following = self.next
        if len(following) >= MAX_TRANSITIONS:
            self.reset()
            following = self.next
        state, emitted = 0, 0
        for symbol in word[:-1]:
            edge = following.get((state, symbol))
            if edge is None:
                edge = following[state, symbol] = self.step(state, symbol)
            state, more = edge
            emitted += more
        last = (state, word[-1] + self.suffix)
        if last not in following:  # the end of a word leads back to the start state
            following[last] = (0, self.last_token(*last)[1])
        return emitted + following[last][1]


@dataclass
class ChunkMap:
    """What a chunk does to the transducer: ``head`` continues the word before it,
    ``tail`` is continued by the chunk after it; without white space all is ``head``."""

    head: str
    tokens: int = 0
    tail: str | None = None


class TokenCounter(dict):
    """Token counts of texts; the memo holds words already run through the transducer."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.transducer = TokenTransducer(parts["model"])
        special = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.plain = all(self._pieces("Éa" + marks) == self._pieces("éa") + self._pieces(marks) for marks in (".", ",***"))
        self.symbols = letter_symbols(self.tokenizer)

    def _pieces(self, text: str) -> list[str]:
        return pieces(self.tokenizer, text)

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        plain = self.plain and PLAIN_WORD.fullmatch(word)
        if plain:
            base = plain[1].lower()
            if base != word:
                self[word] = count = self[base] + (self[plain[2]] if plain[2] else 0)
            else:
                self[word] = count = self.transducer.count(base.translate(self.symbols))
            return count
        count = len(self.special.findall(word))
        for part in self.special.split(word) if count else [word]:
            count += sum(map(self.transducer.count, self._pieces(part)))
        self[word] = count
        return count

    def chunk_map(self, chunk: str) -> ChunkMap:
        words = split_words(chunk)
        if not words:
            return ChunkMap("", 0, "") if chunk else ChunkMap("")
        head = words.pop(0) if chunk.startswith(words[0]) else ""
        if head == chunk:
            return ChunkMap(head)
        tail = words.pop() if words and chunk.endswith(words[-1]) else ""
        return ChunkMap(head, sum(map(self.__getitem__, words)), tail)

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.tokens, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.tokens, a.tail + b.head)
        seam = a.tail + b.head
        return ChunkMap(a.head, a.tokens + b.tokens + (self[seam] if seam else 0), b.tail)

    def count(self, text: str) -> int:
        if len(text) <= CHUNK_CHARS:
            return sum(map(self.__getitem__, split_words(text)))
        maps = [self.chunk_map(text[i:i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return maps[0].tokens + sum(self[word] for word in (maps[0].head, maps[0].tail) if word)


@lru_cache(maxsize=1)
def token_counter(definition: str) -> TokenCounter:
    """One compiled transducer for each Python worker, which runs many tasks in turn."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text: ``doc_id, n_bytes, n_tokens, over_limit``.

    For byte-pair tokenizers that drop white space.  The counts equal those of
    the tokenizer's library without added begin or end tokens; special strings
    inside a text count as their one token.  A NULL text counts as empty, with
    0 bytes and 0 tokens; repeated rows are counted each; other columns are
    ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    id_kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(shared.value)
        for batch in batches:
            n_bytes = pc.fill_null(pc.cast(pc.binary_length(batch.column(1)), pa.int64()), 0)
            n_tokens = pa.array([counter.count(text.as_py() or "") for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, n_tokens, pc.greater(n_tokens, limit)],
                                             names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(id_column, text_column).mapInArrow(
        run, f"doc_id {id_kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")
