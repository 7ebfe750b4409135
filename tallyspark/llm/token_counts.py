"""Count the tokens of texts under a byte-pair model, without building the tokens.

Texts are cut before each space into pre-tokens, and every distinct one is counted
once. All pre-tokens that are new lie in one ragged array of symbols. In each round
every sequence finds the pair of neighbours of lowest rank it holds, and all
sequences merge theirs at the same time. What is left of a sequence when no pair of
it is known any more is its number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.sentencepieces import MARK, model_path
from tallyspark.llm.tables import documents
from tallyspark.llm.textbytes import slices, text_bytes

LIMIT = 4096  # tokens that fit into one context
CACHED_WORDS = 400_000
CACHED_BYTES = 40  # longer pre-tokens rarely come back
NEVER = np.iinfo(np.int32).max


class TokenCounter:
    """Token counts as the sentencepiece library gives them for a byte-pair model with byte fallback.

    The model must leave texts as they are but for spaces, which become marks, and
    the one mark it puts first. Others are refused.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if model.normalize(" ﬁ  A ") != f"{MARK}{MARK}ﬁ{MARK}{MARK}A{MARK}":
            raise ValueError(f"{model_file} changes texts before it cuts them")
        ids = range(model.get_piece_size())
        scores = {model.id_to_piece(i): model.get_score(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        singles = sorted({c for piece in scores for c in piece} - scores.keys())
        symbols = {text: i for i, text in enumerate([*scores, *singles])}
        self.size = len(symbols) + 5
        # The last symbols stand for characters of 1 to 4 bytes that no piece holds.
        self.tokens = np.array([1] * len(scores) + [len(c.encode()) for c in singles] + [0, 1, 2, 3, 4])
        self.rank = np.full(self.size + 1, NEVER, np.int32)
        self.rank[: len(scores)] = np.unique(-np.array(list(scores.values())), return_inverse=True)[1]

        self.symbol_of = np.full(0x110000, len(symbols) + 4, np.int32)
        for bound, width in ((0x10000, 3), (0x800, 2), (0x80, 1)):
            self.symbol_of[:bound] = len(symbols) + width
        for text, i in symbols.items():
            if len(text) == 1:
                self.symbol_of[ord(text)] = i
        self.symbol_of[ord(" ")] = self.symbol_of[ord(MARK)]

        joined = {symbols[piece[:k]] * self.size + symbols[piece[k:]]: symbols[piece] for piece in scores for k in range(1, len(piece)) if piece[:k] in symbols and piece[k:] in symbols}
        self.pairs = np.array(sorted(joined), np.int64)
        self.merged = np.array([joined[pair] for pair in self.pairs.tolist()], np.int32)
        self.neighbours = np.array(sorted({symbols[a] * self.size + symbols[b] for piece in scores for a, b in zip(piece, piece[1:])}), np.int64)
        self.by_word = not any(MARK in piece.lstrip(MARK) for piece in scores)
        self.cache: dict[bytes, int] = {}

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; a null or empty one has none."""
        data, offsets = text_bytes(texts)
        filled = offsets[:-1] < offsets[1:]
        if not len(data):
            return np.zeros(len(filled), np.int64)
        data = np.insert(data, offsets[:-1][filled], 0x20)
        offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        begins = np.zeros(len(data), bool)
        if self.by_word:
            # A literal mark ends in 0x81; what follows it may belong to it.
            begins[1:] = (data[1:] == 0x20) & (data[:-1] != 0x20) & (data[:-1] != 0x81)
        begins[offsets[:-1][filled]] = True
        starts = np.flatnonzero(begins)
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        held = np.concatenate([[0], np.cumsum(self._count_words(coded.dictionary.to_pylist())[coded.indices.to_numpy()])])
        return np.diff(held[np.searchsorted(starts, offsets)])

    def _count_words(self, words: list[bytes]) -> np.ndarray:
        """Tokens of distinct pre-tokens, from the cache where it knows them."""
        found = list(map(self.cache.get, words))
        new = [i for i, n in enumerate(found) if n is None]
        if new:
            if len(self.cache) > CACHED_WORDS:
                self.cache.clear()
            for i, n in zip(new, self.count_sequences([words[i] for i in new]).tolist()):
                found[i] = n
                if len(words[i]) <= CACHED_BYTES:
                    self.cache[words[i]] = n
        return np.array(found, np.int64)

    def count_sequences(self, words: list[bytes]) -> np.ndarray:
        """Symbols that survive the merges in each of some UTF-8 strings."""
        texts = [word.decode() for word in words]
        word = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)))
        symbol = self.symbol_of[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
        total = np.zeros(len(texts), np.int64)
        # No piece spans two characters that are neighbours in none, so sequences end there.
        ends = np.ones(len(symbol), bool)
        ends[:-1] = (word[1:] != word[:-1]) | ~self._known(self.neighbours, symbol[:-1], symbol[1:])[1]
        sequence = np.concatenate([[0], np.cumsum(ends[:-1])])
        into = np.full(len(symbol), self.size, np.int32)
        inner = np.flatnonzero(~ends)
        into[inner] = self._join(symbol[inner], symbol[inner + 1])
        while len(symbol):
            starts = np.flatnonzero(np.concatenate([[True], sequence[1:] != sequence[:-1]]))
            lengths = np.diff(np.append(starts, len(symbol)))
            rank = self.rank[into]
            lowest = np.minimum.reduceat(rank, starts)
            done = np.repeat(lowest == NEVER, lengths)
            if done.any():
                total += np.bincount(word[done], self.tokens[symbol[done]], len(total)).astype(np.int64)
                symbol, into, sequence, word, rank = (part[~done] for part in (symbol, into, sequence, word, rank))
            lowest = np.repeat(lowest, lengths)[~done]
            symbol, into, left = self._merge(symbol, into, sequence, np.flatnonzero(rank == lowest), lowest)
            sequence, word = sequence[left], word[left]
        return total

    def _merge(self, symbol: np.ndarray, into: np.ndarray, sequence: np.ndarray, at: np.ndarray, lowest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge the pairs that begin ``at`` these places; also gives which places stay.

        Of overlapping pairs the left one is merged. Should a merge make a pair of
        no higher rank, which would come before the next merge, its sequence merges
        only its first pair this time.
        """
        if not len(at):
            return symbol, into, np.ones(len(symbol), bool)
        run = np.flatnonzero(np.concatenate([[True], np.diff(at) != 1]))
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
        made = into[at]
        follows = np.concatenate([[False], np.diff(at) == 2]) & (sequence[at] == sequence[np.maximum(at - 2, 0)])
        before = np.where(follows, at - 2, at - 1)
        has_left, has_right = (at > 0) & (sequence[at - 1] == sequence[at]), np.append(sequence, [-1, -1])[at + 2] == sequence[at]
        to_left, to_right = np.full(len(at), self.size, np.int32), np.full(len(at), self.size, np.int32)
        to_left[has_left] = self._join(np.where(follows, np.roll(made, 1), symbol[at - 1])[has_left], made[has_left])
        to_right[has_right] = self._join(made[has_right], symbol[at[has_right] + 2])

        early = np.minimum(self.rank[to_left], self.rank[to_right]) <= lowest[at]
        if early.any():
            first = np.concatenate([[True], sequence[at][1:] != sequence[at][:-1]])
            stays = first | ~np.isin(sequence[at], sequence[at][early])
            at, made, before, has_left, to_left, to_right = (part[stays] for part in (at, made, before, has_left, to_left, to_right))
        symbol, into, left = symbol.copy(), into.copy(), np.ones(len(symbol), bool)
        symbol[at], into[at], left[at + 1] = made, to_right, False
        into[before[has_left]] = to_left[has_left]
        return symbol[left], into[left], left

    def _join(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The symbol that each pair forms, or one past the last if it forms none."""
        at, known = self._known(self.pairs, a, b)
        return np.where(known, self.merged[at], self.size).astype(np.int32)

    def _known(self, pairs: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = a.astype(np.int64) * self.size + b
        at = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
        return at, pairs[at] == wanted


_counters: dict[str, TokenCounter] = {}


def counter(model_file: str) -> TokenCounter:
    """One counter per file and worker, so its cache serves all tasks there."""
    if model_file not in _counters:
        _counters[model_file] = TokenCounter(model_file)
    return _counters[model_file]


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    A null or empty text has 0 of both. Repeated rows and null ids stay as they are,
    and other columns are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(model_file)
        for batch in slices(batches):
            texts = batch.column("text")
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(text_bytes(texts)[1])), pa.array(count(texts))], names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed one context."""
    return count_tokens(documents(spark, data_dir), model_path()).withColumn("over_limit", F.col("n_tokens") > LIMIT)
