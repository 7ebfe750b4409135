"""SentencePiece encoding and decoding with a streaming Viterbi search.

Among all ways to cut a text into vocabulary pieces, the encoder takes the one
with the best sum of piece scores. It reads the text from left to right and keeps
only a window of positions: a piece can begin no further back than the longest
piece is long. As soon as the best paths to all positions of the window run
through one boundary, the pieces before it are final and are committed.

No piece crosses from a word into the space or line feed after it, so every path
converges there too. Words seen before are taken from a bounded cache, and the new words of a
slice of texts are searched side by side, one position of all words at a time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm.tables import documents
from tallyspark.llm.textbytes import list_array, mix, slices

MARK = "▁"  # stands for a space in pieces
WORD = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n+")
CACHED_WORDS = 400_000
SHORT_WORD = 40  # characters up to which a word is cached and searched beside others
SIDE_BY_SIDE = 20_000  # words searched at a time


KEY_POWERS = np.multiply.accumulate(np.array([1] + [0x9E3779B97F4A7C15] * 64, np.uint64))


def _prefix_keys(words: list[str], longest: int) -> np.ndarray:
    """64-bit keys of the first 0, 1, ... ``longest`` characters of each word, one column per word."""
    codes = np.array(words, f"U{longest}").view(np.uint32).reshape(len(words), longest)
    keys = np.zeros((longest + 1, len(words)), np.uint64)
    for i in range(longest):
        keys[i + 1] = keys[i] * KEY_POWERS[1] + mix(codes[:, i].astype(np.uint64))
    return keys


class PieceEncoder:
    """Encode and decode with the pieces, scores and byte fallback of a model file."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.pieces = {model.id_to_piece(i): (model.get_score(i), i) for i in plain}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.longest = max(map(len, self.pieces))
        self.unknown = min(score for score, _ in self.pieces.values()) - 10
        self.by_word = not any(MARK in piece.lstrip(MARK) or "\n" in piece for piece in self.pieces)
        self.by_length = [self._table([p for p in self.pieces if len(p) == n]) for n in range(1, self.longest + 1)]
        self.cache: dict[str, list[int]] = {}
        self.text_of = [b""] * len(ids)
        for piece, (_, i) in self.pieces.items():
            self.text_of[i] = piece.replace(MARK, " ").encode()
        for value, i in self.bytes.items():
            self.text_of[i] = bytes([value])

    def segment(self, text: str) -> list[int]:
        """Ids of the best cut of ``text``, in which spaces are marks already."""
        ids: list[int] = []
        start, scores, came = 0, [0.0], [(0, -1)]  # from the last committed boundary on
        pieces, longest = self.pieces, self.longest
        for end in range(1, len(text) + 1):
            best, back = None, None
            for begin in range(max(start, end - longest), end):
                known = pieces.get(text[begin:end])
                if known is not None and (best is None or scores[begin - start] + known[0] > best):
                    best, back = scores[begin - start] + known[0], (begin, known[1])
            if text[end - 1] not in pieces:
                guess = scores[end - 1 - start] + self.unknown
                if best is None or guess > best:
                    best, back = guess, (end - 1, -1)
            scores.append(best)
            came.append(back)
            if (end - start) % (2 * longest) == 0:
                shared = self._meeting_point(came, start, end)
                if shared > start:
                    ids += self._trace(text, came, start, shared)
                    scores, came, start = [s - scores[shared - start] for s in scores[shared - start :]], came[shared - start :], shared
        return ids + self._trace(text, came, start, len(text))

    def _meeting_point(self, came: list[tuple[int, int]], start: int, end: int) -> int:
        """The last boundary that the best paths to all positions of the window share."""
        alive = set(range(max(start, end - self.longest + 1), end + 1))
        while len(alive) > 1:
            last = max(alive)
            alive.remove(last)
            alive.add(came[last - start][0])
        return alive.pop()

    def _trace(self, text: str, came: list[tuple[int, int]], start: int, end: int) -> list[int]:
        found: list[int] = []
        while end > start:
            begin, piece = came[end - start]
            found += [piece] if piece >= 0 else [self.bytes[b] for b in reversed(text[begin:end].replace(MARK, " ").encode())]
            end = begin
        return found[::-1]

    def _table(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of pieces of one length in order, with their scores and ids."""
        if not pieces:
            return np.zeros(1, np.uint64), np.full(1, -np.inf), np.zeros(1, np.int32)
        keys = _prefix_keys(pieces, len(pieces[0]))[-1]
        order = np.argsort(keys)
        scores, ids = zip(*map(self.pieces.__getitem__, pieces))
        return keys[order], np.array(scores)[order], np.array(ids, np.int32)[order]

    def segment_words(self, words: list[str]) -> list[list[int]]:
        """What ``segment`` gives for each of some short words, the longest word first."""
        length = np.array([len(word) for word in words])
        prefix = _prefix_keys(words, length[0])
        scores = np.zeros(prefix.shape)
        size, piece = np.zeros(prefix.shape, np.int64), np.full(prefix.shape, -1, np.int32)
        for end in range(1, length[0] + 1):
            n = np.searchsorted(-length, -end, side="right")
            best = np.full(n, -np.inf)
            for span in range(min(end, self.longest), 0, -1):
                keys, score, ids = self.by_length[span - 1]
                wanted = prefix[end, :n] - prefix[end - span, :n] * KEY_POWERS[span]
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                found = np.flatnonzero(keys[at] == wanted)
                total = scores[end - span, found] + score[at[found]]
                better = total > best[found]
                found, total = found[better], total[better]
                best[found], size[end, found], piece[end, found] = total, span, ids[at[found]]
            scores[end, :n] = best
        ids, place, every = np.full(prefix.shape, -1, np.int32), length.copy(), np.arange(len(words))
        for step in range(length[0]):
            ids[length[0] - 1 - step] = piece[place, every]
            place -= size[place, every]
        whole = np.isfinite(scores[length, every])
        flat, ends = ids.T[ids.T >= 0].tolist(), np.cumsum((ids >= 0).sum(axis=0)).tolist()
        return [flat[a:b] if known else self.segment(word) for word, known, a, b in zip(words, whole.tolist(), [0, *ends], ends)]

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """Ids of whole texts; an empty one has none."""
        marked = [MARK + text.replace(" ", MARK) if text else "" for text in texts]
        if not self.by_word:
            return [self.segment(text) for text in marked]
        cache = self.cache
        if len(cache) >= CACHED_WORDS:
            cache.clear()
        words = [WORD.findall(text) for text in marked]
        new = sorted({word for found in words for word in found if word not in cache and len(word) <= SHORT_WORD}, key=len, reverse=True)
        for start in range(0, len(new), SIDE_BY_SIDE):
            part = new[start : start + SIDE_BY_SIDE]
            cache.update(zip(part, self.segment_words(part)))
        return [[i for word in found for i in (cache[word] if len(word) <= SHORT_WORD else self.segment(word))] for found in words]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids. The mark itself comes back as a space, all else as it was."""
        return b"".join(map(self.text_of.__getitem__, ids)).decode(errors="replace")[1:]


_encoders: dict[str, PieceEncoder] = {}


def encoder(model_file: str) -> PieceEncoder:
    """One encoder per file and worker, so its cache serves all tasks there."""
    if model_file not in _encoders:
        _encoders[model_file] = PieceEncoder(model_file)
    return _encoders[model_file]


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` of each whole text, and whether decoding gives the text back (``restored``).

    A null or empty text has no ids. Only texts that hold the mark U+2581 are not restored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(model_file)
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found = model.encode_all(texts)
            restored = [model.decode(ids) == t for ids, t in zip(found, texts)]
            ends = np.concatenate([[0], np.cumsum([len(ids) for ids in found])])
            yield pa.record_batch([batch.column("doc_id"), list_array(np.fromiter(chain.from_iterable(found), np.int32, ends[-1]), ends), pa.array(restored)], names=["doc_id", "ids", "restored"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, restored boolean")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) as ``doc_id`` and ``text``; null ids give an empty text."""
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(model_file)
        for batch in slices(batches, "ids"):
            texts = [model.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")


def model_path(folder: str | None = None) -> str:
    """The piece model in a tokenizer folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_pieces(documents(spark, data_dir), model_path())
