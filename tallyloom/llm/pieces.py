"""SentencePiece encoding and decoding of whole texts.

An Aho-Corasick automaton holds all pieces.  One pass over a text reports, at
each position, every piece that ends there (its output links), and each such
piece relaxes the best score known for that position: Viterbi's algorithm.

In a unigram model any piece may follow any other.  A BPE model has no such
freedom: of two neighbouring pieces, merging their letters must give back these
very pieces.  Only one segmentation has that property throughout, so the same
pass then finds what merging the whole text by rank would give.

Pieces hold a space mark only at their start, so a text falls into words that
are encoded on their own, and frequent words are looked up.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tallyloom.llm.words import text_bytes

SPACE = "\u2581"
# Letters of words, and pairs of neighbouring pieces, remembered per Python worker.
REMEMBERED_LETTERS = 3_000_000
REMEMBERED_PAIRS = 400_000
# Texts are encoded together until they have this many bytes; a longer one goes alone.
SLICE_BYTES = 1 << 20

NORMAL, UNKNOWN, BYTE = 1, 2, 6
BPE = 2


class Pairs(dict):
    """Whether merging letters keeps two pieces apart, by ``left * pieces + right``; found when first asked for.

    A piece at the start has no left neighbour; its ``left`` is the number of
    pieces.  Nothing here refers to the model, which can then go as soon as it is
    no longer used.
    """

    def __init__(self, texts: list[str], scores: dict[str, float]) -> None:
        super().__init__()
        self.texts, self.scores = texts, scores

    def __missing__(self, pair: int) -> bool:
        if len(self) >= REMEMBERED_PAIRS:
            self.clear()
        left, right = divmod(pair, len(self.texts))
        texts = ([self.texts[left]] if left < len(self.texts) else []) + [self.texts[right]]
        self[pair] = allowed = self.merged("".join(texts)) == texts
        return allowed

    def merged(self, text: str) -> list[str]:
        """Letters merged pair by pair, best score first, leftmost on a tie."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(-self.scores[pair], i) for i in range(len(parts) - 1) if (pair := parts[i] + parts[i + 1]) in self.scores]
            if not pairs:
                break
            at = min(pairs)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts


class PieceModel:
    """A SentencePiece model (unigram or BPE), from the content of its file."""

    def __init__(self, content: bytes) -> None:
        model = sentencepiece_model_pb2.ModelProto.FromString(content)
        normalizer = model.normalizer_spec
        self.prefix = normalizer.add_dummy_prefix
        self.changes_text = bool(normalizer.precompiled_charsmap) or normalizer.remove_extra_whitespaces
        self.processor = SentencePieceProcessor(model_proto=content) if self.changes_text else None
        self.merges = model.trainer_spec.model_type == BPE
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.byte_ids: dict[int, int] = {}
        self.written: list[bytes] = []
        self.unknown = 0
        for i, piece in enumerate(model.pieces):
            self.written.append(piece.piece.replace(SPACE, " ").encode() if piece.type not in (2, 3) else b"")
            if piece.type == BYTE:
                value = int(piece.piece[3:5], 16)
                self.byte_ids[value], self.written[i] = i, bytes([value])
            elif piece.type == UNKNOWN:
                self.unknown, self.written[i] = i, " \u2047 ".encode()
            elif piece.type != 3:
                self.ids[piece.piece], self.scores[piece.piece] = i, piece.score
        # Twice: as written, and as written at the start of a text.
        self.written_at = pa.array(self.written + [w.removeprefix(b" ") if self.prefix else w for w in self.written], pa.large_binary())
        self.automaton = ahocorasick.Automaton()
        for text, i in self.ids.items():
            self.automaton.add_word(text, (len(text), i, self.scores[text]))
        self.automaton.make_automaton()
        self.texts = [piece.piece for piece in model.pieces]
        self.letters = {text for text in self.ids if len(text) == 1}
        self.words = self._separable()
        # Encoded words as the bytes of their 32-bit ids: those of late, and those before that.
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.known_letters = 0
        self.pairs = Pairs(self.texts, self.scores)

    def _separable(self) -> re.Pattern:
        """Pattern of stretches of text whose borders no piece spans.

        A stretch ends before a space mark, and after a letter if no piece has
        a letter followed by the sign that comes next.
        """
        if any(SPACE in text.lstrip(SPACE) for text in self.ids):
            return re.compile("(?s:.+)")
        joined = {b for text in self.ids for a, b in zip(text, text[1:]) if a.isalpha() and not b.isalpha()}
        letter = r"[^\W\d_]"
        other = rf"(?:(?!{letter})[^{SPACE}])"
        more = f"(?:[{re.escape(''.join(sorted(joined)))}]{other}*{letter}*)*" if joined else ""
        return re.compile(f"{SPACE}+{other}*{letter}*{more}|{other}+{letter}*{more}|{letter}+{more}")

    def segments(self, words: Sequence[str]) -> Iterator[list[int]]:
        """Ids of the pieces of each word with the best total score; ``-1 - code point`` for a letter without piece.

        One pass of the automaton serves all words.  They are laid out with a
        letter between them that no piece has; like any such letter it lets
        the next one start afresh.
        """
        gap = next(letter for letter in map(chr, range(1, 0x110000)) if letter not in self.letters)
        text = gap + gap.join(words)
        missing = "".join(set(text) - self.letters)
        # Per position the piece that ends there, times the number of pieces.
        width = len(self.texts)
        fresh = width * width
        chosen: list[int | None] = [None] * len(text)
        for found in re.finditer(f"[{re.escape(missing)}]", text):
            chosen[found.start()] = fresh
        if self.merges:
            # Only one piece can end at a position, so scores decide nothing.
            pairs = self.pairs
            for last, (length, piece, _) in self.automaton.iter(text):
                if chosen[last] is None and (left := chosen[last - length]) is not None and pairs[left + piece]:
                    chosen[last] = piece * width
        else:
            # A letter without piece costs every segmentation the same.
            nothing = float("-inf")
            best = [nothing if left is None else 0.0 for left in chosen]
            for last, (length, piece, score) in self.automaton.iter(text):
                score += best[last - length]
                if score > best[last]:
                    best[last], chosen[last] = score, piece * width
        texts, start = self.texts, 0
        for word in words:
            found, at = [], start + len(word)
            while at > start:
                piece = chosen[at] // width
                if piece < width:
                    found.append(piece)
                    at -= len(texts[piece])
                else:
                    found.append(-1 - ord(text[at]))
                    at -= 1
            found.reverse()
            start += len(word) + 1
            yield found

    def segment(self, text: str) -> list[int]:
        """``segments`` of one text."""
        return next(self.segments([text]))

    def _unknown_ids(self, letter: int) -> list[int]:
        """Ids for a letter without piece: its bytes if the model has those."""
        return [self.byte_ids[b] for b in chr(letter).encode()] if self.byte_ids else [self.unknown]

    def _learn(self, words: Sequence[str]) -> None:
        """Encode words and remember them."""
        for word, found in zip(words, self.segments(words)):
            if found and min(found) < 0:
                found = [i for piece in found for i in ([piece] if piece >= 0 else self._unknown_ids(-1 - piece))]
            self.known[word] = array("i", found).tobytes()
            self.known_letters += len(word)

    def encode_all(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Piece ids of each whole text; none for null or empty text."""
        split = [self.words.findall(self._prepared(text)) if text else [] for text in texts]
        words = set().union(*split)
        if 2 * self.known_letters > REMEMBERED_LETTERS:
            # What is not used again by the next time is forgotten.
            self.known, self.earlier, self.known_letters = {}, self.known, 0
        new = words - self.known.keys()
        again = new & self.earlier.keys()
        self.known.update((word, self.earlier[word]) for word in again)
        self.known_letters += sum(map(len, again))
        if new := list(new - again):
            self._learn(new)
        known = self.known.__getitem__
        return [np.frombuffer(b"".join(map(known, words)), np.int32) for words in split]

    def _prepared(self, text: str) -> str:
        if self.changes_text:
            return self.processor.normalize(text).replace(" ", SPACE)
        return (SPACE if self.prefix else "") + text.replace(" ", SPACE)

    def encode(self, text: str | None) -> np.ndarray:
        """``encode_all`` for one text."""
        return self.encode_all([text])[0]

    def decode(self, ids: np.ndarray | None) -> str:
        """The text that ``ids`` stand for; "" for null."""
        if ids is None or not len(ids):
            return ""
        written = self.written
        text = b"".join([written[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text


    def decode_all(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts that ``encode_all`` gave ``ids[offsets[i]:offsets[i + 1]]`` for, as ``decode`` finds them."""
        pieces = ids.astype(np.int64)
        pieces[offsets[:-1][np.diff(offsets) > 0]] += len(self.written)
        # The pieces' bytes lie back to back, so only the borders of texts have to be found.
        data, starts = text_bytes(self.written_at.take(pa.array(pieces)))
        borders = starts[offsets]
        return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer((borders - borders[0]).astype(np.int32)),
                                           pa.py_buffer(np.ascontiguousarray(data[borders[0]:borders[-1]])))


def read_model(path: str) -> bytes:
    """Content of a model file next to the program that starts the job; it travels with the tasks."""
    with open(path, "rb") as file:
        return file.read()


def _built(shared: Broadcast) -> PieceModel:
    """The model; it stays with the broadcast, which a Python worker keeps from task to task."""
    if not hasattr(shared, "piece_model"):
        shared.piece_model = PieceModel(shared.value)
    return shared.piece_model


def _slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches cut into stretches of about ``SLICE_BYTES`` of text."""
    for batch in batches:
        offsets, row = text_bytes(batch.column(column))[1], 0
        while row < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
            stop = min(max(stop, row + 1), batch.num_rows)
            yield batch.slice(row, stop - row)
            row = stop


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", pieces: str = "pieces",
                 decoded: str | None = None) -> DataFrame:
    """``docs`` with the piece ids (array<int>) of each whole text in column ``pieces``.

    If ``decoded`` is given, a column of that name holds the text that the ids
    stand for.  Columns that already have these names are replaced; all others,
    repeated rows included, stay as they are.  Null and empty texts have no
    pieces and decode to ""; an empty table stays empty.  A worker holds one
    model and about a megabyte of text at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = [T.StructField(pieces, T.ArrayType(T.IntegerType()))] + ([T.StructField(decoded, T.StringType())] if decoded else [])
    kept = [field for field in docs.schema.fields if field.name not in (pieces, decoded)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _built(shared)
        for batch in _slices(batches, text):
            ids = codec.encode_all(batch.column(text).to_pylist())
            offsets = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
            columns = [batch.column(field.name) for field in kept]
            together = np.concatenate(ids)
            columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(together)))
            if decoded:
                columns.append(codec.decode_all(together, offsets))
            yield pa.RecordBatch.from_arrays(columns, names=[field.name for field in kept + added])

    return docs.mapInArrow(run, T.StructType(kept + added))


def decode_pieces(docs: DataFrame, model: bytes, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """``docs`` with the text that the ids in column ``pieces`` stand for in column ``text``; "" for null.

    Other columns are treated as in ``encode_texts``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [field for field in docs.schema.fields if field.name != text]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _built(shared)
        for whole in batches:
            for row in range(0, whole.num_rows, 500):
                batch = whole.slice(row, 500)
                texts = [codec.decode(None if ids is None else np.asarray(ids, np.int32)) for ids in batch.column(pieces).to_pylist()]
                yield pa.RecordBatch.from_arrays([*[batch.column(field.name) for field in kept], pa.array(texts, pa.string())],
                                                 names=[*[field.name for field in kept], text])

    return docs.mapInArrow(run, T.StructType([*kept, T.StructField(text, T.StringType())]))
