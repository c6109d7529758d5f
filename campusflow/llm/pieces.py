"""Encoding to SentencePiece ids and back, by a streaming Viterbi search.

The search walks a text once and keeps, for each boundary between characters, the piece that ends there on the
path that survives. In a byte-pair model a path survives if merging would leave each pair of neighbouring
pieces apart, and exactly one does for each boundary, so the ids are those that merging the whole text would
give. The next piece can only begin within the longest piece's reach. Once the backpointers of all boundaries
in that window lead through one boundary, everything before it is final: its ids are given out and forgotten.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.llm.hashing import mix, powers, row_blocks

SPACE = "▁"
#: Characters that are searched at a time; the words in them side by side.
BLOCK_CHARS = 1 << 19
#: Most answers about pairs that a worker remembers by name.
REMEMBERED_PAIRS = 1 << 18
#: Words longer than this, or with characters that no piece has, are searched one by one.
SHORT_WORD = 48


def gather(values: np.ndarray, offsets: np.ndarray, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows ``picked`` of the ragged rows values[offsets[i]:offsets[i + 1]], one after another, and their ends."""
    sizes = offsets[picked + 1] - offsets[picked]
    ends = np.cumsum(sizes)
    return values[np.repeat(offsets[picked] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)], ends


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


class HashedIds:
    """Numbers by 64-bit key for whole arrays of keys. Keys that meet in a slot move on to a further table."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, slots: int):
        self.tables = []
        # most keys that are asked for are not held; a small table of marks tells most of them
        self.marks = np.zeros(1 << 20, bool)
        self.marks[keys & np.uint64((1 << 20) - 1)] = True
        while len(keys):
            at = keys >> np.uint64(65 - slots.bit_length())
            held, held_values = np.zeros(slots, np.uint64), np.full(slots, -1, np.int32)
            held[at], held_values[at] = keys, values
            self.tables.append((held, held_values))
            left = held[at] != keys
            keys, values = keys[left], values[left]

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        out = np.full(len(keys), -1, np.int32)
        likely = np.flatnonzero(self.marks[keys & np.uint64((1 << 20) - 1)])
        keys = keys[likely]
        for held, values in self.tables:
            at = keys >> np.uint64(65 - len(held).bit_length())
            same = held[at] == keys
            out[likely[same]] = values[at[same]]
        return out


class Spans:
    """Hashes of any stretch of a text's code points, from running sums."""

    def __init__(self, chars: np.ndarray):
        self.back = powers(len(chars) + 1)[1]
        self.sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(mix(chars + np.uint64(1)) * powers(len(chars) + 1)[0][: len(chars)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


class PieceModel:
    """A byte-pair SentencePiece model with byte fallback and without text normalisation."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        if library.normalize(" a  b\t") != f"{SPACE}{SPACE}a{SPACE}{SPACE}b\t" or not library.is_byte(library.piece_to_id("<0x0A>")):
            raise ValueError("the model normalises texts or has no pieces for single bytes")
        self.names = [library.id_to_piece(i) for i in range(len(library))]
        plain = [i for i in range(len(library)) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        self.ids = {self.names[i]: i for i in plain}
        if any(SPACE in name.lstrip(SPACE) or "\n" in name for name in self.ids):
            raise ValueError("a piece reaches over a space or a line end")
        self.scores = {self.names[i]: library.get_score(i) for i in plain}
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.ids))
        self.parts: dict[str, tuple[str, str]] = {}
        for name in sorted(self.ids, key=len):
            if len(name) > 1:
                pieces, last = self.merged(name)
                if len(pieces) == 1:
                    self.parts[name] = last
        # pieces that merging never makes are left out
        self.pieces = {name for name in self.ids if len(name) == 1 or name in self.parts}
        self.apart: dict[tuple[str, str], bool] = {}
        spelled = [name.replace(SPACE, " ").encode() for name in self.names]
        for b, i in enumerate(self.byte_ids):
            spelled[i] = bytes([b])
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8), np.concatenate(([0], np.cumsum([len(x) for x in spelled])))
        names = sorted(self.pieces)
        ends = np.cumsum([len(name) for name in names])
        self.hashed = HashedIds(Spans(code_points("".join(names))).hashes(ends - [len(name) for name in names], ends), np.array([self.ids[name] for name in names], np.int32), 1 << 18)
        #: Pairs that were asked about: their key times two, plus one if they stay apart.
        self.pairs = np.full(1 << 21, -1, np.int64)

    def merged(self, text: str) -> tuple[list[str], tuple[str, str]]:
        """A short text after all merges, best score first and leftmost among equals, and the last merge."""
        pieces, last = list(text), ("", "")
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(pieces, pieces[1:], strict=False)) if a + b in self.scores), default=None)
            if best is None:
                return pieces, last
            i = -best[1]
            last = pieces[i], pieces[i + 1]
            pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]

    def _edge(self, piece: str, side: int) -> list[str]:
        """The piece and those it was made from, along one edge."""
        out = [piece]
        while piece in self.parts:
            out.append(piece := self.parts[piece][side])
        return out

    def stay_apart(self, a: str, b: str) -> bool:
        """Whether merging a + b ends in exactly these two pieces."""
        if (known := self.apart.get((a, b))) is None:
            may_merge = any(x + y in self.scores for x in self._edge(a, 1) for y in self._edge(b, 0))
            known = not may_merge or self.merged(a + b)[0] == [a, b]
            if len(self.apart) >= REMEMBERED_PAIRS:
                self.apart.clear()
            self.apart[a, b] = known
        return known

    def stream(self, text: str) -> Iterator[str]:
        """The pieces of a text with space marks, given out as soon as they are final."""
        # per boundary from `base` on: the piece that ends there on the surviving path
        base, ends, check = 0, [""], 8 * self.longest
        for end in range(1, len(text) + 1):
            for start in range(end - 1, max(base, end - self.longest) - 1, -1):
                piece = text[start:end]
                if (piece in self.pieces or end - start == 1) and (start == 0 or self.stay_apart(ends[start - base], piece)):
                    ends.append(piece)
                    break
            else:
                raise AssertionError(f"no piece ends at {end}")
            if len(ends) > check:
                open_ends = set(range(end - self.longest + 1, end + 1))
                while len(open_ends) > 1:
                    last = max(open_ends)
                    open_ends.remove(last)
                    open_ends.add(last - len(ends[last - base]))
                meeting = open_ends.pop()
                if meeting > base:
                    yield from self._path(ends, meeting - base)
                    ends, base = ends[meeting - base :], meeting
                check = len(ends) + 8 * self.longest
        yield from self._path(ends, len(ends) - 1)

    @staticmethod
    def _path(ends: list[str], at: int) -> list[str]:
        out = []
        while at > 0:
            out.append(ends[at])
            at -= len(ends[at])
        return out[::-1]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * len(self.names) + right
        at = (mix(keys.view(np.uint64)) >> np.uint64(43)).astype(np.int64)
        known = self.pairs[at]
        new = np.flatnonzero(known >> 1 != keys)
        if len(new):
            asked, back = np.unique(keys[new], return_inverse=True)
            told = np.array([self.stay_apart(self.names[k // len(self.names)], self.names[k % len(self.names)]) for k in asked.tolist()])
            known[new] = 2 * keys[new] + told[back]
            self.pairs[at[new]] = known[new]
        return (known & 1).astype(bool)

    def _side_by_side(self, spans: Spans, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The search of ``stream`` over many short words at once: whether each is done, then ids and offsets."""
        longest = int(sizes.max(initial=0))
        last, reach = np.full((longest + 1, len(starts)), -1, np.int32), np.zeros((longest + 1, len(starts)), np.int8)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        # running sums from each word's start, so that a stretch's hash needs the same factor in all words
        sums = np.zeros((longest + 1, len(starts)), np.uint64)
        for end in range(1, longest + 1):
            n = np.searchsorted(-sizes, -end, "right")
            sums[end, :n] = (spans.sums[starts[:n] + end] - spans.sums[starts[:n]]) * spans.back[starts[:n]]
        for end in range(1, longest + 1):
            open_words = np.arange(np.searchsorted(-sizes, -end, "right"))
            for size in range(1, min(end, self.longest) + 1):
                ids = self.hashed.get(mix((sums[end, open_words] - sums[end - size, open_words]) * spans.back[end - size]))
                fits = np.flatnonzero(ids >= 0)
                words = open_words[fits]
                if size < end:
                    before = last[end - size, words]
                    ok = before >= 0
                    ok[ok] = self._stay_apart(before[ok], ids[fits[ok]])
                    fits, words = fits[ok], words[ok]
                last[end, words], reach[end, words] = ids[fits], size
                if len(fits):
                    left = np.ones(len(open_words), bool)
                    left[fits] = False
                    open_words = open_words[left]
        done, at, steps = last[sizes, np.arange(len(sizes))] >= 0, sizes.copy(), []
        at[~done] = 0
        while (words := np.flatnonzero(at)).size:
            steps.append((words, last[at[words], words]))
            at[words] -= reach[at[words], words]
        counts = np.bincount(np.concatenate([w for w, _ in steps]), minlength=len(sizes)) if steps else np.zeros(len(sizes), np.int64)
        offsets = np.concatenate(([0], np.cumsum(counts)))
        out = np.zeros(offsets[-1], np.int32)
        for k, (words, ids) in enumerate(steps):
            out[offsets[words + 1] - 1 - k] = ids
        back = np.argsort(order)
        out, ends = gather(out, offsets, back)
        return done[back], out, np.concatenate(([0], ends))

    def _single(self, word: str) -> np.ndarray:
        parts = ([self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()] for piece in self.stream(word))
        return np.fromiter((i for part in parts for i in part), np.int32)

    def _block(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the words of a text with space marks, the words' first characters and the ends of their ids."""
        chars = code_points(text)
        space, line = chars == ord(SPACE), chars == 10
        # no piece holds a space mark after another character, or a line end or null: all paths meet there
        cut = line | (chars == 0)
        cut[1:] |= cut[:-1] | (space[1:] & ~space[:-1])
        cut[:1] = True
        starts = np.flatnonzero(cut)
        sizes = np.diff(starts, append=len(chars))
        spans = Spans(chars)
        _, first, back = np.unique(spans.hashes(starts, starts + sizes), return_index=True, return_inverse=True)
        short = np.flatnonzero(sizes[first] <= SHORT_WORD)
        done, ids, offsets = self._side_by_side(spans, starts[first[short]], sizes[first[short]])
        rest = np.setdiff1d(np.arange(len(first)), short[done])
        singles = [self._single(text[starts[f] : starts[f] + sizes[f]]) for f in first[rest]]
        place = np.zeros(len(first), np.int64)
        place[short] = np.arange(len(short))
        place[rest] = len(short) + np.arange(len(rest))
        offsets = np.concatenate((offsets, offsets[-1] + np.cumsum([len(x) for x in singles], dtype=np.int64)))
        ids, ends = gather(np.concatenate([ids, *singles]), offsets, place[back])
        return ids, starts, ends

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each whole text; none for a null or empty one."""
        out: list[list[np.ndarray]] = [[] for _ in texts]
        block: list[tuple[int, str]] = []
        held = 0

        def search() -> None:
            # a null character ends each part; it is a word of its own, left out of the ids
            ids, starts, ends = self._block("\0".join(part for _, part in block))
            at = 0
            for row, part in block:
                first, last = np.searchsorted(starts, (at, at + len(part)))
                out[row].append(ids[ends[first - 1] if first else 0 : ends[last - 1] if last else 0])
                at += len(part) + 1

        for row, text in enumerate(texts):
            if not text:
                continue
            text = SPACE + text.replace(" ", SPACE)
            at = 0
            while at < len(text):
                end = at + BLOCK_CHARS
                if end < len(text):  # a long text is cut between words
                    cut = max(text.rfind("\n", at + 1, end), text.rfind(SPACE, at + 1, end))
                    while cut > at and text[cut] == text[cut - 1] == SPACE:
                        cut -= 1
                    if cut <= at:
                        cut = min((x for x in (text.find("\n", end), text.find(SPACE, end)) if x >= 0), default=len(text))
                    end = cut
                part = text[at:end]
                if block and held + len(part) > BLOCK_CHARS:
                    search()
                    block, held = [], 0
                block.append((row, part))
                held += len(part)
                at = end
        if block:
            search()
        return [np.concatenate(x) if x else np.zeros(0, np.int32) for x in out]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that form no character become U+FFFD."""
        return gather(*self.spelled, np.asarray(ids, np.int64))[0].tobytes().decode(errors="replace").removeprefix(" ")


def _model(docs: DataFrame, model_file: str):
    with open(model_file, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(PieceModel(file.read()))


def encode_pieces(docs: DataFrame, model_file: str, column: str = "piece_ids") -> DataFrame:
    """``docs`` with the ids of each whole text in ``column``; the text's own column and all others stay.

    A null text has null ids and an empty one none. ``model_file`` is read on the driver alone.
    """
    model = _model(docs, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = model.value
        for batch in row_blocks(batches, "text", 2 * BLOCK_CHARS):
            texts = batch.column("text")
            ids = own.encode_all(texts.to_pylist())
            offsets = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids)), mask=texts.is_null())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, column])

    if column in docs.columns:
        docs = docs.drop(column)
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(column, T.ArrayType(T.IntegerType()))]))


def decode_pieces(docs: DataFrame, model_file: str, ids: str = "piece_ids", column: str = "decoded") -> DataFrame:
    """``docs`` with the text of the ids in ``ids``; null for null. A space mark in a text comes back as a space."""
    model = _model(docs, model_file)

    @F.pandas_udf("string")
    def text_of(rows):
        own = model.value
        return rows.map(lambda r: None if r is None else own.decode(r))

    return docs.withColumn(column, text_of(F.col(ids)))
