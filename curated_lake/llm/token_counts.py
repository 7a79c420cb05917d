"""Token counts by a finite-state transducer compiled from a BPE vocabulary.

The transducer reads a text character by character; each transition carries the number of
tokens by which the count changes. Its states are compiled when first met. No piece of the
vocabulary holds a blank after another character, so a blank always leads to the start
state. The map of states over a chunk that begins with a blank is therefore constant: such
chunks are counted independently, whatever precedes them, and a running sum composes them.
"""

from __future__ import annotations

import heapq
import os
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curated_lake.llm.common import DOCUMENTS, id_and_text, map_texts, read_table

BLANK = "▁"  # how the vocabulary writes a space
#: Characters in a chunk, and texts read together by their characters.
LANE, SLICE_CHARS = 128, 4 << 20
#: Longer texts are searched for words too long to be read beside others.
CHUNK_CHARS = 1 << 12
UNUSUAL = re.compile(f"{BLANK}{{2,}}[^{BLANK}]*|{BLANK}[^{BLANK}]{{{CHUNK_CHARS},}}")
#: Bounds of the table of transitions, and of words and pairs remembered by a worker.
STATES, SLOTS, LETTERS, REMEMBERED = 400_000, 1 << 22, 128, 400_000
HASH = 0x9E3779B1


class Vocabulary:
    """The pieces of a sentencepiece BPE model and the order in which they are merged."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        spec, kinds = proto.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        inner = [p.piece for p in proto.pieces if p.type == kinds.NORMAL and BLANK in p.piece.lstrip(BLANK)]
        special = [p.piece for p in proto.pieces if p.type == kinds.USER_DEFINED]
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback or inner or special:
            raise ValueError("expected a BPE model with byte fallback whose pieces hold blanks only at their start")
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
            raise ValueError("expected a model that adds a leading blank and leaves the text as it is")
        self.rank = {p.piece: -p.score for p in proto.pieces if p.type == kinds.NORMAL}
        self.prefixes = {p[:n] for p in self.rank for n in range(1, len(p))}
        self.edges: dict[tuple[str, bool], list[tuple[str, float, float]]] = {}
        self.halves: dict[str, list[str]] = {}
        self.whole: dict[str, bool] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces of a text by the definition of BPE: best pair first, then leftmost."""
        parts: list[str] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(parts):
                pair = parts[left] + parts[after[left]]
                if pair in self.rank:
                    heapq.heappush(queue, (self.rank[pair], left, pair))

        for i in range(len(parts)):
            offer(i)
        while queue:
            _, left, pair = heapq.heappop(queue)
            right = after[left]
            if not parts[left] or right >= len(parts) or parts[left] + parts[right] != pair:
                continue
            parts[left], parts[right] = pair, ""
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
            offer(before[left])
            offer(left)
        return [p for p in parts if p]

    def edge(self, piece: str, left: bool) -> list[tuple[str, float, float]]:
        """What stands at one edge of a piece while it is merged: (part, from rank, to rank)."""
        key = (piece, left)
        if key not in self.edges:
            steps, part, until = [], piece, float("inf")
            while len(part) > 1:
                steps.append((part, self.rank[part], until))
                until = self.rank[part]
                part = self.last_merge(part)[0 if left else 1]
            self.edges[key] = [*steps, (part, -1.0, until)]
        return self.edges[key]

    def reachable(self, piece: str) -> bool:
        """Whether BPE turns the text of the piece into this one piece."""
        if piece not in self.whole:
            self.whole[piece] = self.merge(piece) == [piece]
        return self.whole[piece]

    def last_merge(self, piece: str) -> list[str]:
        """The two parts whose merge makes the piece."""
        if piece not in self.halves:
            rank = self.rank.pop(piece)
            self.halves[piece] = self.merge(piece)
            self.rank[piece] = rank
        return self.halves[piece]

    def apart(self, a: str, b: str) -> bool:
        """Whether BPE leaves `a` and `b` apart when one follows the other."""
        for x, x_from, x_to in self.edge(a, left=False):
            for y, y_from, y_to in self.edge(b, left=True):
                if max(x_from, y_from) < min(x_to, y_to):
                    rank = self.rank.get(x + y)
                    # Of equal ranks the leftmost merge comes first.
                    if rank is not None and rank < x_to and rank <= y_to:
                        return False
        return True


class Transducer:
    """Counts the tokens of many chunks of text at once, compiling transitions when met.

    A state is the text at the end of what was read that could still become part of a
    longer piece, with the piece that ends at each of its positions and the count there.
    A hash table keyed by state and letter holds the next state and the change in the
    count, packed into one number; letters number the characters met so far.
    """

    START = ("", ("",), (0,))
    SHIFT = 6  # bits for the change, which is kept 32 too high

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.checked: dict[tuple[str, str], bool] = {}
        self.units: dict[str, int] = {}
        self.letters: list[str] = []
        self.letter_of = np.full(0x110000, -1, dtype=np.int16)
        self.forget()

    def forget(self) -> None:
        self.numbers = {self.START: 0}
        self.states = [self.START]
        self.keys = np.full(SLOTS, -1, dtype=np.int64)
        self.values = np.full(SLOTS, -1, dtype=np.int32)

    def move(self, state: tuple, char: str) -> tuple[tuple, int]:
        """The state after one more character and the change in the number of tokens."""
        open_text, pieces, counts = state
        text, rank = open_text + char, self.vocabulary.rank
        if char not in rank:
            return self.START, len(char.encode())  # spelt in bytes, which join nothing
        for start in range(len(text)):
            piece = text[start:]
            if piece in rank and pieces[start] is not None and self.follows(pieces[start], piece):
                break
        pieces, counts = (*pieces, piece), (*counts, counts[start] + 1)
        # Only positions from which a longer piece could still start tell states apart.
        starts = [n for n in range(len(text), 0, -1) if text[-n:] in self.vocabulary.prefixes]
        keep, now = (starts or [0])[0], counts[-1]
        kept, live = range(keep, -1, -1), {0, *starts}
        return (
            text[len(text) - keep :],
            tuple(self.felt(pieces[-n - 1], text[len(text) - n :]) if n in live else None for n in kept),
            tuple(counts[-n - 1] - now if n in live else 0 for n in kept),
        ), now

    def felt(self, before: str, text: str) -> str:
        """`before`, or nothing if no part of it could merge with what starts with `text`."""
        if not before or not text:
            return before
        rank, prefixes = self.vocabulary.rank, self.vocabulary.prefixes
        for part, _, _ in self.vocabulary.edge(before, left=False):
            if part + text in prefixes or any(part + text[:n] in rank for n in range(1, len(text) + 1)):
                return before
        return ""

    def follows(self, before: str, piece: str) -> bool:
        key = (before, piece)
        if key not in self.checked:
            if len(self.checked) > REMEMBERED:
                self.checked.clear()
            self.checked[key] = self.vocabulary.reachable(piece) and (not before or self.vocabulary.apart(before, piece))
        return self.checked[key]

    def compile(self, state: int, letter: int) -> None:
        after, change = self.move(self.states[state], self.letters[letter])
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
        key = state * LETTERS + letter
        slot = key * HASH >> 20 & SLOTS - 1
        while self.keys.item(slot) >= 0:
            slot = slot + 1 & SLOTS - 1
        self.keys[slot], self.values[slot] = key, self.numbers[after] << self.SHIFT | change + 32

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is, or else would go."""
        slots = (keys * HASH >> 20) & (SLOTS - 1)
        found = self.keys[slots]
        taken = np.flatnonzero((found != keys) & (found >= 0))
        while taken.size:
            slots[taken] = (slots[taken] + 1) & (SLOTS - 1)
            found = self.keys[slots[taken]]
            taken = taken[(found != keys[taken]) & (found >= 0)]
        return slots

    def count_unit(self, unit: str) -> int:
        """Tokens of one blank-led word by the definition of BPE, for the rarer cases."""
        if unit not in self.units:
            if len(self.units) > REMEMBERED:
                self.units.clear()
            self.units[unit] = sum(1 if p in self.vocabulary.rank else len(p.encode()) for p in self.vocabulary.merge(unit))
        return self.units[unit]

    def count_chunks(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Tokens of each chunk of the text `codes`; chunks begin at `starts`, with a blank."""
        if len(self.states) > STATES:
            self.forget()
        ends = np.append(starts[1:], len(codes))
        order = np.argsort(starts - ends, kind="stable")  # longest first, so lanes end at the back
        at, lengths = starts[order], (ends - starts)[order]
        state, total = np.zeros(len(at), dtype=np.int64), np.zeros(len(at), dtype=np.int64)
        for step in range(lengths[0] if len(lengths) else 0):
            live = np.searchsorted(-lengths, -step, side="left")
            letter = codes[at[:live] + step]
            keys = state[:live] * LETTERS + letter
            packed = self.values[self.slots(keys)]
            if (missing := np.flatnonzero(packed < 0)).size:
                for s, c in {*zip(state[missing].tolist(), letter[missing].tolist(), strict=True)}:
                    self.compile(s, c)
                packed[missing] = self.values[self.slots(keys[missing])]
            state[:live] = packed >> self.SHIFT
            total[:live] += (packed & (1 << self.SHIFT) - 1) - 32
        counts = np.empty_like(total)
        counts[order] = total
        return counts

    def number_letters(self, codes: np.ndarray) -> np.ndarray:
        """Letters of the characters; -1 where the table has no column left for one."""
        letters = self.letter_of[codes]
        for code in np.unique(codes[letters < 0]).tolist():
            if len(self.letters) < LETTERS:
                self.letter_of[code] = len(self.letters)
                self.letters.append(chr(code))
        return self.letter_of[codes]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        extra, plain = [], []
        for text in texts:
            units, others = (BLANK + text.replace(" ", BLANK) if text else ""), []
            if BLANK * 2 in units or len(text) > CHUNK_CHARS:
                # Runs of blanks and words too long to be read beside others.
                others = UNUSUAL.findall(units)
                units = UNUSUAL.sub("", units)
            codes = np.frombuffer(units.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
            if len(codes) and (self.number_letters(codes) < 0).any():
                words = re.findall(f"{BLANK}[^{BLANK}]*", units)
                rare = [bool((self.number_letters(np.frombuffer(w.encode("utf-32-le"), dtype=np.uint32)) < 0).any()) for w in words]
                others += [w for w, r in zip(words, rare, strict=True) if r]
                codes = np.frombuffer("".join(w for w, r in zip(words, rare, strict=True) if not r).encode("utf-32-le"), dtype=np.uint32)
            extra.append(sum(map(self.count_unit, others)))
            plain.append(codes)
        codes = np.concatenate(plain) if plain else np.zeros(0, dtype=np.uint32)
        bounds = np.cumsum([0, *map(len, plain)])
        # Chunks begin at texts and at the first blank after every LANE characters.
        blanks = np.flatnonzero(codes == ord(BLANK))
        wanted = np.searchsorted(blanks, np.arange(0, len(codes), LANE))
        starts = np.union1d(blanks[wanted[wanted < len(blanks)]], bounds[:-1][np.diff(bounds) > 0]).astype(np.int64)
        # The running sum over chunks gives the count at every text's end.
        running = np.concatenate([[0], np.cumsum(self.count_chunks(self.letter_of[codes], starts))])
        at = running[np.searchsorted(starts, bounds)]
        return (np.diff(at) + extra).tolist() if texts else []


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of each text under a sentencepiece BPE model: `id, n_bytes, n_tokens`.

    Counts leave out begin and end marks. Null and empty texts have none. Every row gives
    one row. `model_path` is read on the driver and handed to the tasks.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    texts = id_and_text(docs, id_col, text_col)
    def count(ids: list, texts: list[str]) -> dict[str, list]:
        transducer, counts, begin = compiled(model.value), [], 0
        while begin < len(texts):
            end, chars = begin, 0
            while end < len(texts) and chars < SLICE_CHARS:
                chars, end = chars + len(texts[end]), end + 1
            counts += transducer.count(texts[begin:end])
            begin = end
        return {"id": ids, "n_bytes": [len(t.encode()) for t in texts], "n_tokens": counts}

    return map_texts(texts, count, "n_bytes long, n_tokens long")


#: The transducers of this process, by model, so that its tasks share what they compiled.
COMPILED: dict[bytes, Transducer] = {}


def compiled(model: bytes) -> Transducer:
    if model not in COMPILED:
        COMPILED[model] = Transducer(Vocabulary(model))
    return COMPILED[model]


def document_token_counts(spark: SparkSession, source_dir: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Tokens per document and whether they exceed a context of `limit` tokens."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(read_table(spark, source_dir, DOCUMENTS), model_path)
    return counted.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
