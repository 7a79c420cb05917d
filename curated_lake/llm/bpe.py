"""Byte-level BPE encoding by speculation and verification, and decoding.

The longest token that fits is taken again and again, for all new words of a batch at once.
That is usually what BPE gives, and it can be told: a row of tokens is right if BPE leaves
each token apart from the next. Only words with a pair that fails are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import struct
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curated_lake.llm.common import DOCUMENTS, id_and_text, map_texts, read_table

#: How the vocabulary's tokenizer splits a text into words before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stands between words that are searched together; no byte is written so.
BETWEEN = "Ā"
#: Words and pairs of tokens that a worker remembers, about.
REMEMBERED_WORDS, REMEMBERED_PAIRS = 500_000, 500_000
#: Rank and result for two tokens that never merge, after those of all others.
NO_MERGE = (1 << 62, -1)
#: Words up to this length are merged by looking over all their pairs again each time.
SHORT = 48
#: Characters of text whose new words are encoded together.
SLICE_CHARS = 1 << 20


def little_endian(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class ByteBpe:
    """A byte-level BPE vocabulary with what was learned about words and pairs of tokens."""

    def __init__(self, tokenizer: str):
        import ahocorasick
        import regex
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer)
        model, added, splitter = spec["model"], spec["added_tokens"], spec["pre_tokenizer"] or {}
        plain_model = model["type"] == "BPE" and not any(model.get(x) for x in ("dropout", "byte_fallback", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"))
        plain_split = splitter.get("type") == "ByteLevel" and splitter.get("use_regex") and not splitter["add_prefix_space"]
        if not plain_model or not plain_split or spec["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("expected a byte-level BPE tokenizer that leaves the text as it is")
        # The file writes each byte as a printable character: itself, or one from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [b for b in range(256) if b not in printable]
        byte_of = {b: b for b in printable} | {256 + n: b for n, b in enumerate(hidden)}
        self.special = {t["content"]: t["id"] for t in added}
        ids = {token.translate(byte_of): number for token, number in model["vocab"].items() if token not in self.special}
        self.spelled = {number: token for token, number in ids.items()}
        self.bytes_of = {number: token.encode("latin-1") for number, token in self.spelled.items()}
        self.bytes_of |= {number: content.encode() for content, number in self.special.items()}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = (x.translate(byte_of) for x in (merge.split(" ") if isinstance(merge, str) else merge))
            self.merges[ids[a], ids[b]] = (rank, ids[a + b])
        self.single = [ids[chr(b)] for b in range(256)]
        self.longest = ahocorasick.Automaton()
        for token, number in ids.items():
            self.longest.add_word(token, number)
        self.longest.make_automaton()

        self.words = regex.compile(SPLIT).findall
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        # Letters that are newer than the tokenizer's tables; it splits texts with them itself.
        later = {c for c in regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))) if not c.isalnum()}
        self.later = later
        self.own_split = Tokenizer.from_str(tokenizer).pre_tokenizer
        self.known: dict[str, bytes] = {}
        self.apart: dict[int, bool] = {}

    def merge(self, word: str) -> list[int]:
        """The tokens of a word, one character for each byte, by the definition of BPE.

        The pair that comes first among the merges is joined, then the leftmost of equal ones.
        """
        parts = [self.single[ord(c)] for c in word]
        return self.merge_short(parts) if len(parts) <= SHORT else self.merge_long(parts)

    def merge_short(self, parts: list[int]) -> list[int]:
        merges = self.merges.get
        offers = [merges(pair, NO_MERGE) for pair in pairwise(parts)]
        while offers and (best := min(offers)) is not NO_MERGE:
            at = offers.index(best)
            parts[at : at + 2] = [best[1]]
            del offers[at]
            if at:
                offers[at - 1] = merges((parts[at - 1], best[1]), NO_MERGE)
            if at < len(offers):
                offers[at] = merges((best[1], parts[at + 1]), NO_MERGE)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < n:
                pair = parts[left], parts[after[left]]
                if pair in self.merges:
                    rank, merged = self.merges[pair]
                    heapq.heappush(queue, (rank, left, *pair, merged))

        for at in range(n):
            offer(at)
        while queue:
            _, left, a, b, merged = heapq.heappop(queue)
            right = after[left]
            if parts[left] != a or right >= n or parts[right] != b:
                continue  # one of the two has been merged since
            parts[left], parts[right] = merged, -1
            after[left] = after[right]
            if after[right] < n:
                before[after[right]] = left
            offer(before[left])
            offer(left)
        return [p for p in parts if p >= 0]

    def compatible(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether BPE leaves each two tokens apart; -1 stands for no second token."""
        codes, place = np.unique((first << 32) | (second + 1), return_inverse=True)
        if len(self.apart) > REMEMBERED_PAIRS:
            self.apart.clear()
        for code in codes.tolist():
            if code not in self.apart:
                pair = [code >> 32, (code & 0xFFFFFFFF) - 1][: 2 if code & 0xFFFFFFFF else 1]
                self.apart[code] = self.merge("".join(self.spelled[t] for t in pair)) == pair
        return np.fromiter(map(self.apart.__getitem__, codes.tolist()), dtype=bool, count=len(codes))[place]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of words that the splitter keeps whole, as little-endian 32-bit numbers."""
        spelled = [w.encode().decode("latin-1") for w in words]
        found = np.array(list(self.longest.iter_long(BETWEEN.join(spelled))), dtype=np.int64).reshape(-1, 2)
        ends = np.cumsum([len(w) + 1 for w in spelled])
        word, token = np.searchsorted(ends, found[:, 0], side="right"), found[:, 1]
        last = np.append(word[1:] != word[:-1], True)[: len(word)]
        alone = last & np.append(True, last[:-1])[: len(word)]
        tested = ~last | alone
        follows = np.where(last, -1, np.append(token[1:], -1)[: len(word)])
        wrong = set(word[tested][~self.compatible(token[tested], follows[tested])].tolist())
        data, bounds = token.astype("<u4").tobytes(), (4 * np.searchsorted(word, np.arange(len(words) + 1))).tolist()
        return [
            little_endian(self.merge(spelled[n])) if n in wrong else data[bounds[n] : bounds[n + 1]]
            for n in range(len(words))
        ]

    def split(self, texts: list[str]) -> list[list[str]]:
        """The words of each text."""
        if self.later.isdisjoint("".join(texts)):
            return list(map(self.words, texts))
        later = lambda text: [text[a:b] for _, (a, b) in self.own_split.pre_tokenize_str(text)]
        return [self.words(text) if self.later.isdisjoint(text) else later(text) for text in texts]

    def encode_plain(self, texts: list[str]) -> list[bytes]:
        """Token ids of texts in which no special token is to be found."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        split = self.split(texts)
        new = list({word for words in split for word in words} - self.known.keys())
        self.known.update(zip(new, self.encode_words(new), strict=True))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of whole texts; the names of special tokens stand for these."""
        out: list[bytes] = []
        while len(out) < len(texts):
            pieces, size, end = [], 0, len(out)
            while end < len(texts) and size < SLICE_CHARS:
                pieces.append(self.specials.split(texts[end]) if self.specials else [texts[end]])
                size, end = size + len(texts[end]), end + 1
            # Every other piece is the name of a special token.
            plain = iter(self.encode_plain([p for held in pieces for p in held[::2]]))
            for held in pieces:
                out.append(b"".join(little_endian([self.special[p]]) if n % 2 else next(plain) for n, p in enumerate(held)))
        return out

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are no text become the replacement character."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


#: The vocabularies of this process, by tokenizer file, so that its tasks share them.
LOADED: dict[str, ByteBpe] = {}


def loaded(tokenizer: str) -> ByteBpe:
    if tokenizer not in LOADED:
        LOADED[tokenizer] = ByteBpe(tokenizer)
    return LOADED[tokenizer]


def sent_tokenizer(df: DataFrame, path: str):
    """The tokenizer file, read where the job starts and handed to the tasks."""
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: `id, n_tokens, ids`, ids as little-endian 32-bit numbers.

    No begin or end marks are added, and nothing is cut. Null and empty texts have no ids.
    Every row gives one row, also with a repeated or null id; an empty table gives none.
    """
    sent = sent_tokenizer(docs, tokenizer_path)

    def encode(ids: list, texts: list[str]) -> dict[str, list]:
        found = loaded(sent.value).encode(texts)
        return {"id": ids, "n_tokens": [len(x) // 4 for x in found], "ids": found}

    return map_texts(id_and_text(docs, id_col, text_col), encode, "n_tokens long, ids binary")


def decode_tokens(encoded: DataFrame, tokenizer_path: str, id_col: str = "id", ids_col: str = "ids") -> DataFrame:
    """The text that every row's token ids stand for: `id, decoded`. Null ids give an empty text."""
    sent = sent_tokenizer(encoded, tokenizer_path)
    rows = encoded.select(encoded[id_col].alias("id"), F.coalesce(encoded[ids_col], F.lit(b"")).alias("text"))
    return map_texts(rows, lambda ids, found: {"id": ids, "decoded": [loaded(sent.value).decode(x) for x in found]}, "decoded string")


def token_round_trips(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests of the ids and of the text."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_texts(read_table(spark, source_dir, DOCUMENTS), tokenizer_path)
    # What is known of a document travels as its id, so decoding needs no join.
    known = F.struct(F.col("id").alias("doc_id"), "n_tokens", F.sha2("ids", 256).alias("ids_sha256"))
    decoded = decode_tokens(encoded.select(known.alias("id"), "ids"), tokenizer_path)
    return decoded.select("id.*", F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
