"""Byte-level byte-pair encoding and decoding with the vocabulary of a tokenizer file.

Everything works on flat arrays that hold many texts or words.  Texts become
arrays of code points, in which character classes mark where words start.
Words that a task has not met yet are encoded together: each round merges, in
every word at once, the neighbouring symbols of lowest merge rank, and looks
new pairs up by binary search in the sorted 64-bit pair keys.
"""

from __future__ import annotations

import json
import os
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from thermowatch.llm.batches import add_text_columns, mix

NO_RANK = np.iinfo(np.int64).max
#: Words a task remembers; beyond it the memory starts afresh, which changes nothing but speed.
REMEMBERED_WORDS = 400_000
#: Surrogates never occur in UTF-8 text: the first ends each text, the next ones stand for added tokens.
TEXT_END = 0xD800
MARK, LETTER, NUMBER, OTHER, WHITE, SPACE = range(6)


def character_classes() -> np.ndarray:
    """Class of every code point, by the version of Unicode that the tokenizers library knows."""
    from tokenizers import Regex, pre_tokenizers
    points = np.array([c for c in range(0x110000) if not 0xD800 <= c < 0xE000])
    text = "".join(map(chr, points))
    classes = np.full(0x110000, OTHER, np.uint8)
    for others, kind in ((r"\P{L}+", LETTER), (r"\P{N}+", NUMBER), (r"\S+", WHITE)):
        for _, (start, end) in pre_tokenizers.Split(Regex(others), "removed").pre_tokenize_str(text):
            classes[points[start:end]] = kind
    classes[ord(" ")] = SPACE
    classes[0xD800:0xE000] = MARK
    return classes


def word_starts(points: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where words start in texts that each end in a mark.

    Runs of letters, numbers, other characters and white space are words.  A
    word takes in one space before it; other white space next to a word stands
    alone.  The English endings 's 't 'm 'd 're 've 'll are cut off.
    """
    kind = classes[points]
    white = kind >= WHITE
    group = np.minimum(kind, WHITE)
    start = np.append(True, group[1:] != group[:-1]) | (kind == MARK)
    before = np.flatnonzero(white[:-1] & ~white[1:] & (kind[1:] != MARK))
    start[before] = True
    start[before + 1] = kind[before] != SPACE
    quote = np.flatnonzero((points == ord("'")) & start)
    follow = np.append(points, [TEXT_END, TEXT_END])
    one, two = follow[quote + 1], follow[quote + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.isin(one.astype(np.int64) << 32 | two, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
    start[quote[short | long] + 1] = False
    start[quote[short] + 2] = True
    start[quote[long] + 3] = True
    return np.flatnonzero(start)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merge and piece tables of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, cut = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or cut["type"] != "ByteLevel" or cut["add_prefix_space"] or spec["normalizer"]:
            raise ValueError(f"{path}: only plain byte-level BPE files are supported")
        if len(spec["added_tokens"]) > 1 or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError(f"{path}: only one plain added token is supported")
        ids, byte_of = model["vocab"], byte_characters()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.classes = character_classes()
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in byte_of.items():
            self.byte_ids[byte] = ids[char]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        self.pair_ids = np.array([ids[a + b] for a, b in pairs], np.int64)[order]
        self.pieces = [b""] * (1 + max([*ids.values(), *self.added.values()]))
        for piece, i in [*ids.items(), *self.added.items()]:
            known = all(c in byte_of for c in piece)
            self.pieces[i] = bytes(byte_of[c] for c in piece) if known else piece.encode()


def merge_words(vocabulary: Vocabulary, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of many non-empty words in one array, and the number of ids of each word."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words)), sizes)
    ranks = np.full(len(symbols), NO_RANK)
    merged = np.zeros(len(symbols), np.int64)
    keys, done = vocabulary.pair_keys, []
    stale = np.arange(len(symbols))
    while len(symbols):
        # Look up the pairs that are new, each named by its left symbol.
        ranks[stale] = NO_RANK
        stale = stale[stale < len(symbols) - 1]
        stale = stale[owner[stale] == owner[stale + 1]]
        pairs = symbols[stale] << 32 | symbols[stale + 1]
        at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
        known = keys[at] == pairs
        ranks[stale[known]], merged[stale[known]] = vocabulary.pair_ranks[at[known]], vocabulary.pair_ids[at[known]]

        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(symbols))))
        ended = lowest == NO_RANK
        done.append((owner[ended], symbols[ended]))
        first = np.flatnonzero((ranks == lowest) & ~ended)
        # In a run such as "aaaa" neighbouring pairs overlap: merge every other one from the left.
        run = np.append(True, np.diff(first) != 1)[:len(first)]
        index = np.arange(len(first))
        first = first[(index - np.maximum.accumulate(np.where(run, index, 0))) % 2 == 0]
        symbols[first] = merged[first]
        keep = ~ended
        keep[first + 1] = False
        fresh = np.zeros(len(symbols), bool)
        fresh[first] = True
        symbols, owner, ranks, merged, fresh = symbols[keep], owner[keep], ranks[keep], merged[keep], fresh[keep]
        fresh[:-1] |= fresh[1:]
        stale = np.flatnonzero(fresh)
    owner = np.concatenate([o for o, _ in done])
    order = np.argsort(owner, kind="stable")
    return np.concatenate([s for _, s in done])[order].astype("<u4"), np.bincount(owner, minlength=len(words))


class Encoder:
    """Encodes batches of texts and remembers the words it has merged."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        """Remember only the marks: an added token is one id, the end of a text none."""
        marks = np.arange(TEXT_END, TEXT_END + 1 + len(self.vocabulary.added))
        self.row = {h: i for i, h in enumerate(mix(marks.astype(np.uint64)).tolist())}
        self.ids = np.array(list(self.vocabulary.added.values()), "<u4")
        self.sizes = np.minimum(np.arange(len(marks)), 1)

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.row) > REMEMBERED_WORDS:
            self.forget()
        text = "".join([(t or "") + chr(TEXT_END) for t in texts])
        for i, token in enumerate(self.vocabulary.added):
            text = text.replace(token, chr(TEXT_END + 1 + i))
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = word_starts(points, self.vocabulary.classes)
        lengths = np.diff(np.append(starts, len(points)))
        place = np.arange(len(points)) - np.repeat(starts, lengths)
        hashes = np.add.reduceat(mix(points | place.astype(np.uint64) << np.uint64(21)), starts)
        distinct, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        distinct = distinct.tolist()
        new = [i for i, h in enumerate(distinct) if h not in self.row]
        if new:
            spans = zip(starts[first[new]].tolist(), lengths[first[new]].tolist())
            ids, sizes = merge_words(self.vocabulary, [text[a:a + n].encode() for a, n in spans])
            self.row.update(zip([distinct[i] for i in new], range(len(self.row), len(self.row) + len(new))))
            self.ids, self.sizes = np.append(self.ids, ids), np.append(self.sizes, sizes)
        rows = np.array([self.row[h] for h in distinct])[word]
        sizes = self.sizes[rows]
        until = np.append(0, np.cumsum(sizes))
        begin = (np.cumsum(self.sizes) - self.sizes)[rows]
        out = self.ids[np.repeat(begin - until[:-1], sizes) + np.arange(until[-1])]
        ends = until[np.flatnonzero(points[starts] == TEXT_END)].tolist()
        return [out[a:b].tobytes() for a, b in zip([0, *ends], ends)]


def decode_ids(pieces: list[bytes], packed: bytes | None) -> str | None:
    """Text of packed token ids; bytes that are not UTF-8 become U+FFFD and unknown ids are skipped."""
    if packed is None:
        return None
    ids = np.frombuffer(packed, "<u4")
    return b"".join([pieces[i] for i in ids[ids < len(pieces)].tolist()]).decode("utf-8", "replace")


def encode_column(df: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` (binary, little-endian unsigned 32-bit ids) and ``n_tokens`` (long).

    ``tokenizer`` is the path of a byte-level BPE tokenizer file that the
    driver can read.  Whole texts are encoded; a null or empty text has no
    tokens.  Added tokens such as an end-of-text mark are recognised in texts.
    Input columns called ``token_ids`` or ``n_tokens`` are replaced.
    """
    def start(vocabulary):
        encode = Encoder(vocabulary)

        def compute(texts: pa.Array) -> list[pa.Array]:
            ids = encode(texts.to_pylist())
            return [pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64())]
        return compute

    return add_text_columns(df, text_col, "token_ids binary, n_tokens long", partial(start, Vocabulary(tokenizer)))


def decode_column(df: DataFrame, tokenizer: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded`` (string), the text of a column of packed token ids; null stays null."""
    def start(pieces):
        return lambda packed: [pa.array([decode_ids(pieces, p) for p in packed.to_pylist()], pa.string())]

    return add_text_columns(df, ids_col, "decoded string", partial(start, Vocabulary(tokenizer).pieces))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A file in the folder of tokenizers that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
