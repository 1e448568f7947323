"""Token counts of a unigram tokenizer: the best segmentation is scored, but never built."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.batches import CHUNK_BYTES, add_text_columns, chunks, keep_batches_small

#: Stands for a space in unigram vocabularies.
SPACE_MARK = "▁"
#: An unknown character scores this much below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words a task remembers; beyond it the memory starts afresh, which changes nothing but speed.
REMEMBERED_WORDS = 800_000


class PieceAutomaton:
    """Aho-Corasick automaton over the pieces of a unigram vocabulary, as arrays.

    State 0 is the start.  ``fail`` names the state of the longest proper
    suffix, ``shorter`` that of the longest proper suffix that is a piece.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        step: dict[int, int] = {}
        length, scores = [0], {}
        for piece, score in vocabulary:
            state = 0
            for depth, char in enumerate(piece, 1):
                state = step.setdefault(state << 21 | ord(char), len(length))
                if state == len(length):
                    length.append(depth)
            if state:
                scores[state] = score
        fail, shorter = [0] * len(length), [0] * len(length)
        for key, state in sorted(step.items(), key=lambda item: length[item[1]]):
            parent, char = key >> 21, key & 0x1FFFFF
            while parent:
                parent = fail[parent]
                if parent << 21 | char in step:
                    fail[state] = step[parent << 21 | char]
                    break
            shorter[state] = fail[state] if fail[state] in scores else shorter[fail[state]]
        self.keys = np.array(sorted(step))
        self.targets = np.array([step[k] for k in self.keys.tolist()])
        self.length, self.fail, self.shorter = np.array(length), np.array(fail), np.array(shorter)
        self.score = np.array([scores.get(i, np.nan) for i in range(len(length))])
        self.longest = np.where(np.isnan(self.score), self.shorter, np.arange(len(length)))
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def advance(self, states: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """State of each word after its next character."""
        reached, todo, states = np.zeros(len(states), np.int64), np.arange(len(states)), states.copy()
        while len(todo):
            keys = states[todo] << 21 | chars[todo]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[at] == keys
            reached[todo[known]] = self.targets[at[known]]
            todo = todo[~known & (states[todo] > 0)]
            states[todo] = self.fail[states[todo]]
        return reached


class PieceCounter:
    """Counts the pieces of texts under a unigram vocabulary.

    A text is cut before each space, a space is put before the text if it has
    none, and each part gets the segmentation with the highest sum of scores.
    Of equal sums, the one whose last piece is longest wins, at every position.
    A character that no piece covers counts as its UTF-8 bytes.
    """

    def __init__(self, automaton: PieceAutomaton):
        self.automaton = automaton
        self.known: dict[str, int] = {}

    def count_words(self, words: list[str]) -> dict[str, int]:
        """Pieces of many words, all advanced by one character at a time.

        ``best`` holds the best score up to each place of each word, ``count``
        its number of pieces.
        """
        auto = self.automaton
        words = sorted(words, key=len, reverse=True)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        first, base = np.cumsum(sizes) - sizes, np.cumsum(sizes + 1) - sizes - 1
        best, count = np.zeros(int((sizes + 1).sum())), np.zeros(int((sizes + 1).sum()), np.int64)
        states = np.zeros(len(words), np.int64)
        for place in range(int(sizes[0])):
            active = int(np.searchsorted(-sizes, -place))  # words are sorted, longest first
            char, to = chars[first[:active] + place], base[:active] + place + 1
            states = auto.advance(states[:active], char)
            top, pieces, single = np.full(active, -np.inf), np.zeros(active, np.int64), np.zeros(active, bool)
            match = auto.longest[states]
            word = np.flatnonzero(match)
            match = match[word]
            while len(word):
                start = to[word] - auto.length[match]
                total = best[start] + auto.score[match]
                better = total > top[word]
                top[word[better]], pieces[word[better]] = total[better], count[start[better]] + 1
                single[word[auto.length[match] == 1]] = True
                match = auto.shorter[match]
                word, match = word[match > 0], match[match > 0]
            total = best[to - 1] + auto.unknown
            word = np.flatnonzero(~single & (total > top))
            width = 1 + (char[word] >= 0x80) + (char[word] >= 0x800) + (char[word] >= 0x10000)
            top[word], pieces[word] = total[word], count[to[word] - 1] + width
            best[to], count[to] = top, pieces
        return dict(zip(words, count[base + sizes].tolist()))

    def __call__(self, texts: list[str | None]) -> list[int]:
        words, ends = [], [0]
        for text in texts:
            parts = text.replace(SPACE_MARK, " ").split(" ") if text else []
            words += parts[1:] if parts and not parts[0] else parts
            ends.append(len(words))
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        new = list(set(words).difference(known))
        if new:
            counts = self.count_words([SPACE_MARK + w for w in new])
            known.update((w, counts[SPACE_MARK + w]) for w in new)
        counts = np.append(0, np.cumsum(np.fromiter(map(known.__getitem__, words), np.int64, len(words))))
        return np.diff(counts[ends]).tolist()


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file, in id order.

    Only the scores of unigram models are log-probabilities; those of BPE
    models rank merges, and ``learn_vocabulary`` replaces them.
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


def learn_vocabulary(df: DataFrame, path: str, text_col: str = "text") -> list[tuple[str, float]]:
    """Pieces of a SentencePiece model file of any type, with log-probabilities learned from all texts.

    A piece is as probable as its share of the pieces that the model itself
    cuts the texts into; each counts once more than found, so that none is
    impossible.  Control, unknown and byte pieces stand for no text and are
    left out.
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    packed, size = model.serialized_model_proto(), model.get_piece_size()

    def tally(batches):
        import sentencepiece
        encoder, counts = sentencepiece.SentencePieceProcessor(model_proto=packed), np.zeros(size, np.int64)
        for batch in batches:
            for part in chunks(batch, text_col, CHUNK_BYTES):
                texts = [t for t in part.column(text_col).to_pylist() if t]
                for ids in encoder.encode(texts, num_threads=1):
                    np.add.at(counts, ids, 1)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["piece", "n"])

    keep_batches_small(df.sparkSession)
    rows = df.select(text_col).mapInArrow(tally, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    found = {r["piece"]: r["n"] for r in rows}
    counts = {i: found.get(i, 0) + 1 for i in range(size)
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    total = sum(counts.values())
    return [(model.id_to_piece(i), float(np.log(n / total))) for i, n in counts.items()]


def count_tokens(df: DataFrame, vocabulary: list[tuple[str, float]], text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` (long), the number of unigram tokens of each whole text.

    Null and empty texts have none.  An input column ``n_tokens`` is replaced.
    """
    automaton = PieceAutomaton(vocabulary)

    def start():
        count = PieceCounter(automaton)
        return lambda texts: [pa.array(count(texts.to_pylist()), pa.int64())]

    return add_text_columns(df, text_col, "n_tokens long", start)
