"""SentencePiece encoding and decoding with merge-type vocabularies.

A text starts as single characters. An agenda holds every pair of neighbours that together
spell a piece, the best score first and the leftmost first among equals; taking pairs off the
agenda and merging them until none is left gives the pieces. No piece reaches from one word
into the next, so every different word is encoded once per task. The new words of a batch are
merged side by side in numpy, each by its own agenda; long words and those with characters
outside the vocabulary go one by one.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import chain, repeat
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: How SentencePiece writes a space.
SPACE = "▁"
#: Words of up to this many characters are merged side by side; about this many are remembered.
WORD_LENGTH, WORDS = 40, 500_000
#: Place on the agenda of a pair that spells no piece.
NEVER = 1 << 30
#: Texts are encoded together until they have this many characters.
TOGETHER = 1 << 21


class MergeVocabulary:
    """A merge-type vocabulary with pieces for single bytes, read from a serialized model."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.byte_ids = [library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        every = range(library.vocab_size())
        if not all(map(library.is_byte, self.byte_ids)) or any(map(library.is_unused, every)):
            raise ValueError("the vocabulary must have a piece for every byte and no unused pieces")
        merged = [i for i in every if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        self.ids = {library.id_to_piece(i): i for i in merged}
        #: Place on the agenda: the best score is the smallest number.
        self.order = {piece: -library.get_score(i) for piece, i in self.ids.items()}
        self.neighbours = {piece[k : k + 2] for piece in self.ids for k in range(len(piece) - 1)}
        # Where no piece holds a space after another character, each word starts with its spaces.
        in_words = all(pair[1] != SPACE or pair[0] == SPACE for pair in self.neighbours)
        self.word = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if in_words else "(?s:.+)")
        #: Whether all words have had the library's ids so far. They can be checked as lines of one
        #: text if nothing merges with a line break.
        self.sound = not any("\n" in pair for pair in self.neighbours)
        self.forget()
        # For the words merged side by side: the piece of a character, and pairs of pieces by number.
        single = {chr(byte): self.byte_ids[byte] for byte in range(128)} | {piece: i for piece, i in self.ids.items() if len(piece) == 1}
        self.characters = frozenset(single)
        self.of_character = np.zeros(0x110000, np.int32)
        self.of_character[list(map(ord, single))] = list(single.values())
        size = library.vocab_size()
        splits = ((piece[:k], piece[k:], i) for piece, i in self.ids.items() for k in range(1, len(piece)))
        pairs = np.array([(self.ids[a] * size + self.ids[b], i) for a, b, i in splits if a in self.ids and b in self.ids], np.int64).reshape(-1, 2)
        self.pairs, self.merged = pairs[np.argsort(pairs[:, 0])].T
        best = np.unique([-library.get_score(int(i)) for i in self.merged], return_inverse=True)[1]
        self.urgency = np.append(best, NEVER)

    def forget(self) -> None:
        """Starts with no known words. Word k has the ids from starts[k] to starts[k + 1]."""
        self.known: dict[str, int] = {}
        self.word_ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def merge(self, run: str) -> list[str]:
        """The pieces that a run of characters is merged into."""
        order = self.order
        agenda = [(order[pair], left, pair) for left, pair in enumerate(map(add, run, run[1:])) if pair in order]
        heapq.heapify(agenda)
        symbols, end = list(run), len(run)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        while agenda:
            _, left, piece = heapq.heappop(agenda)
            right = after[left]
            # Either symbol may have grown or gone since the pair was put on the agenda.
            if right == end or not symbols[left] or len(symbols[left]) + len(symbols[right]) != len(piece):
                continue
            symbols[left], symbols[right] = piece, ""
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                pair = piece + symbols[following]
                if pair in order:
                    heapq.heappush(agenda, (order[pair], left, pair))
            if left:
                previous = before[left]
                pair = symbols[previous] + piece
                if pair in order:
                    heapq.heappush(agenda, (order[pair], previous, pair))
        return [symbol for symbol in symbols if symbol]

    def encode_word(self, word: str) -> list[int]:
        runs = [word]
        if len(word) > WORD_LENGTH:
            cuts = [0, *(k for k in range(1, len(word)) if word[k - 1 : k + 1] not in self.neighbours), len(word)]
            runs = [word[start:end] for start, end in zip(cuts, cuts[1:])]
        ids: list[int] = []
        for run in runs:
            for piece in self.merge(run):
                if piece in self.ids:
                    ids.append(self.ids[piece])
                else:
                    ids.extend(self.byte_ids[byte] for byte in piece.encode())
        return ids

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Number of each pair of pieces that spells a piece, -1 for any other."""
        wanted = left * np.int64(self.library.vocab_size()) + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, at, -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of words made of known characters: numbers of the words in some order, how many
        ids each has, and all ids. Every round merges each word's most urgent pair; words
        without one are done."""
        pieces = self.of_character[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word, done = np.arange(len(words)), [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32))]
        pairs = np.append(self.pair(pieces[:-1], pieces[1:]), -1)[: len(pieces)]
        pairs[np.cumsum(sizes) - 1] = -1
        while len(word):
            ends = np.cumsum(sizes)
            best = np.minimum.reduceat(self.urgency[pairs] << 32 | np.arange(len(pairs)), ends - sizes)
            live = best >> 32 != NEVER
            stays = np.repeat(live, sizes)
            done.append((word[~live], sizes[~live], pieces[~stays]))
            at = best[live] & 0xFFFFFFFF
            pieces[at] = self.merged[pairs[at]]
            first, last = at == (ends - sizes)[live], at + 2 == ends[live]
            stays[at + 1] = False
            # Where the merged pieces are once the others are gone.
            at = np.cumsum(stays)[at] - 1
            pieces, pairs, word, sizes = pieces[stays], pairs[stays], word[live], sizes[live] - 1
            pairs[at[last]] = -1
            for left in (at[~last], at[~first] - 1):
                pairs[left] = self.pair(pieces[left], pieces[left + 1])
        return tuple(map(np.concatenate, zip(*done)))

    def learn(self, words: list[str]) -> None:
        """Adds the ids of new words."""
        plain = [word for word in words if len(word) <= WORD_LENGTH and self.characters.issuperset(word)]
        order, sizes, ids = self.encode_words(plain)
        others = list(set(words).difference(plain))
        singly = [np.array(self.encode_word(word), np.int32) for word in others]
        self.known.update(zip([*map(plain.__getitem__, order), *others], range(len(self.known), len(self.known) + len(words))))
        self.word_ids = np.concatenate([self.word_ids, ids, *singly])
        self.starts = np.cumsum(np.concatenate([np.diff(self.starts, prepend=0), sizes, np.fromiter(map(len, singly), np.int64)]))
        if self.sound and words:
            lines = "\n" + "\n".join([*map(plain.__getitem__, order), *others])
            theirs = self.library.encode_as_numpy(lines.replace(SPACE, " "))
            line_break, starts = self.byte_ids[10], self.starts[-len(words) - 1 : -1]
            ours = np.insert(self.word_ids[starts[0] :], starts - starts[0], line_break)
            # Before the first line break the library may put a space.
            self.sound = np.array_equal(theirs[np.argmax(theirs == line_break) :], ours)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of the pieces of every text, without begin or end ids."""
        if len(self.known) > WORDS or len(self.word_ids) > 10 * WORDS:
            self.forget()
        found = [self.word.findall(self.library.normalize(text)) for text in texts]
        words = list(chain.from_iterable(found))
        word = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(word < 0)
        new = list(map(words.__getitem__, missing))
        self.learn(list(dict.fromkeys(new)))
        word[missing] = list(map(self.known.__getitem__, new))
        start, size = self.starts[word], self.starts[word + 1] - self.starts[word]
        ends = np.cumsum(size)
        ids = self.word_ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)]
        upto = np.append(0, ends)[np.cumsum([0, *map(len, found)])]
        return [ids[a:b] for a, b in zip(upto, upto[1:])]


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Encodes every whole text and decodes the ids again.

    `model_file` is a SentencePiece model of merge type; it is read here and sent to the tasks.
    Returns a row per row of `docs`: doc_id, ids (array of int), decoded (the text that the
    sentencepiece library reads out of the ids) and agrees (whether the library gives the same
    ids; it encodes each batch's new words, and whole texts once a word has differed). Null text counts as empty and has no ids. Repeated rows are encoded once
    each. Only doc_id and text are read; an empty table gives no rows.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType()), T.StructField("agrees", T.BooleanType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = MergeVocabulary(model.value)
        library = vocabulary.library

        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            first = 0
            while first < len(batch):
                end = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + TOGETHER, "right")))
                part = batch.slice(first, end - first)
                texts = [text or "" for text in part.column(1).to_pylist()]
                ids = vocabulary.encode(texts)
                agrees = [vocabulary.sound or np.array_equal(own, library.encode_as_numpy(text)) for own, text in zip(ids, texts)]
                decoded = [library.decode(own.tolist()) for own in ids]
                listed = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)], dtype=np.int32)), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), listed, pa.array(decoded, pa.string()), pa.array(agrees)], schema.names)
                first = end

    return docs.select("doc_id", "text").mapInArrow(encode, schema)
