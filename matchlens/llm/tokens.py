"""Byte-level BPE encoding that remembers the words it has seen.

A byte-level BPE with the usual split pattern never merges across the start of a space that
goes before a character, nor across a run of white space. So a text can be cut there, each
distinct piece encoded once with the tokenizer, and the ids put together: the same ids as for
the whole text, at several times the speed.

Texts are cut, and ids put together, for a whole column at a time; Python handles distinct pieces only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from matchlens.llm.batches import utf8_bytes

#: Unicode white space, as the split pattern of the tokenizer sees it.
SPACES = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
#: The pieces of a text.
PIECE = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
#: White space of one byte, by byte, and of several.
NARROW = np.isin(np.arange(256), [ord(c) for c in SPACES if c < "\x80"])
WIDE = re.compile(b"|".join(c.encode() for c in SPACES if c >= "\x80"))

#: Latin letters. The split pattern makes one group of a word of these, with the space before it.
LETTERS = "".join(map(chr, [*range(65, 91), *range(97, 123), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x240)]))
WORD = re.compile(f" ?[{LETTERS}]+")
ALNUM = np.array([chr(i).isalnum() and i < 128 for i in range(256)])
MARK = np.array([chr(i).isprintable() and not chr(i).isalnum() and 32 < i < 128 for i in range(256)])


def piece_starts(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Marks the bytes where pieces start that ``PIECE`` finds in each text; texts are given as by ``utf8_bytes``."""
    blank = NARROW[data]
    for wide in WIDE.finditer(data):
        blank[wide.start() : wide.end()] = True
    starts = np.zeros(len(data) + 1, bool)
    starts[begins] = True
    after_blank = np.zeros(len(data), bool)
    after_blank[1:] = blank[:-1] & ~starts[1:-1]
    # The last blank of a run goes with the word after it if it is a space, else it stands alone.
    words = np.flatnonzero(after_blank & ~blank)
    last = words - 1
    for _ in range(2):
        last -= data[last] & 0xC0 == 0x80
    starts[:-1] |= blank & ~after_blank
    starts[last] = True
    starts[words[data[last] != 32]] = True
    return starts[:-1]


def mark_starts(data: np.ndarray) -> np.ndarray:
    """Marks the bytes where ASCII punctuation follows a letter or digit; the split pattern always cuts there.

    So words are remembered once, whatever follows them. Of other letters than ``LETTERS`` nothing is known.
    """
    closed = ALNUM[data]
    # The other letters have two bytes; 0xC397 and 0xC3B7 are signs.
    lead, second = data[:-1], data[1:]
    closed[1:] |= (lead >= 0xC3) & (lead <= 0xC8) & ((lead > 0xC3) | (second & 0xDF != 0x97))
    starts = MARK[data]
    starts[1:] &= closed[:-1]
    starts[:1] = False
    return starts


def split_pieces(text: str) -> list[str]:
    """The pieces of one text."""
    data = text.encode()
    cuts = [*np.flatnonzero(piece_starts(np.frombuffer(data, np.uint8), np.array([0, len(data)]))).tolist(), len(data)]
    return [data[a:b].decode() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


class WordTokenizer:
    """Encodes texts to the little-endian 32-bit ids that the tokenizer file gives.

    Strings of special tokens inside a text count as ordinary text with ``marks_as_text``; otherwise a text
    that holds one is encoded as a whole. At most twice
    ``most_words`` pieces are remembered, none longer than 64 characters; that bounds a worker's memory.
    """

    def __init__(self, path: str, marks_as_text: bool = True, most_words: int = 500_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = marks_as_text
        added = [] if marks_as_text else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.marked = re.compile("|".join(map(re.escape, added)).encode()) if added else None
        self.most_words = most_words
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.sizes = self._token_bytes()
        # The model takes bytes as the characters that stand for them in its vocabulary.
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.model, self.as_bytes = self.tokenizer.model, {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in " " + LETTERS}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text."""
        ids, ends = self.encode_column(pa.array(texts, pa.large_string()))
        code, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
        return [code[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text end."""
        data, begins = utf8_bytes(texts)
        starts = np.flatnonzero(piece_starts(data, begins) | mark_starts(data))
        cuts = pa.py_buffer(np.append(starts, len(data)))
        pieces = pa.LargeStringArray.from_buffers(len(starts), cuts, pa.py_buffer(data)).dictionary_encode()
        codes, which = self._encode_distinct(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), pieces.indices.to_numpy()
        sizes = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        counts = sizes[which]
        ends = np.concatenate(([0], np.cumsum(counts)))
        source = np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], counts) + np.arange(ends[-1])
        ids, ends = np.frombuffer(b"".join(codes), "<u4")[source], ends[np.searchsorted(starts, begins[1:])]
        if self.marked and self.marked.search(data):
            own = np.split(ids, ends[:-1])
            for i, text in enumerate(texts.to_pylist()):
                if text and self.marked.search(text.encode()):
                    own[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
            ids, ends = np.concatenate(own), np.cumsum([len(x) for x in own])
        return ids, ends

    def _encode_distinct(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, remembered or new."""
        if len(self.known) > self.most_words:
            self.older, self.known = self.known, {}
        codes = list(map(self.known.get, pieces))
        new = [piece for piece, code in zip(pieces, codes) if code is None]
        # Words that come up again outlive the rest.
        found = dict(zip(new, map(self.older.get, new)))
        others = []
        for piece, code in found.items():
            if code is None:
                if WORD.fullmatch(piece):
                    found[piece] = self._encode_word(piece)
                else:
                    others.append(piece)
        found.update(zip(others, self._encode_pieces(others)))
        self.known.update(found if max(map(len, new), default=0) <= 64 else {p: code for p, code in found.items() if len(p) <= 64})
        return [found[piece] if code is None else code for piece, code in zip(pieces, codes)]

    def _encode_word(self, word: str) -> bytes:
        """Encode a word that the split pattern keeps whole, so that the model can take it as it is."""
        spelled = word.replace(" ", self.as_bytes[32]) if word.isascii() else word.translate(self.as_bytes)
        ids = [token.id for token in self.model.tokenize(spelled)]
        return pack(f"<{len(ids)}I", *ids)

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        """Encode many pieces in few calls: lay them out as running text and cut the ids by their bytes.

        A piece that starts with a space follows the one before it; others go on a line of their
        own. Pieces of white space alone would run together, so each is encoded by itself.
        """
        for first in range(0, len(pieces), 2000):
            some = pieces[first : first + 2000]
            blank = [piece.strip(SPACES) == "" for piece in some]
            laid = ["" if b else p if p[0] == " " else "\n" + p for p, b in zip(some, blank, strict=True)]
            # This call keeps no offsets, which are not needed here and cost as much as the encoding.
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(laid)], add_special_tokens=False)[0].ids, "<u4")
            token_ends = np.cumsum(self.sizes[ids])
            ends = np.cumsum([len(p.encode()) for p in laid])
            cuts = np.searchsorted(token_ends, ends, side="right")
            starts = np.concatenate(([0], cuts[:-1])) + [p[:1] == "\n" for p in laid]
            code = ids.tobytes()
            for piece, alone, a, b in zip(some, blank, (4 * starts).tolist(), (4 * cuts).tolist(), strict=True):
                if alone:
                    yield np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
                else:
                    yield code[a:b]

    def _token_bytes(self) -> np.ndarray:
        """The number of UTF-8 bytes that each id stands for: one for each character of its name."""
        vocabulary = self.tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return sizes


@lru_cache(maxsize=1)
def word_tokenizer(path: str, marks_as_text: bool = True) -> WordTokenizer:
    """The tokenizer of this worker process, with the words that its earlier tasks have seen."""
    return WordTokenizer(path, marks_as_text)
