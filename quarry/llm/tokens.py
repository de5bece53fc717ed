"""Token ids of many texts at once, with a public tokenizer file and the tokenizers library."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20       # of text held as words at once
MAX_WORDS = 500_000         # kept with their ids; then the memory starts anew
# Letters that lower-casing and Unicode composition leave single and that form one word.
# ASCII punctuation; an apostrophe may belong to a word.
MARKS = string.punctuation.replace("'", "")
PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")


def tokenizer_file(name: str) -> str:
    """Path of the tokenizer file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts word by word and remembers each word's ids.

    For tokenizers that drop white space and never join text across it, so that a text's ids
    are those of its words in a row.  ``fold_case`` says that the tokenizer also lower-cases
    and splits letters from marks; plain words then skip the costly normalising.
    """

    def __init__(self, path: str, fold_case: bool = True):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.fold_case = fold_case
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.plain: dict[str, tuple[int, ...]] = {}
        self.starts, self.lengths, self.n_words = np.zeros(1024, np.int64), np.zeros(1024, np.int64), 0
        self.ids, self.n_ids = np.zeros(4096, np.uint32), 0

    def plain_ids(self, part: str) -> tuple[int, ...]:
        """Ids of letters in lower case, or of punctuation marks in a row."""
        text = part if part.isascii() else self.to_bytes(part)[0][0]
        # Python's memory collection passes over tuples of numbers, but not over lists.
        found = self.plain[part] = tuple([token.id for token in self.model.tokenize(text)])
        return found

    def ids_of(self, word: str) -> tuple[int, ...]:
        letters = word.rstrip(MARKS)
        mark = word[len(letters):]
        # Of the letters outside ASCII only some are plain.
        if not (self.fold_case and letters.isalpha() and (letters.isascii() or PLAIN.fullmatch(letters))):
            return tuple(self.tokenizer.encode(word, add_special_tokens=False).ids)
        letters = letters.lower()
        ids = self.plain.get(letters) or self.plain_ids(letters)
        return ids + (self.plain.get(mark) or self.plain_ids(mark)) if mark else ids

    def learn(self, words: list[str]) -> None:
        """Remember the ids of new ``words``."""
        found = [self.ids_of(word) for word in words]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ends = self.n_ids + np.cumsum(lengths)
        total = int(ends[-1])
        if self.n_words + len(words) > len(self.starts):
            more = np.zeros(self.n_words + len(words), np.int64)
            self.starts, self.lengths = np.concatenate([self.starts, more]), np.concatenate([self.lengths, more])
        if total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(total, np.uint32)])
        new = slice(self.n_words, self.n_words + len(words))
        self.starts[new], self.lengths[new] = ends - lengths, lengths
        self.ids[self.n_ids:total] = np.fromiter(chain.from_iterable(found), np.uint32, total - self.n_ids)
        self.number.update(zip(words, range(self.n_words, new.stop)))
        self.n_words, self.n_ids = new.stop, total

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has; a null text has none."""
        if self.n_words > MAX_WORDS:
            self.forget()
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        per_text = np.diff(words.offsets.to_numpy())
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if new := [word for word in distinct if word not in self.number]:
            self.learn(new)
        numbers = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))
        which = numbers[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.int64)
        lengths = self.lengths[which]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(self.starts[which] - ends[:-1], lengths)
        places += np.arange(ends[-1])
        ids = self.ids[places]
        bounds = np.concatenate([[0], np.cumsum(per_text)])
        return ids, np.diff(ends[bounds])


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of this worker process for the file at ``path``."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def cut(text: str, limit: int = SLICE_BYTES) -> Iterator[str]:
    """``text`` in pieces of about ``limit`` characters that end at white space."""
    at = 0
    while len(text) - at > limit:
        space = re.compile(r"\s").search(text, at + limit)
        if not space:
            break
        yield text[at:space.end()]
        at = space.end()
    yield text[at:]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """``texts`` in parts of about ``limit`` bytes or one text, each with the number of its first row."""
    sizes = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))])
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + limit, "right")) - 1)
        yield start, texts.slice(start, end - start)
        start = end


def encode_batch(path: str, texts: pa.Array, last: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, ids) for each text, ``last`` appended to its ids, a few megabytes of text at a time."""
    coder = encoder(path)
    for row, part in text_slices(texts):
        if len(part) == 1 and (pc.binary_length(part)[0].as_py() or 0) > SLICE_BYTES:
            ids = [coder.encode(pa.array([piece]))[0] for piece in cut(part[0].as_py())]
            yield row, np.concatenate([*ids, [last]]).astype(np.uint32)
            continue
        ids, lengths = coder.encode(part)
        at = 0
        for i, length in enumerate(lengths.tolist()):
            own = np.empty(length + 1, np.uint32)
            own[:length], own[length] = ids[at:at + length], last
            at += length
            yield row + i, own
