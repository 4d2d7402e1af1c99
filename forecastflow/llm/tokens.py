"""Token ids of many texts at the speed of a dictionary lookup per word.

A byte-level tokenizer never joins text across a space that stands between two
visible characters, so the pieces between such spaces are encoded once and
looked up after that. The ids are those of encoding the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_PIECES = 1_000_000        # remembered pieces; beyond this the memory starts afresh
BATCH_BYTES = 4_000_000       # text handled at a time
ODD = 0                       # the place of pieces that touch other white space


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names; the byte-level one if none is given."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True     # their strings in a text are ordinary text
        vocabulary = self.tokenizer.get_vocab()
        self.opens_piece = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens_piece[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids = np.zeros(0, dtype=np.uint32)
        self.starts = np.zeros(2, dtype=np.int64)

    def ids_of(self, text: str) -> np.ndarray:
        # The batch call leaves out the places of tokens in the text, which take almost half of the time.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces in one go; the space before each tells them apart."""
        plain = [p for p in pieces if p and not (p[0].isspace() or p[-1].isspace())]
        self.place.update(zip(set(pieces).difference(plain), repeat(ODD)))
        ids = self.ids_of("".join(f" {p}" for p in plain))
        self.place.update(zip(plain, range(len(self.starts) - 1, len(self.starts) - 1 + len(plain))))
        ends = np.append(np.flatnonzero(self.opens_piece[ids])[1:], len(ids)) if plain else np.zeros(0, dtype=np.int64)
        self.starts = np.append(self.starts, self.starts[-1] + ends)
        self.ids = np.append(self.ids, ids)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text."""
        if len(self.place) > MAX_PIECES:
            self.forget()
        split = pc.split_pattern(texts, " ")
        pieces = split.flatten().dictionary_encode()
        first = np.cumsum(np.append(0, pc.list_value_length(split).to_numpy()))
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False)
        find = lambda names: np.fromiter(map(self.place.get, names, repeat(-1)), dtype=np.int64, count=len(names))
        place = find(distinct)
        if (new := place < 0).any():
            self.learn(distinct[new].tolist())
            place[new] = find(distinct[new])
        at = place[pieces.indices.to_numpy()]
        odd = np.unique(np.searchsorted(first, np.flatnonzero(at == ODD), side="right") - 1)

        lengths = self.starts[at + 1] - self.starts[at]
        ends = np.cumsum(lengths)
        shift = (self.starts[at] - ends + lengths).astype(np.int32)
        ids = self.ids[np.repeat(shift, lengths) + np.arange(ends[-1] if len(ends) else 0, dtype=np.int32)]
        found = np.split(ids, ends[first[1:-1] - 1]) if len(texts) else []
        # The first piece has no space before it.
        for i, text in enumerate(pc.list_element(split, 0).to_pylist()):
            found[i] = np.concatenate([self.ids_of(text), found[i][lengths[first[i]]:]])
        for i in odd.tolist():
            found[i] = self.ids_of(texts[i].as_py())
        return found


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The tokenizer at ``path`` with what it remembers, kept by a Python worker from task to task."""
    return Encoder(path)


def token_ids(path: str, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
    """The ids of every text in turn, each followed by ``end_id``. A null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    batch = np.cumsum(pc.binary_length(texts).to_numpy()) // BATCH_BYTES
    starts = np.flatnonzero(np.diff(batch, prepend=-1))
    for start, end in zip(starts, np.append(starts[1:], len(texts))):
        for ids in encoder(path).encode(texts.slice(start, end - start)):
            yield np.append(ids, np.uint32(end_id))
