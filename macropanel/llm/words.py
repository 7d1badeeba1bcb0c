"""Split a batch of texts into words on ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from macropanel.llm.arrays import to_binary_array, to_utf8_buffers

_SPACE = ord(" ")


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, concatenated in `data` with one space after each.

    Word `i` starts at `bounds[i]`, and text `t` spans words `offsets[t]` to `offsets[t + 1]`.
    """

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, offsets = to_utf8_buffers(texts)
        data = np.insert(data, offsets[1:], _SPACE)
        data[(data >= ord("\t")) & (data <= ord("\r"))] = _SPACE
        in_word = data != _SPACE
        is_terminator = np.zeros_like(in_word)
        is_terminator[1:] = in_word[:-1] & ~in_word[1:]
        text_offsets = np.flatnonzero(is_terminator).searchsorted(
            offsets + np.arange(len(offsets))
        )
        data = data[in_word | is_terminator]
        return cls(data, np.append(0, np.flatnonzero(data == _SPACE) + 1), text_offsets)

    def coded(self) -> tuple[pa.Array, np.ndarray]:
        """Return a dictionary of distinct words (bytes, with trailing space) and their indices."""
        encoded = to_binary_array(self.data, self.bounds).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()
