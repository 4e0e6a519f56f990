"""Encode texts as token ids using a `tokenizers` file, encoding each distinct word in a block only once.

A plain byte-level BPE never merges across the space before a word, so words can be encoded independently. If its ids
follow merge order, `tiktoken` produces the same ids several times faster and is used for ordinary words. Any other
tokenizer falls back to encoding whole texts.
"""

import json
from functools import cached_property
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from rollmark.llm.blocks import sizes_to_offsets, to_utf8_buffer

ID_TYPE = np.dtype("<u4")
LONGEST_ORDINARY_WORD = 256

# The byte-level pre-tokenizer pattern, and the bytes that map to themselves in the vocabulary.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_VISIBLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
# Lookup table of the bytes that can start a whitespace character in UTF-8.
_MAY_LEAD_SPACE = np.isin(
    np.arange(256), list(b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3")
)


def _merge_ranks(tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Map each token's bytes to its id, or return None if merging by lowest id may not match the tokenizer's output.

    It matches for a plain byte-level BPE whose ids increase in merge order and whose tokens each encode to themselves.
    """
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_plain_bpe = (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        == ("BPE", "ByteLevel", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not (model["dropout"] or model["ignore_merges"])
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and all(token["special"] for token in config["added_tokens"])
    )
    if not is_plain_bpe:
        return None
    extra_codepoints = count(256)
    vocab = model["vocab"]
    merged = ["".join(pair) for pair in model["merges"]]
    byte_decoder = {
        chr(byte if byte in _VISIBLE_BYTES else next(extra_codepoints)): byte
        for byte in range(256)
    }
    in_merge_order = all(
        vocab[earlier] < vocab[later] for earlier, later in pairwise(merged)
    )
    all_reachable = all(len(tokenizer.model.tokenize(token)) == 1 for token in merged)
    if byte_decoder.keys() <= vocab.keys() and in_merge_order and all_reachable:
        return {
            bytes(map(byte_decoder.get, token)): vocab[token]
            for token in [*byte_decoder, *merged]
        }
    return None


def _split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class Encoder:
    """Encodes texts without adding special tokens. Special-token strings in the input are treated as ordinary text.

    The tokenizer file is read at construction time, so executors do not need a copy of it.
    """

    def __init__(self, tokenizer_file: str):
        self.settings = Path(tokenizer_file).read_text(encoding="utf-8")
        self.ranks = _merge_ranks(Tokenizer.from_str(self.settings))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids, packed as little-endian unsigned 32-bit integers."""
        if not self.ranks:
            return self._encode_whole(texts)
        data, offsets = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces[~_MAY_LEAD_SPACE[data[spaces + 1]]]] = is_boundary[
            offsets
        ] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _split_bytes(data, word_offsets).dictionary_encode()
        ids, starts = to_utf8_buffer(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return [
            ids[start:end].tobytes()
            for start, end in pairwise(starts[np.searchsorted(word_offsets, offsets)])
        ]

    def _encode_whole(self, texts: pa.Array) -> list[bytes]:
        texts = texts.cast(pa.large_string()).to_pylist()
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's ids. Ordinary space-prefixed words are encoded in one call, then split by byte length."""
        data, offsets = to_utf8_buffer(words)
        sizes = np.diff(offsets)
        padded = np.append(data, np.uint8(0))
        is_ordinary = (padded[offsets[:-1]] == ord(" ")) & ~_MAY_LEAD_SPACE[
            padded[offsets[:-1] + 1]
        ]
        is_ordinary &= (sizes > 1) & (sizes <= LONGEST_ORDINARY_WORD)

        joined, ends = to_utf8_buffer(words.filter(is_ordinary))
        ids = self._merger.encode_to_numpy(
            joined.tobytes().decode(), disallowed_special=()
        ).astype(ID_TYPE)
        ordinary = _split_bytes(
            ids,
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), ends)
            * ID_TYPE.itemsize,
        )
        fallback = pa.array(
            self._encode_whole(words.filter(~is_ordinary)), pa.large_binary()
        )
        indices = (
            np.where(
                is_ordinary,
                np.cumsum(is_ordinary),
                len(ordinary) + np.cumsum(~is_ordinary),
            )
            - 1
        )
        return pa.concat_arrays([ordinary, fallback]).take(indices)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.settings)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        # This placeholder is never emitted. Without it, the special-token search would stop at every character.
        unused = {"<|unused|>": max(self.ranks.values()) + 1}
        return tiktoken.Encoding(
            "merges",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=unused,
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.bincount(
            list(self.ranks.values()), list(map(len, self.ranks))
        ).astype(np.int64)
