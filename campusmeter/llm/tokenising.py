"""Batch tokenisation with a word-level cache, so that each distinct word is encoded once."""

from __future__ import annotations

import json
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from campusmeter.llm.arrays import lengths_to_offsets, concat_ranges
from campusmeter.llm.texts import Texts, to_bytes_list, byte_class, factorize

# The word cache is cleared once it exceeds this many tokens, which keeps it below about 100 MB.
_REMEMBERED_TOKENS = 1 << 21
_WORDS_PER_CALL = 256

_SEPARATORS = byte_class(rb"[ \n]")
# UTF-8 lead bytes that never start a whitespace character. Non-ASCII whitespace starts with C2 or E1 to E3.
_VISIBLE = byte_class(rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]")


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level tokenizer never merges across the space or newline before a non-whitespace character,
    so texts are split there and token ids are cached per word. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_words = _is_plain_byte_level(config)
        if self._by_words:
            added_tokens = {
                token["id"]: token["content"].encode()
                for token in config["added_tokens"]
            }
            # An added token ends the preceding segment, which changes how the whitespace before it is split.
            reserved_bytes = {content[0] for content in added_tokens.values()}
            self._openers = bytes(
                _VISIBLE[byte] and byte not in reserved_bytes for byte in range(256)
            )
            id_to_token = {
                token_id: token for token, token_id in config["model"]["vocab"].items()
            } | added_tokens
            self._token_bytes = np.array(
                [len(id_to_token.get(i, "")) for i in range(max(id_to_token) + 1)]
            )
            self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the start offset of each text."""
        if not self._by_words:
            return self._encode_whole(texts)
        is_boundary = self._word_starts(texts)
        is_boundary[texts.offsets] = True
        words = Texts(texts.raw, np.flatnonzero(is_boundary))
        codes, vocabulary = factorize(words)
        indices = self._entries(vocabulary)
        starts = self._offsets[indices][codes]
        counts = (self._offsets[indices + 1] - self._offsets[indices])[codes]
        return (
            self._ids[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[np.searchsorted(words.offsets, texts.offsets)],
        )

    def _encode_whole(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        strings = [raw.decode() for raw in to_bytes_list(texts.arrow())]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _word_starts(self, texts: Texts) -> np.ndarray:
        """Return a mask over all byte offsets, including the end, marking where texts can be safely split or joined."""
        starts = np.zeros(len(texts.raw) + 1, bool)
        starts[:-2] = texts.matches(_SEPARATORS)[:-1] & texts.matches(self._openers)[1:]
        starts[texts.offsets - 1] = False
        return starts

    def _entries(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self._ids) > _REMEMBERED_TOKENS:
            self._forget()
        words = to_bytes_list(vocabulary)
        indices = np.fromiter(
            map(self._known.get, words, repeat(-1)), np.int64, len(words)
        )
        missing = indices < 0
        indices[missing] = len(self._known) + np.arange(missing.sum())
        self._known.update(
            zip(compress(words, missing.tolist()), indices[missing].tolist())
        )

        # Call overhead is as high as encoding a word, so concatenate the new words and split the ids by byte offset.
        new_words = Texts.of(vocabulary.filter(missing))
        join_previous = self._word_starts(new_words)[new_words.offsets]
        join_previous[::_WORDS_PER_CALL] = False
        ids, _ = self._encode_whole(
            Texts(new_words.raw, new_words.offsets[~join_previous])
        )
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), new_words.offsets[1:]
        )
        self._ids, self._offsets = np.append(self._ids, ids), np.append(
            self._offsets, len(self._ids) + ends
        )
        return indices


def _is_plain_byte_level(config: dict) -> bool:
    """Check for plain byte-level BPE with the default split regex, whose tokens concatenate back to the input."""
    splitter = config.get("pre_tokenizer") or {}
    model = config["model"]
    if (
        splitter.get("type") != "ByteLevel"
        or not splitter.get("use_regex", True)
        or model.get("type") != "BPE"
    ):
        return False
    unsupported = [
        splitter["add_prefix_space"],
        config.get("normalizer"),
        set(ByteLevel.alphabet()) - set(model["vocab"]),
    ]
    unsupported += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        tok["lstrip"] or tok["rstrip"] or {*" \n"} & {*tok["content"]}
        for tok in config["added_tokens"]
    ]
    return not any(unsupported)
