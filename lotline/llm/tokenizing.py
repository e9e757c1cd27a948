"""Encode full texts as token ids, using a vocabulary file in the ``tokenizers`` library format."""

import hashlib
import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from lotline.llm.batches import to_binary_array, get_bytes_and_offsets, sizes_to_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Larger slices contain more repeated words, so they benefit more from deduplication.
SLICE_BYTES = 14 * 2**20

# Pre-tokenization pattern that byte-level BPE applies before merging.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

_SPACE_BYTE = 0x20
_LONG_WORD_BYTES = 256


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition. It is serialized with the tasks, so only the driver needs the file."""

    name: str
    definition: str

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer file, defaulting to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        file = (
            Path(path)
            if path
            else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE)
        )
        return cls(file.stem, file.read_text(encoding="utf-8"))

    @property
    def version(self) -> str:
        """The vocabulary name plus a content hash of its definition."""
        return (
            f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )

    @property
    def largest_id(self) -> int:
        """The maximum token id in the vocabulary."""
        return max(Tokenizer.from_str(self.definition).get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, without adding special tokens. Null is treated as empty."""
        return _create_encoder(self.definition).encode(texts.fill_null(""))


class _Encoder:
    """Generic encoder that supports any tokenizer by encoding one text at a time."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = self._one_by_one(texts)
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _one_by_one(self, texts: pa.Array) -> pa.ListArray:
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings],
            pa.list_(pa.uint32()),
        )


class _ByteLevelEncoder(_Encoder):
    """Produces the same ids several times faster for plain byte-level BPE by encoding each distinct word once.

    A space followed by a non-whitespace character always starts a new token. Texts can therefore be split before
    these spaces, and the distinct pieces concatenated and encoded in a single call.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self.added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        # Byte-level vocabularies map printable bytes to themselves and all others to code points starting at 256.
        printable = [
            byte
            for byte in range(256)
            if chr(byte).isprintable() and byte != _SPACE_BYTE
        ]
        to_byte = {
            256 + index: byte
            for index, byte in enumerate(sorted(set(range(256)) - set(printable)))
        }
        ranks = {
            token.translate(to_byte).encode("latin-1"): rank
            for token, rank in self.tokenizer.get_vocab().items()
            if token not in self.added
        }
        self.merger = tiktoken.Encoding(
            "words",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        self.token_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self.opens_word = np.arange(256) > _SPACE_BYTE
        self.opens_word[list(UNICODE_SPACE_LEAD_BYTES)] = False

    @staticmethod
    def fits(config: dict) -> bool:
        """Return whether the config is byte-level BPE with no extra processing and with token ids in merge order."""
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ):
            return False
        unsupported = [config["normalizer"], pre_tokenizer["add_prefix_space"]]
        unsupported += [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ]
        unsupported += [
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        ]
        merge_ids = [
            model["vocab"].get("".join(pair).replace(" ", ""), -1)
            for pair in model["merges"]
        ]
        return not any(unsupported) and merge_ids == sorted(set(merge_ids))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = self._cut(texts)
        ids = self._encode_distinct(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        data, offsets = get_bytes_and_offsets(texts)
        space_indices = np.flatnonzero(data[:-1] == _SPACE_BYTE)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_indices] = self.opens_word[data[1:][space_indices]]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return to_binary_array(data, bounds).view(
            pa.string()
        ).dictionary_encode(), np.searchsorted(bounds, offsets)

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_fast_path = (
            (data[starts] == _SPACE_BYTE)
            & self.opens_word[data[starts + (lengths > 1)]]
            & (lengths <= _LONG_WORD_BYTES)
        )
        for token in self.added:
            is_fast_path &= ~pc.match_substring(words, token).to_numpy(
                zero_copy_only=False
            )

        concatenated, offsets = get_bytes_and_offsets(words.filter(is_fast_path))
        ids = self.merger.encode_to_numpy(
            concatenated.tobytes().decode(), disallowed_special=()
        )
        encoded = pa.ListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), offsets), ids
        )
        indices = (
            np.where(
                is_fast_path,
                np.cumsum(is_fast_path),
                len(encoded) + np.cumsum(~is_fast_path),
            )
            - 1
        )
        return pa.concat_arrays(
            [encoded, self._one_by_one(words.filter(~is_fast_path))]
        ).take(indices)


@lru_cache(maxsize=2)
def _create_encoder(definition: str) -> _Encoder:
    return (
        _ByteLevelEncoder(definition)
        if _ByteLevelEncoder.fits(json.loads(definition))
        else _Encoder(definition)
    )
