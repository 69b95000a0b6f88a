"""Tokenization with the `tokenizers` library, cached so that each distinct word is encoded once per task."""

from __future__ import annotations

import json
import os
from array import array
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cinelake.llm import batches

MAX_CACHED_PIECES = 1_500_000
PIECES_PER_CALL = 256


class CachingTokenizer:
    """Caching wrapper that produces the same ids as encoding whole texts with add_special_tokens=False.

    A byte-level pre-tokenizer always splits before a space adjacent to a visible ASCII character,
    and between an ASCII letter and ASCII punctuation. The resulting pieces encode independently,
    so their ids can be cached. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _is_byte_level_compatible(json.loads(definition))
        self._known: dict[bytes, bytes] = {}
        token_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        self._token_bytes = np.array(
            [
                token_lengths.get(token_id, 0)
                for token_id in range(max(token_lengths) + 1)
            ]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Texts must not be null."""
        if self._can_cut:
            data, text_offsets = batches.unpack(texts)
            split_offsets = _safe_split_offsets(data, text_offsets)
            pieces = batches.pack(data, split_offsets).dictionary_encode()
            encoded = self._look_up(pieces.dictionary).take(pieces.indices)
            text_bounds = np.searchsorted(split_offsets, text_offsets)
        else:
            encoded = pa.array(self._ask(texts.to_pylist()), pa.binary())
            text_bounds = slice(None)
        ids, offsets = batches.unpack(encoded)
        return ids.view(np.uint32), offsets[text_bounds] // 4

    def _look_up(self, distinct_pieces: pa.Array) -> pa.Array:
        if len(self._known) > MAX_CACHED_PIECES:
            self._known.clear()
        pieces = distinct_pieces.to_numpy(zero_copy_only=False).tolist()
        self._learn([piece for piece in pieces if piece not in self._known])
        return pa.array(list(map(self._known.__getitem__, pieces)), pa.binary())

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode and cache `pieces`, concatenating those the pre-tokenizer will split again to reduce calls."""
        batchable_mask = [
            piece[0] == 0x20 and 0x20 < piece[-1] < 0x7F for piece in pieces
        ]
        standalone = [
            piece
            for piece, is_batchable in zip(pieces, batchable_mask)
            if not is_batchable
        ]
        batchable = list(compress(pieces, batchable_mask))
        concatenated = [
            b"".join(batchable[start : start + PIECES_PER_CALL])
            for start in range(0, len(batchable), PIECES_PER_CALL)
        ]
        encoded = self._ask([text.decode() for text in chain(standalone, concatenated)])
        ids = np.frombuffer(b"".join(encoded[len(standalone) :]), np.uint32)
        piece_offsets = batches.lengths_to_offsets(list(map(len, batchable)))
        offsets = np.searchsorted(
            batches.lengths_to_offsets(self._token_bytes[ids]), piece_offsets
        )
        self._known.update(zip(standalone, encoded))
        self._known.update(
            zip(batchable, batches.pack(ids, offsets).to_numpy(zero_copy_only=False))
        )

    def _ask(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


def _is_byte_level_compatible(definition: dict) -> bool:
    """Return whether `_safe_split_offsets` is valid for this tokenizer and each token character maps to one byte."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    model = definition["model"]
    is_plain_model = not any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    has_all_bytes = sum(len(token) == 1 for token in model["vocab"]) == 256

    def is_split_safe(token: dict) -> bool:
        data = np.frombuffer(token["content"].encode(), np.uint8)
        depends_on_context = (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
        )
        return (
            token["content"].isascii()
            and not depends_on_context
            and len(_safe_split_offsets(data, np.array([0, len(data)]))) == 2
        )

    return bool(
        is_byte_level
        and is_plain_model
        and has_all_bytes
        and not pre_tokenizer["add_prefix_space"]
        and definition["normalizer"] is None
        and all(map(is_split_safe, definition["added_tokens"]))
    )


def _safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each piece, followed by the end offset of the last piece."""
    is_visible = np.pad((data > 0x20) & (data < 0x7F), 1)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_punctuation = np.isin(np.arange(256), list(b".,;:!?"))[data]
    split_mask = np.append((data == 0x20) & (is_visible[:-2] | is_visible[2:]), True)
    split_mask[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    split_mask[text_offsets] = True
    return np.flatnonzero(split_mask)
