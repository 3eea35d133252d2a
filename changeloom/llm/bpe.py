"""Byte-level BPE encoding using a ``tokenizers`` JSON file."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from changeloom.llm.batches import (
    list_array,
    lengths_to_offsets,
    to_ragged,
    raw,
    split_before_spaces,
)

# The byte-level BPE pre-tokenization pattern. Whitespace is consumed 64 characters at a time, which gives the same
# matches and keeps a very long run from overflowing the regex engine's stack.
_PRETOKENIZE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{64}(?=\s\s))*\s+(?!\S)|\s+"""

# The pattern never joins a space to the preceding character unless that is also whitespace.
_MAY_END_WORD = ~np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
_PLAIN_WORD = r"^ [^\s\v\x85\pZ]+$"


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Read the ordinary and special tokens from a byte-level BPE file. Its ids must follow the merge order."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or config["normalizer"]
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    # The file stores visible Latin-1 bytes as is and maps the rest to code points starting at 256.
    escaped_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    byte_map = {256 + index: byte for index, byte in enumerate(escaped_bytes)}
    special = {token["content"]: token["id"] for token in config["added_tokens"]}
    tokens = config["model"]["vocab"].items()
    return {
        text.translate(byte_map).encode("latin-1"): id_
        for text, id_ in tokens
        if text not in special
    }, special


class BytePairEncoder:
    """Produces the same ids as ``tokenizers`` with ``add_special_tokens=False``, at a fraction of the cost.

    Each distinct word in a batch is encoded only once, by ``tiktoken``. A ``special`` token that appears literally
    in a text is encoded as that token's id.
    """

    def __init__(self, ordinary: dict[bytes, int], special: dict[str, int]):
        self._special = set(special)
        self._encoding = tiktoken.Encoding(
            "corpus",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ordinary,
            special_tokens=special,
        )
        self._lengths = np.zeros(self._encoding.n_vocab, np.int32)
        self._lengths[list(ordinary.values())] = list(map(len, ordinary))

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Plain words are encoded as one string, then split by byte length."""
        words = words.cast(pa.string())
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        for token in self._special:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token))
        data, offsets = raw(words.filter(is_plain))
        ids = np.array(
            self._encoding.encode_ordinary(data.tobytes().decode()), np.int32
        )
        plain_ids = list_array(
            ids, np.searchsorted(lengths_to_offsets(self._lengths[ids]), offsets)
        )
        other_words = words.filter(pc.invert(is_plain)).to_pylist()
        other_ids = pa.array(
            [
                self._encoding.encode(word, allowed_special=self._special)
                for word in other_words
            ],
            plain_ids.type,
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(indices)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids as a ragged array."""
        words = split_before_spaces(texts, _MAY_END_WORD)
        ids, word_offsets = to_ragged(
            self.encode_words(words.distinct).take(words.index)
        )
        return ids, word_offsets[words.offsets]
