"""Tokenization with a per-word cache, producing exactly the same ids as the `tokenizers` library.

A tokenizer pre-tokenizes text into words before applying merges. If its definition guarantees a
split before a space, texts are split there and the words are looked up in a cache. Token ids are
serialized as consecutive little-endian unsigned 32-bit integers.
"""

import codecs
import json
import os
import re
import string
import struct
from functools import cache, cached_property, lru_cache
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

ID_BYTES = 4
_pack_id = struct.Struct("<I").pack

# About 45 MB per worker. Common words are cached early, so a full cache evicts nothing. It is only
# cleared after enough misses to suggest that the input distribution has changed.
CACHED_WORDS = 300_000
_MISSES_PER_REFILL = 16 * CACHED_WORDS
_LONGEST_CACHED_WORD = 32

# Matches up to the next space or newline that follows a non-whitespace character.
_SPACED_WORD = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")

# Latin-1 letters, whose category, composition and lowercasing are stable across Unicode versions.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"

# Normalizer and pre-tokenizer steps of the two tokenizer types with known word boundaries.
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("name the tokenizers' folder, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition. Its size is bounded by the vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def serialize_token_ids(*ids: int) -> bytes:
    """Serialize token ids as little-endian uint32 values."""
    return b"".join(map(_pack_id, ids))


class CachingEncoder(dict[str, bytes]):
    """A tokenizer with a per-word cache. It does not add special tokens, truncate or pad."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(definition)
        self.is_byte_level = _has_steps(config, _BYTE_LEVEL_STEPS)
        self.is_word_level = _has_steps(config, _WORD_LEVEL_STEPS)
        reserved = "".join(token["content"] for token in config["added_tokens"])
        punctuation = re.escape("".join(set(string.punctuation) - set(reserved)))
        self._plain_word = re.compile(
            rf"(\n?)( ?[{_LETTERS}]+)([{punctuation}]*)"
        ).fullmatch
        self._merge = self.tokenizer.model.tokenize
        self._misses = count()

    def encode(self, text: str) -> bytes:
        """Encode a text as serialized token ids."""
        if not (self.is_byte_level or self.is_word_level):
            return self._encode_anew(text)
        return b"".join(map(self.__getitem__, _SPACED_WORD.findall(text)))

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """Encode each text. If the tokenizer drops whitespace, deduplicate words in Arrow first."""
        if not self.is_word_level:
            return list(map(self.encode, texts.to_pylist()))
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self.__getitem__, distinct)), pa.binary()).take(
            words.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(split.offsets, ids), b""
        ).to_pylist()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, including special tokens."""
        if not self.is_byte_level:
            texts = self.tokenizer.decode_batch(
                ids.to_pylist(), skip_special_tokens=False
            )
            return pa.array(texts, pa.string())
        # Clamp out-of-vocabulary ids to the empty sentinel entry after the last token.
        clamped_ids = pc.min_element_wise(ids.flatten(), len(self.token_bytes) - 1)
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        tokens = pa.ListArray.from_arrays(offsets, self.token_bytes.take(clamped_ids))
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    @cached_property
    def token_bytes(self) -> pa.Array:
        """Lookup table from token id to raw bytes for a byte-level tokenizer."""
        char_to_byte = {
            character: byte for byte, character in enumerate(_byte_level_alphabet())
        }
        vocabulary = self.tokenizer.get_vocab()
        tokens = [b""] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            in_alphabet = char_to_byte.keys() >= set(token)
            tokens[token_id] = (
                bytes(map(char_to_byte.get, token)) if in_alphabet else token.encode()
            )
        return pa.array(tokens, pa.binary())

    def __missing__(self, word: str) -> bytes:
        # Most words are letters with an optional leading newline and trailing punctuation. Both
        # tokenizer types split these apart, so the letters can go straight to the model (5x faster).
        if not (match := self._plain_word(word)):
            ids = self._encode_anew(word)
        elif match[2] != word:
            ids = self[match[1]] + self[match[2]] + self[match[3]]
        else:
            word_bytes = (
                word.lstrip().lower() if self.is_word_level else word
            ).encode()
            byte_level_word, _ = codecs.charmap_decode(
                word_bytes, "strict", _byte_level_alphabet()
            )
            ids = b"".join(
                [_pack_id(token.id) for token in self._merge(byte_level_word)]
            )
        if next(self._misses) % _MISSES_PER_REFILL == 0:
            self.clear()
        if len(self) < CACHED_WORDS and len(word) <= _LONGEST_CACHED_WORD:
            self[word] = ids
        return ids

    def _encode_anew(self, text: str) -> bytes:
        return serialize_token_ids(
            *self.tokenizer.encode(text, add_special_tokens=False).ids
        )


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> CachingEncoder:
    """Return this worker's encoder, whose cache is reused across tasks."""
    return CachingEncoder(definition)


@cache
def _byte_level_alphabet() -> str:
    """Return each byte's character: itself if visible, else the next code point from U+0100."""
    alphabet = set(ByteLevel.alphabet())
    code_points = count(256)
    return "".join(
        chr(byte if chr(byte) in alphabet else next(code_points)) for byte in range(256)
    )


def _has_steps(config: dict, expected: list[dict]) -> bool:
    """Check that a tokenizer has exactly these steps and no added token that breaks word caching."""
    steps = []
    for name, list_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        steps += config[name].get(list_key, [config[name]]) if config[name] else []
    added_tokens_are_safe = all(
        re.fullmatch(r"[<\[]\S*[>\]]", token["content"])
        and not (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["normalized"]
        )
        for token in config["added_tokens"]
    )
    return (
        added_tokens_are_safe
        and len(steps) == len(expected)
        and all(
            step | required == step
            for step, required in zip(steps, expected, strict=True)
        )
    )
