"""Encode texts as token ids using a public tokenizer file."""

import hashlib
import json
import os
import string
import sys
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property
from importlib.metadata import version
from itertools import accumulate, compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from draftwatch.llm.tasks import lengths_to_offsets

ID_BYTES = 4
WORD_IDS_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.large_binary()})
# Size limit of each Python worker's word-to-ids cache. An entry takes about 45 bytes.
REMEMBERED_BYTES = 32 << 20
WORDS_PER_CALL = 64
# Trailing punctuation that is split off, so a word has the same cache key with or without it.
BOUNDARY_PUNCTUATION = ",."

# Tokenizer pipeline steps that never operate across word boundaries.
WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
WORDWISE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


@dataclass
class Tokenizer:
    """A broadcastable tokenizer backed by the contents of a tokenizer file.

    It adds no BOS or EOS tokens and neither truncates nor pads. Special token strings in the input
    follow the default behaviour of the underlying library.
    """

    library: str
    content: bytes

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> "Tokenizer":
        """Read a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file.

        A relative name is resolved against ``folder``, which defaults to ``$TOKENIZER_DIR``.
        Executors do not need access to the file.
        """
        path = Path(name)
        if not path.is_absolute():
            path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        libraries = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in libraries:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer file")
        return cls(libraries[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """SHA-256 fingerprint of the file contents and the library name and version."""
        library_version = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Texts must be non-null."""
        return self._encoder.encode(texts)

    @cached_property
    def _encoder(self) -> "_TextEncoder | _WordEncoder":
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return _TextEncoder(processor.encode)

        model = tokenizers.Tokenizer.from_buffer(self.content)
        model.no_truncation()
        model.no_padding()
        model.post_processor = None
        if _supports_wordwise_encoding(json.loads(self.content)):
            return _WordEncoder(model)
        return _TextEncoder(lambda text: model.encode(text).ids)

    def __reduce__(self) -> tuple:
        return type(self), (self.library, self.content)


class _TextEncoder:
    """Encodes each full text with a single tokenizer call."""

    def __init__(self, encode_fn: Callable[[str], list[int]]):
        self._ids_of = encode_fn

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(self._ids_of(text), np.uint32) for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), lengths_to_offsets(
            np.array([len(ids) for ids in encoded])
        )


class _WordEncoder:
    """Encodes and caches distinct words, giving the same ids as full-text encoding much faster."""

    def __init__(self, model: tokenizers.Tokenizer):
        self._model = model
        self._known = WORD_IDS_SCHEMA.empty_table()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = _split_at_word_boundaries(texts)
        dict_array = words.dictionary_encode()
        ids_per_word = self._ids_of(dict_array.dictionary).take(dict_array.indices)
        token_offsets = (
            lengths_to_offsets(pc.binary_length(ids_per_word).to_numpy())[text_offsets]
            // ID_BYTES
        )
        return (
            np.frombuffer(ids_per_word.buffers()[2], np.uint32, token_offsets[-1]),
            token_offsets,
        )

    def _ids_of(self, distinct_words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        positions = pc.index_in(self._known["word"], distinct_words)
        hit_indices = positions.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(positions.is_valid())
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        new_ids = self._encode_new(new_words.to_numpy(zero_copy_only=False).tolist())
        new_entries = pa.table([new_words, new_ids], schema=WORD_IDS_SCHEMA)
        # No eviction: the words seen first tend to be the most frequent ones.
        if self._known.nbytes + new_entries.nbytes <= REMEMBERED_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])
        ids = pa.concat_arrays([*cached_ids.chunks, *new_entries["ids"].chunks])
        return ids.take(np.concatenate([hit_indices, miss_indices]).argsort())

    def _encode_new(self, words: list[str]) -> list[bytes]:
        """Encode uncached words, concatenating those that the tokenizer will split again.

        Batching helps because the overhead of a call is comparable to encoding one word.
        """
        can_join = [
            word[0] in string.whitespace and not word[-1].isspace() for word in words
        ]
        joinable = list(compress(words, can_join))
        joined_ids = []
        for start in range(0, len(joinable), WORDS_PER_CALL):
            batch = joinable[start : start + WORDS_PER_CALL]
            encoding = self._model.encode("".join(batch))
            ids, spans = _serialize_ids(encoding), encoding.offsets
            ends = [
                ID_BYTES * bisect_left(spans, (end,))
                for end in accumulate(map(len, batch))
            ]
            joined_ids += [ids[low:high] for low, high in pairwise([0, *ends])]
        joined_iter = iter(joined_ids)
        pairs = zip(words, can_join, strict=True)
        return [
            next(joined_iter) if is_joined else _serialize_ids(self._model.encode(word))
            for word, is_joined in pairs
        ]


def _serialize_ids(encoding: tokenizers.Encoding) -> bytes:
    return np.array(encoding.ids, np.uint32).tobytes()


def _split_at_word_boundaries(
    texts: pa.StringArray,
) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split texts into words and return them with the offset of each text in the word array.

    Splits where ASCII whitespace follows non-whitespace, or a comma or period follows an ASCII
    letter. Each word keeps its leading whitespace.
    """
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    data = pa.concat_arrays([texts]).buffers()[2]
    content = np.frombuffer(data, np.uint8, text_offsets[-1])
    candidates = 2 + np.flatnonzero(content[2:] <= ord(max(BOUNDARY_PUNCTUATION)))
    prev_bytes = content[candidates - 1]
    is_boundary = np.zeros(len(content) + 1, bool)
    after_space = _build_trailing_space_table()[content[candidates - 2], prev_bytes]
    is_boundary[candidates] = (
        _build_word_boundary_table()[prev_bytes, content[candidates]] & ~after_space
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data
    )
    return words, np.searchsorted(word_offsets, text_offsets)


@cache
def _build_word_boundary_table() -> np.ndarray:
    """Build a lookup of byte pairs at a word boundary, assuming the first is not whitespace."""
    table = np.zeros((256, 256), bool)
    table[:, list(string.whitespace.encode())] = True
    table[
        np.ix_(list(string.ascii_letters.encode()), list(BOUNDARY_PUNCTUATION.encode()))
    ] = True
    return table


@cache
def _build_trailing_space_table() -> np.ndarray:
    """Build a lookup of final byte pairs that may indicate trailing whitespace in UTF-8 text."""
    table = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(sys.maxunicode + 1))):
        *prefix, last_byte = space.encode()
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table


def _supports_wordwise_encoding(config: dict) -> bool:
    """Check whether word-by-word encoding is known to give the same ids as full-text encoding."""

    def get_steps(section: str, key: str) -> list[dict]:
        step = config.get(section)
        return step.get(key, [step]) if step else []

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(spec.items() <= step.items() for spec in specs)

    normalizers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        bool(pre_tokenizers)
        and matches_any(pre_tokenizers[0], WORDWISE_PRE_TOKENIZERS)
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(matches_any(step, WORDWISE_NORMALIZERS) for step in normalizers)
        and not config["model"].get("dropout")
        and not any(
            token["rstrip"]
            or set(token["content"]) & set(string.whitespace + BOUNDARY_PUNCTUATION)
            for token in config.get("added_tokens", [])
        )
    )
