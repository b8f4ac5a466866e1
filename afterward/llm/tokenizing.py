"""Tokenization of full texts with a ``tokenizers`` vocabulary, caching each distinct word's token ids per worker."""

import codecs
import os
import re
import string
from array import array
from collections.abc import Callable
from functools import partial
from itertools import batched, compress, islice
from operator import eq
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit

from afterward.llm.tasks import (
    to_binary_array,
    to_python_list,
    configure_arrow_batch_size,
)

CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 64
WORDS_PER_CALL = 10_000
WORDS_PER_RUN = 32

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Lead bytes of the combining marks that can compose with an ASCII letter, some only with its upper or lower case.
_COMBINING_MARK_LEAD_BYTES = (b"\xcc", b"\xcd")
_NORMALIZATION_TABLE = bytes(range(256)).lower().replace(b"\n", b" ")
# Latin, Greek and Cyrillic letters, which never combine with each other.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
_PROBE_TEXT = "One, two.\nIt's 3.14 of the  U.S.A.!\n\n New York: a.b;c    é?\r\n\tIn the end... (www.x-y.com/a_1) "


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


def distribute_tokenizer(
    spark: SparkSession, path: str
) -> Callable[[], "CachingTokenizer"]:
    """Broadcast the tokenizer definition and return a getter for the worker-local tokenizer.

    Only the driver needs access to the file.
    """
    configure_arrow_batch_size(spark)
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_worker_tokenizer() -> CachingTokenizer:
        # Workers reuse broadcast values across tasks, so the word cache is reused too.
        state = broadcast_state.value
        if "tokenizer" not in state:
            state["tokenizer"] = CachingTokenizer(state["definition"])
        return state["tokenizer"]

    return get_worker_tokenizer


class _RunEncoder(NamedTuple):
    """Encoder for runs of concatenated words.

    A word's width is the sum of its token widths, or 0 if the word must be encoded individually.
    """

    encode: Callable[[list[bytes]], list[bytes]]
    token_widths: np.ndarray
    word_width: Callable[[bytes], int]


class CachingTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Word-splitting tokenizers always start a token at the space before a word and at the punctuation after it, so
    texts are split there and each piece is looked up in a cache. If splitting changes the ids of a probe text, texts
    are encoded whole. If the tokenizer ignores case and treats newlines as spaces, texts are normalized so that
    variants of a word share one cache entry.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._known: dict[bytes, bytes] = {}

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        non_word_bytes = (
            bytes(range(0x21))
            + _UNICODE_SPACE_LEAD_BYTES
            + b"".join(token.encode()[:1] for token in added_tokens)
        )
        self._opens_word = _build_byte_lookup_table(
            bytes(range(256)).translate(None, non_word_bytes)
        )
        self._space = _build_byte_lookup_table(b" \n")
        self._punctuation = _build_byte_lookup_table(
            string.punctuation.encode().translate(None, "".join(added_tokens).encode())
        )
        self._alphanumeric = bytes(bytes([value]).isalnum() for value in range(256))

        probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT]).encode()
        self._by_word = True
        self._folds = False
        self._runs = None
        self._by_word = (
            self.encode([probe], 0)[0][:-1].tobytes()
            == _encode_packed_ids(self._tokenizer, [probe])[0]
        )
        if self._by_word:
            self._runs = _build_byte_run_encoder(
                self._tokenizer
            ) or _build_word_end_run_encoder(self._tokenizer)

        case_probe = (_PROBE_TEXT + string.ascii_uppercase).encode()
        self._folds = (
            len(
                set(
                    _encode_packed_ids(
                        self._tokenizer,
                        [case_probe, case_probe.translate(_NORMALIZATION_TABLE)],
                    )
                )
            )
            == 1
        )
        self._bars_folding = [
            *_COMBINING_MARK_LEAD_BYTES,
            *(token.encode().translate(_NORMALIZATION_TABLE) for token in added_tokens),
        ]

    def encode(self, texts: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, appending ``end_id`` to each. Return the concatenated ids and their boundary offsets."""
        data = b"".join(map(self._folded, texts) if self._folds else texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        word_offsets = self._cuts(data, text_offsets)
        words = pc.dictionary_encode(to_binary_array(data, word_offsets))
        packed_ids = pa.array(
            self._look_up(to_python_list(words.dictionary)), pa.large_binary()
        ).take(words.indices)
        word_token_offsets = np.concatenate(
            ([0], np.cumsum(pc.binary_length(packed_ids).to_numpy()) // 4)
        )
        token_ids = np.frombuffer(
            packed_ids.buffers()[2], np.uint32, word_token_offsets[-1]
        )
        offsets = word_token_offsets[np.searchsorted(word_offsets, text_offsets)]
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _folded(self, text: bytes) -> bytes:
        normalized = text.translate(_NORMALIZATION_TABLE)
        # Check the first byte before the full sequence, since a single-byte search is much faster.
        return (
            text
            if any(
                seq[0] in normalized and seq in normalized for seq in self._bars_folding
            )
            else normalized
        )

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        def build_mask(lookup_table: bytes) -> np.ndarray:
            return np.frombuffer(data.translate(lookup_table), bool)

        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word and data:
            is_boundary[:-2] = (
                build_mask(self._space)[:-1] & build_mask(self._opens_word)[1:]
            )
            # Ignore the lookahead at a text's last byte, since the next byte belongs to another text.
            is_boundary[text_offsets[1:] - 1] = False
            is_boundary[1:-1] |= (
                build_mask(self._alphanumeric)[:-1] & build_mask(self._punctuation)[1:]
            )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > CACHED_WORDS:
            # Frequent words tend to be cached early, so evict the newer half.
            self._known = dict(islice(self._known.items(), CACHED_WORDS // 2))
        results = list(map(self._known.get, words))
        cache_misses = [
            index for index, token_ids in enumerate(results) if token_ids is None
        ]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            indices = cache_misses[start : start + WORDS_PER_CALL]
            for index, token_ids in zip(
                indices, self._encode_words([words[index] for index in indices])
            ):
                results[index] = token_ids
                if len(words[index]) <= MAX_CACHED_WORD_LENGTH:
                    self._known[words[index]] = token_ids
        return results

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each word.

        Space-prefixed words are encoded in runs, which halves their cost, and the ids are then split by word width.
        """
        if self._runs is None:
            return _encode_packed_ids(self._tokenizer, words)
        (encode, token_widths, word_width), is_space, is_word_start = (
            self._runs,
            self._space,
            self._opens_word,
        )
        widths = [
            len(word) > 1
            and is_space[word[0]]
            and is_word_start[word[1]]
            and word_width(word)
            for word in words
        ]
        packed_ids = b"".join(
            encode(
                [
                    b"".join(run)
                    for run in batched(compress(words, widths), WORDS_PER_RUN)
                ]
            )
        )
        token_ends = np.cumsum(
            np.append(0, token_widths[np.frombuffer(packed_ids, np.uint32)])
        )
        word_token_offsets = np.searchsorted(
            token_ends, np.cumsum([0, *filter(None, widths)])
        )
        run_ids = iter(
            to_python_list(to_binary_array(packed_ids, 4 * word_token_offsets))
        )
        fallback_ids = iter(
            _encode_packed_ids(
                self._tokenizer,
                [word for word, width in zip(words, widths) if not width],
            )
        )
        return [next(run_ids if width else fallback_ids) for width in widths]


def _encode_packed_ids(
    tokenizer: Tokenizer,
    texts: list[bytes],
    decode: Callable[[bytes], str] = bytes.decode,
) -> list[bytes]:
    encodings = tokenizer.encode_batch_fast(
        list(map(decode, texts)), add_special_tokens=False
    )
    return [array("I", encoding.ids).tobytes() for encoding in encodings]


def _build_byte_run_encoder(tokenizer: Tokenizer) -> _RunEncoder | None:
    """Return an encoder that splits runs by token byte length, or None unless the tokenizer is lossless byte-level."""
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder()
    is_byte_level = isinstance(
        tokenizer.pre_tokenizer, ByteLevel
    ) and vocabulary.keys() >= set(ByteLevel.alphabet())
    if (
        not is_byte_level
        or tokenizer.normalizer is not None
        or any(token.lstrip or token.rstrip for token in added_tokens.values())
    ):
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    lengths[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    covered_bytes = lengths[
        tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    ].sum()
    return (
        _RunEncoder(partial(_encode_packed_ids, tokenizer), lengths, len)
        if covered_bytes == len(_PROBE_TEXT.encode())
        else None
    )


def _build_word_end_run_encoder(tokenizer: Tokenizer) -> _RunEncoder | None:
    """Return an encoder that splits runs at end-of-word tokens, or None unless every byte has such a token.

    Runs are passed directly to the tokenizer's model, so they only contain words made of letters that the tokenizer
    neither normalizes nor splits on.
    """
    vocabulary = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    alphabet = sorted(ByteLevel.alphabet())
    if not suffix or any(symbol + suffix not in vocabulary for symbol in alphabet):
        return None
    is_word_end = np.zeros(max(vocabulary.values()) + 1, np.int64)
    is_word_end[list(vocabulary.values())] = [
        token.endswith(suffix) for token in vocabulary
    ]

    # Printable bytes map to themselves. The rest map, in order, to the code points above 255.
    substitutes = (symbol for symbol in alphabet if ord(symbol) > 255)
    charmap = "".join(
        symbol if symbol in alphabet else next(substitutes)
        for symbol in map(chr, range(256))
    )
    raw_tokenizer = Tokenizer(tokenizer.model)
    raw_tokenizer.pre_tokenizer = CharDelimiterSplit(charmap[ord(" ")])
    encode = partial(
        _encode_packed_ids,
        raw_tokenizer,
        decode=lambda run: codecs.charmap_decode(run, "strict", charmap)[0],
    )

    probes = [f" {letter}a{letter}".encode() for letter in _LETTERS]
    safe_letters = "".join(
        compress(
            _LETTERS, map(eq, encode(probes), _encode_packed_ids(tokenizer, probes))
        )
    )
    if not safe_letters:
        return None
    safe_word_pattern = re.compile(f" [{safe_letters}]+")
    return _RunEncoder(
        encode,
        is_word_end,
        lambda word: safe_word_pattern.fullmatch(word.decode()) is not None,
    )


def _build_byte_lookup_table(byte_values: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps ``byte_values`` to 1 and all other bytes to 0."""
    return bytes(value in byte_values for value in range(256))
