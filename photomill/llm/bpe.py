"""Byte-pair encoding and decoding of whole corpora, with a backtracking encoder.

A sequence of tokens is what the merges make of a text exactly if each two neighbours are what the
merges make of their own bytes, that is, if they are *compatible*. So the encoder never merges: it
takes the longest token that an Aho-Corasick automaton finds at each place, tries shorter ones
until one is compatible with the last, and steps back from a place where none is. A place that
failed is never entered again, which makes the time linear in the length of a word.
"""

import hashlib
import json
import re
import struct
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from photomill.llm import arrays
from photomill.llm.corpus import doc_id, sanitize_text

# Symbols are characters: 0 to 255 are bytes, and these plus 256 are bytes that end a word.
WORD_END = 256

# How byte-level tokenizers cut a text into words if their file names no pattern.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The one normalisation that is supported: composed characters, single spaces, lower case.
SUPPORTED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Without folding, a word always ends between a visible ASCII character and a space.
BYTE_LEVEL_BOUNDARY = re.compile(rb"(?<=[!-~])(?= )")

# Versions of Unicode agree on Latin letters and common punctuation, but not on all other scripts.
NON_LATIN_PATTERN = re.compile(r"[^\x00-\u036F\u2000-\u206F]")

# A task remembers at most this many words, and as many pairs of tokens.
MAX_CACHE_ENTRIES = 400_000

SLICE_BYTES = 1 << 20


def load_vocabulary(path: str) -> dict:
    """Read a byte-level BPE model, with or without word ends, from a ``tokenizer.json`` file.

    The result is plain data of the size of that file. Settings that would change the tokens and
    are not supported are refused; truncation, padding and post-processing are ignored.
    """
    settings = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_settings(settings)
    model = settings["model"]
    steps = _get_pre_tokenizers(settings)
    ids = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    special = {token["content"]: token["id"] for token in settings["added_tokens"]}
    to_bytes = _unicode_to_byte_map()
    symbols = {ids[chr(c)]: chr(byte) for c, byte in to_bytes.items()}
    if suffix:
        symbols |= {
            ids[chr(c) + suffix]: chr(byte + WORD_END) for c, byte in to_bytes.items()
        }
    merges = []
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        merges.append((ids[left], ids[right], ids[left + right]))
        symbols[ids[left + right]] = symbols[ids[left]] + symbols[ids[right]]
    if len({merged for _, _, merged in merges}) < len(merges):
        raise ValueError("tokens that several merges make are not supported")
    # Without a decoder, a text is the names of its tokens with spaces between them.
    separator = b"" if settings["decoder"] else b" "
    pieces = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for name, token in (ids | special).items():
        as_bytes = settings["decoder"] and name not in special
        piece = (
            name.translate(to_bytes).encode("latin-1") if as_bytes else name.encode()
        )
        pieces[token] = piece + separator
    return {
        "symbols": symbols,
        "merges": merges,
        "special": special,
        "folds": settings["normalizer"] is not None,
        "pattern": (
            steps[0]["pattern"]["Regex"] if len(steps) > 1 else BYTE_LEVEL_PATTERN
        ),
        "word_ends": bool(suffix),
        "pieces": pieces,
        "separator": separator,
    }


def encode_texts(docs: DataFrame, vocabulary: dict, verify: bool = False) -> DataFrame:
    """Per row: ``doc_id``, ``n_tokens`` and the whole text's ``token_ids``. Nothing is shuffled.

    The ids are packed as trainers map them, in little-endian unsigned 32-bit integers. No special
    token is added, but one that a text spells out is recognised. Null and empty texts have no
    tokens. ``verify`` decodes the ids in the same pass and adds that text's ``decoded_sha256``.

    Texts and words may have any length. Repeated rows, and rows without an id, each get a row.
    Other columns are not read, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = decoder = None
        for batch in arrays.slice_batches(batches, SLICE_BYTES):
            encoder, decoder = encoder or Encoder(shared.value), decoder or Decoder(
                shared.value
            )
            packed = [encoder.encode(text) for text in batch["text"].to_pylist()]
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": [len(ids) // 4 for ids in packed],
                "token_ids": pa.array(packed, pa.binary()),
            }
            if verify:
                decoded = decoder.decode(columns["token_ids"])
                columns["decoded_sha256"] = [
                    hashlib.sha256(text).hexdigest() for text in decoded
                ]
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, n_tokens long, token_ids binary"
        + ", decoded_sha256 string" * verify
    )
    return docs.select(doc_id(), sanitize_text()).mapInArrow(encode, schema)


def decode_tokens(encoded: DataFrame, vocabulary: dict) -> DataFrame:
    """Per row: ``doc_id`` and the ``text`` of its packed ``token_ids``, as the model's file has it.

    Null ids give an empty text, unknown ids are skipped, and broken UTF-8 becomes U+FFFD.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in arrays.slice_batches(batches, SLICE_BYTES, "token_ids"):
            texts = [
                text.decode(errors="replace")
                for text in decoder.decode(batch["token_ids"])
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    ids = F.coalesce("token_ids", F.lit(b"")).alias("token_ids")
    return encoded.select(doc_id(), ids).mapInArrow(decode, "doc_id long, text string")


class Encoder:
    """Turns texts into packed ids, inside one task."""

    def __init__(self, vocabulary: dict):
        symbols = vocabulary["symbols"]
        merges = vocabulary["merges"]
        self._automaton = ahocorasick.Automaton()
        for token, spelling in symbols.items():
            self._automaton.add_word(spelling, (token, len(spelling)))
        self._automaton.make_automaton()
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._origins = {
            made: (rank, *pair) for rank, (*pair, made) in enumerate(merges)
        }
        self._folds = vocabulary["folds"]
        self._word_ends = vocabulary["word_ends"]
        self._special = vocabulary["special"]
        self._find_words = regex.compile(vocabulary["pattern"]).findall
        self._folding = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(
            Regex(vocabulary["pattern"]), "removed", invert=True
        )
        self._split_special = regex.compile(r"(\L<names>)", names=self._special).split
        self._compatible = _BoundedCache(self._are_compatible)
        self._chunks, self._words = _BoundedCache(self._encode_chunk), _BoundedCache(
            self._encode_word
        )

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if not any(name in text for name in self._special):
            return self._encode_plain(text)
        return b"".join(
            (
                _pack_token_ids([self._special[part]])
                if part in self._special
                else self._encode_plain(part)
            )
            for part in self._split_special(text)
        )

    def _encode_plain(self, text: str) -> bytes:
        # Folding models drop white space, so what stands between two spaces is encoded alone.
        cut = bytes.split if self._folds else BYTE_LEVEL_BOUNDARY.split
        return b"".join(map(self._chunks.__getitem__, cut(text.encode())))

    def _encode_chunk(self, chunk: bytes) -> bytes:
        return b"".join(map(self._words.__getitem__, self._split_words(chunk.decode())))

    def _split_words(self, text: str) -> list[str]:
        """Where Python's Unicode tables may differ from those of the model, the model's decide."""
        if text.isascii() or not NON_LATIN_PATTERN.search(text):
            folded = unicodedata.normalize("NFC", text).lower() if self._folds else text
            return self._find_words(folded)
        folded = self._folding.normalize_str(text) if self._folds else text
        return [word for word, _ in self._splitter.pre_tokenize_str(folded)]

    def _encode_word(self, word: str) -> bytes:
        symbols = word.encode().decode("latin-1")
        if self._word_ends:
            symbols = symbols[:-1] + chr(ord(symbols[-1]) + WORD_END)
        # The tokens that start at each place, the longest last. Each is tried once at most.
        untried = [[] for _ in symbols]
        for last, match in self._automaton.iter(symbols):
            untried[last + 1 - match[1]].append(match)
        tokens, starts, place = [], [], 0
        while place < len(symbols):
            if not untried[place]:
                tokens.pop()
                place = starts.pop()
                continue
            token, length = untried[place].pop()
            if not tokens or self._compatible[tokens[-1], token]:
                tokens.append(token)
                starts.append(place)
                place += length
        return _pack_token_ids(tokens)

    def _are_compatible(self, pair: tuple[int, int]) -> bool:
        """Undo both tokens' merges, latest first; none across their border may be due sooner."""
        (left, right), unmerged, deadline = pair, (-1, None, None), len(self._ranks)
        while self._ranks.get((left, right), deadline) >= deadline:
            left_rank, _, left_edge = self._origins.get(left, unmerged)
            right_rank, right_edge, _ = self._origins.get(right, unmerged)
            if left_rank > right_rank:
                left, deadline = left_edge, left_rank
            elif right_rank >= 0:
                # Of two equal merges the left goes first, so the border also wins a tie here.
                right, deadline = right_edge, right_rank + 1
            else:
                return True
        return False


class Decoder:
    """Turns packed ids into bytes through a table of offsets into all tokens' bytes."""

    def __init__(self, vocabulary: dict):
        pieces = [*vocabulary["pieces"], b""]
        offsets = arrays.offsets(np.array([len(piece) for piece in pieces]))
        self._table = arrays.to_binary_array(
            arrays.TextBuffer(np.frombuffer(b"".join(pieces), "u1"), offsets)
        )
        self._separator = vocabulary["separator"]

    def decode(self, packed: pa.Array) -> list[bytes]:
        """The bytes of each row of a column of packed ids."""
        ids, bounds = arrays.flatten(packed)
        known = np.minimum(ids.view("<u4"), len(self._table) - 1)
        data, offsets = arrays.flatten(self._table.take(known))
        texts = arrays.to_binary_array(arrays.TextBuffer(data, offsets[bounds // 4]))
        return [text.removesuffix(self._separator) for text in texts.to_pylist()]


class _BoundedCache(dict):
    """A table of a function's values that fills as it is read, and starts afresh when full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        value = self._function(key)
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= 64:
            self[key] = value
        return value


def _pack_token_ids(tokens: list[int]) -> bytes:
    return struct.pack(f"<{len(tokens)}I", *tokens)


def _unicode_to_byte_map() -> dict[int, int]:
    """Token names show printable bytes as themselves, and the others as U+0100 and onwards."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != arrays.SPACE
    ]
    hidden = [byte for byte in range(256) if byte not in printable]
    return dict(zip(printable, printable)) | dict(enumerate(hidden, start=256))


def _get_pre_tokenizers(settings: dict) -> list[dict]:
    step = settings["pre_tokenizer"] or {}
    return step.get("pretokenizers", [step])


def _validate_settings(settings: dict) -> None:
    model, (*splits, last) = settings["model"], _get_pre_tokenizers(settings)
    normalizer = settings["normalizer"]
    decoder = settings["decoder"]
    kept_matches = [
        (step["type"], step.get("behavior"), step.get("invert")) for step in splits
    ]
    options = ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    supported = {
        "model": model["type"] == "BPE" and not any(map(model.get, options)),
        "normalizer": normalizer is None
        or normalizer.get("normalizers") == SUPPORTED_NORMALIZERS,
        "pre_tokenizer": last.get("type") == "ByteLevel"
        and not last["add_prefix_space"]
        and last["use_regex"] == (normalizer is None)
        and kept_matches == ([("Split", "Removed", True)] if normalizer else []),
        "decoder": decoder is None or decoder["type"] == "ByteLevel",
        "added_tokens": not any(
            each[flag] for each in settings["added_tokens"] for flag in flags
        ),
    }
    if refused := [part for part, fine in supported.items() if not fine]:
        raise ValueError(f"unsupported tokenizer settings in: {', '.join(refused)}")
