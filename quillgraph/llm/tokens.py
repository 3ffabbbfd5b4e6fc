"""Token counts and token ids from a pretrained tokenizer.

Texts are split at boundaries that no token can cross, and the pieces are encoded in batches of roughly
equal byte size, so a very long text costs no more per byte than a short one. The pieces are
mostly single words that repeat, so each task encodes a piece once and caches the result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quillgraph.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    dictionary_encode,
    to_bytes_and_offsets,
    iter_bounded_slices,
)
from quillgraph.llm.batches import Columns, TextBatch, map_texts

ENCODING_BATCH_BYTES = 2**22
# The tokenizer libraries use about 100 bytes of memory per input byte in a call, and are fastest on short strings.
TOKENIZER_CALL_BYTES = 2**14
PIECES_PER_STRING = 128
CACHE_BYTES = 2**25
ID_BYTES = 4

# Characters that end a run of letters. Including digits splits even a long hex dump into short pieces.
WORD_BREAKS = b".,;:!?0123456789"
# The last two UTF-8 bytes of each non-ASCII whitespace character.
WIDE_SPACE_ENDINGS = [
    int.from_bytes(c.encode()[-2:], "big")
    for c in map(chr, range(0x80, 0x3001))
    if c.isspace()
]
# Sample text with letters, digits and punctuation before and after every type of boundary.
BOUNDARY_PROBE = "One two.\nThree,  4 56\n\n'tis é \n x\n7 ! a.b,c;d:e!f?g8h90...\n"


def count_tokens(
    docs: DataFrame,
    vocabulary: str | os.PathLike,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_cols`` for each document, plus the ``n_bytes`` (UTF-8) and ``n_tokens`` of its full text.

    See ``Encoder`` for ``vocabulary``. The Python workers return only lengths, and there is no
    shuffle. A null or empty text has zero bytes and tokens. Rows are processed independently, so
    duplicate rows and null ids are preserved, and empty input gives an empty result. Other
    columns are ignored, and the output columns overwrite any ``keep_cols`` of the same name.
    """
    encoder = Encoder(docs.sparkSession, vocabulary)

    def compute_lengths(texts: TextBatch) -> Columns:
        return np.diff(texts.bounds), encoder.lengths(texts)

    return map_texts(
        docs,
        compute_lengths,
        "n_bytes bigint, n_tokens bigint",
        keep_cols,
        ENCODING_BATCH_BYTES,
    )


class Encoder:
    """A serializable tokenizer for use in Spark tasks. It does not add special tokens, pad or truncate.

    ``vocabulary`` is a ``tokenizers`` file (``.json``) or a SentencePiece model (``.model``). A relative
    path is resolved against the directory in the ``TOKENIZER_DIR`` environment variable. Only the
    driver needs the file. Texts are not split if the tokenizer's tokens may cross word boundaries.
    """

    def __init__(self, spark: SparkSession, vocabulary: str | os.PathLike):
        path = Path(os.environ.get("TOKENIZER_DIR", ""), vocabulary)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model vocabulary.")
        content = path.read_bytes()
        self._is_json = path.suffix == ".json"
        self._content = spark.sparkContext.broadcast(content)
        self._may_cut = self._is_json and _respects_word_boundaries(
            Tokenizer.from_buffer(content)
        )
        self._loaded = None
        self._forget()

    def lengths(self, texts: TextBatch) -> np.ndarray:
        """Return the token count of each text."""
        split_offsets = self._cuts(texts)
        sizes = [
            np.diff(to_bytes_and_offsets(ids)[1])[indices]
            for ids, indices in self._encoded_batches(texts, split_offsets)
        ]
        token_offsets = (
            sizes_to_offsets(np.concatenate(sizes) if sizes else []) // ID_BYTES
        )
        return np.diff(token_offsets[np.searchsorted(split_offsets, texts.bounds)])

    def ids(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into them."""
        split_offsets = self._cuts(texts)
        batches = [
            ids.take(indices)
            for ids, indices in self._encoded_batches(texts, split_offsets)
        ]
        data, offsets = to_bytes_and_offsets(
            pa.chunked_array(batches, pa.large_binary()).combine_chunks()
        )
        return (
            data.view(np.uint32),
            offsets[np.searchsorted(split_offsets, texts.bounds)] // ID_BYTES,
        )

    def _cuts(self, texts: TextBatch) -> np.ndarray:
        is_boundary = (
            find_word_boundaries(texts.data)
            if self._may_cut
            else np.zeros(len(texts.data) + 1, bool)
        )
        is_boundary[texts.bounds] = True
        return np.flatnonzero(is_boundary)

    def _encoded_batches(
        self, texts: TextBatch, split_offsets: np.ndarray
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """For each batch of pieces, yield the packed ids of all cached pieces and each piece's cache index."""
        pieces = to_binary_array(texts.data, split_offsets)
        for batch in iter_bounded_slices(split_offsets, ENCODING_BATCH_BYTES):
            if self._pieces.nbytes + self._ids.nbytes > CACHE_BYTES:
                self._forget()
            num_cached = len(self._pieces)
            self._pieces, indices = dictionary_encode(
                pa.concat_arrays([self._pieces, pieces[batch]])
            )
            new_pieces = self._pieces[num_cached:]
            chunks = iter_bounded_slices(
                to_bytes_and_offsets(new_pieces)[1], TOKENIZER_CALL_BYTES
            )
            self._ids = pa.concat_arrays(
                [self._ids, *(self._encode(new_pieces[chunk]) for chunk in chunks)]
            )
            yield self._ids, indices[num_cached:]

    def _forget(self) -> None:
        self._pieces = self._ids = pa.array([], pa.large_binary())

    def _encode(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, packed into bytes."""
        strings = [
            piece.decode(errors="replace")
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        if self._may_cut:
            data, offsets = to_bytes_and_offsets(pieces)
            ids, offsets = _encode_joined(
                self._library, strings, find_word_boundaries(data)[offsets]
            )
        else:
            id_lists = self._encode_each(strings)
            ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
            offsets = sizes_to_offsets([len(id_list) for id_list in id_lists])
        return to_binary_array(ids, offsets * ID_BYTES)

    def _encode_each(self, strings: list[str]) -> list[list[int]]:
        if self._is_json:
            return [
                encoding.ids
                for encoding in self._library.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
        return self._library.encode(strings, num_threads=1)

    @property
    def _library(self) -> Tokenizer | SentencePieceProcessor:
        if self._loaded is None and self._is_json:
            # Default to single-threaded tokenization, since Spark allocates one core per task.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._loaded = Tokenizer.from_buffer(self._content.value)
            self._loaded.no_padding()
            self._loaded.no_truncation()
            self._loaded.post_processor = None
        elif self._loaded is None:
            self._loaded = SentencePieceProcessor(model_proto=self._content.value)
        return self._loaded


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points for every byte offset in UTF-8 ``data``, including the end offset.

    A split is safe where a space or line feed follows a visible character, or one of ``WORD_BREAKS``
    follows an ASCII letter.
    """
    byte_values = np.arange(256, dtype=np.uint8)
    is_blank = np.isin(byte_values, list(b" \n"))
    is_break = np.isin(byte_values, list(WORD_BREAKS))
    is_letter = (byte_values | 0x20) - ord("a") < 26
    candidates = 1 + np.flatnonzero((is_blank | is_break)[data[1:]])
    prev_bytes = data[candidates - 1]
    prev_byte_pairs = (
        data[np.maximum(candidates - 2, 0)].astype(np.uint16) << 8 | prev_bytes
    )
    is_visible = (prev_bytes > ord(" ")) & np.isin(
        prev_byte_pairs, WIDE_SPACE_ENDINGS, invert=True, kind="table"
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        is_blank[data[candidates]], is_visible, is_letter[prev_bytes]
    )
    return is_boundary


def _encode_joined(
    tokenizer: Tokenizer, pieces: list[str], can_join: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode pieces in concatenated groups, and return all token ids and each piece's offsets into them.

    The overhead per string is about the cost of encoding a word, so pieces are concatenated at safe boundaries.
    """
    can_join[::PIECES_PER_STRING] = False
    breaks = np.flatnonzero(~can_join).tolist()
    strings = ["".join(pieces[start:end]) for start, end in zip(breaks, breaks[1:])]
    encodings = tokenizer.encode_batch(strings, add_special_tokens=False)
    piece_starts = sizes_to_offsets([len(piece) for piece in pieces])
    token_starts = np.repeat(
        piece_starts[breaks[:-1]], [len(encoding) for encoding in encodings]
    )
    token_starts += np.array(
        [start for encoding in encodings for start, _ in encoding.offsets], np.int64
    )
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
    )
    return ids, np.searchsorted(token_starts, piece_starts)


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether splitting at word boundaries leaves pre-tokenization unchanged and special tokens intact."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def split_text(text: str) -> list[str]:
        data = np.frombuffer(text.encode(), np.uint8)
        return [
            str(piece, "utf-8")
            for piece in np.split(data, np.flatnonzero(find_word_boundaries(data)))
        ]

    special_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.rstrip or len(split_text(token.content)) > 1 for token in special_tokens
    ):
        return False
    return pre_tokenize(BOUNDARY_PROBE) == [
        word for piece in split_text(BOUNDARY_PROBE) for word in pre_tokenize(piece)
    ]
