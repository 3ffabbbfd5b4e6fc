"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram is encoded by binding (multiplying)
its letter vectors, each rotated by its position. A profile bundles (sums) the trigram vectors of one
text, and a language prototype bundles those of all its labelled texts. Unrelated vectors are nearly
orthogonal, so the cosine similarity of a profile and a prototype measures their trigram overlap. The
model stores one vector per language regardless of corpus or alphabet size.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillgraph.llm.arrays import sizes_to_offsets, dictionary_encode
from quillgraph.llm.batches import (
    Columns,
    TextBatch,
    map_batches,
    map_texts,
    iter_text_batches,
    temp_column_name,
)

log = logging.getLogger(__name__)

UNDETERMINED = "und"
# A text that shares no trigram with a language scores about 1 / sqrt(dimensions), or 0.02, by chance.
MIN_SCORE = 0.1
# The model is collected to the driver and sent to every task, at 16 KB per language with the default dimensions.
MAX_LANGUAGES = 4096

CODE_POINT_BITS = 21
# Keep batches small, because their counts form a dense text-by-trigram matrix.
PROFILE_BATCH_BYTES = 2**18
PROFILE_BATCH_ROWS = 128
# Only a text in a single-row batch can be longer than one block.
BLOCK_CHARACTERS = 2**19
TRIGRAMS_PER_MATMUL = 512


@dataclass(frozen=True)
class HypervectorSpace:
    """Random letter vectors derived deterministically from ``seed``. ``dimensions`` must be a multiple of 8."""

    dimensions: int = 2048
    seed: int = 0

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Encode each trigram as a bit-packed vector. A set bit represents -1, so XOR acts as multiplication."""
        packed_vectors = np.zeros((len(trigrams), self.dimensions // 8), np.uint8)
        for position in range(3):
            letters, codes = dictionary_encode(
                trigrams >> (position * CODE_POINT_BITS) & (2**CODE_POINT_BITS - 1)
            )
            packed_vectors ^= np.roll(
                self._letter_vectors(letters.to_pylist()), position, axis=1
            )[codes]
        return packed_vectors

    def bundle(self, trigrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the weighted sum of trigram vectors for each row of the floating-point matrix ``counts``.

        Trigrams are weighted by the square root of their count so that a few very common words do not
        dominate. Weights are rounded to integers, so the result does not depend on summation order.
        """
        weights = np.rint(4 * np.sqrt(counts))
        packed_vectors = self.bind(trigrams)
        negative_sums = np.zeros((len(weights), self.dimensions), weights.dtype)
        for start in range(0, len(trigrams), TRIGRAMS_PER_MATMUL):
            chunk = slice(start, start + TRIGRAMS_PER_MATMUL)
            negative_sums += weights[:, chunk] @ np.unpackbits(
                packed_vectors[chunk], axis=1
            ).astype(weights.dtype)
        return weights.sum(axis=1, keepdims=True) - 2 * negative_sums

    def _letter_vectors(self, letters: list[int]) -> np.ndarray:
        size = self.dimensions // 8
        random_bytes = b"".join(
            hashlib.shake_128(f"{self.seed}:{letter}".encode()).digest(size)
            for letter in letters
        )
        return np.frombuffer(random_bytes, np.uint8).reshape(-1, size)


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-prototype classifier with one row of ``prototypes`` for each of the sorted ``languages``."""

    space: HypervectorSpace
    languages: list[str]
    prototypes: np.ndarray

    def predict(self, texts: TextBatch) -> Columns:
        """Return each text's nearest language and its cosine similarity to that prototype, clipped to [0, 1]."""
        profiles = np.zeros((len(texts), self.space.dimensions))
        for trigrams, counts in _count_trigrams(texts, np.arange(len(texts))):
            profiles += self.space.bundle(trigrams, counts.astype(np.float32))
        norms = np.linalg.norm(profiles, axis=1, keepdims=True)
        cosines = (
            profiles
            @ self.prototypes.T
            / np.maximum(norms * np.linalg.norm(self.prototypes, axis=1), 1)
        )
        # The last column (UNDETERMINED) is selected only if the text has no letters or the model has no languages.
        best = np.hstack([cosines, np.where(norms > 0, -np.inf, np.inf)]).argmax(axis=1)
        return pa.array([*self.languages, UNDETERMINED]).take(best), cosines.max(
            axis=1, initial=0
        ).clip(max=1)


def train_language_model(
    labelled_df: DataFrame, space: HypervectorSpace = HypervectorSpace()
) -> LanguageModel:
    """Train one prototype per language from the ``text`` column and its ``lang`` labels.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are counted each time.
    Trigram counts are aggregated across the cluster before bundling, so a language that dominates
    the corpus does not become a hot key. Only the final prototypes are collected to the driver.
    """

    def count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in iter_text_batches(
            batches, BLOCK_CHARACTERS, PROFILE_BATCH_ROWS
        ):
            languages, codes = dictionary_encode(batch["lang"])
            for trigrams, counts in _count_trigrams(texts, codes):
                language_idx, trigram_idx = np.nonzero(counts)
                yield languages.take(language_idx), trigrams[trigram_idx], counts[
                    language_idx, trigram_idx
                ]

    def build_partial_prototypes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        sums = {}
        for batch in batches:
            languages, codes = dictionary_encode(batch["lang"])
            trigrams = batch["gram"].to_numpy()
            counts = batch["count"].to_numpy().astype(float)
            for code, language in enumerate(languages.to_pylist()):
                mask = codes == code
                sums[language] = (
                    sums.get(language, 0)
                    + space.bundle(trigrams[mask], counts[None, mask])[0]
                )
        for language, vector in sums.items():
            yield [language] * len(vector), np.arange(len(vector)), vector

    training_df = labelled_df.select(F.col("lang").cast("string"), "text").dropna()
    partial_counts = map_batches(
        training_df, count_by_language, "lang string, gram bigint, count bigint"
    )
    total_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    prototype_rows = (
        map_batches(
            total_counts,
            build_partial_prototypes,
            "lang string, dimension int, value double",
        )
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"].alias(
                "prototype"
            )
        )
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(prototype_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, which cannot all be languages."
        )
    prototypes = np.array([row.prototype for row in prototype_rows]).reshape(
        -1, space.dimensions
    )
    return LanguageModel(space, [row.lang for row in prototype_rows], prototypes)


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict each document's language, returning the ``keep`` columns, ``lang_pred`` and a ``score`` in [0, 1].

    Predictions use the full text and no other column. Texts that are null or have no letters get ``und``
    with score 0, as do all texts if the model has no languages. Ties are broken by language name.
    Rows are scored independently without a shuffle, so duplicate rows and null ids are preserved, and
    empty input gives an empty result. Output columns overwrite ``keep`` columns of the same name.
    """
    schema = "lang_pred string, score double"
    return map_texts(
        docs, model.predict, schema, keep, PROFILE_BATCH_BYTES, PROFILE_BATCH_ROWS
    )


def drop_unknown_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to rows for which ``identify_languages`` predicts a language with a score of at least ``min_score``.

    Retained rows are unchanged. A model with no languages cannot score any text, so no rows are dropped.
    """
    if not model.languages:
        log.warning("No language was learned, so no document is dropped.")
        return docs
    flag_col = temp_column_name(docs, "is_known")

    def flag_known(texts: TextBatch) -> Columns:
        _, scores = model.predict(texts)
        return [(scores > 0) & (scores >= min_score)]

    flagged_df = map_texts(
        docs,
        flag_known,
        f"{flag_col} boolean",
        docs.columns,
        PROFILE_BATCH_BYTES,
        PROFILE_BATCH_ROWS,
    )
    return flagged_df.where(flag_col).drop(flag_col)


def _count_trigrams(
    texts: TextBatch, group_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct trigrams and a group-by-trigram count matrix for each block of characters.

    A trigram is a letter and its two adjacent characters, lowercased, with non-letters encoded as 0.
    """
    strings = [texts.decoded(row) for row in range(len(texts))]
    text_offsets = sizes_to_offsets([len(string) + 1 for string in strings])
    joined = " ".join(["", *strings, ""])
    num_groups = group_ids.max() + 1
    for start in range(0, len(joined) - 2, BLOCK_CHARACTERS):
        letters = _case_fold_letters(joined[start : start + BLOCK_CHARACTERS + 2])
        positions = np.flatnonzero(letters[1:-1])
        packed = (
            (letters[:-2] << 2 * CODE_POINT_BITS)
            | (letters[1:-1] << CODE_POINT_BITS)
            | letters[2:]
        )
        trigrams, codes = dictionary_encode(packed[positions])
        row_offsets = np.repeat(
            group_ids * len(trigrams),
            np.diff(np.searchsorted(positions, text_offsets - start)),
        )
        counts = np.bincount(row_offsets + codes, minlength=num_groups * len(trigrams))
        yield trigrams.to_numpy(), counts.reshape(num_groups, len(trigrams))


def _case_fold_letters(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    lookup_table = np.bincount(code_points)
    for code_point in np.flatnonzero(lookup_table):
        character = chr(code_point)
        lookup_table[code_point] = (
            ord(character.lower()[0]) if character.isalpha() else 0
        )
    return lookup_table[code_points]
