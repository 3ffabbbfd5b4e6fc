"""Compare four operators against sequential, pure-Python reference implementations."""

from __future__ import annotations

import hashlib
import math
import re
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import count

import numpy as np
import xxhash

from quillgraph.llm import quality, queries, sharding
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, read_table_rows

WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def spark_xxhash64(*values: str | int | bytes | None) -> int:
    """Reproduce Spark's ``xxhash64``. Integers are hashed as 64-bit values; pass other numeric types as bytes."""
    state = 42
    for value in filter(lambda value: value is not None, values):
        state = xxhash.xxh64_intdigest(
            struct.pack("<q", value) if isinstance(value, int) else value, state
        )
    return state - 2**64 * (state >= 2**63)


def test_language_predictions_and_scores_match_reference(spark, sample):
    @cache
    def encode_letter(letter: str, shift: int) -> np.ndarray:
        bits = np.unpackbits(
            np.frombuffer(
                hashlib.shake_128(f"0:{ord(letter)}".encode()).digest(256), np.uint8
            )
        )
        return np.roll(1 - 2 * bits.astype(np.int64), 8 * shift)

    def count_trigrams(text: str | None) -> Counter:
        letters = [
            "\0",
            *[letter.lower()[0] if letter.isalpha() else "\0" for letter in text or ""],
            "\0",
        ]
        return Counter(
            gram for gram in zip(letters, letters[1:], letters[2:]) if gram[1] != "\0"
        )

    def build_profile(grams: Counter) -> np.ndarray:
        weighted_sum = sum(
            round(4 * freq**0.5) * math.prod(map(encode_letter, gram, (2, 1, 0)))
            for gram, freq in grams.items()
        )
        return weighted_sum / np.linalg.norm(weighted_sum)

    docs = read_table_rows(sample, "documents", "doc_id", "text", "lang")
    held_out = {doc[0]: zlib.crc32(str(doc[0]).encode()) % 5 == 0 for doc in docs}
    trigrams_by_lang = defaultdict(Counter)
    for doc_id, text, lang in docs:
        if lang is not None and not held_out[doc_id]:
            trigrams_by_lang[lang].update(count_trigrams(text))
    prototypes = {
        lang: build_profile(grams) for lang, grams in sorted(trigrams_by_lang.items())
    }
    expected = []
    for doc_id, text, _ in docs:
        profile = build_profile(grams) if (grams := count_trigrams(text)) else None
        cosines = (
            {lang: float(profile @ vector) for lang, vector in prototypes.items()}
            if grams
            else {"und": 0.0}
        )
        expected.append(
            (
                doc_id,
                held_out[doc_id],
                max(cosines, key=cosines.get),
                max(0.0, *cosines.values()),
            )
        )
    assert_same_rows(queries.language_id(spark, sample), expected)


def compute_expected_signals(text: str) -> dict[str, tuple[int, int]] | None:
    """Return ``(numerator, denominator)`` for each signal and the length, or None if the text fails the base rules."""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    if len(words) < 10 or 5 * num_repeated > len(words):
        return None
    return {
        "word_length": (len("".join(words)), len(words)),
        "symbols": (len(re.findall("[#*$%&|<>]", text)), len(words)),
        "capitals": (len(re.findall("[A-Z]", text)), len("".join(words))),
        "duplicate_lines": (len(lines) - len(set(lines)), len(lines)),
        "repeated_words": (num_repeated, len(words)),
        "length": (len(words), 1),
    }


def test_quality_filter_matches_exact_quantiles_except_near_thresholds(spark, sample):
    rows = read_table_rows(sample, "documents", "doc_id", "text", "lang", "source")
    docs = [
        (doc_id, tuple(group), signals)
        for doc_id, text, *group in rows
        if (signals := compute_expected_signals(text or ""))
    ]

    @cache
    def compute_weights(group: tuple) -> np.ndarray:
        in_group = np.array(
            [doc_group[: len(group)] == group for _, doc_group, _ in docs]
        )
        prior_weights = ~in_group * (compute_weights(group[:-1]) if group else 0)
        return in_group + prior_weights * 30 / max(prior_weights.sum(), 30)

    @cache
    def compute_quantiles(group: tuple, name: str, probabilities: tuple) -> np.ndarray:
        values = [signals[name][0] / signals[name][1] for *_, signals in docs]
        return np.quantile(
            values, probabilities, weights=compute_weights(group), method="inverted_cdf"
        )

    def is_kept(group: tuple, signals: dict, error: float) -> bool:
        relative_length = (
            signals["length"][0] / compute_quantiles(group, "length", (0.5,))[0]
        )
        for name, (occurrences, total) in list(signals.items())[:-1]:
            q1, q3 = np.multiply(
                compute_quantiles(group, name, (0.25, 0.75)), [1 - error, 1 + error]
            )
            increment = (
                (10 if name == "repeated_words" else 1)
                * max(relative_length, 1)
                / total
            )
            margin = (
                3
                * ((q3 - q1) / min(relative_length, 1) ** 0.5 + increment)
                * (1 + error)
            )
            if (
                not (q1 - margin if name == "word_length" else 0)
                <= occurrences / total
                <= q3 + margin
            ):
                return False
        return True

    strict_ids, lenient_ids = (
        {doc[0] for doc in docs if is_kept(*doc[1:], error)}
        for error in (-0.005, 0.011)
    )
    actual_ids = {
        row.doc_id
        for row in queries.quality_rules(spark, sample).where("kept").collect()
    }
    assert strict_ids <= actual_ids <= lenient_ids < {doc[0] for doc in docs}
    assert len(lenient_ids - strict_ids) < len(docs) / 100


def test_outlier_thresholds_change_smoothly_with_group_size(spark):
    # Synthetic counts: mean word length is 4 to 6 in a large source, and 4.7 to 5.3 in sources of 10 to 40 documents.
    rows = [("web", 4000 + 2 * index) for index in range(1000)]
    rows += [
        (str(size), 4700 + 600 * index // size)
        for size in range(10, 41)
        for index in range(size)
    ]
    constants = ("'en' AS lang", "1000 AS n_words", "false AS base_failed")
    metrics_df = spark.createDataFrame(
        rows, "source string, word_chars int"
    ).selectExpr("*", *constants)
    range_rows = (
        quality.fit_signal_ranges(metrics_df, quality.SIGNALS[:1])
        .where("source != 'web'")
        .orderBy("source")
        .collect()
    )
    spreads = np.array([row.ranges["word_length"].spread for row in range_rows])
    assert spreads[0] > spreads[-1] and np.abs(np.diff(spreads)).max() < 0.11


def test_value_at_threshold_is_not_an_outlier(spark):
    # When the baseline texts have no symbols, the outlier threshold is three per text. The added symbols are synthetic.
    baseline = [(seed, generate_text(seed, 64)) for seed in range(40)]
    result_df = quality.apply_quality_rules(
        documents(
            spark,
            [*baseline, (-3, "###" + baseline[0][1]), (-4, "####" + baseline[0][1])],
        )
    )
    assert [
        (row.doc_id, row.outliers) for row in result_df.where("NOT kept").collect()
    ] == [(-4, ["symbols"])]


def test_source_mix_exponent_and_samples_match_reference(spark, sample):
    sources = defaultdict(dict)
    for doc_id, text, source in read_table_rows(
        sample, "documents", "doc_id", "text", "source"
    ):
        sources[source][doc_id] = len(WORD_PATTERN.findall(text or "")) + 1
    token_counts = np.array([sum(docs.values()) for docs in sources.values()], float)

    def compute_weights(exponent: float) -> np.ndarray:
        return token_counts**exponent / (token_counts**exponent).sum()

    def entropy(exponent: float) -> float:
        return -compute_weights(exponent) @ np.log(compute_weights(exponent))

    low, exponent = 0.0, 1.0
    for _ in range(21):
        mid = (low + exponent) / 2
        is_feasible = (
            entropy(mid) <= 0.25 * entropy(1) + 0.75 * entropy(0)
            and max(compute_weights(mid) / compute_weights(1)) <= 4
        )
        low, exponent = (low, mid) if is_feasible else (mid, exponent)

    def iter_shuffled_docs(source: str):
        def sort_key(doc_id: int, epoch: int) -> tuple[int, int]:
            block = spark_xxhash64("0:0", doc_id, 0) % math.ceil(
                math.sqrt(len(sources[source]))
            )
            return spark_xxhash64(
                source, struct.pack("<i", epoch), block, bytes(4)
            ), spark_xxhash64("0:1", doc_id, 0)

        for epoch in count():
            yield from (
                (doc_id, epoch)
                for doc_id in sorted(
                    sources[source], key=lambda doc_id: sort_key(doc_id, epoch)
                )
            )

    expected = []
    for (source, docs), weight in zip(sources.items(), compute_weights(exponent)):
        start = 0
        for doc_id, epoch in iter_shuffled_docs(source):
            if start + docs[doc_id] / 2 >= weight * token_counts.sum():
                break
            expected.append((doc_id, source, epoch, start, float(weight), exponent))
            start += docs[doc_id]
    result_df = queries.source_mix(spark, sample).select(
        "doc_id", "source", "epoch", "start", "weight", "exponent"
    )
    assert_same_rows(result_df, expected)


def test_shards_and_slots_match_reference_given_communication_matrix(spark, sample):
    ids = [doc_id for (doc_id,) in read_table_rows(sample, "documents", "doc_id")]
    num_shards = 8
    num_partitions = math.isqrt(len(ids)) + 1

    def hash_doc_id(salt: int, doc_id: int) -> int:
        return spark_xxhash64(f"0:{salt}", spark_xxhash64(doc_id), 0)

    partitions = [[] for _ in range(num_partitions)]
    shards = [[] for _ in range(num_shards)]
    for doc_id in sorted(ids, key=lambda doc_id: hash_doc_id(1, doc_id)):
        partitions[hash_doc_id(0, doc_id) % num_partitions].append(doc_id)
    for rows, counts in zip(
        partitions,
        sharding.sample_communication_matrix(list(map(len, partitions)), num_shards, 0),
    ):
        for doc_id, shard in zip(
            rows, np.repeat(range(num_shards), counts), strict=True
        ):
            shards[shard].append(doc_id)
    buckets_per_shard = math.ceil(num_partitions / num_shards)
    expected = [
        (doc_id, shard, slot)
        for shard, rows in enumerate(shards)
        for slot, doc_id in enumerate(
            sorted(
                rows,
                key=lambda doc_id: (
                    hash_doc_id(2, doc_id) % buckets_per_shard,
                    hash_doc_id(3, doc_id),
                ),
            )
        )
    ]
    assert_same_rows(
        queries.shuffled_shards(spark, sample).select("doc_id", "shard", "slot"),
        expected,
    )
