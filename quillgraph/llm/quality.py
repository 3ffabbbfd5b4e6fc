"""Quality rules whose thresholds adapt to each language and source.

Typical word length and symbol ratio differ between German and English, or between a novel and
a forum. Signals are therefore summarised in quantile sketches per language and source, thresholds
are set well outside each group's quartiles, and every document is joined to its group's thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillgraph.llm import quantile_sketch
from quillgraph.llm.arrays import to_binary_array, dictionary_encode
from quillgraph.llm.batches import Columns, TextBatch, map_texts
from quillgraph.operators.joins import lookup
from quillgraph.plans.workspace import stash

GROUP_COLUMNS = ("lang", "source")
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
WINDOW_WORDS = 5

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

QUANTILES = {"bottom": 0.01, "first": 0.25, "median": 0.5, "third": 0.75, "top": 0.99}
PRIOR_DOCUMENTS = 30
# Key under which the word count is sketched alongside the signals.
LENGTH_SIGNAL = "_length"


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts that is flagged when too high, or also when too low if ``two_sided``.

    Each occurrence of the counted pattern adds ``step`` to the numerator.
    """

    name: str
    numerator: str
    denominator: str
    step: int = 1
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or 0 for a text without words."""
        return F.col(self.numerator) / F.greatest(self.denominator, F.lit(1))

    def is_outside(self, ranges: Column, tolerance: float) -> Column:
        """Return whether the ratio is more than ``tolerance`` spreads outside the quartiles in a group's ``ranges``.

        Ratios have higher variance in short texts, so below the median length the spread scales like a standard
        error. It is also widened by one occurrence per text (one per median length in longer texts), so that
        a single symbol is not an outlier even in a group that usually has none.
        """
        stats = ranges[self.name]
        relative_length = (
            F.greatest("n_words", F.lit(1)) / ranges[LENGTH_SIGNAL]["median"]
        )
        allowance = (
            self.step
            * F.greatest(relative_length, F.lit(1))
            / F.greatest(self.denominator, F.lit(1))
        )
        margin = tolerance * (
            stats["spread"] / F.sqrt(F.least(relative_length, F.lit(1))) + allowance
        )
        is_high = self.value() > stats["third"] + margin
        return (
            is_high | (self.value() < stats["first"] - margin)
            if self.two_sided
            else is_high
        )


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", two_sided=True),
    Signal("symbols", "n_symbols", "n_words"),
    Signal("capitals", "n_capitals", "word_chars"),
    Signal("duplicate_lines", "n_dup_lines", "n_lines"),
    # Both occurrences of a repeated window are counted.
    Signal("repeated_words", "n_repeat_words", "n_words", step=2 * WINDOW_WORDS),
)


def apply_quality_rules(
    docs: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    tolerance: float = 3.0,
    prior_documents: int = PRIOR_DOCUMENTS,
) -> DataFrame:
    """Return the output of ``compute_quality_metrics`` with ``outliers`` (flagged signal names) and a ``kept`` flag.

    A document is kept if it passes the base rules and has no outliers; a value equal to a threshold is not an
    outlier. Null or empty text has no words and fails the base rules, and long texts are not truncated.
    Null is a valid language, source or id. Duplicate rows are each counted and evaluated, and empty input
    gives empty output. Other columns are ignored regardless of name.
    """
    metrics = stash(compute_quality_metrics(docs))
    ranges = stash(fit_signal_ranges(metrics, signals, prior_documents))
    outliers = [
        F.when(signal.is_outside(F.col("ranges"), tolerance), signal.name)
        for signal in signals
    ]
    return (
        lookup(metrics, ranges, GROUP_COLUMNS)
        .select(*metrics.columns, F.array_compact(F.array(*outliers)).alias("outliers"))
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``lang`` and ``source``, with ``COUNT_COLUMNS`` computed over its full text.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_repeat_words`` counts the words
    covered by a 5-gram that occurs more than once in the text. ``base_failed`` flags documents that are
    rejected in any group: fewer than 10 words, or more than 20% of them repeated.
    """
    counts = map_texts(
        docs,
        _counts,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
        ("doc_id", *GROUP_COLUMNS),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return counts.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def fit_signal_ranges(
    metrics: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    prior_documents: int = PRIOR_DOCUMENTS,
) -> DataFrame:
    """Compute ``ranges`` per ``lang`` and ``source``: a map from each signal name and ``LENGTH_SIGNAL`` to its statistics.

    These are the ``median``, the ``first`` and ``third`` quartiles widened by the sketch error, and the
    interquartile range ``spread``. If the quartiles are equal, as with many duplicates of one text, the spread
    falls back to the outer percentiles, except at zero, where the few nonzero documents may all be low quality.

    Only documents that pass the base rules are used. Each group is smoothed towards the rest of its language, and
    each language towards the rest of the corpus, with a prior weight of ``prior_documents``. Small groups therefore
    follow their language's distribution and shift gradually to their own as they grow.
    """
    signal_items = [
        item for signal in signals for item in (F.lit(signal.name), signal.value())
    ]
    signal_map = F.create_map(*signal_items, F.lit(LENGTH_SIGNAL), F.col("n_words"))
    signal_values = metrics.where("NOT base_failed").select(
        *GROUP_COLUMNS, F.explode(signal_map).alias("signal", "value")
    )
    sketches = stash(
        quantile_sketch.sketch(signal_values, [*GROUP_COLUMNS, "signal"], "value")
    )

    smoothed = quantile_sketch.merge(sketches, ["signal"])
    for keys in (["lang", "signal"], [*GROUP_COLUMNS, "signal"]):
        smoothed = stash(
            quantile_sketch.merge_with_prior(
                quantile_sketch.merge(sketches, keys), keys, smoothed, prior_documents
            )
        )
    estimates = quantile_sketch.estimate_quantiles(
        smoothed, [*GROUP_COLUMNS, "signal"], QUANTILES
    )
    quantiles = F.struct(*QUANTILES)

    error = quantile_sketch.RELATIVE_ERROR
    q1 = quantiles["first"] / (1 + error)
    q3 = quantiles["third"] / (1 - error)
    use_outer_range = (quantiles["first"] == quantiles["third"]) & (q3 > 0)
    spread = F.when(use_outer_range, quantiles["top"] - quantiles["bottom"]).otherwise(
        q3 - q1
    )
    stats = {"first": q1, "median": quantiles["median"], "third": q3, "spread": spread}
    entries = F.collect_list(
        F.struct(
            "signal", F.struct(*[stat.alias(name) for name, stat in stats.items()])
        )
    )
    return estimates.groupBy(*GROUP_COLUMNS).agg(
        F.map_from_entries(entries).alias("ranges")
    )


def _counts(texts: TextBatch) -> Columns:
    data = texts.data
    words, word_rows = texts.words()
    lines, line_rows = _extract_nonblank_lines(texts)
    is_continuation = (data & 0xC0) == 0x80

    def count_per_text(row_indices: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, minlength=len(texts))

    def is_one_of(characters: bytes) -> np.ndarray:
        return np.isin(np.arange(256), list(characters))[data]

    distinct_lines = np.unique(dictionary_encode(lines)[1] * len(texts) + line_rows)
    return (
        count_per_text(word_rows),
        np.diff(texts.bounds) - texts.count(is_one_of(WHITE_SPACE) | is_continuation),
        texts.count(is_one_of(SYMBOLS)),
        count_per_text(line_rows) - count_per_text(distinct_lines % len(texts)),
        count_per_text(word_rows[_flag_repeated_windows(words, word_rows)]),
        count_per_text(line_rows),
        texts.count((data >= ord("A")) & (data <= ord("Z"))),
    )


def _extract_nonblank_lines(texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
    line_lists = pc.split_pattern(texts.strings, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(line_lists.flatten()), "")
    return (
        line_lists.flatten().filter(has_word),
        pc.list_parent_indices(line_lists).filter(has_word).to_numpy(),
    )


def _flag_repeated_windows(words: pa.Array, row_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in the same row."""
    covered = np.zeros(len(words), bool)
    if len(words) < WINDOW_WORDS:
        return covered
    starts = np.flatnonzero(
        row_indices[: 1 - WINDOW_WORDS] == row_indices[WINDOW_WORDS - 1 :]
    )
    codes = sliding_window_view(
        dictionary_encode(words)[1].astype(np.int32), WINDOW_WORDS
    )
    keys = np.column_stack([row_indices[starts].astype(np.int32), codes[starts]])
    _, window_ids = dictionary_encode(
        to_binary_array(
            keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1] * keys.itemsize
        )
    )
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    for offset in range(WINDOW_WORDS):
        covered[repeated_starts + offset] = True
    return covered
