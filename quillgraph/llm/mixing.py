"""Temperature-based source mixing, implemented with DataFrame operations only.

A source's weight is its token share raised to an exponent and normalised: exponent 1 keeps the
natural distribution, and 0 weights all sources equally. The exponent is found by bisection. Each
source then fills its share of the token budget from a stream of its documents, repeated over as
many epochs as needed, with the block order reshuffled in every epoch.
"""

from __future__ import annotations

import bisect
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from quillgraph.llm.occurrences import content_hash, number_occurrences
from quillgraph.operators.joins import lookup
from quillgraph.plans.workspace import stash

# Each scan of the sources table evaluates every exponent reachable in this many bisection steps.
BISECTIONS_PER_PASS = 7
BISECTION_PASSES = 3
ROUNDING_TOLERANCE = 1e-12
DOCUMENT_KEY = ("doc_id", "occurrence")


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, epoch limit and token budget for a mix.

    ``entropy_gain`` interpolates the target entropy of the weights between the natural distribution (0)
    and the uniform distribution (1). Flattening stops early if any source would need more than
    ``max_epochs`` epochs. ``budget`` is the size of the mix as a multiple of the corpus size.
    """

    entropy_gain: float = 0.75
    max_epochs: float = 4.0
    budget: float = 1.0

    def __post_init__(self) -> None:
        if not 0 <= self.entropy_gain <= 1:
            raise ValueError("entropy_gain must lie between 0 and 1.")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "budget must be positive, and cannot be met with fewer epochs than itself."
            )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample documents by source weight and return one row per sample.

    The columns are ``doc_id``, ``source``, ``n_tokens``, ``epoch`` (zero-based), ``start`` (offset in the
    source's token stream), ``progress`` (0 to 1 through the source's budget), the source's ``weight`` and
    ``exponent``. Reading in ``progress`` order maintains the weights throughout. Each source meets
    its budget to within half a document, and the same seed gives the same rows on any cluster.

    ``tokens`` is the document size, clamped to a minimum of 1. It defaults to the word count plus an
    end-of-document token, with null text counting as zero words. Null sources and ids are treated as
    regular values. Duplicate rows are sampled separately, and empty input gives an empty mix. Documents
    are never truncated. Sources with equal token counts get equal weights, and hash ties between documents
    or blocks are broken by id. Other columns are ignored regardless of their names.
    """
    doc_sizes = stash(docs.select("doc_id", "source", _token_count(tokens)))
    return _sample_documents(
        number_occurrences(doc_sizes, "doc_id", ["source", "n_tokens"]), target, seed
    ).drop("occurrence")


def mix_documents(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the full rows of ``docs``, each repeated as many times as ``mix_sources`` samples it."""
    rows = docs.select(
        "doc_id", "source", _token_count(tokens), F.struct("*").alias("row")
    )
    rows = number_occurrences(
        rows, "doc_id", ["source", "n_tokens", content_hash("row")]
    )
    sample_counts = (
        _sample_documents(stash(rows.drop("row")), target, seed)
        .groupBy(*DOCUMENT_KEY)
        .count()
    )
    # The counts grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    sampled = lookup(
        rows, stash(sample_counts).hint("shuffle_hash"), DOCUMENT_KEY, "inner"
    )
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "count"))).select(
        "row.*"
    )


def compute_source_weights(
    doc_sizes: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Compute ``documents``, ``tokens``, ``weight`` and ``budget`` per source from ``source`` and ``n_tokens``.

    ``exponent`` is the same in all rows. Sources are never collected to the driver, so they can be
    high-cardinality, such as one per web host.
    """
    sources = stash(
        doc_sizes.groupBy("source").agg(
            F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        )
    )
    mix = _bisect_exponent(sources, target)
    weight = F.pow("tokens", mix.exponent) / mix.total_power
    return sources.withColumns(
        {
            "exponent": F.lit(mix.exponent),
            "weight": weight,
            "budget": weight * (target.budget * mix.total_tokens),
        }
    )


def _token_count(tokens: Column | None) -> Column:
    size = F.regexp_count("text", F.lit(r"\S+")) + 1 if tokens is None else tokens
    return F.greatest(size.cast("bigint"), F.lit(1)).alias("n_tokens")


def _bisect_exponent(sources: DataFrame, target: MixTarget) -> Row:
    """Find the most uniform mix that exceeds neither the target entropy nor the epoch limit.

    Both the entropy and the smallest source's epoch count decrease as the exponent increases.
    """
    candidates = _evaluate_exponents(sources, 0.0, 1.0)
    if not candidates:
        return Row(exponent=1.0, total_power=1.0, total_tokens=0)
    uniform_entropy = candidates[0].entropy
    natural_entropy = candidates[-1].entropy
    max_entropy = natural_entropy + target.entropy_gain * (
        uniform_entropy - natural_entropy
    )

    def is_within_limits(mix: Row) -> bool:
        return (
            mix.entropy <= max_entropy + ROUNDING_TOLERANCE
            and mix.epochs * target.budget <= target.max_epochs + ROUNDING_TOLERANCE
        )

    for passes_left in reversed(range(BISECTION_PASSES)):
        index = bisect.bisect_left(
            candidates, True, hi=len(candidates) - 1, key=is_within_limits
        )
        if index == 0 or not passes_left:
            break
        candidates = _evaluate_exponents(
            sources, candidates[index - 1].exponent, candidates[index].exponent
        )
    return candidates[index]


def _evaluate_exponents(sources: DataFrame, low: float, high: float) -> list[Row]:
    """Compute weight entropy and maximum epochs per unit budget at evenly spaced exponents in [low, high]."""
    steps = 2**BISECTIONS_PER_PASS
    exponents = F.transform(
        F.sequence(F.lit(0), F.lit(steps)),
        lambda step: low + step * ((high - low) / steps),
    )
    power = F.pow("tokens", "exponent")
    candidates = (
        sources.withColumn("exponent", F.explode(exponents))
        .groupBy("exponent")
        .agg(
            F.sum(power).alias("total_power"),
            F.sum("tokens").alias("total_tokens"),
            (F.log(F.sum(power)) - F.sum(power * F.log(power)) / F.sum(power)).alias(
                "entropy"
            ),
            (F.max(power / F.col("tokens")) * F.sum("tokens") / F.sum(power)).alias(
                "epochs"
            ),
        )
    )
    return sorted(candidates.collect())


def _sample_documents(doc_sizes: DataFrame, target: MixTarget, seed: int) -> DataFrame:
    """Build the ``mix_sources`` rows from materialized document sizes keyed by ``doc_id`` and ``occurrence``."""
    sources = stash(compute_source_weights(doc_sizes, target))
    block_hash, order_hash = (
        F.xxhash64(F.lit(f"{seed}:{salt}"), *DOCUMENT_KEY) for salt in range(2)
    )

    # Using sqrt(n) blocks keeps window partitions small: 100,000 rows for a source with ten billion documents.
    block = F.pmod(block_hash, F.ceil(F.sqrt("documents")))
    doc_blocks = lookup(
        doc_sizes, sources.select("source", "documents"), "source"
    ).withColumn("block", block)
    block_window = Window.partitionBy("source", "block").orderBy(
        order_hash, *DOCUMENT_KEY
    )
    doc_offsets = doc_blocks.withColumn(
        "start_in_block", _exclusive_cumsum("n_tokens", block_window)
    )

    sampled = lookup(
        doc_offsets,
        _sample_blocks(doc_blocks, sources, seed),
        ["source", "block"],
        "inner",
    )
    start = F.col("block_start") + F.col("start_in_block")
    progress = (start + F.col("n_tokens") / 2) / F.col("budget")
    return sampled.select(
        *DOCUMENT_KEY,
        "source",
        "n_tokens",
        "epoch",
        start.alias("start"),
        progress.alias("progress"),
        "weight",
        "exponent",
    ).where("progress < 1")


def _sample_blocks(doc_blocks: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Return one row per block and epoch in which the block starts within its source's budget."""
    blocks = doc_blocks.groupBy("source", "block").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    epochs = F.sequence(
        F.lit(0), F.floor(F.col("budget") / F.col("tokens")).cast("int")
    )
    order_hash = F.xxhash64("source", "epoch", "block", F.lit(seed))
    epoch_window = Window.partitionBy("source", "epoch").orderBy(order_hash, "block")
    return (
        lookup(blocks, sources, "source")
        .withColumn("epoch", F.explode(epochs))
        .withColumn(
            "block_start",
            F.col("epoch") * F.col("tokens")
            + _exclusive_cumsum("block_tokens", epoch_window),
        )
        .where("block_start < budget")
    )


def _exclusive_cumsum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(column)
