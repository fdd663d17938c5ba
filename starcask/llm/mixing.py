"""Mix sources to target weights by Pareto order sampling, using only built-in DataFrame functions.

A source whose target is 2.4 times its size contributes two guaranteed copies of every document. The
remaining 0.4 is sampled without replacement, following Rosén, "On sampling with probability
proportional to size" (1997): rank documents by the odds of a uniform random number divided by their
inclusion odds, and use the sum of the inclusion probabilities as the sample size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcask.llm.documents import deduplicate_by_id
from starcask.operators.joins import balanced_lookup, broadcast_if_small, join_groups
from starcask.operators.ordering import number_rows
from starcask.sources.folders import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Word count at which the default preference, which favours shorter documents, drops to 0.5.
_TYPICAL_DOC_WORDS = 1_000


@dataclass(frozen=True)
class MixConfig:
    """Mixing options other than the source weights.

    Attributes:
        share: Output word count as a multiple of the corpus word count.
        max_copies: Maximum copies per document, which also caps each source's contribution.
        preference: Score from 0 to 1, with null treated as 0. Higher scores make a document more
            likely to be sampled. The default favours shorter documents, which spreads the sampled
            words over more of them. The expression must depend only on the current row.
        tolerance: Allowed deviation of a source's fixed-size sample, as a fraction of its target.
            If exceeded, as in a source with few documents, the cutoff moves along the ranking. If
            the cutoff falls inside a long document, those ranked nearby make up the difference.
        seed: Random seed. Each random number depends only on the seed and the ``doc_id``.
    """

    share: float = 1.0
    max_copies: int = 3
    preference: Column | None = None
    tolerance: float = 0.01
    seed: int = 0


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with null last."""
    order = [F.asc_nulls_last("source")]
    sources = number_rows(
        docs.select("source").distinct(), "place", start=0, order=order
    )
    weight = F.get(F.lit(list(cycle)), (F.col("place") % len(cycle)).cast("int"))
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the number of copies of each document, given a ``weight`` for each ``source``.

    A source's word count deviates from its target by at most the tolerance plus half a document.
    Null is treated as a regular source. Sources without a positive weight contribute nothing, and
    multiple weights for a source are summed. Documents with no words, including null texts, get no
    copies. Rows with a null id are excluded, and duplicate ids keep the text that sorts first.

    Returns:
        One row per document with ``doc_id``, ``size`` in words, its source's ``source_size`` and
        ``target``, ``taken`` (the words it contributes), ``copies`` and ``source``.
    """
    plan = _sample_documents(deduplicate_by_id(docs), weights, config)
    return plan.withColumn("copies", _num_copies(F.col("sampled"))).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return one row per document copy as planned by `plan_mix`, numbered from 1 in ``copy``.

    The plan is reduced to one cutoff per source, and each document's odds are compared with it. This
    avoids shuffling texts at any corpus size, unless there are too many sources to broadcast.
    """
    docs = deduplicate_by_id(docs)
    # Wrap the join key in a struct so that null sources match.
    join_key = F.struct("source")
    cutoffs = materialize(
        _compute_cutoffs(_sample_documents(docs, weights, config))
    ).withColumn("source", join_key)
    rows = _measure_documents(docs, config, F.struct("*").alias("row")).withColumn(
        "source", join_key
    )
    rows = _with_pareto_odds(
        balanced_lookup(rows, {"source": cutoffs}, ["doc_id"]), config.seed
    )
    copy_number = F.explode(F.expr("IF(copies > 0, sequence(1, copies), NULL)")).alias(
        "copy"
    )
    return (
        rows.withColumn("copies", _num_copies(_is_within_cutoff()))
        .select("row", copy_number)
        .select(F.col("row").withField("copy", F.col("copy")).alias("row"))
        .select("row.*")
    )


def _measure_documents(
    docs: DataFrame, config: MixConfig, *extra_cols: Column
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``preference`` and any extra columns per document."""
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    override = (
        F.lit(None)
        if config.preference is None
        else F.coalesce(config.preference, F.lit(0))
    )
    preference = F.coalesce(
        "preference", _TYPICAL_DOC_WORDS / (_TYPICAL_DOC_WORDS + F.col("size"))
    )
    # Decimal sums do not depend on row order, which keeps reruns deterministic.
    clamped = F.greatest(F.least(preference, F.lit(1)), F.lit(0)).cast("decimal(5,4)")
    doc_stats = docs.select(
        "doc_id",
        "source",
        size.alias("size"),
        override.alias("preference"),
        *extra_cols,
    )
    return doc_stats.withColumn("preference", clamped)


def _sample_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each document's size, source quota, rank within its source and ``sampled`` flag."""
    doc_stats = materialize(_measure_documents(docs, config))
    quotas = broadcast_if_small(_compute_quotas(doc_stats, weights, config))
    ranked = _rank_by_odds(
        _with_pareto_odds(join_groups(doc_stats, quotas, ["source"]), config.seed)
    )
    tolerance_words = config.tolerance * F.col("target")
    return _adjust_for_boundary_docs(ranked, tolerance_words).withColumn(
        "sampled", _is_sampled(tolerance_words)
    )


def _num_copies(sampled: Column) -> Column:
    return F.when(F.col("size") > 0, F.col("certain") + sampled.cast("int")).otherwise(
        0
    )


def _compute_cutoffs(plan: DataFrame) -> DataFrame:
    """Reduce each source's sample to an inclusive cutoff (``last``) and an exception (``straddler``)."""
    is_boundary = F.expr("rank <=> pivot")
    last_sampled = F.max(
        F.when(F.col("sampled") & ~is_boundary, F.struct("odds", "doc_id"))
    )
    boundary_doc = F.max(F.when(is_boundary, F.struct("doc_id", "sampled")))
    by_source = plan.filter("size > 0").groupBy(
        "source", "certain", "fraction", "usual"
    )
    return by_source.agg(last_sampled.alias("last"), boundary_doc.alias("straddler"))


def _is_within_cutoff() -> Column:
    boundary_override = F.when(
        F.col("doc_id") == F.col("straddler.doc_id"), F.col("straddler.sampled")
    )
    return F.coalesce(
        boundary_override, F.struct("odds", "doc_id") <= F.col("last"), F.lit(False)
    )


def _compute_quotas(
    doc_stats: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``target`` as full copies (``certain``) plus a ``fraction`` to sample."""
    totals = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.count_if(F.col("size") > 0).alias("documents"),
        F.count("*").alias("rows"),
        F.expr("double(sum(if(size > 0, preference, 0)))").alias("preferences"),
        F.expr("double(sum(size * preference)) / greatest(sum(size), 1)").alias(
            "usual"
        ),
    )
    weight = F.greatest(F.sum(F.col("weight").cast("decimal(24,9)")), F.lit(0)).alias(
        "weight"
    )
    totals_with_weights = join_groups(
        totals, weights.groupBy("source").agg(weight), ["source"]
    )
    sources = materialize(totals_with_weights.fillna(0, "weight"))
    capacity = F.col("source_size") * config.max_copies
    target = F.least(
        capacity,
        F.col("weight") * _solve_words_per_weight(sources, capacity, config.share),
    )
    rate = F.col("target") / F.greatest("source_size", F.lit(1))
    expected_count = _inclusion_probability(F.col("preferences"), F.col("documents"))
    return (
        sources.withColumn("target", target)
        .withColumns(
            {"certain": F.floor(rate).cast("int"), "fraction": rate - F.floor(rate)}
        )
        .withColumn("sample_size", F.round(expected_count))
    )


def _solve_words_per_weight(
    sources: DataFrame, capacity: Column, share: float
) -> float:
    """Solve by water-filling: redistribute the excess of capped sources until no more reach capacity."""
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= capacity
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_level = (
            (share * total_words - (capped_words or 0)) / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _inclusion_probability(preference_sum: Column, num_docs: Column) -> Column:
    """Return the summed inclusion probability of documents, given the sum of their preferences.

    Each probability is the source's fraction, adjusted by the deviation from its word-weighted mean
    preference (``usual``). This keeps it between 0 and 1, and the expected word count on target.
    """
    fraction = F.col("fraction")
    return fraction * (
        num_docs + (1 - fraction) * (preference_sum - num_docs * F.col("usual"))
    )


def _with_pareto_odds(docs: DataFrame, seed: int) -> DataFrame:
    """Add the ranking key ``odds``, scaled by a per-source constant to be distributed like uniform odds."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5
    ) / 2**52
    pareto = F.try_divide(
        _odds(uniform), _odds(_inclusion_probability(F.col("preference"), F.lit(1)))
    )
    return docs.withColumn(
        "odds", F.coalesce(pareto * _odds(F.col("fraction")), _odds(uniform))
    )


def _odds(probability: Column) -> Column:
    return F.try_divide(probability, 1 - probability)


def _rank_by_odds(docs: DataFrame) -> DataFrame:
    """Add ``rank`` by ``odds`` within each source, and the inclusive running total ``words_so_far``.

    A source of n rows is split into sqrt(n) bands by odds. Documents are sorted only within a band
    and bands only within a source, so no task sorts more than about sqrt(n) rows of one source.
    """
    band = F.floor(F.ceil(F.sqrt("rows")) * (1 - 1 / (1 + F.col("odds"))))
    banded = docs.withColumn("band", F.struct("source", band.alias("number")))
    nonempty_count = F.count_if(F.col("size") > 0)
    source_window = Window.partitionBy("band.source").orderBy("band.number")
    offsets = (
        banded.groupBy("band")
        .agg(nonempty_count.alias("documents"), F.sum("size").alias("words"))
        .select(
            "band",
            (F.sum("documents").over(source_window) - F.col("documents")).alias(
                "documents_before"
            ),
            (F.sum("words").over(source_window) - F.col("words")).alias("words_before"),
        )
    )
    band_window = Window.partitionBy("band").orderBy("odds", "doc_id")
    return banded.join(offsets, "band").withColumns(
        {
            "rank": F.col("documents_before") + nonempty_count.over(band_window),
            "words_so_far": F.col("words_before") + F.sum("size").over(band_window),
        }
    )


def _overshoot() -> Column:
    """Return the number of words over quota if the sample ended with this document."""
    return F.col("words_so_far") - F.col("fraction") * F.col("source_size")


def _is_sampled(tolerance_words: Column) -> Column:
    """Decide inclusion by rank if the document's midpoint is near the cutoff, else by word count."""
    excess = _overshoot() - F.col("size") / 2
    return F.when(F.abs(excess) > tolerance_words, excess < 0).otherwise(
        F.expr("rank <= sample_size")
    )


def _adjust_for_boundary_docs(ranked: DataFrame, tolerance_words: Column) -> DataFrame:
    """Adjust ``words_so_far`` for a document that exceeds the tolerance on both sides of the cutoff.

    Each source has at most one such boundary document. If it is sampled, its words are added to the
    running totals of earlier documents. Otherwise, they are subtracted from those of later ones.
    """
    ranked = materialize(ranked.drop("band", "preference"))
    size = F.col("size")
    boundary_docs = ranked.filter(
        (_overshoot() > tolerance_words) & (size - _overshoot() > tolerance_words)
    ).select(
        "source",
        F.col("rank").alias("pivot"),
        F.when(_is_sampled(tolerance_words), size).otherwise(-size).alias("shift"),
    )
    is_affected = F.expr("IF(shift > 0, rank < pivot, rank > pivot)")
    adjusted_total = F.col("words_so_far") + F.when(
        is_affected, F.col("shift")
    ).otherwise(0)
    joined = join_groups(ranked, broadcast_if_small(boundary_docs), ["source"])
    return joined.withColumn("words_so_far", adjusted_total)
