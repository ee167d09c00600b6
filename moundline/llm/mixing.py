"""Mix sources to target weights using Poisson resampling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundline.llm.frames import repeat_rows, text_size, unpack_row
from moundline.sources.scratch import ScratchTables, materialize

# Counts more than this many standard deviations from the mean are too rare to sample with a hash.
_POISSON_TAIL_WIDTH = 10


def _source_weight(
    weights: Mapping[str | None, float] | None, temperature: float
) -> Column:
    if weights is None:
        return F.pow("size", F.lit(1 / temperature))
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    sources = F.lit(list(by_source)).cast("array<string>")
    mapped_weight = F.try_element_at(
        F.map_from_arrays(sources, F.lit(list(by_source.values()))), "source"
    )
    null_source_weight = F.when(
        F.col("source").isNull(), F.lit(float(weights.get(None, 0)))
    )
    return F.coalesce(null_source_weight, mapped_weight, F.lit(0.0))


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return each ``source`` with its ``size`` in bytes, ``target_share`` and sampling ``rate``.

    The mixture targets ``epochs`` times the corpus size, split among the sources present in
    proportion to ``weights``; unlisted sources get zero weight. Without ``weights``, a source's
    weight is its size to the power ``1 / temperature``, which balances large and small sources.
    """
    with ScratchTables(documents.sparkSession) as scratch:
        sizes = scratch.store(
            documents.groupBy(F.col(source).cast("string").alias("source"))
            .agg(F.sum(text_size(F.col(text))).alias("size"))
            .withColumn("weight", _source_weight(weights, temperature))
        )
        total_size, total_weight = sizes.agg(F.sum("size"), F.sum("weight")).first()
        share = F.col("weight") / (total_weight or 1.0)
        rate = share * (epochs * (total_size or 0)) / F.col("size")
        return materialize(
            sizes.select(
                "source", "size", share.alias("target_share"), rate.alias("rate")
            )
        )


def with_poisson_cdf(rates: DataFrame) -> DataFrame:
    """Add ``cdf``, the Poisson CDF with mean ``rate``, starting at the count ``fewest``.

    Masses are computed relative to the first one and then normalized, to avoid underflow.
    """
    rate = F.col("rate")
    tail_width = _POISSON_TAIL_WIDTH * (F.sqrt(rate) + 1)
    min_count = F.greatest(F.floor(rate - tail_width), F.lit(0))

    def add_mass(acc: Column, count: Column) -> Column:
        mass = acc["mass"] * rate / count
        sums = F.array_append(acc["sums"], F.element_at(acc["sums"], -1) + mass)
        return F.struct(mass.alias("mass"), sums.alias("sums"))

    def normalize(acc: Column) -> Column:
        return F.transform(
            acc["sums"], lambda total: total / F.element_at(acc["sums"], -1)
        )

    initial = F.struct(F.lit(1.0).alias("mass"), F.array(F.lit(1.0)).alias("sums"))
    cdf = F.aggregate(
        F.sequence(min_count + 1, F.ceil(rate + tail_width)),
        initial,
        add_mass,
        normalize,
    )
    return rates.withColumns({"fewest": min_count, "cdf": cdf})


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Upsample or downsample each source to its target share, and shuffle the row order.

    A hash of the seed, id and text gives each document a quantile in the Poisson distribution whose
    mean is its source's rate (see ``compute_sampling_rates``). This sets the number of copies,
    which are numbered from 0 in ``copy``. The result is sorted by ``shuffle_key``, a hash of each
    copy, so it is deterministic across partitionings and retries.

    Documents with a null source form one source, keyed by ``None`` in ``weights``. A null text has
    the size of an empty one, long texts count in full, and null ids need no special handling.
    Duplicate rows all get the same count. Existing ``copy`` and ``shuffle_key`` columns are
    overwritten, all others pass through, and empty input produces an empty result.
    """
    rates = compute_sampling_rates(
        documents, weights, temperature, epochs, source, text
    )
    source_cdfs = materialize(with_poisson_cdf(rates).select("source", "fewest", "cdf"))
    max_copies = source_cdfs.agg(F.max(F.col("fewest") + F.size("cdf"))).first()[0] or 0
    rows = documents.select(
        F.struct("*").alias("row"),
        F.col(source).cast("string").alias("origin"),
        F.xxhash64(F.lit(seed), key, F.col(text).cast("string")).alias("draw"),
    )
    quantile = (F.shiftrightunsigned("draw", 12) + 0.5) / 2**52
    n_copies = F.col("fewest") + F.size(F.filter("cdf", lambda prob: prob <= quantile))
    with_counts = rows.join(
        source_cdfs, F.col("origin").eqNullSafe(F.col("source"))
    ).select("row", "draw", n_copies.alias("copies"))
    resampled = repeat_rows(with_counts, max_copies).withColumn(
        "shuffle_key", F.xxhash64("draw", "copy")
    )
    return unpack_row(resampled, "copy", "shuffle_key").orderBy("shuffle_key")
