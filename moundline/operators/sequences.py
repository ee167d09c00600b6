"""Pitch sequences and count transitions within at-bats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundline.functions.aggregates import mean, share_of_total
from moundline.functions.flags import (
    LEGAL_COUNTS,
    MAX_BALLS,
    MAX_STRIKES,
    is_legal_count,
    result_flags,
)
from moundline.operators.ordering import Groups
from moundline.operators.pitches import deduplicate_pitches, group_by_outing
from moundline.operators.relational import with_global_aggregates
from moundline.sources.schemas import AT_BAT_KEY
from moundline.sources.scratch import materialize

# The values of `description` that advance the count. A foul adds a strike only before two strikes.
BALL_DESCRIPTIONS = ("ball", "blocked_ball")
STRIKE_DESCRIPTIONS = (
    "called_strike",
    "swinging_strike",
    "swinging_strike_blocked",
    "foul_tip",
    "foul_bunt",
)

MAX_BROADCAST_EXAMPLES = 100_000


def pitch_transitions(pitches: DataFrame) -> DataFrame:
    """Count each pitcher's pitch-type transitions, with the whiff rate on the second pitch."""
    valid_pitches = pitches.filter("pitcher IS NOT NULL AND pitch_type IS NOT NULL")
    is_whiff = result_flags()["is_whiff"].alias("is_whiff")
    at_bats = Groups.of(pitches, [*AT_BAT_KEY, "pitcher"])
    to_type = F.col("pitch_type").alias("to_type")
    deduped = deduplicate_pitches(
        valid_pitches, "pitcher", to_type, is_whiff, within=at_bats
    )
    lag_columns = {"from_type": "to_type", "from_number": "pitch_number"}
    lagged = at_bats.with_previous(deduped, ["pitch_number"], lag_columns)
    return (
        lagged.filter("pitch_number = bigint(from_number) + 1")
        .groupBy("pitcher", "from_type", "to_type")
        .agg(F.count("*").alias("transitions"), mean("is_whiff").alias("whiff_rate"))
        .withColumn("share", share_of_total("transitions", ["pitcher", "from_type"]))
        .select("pitcher", "from_type", "to_type", "transitions", "share", "whiff_rate")
    )


def _complete_at_bats(pitches: DataFrame) -> DataFrame:
    """Return finished at-bats with no missing pitch or pitch type, each with a sequence hash."""
    return (
        pitches.groupBy(*AT_BAT_KEY)
        .agg(
            F.expr("bit_xor(xxhash64(pitch_number, pitch_type)) AS signature"),
            F.expr(
                """min(pitch_number) = 1
                   AND max(pitch_number) = count(pitch_type)
                   AND max(pitch_number) = max(pitch_number) FILTER (WHERE ended) AS complete"""
            ),
        )
        .filter("complete")
    )


def find_frequent_sequences(
    pitches: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Find the full pitch sequences that make up at least ``min_support`` of complete at-bats.

    At-bats are counted by a 64-bit signature to avoid building and shuffling a pitch list for
    each. At most ``1 / min_support`` signatures are frequent, and each one's sequence is
    reconstructed from a single example at-bat.
    """
    ends_at_bat = F.isnotnull("events").alias("ended")
    deduped = deduplicate_pitches(
        pitches, "pitch_type", ends_at_bat, within=Groups.of(pitches, AT_BAT_KEY)
    )
    signatures = (
        _complete_at_bats(deduped)
        .groupBy("signature")
        .agg(
            F.count("*").alias("at_bats"),
            *(F.first(key).alias(key) for key in AT_BAT_KEY),
        )
    )
    examples = with_global_aggregates(
        signatures, total_at_bats=F.sum("at_bats")
    ).filter(F.col("at_bats") / F.col("total_at_bats") >= min_support)
    if min_support * MAX_BROADCAST_EXAMPLES >= 1:
        examples = F.broadcast(examples)
    sorted_pitches = F.sort_array(F.collect_set(F.struct("pitch_number", "pitch_type")))
    return (
        pitches.join(examples, list(AT_BAT_KEY))
        .groupBy("signature", "at_bats", "total_at_bats")
        .agg(F.array_join(sorted_pitches["pitch_type"], ">").alias("pitch_sequence"))
        .select("pitch_sequence", "at_bats", "total_at_bats")
    )


def _aggregate_count_transitions(pitches: DataFrame) -> DataFrame:
    """Aggregate per pitcher and count: all pitches, those that exit the count, balls and strikes."""
    is_foul = F.col("description") == "foul"
    transition = (
        F.when(F.col("description").isin(*BALL_DESCRIPTIONS), "ball")
        .when(is_foul & (F.col("strikes") == MAX_STRIKES), "stay")
        .when(is_foul | F.col("description").isin(*STRIKE_DESCRIPTIONS), "strike")
        .otherwise("end")
    )
    valid_pitches = pitches.filter(
        "pitcher IS NOT NULL AND description IS NOT NULL"
    ).filter(is_legal_count())
    columns = ("pitcher", "balls", "strikes", transition.alias("move"))
    return (
        deduplicate_pitches(valid_pitches, *columns, within=group_by_outing(pitches))
        .groupBy(
            "pitcher", F.expr("concat(int(balls), '_', int(strikes))").alias("state")
        )
        .agg(
            F.expr("count(*) AS thrown"),
            F.expr("count_if(move <> 'stay') AS leaving"),
            F.expr("count_if(move = 'ball') AS to_ball"),
            F.expr("count_if(move = 'strike') AS to_strike"),
        )
    )


def _outcome_probability(outcome: str, balls: int, strikes: int) -> Column:
    """Derive an outcome's probability in one count from those after a ball and after a strike."""
    is_walk = int(outcome == "walk")
    is_strikeout = int(outcome == "strikeout")
    after_ball = is_walk if balls == MAX_BALLS else f"{outcome}_{balls + 1}_{strikes}"
    after_strike = (
        is_strikeout if strikes == MAX_STRIKES else f"{outcome}_{balls}_{strikes + 1}"
    )
    transitions = f"moves_{balls}_{strikes}"
    weighted_sum = f"{transitions}.to_ball * {after_ball} + {transitions}.to_strike * {after_strike}"
    return F.expr(f"coalesce(try_divide({weighted_sum}, {transitions}.leaving), 0D)")


def count_outcome_chances(pitches: DataFrame) -> DataFrame:
    """Compute the probability that an at-bat ends in a strikeout or walk, per pitcher and count.

    The count is a Markov chain whose only self-loop is the two-strike foul. Excluding those fouls
    from the denominator removes the loop, so the probabilities are solved exactly by backward
    induction from a full count. Counts in which a pitcher never threw fall back to the league's
    transition rates.
    """
    metrics = ("thrown", "leaving", "to_ball", "to_strike")
    by_state = F.map_from_entries(F.collect_list(F.struct("state", F.struct(*metrics))))
    transitions = materialize(_aggregate_count_transitions(pitches))
    league = transitions.groupBy("state").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )

    states = [f"{balls}_{strikes}" for balls, strikes in LEGAL_COUNTS]
    chain = (
        transitions.groupBy("pitcher")
        .agg(by_state.alias("own"))
        .withColumn("league", league.agg(by_state).scalar())
        .withColumns(
            {
                f"moves_{s}": F.expr(f"coalesce(own['{s}'], league['{s}'])")
                for s in states
            }
        )
    )
    for depth in range(MAX_BALLS + MAX_STRIKES, -1, -1):
        chain = chain.withColumns(
            {
                f"{outcome}_{balls}_{strikes}": _outcome_probability(
                    outcome, balls, strikes
                )
                for balls, strikes in LEGAL_COUNTS
                if balls + strikes == depth
                for outcome in ("strikeout", "walk")
            }
        )
    count_structs = [
        F.expr(
            f"""struct({balls} AS balls, {strikes} AS strikes,
                       coalesce(own['{state}'].thrown, 0) AS pitch_count,
                       strikeout_{state} AS strikeout_chance, walk_{state} AS walk_chance)"""
        )
        for (balls, strikes), state in zip(LEGAL_COUNTS, states)
    ]
    return chain.select("pitcher", F.inline(F.array(*count_structs)))
