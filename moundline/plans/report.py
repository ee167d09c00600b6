"""Compute and save the data for each chart in the analysis report from the stored profiles."""

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from moundline.operators import analyses
from moundline.session import map_concurrently
from moundline.sources.processed import (
    BATTER_BY_PITCH,
    BATTER_OVERALL,
    BATTER_VS_HAND,
    PITCHER_BY_PITCH,
    PITCHER_OVERALL,
    PROFILE_TABLES,
    load_tables,
)
from moundline.sources.schemas import create_small_dataframe
from moundline.sources.scratch import cached
from moundline.sources.tables import table_path, write_empty_result, write_table

log = logging.getLogger(__name__)


class Analysis(NamedTuple):
    """An analysis function and the names of its input tables, in argument order."""

    compute: Callable[..., DataFrame]
    reads: Sequence[str]


ANALYSES = {
    compute.__name__: Analysis(compute, input_names)
    for compute, *input_names in (
        (analyses.velocity_matrix, PITCHER_BY_PITCH),
        (analyses.stuff_command_quadrants, PITCHER_OVERALL),
        (analyses.arsenal_profile, PITCHER_BY_PITCH),
        (analyses.contact_quality_view, BATTER_BY_PITCH),
        (analyses.discipline_view, BATTER_OVERALL),
        (analyses.platoon_advantage, BATTER_VS_HAND),
        (analyses.platoon_matrix, BATTER_VS_HAND, BATTER_OVERALL),
        (analyses.velocity_contact_pairs, PITCHER_OVERALL, BATTER_OVERALL),
        (analyses.league_pitch_mix, PITCHER_BY_PITCH),
        (analyses.power_contact_quadrants, BATTER_OVERALL),
        (analyses.count_woba_distribution, BATTER_OVERALL),
        (analyses.pressure_trend, PITCHER_OVERALL, BATTER_OVERALL),
    )
}


def run_analysis_report(
    spark: SparkSession,
    processed_folder: str,
    report_folder: str,
    analysis_specs: Mapping[str, Analysis] = ANALYSES,
) -> DataFrame:
    """Run and save every analysis, and return the status of each: saved, empty or failed.

    A failed analysis is logged and does not stop the others, but a missing input table aborts
    the run. Empty and failed analyses end up with no dataset, even if an earlier run wrote one.
    """
    tables = load_tables(spark, processed_folder, PROFILE_TABLES)

    def run_analysis(name: str) -> tuple[str, str, int]:
        compute, input_names = analysis_specs[name]
        try:
            with cached(compute(*(tables[table] for table in input_names))) as result:
                if row_count := result.count():
                    write_table(result, report_folder, name)
                    return name, "saved", row_count
            status = "empty"
        except Exception:
            log.exception("analysis %s failed", name)
            status = "failed"
        write_empty_result(spark, table_path(report_folder, name))
        return name, status, 0

    schema = {"analysis": "string", "status": "string", "row_count": "bigint"}
    return create_small_dataframe(
        spark, map_concurrently(spark, run_analysis, analysis_specs), schema
    )
