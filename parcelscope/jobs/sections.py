"""The standard analysis: nineteen results in six sections, saved so that a run can resume."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.analyses.capacity.growth import capacity_runway, weekly_growth
from parcelscope.analyses.drivers.leaderboards import driver_leaderboard
from parcelscope.analyses.drivers.tenure import success_by_tenure
from parcelscope.analyses.failures.reasons import failure_reasons, failures_by_zone
from parcelscope.analyses.failures.reattempts import reattempt_cost
from parcelscope.analyses.failures.timing import failures_by_weekday
from parcelscope.analyses.kpis import headline
from parcelscope.analyses.quality import consistency
from parcelscope.analyses.stations.scorecard import (
    capacity_utilization,
    station_scorecard,
)
from parcelscope.network import Network
from parcelscope.operators.aggregates import union_all
from parcelscope.plans.counts import SUCCESS_COUNTS, VOLUME_COUNTS, precompute_counts
from parcelscope.schema import FAILURE_REASONS, TABLES
from parcelscope.sources.files import fingerprint_files
from parcelscope.sources.results import OutputFolder
from parcelscope.sources.tables import (
    InputError,
    locate_dataset,
    read_network,
    require_tables,
)
from parcelscope.workspace import map_concurrently

log = logging.getLogger(__name__)

Analysis = Callable[[Network], DataFrame]

# Each result is saved under the name of the function that computes it.
SECTIONS: dict[str, tuple[Analysis, ...]] = {
    "quality": (
        consistency.table_row_counts,
        consistency.orphan_packages,
        consistency.packages_without_attempts,
        consistency.status_reason_violations,
        consistency.duplicate_attempts,
    ),
    "network": (
        headline.first_attempt_success,
        headline.on_time_delivery,
        headline.weekly_volume,
        headline.undelivered_rate,
    ),
    "stations": (station_scorecard, capacity_utilization),
    "failures": (
        failure_reasons,
        failures_by_zone,
        failures_by_weekday,
        reattempt_cost,
    ),
    "drivers": (success_by_tenure, driver_leaderboard),
    "capacity": (weekly_growth, capacity_runway),
}
# The counts that each section is made of. Computing them together saves a join for each.
SECTION_COUNTS = {
    "quality": ("packages", "attempted"),
    "network": ("packages", "delivered_packages", "on_time"),
    "stations": VOLUME_COUNTS + SUCCESS_COUNTS,
    "failures": ("failures", "second_attempts", *FAILURE_REASONS),
    "drivers": SUCCESS_COUNTS,
    "capacity": VOLUME_COUNTS,
}
# The sections that also count attempts by kind, without any join.
_SECTIONS_BY_KIND = {"quality", "network", "failures"}


def save_section(
    network: Network, output: OutputFolder, section: str
) -> dict[str, DataFrame]:
    """Replace the results of one section, and return them as read back."""
    return output.save_all(
        {analysis.__name__: analysis(network) for analysis in SECTIONS[section]}
    )


def run_full_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sections: Sequence[str] = tuple(SECTIONS),
) -> DataFrame:
    """Save the results of the chosen sections, quality first, and list their row counts.

    A result is marked finished only once it is whole, together with a fingerprint of the input
    files. Running again skips the finished results, unless the input has changed since. Findings
    of the audit are saved like any other result and do not stop the run.

    Raises:
        InputError: A section is unknown, or a table or declared column is missing.
    """
    if not sections or set(sections) - set(SECTIONS):
        raise InputError(
            f"Choose sections among {', '.join(SECTIONS)}, not {list(sections)}"
        )
    require_tables(spark, data_dir)
    output = OutputFolder(spark, output_dir, data_dir)
    network = read_network(spark, data_dir)
    source = fingerprint_files(
        spark, [locate_dataset(spark, data_dir, table.name)[0] for table in TABLES]
    )

    chosen = {
        a: section
        for section in SECTIONS
        if section in sections
        for a in SECTIONS[section]
    }
    pending = [
        analysis
        for analysis in chosen
        if not output.is_finished(analysis.__name__, source)
    ]
    log.info("%d of %d results are still to be saved", len(pending), len(chosen))
    if len(pending) > 1:
        due = {chosen[analysis] for analysis in pending}
        counts = chain(*(SECTION_COUNTS[section] for section in due))
        network = precompute_counts(
            network, counts, with_kinds=bool(due & _SECTIONS_BY_KIND)
        )

    def finish(analysis: Analysis) -> None:
        output.save(analysis.__name__, analysis(network))
        output.mark_finished(analysis.__name__, source)

    map_concurrently(spark, finish, [a for a in pending if chosen[a] == "quality"])
    map_concurrently(spark, finish, [a for a in pending if chosen[a] != "quality"])

    def row_count(analysis: Analysis) -> DataFrame:
        return output.read(analysis.__name__).agg(
            F.lit(chosen[analysis]).alias("section"),
            F.lit(analysis.__name__).alias("result_name"),
            F.count("*").alias("row_count"),
        )

    return union_all(map_concurrently(spark, row_count, chosen))
