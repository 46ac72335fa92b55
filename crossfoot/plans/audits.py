"""Table comparisons that persist summaries, findings or watermarks in a workspace."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame

from crossfoot.cycle import Cycle
from crossfoot.operators import checksums, diff, sketches
from crossfoot.operators.compare import TablePair, classify_keys, classify_updated_keys
from crossfoot.plans.workspace import Workspace
from crossfoot.sources.frames import create_small_df
from crossfoot.sources.scratch import materialize


def compare_cells(
    workspace: Workspace,
    pair: TablePair,
    tolerances: Mapping[str, Decimal] | None = None,
) -> DataFrame:
    """Return the cells that differ. Unmatched keys are saved to the `unpaired_keys` table instead."""
    discrepancies = materialize(diff.find_key_discrepancies(pair, tolerances))
    workspace.save("unpaired_keys", diff.unpaired_keys(discrepancies))
    return diff.get_differing_cells(discrepancies, pair.keys)


def compare_key_ranges(
    workspace: Workspace, pair: TablePair, width: int = 100
) -> DataFrame:
    """Compute and save key-range checksums for each side independently, then compare them."""
    fingerprints = pair.on_both(
        lambda df: checksums.compute_range_fingerprints(
            df, pair.key, pair.columns, width
        )
    )
    source = workspace.save("source_checksums", fingerprints.source)
    target = workspace.save("target_checksums", fingerprints.target)
    return checksums.compare_fingerprints(source, target, "range_no")


def estimate_key_overlap(workspace: Workspace, pair: TablePair) -> DataFrame:
    """Save a sketch of each side's keys, and estimate the key overlap from the sketches alone."""
    source_sketch = workspace.save(
        "source_sketch", sketches.build_key_sketch(pair.source, pair.key)
    )
    target_sketch = workspace.save(
        "target_sketch", sketches.build_key_sketch(pair.target, pair.key)
    )
    return sketches.estimate_overlap(source_sketch, target_sketch)


def screen_missing_keys(workspace: Workspace, pair: TablePair) -> DataFrame:
    """Save a Bloom filter of the target keys, and return source keys that are definitely missing."""
    bloom_filter = workspace.save(
        "target_key_filter", sketches.build_bloom_filter(pair.target, pair.key)
    )
    return sketches.find_keys_not_in_filter(pair.source, pair.key, bloom_filter)


def audit_sample(
    workspace: Workspace, pair: TablePair, fraction: float = 0.1
) -> DataFrame:
    """Save the verdicts for a deterministic sample of keys, and return the bad-key rate."""
    verdicts = classify_keys(sketches.sample_keys(pair, fraction)).filter(
        "verdict <> 'target_only'"
    )
    return sketches.compute_bad_key_rate(workspace.save("sampled_keys", verdicts))


class IncrementalCheck:
    """Rechecks only the keys updated since the previous run, tracked by a stored watermark."""

    def __init__(self, workspace: Workspace) -> None:
        self._workspace = workspace
        self._progress = workspace.table("incremental/progress")

    def previous_run(self) -> dt.datetime:
        """Return the watermark: the time up to which keys have been checked."""
        return dt.datetime.fromisoformat(self._progress.read().first().run_time)

    def start_from(self, run_time: dt.datetime) -> None:
        """Initialize the watermark to the time of the last full check, unless it is already set."""
        self._progress.create(self._as_progress(run_time))

    def run(self, pair: TablePair, stamp: str, cycle: Cycle) -> DataFrame:
        """Save and return the run's verdicts. The watermark advances only after they are written.

        Each run writes its own table. Repeating a completed run just reads that table.
        """
        run_time = cycle.run_time.astimezone(dt.timezone.utc)
        verdicts_table = self._workspace.table(
            f"incremental/verdicts_{run_time:%Y%m%dT%H%M%S}"
        )
        if (watermark := self.previous_run()) < run_time:
            verdicts_table.overwrite(classify_updated_keys(pair, stamp, watermark))
            self._progress.overwrite(self._as_progress(run_time))
        return verdicts_table.read()

    def _as_progress(self, run_time: dt.datetime) -> DataFrame:
        return create_small_df(
            self._progress.spark, "run_time string", run_time=[run_time.isoformat()]
        )
