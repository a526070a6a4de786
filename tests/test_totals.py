"""Tests that merging totals and deriving features takes one shuffle and no extra sort."""

from propensa.operators.totals import event_totals, features_from_totals, merge_totals
from propensa.settings import DEFAULTS
from propensa.sources.extracts import Extracts
from propensa.sources.workspace import checkpoint
from tests.compare import get_physical_plan
from tests.deliveries import event, write_extracts
from tests.effort import measured


def cells(spark):
    """Return totals for one client whose top geo cell IDs are at the extremes of the int64 range."""
    cell_counts = f"({2**63 - 1}L, 9L), ({-(2**63)}L, 8L), ({1 - 2**63}L, 9L), (0L, 0L)"
    return spark.sql(
        f"""SELECT 'a' client_id, 'train' population, DATE '2022-12-31' cutoff, 'cell' part, item,
            bigint(NULL) rows, bigint(NULL) amounts, double(NULL) total, double(NULL) lowest,
            double(NULL) highest, tally, bigint(NULL) days, TIMESTAMP_NTZ '2022-12-01' last_time
        FROM VALUES {cell_counts} AS visits(item, tally)"""
    )


def test_top_cell_is_computed_without_sorting_stored_totals(spark):
    features = features_from_totals(checkpoint(cells(spark)), {}, DEFAULTS)
    assert "Sort" not in get_physical_plan(features)
    assert features.select("geo_top").first().geo_top == 1 - 2**63


def test_features_reuse_partitioning_of_merged_totals(spark):
    merged_df = merge_totals(cells(spark), cells(spark))
    features = features_from_totals(merged_df, {}, DEFAULTS).select("geo_cnt")
    assert get_physical_plan(features).count("Exchange") == 1
    assert features.first().geo_cnt == 52


def test_totals_are_expanded_per_cutoff_after_last_shuffle(spark, awkward_dir):
    plan = get_physical_plan(event_totals(Extracts(spark, awkward_dir), DEFAULTS))
    assert not any("cutoff" in line for line in plan.splitlines() if "Exchange" in line)


def test_active_days_share_shuffle_rows_with_event_type_totals(spark, tmp_path):
    transactions = [
        event("a", f"2022-{month:02d}-05", event_type=event_type, amount=1.0)
        for month in range(1, 11)
        for event_type in DEFAULTS.event_types
    ]
    extracts = Extracts(spark, write_extracts(tmp_path, {"trx_train": transactions}))
    with measured(spark) as metrics:
        totals = event_totals(extracts, DEFAULTS).collect()
    assert [row.total for row in totals if row.part == "type"] == [10.0] * 30
    assert [row.days.bit_count() for row in totals if row.part == "trx_days"] == [
        1
    ] * 30
    assert metrics.rows_shuffled == 2 * len(transactions)
