"""Publish the daily and weekly Gold marts, either by full rebuild or by incremental refresh from Silver."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.periods import list_mondays_in_month, month_start
from ledgerloom.models import gold
from ledgerloom.operators.joins import (
    null_safe_semi_join,
    broadcast_if_small,
    join_group_values,
)
from ledgerloom.plans.merges import compute_weekly_changes
from ledgerloom.plans.run import Run, logged_step
from ledgerloom.runtime.frames import collect_distinct_dates
from ledgerloom.runtime.workspace import materialize, get_shared_folder
from ledgerloom.sources.lake import Lake
from ledgerloom.sources.table import Table

DAILY_MODEL = "gold_daily_summary"
WEEKLY_MODEL = "gold_weekly_account_summary"


class PublishError(RuntimeError):
    """Raised when a mart cannot be built. Readers still see its previous version."""


def publish_daily(
    lake: Lake, facts_df: DataFrame, run: Run, batch_id: str | None = None
) -> None:
    """Overwrite the daily mart with the summary of ``facts_df``."""
    with _publish_step(lake, DAILY_MODEL, lake.gold_daily, run) as with_audit_columns:
        lake.gold_daily.overwrite(
            with_audit_columns(gold.build_daily_summary(facts_df)), batch_id
        )


def publish_weekly(
    lake: Lake,
    facts_df: DataFrame,
    history_df: DataFrame,
    run: Run,
    batch_id: str | None = None,
    made_from: dict | None = None,
) -> None:
    """Overwrite the weekly mart from ``facts_df`` and ``history_df``, also storing the totals used for its averages."""
    with _publish_step(lake, WEEKLY_MODEL, lake.gold_weekly, run) as with_audit_columns:
        mart_df = _with_month(
            gold.build_weekly_mart(gold.compute_weekly_totals(facts_df), history_df)
        )
        lake.gold_weekly.overwrite(
            with_audit_columns(lake.gold_weekly.clustered(mart_df)), batch_id, made_from
        )


def publish_marts(
    lake: Lake,
    facts_df: DataFrame,
    history_df: DataFrame,
    run: Run,
    batch_id: str | None = None,
) -> None:
    """Publish the daily mart, then the weekly mart. A failure stops the run but does not roll back a published mart."""
    publish_daily(lake, facts_df, run, batch_id)
    publish_weekly(lake, facts_df, history_df, run, batch_id)


def rebuild_marts(lake: Lake, run: Run) -> None:
    """Fully rebuild both marts from Silver, regardless of their current state."""
    facts_df = lake.silver_transactions.read()
    publish_daily(lake, facts_df, run)
    publish_weekly(
        lake,
        facts_df,
        lake.silver_accounts.read(),
        run,
        made_from=_get_silver_versions(lake),
    )


def refresh_marts(lake: Lake, run: Run) -> None:
    """Refresh the daily mart, then the weekly mart, from Silver. A mart that is up to date is skipped.

    If Silver has only gained load dates and account files, the refresh is incremental: new totals are added to the
    stored ones without rereading older facts, even for late-arriving rows. Any other change, such as a replay,
    triggers a full rebuild.
    """
    _refresh_daily(lake, run)
    _refresh_weekly(lake, run)


def get_published_load_dates(lake: Lake) -> set[date]:
    """Return the load dates whose facts are included in the weekly mart, which is published last."""
    made_from = lake.gold_weekly.version().made_from
    return (
        lake.silver_transactions.version(made_from["facts"]).partitions
        if made_from
        else set()
    )


def _get_silver_versions(lake: Lake) -> dict[str, int]:
    return {
        "facts": lake.silver_transactions.version().number,
        "accounts": lake.silver_accounts.version().number,
    }


def _get_incremental_facts(lake: Lake, table: Table) -> DataFrame | None:
    """Return the facts added since ``table`` was built, or None if it needs a full rebuild."""
    made_from = table.version().made_from
    return made_from and lake.silver_transactions.read_added_since(made_from["facts"])


def _refresh_daily(lake: Lake, run: Run) -> None:
    silver_versions = {"facts": lake.silver_transactions.version().number}
    totals_table = lake.gold_daily_totals
    if lake.gold_daily.version().made_from == silver_versions:
        return
    with _publish_step(lake, DAILY_MODEL, lake.gold_daily, run) as with_audit_columns:
        if (new_facts_df := _get_incremental_facts(lake, totals_table)) is None:
            totals_df = gold.compute_daily_totals(lake.silver_transactions.read())
        else:
            totals_df = gold.merge_daily_totals(
                totals_table.read().unionByName(gold.compute_daily_totals(new_facts_df))
            )
        totals_table.overwrite(totals_df, made_from=silver_versions)
        mart_df = gold.build_daily_mart(totals_table.read()).select(
            *gold.DAILY_COLUMNS, *gold.PERIOD_COLUMNS
        )
        lake.gold_daily.overwrite(
            with_audit_columns(mart_df), made_from=silver_versions
        )


def _refresh_weekly(lake: Lake, run: Run) -> None:
    mart = lake.gold_weekly
    history = lake.silver_accounts
    silver_versions = _get_silver_versions(lake)
    made_from = mart.version().made_from
    if made_from == silver_versions:
        return
    new_facts_df = _get_incremental_facts(lake, mart)
    old_lineage = made_from and history.version(made_from["accounts"]).made_from
    new_lineage = history.version().made_from
    if (
        new_facts_df is None
        or not old_lineage
        or not new_lineage
        or old_lineage["withdrawn"] != new_lineage["withdrawn"]
    ):
        publish_weekly(
            lake,
            lake.silver_transactions.read(),
            history.read(),
            run,
            made_from=silver_versions,
        )
        return

    def read_stored_rows(weeks: set[date | None], keys_df: DataFrame) -> DataFrame:
        return null_safe_semi_join(
            mart.read({week and week.replace(day=1) for week in weeks}), keys_df
        )

    stored_weeks = [
        monday
        for month in mart.partitions() - {None}
        for monday in list_mondays_in_month(month)
    ]
    new_snapshots_from = min(
        map(
            date.fromisoformat, set(new_lineage["landed"]) - set(old_lineage["landed"])
        ),
        default=None,
    )
    with _publish_step(
        lake, WEEKLY_MODEL, mart, run
    ) as with_audit_columns, get_shared_folder(lake.spark).scratch() as scratch:
        changed_df = compute_weekly_changes(
            read_stored_rows,
            stored_weeks,
            new_facts_df,
            history.read(),
            new_snapshots_from,
            scratch,
        )
        changed_df = materialize(with_audit_columns(_with_month(changed_df)), scratch)
        months = collect_distinct_dates(changed_df, mart.partition_by)
        keys_df = broadcast_if_small(changed_df.select(*gold.WEEKLY_KEY))
        unchanged_df = join_group_values(
            mart.read(months), keys_df, gold.WEEKLY_KEY, "anti"
        )
        mart.overwrite_partitions(
            unchanged_df.unionByName(mart.clustered(changed_df)),
            months,
            made_from=silver_versions,
        )


def _with_month(weekly_df: DataFrame) -> DataFrame:
    return weekly_df.select(
        *gold.WEEKLY_STATE_COLUMNS, month_start("week_start_date").alias("month")
    )


@contextmanager
def _publish_step(
    lake: Lake, model: str, table: Table, run: Run
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Log a step that publishes ``table``. Yields a function that adds the run ID and timestamp audit columns."""
    with logged_step(lake, run, model, "GOLD") as step:
        try:
            yield lambda df: df.withColumns(
                {"_computed_at": F.lit(step.started_at), "_run_id": F.lit(run.run_id)}
            )
        except Exception as error:
            raise PublishError(f"{model} was not published: {error}") from error
        step.records_written = table.read().count()
