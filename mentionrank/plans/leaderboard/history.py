"""Leaderboard history: backfills, week-over-week changes and state updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mentionrank.defaults import CatalogSettings
from mentionrank.operators import leaderboard
from mentionrank.operators.counts import detect_spikes
from mentionrank.operators.editions import correct_years
from mentionrank.plans import views
from mentionrank.session import materialize, run_concurrently
from mentionrank.sources.datasets import resolve_run_stamp
from mentionrank.sources.inputs import Inputs
from mentionrank.sources.lake import Lake


def backfill_leaderboards(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    run_id: str | None = None,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Rebuild the leaderboards of past counting runs with the current catalog and exclusions.

    Writes one snapshot per run. If ``run_id`` is given, only that run's snapshot is overwritten.
    """
    inputs = Inputs(spark, input_dir, settings)
    snapshots = Lake(spark, lake_dir).backfilled_boards
    book_counts = inputs.read("book_counts")
    if run_id is None:
        boards = materialize(views.build_leaderboards_by_run(inputs, book_counts))
        snapshots.write_runs(boards, "run_id")
        return boards
    board = views.build_leaderboards_by_run(
        inputs, book_counts.filter(col("run_id") == run_id)
    )
    return snapshots.write(board, run_id).select(lit(run_id).alias("run_id"), "*")


def leaderboard_movers(
    spark: SparkSession, input_dir: str, settings: CatalogSettings = CatalogSettings()
) -> DataFrame:
    """Report leaderboard entries, exits and rank changes between consecutive runs."""
    inputs = Inputs(spark, input_dir, settings)
    book_counts = inputs.read("book_counts")
    runs = book_counts.select("run_id").distinct()
    return leaderboard.compute_rank_changes(
        views.build_leaderboards_by_run(inputs, book_counts), runs
    )


def upsert_board_state(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    run_stamp: str | None = None,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Update the served leaderboard's state from the latest run, once for each mode.

    ``refresh`` inserts new books and leaves existing rows unchanged, keeping a live page stable.
    ``rebuild`` overwrites the state. Missing state is initialized from the previous run's leaderboard.
    """
    inputs = Inputs(spark, input_dir, settings)
    lake = Lake(spark, lake_dir)
    stamp = resolve_run_stamp(run_stamp)
    book_counts = inputs.read("book_counts")
    run_id = col("run_id")
    recent_runs = [
        row.run_id
        for row in book_counts.select(run_id).distinct().sort(run_id.desc()).take(2)
    ]
    boards = materialize(
        views.build_leaderboards_by_run(
            inputs, book_counts.filter(run_id.isin(recent_runs))
        )
    )
    latest_board = boards.filter(run_id.isin(recent_runs[:1]))
    previous_board = boards.filter(run_id.isin(recent_runs[1:]))

    def update_state(mode: str) -> DataFrame:
        table = lake.board_states[mode]
        state = table.read() if table.current() else previous_board
        updated_state = leaderboard.upsert_state(
            state, latest_board, rebuild=mode == "rebuild"
        )
        return table.publish(updated_state, stamp).select(lit(mode).alias("mode"), "*")

    refreshed, rebuilt = run_concurrently(
        spark, lambda: update_state("refresh"), lambda: update_state("rebuild")
    )
    return refreshed.union(rebuilt)


def resurfacing_books(
    spark: SparkSession,
    input_dir: str,
    max_publication_year: int = 2000,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Find older books whose weekly count spikes above their historical baseline."""
    inputs = Inputs(spark, input_dir, settings)
    books_with_years = correct_years(
        views.catalog(inputs), inputs.read("first_editions")
    )
    old_books = books_with_years.filter(col("year") <= max_publication_year).select(
        "query", "year"
    )
    spikes = detect_spikes(inputs.read("book_counts"), endpoint=settings.endpoint).join(
        old_books, "query"
    )
    return spikes.select(
        "run_id", "query", "year", "mentions", "earlier_runs", "earlier_mean"
    )
