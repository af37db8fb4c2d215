"""Operators on the edit feed: link add and remove events ordered by `edited_at`, then `edit_id`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    stack,
    struct,
    when,
)

from pageweave.functions.dates import utc_week_start
from pageweave.operators.joins import side_join
from pageweave.operators.leagues import filter_league_pages
from pageweave.operators.links import explode_links
from pageweave.operators.ordering import (
    SLICE_COLUMN,
    number_rows,
    running_total,
    range_partition,
)
from pageweave.operators.ranking import competition_rank
from pageweave.operators.words import deduplicate_titles
from pageweave.sources.scratch import materialize


def _rejection_reason() -> Column:
    return (
        when(col("src").isNull() | col("dst").isNull(), "missing_page")
        .when(col("edited_at").isNull(), "undated")
        .when(
            col("edit_kind").isNull() | ~col("edit_kind").isin("add", "remove"),
            "other_kind",
        )
    )


def valid_edits(edits: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the add and remove edits that have both endpoints and a timestamp, with `is_add`.

    Duplicate rows are not removed.
    """
    non_null_edits = edits.dropna(subset=["src", "dst", "edited_at"])
    edit_kind = col("edit_kind")
    return non_null_edits.filter(edit_kind.isin("add", "remove")).select(
        "edit_id",
        "src",
        "dst",
        "edited_at",
        (edit_kind == "add").alias("is_add"),
        *extra_cols,
    )


def rejected_edits(edits: DataFrame) -> DataFrame:
    """Return the invalid rows unchanged, with an added `reason` column."""
    return edits.withColumn("reason", _rejection_reason()).filter(
        col("reason").isNotNull()
    )


def _get_slice_boundary_edits(sliced_edits: DataFrame) -> DataFrame:
    """Return one row per range slice with the last edit before it and the first remove after it."""
    edit = struct("src", "dst", "edited_at", "edit_id", "is_add")
    slice_bounds = sliced_edits.groupBy(SLICE_COLUMN).agg(
        F.max(edit).alias("last_edit"),
        F.min(when(~col("is_add"), edit)).alias("first_remove"),
    )
    slice_window = Window.orderBy(SLICE_COLUMN)
    following_window = slice_window.rowsBetween(1, Window.unboundedFollowing)
    return slice_bounds.select(
        SLICE_COLUMN,
        lag("last_edit").over(slice_window).alias("edit_before"),
        F.min("first_remove").over(following_window).alias("remove_after"),
    )


def link_lifetimes(edits: DataFrame) -> DataFrame:
    """Build each link's validity intervals from valid edits. `valid_to` is null for open intervals.

    An add opens an interval unless the link's previous edit was also an add, and the next remove
    closes it. A frequently edited link spans several range slices, so only the previous edit and
    the next remove are propagated across slice boundaries.
    """
    sliced_edits = range_partition(
        edits.distinct(), ["src", "dst", "edited_at", "edit_id"]
    )
    # Sort newest first so that the next remove is a running minimum, computed in a single pass.
    link_window = Window.partitionBy(SLICE_COLUMN, "src", "dst").orderBy(
        desc("edited_at"), desc("edit_id")
    )

    def get_field_if_same_link(edit_col: str, field: str) -> Column:
        edit = col(edit_col)
        return when(
            (edit["src"] == col("src")) & (edit["dst"] == col("dst")), edit[field]
        )

    was_present = coalesce(
        lead("is_add").over(link_window),
        get_field_if_same_link("edit_before", "is_add"),
        lit(False),
    )
    removed_at = F.min(when(~col("is_add"), col("edited_at")))
    valid_to = coalesce(
        removed_at.over(link_window),
        get_field_if_same_link("remove_after", "edited_at"),
    )
    return (
        sliced_edits.join(
            broadcast(_get_slice_boundary_edits(sliced_edits)), SLICE_COLUMN
        )
        .withColumns({"was_present": was_present, "valid_to": valid_to})
        .filter(col("is_add") & ~col("was_present"))
        .select(
            "edit_id", "src", "dst", col("edited_at").alias("valid_from"), "valid_to"
        )
    )


def league_weekly_standings(edits: DataFrame, league: DataFrame) -> DataFrame:
    """Return the league standings at the end of every week that has a valid edit.

    Edits are first aggregated to one row per link and week, so no window partition has more rows
    than there are weeks.
    """
    weekly_edits = edits.withColumn("week_start", utc_week_start(col("edited_at")))
    present = max_by(col("is_add").cast("int"), struct("edited_at", "edit_id"))
    link_window = Window.partitionBy("page", "src").orderBy("week_start")
    change = col("present") - lag("present", default=0).over(link_window)
    changes = (
        filter_league_pages(weekly_edits.withColumnRenamed("dst", "page"), league)
        .groupBy("page", "src", "week_start")
        .agg(present.alias("present"))
        .select("page", "week_start", change.alias("change"))
    )
    weeks = (
        weekly_edits.select("week_start")
        .distinct()
        .agg(collect_list("week_start"))
        .scalar()
    )
    zero_changes = league.select("page", explode(weeks), lit(0))

    cumulative_window = Window.partitionBy("page").orderBy("week_start")
    counts = (
        changes.union(zero_changes)
        .groupBy("week_start", "page")
        .agg(F.sum(F.sum("change")).over(cumulative_window).alias("cnt"))
    )
    return competition_rank(counts, ["week_start"]).drop("count_level")


def dump_feed_mismatches(adjacency: DataFrame, edits: DataFrame) -> DataFrame:
    """Return links that are either in the dump or have an add as their last valid edit, not both.

    `mismatch` is "feed_only", "removed_in_feed" or, for links with no edits, "dump_only". The two
    sources are unioned and aggregated rather than joined, which avoids join skew on hot links.
    """
    combined = edits.unionByName(explode_links(adjacency), allowMissingColumns=True)
    is_edit = col("edit_id").isNotNull()
    links = combined.groupBy("src", "dst").agg(
        count_if(~is_edit).alias("dump_cnt"),
        F.max(when(is_edit, struct("edited_at", "edit_id", "is_add"))).alias("last"),
    )
    in_dump = col("dump_cnt") > 0
    is_live = col("last.is_add")
    mismatch = (
        when(is_live & ~in_dump, "feed_only")
        .when(~is_live & in_dump, "removed_in_feed")
        .when(is_live.isNull(), "dump_only")
    )
    return links.filter(mismatch.isNotNull()).select(
        "src",
        "dst",
        mismatch.alias("mismatch"),
        "dump_cnt",
        "last.edit_id",
        "last.edited_at",
    )


def orphan_periods(titles: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the maximal intervals since each page's creation in which it had no live in-links.

    Pages without a creation time are skipped. Each link lifetime adds 1 to its target's live link
    count when it starts and subtracts 1 when it ends. Only the timestamps at which the count
    reaches or leaves zero are paired into intervals. This uses range partitioning, so a hot page
    with a third of all edits is spread over many tasks. `orphan_to` is null for open intervals.
    """
    dated_pages = (
        deduplicate_titles(titles, "created_at").dropna().toDF("page", "created_at")
    )
    pages = materialize(dated_pages)
    changes = stack(lit(2), "valid_from", lit(1), "valid_to", lit(-1)).alias(
        "at", "change"
    )
    events = link_lifetimes(edits).select(col("dst").alias("page"), changes).dropna()
    # Clamp events that predate a page to its creation time.
    page_events = side_join(events, pages, ["page"])
    clamped_events = page_events.withColumn("at", greatest("at", "created_at"))
    creation_events = pages.withColumns({"at": col("created_at"), "change": lit(0)})
    net_changes = (
        clamped_events.unionByName(creation_events)
        .groupBy("page", "at", (col("at") == col("created_at")).alias("is_creation"))
        .agg(F.sum("change").alias("change"))
    )
    live_count = col("live")
    change = col("change")
    was_orphan = ~col("is_creation") & (live_count == change)
    running_counts = running_total(net_changes, change, ["at"], ["page"], "live")
    transitions = number_rows(
        running_counts.filter((live_count == 0) != was_orphan), ["at"], ["page"]
    )
    linked_at = when(live_count > 0, col("at"))
    return (
        transitions.groupBy("page", expr("(pos + 1) div 2"))
        .agg(F.min("at").alias("orphan_from"), F.max(linked_at).alias("orphan_to"))
        .select("page", "orphan_from", "orphan_to")
    )
