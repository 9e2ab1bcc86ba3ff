"""Batch builds of the catalog from the dumps and the feed log, as rows or nested documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfeed.functions.numbers import cast_rating_columns
from reelfeed.functions.text import genre_list
from reelfeed.operators.enrich import build_catalog, build_rating_join_side
from reelfeed.operators.joins import JoinSide
from reelfeed.operators.per_key import get_top_n_per_group
from reelfeed.operators.titles import get_latest_records
from reelfeed.reporting import log_count_and_preview
from reelfeed.schemas import CATALOG_TITLE_FIELDS, KEY_COLUMN, RATING_VALUES
from reelfeed.sinks.tables import Target

RECENT_UPDATES = 5


def rebuild_catalog(
    titles: DataFrame, ratings: DataFrame, updates: DataFrame, target: Target
) -> None:
    """Overwrite the catalog, processing all updates as one batch. No-op if there are no updates."""
    if updates.isEmpty():
        return
    catalog = build_catalog(
        JoinSide.profile(titles.select(*CATALOG_TITLE_FIELDS), KEY_COLUMN),
        build_rating_join_side(ratings),
        build_rating_join_side(updates.filter(F.col(KEY_COLUMN).isNotNull())),
    )
    log_count_and_preview("catalog", target.replace(catalog))


def title_documents(
    titles: DataFrame, ratings: DataFrame, updates: DataFrame
) -> DataFrame:
    """Build a document per title with genres, baseline rating, update count and latest updates."""
    baseline = (
        get_latest_records(ratings, *RATING_VALUES)
        .withColumns(cast_rating_columns())
        .select(KEY_COLUMN, F.struct(*RATING_VALUES).alias("baseline"))
    )
    keyed_updates = updates.filter(F.col(KEY_COLUMN).isNotNull())
    update_counts = keyed_updates.groupBy(KEY_COLUMN).agg(F.count("*").alias("updates"))
    ranked_update = F.struct(
        "place", F.struct("sent_at", *RATING_VALUES).alias("update")
    )
    recent_updates = (
        get_top_n_per_group(
            keyed_updates,
            [KEY_COLUMN],
            [F.desc("sent_at"), F.desc("update_id")],
            RECENT_UPDATES,
        )
        .withColumns(cast_rating_columns())
        .groupBy(KEY_COLUMN)
        .agg(F.sort_array(F.collect_list(ranked_update))["update"].alias("recent"))
    )
    return (
        get_latest_records(titles, "primaryTitle", "titleType", "genres")
        .join(baseline, KEY_COLUMN, "left")
        .join(update_counts.join(recent_updates, KEY_COLUMN), KEY_COLUMN, "left")
        .withColumns(
            {
                "genres": genre_list(),
                "updates": F.coalesce("updates", F.lit(0)),
                "recent": F.coalesce("recent", F.array()),
            }
        )
    )


def publish_documents(
    titles: DataFrame, ratings: DataFrame, updates: DataFrame, collection: Target
) -> None:
    """Overwrite the collection with the title documents."""
    collection.replace(title_documents(titles, ratings, updates))
