"""Enrich and score live transactions using profiles and models saved before the stream started."""

from pyspark.sql import DataFrame

from cardrisk.features.profiles import PROFILE_FEATURES, SavedProfiles
from cardrisk.modeling.live import LiveModel
from cardrisk.streaming.copies import deduplicate_feed
from cardrisk.streaming.runtime import TableSink, StreamJob, get_stream_table


def enrich_feed(feed: DataFrame, profiles_dir: str, output_dir: str) -> StreamJob:
    """Deduplicate the feed, add features from the saved history profiles, and append to the `enriched` table."""
    profiles = SavedProfiles(feed.sparkSession, profiles_dir)

    def enrich_batch(batch: DataFrame) -> DataFrame:
        return (
            profiles.around(batch)
            .describe(batch)
            .select(*batch.columns, *PROFILE_FEATURES)
        )

    sink = TableSink(get_stream_table(feed, output_dir, "enriched"), enrich_batch)
    return StreamJob(deduplicate_feed(feed), output_dir, {"enriched": sink})


def score_feed(feed: DataFrame, model_dir: str, output_dir: str) -> StreamJob:
    """Deduplicate the feed, score it with the saved live model, and append to the `decisions` table."""
    sink = TableSink(
        get_stream_table(feed, output_dir, "decisions"),
        LiveModel.load(feed.sparkSession, model_dir).decide,
    )
    return StreamJob(deduplicate_feed(feed), output_dir, {"decisions": sink})
