"""Queries that read, clean and split the archive of scraped posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from alertloom.functions.times import parse_time
from alertloom.jobs import archive
from alertloom.ml.store import ModelStore
from alertloom.operators import cleaning, episodes, posts
from alertloom.plans.workspace import Workspace
from alertloom.sources.tables import read_table


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return original English posts with links, markup, mentions, hashtags and emoji removed."""
    workspace = Workspace(spark, data_dir, "clean")
    return archive.clean_archive(
        spark, workspace.table("posts"), workspace.output("tables")
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts dropped by each cleaning rule, per account."""
    return cleaning.cleaning_report(read_table(spark, data_dir, "posts"))


def noise_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links, tags, mentions, hashtags and emoji removed by cleaning, per account."""
    return cleaning.noise_report(read_table(spark, data_dir, "posts", spread=True))


def drop_tagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that contain no mentions or hashtags."""
    untagged = cleaning.drop_tagged(read_table(spark, data_dir, "posts"))
    return untagged.select("id", "author", "fetched_at", "text")


def guess_english_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag English posts, falling back to stop words when the source gives no language."""
    flagged = cleaning.guess_english(read_table(spark, data_dir, "posts", spread=True))
    return flagged.select(
        "id", "fetched_at", "lang", "word_count", "stop_count", "is_english"
    )


def parse_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each post's creation time as a timestamp, or null if it is unparseable."""
    created_ts = parse_time(col("created_at")).alias("created_ts")
    return read_table(spark, data_dir, "posts").select(
        "id", "fetched_at", "created_at", created_ts
    )


def split_place_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each post into its place line and message line."""
    lines = posts.split_lines(read_table(spark, data_dir, "posts"))
    return lines.select("id", "fetched_at", "line_count", "place", "message")


def recent_posts_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 latest posts for each account."""
    return posts.get_latest_per_account(read_table(spark, data_dir, "posts"))


def edited_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts whose text changed between fetches, and report place and class changes."""
    return posts.edits(
        read_table(spark, data_dir, "posts"), ModelStore(spark, data_dir).newest()
    )


def first_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each account reports first from a place, to help pick accounts to follow."""
    return episodes.first_reporters(
        posts.get_timestamped_posts(read_table(spark, data_dir, "posts"))
    )
