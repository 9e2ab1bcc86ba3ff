"""Duplicate title detection by exact name match, fuzzy name match and shared aliases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfeed.functions.numbers import parse_start_year
from reelfeed.functions.text import comparable_name
from reelfeed.operators.components import connected_components
from reelfeed.operators.joins import composite_key, join_lookup, with_group_totals
from reelfeed.operators.titles import get_latest_records, get_latest_votes, is_episode
from reelfeed.schemas import KEY_COLUMN
from reelfeed.scratch import materialize

# Shorter names can differ by one character by chance, causing false positives.
MIN_TYPO_NAME_LENGTH = 10

WORK_KEY_COLUMNS = ("titleType", "startYear", "name")


def _normalize_titles(titles: DataFrame) -> DataFrame:
    return (
        get_latest_records(titles, "titleType", "startYear", "primaryTitle")
        .filter(~is_episode())
        .withColumns(
            {"startYear": parse_start_year(), "name": comparable_name("primaryTitle")}
        )
        .select(KEY_COLUMN, *WORK_KEY_COLUMNS)
        .dropna()
    )


def find_duplicate_works(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find titles with the same name, type and year, and pick each group's most-voted key to keep."""
    works = materialize(
        _normalize_titles(titles)
        .join(get_latest_votes(ratings), KEY_COLUMN, "left")
        .select(KEY_COLUMN, "numVotes", composite_key(*WORK_KEY_COLUMNS).alias("work"))
    )
    sort_key = F.struct(F.col("numVotes").isNull(), -F.col("numVotes"), KEY_COLUMN)
    duplicate_groups = (
        works.groupBy("work")
        .agg(
            F.count("*").alias("group_size"),
            F.min_by(KEY_COLUMN, sort_key).alias("keep_tconst"),
        )
        .filter(F.col("group_size") > 1)
    )
    return join_lookup(works, duplicate_groups, "work").select(
        KEY_COLUMN, "group_size", "keep_tconst"
    )


def find_typo_matches(titles: DataFrame) -> DataFrame:
    """Find all pairs of names with the same type and year and a Levenshtein distance of 1.

    To avoid comparing all pairs within a type and year, each name is indexed by itself and by its
    single-character deletion variants. Two names are one edit apart only if they match after a
    deletion at the same position, or one is a variant of the other. Candidate generation shuffles
    only hashes, and the few candidate pairs are then verified against the actual names.
    """
    name, pos = F.col("name"), F.col("place")
    names = materialize(
        _normalize_titles(titles)
        .filter(F.length(name) >= MIN_TYPO_NAME_LENGTH)
        .groupBy(*WORK_KEY_COLUMNS)
        .agg(F.count("*").alias("titles"))
        .withColumn("id", F.xxhash64(*WORK_KEY_COLUMNS))
    )
    deletion_variant = F.concat(F.left(name, pos - 1), F.substr(name, pos + 1))
    variants = names.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length(name)))
    ).select(
        F.xxhash64("titleType", "startYear", deletion_variant).alias("variant"),
        "place",
        "id",
    )
    # Force a sort-merge join: Spark sizes exploded rows like their input and might broadcast them.
    left, right = (
        variants.withColumnRenamed("id", c).hint("merge") for c in ("id_a", "id_b")
    )
    substitutions = left.join(right, ["variant", "place"]).filter(
        F.col("id_a") < F.col("id_b")
    )
    deletions = left.join(names.select(F.col("id").alias("variant")), "variant")
    pairs = (
        substitutions.select("id_a", "id_b")
        .union(deletions.select("id_a", "variant"))
        .distinct()
    )
    reversed_pair = F.struct(F.col("id_b").alias("id_a"), F.col("id_a").alias("id_b"))
    candidates = pairs.select(
        F.inline(F.array(F.struct("id_a", "id_b"), reversed_pair))
    )
    return (
        candidates.join(_add_column_suffix(names, "_a"), "id_a")
        .join(_add_column_suffix(names, "_b"), "id_b")
        .filter(
            "titleType_a = titleType_b AND startYear_a = startYear_b AND name_a < name_b"
        )
        .filter(F.levenshtein("name_a", "name_b", 1) == 1)
        .withColumnsRenamed({"titleType_a": "titleType", "startYear_a": "startYear"})
        .select("titleType", "startYear", "name_a", "name_b", "titles_a", "titles_b")
    )


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*[name + suffix for name in df.columns])


def cluster_titles_by_alias(titles: DataFrame) -> DataFrame:
    """Cluster titles that are transitively linked by shared primary or original names.

    Clusters are the connected components of a graph with names as nodes and each title as an edge
    between its two names. A name shared by a million titles is thus one node, not a million pairs.
    """
    primary = comparable_name("primaryTitle")
    original = comparable_name("originalTitle")
    # Normalized names never start with a space, so a title with no name gets a unique node.
    fallback_node = F.concat(F.lit(" "), KEY_COLUMN)
    edges = materialize(
        get_latest_records(titles, "titleType", "primaryTitle", "originalTitle")
        .filter(~is_episode())
        .select(
            KEY_COLUMN,
            F.coalesce(primary, original, fallback_node).alias("a"),
            original.alias("b"),
        )
    )
    components = connected_components(edges.select("a", "b"))
    members = join_lookup(
        edges.select(KEY_COLUMN, F.col("a").alias("node")), components, "node", "left"
    )
    return with_group_totals(
        members.select(KEY_COLUMN, F.coalesce("component", "node").alias("family")),
        "family",
        F.min(KEY_COLUMN).alias("family_tconst"),
        F.count("*").alias("family_size"),
    ).drop("family")
