"""Title search: an inverted index of name words and nearest-neighbor search by Jaccard similarity."""

from collections.abc import Callable
from functools import partial, reduce
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelfeed.functions.text import genre_list, name_words
from reelfeed.operators.joins import JoinSide, join_lookup, estimate_partition_count
from reelfeed.operators.ordered import BLOCK, assign_range_blocks, number_rows
from reelfeed.operators.per_key import get_top_n_per_group
from reelfeed.operators.titles import get_latest_records, get_latest_votes, is_episode
from reelfeed.schemas import KEY_COLUMN
from reelfeed.scratch import run_step, as_table, materialize

MIN_SIMILARITY = 0.5
MIN_WORDS = 2

# Sets with up to this many features are matched exactly by joining on their subsets. Ten features
# yield 638 subset keys; eleven would yield about as many values as copying the set to every band.
MAX_SMALL_SET_SIZE = 10

# A small set is compared directly with the large sets that share one of its rare features. If a
# feature occurs in more large sets than this, locality-sensitive hashing (LSH) is cheaper.
RARE_HOLDERS = 256

# The search is split into passes that each process about this many values per feature in the
# catalog. A small catalog needs only one pass per strategy (subset, probe and LSH).
PASS_VALUES_PER_FEATURE = 1.5
MIN_PASS_VALUES = 4_000_000

# Maximum number of passes whose links are merged at once.
MERGED_PASSES = 8

# Two sets with similarity 0.5 share a bucket in a given band with probability 1/32. Recursive
# three-way splitting separates them with probability at most q = ((1 + q) / 2)^3, or 0.236. At any
# scale they are therefore compared with probability at least 1 - (1 - 0.764 / 32)^96 > 0.9.
BANDS = 96
HASHES_PER_BAND = 5
SPLIT_WAYS = 3

# These control how a bucket is searched. Each set is compared with the next FOLLOWERS sets in its
# band's sort order, which covers the smallest buckets without a join. Only buckets larger than
# BUCKET_SPLIT_THRESHOLD may be split.
FOLLOWERS = 3
BUCKET_SPLIT_THRESHOLD = 512

# Number of bits from each MinHash value used in a band's sort key.
_HASH_BITS = 12

# Low bits reserved for the set ID. The set size is packed into the high bits, so both can be sorted
# and collected as a single integer.
_ID_BITS = 48

# A search pass, which returns links with the columns ``set_id``, ``other`` and ``similarity``.
_Pass = Callable[[], DataFrame]


def build_inverted_index(
    titles: DataFrame, ratings: DataFrame, places: int = 10
) -> DataFrame:
    """Map each word in a primary or original name to its title count and most-voted titles."""
    words = F.array_union(name_words("primaryTitle"), name_words("originalTitle"))
    postings = materialize(
        get_latest_records(titles, "primaryTitle", "originalTitle")
        .join(get_latest_votes(ratings), KEY_COLUMN, "left")
        .select(KEY_COLUMN, "numVotes", words.alias("words"))
    ).select(KEY_COLUMN, "numVotes", F.explode("words").alias("word"))
    top_titles = (
        get_top_n_per_group(
            postings, ["word"], [F.desc_nulls_last("numVotes"), KEY_COLUMN], places
        )
        .groupBy("word")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", KEY_COLUMN)))[
                KEY_COLUMN
            ].alias("top_tconsts")
        )
    )
    title_counts = postings.groupBy("word").agg(F.count("*").alias("title_count"))
    # Use a sort-merge join: both sides grow with the vocabulary, which Spark's size estimate misses.
    return title_counts.join(top_titles.hint("merge"), "word")


def find_nearest_titles(
    titles: DataFrame, places: int = 5, bands: int = BANDS
) -> DataFrame:
    """Find each non-episode title's nearest neighbors by Jaccard similarity of genres and name words.

    Reported similarities are exact. No neighbor is missed among titles with at most
    ``MAX_SMALL_SET_SIZE`` features. Regardless of catalog size, any other neighbor is found with
    probability above 0.9, increasing with its similarity and with ``bands``. Titles with identical
    features are deduplicated before the search and always match each other.
    """
    candidates = run_step(
        titles.sparkSession, partial(_get_candidates_per_work, titles, places, bands)
    )
    neighbors = F.filter(
        "offers", lambda candidate: candidate["similar_tconst"] != F.col(KEY_COLUMN)
    )
    top_neighbors = candidates.select(
        KEY_COLUMN, F.posexplode(F.slice(neighbors, 1, places)).alias("index", "offer")
    )
    rank = (F.col("index") + 1).alias("place")
    similarity = (-F.col("offer.negated")).alias("similarity")
    return top_neighbors.select(KEY_COLUMN, rank, "offer.similar_tconst", similarity)


def candidate_pairs(
    sets: DataFrame, bands: int = BANDS, first_band: int = 1
) -> DataFrame:
    """Generate MinHash LSH candidate pairs (``set_id``, ``other``) with their ``similarity``.

    Each band sorts the sets by several MinHash values of their ``features``. Sets with similarity s
    share the first k values with probability s^k, so the most similar tend to be adjacent (Bawa,
    Condie and Ganesan, "LSH Forest", WWW 2005). Sets that share all values form a bucket. Buckets
    that exceed the comparison window or span multiple blocks are passed in full to
    ``generate_bucket_pairs``. A pair may appear more than once and in either order.
    """
    sort_key = F.lit(0).cast("bigint")
    for hash_index in range(HASHES_PER_BAND):
        hash_value = _min_hash(F.col("band") * HASHES_PER_BAND + hash_index)
        sort_key = F.shiftleft(sort_key, _HASH_BITS) + F.pmod(
            hash_value, F.lit(1 << _HASH_BITS)
        )
    last_band = first_band + bands - 1
    band = F.explode(F.sequence(F.lit(first_band), F.lit(last_band))).alias("band")
    # Each set explodes into many rows, so repartition to use all cores even for a small input.
    repartitioned = sets.select("set_id", "features").repartition(
        estimate_partition_count(sets), "set_id"
    )
    band_rows = repartitioned.select("*", band).withColumns(
        {"sort_key": sort_key, "tie_breaker": F.hash("band", "set_id")}
    )
    sort_order = ["band", "sort_key", "tie_breaker"]
    block_window = Window.partitionBy(BLOCK).orderBy(*sort_order)
    other_set = F.struct(
        F.col("set_id").alias("other"), F.col("features").alias("other_features")
    )
    next_sets = F.array(
        *(F.lead(other_set, n + 1).over(block_window) for n in range(FOLLOWERS))
    )
    band_rows = assign_range_blocks(band_rows, [], sort_order)
    adjacent_pairs = (
        band_rows.withColumn("followers", next_sets)
        .select("set_id", "features", F.inline("followers"))
        .filter(F.col("other") != F.col("set_id"))
    )
    members = band_rows.select(
        F.xxhash64(*sort_order[:2]).alias("bucket"), "set_id", "features", BLOCK
    )
    needs_join = (F.count("*") > FOLLOWERS + 1) | (F.min(BLOCK) != F.max(BLOCK))
    buckets_to_join = (
        members.groupBy("bucket").agg(needs_join.alias("is_open")).filter("is_open")
    )
    members_to_join = join_lookup(
        members.drop(BLOCK), buckets_to_join.select("bucket"), "bucket"
    )
    return _score_pairs(adjacent_pairs).unionByName(
        generate_bucket_pairs(members_to_join)
    )


def generate_bucket_pairs(members: DataFrame) -> DataFrame:
    """Split oversized buckets, then compute the exact similarity of all pairs in each ``bucket``.

    An oversized bucket is split on an additional MinHash value in ``SPLIT_WAYS`` independent ways.
    These act as extra bands and compensate for the pairs that any one split separates. If a bucket's
    sets are too similar for splitting to save work, it stays intact and its pairs are distributed
    across tasks.
    """
    finalized_dfs = []
    while True:
        members = as_table(members.select("bucket", "set_id", "features"))
        buckets_to_split = as_table(_find_buckets_to_split(members))
        if buckets_to_split.isEmpty():
            break
        flagged = join_lookup(members, buckets_to_split, "bucket", "left")
        finalized_dfs.append(flagged.filter(F.col("splits").isNull()).drop("splits"))
        seeds = F.array(
            *(
                F.xxhash64("bucket", F.lit(split_index))
                for split_index in range(SPLIT_WAYS)
            )
        )
        replicated = flagged.filter("splits").withColumn("seed", F.explode(seeds))
        members = replicated.withColumn("bucket", _min_hash(F.col("seed")))
    join_side = JoinSide.profile(
        reduce(DataFrame.unionByName, finalized_dfs, members), "bucket"
    )
    rename_map = {"set_id": "other", "features": "other_features"}
    pairs = join_side.join(
        join_side.transform(lambda df: df.withColumnsRenamed(rename_map))
    ).rows
    return _score_pairs(pairs.filter(F.col("set_id") < F.col("other")))


def _find_buckets_to_split(members: DataFrame) -> DataFrame:
    """Return the oversized buckets for which splitting is expected to reduce the number of pairs.

    The expected fraction of pairs retained by a single split equals their mean similarity.
    """
    feature_counts = (
        members.select("bucket", F.posexplode("features").alias("place", "feature"))
        .groupBy("bucket", "feature")
        .agg(
            F.count("*").alias("sets"), F.count_if(F.col("place") == 0).alias("firsts")
        )
    )
    set_count = F.col("sets").cast("double")
    bucket_size = F.sum("firsts")
    total_intersection = F.sum(set_count * (set_count - 1) / 2)
    total_union = (bucket_size - 1) * F.sum(set_count) - total_intersection
    should_split = (bucket_size > BUCKET_SPLIT_THRESHOLD) & (
        SPLIT_WAYS * total_intersection < total_union
    )
    return (
        feature_counts.groupBy("bucket")
        .agg(should_split.alias("splits"))
        .filter("splits")
    )


def _score_pairs(pairs: DataFrame) -> DataFrame:
    overlap = F.size(F.array_intersect("features", "other_features"))
    similarity = _jaccard_similarity(
        overlap, F.size("features"), F.size("other_features")
    )
    return pairs.select("set_id", "other", similarity.alias("similarity"))


def _get_candidates_per_work(titles: DataFrame, places: int, bands: int) -> DataFrame:
    """Collect each work's candidate titles in ``offers``, ordered by descending similarity.

    The candidates may include the work itself.
    """
    spark = titles.sparkSession
    works = run_step(spark, partial(_assign_feature_sets, titles, places))
    sets = works.filter(F.col("features").isNotNull())
    candidates = run_step(spark, partial(_find_neighbor_titles, sets, places, bands))
    candidate = F.struct((-F.col("similarity")).alias("negated"), "similar_tconst")
    # Repartition first: a set's few rows are cheaper to shuffle than partially aggregated lists.
    top_candidates = (
        candidates.repartition("set_id")
        .withColumn("similar_tconst", F.explode("titles"))
        .groupBy("set_id")
        .agg(
            F.slice(F.sort_array(F.collect_list(candidate)), 1, places + 1).alias(
                "offers"
            )
        )
    )
    return join_lookup(
        works.select(KEY_COLUMN, "set_id"), top_candidates, "set_id"
    ).drop("set_id")


def _assign_feature_sets(titles: DataFrame, places: int) -> DataFrame:
    """Assign each work (non-episode title) the ``set_id`` of its feature set.

    ``features`` and ``titles`` are populated for only one representative work per set.
    """
    # Words never contain commas, so this prefix prevents collisions between genres and name words.
    genres = F.transform(genre_list(), lambda genre: F.concat(F.lit(","), genre))
    works = materialize(
        get_latest_records(titles, "titleType", "primaryTitle", "genres")
        .filter(~is_episode())
        .withColumn("words", name_words("primaryTitle"))
        .filter(F.size("words") >= MIN_WORDS)
        .withColumn(
            "features",
            F.sort_array(F.transform(F.concat("words", genres), _hash_feature)),
        )
        .select(
            KEY_COLUMN,
            "features",
            F.unhex(F.md5(F.to_json("features"))).alias("digest"),
        )
    )
    sets = run_step(
        titles.sparkSession, partial(_deduplicate_feature_sets, works, places)
    )
    is_representative = F.col(KEY_COLUMN) == F.array_min("titles")
    set_columns = (
        F.when(is_representative, F.col(name)).alias(name)
        for name in ("features", "titles")
    )
    return join_lookup(works.drop("features"), sets, "digest").select(
        KEY_COLUMN, "set_id", *set_columns
    )


def _find_neighbor_titles(sets: DataFrame, places: int, bands: int) -> DataFrame:
    """Return the ``titles`` of each set and of its nearest neighbors, with their ``similarity``."""
    search = partial(_nearest_sets, sets.select("set_id", "features"), places, bands)
    self_links = sets.select(
        "set_id", F.col("set_id").alias("other"), F.lit(1.0).alias("similarity")
    )
    links = self_links.unionByName(run_step(sets.sparkSession, search))
    title_lookup = sets.select(F.col("set_id").alias("other"), "titles")
    return join_lookup(links, title_lookup, "other").drop("other")


def _deduplicate_feature_sets(works: DataFrame, places: int) -> DataFrame:
    """Deduplicate feature sets and assign a numeric ``set_id``, far smaller on disk than a digest."""
    # Keep only the first few titles as representatives, even if millions share a feature set.
    sets = (
        get_top_n_per_group(works, ["digest"], [KEY_COLUMN], places + 1)
        .groupBy("digest", "features")
        .agg(F.collect_list(KEY_COLUMN).alias("titles"))
    )
    return number_rows(materialize(sets), [], ["digest"]).withColumnRenamed(
        "position", "set_id"
    )


def _nearest_sets(sets: DataFrame, places: int, bands: int) -> DataFrame:
    """Return links from each set to its nearest neighbors.

    Small sets are matched to each other on shared subsets and to large sets on rare features. The
    remaining pairs use LSH. LSH would be most expensive for small sets, because their few genres
    cause many of them to collide in the same bucket.
    """
    spark = sets.sparkSession
    values_per_pass = max(
        MIN_PASS_VALUES, PASS_VALUES_PER_FEATURE * _count_features(sets)
    )

    subsets = _generate_subset_hashes(sets)
    num_passes = max(1, ceil(subsets.count() / values_per_pass))
    pass_index = F.pmod("subset", F.lit(num_passes))
    passes = [
        partial(_find_subset_links, subsets.filter(pass_index == n), places)
        for n in range(num_passes)
    ]

    large_sets = sets.filter(F.size("features") > MAX_SMALL_SET_SIZE)
    postings = large_sets.filter(
        MIN_SIMILARITY * F.size("features") <= MAX_SMALL_SET_SIZE
    ).select(
        F.explode("features").alias("feature"),
        F.col("set_id").alias("other"),
        F.col("features").alias("other_features"),
    )
    probes = run_step(spark, partial(_build_probes, sets, postings))
    is_rare = F.col("holders") <= RARE_HOLDERS
    passes.append(partial(_find_probe_links, probes.filter(is_rare), postings, places))

    fallback_sets = probes.filter(~is_rare).select("set_id", "features").distinct()
    lsh_sets = materialize(large_sets.unionByName(fallback_sets))
    if num_passes := min(
        bands, ceil(bands * _count_features(lsh_sets) / values_per_pass)
    ):
        band_bounds = pairwise(
            1 + bands * n // num_passes for n in range(num_passes + 1)
        )
        passes += [
            partial(_find_lsh_links, lsh_sets, range(*bounds), places)
            for bounds in band_bounds
        ]
    return _run_and_merge_passes(spark, passes, places)


def _run_and_merge_passes(
    spark: SparkSession, passes: list[_Pass], places: int
) -> DataFrame:
    """Run the passes sequentially, merging their links recursively to limit intermediate data."""
    if len(passes) > MERGED_PASSES:
        halves = passes[::2], passes[1::2]
        passes = [
            partial(_run_and_merge_passes, spark, half, places) for half in halves
        ]
    pass_results = [run_step(spark, search_pass) for search_pass in passes]
    return _merge_top_links(reduce(DataFrame.unionByName, pass_results), places)


def _merge_top_links(links: DataFrame, places: int) -> DataFrame:
    """Deduplicate links, keeping each pair's highest similarity, and return the top links per set.

    Assumes a bounded number of input links per set.
    """
    max_similarity = F.max("similarity").alias("similarity")
    pairs = links.repartition("set_id").groupBy("set_id", "other").agg(max_similarity)
    return get_top_n_per_group(
        pairs, ["set_id"], _similarity_sort_order(), places
    ).drop("place")


def _generate_subset_hashes(sets: DataFrame) -> DataFrame:
    """Hash each ``subset`` of a small set that could be its intersection with a neighbor."""
    size, subset_size = F.col("size"), F.col("shared")
    # Each bitmask selects a subset of a set's sorted features.
    bitmasks = (
        sets.sparkSession.range(1 << MAX_SMALL_SET_SIZE, numPartitions=1)
        .select(F.col("id").alias("choice"), F.bit_count("id").alias("shared"))
        .withColumn("size", F.explode(F.sequence(F.lit(1), F.lit(MAX_SMALL_SET_SIZE))))
        .filter(
            (F.col("choice") < F.pow(2, size)) & (subset_size >= MIN_SIMILARITY * size)
        )
    )
    # xxhash64 skips nulls, so the hash does not depend on a feature's position in the full set.
    selected_features = (
        F.when(F.bit_get("choice", F.lit(n)) == 1, F.get("features", n))
        for n in range(MAX_SMALL_SET_SIZE)
    )
    sets_with_masks = sets.withColumn("size", F.size("features")).join(
        F.broadcast(bitmasks), "size"
    )
    return sets_with_masks.select(
        F.xxhash64(*selected_features).alias("subset"), "shared", "set_id", "size"
    )


def _find_subset_links(subsets: DataFrame, places: int) -> DataFrame:
    """Link each set to the smallest few other sets that contain one of its subsets.

    A larger set sharing only that subset cannot be more similar, so all nearest neighbors are found
    at a cost linear in the number of sets. If a pair shares more features, its link underestimates
    the similarity and is corrected or displaced by the links from the larger subset.
    """
    packed_size_and_id = F.shiftleft(F.col("size").cast("bigint"), _ID_BITS) + F.col(
        "set_id"
    )
    subset_postings = subsets.select("subset", packed_size_and_id.alias("holder"))
    smallest_sets = materialize(
        get_top_n_per_group(subset_postings, ["subset"], ["holder"], places + 1)
        .groupBy("subset")
        .agg(F.collect_list("holder").alias("holders"))
        .filter(F.size("holders") > 1)
    )
    # Only one side is skewed and the join has no fan-out, so AQE can split the skewed partitions.
    candidates = subsets.join(smallest_sets.hint("merge"), "subset").withColumn(
        "holder", F.explode("holders")
    )
    other_id = F.col("holder") % (1 << _ID_BITS)
    similarity = _jaccard_similarity(
        F.col("shared"), F.col("size"), F.shiftright("holder", _ID_BITS)
    )
    matches = candidates.filter(
        (other_id != F.col("set_id")) & (similarity >= MIN_SIMILARITY)
    )
    links = matches.select(
        "set_id", other_id.alias("other"), similarity.alias("similarity")
    )
    return _merge_top_links(links, places)


def _build_probes(sets: DataFrame, postings: DataFrame) -> DataFrame:
    """Return one row per small set and ``feature`` to look up in ``postings``.

    Uses prefix filtering: a large neighbor can lack only a few of a small set's features, so probing
    one more than that is sufficient. The rarest features (lowest ``holders`` count) are selected.
    """
    size = F.size("features")
    small_sets = sets.filter(
        size.between(MIN_SIMILARITY * (MAX_SMALL_SET_SIZE + 1), MAX_SMALL_SET_SIZE)
    )
    set_features = small_sets.select(
        "set_id", size.alias("size"), F.explode("features").alias("feature")
    )
    shared_features = join_lookup(
        set_features,
        postings.groupBy("feature").agg(F.count("*").alias("holders")),
        "feature",
    )
    # Upper bound on a pair's overlap if this is the rarest feature it shares.
    max_overlap = F.row_number().over(
        Window.partitionBy("set_id").orderBy(F.desc("holders"), "feature")
    )
    ranked = shared_features.withColumn(
        "at_best",
        _jaccard_similarity(max_overlap, F.col("size"), F.lit(MAX_SMALL_SET_SIZE + 1)),
    )
    probes = ranked.filter(F.col("at_best") >= MIN_SIMILARITY).select(
        "set_id", "feature", "holders"
    )
    return probes.join(small_sets, "set_id")


def _find_probe_links(probes: DataFrame, postings: DataFrame, places: int) -> DataFrame:
    matched_postings = join_lookup(
        postings, probes.select("feature").distinct(), "feature"
    )
    return _select_top_pairs(
        _score_pairs(join_lookup(probes, matched_postings, "feature")), places
    )


def _find_lsh_links(sets: DataFrame, bands: range, places: int) -> DataFrame:
    return _select_top_pairs(candidate_pairs(sets, len(bands), bands.start), places)


def _select_top_pairs(pairs: DataFrame, places: int) -> DataFrame:
    """Select the top links per set from any number of scored pairs, pruning before the shuffle."""
    reversed_pair = F.struct(
        F.col("other").alias("set_id"), F.col("set_id").alias("other")
    )
    both_directions = F.inline(F.array(F.struct("set_id", "other"), reversed_pair))
    links = pairs.filter(F.col("similarity") >= MIN_SIMILARITY).select(
        both_directions, "similarity"
    )
    # Use dense_rank so duplicate links occupy a single rank.
    rank = F.dense_rank().over(
        Window.partitionBy("set_id").orderBy(*_similarity_sort_order())
    )
    return (
        links.withColumn("rank", rank)
        .filter(F.col("rank") <= places)
        .drop("rank")
        .distinct()
    )


def _count_features(sets: DataFrame) -> int:
    return sets.agg(F.sum(F.size("features"))).first()[0] or 0


def _jaccard_similarity(overlap: Column, size: Column, other_size: Column) -> Column:
    return overlap / (size + other_size - overlap)


def _hash_feature(feature: Column) -> Column:
    return F.xxhash64(feature)


def _min_hash(seed: Column) -> Column:
    return F.array_min(
        F.transform("features", lambda feature: F.xxhash64(feature, seed))
    )


def _similarity_sort_order() -> list[Column]:
    return [F.desc("similarity"), F.asc("other")]
