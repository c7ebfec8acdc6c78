"""Detect likely coordinated attacks by clustering hosts that fail logins in the same minutes.

Two hosts are linked if they share at least three minutes with failed logins and these make up at least
half of each host's such minutes. On a busy site any one minute is shared by many hosts, so comparing all
pairs within a minute is infeasible. Four lossless optimizations avoid it:

* Hosts with identical sets of minutes, such as the bots of one botnet, are deduplicated into one *profile*.
* Prefix filtering skips a profile's most frequent minutes, as long as every link can be found without them.
* Profiles only become candidates if they share a triple of minutes. To limit the number of triples for a
  large profile, its minutes are hashed into `g` groups and triples are formed within a group: by the
  pigeonhole principle, three of any `2g + 1` shared minutes fall into the same one.
* The members of a botnet share thousands of triples. Related triples are therefore merged into one
  blocking key wherever that yields fewer pairs, so that each pair of members is generated about once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitwatch.functions.clock import DAY, MINUTE, to_epoch_second, time_bucket
from hitwatch.operators.filters import filter_failed_logins
from hitwatch.operators.graphs import connected_components
from hitwatch.operators.joins import broadcast_or_salted_join, spread_join
from hitwatch.sources.tables import materialize

MIN_SHARED_MINUTES = 3
MINUTES_PER_DAY = DAY // MINUTE


def attack_campaigns(log: DataFrame) -> DataFrame:
    """Assign each linked host to a campaign, its connected component: `host, campaign, members, links`.

    A campaign is identified by its smallest host. `members` counts its hosts, and `links` counts the
    hosts directly linked to this one.
    """
    failure_minutes = (
        filter_failed_logins(log)
        .select("host", time_bucket(to_epoch_second(), MINUTE).alias("minute"))
        .distinct()
    )
    host_days = failure_minutes.groupBy(
        "host", time_bucket("minute", MINUTES_PER_DAY).alias("day")
    )
    host_days = materialize(
        host_days.agg(F.sort_array(F.collect_list("minute")).alias("minutes"))
    )
    digest = _digest(
        F.sort_array(F.collect_list(_digest(F.col("minutes").cast("array<string>"))))
    )
    hosts = host_days.groupBy("host").agg(
        digest.alias("digest"), F.sum(F.size("minutes")).alias("size")
    )
    hosts = materialize(hosts.filter(F.col("size") >= MIN_SHARED_MINUTES))
    profiles = hosts.groupBy("digest", "size").agg(
        F.min("host").alias("profile"), F.count("*").alias("hosts")
    )
    profiles = materialize(profiles)

    profile_days = materialize(
        host_days.withColumnRenamed("host", "profile").join(
            profiles.drop("digest"), "profile"
        )
    )
    linked_pairs = materialize(_find_linked_profiles(profile_days))
    neighbours = linked_pairs.selectExpr(
        "stack(2, a, b_hosts, b, a_hosts) AS (profile, neighbours)"
    )
    components = connected_components(linked_pairs).withColumnRenamed("node", "profile")
    assignments = materialize(
        profiles.join(components, "profile", "left")
        .join(
            neighbours.groupBy("profile").agg(F.sum("neighbours").alias("neighbours")),
            "profile",
            "left",
        )
        .selectExpr(
            "digest",
            "hosts",
            "coalesce(component, profile) AS campaign",
            "hosts - 1 + coalesce(neighbours, 0) AS links",
        )
        .filter("links > 0")
    )
    with_member_counts = broadcast_or_salted_join(
        assignments,
        assignments.groupBy("campaign").agg(F.sum("hosts").alias("members")),
        ["campaign"],
    )
    return broadcast_or_salted_join(hosts, with_member_counts, ["digest"]).select(
        "host", "campaign", "members", "links"
    )


def _digest(strings: Column) -> Column:
    return F.sha2(F.concat_ws(",", strings), 256)


def _required_overlap(size: Column) -> Column:
    """Return the number of minutes two profiles must share if the larger one has `size` minutes."""
    return F.greatest(F.ceil(size / 2), F.lit(MIN_SHARED_MINUTES))


def _grouping_level(overlap: Column) -> Column:
    """Return the level for a required `overlap`, at which minutes are hashed into `2 ** level` groups."""
    return F.length(F.bin(F.floor(overlap / 3))) - 1


def _build_triple_keys(profile_days: DataFrame) -> DataFrame:
    """Build each profile's candidate generation keys: `profile, size, level, triple`."""
    size = F.col("size")
    level = F.col("level")
    num_groups = F.expr("shiftleft(1, level)")
    profile_minutes = profile_days.select(
        "profile", "size", F.explode("minutes").alias("minute")
    )
    minute_frequencies = profile_minutes.groupBy("minute").agg(
        F.count("*").alias("crowd")
    )
    rarest_first = Window.partitionBy("profile").orderBy("crowd", "minute")

    # A matching profile may be smaller or larger, so a profile is indexed at up to two levels. The rarest
    # 2g + 1 of the minutes that it shares with a match always rank within `prefix_length`.
    prefix_length = (
        size - F.greatest(_required_overlap(size), 3 * num_groups) + 2 * num_groups + 1
    )
    minute_groups = (
        broadcast_or_salted_join(profile_minutes, minute_frequencies, ["minute"])
        .withColumn("rank", F.row_number().over(rarest_first))
        .withColumn(
            "level",
            F.explode(
                F.sequence(
                    _grouping_level(_required_overlap(size)), _grouping_level(size)
                )
            ),
        )
        .filter((F.col("rank") <= prefix_length) & (F.col("crowd") > 1))
        .groupBy("profile", "size", level, F.pmod(F.xxhash64("minute"), num_groups))
        .agg(F.collect_list("minute").alias("group"))
    )
    return (
        minute_groups.selectExpr("*", "explode(group) AS first")
        .selectExpr("*", "explode(filter(group, minute -> minute > first)) AS second")
        .selectExpr("*", "explode(filter(group, minute -> minute > second)) AS third")
        .selectExpr(
            "profile", "size", "level", "xxhash64(first, second, third) AS triple"
        )
    )


def _build_blocking_keys(triples: DataFrame) -> DataFrame:
    """Build `profile, size, level, block`, such that profiles that share a triple also share a blocking key."""
    triple_keys = ["level", "triple"]
    triple_stats = triples.groupBy(*triple_keys).agg(
        F.min("profile").alias("leader"), F.count("*").alias("holders")
    )
    shared_triples = materialize(
        broadcast_or_salted_join(
            triples, triple_stats.filter("holders > 1"), triple_keys
        )
    )
    # A triple's `leader` is its smallest profile, and its `head` is the smallest leader among that profile's triples.
    heads = (
        shared_triples.groupBy("level", "profile")
        .agg(F.min("leader"))
        .toDF("level", "leader", "head")
    )
    with_heads = broadcast_or_salted_join(shared_triples, heads, ["level", "leader"])
    num_profiles = F.count_distinct("profile")
    should_merge = num_profiles * (num_profiles - 1) <= F.sum(F.col("holders") - 1)
    merge_flags = with_heads.groupBy("level", "head").agg(should_merge.alias("merged"))
    with_merge_flags = broadcast_or_salted_join(
        with_heads, merge_flags, ["level", "head"]
    )
    return with_merge_flags.selectExpr(
        "profile", "size", "level", "if(merged, xxhash64(head), triple) AS block"
    ).distinct()


def _find_linked_profiles(profile_days: DataFrame) -> DataFrame:
    """Return each linked pair of distinct profiles once: `a, a_hosts, b, b_hosts`."""
    blocking_keys = materialize(
        _build_blocking_keys(materialize(_build_triple_keys(profile_days)))
    )
    a, b = (
        blocking_keys.selectExpr(
            "level", "block", f"profile AS {side}", f"size AS {side}_size"
        )
        for side in "ab"
    )
    min_overlap = _required_overlap(F.greatest("a_size", "b_size"))
    is_candidate = (F.col("a") < F.col("b")) & (
        F.least("a_size", "b_size") >= min_overlap
    )
    candidates = (
        spread_join(a, b, ["level", "block"], "a", "b")
        .filter(is_candidate & (F.col("level") == _grouping_level(min_overlap)))
        .select("a", "b", min_overlap.alias("needed"))
        .distinct()
    )
    minute_of_day_sql = f"pmod(minute, {MINUTES_PER_DAY})"
    bitmap_sql = f"""transform(sequence(0, {MINUTES_PER_DAY // 64}), word -> aggregate(
        minutes, 0L, (bits, minute) -> if({minute_of_day_sql} DIV 64 = word, bits | shiftleft(1L, int({minute_of_day_sql} % 64)), bits)))"""
    bitmaps = materialize(
        profile_days.selectExpr("day", "profile", "hosts", f"{bitmap_sql} AS bits")
    )
    a, b = (bitmaps.toDF("day", side, f"{side}_hosts", f"{side}_bits") for side in "ab")
    overlap_sql = "aggregate(zip_with(a_bits, b_bits, (x, y) -> bit_count(x & y)), 0, (so_far, bits) -> so_far + bits)"
    pairs = (
        candidates.join(a, "a")
        .join(b, ["b", "day"])
        .groupBy("a", "a_hosts", "b", "b_hosts", "needed")
    )
    return (
        pairs.agg(F.expr(f"sum({overlap_sql}) AS shared"))
        .filter("shared >= needed")
        .drop("shared", "needed")
    )
