"""Multi-hop graph analysis of the referral network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.functions import rules
from vouchline.functions.choices import min_by_sort_key
from vouchline.functions.text import normalize_email
from vouchline.operators import ancestry
from vouchline.operators.graphs import connected_components, page_rank
from vouchline.operators.relational import flag_members, lookup_join
from vouchline.sources.scratch import materialize
from vouchline.sources.tables import Source, Tables


def get_referral_parents(participants: DataFrame) -> DataFrame:
    """Return each applicant as ``node`` with their earliest referrer as ``parent``, plus target and payment flags."""
    return (
        participants.groupBy(F.col("applicant_id").alias("node"))
        .agg(
            *min_by_sort_key("created_at_utc", "godfather_id"),
            F.bool_or(rules.met_target()).alias("met_target"),
            F.bool_or(rules.is_marked_paid()).alias("is_paid"),
        )
        .selectExpr("node", "godfather_id AS parent", "met_target", "is_paid")
    )


def trace_referral_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each applicant to their root referrer, which is null if the referral chain ends in a cycle."""
    parents = get_referral_parents(Tables(spark, source).participants)
    return parents.join(ancestry.trace_ancestors(parents), "node").selectExpr(
        "node AS applicant_id",
        "parent AS parent_id",
        "if(is_rooted, ancestor, NULL) AS root_id",
        "if(is_rooted, int(steps), NULL) AS generation",
        "NOT is_rooted AS ends_in_ring",
    )


def compute_referral_downline(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each referrer's direct and indirect recruits."""
    parents = materialize(get_referral_parents(Tables(spark, source).participants))
    direct_counts = (
        parents.where("node != parent").groupBy(F.col("parent").alias("node")).count()
    )
    descendant_stats = ancestry.summarize_descendants(
        parents.withColumn("weight", F.col("met_target").cast("long"))
    )
    return descendant_stats.join(direct_counts, "node").selectExpr(
        "node AS godfather_id",
        "count AS direct_recruits",
        "members AS total_recruits",
        "int(depth) AS generations",
        "weight AS successful_recruits",
    )


def detect_referral_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find drivers in referral cycles, which the self-referral check does not catch."""
    parents = get_referral_parents(Tables(spark, source).participants)
    members = ancestry.find_cycles(ancestry.trace_ancestors(parents)).join(
        parents, "node"
    )
    cycle_stats = members.groupBy("ring").agg(
        F.count("*").alias("ring_size"), F.count_if("is_paid").alias("paid_members")
    )
    return lookup_join(members, cycle_stats, "ring").selectExpr(
        "node AS applicant_id",
        "parent AS parent_id",
        "ring AS ring_id",
        "ring_size",
        "paid_members",
    )


def group_accounts_by_email(users: DataFrame) -> DataFrame:
    """Return ``(id_user, group_id)`` for accounts connected to another account through shared emails."""
    emails = users.select("id_user", normalize_email("ds_email").alias("email")).where(
        "email != ''"
    )
    # Linking each account to the lowest user ID for its email gives the same connected components as linking all pairs.
    hubs = (
        emails.groupBy("email")
        .agg(F.min("id_user").alias("hub"), F.max("id_user").alias("other"))
        .where("hub != other")
    )
    edges = lookup_join(emails, hubs, "email").selectExpr("id_user AS a", "hub AS b")
    return connected_components(materialize(edges)).toDF("id_user", "group_id")


def find_referrals_within_groups(
    participants: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return referrer-applicant pairs whose accounts share a group from ``group_accounts_by_email``."""
    return (
        participants.select("godfather_id", "applicant_id")
        .distinct()
        .join(groups.withColumnRenamed("id_user", "applicant_id"), "applicant_id")
        .join(
            groups.withColumnRenamed("id_user", "godfather_id"),
            ["godfather_id", "group_id"],
            "left_semi",
        )
    )


def find_linked_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find accounts connected by shared emails and flag those referred from within their own group."""
    tables = Tables(spark, source, "users", "participants")
    groups = group_accounts_by_email(tables.users)
    groups_with_size = lookup_join(
        groups,
        groups.groupBy("group_id").agg(F.count("*").alias("group_size")),
        "group_id",
    )
    referred_in_group = find_referrals_within_groups(
        tables.participants, groups
    ).selectExpr("applicant_id AS id_user")
    return flag_members(
        groups_with_size, referred_in_group, "id_user", "referred_within_group"
    )


def compute_referrer_pagerank(
    spark: SparkSession, source: Source, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the referral graph, where recruits who also refer others carry more weight."""
    edges = (
        Tables(spark, source)
        .participants.selectExpr("applicant_id AS source", "godfather_id AS target")
        .distinct()
    )
    nodes = (
        edges.selectExpr(
            "stack(2, source, false, target, source != target) AS (node, recruited)"
        )
        .groupBy("node")
        .agg(F.count_if("recruited").alias("recruits"))
    )
    ranked = page_rank(nodes, edges.where("source != target"), iterations, damping)
    return ranked.selectExpr("node AS person_id", "recruits", "score AS influence")
