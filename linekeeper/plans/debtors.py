"""Debtor-level jobs: portfolio summaries, household clustering and contact attempt analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, datediff, lit

from linekeeper.functions.times import date_of
from linekeeper.operators.candidates import PERSON_PHONE_KEY, with_owners
from linekeeper.operators.cascade import phone_records, with_person_code
from linekeeper.operators.debtors import (
    MAX_DEBTORS_PER_NUMBER,
    PORTFOLIO_COUNTS,
    cluster_households,
    build_portfolios,
    find_shared_identifiers,
)
from linekeeper.operators.delta import (
    MATCH_KEY,
    REPORT_ORDER,
    match_key_columns,
    valid_reports,
)
from linekeeper.operators.graph import nearest_sources
from linekeeper.operators.joins import join_split
from linekeeper.operators.running import join_as_of
from linekeeper.sources.scratch import materialise
from linekeeper.sources.tables import DataDir, Tables


def debtor_overview(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarise each debtor's portfolio with the partner and the agency's contact attempts."""
    overview = build_portfolios(Tables(spark, data_dir))
    return overview.select("moroso", "cod_luna", *PORTFOLIO_COUNTS, "last_contact")


def action_status_as_of(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the last known status of the dialled line at the time of each contact attempt.

    This is a point-in-time lookup: reports received after the attempt are excluded, even if they
    refer to an earlier day. ``age_days`` is the age of the matched report at the attempt.
    """
    tables = Tables(spark, data_dir)
    services = tables.services.drop("cod_estado").withColumns(match_key_columns())
    reports = with_owners(
        join_split(valid_reports(tables.delta), services, MATCH_KEY), tables.clients
    )
    debtor_phones = with_person_code(
        phone_records(tables.records), tables.debtors, "inner"
    )
    actions = join_split(
        tables.actions.select("id_gestion", "id_detalle", "recorded_at").distinct(),
        debtor_phones.select("id_detalle", *PERSON_PHONE_KEY),
        ["id_detalle"],
        "left",
    )
    actions_with_status = join_as_of(
        actions,
        reports,
        PERSON_PHONE_KEY,
        probe_time="recorded_at",
        event_time="received_at",
        ranking=[*REPORT_ORDER, "cod_estado"],
    )
    age_days = datediff(date_of("recorded_at"), "file_date")
    return actions_with_status.select(
        "id_gestion", "line_id", "cod_estado", age_days.alias("age_days")
    )


def debtor_clusters(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    most_debtors: int = MAX_DEBTORS_PER_NUMBER
) -> DataFrame:
    """Cluster debtors into connected components by shared person codes and phone numbers.

    A number shared by more than ``most_debtors`` debtors is treated as a placeholder and ignored.
    """
    tables = Tables(spark, data_dir)
    clusters = cluster_households(find_shared_identifiers(tables, most_debtors))
    cluster_sizes = clusters.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    clusters_with_size = join_split(clusters, cluster_sizes, ["cluster_id"])
    return tables.debtors.join(clusters_with_size, "moroso", "left").select(
        "moroso",
        coalesce("cluster_id", "moroso").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def contact_trace_hops(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    most_debtors: int = MAX_DEBTORS_PER_NUMBER
) -> DataFrame:
    """Find each debtor's nearest contacted debtor in the graph of shared person codes and phones.

    That debtor is the best lead for someone who has never answered. ``hops`` and
    ``nearest_moroso`` are null if there is no path of any length to a contacted debtor.
    """
    tables = Tables(spark, data_dir)
    shared_ids = materialise(find_shared_identifiers(tables, most_debtors))
    contacted = (
        tables.actions.filter("contacto")
        .select(col("moroso").alias("source"))
        .distinct()
    )
    # The graph is bipartite: a hop is two edges, and n debtors sharing an ID need n edges, not n^2.
    edges = join_split(shared_ids, cluster_households(shared_ids), ["moroso"]).select(
        col("cluster_id").alias("component"),
        col("moroso").cast("string").alias("left"),
        col("tie").alias("right"),
    )
    sources = contacted.withColumn("node", col("source").cast("string"))
    shortest_paths = nearest_sources(edges, sources).select(
        col("node").try_cast("bigint").alias("moroso"),
        (col("distance") / 2).cast("int").alias("hops"),
        col("source").alias("nearest_moroso"),
    )
    zero_hop_paths = contacted.select(col("source").alias("moroso"), lit(0), "source")
    leads = (
        shortest_paths.dropna(subset="moroso")
        .filter(col("hops") > 0)
        .union(zero_hop_paths)
    )
    return tables.debtors.select("moroso").join(leads, "moroso", "left")
