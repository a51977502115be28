"""Aggregate debtor portfolios and link debtors through shared identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    when,
)

from linekeeper.functions.phones import MIN_VALID_NUMBER_LENGTH
from linekeeper.functions.values import total
from linekeeper.operators.candidates import client_owners, trim_account
from linekeeper.operators.cascade import phone_records
from linekeeper.operators.graph import connected_components
from linekeeper.operators.joins import join_split
from linekeeper.sources.schemas import CLIENT_KEY
from linekeeper.sources.scratch import materialise
from linekeeper.sources.tables import Tables

PORTFOLIO_COUNTS = ["n_accounts", "n_services", "n_phones", "n_actions"]

# A number shared by more debtors than this is a placeholder or switchboard, not a real link.
MAX_DEBTORS_PER_NUMBER = 20


def build_portfolios(tables: Tables) -> DataFrame:
    """Return each debtor with the ``PORTFOLIO_COUNTS`` columns and ``last_contact``.

    Each table is pre-aggregated to one row per person or debtor before the join, so debtors who
    share a person code do not fan out that person's accounts and services.
    """
    accounts = trim_account(tables.accounts).distinct()
    portfolio_items = accounts.select(
        *CLIENT_KEY, lit(True).alias("is_account")
    ).unionByName(tables.services.select(*CLIENT_KEY, lit(False).alias("is_account")))
    client_counts = portfolio_items.groupBy(*CLIENT_KEY).agg(
        count_if("is_account").alias("n_accounts"),
        count_if(~col("is_account")).alias("n_services"),
    )
    person_counts = (
        join_split(client_owners(tables.clients), client_counts, CLIENT_KEY)
        .groupBy("cod_luna")
        .agg(
            total("n_accounts").alias("n_accounts"),
            total("n_services").alias("n_services"),
        )
    )
    phone_counts = (
        phone_records(tables.records)
        .filter(col("phone") != "")
        .groupBy("moroso")
        .agg(count_distinct("phone").alias("n_phones"))
    )
    action_stats = tables.actions.groupBy("moroso").agg(
        count_distinct("id_gestion").alias("n_actions"),
        F.max(when(col("contacto"), col("fecha_gestion"))).alias("last_contact"),
    )
    return (
        join_split(tables.debtors, person_counts, ["cod_luna"], "left")
        .join(phone_counts, "moroso", "left")
        .join(action_stats, "moroso", "left")
        .fillna(0, subset=PORTFOLIO_COUNTS)
    )


def find_shared_identifiers(
    tables: Tables, max_debtors: int = MAX_DEBTORS_PER_NUMBER
) -> DataFrame:
    """Return one row per debtor and shared identifier (``tie``): a person code or valid phone.

    ``head`` is the lowest debtor ID with that identifier. Linking each debtor to it gives the same
    connected components as linking all pairs, with only one edge per row.
    """
    valid_phones = phone_records(tables.records).filter(
        length("phone") >= MIN_VALID_NUMBER_LENGTH
    )
    by_phone = (
        join_split(valid_phones, tables.debtors, ["moroso"], "left_semi")
        .select("moroso", concat(lit("phone:"), "phone").alias("tie"))
        .distinct()
    )
    by_person = tables.debtors.dropna(subset="cod_luna").select(
        "moroso", concat(lit("person:"), "cod_luna").alias("tie")
    )
    identifiers = materialise(by_phone.unionByName(by_person))
    is_linkable = col("tie").startswith("person:") | (col("n_debtors") <= max_debtors)
    shared_identifiers = (
        identifiers.groupBy("tie")
        .agg(count("*").alias("n_debtors"), F.min("moroso").alias("head"))
        .filter((col("n_debtors") > 1) & is_linkable)
    )
    return join_split(identifiers, shared_identifiers.drop("n_debtors"), ["tie"])


def cluster_households(shared_identifiers: DataFrame) -> DataFrame:
    """Assign each linked debtor a ``cluster_id``, the lowest ID in its connected component."""
    edges = shared_identifiers.filter(col("moroso") != col("head")).select(
        col("moroso").alias("left"), col("head").alias("right")
    )
    return connected_components(edges).toDF("moroso", "cluster_id")
