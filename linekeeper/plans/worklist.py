"""Build the collection worklist by joining outstanding account balances to phone records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, length, struct

from linekeeper.functions.phones import MIN_VALID_NUMBER_LENGTH
from linekeeper.functions.values import first_matching_label
from linekeeper.operators.candidates import (
    PERSON_PHONE_KEY,
    client_owners,
    qualifying_services,
    is_eligible,
)
from linekeeper.operators.cascade import phone_records, with_person_code
from linekeeper.operators.joins import flag_matching, join_split
from linekeeper.plans.debts import debt_aging
from linekeeper.rules import DEFAULT_RULES, RefreshRules
from linekeeper.sources.schemas import ACCOUNT_KEY, CLIENT_KEY
from linekeeper.sources.tables import DataDir, Tables


def collection_worklist(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    books_dir: str | None = None,
    rules: RefreshRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the best phone record to call for each account with an outstanding balance.

    Candidates are the phones of eligible debtors linked to the account's owners. They are ranked by
    whether a qualifying service matches them (``confirmed``), then by latest successful contact,
    then by newest record. If there is no candidate, ``obstacle`` gives the reason: no_person,
    no_debtor or no_phone. See ``debt_aging`` for balances and ``books_dir``.
    """
    tables = Tables(spark, data_dir)
    debtors = tables.debtors.filter(is_eligible(rules))
    owners = flag_matching(
        client_owners(tables.clients), debtors, ["cod_luna"], "has_debtor"
    )
    # Aggregate to one record per person, then per client, before joining to the accounts.
    leads = (
        join_split(
            owners,
            _get_top_ranked_records(debtors, tables, rules),
            ["cod_luna"],
            "left",
        )
        .groupBy(CLIENT_KEY)
        .agg(bool_or("has_debtor").alias("has_debtor"), F.max("best").alias("best"))
    )
    unreachable_reason = first_matching_label(
        {
            "no_person": isnull("has_debtor"),
            "no_debtor": ~col("has_debtor"),
            "no_phone": isnull("best"),
        }
    )
    balances = debt_aging(spark, data_dir, books_dir=books_dir)
    return join_split(balances, leads, CLIENT_KEY, "left").select(
        *ACCOUNT_KEY,
        "balance_cents",
        "oldest_unpaid",
        unreachable_reason.alias("obstacle"),
        "best.*",
    )


def _get_top_ranked_records(
    debtors: DataFrame, tables: Tables, rules: RefreshRules
) -> DataFrame:
    last_contacts = (
        tables.actions.filter("contacto")
        .groupBy("id_detalle")
        .agg(F.max("fecha_gestion").alias("last_answered"))
    )
    records = phone_records(tables.records).filter(
        length("phone") >= MIN_VALID_NUMBER_LENGTH
    )
    candidates = with_person_code(
        records.join(last_contacts, "id_detalle", "left"), debtors, "inner"
    )
    services = qualifying_services(tables.services, tables, rules)
    sort_key = struct("confirmed", "last_answered", "id_detalle", "moroso", "phone")
    flagged = flag_matching(candidates, services, PERSON_PHONE_KEY, "confirmed")
    return flagged.groupBy("cod_luna").agg(F.max(sort_key).alias("best"))
