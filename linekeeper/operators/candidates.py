"""Derive from services the (person, phone) pairs that the passes apply to debtors' contact records.

The joins run once for all passes. Debtors, clients and accounts are first deduplicated into an
account-to-owner mapping, so services, the largest table, is joined once with no duplicate fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, rtrim, struct

from linekeeper.functions.phones import normalise_service_number
from linekeeper.operators.joins import is_in_code_list, join_split, semi_join
from linekeeper.operators.sieve import BloomFilter
from linekeeper.rules import PhonePass, RefreshRules
from linekeeper.sources.schemas import ACCOUNT_KEY, CLIENT_KEY
from linekeeper.sources.tables import Tables

PERSON_PHONE_KEY = ["cod_luna", "phone"]


def trim_account(df: DataFrame) -> DataFrame:
    """Trim trailing spaces from account codes, which are always compared without padding."""
    return df.withColumn("cod_cuenta", rtrim("cod_cuenta"))


def is_eligible(rules: RefreshRules) -> Column:
    """Return whether a debtor has a person code and is not excluded from the refresh."""
    return col("cod_luna").isNotNull() & ~col("moroso").isin(*rules.excluded_debtors)


def matches_pass(rule: PhonePass) -> Column:
    """Return whether ``cod_estado`` is in the pass's status group."""
    return col("cod_estado").isin(*rule.statuses)


def hits_column(pass_no: int) -> str:
    """Return the name of the :func:`count_hits` column for a pass."""
    return f"hits_{pass_no}"


def total_hits(rules: RefreshRules) -> Column:
    """Sum the :func:`count_hits` columns across all passes."""
    return sum(col(hits_column(pass_no)) for pass_no in rules.numbered)


def with_service_number(services: DataFrame) -> DataFrame:
    """Filter to services with a phone number and add its normalised join key as ``phone``."""
    return services.filter(col("telefono").isNotNull()).withColumn(
        "phone", normalise_service_number("telefono")
    )


def phone_prefilter(df: DataFrame) -> BloomFilter:
    """Build a Bloom filter on non-null ``phone`` values to prefilter services or records."""
    return BloomFilter(df.filter(col("phone").isNotNull()), ["phone"])


def account_prefilter(services: DataFrame) -> BloomFilter:
    """Build a Bloom filter on the services' account keys, ignoring padding."""
    return BloomFilter(services, [*CLIENT_KEY, rtrim("cod_cuenta")])


def client_owners(clients: DataFrame) -> DataFrame:
    """Return one row per client and non-null ``cod_luna``."""
    return clients.filter(col("cod_luna").isNotNull()).distinct()


def with_owners(services: DataFrame, clients: DataFrame) -> DataFrame:
    """Join services with a ``phone`` to their owners: one row per service and ``cod_luna``."""
    return join_split(with_service_number(services), client_owners(clients), CLIENT_KEY)


def debtor_accounts(tables: Tables, rules: RefreshRules) -> DataFrame:
    """Return accounts in known systems, with one row per owner who is an eligible debtor."""
    clients = client_owners(
        tables.clients.filter(is_in_code_list(tables.systems, "cod_sistema"))
    )
    eligible_clients = semi_join(
        clients, tables.debtors.filter(is_eligible(rules)), ["cod_luna"]
    )
    return join_split(
        trim_account(tables.accounts).distinct(), eligible_clients, CLIENT_KEY
    )


def qualifying_services(
    services: DataFrame,
    tables: Tables,
    rules: RefreshRules,
    accounts: DataFrame | None = None,
) -> DataFrame:
    """Return the services that qualify for at least one pass, with one row per eligible owner.

    A service qualifies if it has a phone, its system, status and account exist in the reference
    tables, and its client maps to an eligible debtor. Pass ``accounts`` to reuse a precomputed
    :func:`debtor_accounts` result.
    """
    if accounts is None:
        accounts = debtor_accounts(tables, rules)
    matching_services = with_service_number(services).filter(
        col("cod_estado").isin(rules.statuses)
        & is_in_code_list(tables.statuses, "cod_estado")
    )
    return join_split(trim_account(matching_services), accounts, ACCOUNT_KEY)


def count_hits(
    services: DataFrame, rules: RefreshRules, *aggregates: Column
) -> DataFrame:
    """Count each pass's qualifying services by person and phone, plus any extra ``aggregates``."""
    counts = (
        count_if(matches_pass(rule)).alias(hits_column(n))
        for n, rule in rules.numbered.items()
    )
    return services.groupBy(*PERSON_PHONE_KEY).agg(*counts, *aggregates)


def count_pair_hits(
    services: DataFrame,
    tables: Tables,
    rules: RefreshRules,
    accounts: DataFrame | None = None,
) -> DataFrame:
    """Apply :func:`count_hits` to the output of :func:`qualifying_services`."""
    return count_hits(qualifying_services(services, tables, rules, accounts), rules)


def list_candidates(hits: DataFrame, rules: RefreshRules) -> DataFrame:
    """Unpivot hit counts to one row per pass, person and phone with at least one service."""
    pass_structs = (
        struct(lit(n).alias("pass_no"), col(hits_column(n)).alias("n_services"))
        for n in rules.numbered
    )
    return (
        hits.select(*PERSON_PHONE_KEY, inline(array(*pass_structs)))
        .filter(col("n_services") > 0)
        .select("pass_no", *PERSON_PHONE_KEY, "n_services")
    )
