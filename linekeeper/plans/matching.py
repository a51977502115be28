"""The individual steps of matching phone records to services, using the stored statuses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
)

from linekeeper.functions.phones import extract_dialling_prefix
from linekeeper.functions.values import first_matching_label, total
from linekeeper.operators.candidates import (
    PERSON_PHONE_KEY,
    total_hits,
    is_eligible,
    list_candidates,
    count_pair_hits,
    trim_account,
    with_owners,
    with_service_number,
)
from linekeeper.operators.cascade import (
    apply_pass,
    cascade_states,
    pass_hit_mask,
    is_hit,
    phone_records,
    with_hits,
    with_phone_number,
    with_person_code,
)
from linekeeper.operators.joins import (
    anti_join,
    flag_matching,
    is_in_code_list,
    join_split,
)
from linekeeper.rules import CATCH_ALL_CLIENT, DEFAULT_RULES, RefreshRules
from linekeeper.sources.schemas import ACCOUNT_KEY, CLIENT_KEY
from linekeeper.sources.tables import DataDir, Tables


def normalise_phones(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each phone record's normalised number and the dialling prefix stripped from it."""
    return phone_records(Tables(spark, data_dir).records).select(
        "id_detalle", extract_dialling_prefix("descripcion").alias("prefix"), "phone"
    )


def phone_candidates(
    spark: SparkSession, data_dir: DataDir, *, rules: RefreshRules = DEFAULT_RULES
) -> DataFrame:
    """List the candidate (person, phone) pairs for each pass, with their service counts."""
    tables = Tables(spark, data_dir)
    return list_candidates(count_pair_hits(tables.services, tables, rules), rules)


def phone_candidates_excluding(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    rules: RefreshRules = DEFAULT_RULES,
    excluded_client: int = CATCH_ALL_CLIENT,
) -> DataFrame:
    """List the candidates, excluding ``excluded_client`` and persons on the control list."""
    tables = Tables(spark, data_dir)
    hits = count_pair_hits(
        tables.services.filter(col("cod_cliente") != excluded_client), tables, rules
    )
    return list_candidates(anti_join(hits, tables.held_back, ["cod_luna"]), rules)


def phone_status_cascade(
    spark: SparkSession, data_dir: DataDir, *, rules: RefreshRules = DEFAULT_RULES
) -> DataFrame:
    """Apply the passes in order and return every record's state after each pass."""
    tables = Tables(spark, data_dir)
    hits = count_pair_hits(tables.services, tables, rules)
    stored_state, *intermediate_states, final_state = cascade_states(rules)
    return with_hits(with_phone_number(tables.records), tables.debtors, hits).select(
        "id_detalle",
        stored_state.alias("old_estado"),
        *(
            state.alias(f"after_pass{pass_no}")
            for pass_no, state in enumerate(intermediate_states, start=1)
        ),
        final_state.alias("tipo_estado"),
    )


def apply_single_pass(
    spark: SparkSession, data_dir: DataDir, *, rules: RefreshRules = DEFAULT_RULES
) -> DataFrame:
    """List the records that each pass would update if applied in isolation."""
    tables = Tables(spark, data_dir)
    stored_state = col("tipo_estado")
    pass_results = (
        struct(
            lit(pass_no).alias("pass_no"),
            "id_detalle",
            "moroso",
            stored_state.alias("old_estado"),
            apply_pass(stored_state, is_hit(pass_no), rule).alias("new_estado"),
        )
        for pass_no, rule in rules.numbered.items()
    )
    records = with_person_code(phone_records(tables.records), tables.debtors, "inner")
    return (
        join_split(
            records, count_pair_hits(tables.services, tables, rules), PERSON_PHONE_KEY
        )
        .select(inline(array(*pass_results)))
        .filter(col("new_estado") != col("old_estado"))
    )


def conflicting_service_phones(
    spark: SparkSession, data_dir: DataDir, *, rules: RefreshRules = DEFAULT_RULES
) -> DataFrame:
    """List the (person, phone) pairs whose services fall into more than one status group.

    Their state is determined by pass order rather than by the data, so they should be checked
    with the partner. ``n_records`` is the number of phone records affected.
    """
    tables = Tables(spark, data_dir)
    n_groups = sum(is_hit(pass_no).cast("int") for pass_no in rules.numbered)
    conflicts = count_pair_hits(tables.services, tables, rules).filter(n_groups > 1)
    record_counts = (
        with_person_code(phone_records(tables.records), tables.debtors, "inner")
        .groupBy(*PERSON_PHONE_KEY)
        .agg(count("*").alias("n_records"))
    )
    return conflicts.join(record_counts, PERSON_PHONE_KEY, "left").select(
        *PERSON_PHONE_KEY,
        pass_hit_mask(rules).alias("hit_groups"),
        total_hits(rules).alias("n_services"),
        coalesce("n_records", lit(0)).alias("n_records"),
    )


def candidate_funnel(
    spark: SparkSession, data_dir: DataDir, *, rules: RefreshRules = DEFAULT_RULES
) -> DataFrame:
    """Count the services per system that remain after each successive candidate filter."""
    tables = Tables(spark, data_dir)
    eligible_debtors = tables.debtors.filter(is_eligible(rules))
    clients = (
        flag_matching(
            tables.clients.dropna(subset="cod_luna"),
            eligible_debtors,
            ["cod_luna"],
            "owes",
        )
        .groupBy(*CLIENT_KEY)
        .agg(bool_or("owes").alias("has_debtor"))
    )
    services = flag_matching(
        trim_account(tables.services),
        trim_account(tables.accounts),
        ACCOUNT_KEY,
        "has_account",
    )
    conditions = {
        "n_services": lit(True),
        "n_phone": col("telefono").isNotNull(),
        "n_system": is_in_code_list(tables.systems, "cod_sistema"),
        "n_account": col("has_account"),
        "n_client": col("has_debtor").isNotNull(),
        "n_debtor": col("has_debtor"),
        "n_status": is_in_code_list(tables.statuses, "cod_estado"),
        "n_candidate": col("cod_estado").isin(rules.statuses),
    }
    cumulative_condition = lit(True)
    funnel_flags = {}
    for name, condition in conditions.items():
        cumulative_condition &= condition
        funnel_flags[name] = cumulative_condition.cast("int")
    return (
        join_split(services, clients, CLIENT_KEY, "left")
        .withColumns(funnel_flags)
        .groupBy("cod_sistema")
        .agg(*(total(name).alias(name) for name in funnel_flags))
    )


def unmatched_phone_reasons(
    spark: SparkSession, data_dir: DataDir, *, rules: RefreshRules = DEFAULT_RULES
) -> DataFrame:
    """Return the first failed check for each phone record that no pass matches."""
    tables = Tables(spark, data_dir)
    records = with_person_code(
        phone_records(tables.records),
        tables.debtors.withColumn("has_debtor", lit(True)),
    )
    unmatched = join_split(
        records,
        count_pair_hits(tables.services, tables, rules),
        PERSON_PHONE_KEY,
        "left_anti",
    )
    lookups = {
        "is_eligible": (tables.debtors.filter(is_eligible(rules)), ["cod_luna"]),
        "has_client": (tables.clients, ["cod_luna"]),
        "on_own_service": (
            with_owners(tables.services, tables.clients),
            PERSON_PHONE_KEY,
        ),
        "on_any_service": (with_service_number(tables.services), ["phone"]),
    }
    for flag, (lookup, join_key) in lookups.items():
        unmatched = flag_matching(unmatched, lookup, join_key, flag)
    reason = first_matching_label(
        {
            "no_debtor": col("has_debtor").isNull(),
            "no_luna": col("cod_luna").isNull(),
            "no_number": col("phone").isNull() | (col("phone") == ""),
            "excluded": ~col("is_eligible"),
            "no_client": ~col("has_client"),
            "service_filtered": col("on_own_service"),
            "other_owner": col("on_any_service"),
        },
        otherwise="unknown_number",
    )
    return unmatched.select("id_detalle", reason.alias("reason"))
