"""Data quality jobs for the agency's phone records: gaps, duplicates, placeholders and typos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from linekeeper.functions.phones import (
    MIN_VALID_NUMBER_LENGTH,
    number_shape,
    normalise_service_number,
)
from linekeeper.operators.candidates import (
    PERSON_PHONE_KEY,
    total_hits,
    qualifying_services,
    is_eligible,
    count_pair_hits,
)
from linekeeper.operators.cascade import is_hit, phone_records, with_person_code
from linekeeper.operators.joins import anti_join, join_split
from linekeeper.operators.typos import match_phones_one_edit_apart
from linekeeper.rules import DEFAULT_RULES, RefreshRules
from linekeeper.sources.scratch import materialise
from linekeeper.sources.tables import DataDir, Tables
from linekeeper.sources.versions import Store
from linekeeper.sources.write_back import write_back


def missing_debtor_phones(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    rules: RefreshRules = DEFAULT_RULES,
) -> DataFrame:
    """Propose a record for each service phone missing from all of its person's debtors.

    Each proposal is assigned to the person's lowest eligible debtor ID, with the state of the last
    matching pass. Publishes ``proposed_records``; the contact records are not modified.
    """
    tables = Tables(spark, data_dir)
    hits = count_pair_hits(tables.services, tables, rules).filter(col("phone") != "")
    existing_records = with_person_code(
        phone_records(tables.records), tables.debtors, "inner"
    )
    first_debtors = (
        tables.debtors.filter(is_eligible(rules))
        .groupBy("cod_luna")
        .agg(F.min("moroso").alias("moroso"))
    )
    states = (
        when(is_hit(n), rule.new_state) for n, rule in reversed(rules.numbered.items())
    )
    proposals = join_split(
        anti_join(hits, existing_records, PERSON_PHONE_KEY), first_debtors, ["cod_luna"]
    ).select(
        *PERSON_PHONE_KEY,
        "moroso",
        coalesce(*states).alias("tipo_estado"),
        total_hits(rules).alias("n_services"),
    )
    with Store(spark, out_dir).new_version() as version:
        return version.write("proposed_records", proposals)


def merge_duplicate_phones(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate phone records by debtor and number, keeping the latest record.

    Publishes the deduplicated ``detalle_moroso``. Returns, for every phone record, the ID of the
    retained record and whether the merged records had conflicting states.
    """
    tables = Tables(spark, data_dir)
    phones = phone_records(tables.records)
    dedup_key = ["moroso", "phone"]
    some_states_null = count("tipo_estado").between(1, count("*") - 1)
    duplicates = (
        phones.filter(col("phone") != "")
        .groupBy(*dedup_key)
        .agg(
            F.max("id_detalle").alias("kept_id"),
            count("*").alias("n_records"),
            ((F.min("tipo_estado") < F.max("tipo_estado")) | some_states_null).alias(
                "differ"
            ),
        )
        .filter(col("n_records") > 1)
    )
    merge_mapping = join_split(phones, duplicates, dedup_key, "left").select(
        "id_detalle",
        coalesce("kept_id", "id_detalle").alias("kept_id"),
        coalesce("n_records", lit(1)).alias("n_records"),
        coalesce("differ", lit(False)).alias("states_differ"),
    )
    with Store(spark, out_dir).new_version() as version:
        merges = version.write("record_merges", merge_mapping)
        records_to_drop = merges.filter(col("id_detalle") != col("kept_id"))
        deduplicated = tables.for_update("detalle_moroso").join(
            records_to_drop, "id_detalle", "left_anti"
        )
        write_back(version, "detalle_moroso", deduplicated)
    return merges


def shared_phone_numbers(
    spark: SparkSession, data_dir: DataDir, *, top: int = 100
) -> DataFrame:
    """Rank the ``top`` numbers shared by the most debtors, which are likely placeholders."""
    tables = Tables(spark, data_dir)
    most_shared = materialise(
        with_person_code(phone_records(tables.records), tables.debtors, "inner")
        .filter(col("phone") != "")
        .groupBy("phone")
        .agg(
            count_distinct("moroso").alias("n_debtors"),
            count_distinct("cod_luna").alias("n_lunas"),
        )
        .filter(col("n_debtors") > 1)
        .orderBy(desc("n_debtors"), "phone")
        .limit(top)
    )
    service_counts = (
        tables.services.select(normalise_service_number("telefono").alias("phone"))
        .transform(join_split, most_shared, ["phone"], "left_semi")
        .groupBy("phone")
        .agg(count("*").alias("n_services"))
    )
    ranking_entry = struct(
        (-col("n_debtors")).alias("rank"), "phone", "n_debtors", "n_lunas", "n_services"
    )
    return (
        most_shared.join(service_counts, "phone", "left")
        .fillna(0, subset=["n_services"])
        .agg(sort_array(collect_list(ranking_entry)).alias("ranking"))
        .select(posexplode("ranking").alias("offset", "entry"))
        .select((col("offset") + 1).alias("place"), "entry.*")
        .drop("rank")
    )


def near_miss_phone_matches(
    spark: SparkSession, data_dir: DataDir, *, rules: RefreshRules = DEFAULT_RULES
) -> DataFrame:
    """For each unmatched record, suggest the same person's service phones at edit distance 1.

    Matching is exhaustive, regardless of how many phones the person has.
    """
    tables = Tables(spark, data_dir)
    candidates = materialise(
        qualifying_services(tables.services, tables, rules)
        .select(*PERSON_PHONE_KEY)
        .distinct()
    )
    records = phone_records(tables.records).filter(
        length("phone") >= MIN_VALID_NUMBER_LENGTH
    )
    person_records = with_person_code(
        records, tables.debtors.dropna(subset="cod_luna"), "inner"
    )
    unmatched = materialise(
        join_split(person_records, candidates, PERSON_PHONE_KEY, "left_anti").select(
            "id_detalle", "cod_luna", col("phone").alias("typed_number")
        )
    )
    join_key = ["cod_luna", "typed_number"]
    # A number has few neighbours at edit distance 1, so the collected set stays small.
    suggestions = (
        match_phones_one_edit_apart(unmatched.select(*join_key).distinct(), candidates)
        .groupBy(*join_key)
        .agg(collect_set("phone").alias("phones"))
    )
    return join_split(unmatched, suggestions, join_key).select(
        "id_detalle",
        explode("phones").alias("phone"),
        "typed_number",
        size("phones").cast("bigint").alias("n_suggestions"),
    )


def phone_format_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Profile the phone number formats in records and services after normalisation."""
    tables = Tables(spark, data_dir)
    record_phones = phone_records(tables.records).select(
        lit("record").alias("side"), "phone"
    )
    service_phones = tables.services.select(
        lit("service"), normalise_service_number("telefono")
    )
    format_counts = materialise(
        record_phones.union(service_phones)
        .dropna(subset="phone")
        .groupBy("side", "phone")
        .count()
        .groupBy("side", number_shape("phone").alias("shape"))
        .agg(F.sum("count").alias("n_values"), count("*").alias("n_distinct"))
    )
    side_totals = format_counts.groupBy("side").agg(
        F.sum("n_values").alias("side_total")
    )
    return (
        format_counts.join(broadcast(side_totals), "side")
        .withColumn("side_share", col("n_values") / col("side_total"))
        .drop("side_total")
    )
