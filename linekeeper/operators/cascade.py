"""Apply the ordered phone passes in a single scan of the contact records.

A pass depends only on the record's state and whether a service in its status group matches the
record's number. Records are therefore joined once to the hit counts for all passes, and the passes
are evaluated as nested expressions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

from linekeeper.functions.phones import record_number
from linekeeper.operators.candidates import PERSON_PHONE_KEY, hits_column
from linekeeper.operators.joins import join_split
from linekeeper.rules import PHONE_RECORD_TYPE, PhonePass, RefreshRules


def is_phone_record() -> Column:
    """Return whether a contact record is a phone, rather than an address or a note."""
    return col("tipo_detalle") == PHONE_RECORD_TYPE


def with_phone_number(records: DataFrame) -> DataFrame:
    """Add each record's number as ``phone``, null for non-phone records so they never match."""
    return records.withColumn(
        "phone", when(is_phone_record(), record_number("descripcion"))
    )


def phone_records(records: DataFrame) -> DataFrame:
    """Filter to phone records and add their number as ``phone``."""
    return records.filter(is_phone_record()).withColumn(
        "phone", record_number("descripcion")
    )


def with_person_code(df: DataFrame, debtors: DataFrame, how: str = "left") -> DataFrame:
    """Add the ``cod_luna`` of each row's debtor."""
    return join_split(df, debtors, ["moroso"], how)


def with_hits(numbered: DataFrame, debtors: DataFrame, hits: DataFrame) -> DataFrame:
    """Left join hit counts to records on person and ``phone``; counts are null if unmatched."""
    return join_split(
        with_person_code(numbered, debtors), hits, PERSON_PHONE_KEY, "left"
    )


def is_hit(pass_no: int) -> Column:
    """Return whether the record has a matching service in the given pass. Never null."""
    return coalesce(col(hits_column(pass_no)) > 0, lit(False))


def pass_hit_mask(rules: RefreshRules) -> Column:
    """Build a bit string with one character per pass, in order: 1 for a hit, otherwise 0."""
    return concat(
        *(when(is_hit(pass_no), "1").otherwise("0") for pass_no in rules.numbered)
    )


def apply_pass(state: Column, has_hit: Column, rule: PhonePass) -> Column:
    """Return the state after applying one pass. Null states are left unchanged."""
    is_updatable = ~state.isin(rule.new_state, *rule.protected_states)
    return when(has_hit & is_updatable, rule.new_state).otherwise(state)


def cascade_states(
    rules: RefreshRules,
    initial_state: Column | None = None,
    hit_fn: Callable[[int], Column] = is_hit,
) -> list[Column]:
    """Return the initial state (``tipo_estado`` by default), then the state after each pass."""
    states = [col("tipo_estado") if initial_state is None else initial_state]
    for pass_no, rule in rules.numbered.items():
        states.append(apply_pass(states[-1], hit_fn(pass_no), rule))
    return states


def refreshed_records(
    records: DataFrame, debtors: DataFrame, hits: DataFrame, rules: RefreshRules
) -> DataFrame:
    """Apply all passes to the contact records, keeping the original state in ``old_estado``."""
    state_cols = {
        "old_estado": col("tipo_estado"),
        "tipo_estado": cascade_states(rules)[-1],
    }
    records_with_hits = with_hits(with_phone_number(records), debtors, hits)
    return records_with_hits.withColumns(state_cols).select(
        *records.columns, "old_estado"
    )
