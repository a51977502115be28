"""Tests for the refresh rule configuration."""

import json
from dataclasses import asdict

import pytest

from linekeeper.rules import DEFAULT_RULES, PhonePass, RefreshRules


def test_rules_round_trip_through_json():
    assert RefreshRules.from_json(json.dumps(asdict(DEFAULT_RULES))) == DEFAULT_RULES


def test_rules_require_at_least_one_pass():
    with pytest.raises(ValueError, match="at least one pass"):
        RefreshRules(passes=())


def test_default_rules_are_idempotent():
    assert DEFAULT_RULES.is_idempotent()


def test_rules_are_not_idempotent_when_later_pass_changes_protected_state():
    first_pass = PhonePass(statuses=(10,), new_state=7, protected_states=(1,))
    second_pass = PhonePass(statuses=(20,), new_state=8, protected_states=(7,))
    assert not RefreshRules((first_pass, second_pass)).is_idempotent()
