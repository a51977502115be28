"""Declarative business rules for the phone refresh.

A service has a *status* (``cod_estado``) and a debtor's phone record has a *state*
(``tipo_estado``). Both are opaque codes agreed between the agency and its partner.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

# The tipo_detalle of contact records that hold a phone number.
PHONE_RECORD_TYPE = 1

# The gestion_cliente that identifies the partner's collection actions.
PARTNER_CREDITOR = 15

# The placeholder client the partner assigns to services with no identified owner.
CATCH_ALL_SYSTEM = 1
CATCH_ALL_CLIENT = 100_000_000


@dataclass(frozen=True)
class PhonePass:
    """Records that match a service in one of ``statuses`` get ``new_state``, unless protected."""

    statuses: tuple[int, ...]
    new_state: int
    protected_states: tuple[int, ...] = ()


@dataclass(frozen=True)
class RefreshRules:
    """The passes in execution order, and the debtors excluded when selecting services."""

    passes: tuple[PhonePass, ...]
    excluded_debtors: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        if not self.passes:
            raise ValueError("The refresh needs at least one pass.")

    @classmethod
    def from_json(cls, text: str) -> "RefreshRules":
        """Parse rules from a JSON object whose keys match the dataclass field names."""
        config = json.loads(text)
        passes = tuple(
            PhonePass(
                tuple(item["statuses"]),
                item["new_state"],
                tuple(item.get("protected_states", ())),
            )
            for item in config["passes"]
        )
        return cls(passes, tuple(config.get("excluded_debtors", ())))

    @property
    def numbered(self) -> dict[int, PhonePass]:
        """The passes keyed by 1-based pass number."""
        return dict(enumerate(self.passes, start=1))

    @property
    def statuses(self) -> list[int]:
        """The sorted, distinct statuses matched by any pass."""
        return sorted({status for rule in self.passes for status in rule.statuses})

    def is_idempotent(self) -> bool:
        """Return whether rerunning the refresh on unchanged services never changes a state."""
        known_states = {
            state
            for rule in self.passes
            for state in (rule.new_state, *rule.protected_states)
        }
        other_state = max(known_states) + 1
        outcomes = (
            (self._outcome(state, hits), hits)
            for state in (*known_states, other_state)
            for hits in product((False, True), repeat=len(self.passes))
        )
        return all(self._outcome(state, hits) == state for state, hits in outcomes)

    def _outcome(self, state: int, hits: Sequence[bool]) -> int:
        for rule, hit in zip(self.passes, hits, strict=True):
            if hit and state not in rule.protected_states:
                state = rule.new_state
        return state


# The status groups, target states, protected states and excluded debtor IDs used in production.
DEFAULT_RULES = RefreshRules(
    passes=(
        PhonePass(statuses=(20, 22, 23, 24, 25), new_state=7),
        PhonePass(statuses=(30,), new_state=8, protected_states=(2, 10)),
        PhonePass(statuses=(10, 21), new_state=6, protected_states=(2, 3)),
    ),
    excluded_debtors=(993623, 988348, 1244113, 1170435),
)
