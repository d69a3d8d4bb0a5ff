"""Fraud rules: a label, a condition, and the neighbouring transactions it looks at.

A condition is a Column over one enriched transaction (``ENRICH_COLUMNS`` of
``fraud``, ``card_deleted`` and the run's day ``run``) and over its neighbours in the card's
order: ``next_<column>`` and ``prev_<column>``, then ``next2_<column>``,
``prev2_<column>`` and so on. A rule names the neighbours it needs, and only those are
computed. A comparison with a missing value never holds.

Banks pass their own list: the first rule that holds gives the label. ``within``
says how far back in time a rule's earlier rows can matter; a report then reads no
older transactions. A rule without it may look at rows of any age.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

CITY_HOP = "different cities"
INVALID_PASSPORT = "invalid passport"
INVALID_ACCOUNT = "invalid account"
AMOUNT_PROBING = "selection amount"

#: Columns wanted of the n-th row before or after, by n.
Neighbours = Mapping[int, Sequence[str]]


@dataclass(frozen=True)
class Rule:
    label: str
    condition: Callable[[], Column]
    ahead: Neighbours = field(default_factory=dict)
    back: Neighbours = field(default_factory=dict)
    within: dt.timedelta | None = None

    def holds(self) -> Column:
        return F.coalesce(self.condition(), F.lit(False))


def batch_ts(run: str = "run") -> Column:
    """The batch clock: midnight of the run's day."""
    return F.col(run).cast("timestamp_ntz")


def city_hop(within: dt.timedelta = dt.timedelta(hours=1)) -> Rule:
    """The card's next transaction is in another city less than ``within`` later; flags the earlier one."""
    return Rule(CITY_HOP, lambda: (F.col("terminal_city") != F.col("next_terminal_city"))
                & (F.col("next_trans_date") < F.col("trans_date") + F.lit(within)),
                ahead={1: ("terminal_city", "trans_date")})


def invalid_passport() -> Rule:
    """The client's passport is blacklisted, or expired before the batch clock."""
    return Rule(INVALID_PASSPORT, lambda: F.col("blacklisted") | (F.col("passport_valid_to") < batch_ts()))


def invalid_account() -> Rule:
    """The card's account expired before the batch clock."""
    return Rule(INVALID_ACCOUNT, lambda: F.col("account_valid_to") < batch_ts())


def earlier(n: int, column: str) -> Column:
    """The column's value ``n`` rows before; the row's own for 0."""
    return F.col(column if n == 0 else f"prev{n if n > 1 else ''}_{column}")


def amount_probing(rejects: int = 2, within: dt.timedelta = dt.timedelta(minutes=20)) -> Rule:
    """A success right after ``rejects`` rejected attempts, amounts falling, first to last in less than ``within``."""
    def condition() -> Column:
        test = (F.col("oper_result") == "SUCCESS") & (F.col("trans_date") < earlier(rejects, "trans_date") + F.lit(within))
        for n in range(1, rejects + 1):
            test &= (earlier(n, "oper_result") == "REJECT") & (earlier(n, "amt") > earlier(n - 1, "amt"))
        return test

    return Rule(AMOUNT_PROBING, condition, within=within,
                back={n: ("oper_result", "amt", *(["trans_date"] if n == rejects else [])) for n in range(1, rejects + 1)})


def deleted_card() -> Rule:
    """The card's version in effect is a deletion."""
    return Rule("deleted card", lambda: F.col("card_deleted") == 1)


def repeated_rejects(many: int = 3) -> Rule:
    """A success right after ``many`` rejected attempts, whatever their amounts and times."""
    def condition() -> Column:
        test = F.col("oper_result") == "SUCCESS"
        for n in range(1, many + 1):
            test &= earlier(n, "oper_result") == "REJECT"
        return test

    return Rule("repeated rejects", condition, back={n: ("oper_result",) for n in range(1, many + 1)})


def standard_rules(city_within: dt.timedelta = dt.timedelta(hours=1),
                   probing_within: dt.timedelta = dt.timedelta(minutes=20)) -> list[Rule]:
    """The four built-in rules in their order of priority."""
    return [city_hop(city_within), invalid_passport(), invalid_account(), amount_probing(within=probing_within)]


def merged(*wanted: Neighbours) -> dict[int, list[str]]:
    """All columns wanted at each distance, each once."""
    out: dict[int, list[str]] = {}
    for neighbours in wanted:
        for n, columns in neighbours.items():
            out[n] = list(dict.fromkeys([*out.get(n, []), *columns]))
    return out


def look_back(rules: Sequence[Rule]) -> dt.timedelta | None:
    """How old a row before the batch clock can be and still matter; None: any age."""
    spans = [r.within for r in rules if r.back]
    return None if None in spans else max(spans, default=dt.timedelta())


def first_label(rules: Sequence[Rule]) -> Column:
    """The label of the first rule that holds, else null."""
    return F.coalesce(*[F.when(r.holds(), F.lit(r.label)) for r in rules], F.lit(None).cast("string"))
