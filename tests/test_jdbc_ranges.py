"""Range predicates of parallel database reads cover every value exactly once."""

import re

import pytest

from starforge.sources.jdbc import range_predicates


def _matches(pred: str, value):
    if pred == "1=1":
        return True
    if value is None:
        return "IS NULL" in pred
    ok = True
    for op, bound in re.findall(r"(>=|<) (-?\d+)", pred):
        ok &= value >= int(bound) if op == ">=" else value < int(bound)
    return ok and ("IS NULL" not in pred or "<" in pred)


@pytest.mark.parametrize("lower,upper,parts", [(1, 100, 4), (1, 1, 3), (-5, 7, 20), (10, 1000000, 7)])
def test_ranges_partition_the_domain(lower, upper, parts):
    preds = range_predicates("customer_id", lower, upper, parts)
    for value in [None, lower - 10, lower, (lower + upper) // 2, upper, upper + 10]:
        assert sum(_matches(p, value) for p in preds) == 1, (value, preds)
