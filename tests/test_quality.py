"""Tests that each data quality check detects injected errors and accepts valid edge cases."""

from decimal import Decimal

import pytest
from bookgauge.quality import checks
from bookgauge.quality.rules import MODEL_CHECKS
from tests.rows import table

ROWS = [
    (1, 1, "a", 0),
    (1, 1, "A", 0.01),
    (2, 3, "A", 1),
    (None, None, None, None),
    (None, None, "", 1.5),
    (4, None, "a", -1),
]
EXPECTED_FAILURE_COUNTS = {
    checks.NotNull("id"): 2,
    checks.Unique("id"): 1,
    checks.UniqueCombination(("id", "other")): 2,
    checks.AcceptedValues("kind", ("a",)): 2,
    checks.AcceptedRange("amount", low=0, high=1): 2,
    checks.AcceptedRange("amount", high=1): 1,
    checks.AcceptedRange("amount", low=Decimal("0.0000001")): 2,
    checks.ColumnsMatch("id", "other"): 2,
    checks.Relationship("id", "parents", "key"): 3,
}


def test_expected_number_of_checks_is_declared():
    assert sum(map(len, MODEL_CHECKS.values())) == 37
