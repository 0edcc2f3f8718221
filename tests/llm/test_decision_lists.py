"""The rule learner finds rules planted in random statistics; letters of any script are counted right."""

from __future__ import annotations

import numpy as np
import pytest

from subscriber_analytics.llm import decision_lists as rules


def test_planted_rules_are_found():
    draw = np.random.default_rng(3)
    rows = draw.random((6000, len(rules.RATIOS)))
    planted = lambda x: ((x[:, 0] > 0.7) & (x[:, 4] <= 0.4)) | (x[:, 2] > 0.9)
    found = rules.learn_decision_list(rows, planted(rows))
    fresh = draw.random((6000, len(rules.RATIOS)))
    rejected = np.any([rules._all_hold(list(rule), fresh) for rule in found.rules], axis=0)
    assert (rejected == planted(fresh)).mean() > 0.98
    assert {c.feature for rule in found.rules[:2] for c in rule} >= {0, 2}


def test_random_labels_give_no_rules():
    draw = np.random.default_rng(4)
    assert rules.learn_decision_list(draw.random((3000, len(rules.RATIOS))), draw.random(3000) < 0.1).rules == ()


@pytest.mark.parametrize("text, upper", [
    ("Жители города ШЛИ", 4), ("中文文本没有大小写", 0), ("Straße ÉTÉ", 4), ("ΟΔΟΣ οδός", 4), ("نص عربي", 0), ("", 0), (None, 0)])
def test_only_upper_case_letters_count_as_such(text, upper):
    assert rules.text_counts(text)[rules.COUNTS.index("n_upper")] == upper
