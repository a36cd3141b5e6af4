"""Rules, verdicts, features, attack windows and rule accuracy agree with their reference SQL."""

from __future__ import annotations

import pytest

from cardwatch import jobs
from cardwatch.operators import rules_sql as R

from .conftest import assert_same_rows, duck_for, tables_dir

CASES = [
    ("rule_velocity", jobs.rule_velocity, R.RULE_VELOCITY_SQL),
    ("rule_low_value", jobs.rule_low_value, R.RULE_LOW_VALUE_SQL),
    ("rule_declines", jobs.rule_declines, R.RULE_DECLINES_SQL),
    ("rule_distinct_cards", jobs.rule_distinct_cards, R.RULE_DISTINCT_CARDS_SQL),
    ("rule_verdicts", jobs.rule_verdicts, R.RULE_VERDICTS_SQL),
    ("event_features", jobs.event_features, R.EVENT_FEATURES_SQL),
    ("rule_accuracy", jobs.rule_accuracy, R.RULE_ACCURACY_SQL),
    ("attack_windows", jobs.attack_windows, R.ATTACK_WINDOWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    path = tables_dir(folder)
    assert_same_rows(job(spark, path), duck_for(path), sql)
