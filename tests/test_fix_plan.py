"""The order of rule fixes, and rule sets of any size."""

import random
from roadrule.operators import rules as R
from roadrule.operators import routing as RT
from roadrule.plans import ingest
from roadrule.plans.journey_checks import JOURNEY_AS_OF
from test_repair import GOOD, feed


def rule(i, value, severity="High", doc=None):
    """Fails lines whose project identifier is not ``value`` characters at most."""
    return R.Rule(i, i, "", "", f"rule {i}", "fileName" if i % 2 else "Project Identifier", "", value, "", "VALIDLENGTH", severity, doc or f"d{i:04d}")


def test_over_two_thousand_rules_score_lines(spark):
    rules = [rule(i, str(i % 20)) for i in range(1, 2101)]
    lines = feed(spark, [",".join(GOOD), ",".join([*GOOD[:15], "p" * 15, *GOOD[16:]])])
    scored = RT.score_journeys(lines, rules, RT.as_of_literal(JOURNEY_AS_OF)).collect()
    for r in scored:
        fields = {"fileName": r["_parts"][23], "Project Identifier": r["_parts"][15]}
        failed = [x for x in rules if len(fields[x.field_one]) > int(x.value_one)]
        assert r.score == len(failed) and r.rules_failed == "".join(f"{x.error_description}; " for x in failed)
