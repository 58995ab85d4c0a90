"""Property tests: arbitrary field text never raises, and the staged rule path
(each field parsed once) agrees with the plain per-value checks."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadrule.operators import journey as J
from roadrule.operators import routing as RT
from roadrule.operators import rules as R

AS_OF = "2018-06-15 00:00:00"
ALPHABET = "0123456789+-. :eEdDfFNaInity\t\r,x"

# Made-up rules covering every kind, several on the same field.
RULES = [
    R.Rule(i + 1, i + 1, "", "", f"r{i}", field, op, v1, v2, kind, "High")
    for i, (field, kind, op, v1, v2) in enumerate(
        [
            ("VEHICLE_SPEED", "BETWEEN_INT", "", "0", "200"),
            ("VEHICLE_SPEED", "COMPARATOR_NUM", " <= ", "120", ""),
            ("VEHICLE_SPEED", "COMPARATOR_NUM", "!=", "junk", ""),
            ("VEHICLE_SPEED", "BETWEEN_INT", "", "-1000", "99999999999999999999999999999999999999999"),
            ("LATITUDE", "BETWEEN_FL", "", "-90", "90"),
            ("LATITUDE", "BETWEEN_FL", "", "1d", "Infinity"),
            ("Timestamp", "TIMESTAMPFORMAT", "", "", ""),
            ("Journey ID", "ISBLANK", "", "", ""),
            ("Journey Start Date", "JOURNEYDATEFORMAT", "", "", ""),
            ("Device Identifier", "VALIDIMEI", "", "", ""),
            ("Vehicle Identifier", "VALIDVIN", "", "", ""),
            ("Device Identifier Type", "COMPARATOR_STRING", "", "imei", ""),
            ("Project Identifier", "VALIDLENGTH", "", "5", ""),
            ("Odometer", "ISBLANK", "", "", ""),
        ]
    )
]

field_text = st.text(alphabet=ALPHABET, max_size=24)
timestamp_text = st.builds(
    lambda y, mo, d, h, mi, s, f, tail: f"{y}-{mo}-{d} {h}:{mi}:{s}.{f}{tail}",
    st.integers(0, 30000), st.integers(0, 400), st.integers(0, 4000), st.integers(0, 100),
    st.integers(0, 100), st.integers(0, 99), st.integers(0, 10**10), st.sampled_from(["", "Z", " x"]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(field_text, st.one_of(field_text, timestamp_text)), min_size=1, max_size=30))
def test_staged_rules_match_plain_checks(spark, values):
    lines = []
    for text, ts in values:
        fields = [text] * 25
        fields[1] = ts.replace(",", "")
        lines.append(",".join(f.replace(",", "") for f in fields))
    when = dt.datetime(2018, 6, 15)
    df = spark.createDataFrame([(1, i, when, s) for i, s in enumerate(lines)],
                               "file_id bigint, line_no int, loaded_at timestamp, line string")
    as_of = RT.as_of_literal(AS_OF)
    staged = RT.score_journeys(df, RULES, as_of, with_failures=True).select(
        "line_no", F.transform("failures", lambda x: x["rule_position"]).alias("failed")
    )
    split = J.split_lines(df).select("line_no", *[
        (~R.rule_pass(r, J.field(J.RULE_NAMES[r.field_one]) if r.field_one in J.RULE_NAMES else F.lit(""), as_of))
        .alias(f"f{r.position}") for r in RULES
    ])
    plain = {
        row.line_no: [r.position for r in RULES if row[f"f{r.position}"]]
        for row in split.collect()
    }
    for row in staged.collect():
        assert row.failed == plain[row.line_no], lines[row.line_no]
